"""The state machine for well-formed conversations, and the edits that repair malformed ones.

A well-formed conversation is empty, or has an optional system turn followed by user/assistant
pairs. An audit is an edit script with one letter per edit: Keep, Rerole, Delete or Insert. Each
state expects only one of user and assistant, so the letters fully determine the repair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from tarn.llm.grammar import TransferMatrix, min_cost_per_exit

STATES = OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Maps each state to its expected role and next state.
EXPECTED_TRANSITIONS = {
    OPENING: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}
# Number of turns needed to complete a conversation that ends in each state.
MISSING_TURNS_BY_STATE = {
    OPENING: 0,
    AFTER_SYSTEM: 2,
    AFTER_USER: 1,
    AFTER_ASSISTANT: 0,
}
VALID_ROLE_PAIRS = ("su", "ua", "au")

# A turn's symbol is len(CONDITIONS) * its role's index in ROLE_INITIALS + its condition.
ROLE_INITIALS = "?sua"
CONDITIONS = SOUND, TRUNCATED, UNUSABLE = range(3)
# End-of-conversation symbol, which resets the state to OPENING.
END_SYMBOL = len(ROLE_INITIALS) * len(CONDITIONS)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keep is free; any truncated turn retained adds the `truncated` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )

    def terminals(self) -> list[TransferMatrix]:
        """Return each symbol's transfer matrix, including insertions directly before the symbol."""
        turn_matrices = [
            [
                min_cost_per_exit(self._ways(state, role_initial, condition))
                for state in STATES
            ]
            for role_initial in ROLE_INITIALS
            for condition in CONDITIONS
        ]
        end_matrix = [
            {
                OPENING: (
                    self.insert * MISSING_TURNS_BY_STATE[state],
                    "I" * MISSING_TURNS_BY_STATE[state],
                )
            }
            for state in STATES
        ]
        return [*turn_matrices, end_matrix]

    def _ways(
        self, state: int, role_initial: str, condition: int
    ) -> list[tuple[int, int, str]]:
        """Return a turn's possible (next state, cost, audit) transitions, sorted by audit.

        At most two insertions are tried, since a third would reach the same state as the first.
        """
        transitions = []
        for insertions in ("", "I", "II"):
            cost, (role, next_state) = (
                self.insert * len(insertions),
                EXPECTED_TRANSITIONS[state],
            )
            transitions.append((state, cost + self.delete, f"{insertions}D"))
            if condition != UNUSABLE:
                cost += self.truncated * (condition == TRUNCATED)
                transitions.append((next_state, cost + self.rerole, f"{insertions}R"))
                if role_initial == role[0] or (role_initial, state) == ("s", OPENING):
                    transitions.append(
                        (
                            _next_state_after_keep(state, role_initial),
                            cost,
                            f"{insertions}K",
                        )
                    )
            state = next_state
        return sorted(transitions, key=lambda transition: transition[2])


def apply_audit(
    audit: str, symbols: bytes, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield (index in `symbols`, new role) for each turn of the repaired conversation.

    The index is None for inserted turns, and the role is None for kept turns.
    """
    turn_idx = 0
    for edit in audit:
        if edit == "K":
            yield turn_idx, None
            state = _next_state_after_keep(
                state, ROLE_INITIALS[symbols[turn_idx] // len(CONDITIONS)]
            )
        elif edit != "D":
            role, state = EXPECTED_TRANSITIONS[state]
            yield (turn_idx if edit == "R" else None), role
        turn_idx += edit != "I"


def _next_state_after_keep(state: int, role_initial: str) -> int:
    return AFTER_SYSTEM if role_initial == "s" else EXPECTED_TRANSITIONS[state][1]
