"""Reference conversation repair that searches edit sequences and shares no code with the library."""

import hashlib
import heapq
import re
from collections import defaultdict
from itertools import pairwise


def detect_faults(rows):
    seen = set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if non_whitespace[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(rows):
    """Return the cost, audit string and (role, text) turns of the minimum-cost repair.

    Uses uniform-cost search, breaking ties by audit string.
    """
    faults = list(detect_faults(rows))
    queue = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, audit, index, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if (index, role_codes) in visited or not re.fullmatch("s?(ua)*u?", role_codes):
            continue
        visited.add((index, role_codes))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        transitions = [(5, "I", [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            transitions.append((2, "D", []))
            if faults[index] in (None, "truncated"):
                penalty, (_, role, text) = 5 * bool(faults[index]), rows[index]
                transitions.append((penalty, "K", [(role, text)]))
                transitions += [
                    (1 + penalty, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, new_turns in transitions:
            next_index = index + (edit != "I")
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, next_index, (*turns, *new_turns)),
            )


def group_by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return grouped


def build_report(rows):
    """Return the gap, fault and invalid-transition counts, cost, audit and digest for sorted rows."""
    turn_numbers = {row[0] for row in rows} - {None}
    faults = list(detect_faults(rows))
    cost, audit, turns = find_min_cost_repair(rows)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
