"""Compute shortest paths over many sequences at once using a shared grammar.

Re-Pair (Larsson and Moffat 2000) compresses the sequences into rules of two symbols each. Every
symbol has a min-plus transfer matrix holding the minimum-cost path between each pair of states. A
rule's matrix is the product of its two symbols' matrices, so shared segments are solved only once.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence

# Text that can be concatenated without copying: either a string or a pair of ropes.
Rope = str | tuple
# For each entry state, the cost and audit of the best path to each exit state. The paths from one
# entry state are ordered by audit, and none of their audits is a prefix of another.
TransferMatrix = list[dict[int, tuple[int, Rope]]]


def re_pair(
    sequences: Sequence[Sequence[int]], n_terminals: int
) -> tuple[list[tuple[int, int]], list[int]]:
    """Return the grammar rules, numbered from `n_terminals`, and each sequence's root symbol.

    Repeatedly replaces the most frequent adjacent pair with a new symbol until no pairs remain.
    Sequences must be non-empty.
    """
    symbols, offsets = [None], []
    for sequence in sequences:
        offsets.append(len(symbols))
        symbols += [*sequence, None]
    next_pos = list(range(1, len(symbols) + 1))
    prev_pos = list(range(-1, len(symbols)))
    occurrences = defaultdict(set)
    queue = []
    rules = []

    def pair_at(pos: int) -> tuple:
        return symbols[pos], symbols[next_pos[pos]]

    def enqueue_pairs(starts: Iterable[int]) -> None:
        starts = [start for start in starts if None not in pair_at(start)]
        for start in starts:
            occurrences[pair_at(start)].add(start)
        for pair in set(map(pair_at, starts)):
            heapq.heappush(queue, (-len(occurrences[pair]), pair))

    enqueue_pairs(range(len(symbols) - 1))
    while queue:
        neg_count, pair = heapq.heappop(queue)
        if len(occurrences[pair]) < -neg_count:
            if occurrences[pair]:
                heapq.heappush(queue, (-len(occurrences[pair]), pair))
            continue
        changed = []
        for pos in sorted(occurrences.pop(pair)):
            if pair_at(pos) == pair:
                second = next_pos[pos]
                for neighbour in (prev_pos[pos], second):
                    occurrences.get(pair_at(neighbour), set()).discard(neighbour)
                symbols[pos], symbols[second] = n_terminals + len(rules), None
                next_pos[pos], prev_pos[next_pos[second]] = next_pos[second], pos
                changed += [prev_pos[pos], pos]
        rules.append(pair)
        enqueue_pairs(changed)
    return rules, [symbols[offset] for offset in offsets]


def min_cost_per_exit(
    paths: Iterable[tuple[int, int, Rope]],
) -> dict[int, tuple[int, Rope]]:
    """Build a matrix row by keeping the first minimum-cost path for each exit state.

    `paths` holds (exit, cost, audit) tuples ordered by audit.
    """
    best = {}
    for state, cost, audit in paths:
        if state not in best or cost < best[state][0]:
            best.pop(state, None)
            best[state] = cost, audit
    return best


def product(first: TransferMatrix, second: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product. Ties are broken by path order, without comparing audits."""
    return [
        min_cost_per_exit(
            (state, cost + next_cost, (audit, next_audit))
            for mid_state, (cost, audit) in row.items()
            for state, (next_cost, next_audit) in second[mid_state].items()
        )
        for row in first
    ]


def compute_transfer_matrices(
    sequences: Sequence[bytes], terminals: Sequence[TransferMatrix]
) -> list[TransferMatrix]:
    """Compute each terminal sequence's transfer matrix bottom-up over the shared grammar."""
    unique_sequences = list(dict.fromkeys(sequences))
    rules, roots = re_pair(unique_sequences, len(terminals))
    matrices = list(terminals)
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    root_by_sequence = dict(zip(unique_sequences, roots))
    return [matrices[root_by_sequence[sequence]] for sequence in sequences]


def flatten_rope(rope: Rope) -> str:
    """Flatten a rope of any depth into a string."""
    parts, stack = [], [rope]
    while stack:
        if isinstance(part := stack.pop(), str):
            parts.append(part)
        else:
            stack += reversed(part)
    return "".join(parts)
