"""Network structure learning. Each search runs as a query function for `counts.evaluate`.

A statistic that has not been computed yet is NaN, so it fails every comparison below. The search
skips that candidate and is rerun once Spark has computed the missing counts.
"""

import math
from collections.abc import Iterator, Mapping, Sequence, Set
from functools import cache
from graphlib import TopologicalSorter
from itertools import combinations

from tarn.operators.networks.counts import SampleStatistics
from tarn.operators.networks.graph import Arc, Network

# Scores within this tolerance are tied, and a move must improve the score by more than this.
SCORE_TOLERANCE = 0.001
ADD, REMOVE, REVERSE = range(3)


def _ancestors(parents: Mapping[str, Set[str]]) -> dict[str, frozenset]:
    ancestors = {}
    for node in TopologicalSorter(parents).static_order():
        ancestors[node] = frozenset(parents[node]).union(
            *(ancestors[parent] for parent in parents[node])
        )
    return ancestors


def hill_climb(sample: SampleStatistics, score_name: str) -> Network:
    """Starting from an empty graph, greedily add, remove or reverse arcs to maximize the score.

    Ties are broken by move type (additions first, then removals), then by arc name.
    """
    node_score = getattr(sample, score_name)

    @cache
    def compute_toggle_gains(node: str, current_parents: frozenset) -> dict[str, float]:
        base_score = node_score(node, current_parents)
        return {
            o: node_score(node, current_parents ^ {o}) - base_score
            for o in sample.nodes
            if o != node
        }

    def generate_moves() -> Iterator[tuple[float, tuple[int, str, str]]]:
        ancestors = _ancestors(parents)
        for child, current_parents in parents.items():
            for parent, gain in compute_toggle_gains(child, current_parents).items():
                if parent in current_parents:
                    yield gain, (REMOVE, parent, child)
                    if not any(parent in ancestors[other] for other in current_parents):
                        reverse_gain = compute_toggle_gains(parent, parents[parent])[
                            child
                        ]
                        yield gain + reverse_gain, (REVERSE, parent, child)
                elif child not in ancestors[parent]:
                    yield gain, (ADD, parent, child)

    parents = dict.fromkeys(sample.nodes, frozenset())
    while improving_moves := [
        (gain, move) for gain, move in generate_moves() if gain > SCORE_TOLERANCE
    ]:
        tie_threshold = max(improving_moves)[0] - SCORE_TOLERANCE
        move_type, parent, child = min(
            move for gain, move in improving_moves if gain >= tie_threshold
        )
        parents[child] ^= {parent}
        if move_type == REVERSE:
            parents[parent] |= {child}
    return Network(
        {node: tuple(sorted(node_parents)) for node, node_parents in parents.items()}
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Compute the chi-square upper-tail probability using the incomplete gamma series."""
    a, x = dof / 2, statistic / 2
    if not (a > 0 and x > 0):
        return 1.0
    if x > a + 12 * math.sqrt(a) + 40:
        return 0.0
    term, total, k = 1.0, 1.0, 0
    while term > 1e-16 * total:
        k += 1
        term *= x / (a + k)
        total += term
    return max(0.0, 1 - total * math.exp(a * math.log(x) - x - math.lgamma(a + 1)))


def _is_dependent(
    sample: SampleStatistics, a: str, b: str, given: Sequence[str], alpha: float
) -> bool:
    return chi_square_p_value(*sample.g_test(a, b, given)) < alpha


def markov_blanket(sample: SampleStatistics, node: str, alpha: float) -> dict[str, int]:
    """Return the Markov blanket of `node`, mapping each member to its 1-based selection order.

    Incremental association (Tsamardinos et al. 2003): add the most dependent variable until none
    is left, then remove those that are conditionally independent given the others.
    """
    selected = []
    while g_statistics := {
        other: round(sample.g_test(node, other, selected)[0], 6)
        for other in sample.nodes
        if other not in (node, *selected)
        and _is_dependent(sample, node, other, selected, alpha)
    }:
        selected.append(max(g_statistics, key=g_statistics.get))
    blanket = {member: rank for rank, member in enumerate(selected, 1)}
    for member in selected:
        if not _is_dependent(
            sample, node, member, [m for m in blanket if m != member], alpha
        ):
            del blanket[member]
    return blanket


def _find_separating_set(
    sample: SampleStatistics, a: str, b: str, candidates: Sequence[str], alpha: float
) -> tuple | None:
    """Return the first minimum-size subset of `candidates` given which `a` and `b` are independent.

    Subsets of the same size are requested in one batch; larger ones are tried only if all fail.
    """
    for size in range(len(candidates) + 1):
        subsets = combinations(candidates, size)
        if separating_sets := [
            given for given in subsets if not _is_dependent(sample, a, b, given, alpha)
        ]:
            return separating_sets[0]
    return None


def _learn_skeleton(
    sample: SampleStatistics, alpha: float
) -> tuple[dict[str, set], dict[Arc, tuple]]:
    """Return each node's neighbours, and the separating sets for non-adjacent blanket members."""
    raw_blankets = {node: markov_blanket(sample, node, alpha) for node in sample.nodes}
    if sample.is_waiting:
        return {node: set() for node in sample.nodes}, {}
    blankets = {
        node: {m for m in members if node in raw_blankets[m]}
        for node, members in raw_blankets.items()
    }
    neighbours = {node: set(members) for node, members in blankets.items()}
    separators = {}
    for a, b in combinations(sample.nodes, 2):
        if b in blankets[a]:
            candidates = sorted(min(blankets[a] - {b}, blankets[b] - {a}, key=len))
            if (
                separator := _find_separating_set(sample, a, b, candidates, alpha)
            ) is not None:
                separators[a, b] = separator
                neighbours[a].remove(b)
                neighbours[b].remove(a)
    return neighbours, separators


def learn_constraint_graph(sample: SampleStatistics, alpha: float) -> dict[Arc, bool]:
    """Learn edges from independence tests, mapping each edge to whether it is directed.

    Two nodes that become dependent given a common neighbour both point to it, forming a collider.
    Colliders are oriented strongest first, and Meek's (1995) rules then orient the implied edges.
    Undirected edges are listed once, in name order.
    """
    neighbours, separators = _learn_skeleton(sample, alpha)
    parents = {node: set() for node in sample.nodes}

    def can_orient(a: str, b: str) -> bool:
        return b not in _ancestors(parents)[a]

    def is_undirected(a: str, b: str) -> bool:
        return b in neighbours[a] and a not in parents[b] and b not in parents[a]

    def matches_meek_rule(a: str, b: str) -> bool:
        adjacent_parents = [parent for parent in parents[b] if is_undirected(a, parent)]
        return (
            any(parent not in neighbours[b] for parent in parents[a])
            or not can_orient(b, a)
            or any(
                first not in neighbours[second]
                for first, second in combinations(adjacent_parents, 2)
            )
        )

    colliders = sorted(
        (-round(sample.g_test(a, b, (*given, collider))[0], 6), a, b, collider)
        for (a, b), given in separators.items()
        for collider in (neighbours[a] & neighbours[b]) - set(given)
        if _is_dependent(sample, a, b, (*given, collider), alpha)
    )
    for _, a, b, collider in colliders:
        if can_orient(a, collider) and can_orient(b, collider):
            parents[collider] |= {a, b}

    edges = [(a, b) for a in sample.nodes for b in sorted(neighbours[a])]
    while compelled_edges := [
        e
        for e in edges
        if is_undirected(*e) and can_orient(*e) and matches_meek_rule(*e)
    ]:
        parent, child = compelled_edges[0]
        parents[child].add(parent)
    directed = {(a, b): True for a, b in edges if a in parents[b]}
    return directed | {(a, b): False for a, b in edges if a < b and is_undirected(a, b)}
