"""Graph structure of a Bayesian network."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import CycleError, TopologicalSorter

Arc = tuple[str, str]
# The ordered classes of each variable.
Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Network:
    """A directed acyclic graph, stored as each node's parents sorted by name."""

    parents: Mapping[str, tuple[str, ...]]

    @classmethod
    def from_arcs(cls, nodes: Iterable[str], arcs: Iterable[Arc]) -> "Network":
        """Build a network from (parent, child) arcs; raise ValueError on unknown nodes or cycles."""
        parents = {node: set() for node in nodes}
        for parent, child in arcs:
            if parent not in parents or child not in parents:
                raise ValueError(f"arc {parent}>{child} names an unknown node")
            parents[child].add(parent)
        try:
            TopologicalSorter(parents).prepare()
        except CycleError as error:
            raise ValueError(
                f"the arcs form a cycle: {'>'.join(error.args[1])}"
            ) from None
        return cls(
            {
                node: tuple(sorted(node_parents))
                for node, node_parents in parents.items()
            }
        )

    @property
    def nodes(self) -> list[str]:
        return list(self.parents)

    @property
    def arcs(self) -> list[Arc]:
        return sorted(
            (parent, node)
            for node, node_parents in self.parents.items()
            for parent in node_parents
        )

    def without(self, *arcs: Arc) -> "Network":
        return Network.from_arcs(self.nodes, set(self.arcs) - set(arcs))

    def with_arc(self, parent: str, child: str) -> tuple["Network", str]:
        """Return a network containing the arc, and a status of "kept", "reversed" or "added".

        If the arc would create a cycle, return the unchanged network and "refused".
        """
        arc, arcs = (parent, child), set(self.arcs)
        if not {parent, child} <= set(self.parents):
            raise ValueError(f"arc {parent}>{child} names an unknown node")
        try:
            updated = Network.from_arcs(self.nodes, arcs - {arc[::-1]} | {arc})
        except ValueError:
            return self, "refused"
        return updated, (
            "kept" if arc in arcs else "reversed" if arc[::-1] in arcs else "added"
        )
