"""Online Viterbi decoding that emits finalized transitions as the input streams in.

The best path to each state is a leaf in a shared backpointer tree. Nodes are reference-counted, so pruned branches
are freed immediately. When the root has only one child left, all survivor paths pass through that child, so its
transition is final. Only the part of the tree after the latest coalescence point is kept in memory.
See Šrámek, Brejová and Vinař, *On-line Viterbi Algorithm for Analysis of Long Biological Sequences* (2007).
"""

from collections.abc import Iterable
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition. Ties between equal-cost paths go to the lexicographically smallest label sequence."""

    source: int
    target: int
    cost: int
    label: str | int


class _Node:
    __slots__ = ("back", "move", "cost", "rank", "references")

    def __init__(
        self,
        parent: "_Node | None",
        transition: Transition | None,
        cost: int,
        rank: int,
    ):
        self.back = parent
        self.move = transition
        self.cost = cost
        self.rank = rank
        self.references: list[_Node] = []


class SurvivorPaths:
    """Track the minimum-cost path from ``start`` to every reachable state.

    ``hopeless`` lists pruning rules ``(state, other_state, margin)``: for any remaining input, continuing from
    ``other_state`` costs at most ``margin`` more than continuing from ``state``. ``state`` is pruned once its cost
    exceeds that of ``other_state`` by more than ``margin``. Otherwise, a state that cannot be re-entered could
    prevent the survivor paths from ever coalescing.
    """

    def __init__(self, start: int, hopeless: Iterable[tuple[int, int, int]] = ()):
        self._root = _Node(None, None, 0, 0)
        self._leaves = {start: self._root}
        self._start = start
        self._hopeless = hopeless

    def advance(self, transitions: Iterable[Transition]) -> list[Transition]:
        """Advance one step and return any newly finalized transitions from this or earlier steps.

        Ties are broken on the full unresolved suffix of each path. Each leaf stores the ``rank`` of its suffix among
        the survivor paths, so suffixes of any length can be compared by rank and then by the new label.
        """
        leaves, best = self._leaves, {}
        for transition in transitions:
            source, target, cost, label = transition
            if leaf := leaves.get(source):
                candidate = (leaf.cost + cost, leaf.rank, label, transition)
                if target not in best or candidate < best[target]:
                    best[target] = candidate
        for state, other_state, margin in self._hopeless:
            if (
                state in best
                and other_state in best
                and best[state][0] > best[other_state][0] + margin
            ):
                del best[state]

        self._leaves = {}
        for rank, (cost, _, _, transition) in enumerate(
            sorted(best.values(), key=lambda candidate: candidate[1:3])
        ):
            parent = leaves[transition.source]
            self._leaves[transition.target] = leaf = _Node(
                parent, transition, cost, rank
            )
            parent.references.append(leaf)
        return self._release(leaves.values())

    def finish(self, state: int) -> list[Transition]:
        """Finalize the path that ends in ``state`` and return its remaining transitions."""
        final_leaf = self._leaves[state]
        return self._release(
            leaf for leaf in self._leaves.values() if leaf is not final_leaf
        )

    def as_moves(self) -> list[Transition]:
        """Collapse each survivor path into one transition labeled by its rank, for decoding a whole segment per step."""
        return [
            Transition(self._start, state, leaf.cost, leaf.rank)
            for state, leaf in self._leaves.items()
        ]

    def _release(self, former_leaves: Iterable[_Node]) -> list[Transition]:
        for node in former_leaves:
            while not node.references:
                node.back.references.remove(node)
                node = node.back
        finalized = []
        while len(self._root.references) == 1:
            self._root = self._root.references.pop()
            self._root.back = None
            finalized.append(self._root.move)
        return finalized
