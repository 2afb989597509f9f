"""Ternary search trees (Bentley and Sedgewick, 1997) over sequences of integers."""

from collections.abc import Iterator, Sequence

# Sentinel node index for both the empty prefix and a null link.
HEAD = 0


class TernaryTree:
    """A ternary search tree with one node per distinct prefix of the sorted input sequences.

    A node's `equal` link points to its children, which form a binary search tree via their `lower` and `higher` links.
    The median sequence is inserted first, followed by the median of each half, which keeps those trees shallow
    regardless of fan-out. All operations are iterative, so sequence length is not bounded by the recursion limit.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.symbol: list[int | None] = [None]
        self.lower = [HEAD]
        self.equal = [HEAD]
        self.higher = [HEAD]
        # Terminal node of each sequence.
        self.last_nodes = [HEAD] * len(sequences)
        pending_ranges = [(0, len(sequences))]
        while pending_ranges:
            start, stop = pending_ranges.pop()
            if start < stop:
                median = (start + stop) // 2
                self.last_nodes[median] = self._insert(sequences[median])
                pending_ranges += (start, median), (median + 1, stop)

    def walk(self) -> Iterator[tuple[int, int]]:
        """Yield `(node, parent)` pairs in preorder, where `parent` is the node for the prefix one symbol shorter."""
        stack = [(self.equal[HEAD], HEAD)]
        while stack:
            node, parent = stack.pop()
            if node != HEAD:
                yield node, parent
                stack += (
                    (self.higher[node], parent),
                    (self.lower[node], parent),
                    (self.equal[node], node),
                )

    def _insert(self, sequence: Sequence[int]) -> int:
        node = HEAD
        for symbol in sequence:
            links = self.equal
            while (child := links[node]) != HEAD and self.symbol[child] != symbol:
                links = self.lower if symbol < self.symbol[child] else self.higher
                node = child
            if child == HEAD:
                child = links[node] = len(self.symbol)
                self.symbol.append(symbol)
                for branch in (self.lower, self.equal, self.higher):
                    branch.append(HEAD)
            node = child
        return node
