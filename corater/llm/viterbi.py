"""Online Viterbi decoding of the minimum-cost edits that make a conversation's roles alternate.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant pairs. The decoder's
state is the last role emitted. The best path into each state (its survivor path) is stored in a reference-counted
backpointer tree. Edits shared by all survivors are final and are removed from the tree immediately (Šrámek,
Brejová and Vinař, 2007).

Ties between equal-cost paths are broken by the ASCII order of their edits' initials. Survivors are kept sorted by their
full unresolved suffixes, none of which can be a prefix of another. Comparing two survivors' indices is therefore
equivalent to comparing those suffixes in full, no matter how long ago the paths diverged.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

START, SYSTEM, USER, ASSISTANT = STATES = ("", "system", "user", "assistant")

_EXPECTED_NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_MISSING_ROLES_AFTER = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}

# The (state, cost) pair of each survivor, sorted by the ASCII order of their paths.
Frontier = tuple[tuple[str, int], ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; `truncated` is a penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "Every edit must cost at least 1, and a truncated turn at least 0."
            )


class Turn(Protocol):
    """The turn fields required by the decoder. Roles are compared by their first character."""

    role: str
    fault: str | None


class Edit(NamedTuple):
    """A delete, insert, keep or rerole operation, with its resulting state and cost."""

    action: str
    state: str
    cost: int


@dataclass(slots=True, eq=False)
class _Step:
    """A node in the backpointer tree, referenced by each child and by the survivor path that ends at it."""

    parent: "_Step | None"
    edits: tuple[Edit, ...]
    # All live nodes for the same turn, including this one.
    rivals: list["_Step"]
    references: int = 1

    def extend(self, edits: tuple[Edit, ...], turn_nodes: list["_Step"]) -> None:
        self.references += 1
        turn_nodes.append(_Step(self, edits, turn_nodes))

    def release(self) -> None:
        node = self
        while node.references == 1:
            node.rivals.remove(node)
            node = node.parent
        node.references -= 1


class Decoder:
    """A Viterbi decoder with fixed edit costs, reusable across conversations."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        # Any state can match another's next transition for this extra cost, so survivors trailing by more are pruned.
        self._margin = costs.delete + 2 * costs.insert
        # Only a few distinct frontiers exist within that margin, so transitions are cached.
        self._transitions: dict[tuple, tuple] = {}

    def decode(
        self,
        turns: Iterable[Turn],
        start_state: str = START,
        end_state: str | None = None,
    ) -> Iterator[tuple[Turn | None, Edit]]:
        """Yield the optimal (turn, edit) pairs in order, as soon as each is final. The turn is None for inserts.

        The path runs from `start_state` to `end_state`, or to a valid end of conversation if `end_state` is None.
        """
        frontier = ((start_state, 0),)
        leaves = [_Step(None, (), [])]
        unresolved: deque[tuple[Turn | None, list[_Step]]] = deque()

        def extend_paths(
            turn: Turn | None, backpointers: Iterable[tuple]
        ) -> Iterator[tuple[Turn | None, Edit]]:
            unresolved.append((turn, turn_nodes := []))
            for index, edits in backpointers:
                leaves[index].extend(edits, turn_nodes)
            for leaf in leaves:
                leaf.release()
            leaves[:] = turn_nodes
            while unresolved and len(unresolved[0][1]) == 1:
                resolved_turn, resolved_nodes = unresolved.popleft()
                ancestor = resolved_nodes.pop()
                ancestor.parent = None
                yield from (
                    (None if edit.action == "insert" else resolved_turn, edit)
                    for edit in ancestor.edits
                )

        for turn in turns:
            frontier, backpointers, _ = self._advance(frontier, turn)
            yield from extend_paths(turn, backpointers)
        yield from extend_paths(None, [self._finish(frontier, end_state)])

    def crossing(self, turns: Iterable[Turn], start_state: str) -> Frontier:
        """Return the surviving end states and their total costs after processing `turns` from `start_state`."""
        frontier, base_cost = ((start_state, 0),), 0
        for turn in turns:
            frontier, _, min_cost = self._advance(frontier, turn)
            base_cost += min_cost
        return tuple((state, base_cost + cost) for state, cost in frontier)

    def route(self, piece_frontiers: Iterable[dict[str, Frontier]]) -> list[str]:
        """Return each piece's start state on the optimal path, given its `crossing` results keyed by start state."""
        frontier, history = ((START, 0),), []
        for frontier_by_state in piece_frontiers:
            survivors = _select_survivor_paths(
                (cost + piece_cost, index, order, next_state)
                for index, (state, cost) in enumerate(frontier)
                for order, (next_state, piece_cost) in enumerate(
                    frontier_by_state[state]
                )
            )
            history.append(
                [(index, frontier[index][0]) for _, index, _, _ in survivors]
            )
            frontier = tuple((next_state, cost) for cost, _, _, next_state in survivors)
        index, start_states = self._finish(frontier, None)[0], []
        for backpointers in reversed(history):
            index, start_state = backpointers[index]
            start_states.append(start_state)
        return start_states[::-1]

    def _advance(
        self, frontier: Frontier, turn: Turn
    ) -> tuple[Frontier, list[tuple], int]:
        """Return the next frontier, each survivor's predecessor and edits, and the minimum cost subtracted from all."""
        key = frontier, turn.role[:1], turn.fault
        if key not in self._transitions:
            survivors = _select_survivor_paths(
                (cost + sum(edit.cost for edit in edits), index, edits, edits[-1].state)
                for index, (state, cost) in enumerate(frontier)
                for edits in self._moves(state, turn)
            )
            min_cost = min(survivors)[0]
            survivors = [
                survivor
                for survivor in survivors
                if survivor[0] - min_cost <= self._margin
            ]
            next_frontier = tuple(
                (next_state, cost - min_cost) for cost, _, _, next_state in survivors
            )
            self._transitions[key] = (
                next_frontier,
                [(index, edits) for _, index, edits, _ in survivors],
                min_cost,
            )
        return self._transitions[key]

    def _moves(self, state: str, turn: Turn) -> Iterator[tuple[Edit, ...]]:
        """Yield the candidate edit sequences that consume one turn.

        Two inserts before a turn are never optimal, and tie-breaking favours an insert after a delete over one before.
        """
        costs = self._costs
        expected_role = _EXPECTED_NEXT_ROLE[state]
        yield (Edit("delete", state, costs.delete),)
        if turn.fault in ("blank", "duplicate"):
            return
        penalty = costs.truncated if turn.fault == "truncated" else 0
        for inserts, prev_state in ((), state), (
            (Edit("insert", expected_role, costs.insert),),
            expected_role,
        ):
            for role in (
                (SYSTEM, USER)
                if prev_state == START
                else (_EXPECTED_NEXT_ROLE[prev_state],)
            ):
                if turn.role[:1] == role[0]:
                    yield *inserts, Edit("keep", role, penalty)
            yield *inserts, Edit(
                "rerole", _EXPECTED_NEXT_ROLE[prev_state], costs.rerole + penalty
            )

    def _finish(
        self, frontier: Frontier, end_state: str | None
    ) -> tuple[int, tuple[Edit, ...]]:
        """Return the index of the best survivor and the inserts needed to complete it."""
        states = [state for state, _ in frontier]
        insert_cost = self._costs.insert
        if end_state is not None:
            return states.index(end_state), ()
        total_costs = [
            cost + insert_cost * len(_MISSING_ROLES_AFTER[state])
            for state, cost in frontier
        ]
        index = total_costs.index(min(total_costs))
        return index, tuple(
            Edit("insert", role, insert_cost)
            for role in _MISSING_ROLES_AFTER[states[index]]
        )


def _select_survivor_paths(paths: Iterable[tuple]) -> list[tuple]:
    """Return the best path into each state, in ASCII order. Paths are (cost, predecessor index, last step, state)."""
    best_by_state = {}
    for path in sorted(paths):
        best_by_state.setdefault(path[-1], path)
    return sorted(best_by_state.values(), key=lambda path: path[1:3])
