"""Find minimum-cost edits that make turns alternate, using IDA* (Korf, 1985) with a transposition table.

A sequence of turns is encoded as an *outline* string with one symbol per turn: ``s``, ``u``, ``a`` or ``x`` for the
system, user, assistant and any other role, uppercased if the text is truncated, and ``-`` for a turn that must be
deleted. A trailing ``$`` marks the end of the conversation. A *move* is the sequence of edits applied to one symbol.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Costs of Delete, Insert, Keep and Rerole (change the role), and the penalty for retaining a truncated turn.
EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3
DOOMED, CLOSE = "-", "$"

# States of the automaton that accepts an optional system turn followed by complete user-assistant pairs, or no turns.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (START, CLOSE): END,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
    (AFTER_ASSISTANT, CLOSE): END,
}


class Route(NamedTuple):
    """The minimum-cost path through a sequence of turns from state ``entry`` to state ``exit``, with its ``steps``."""

    entry: int
    exit: int
    cost: int
    steps: Sequence


def _build_moves(state: int, symbol: str) -> list[tuple[str, int, int]]:
    """Return (edits, cost, next state) for each valid move, in lexicographic order.

    An insertion is attached to the next retained turn, since ``DI`` sorts before ``ID``. Two consecutive insertions
    are never optimal.
    """
    moves = [] if symbol == CLOSE else [("D", EDIT_COSTS["D"], state)]
    for edits in {DOOMED: (), CLOSE: ("", "I")}.get(symbol, ("IK", "IR", "K", "R")):
        next_state = state
        for _ in edits.rstrip("K"):
            next_state = AFTER_ASSISTANT if next_state == AFTER_USER else AFTER_USER
        if "R" in edits or (
            next_state := _TRANSITIONS.get((next_state, symbol.lower()))
        ):
            moves.append(
                (
                    edits,
                    sum(map(EDIT_COSTS.get, edits))
                    + TRUNCATION_COST * symbol.isupper(),
                    next_state,
                )
            )
    return moves


_MOVES = {
    (state, symbol): _build_moves(state, symbol)
    for state in range(END)
    for symbol in "suaxSUAX" + DOOMED + CLOSE
}


def _compute_lower_bounds(outline: str) -> list[int]:
    """Compute the admissible heuristic: a lower bound on the remaining cost at each position.

    The bound sums the unavoidable deletion and truncation costs, one edit per turn with an unsupported role, and one
    edit per disjoint pair of adjacent turns with conflicting roles.
    """
    bounds = [0]
    fixed_cost = 0
    edit_cost = 0
    edit_cost_without_next = 0
    next_symbol = CLOSE

    def min_edit_cost(*symbols: str) -> int:
        return min(
            EDIT_COSTS["I"],
            EDIT_COSTS["R"],
            EDIT_COSTS["D"] - TRUNCATION_COST * any(map(str.isupper, symbols)),
        )

    for symbol in reversed(outline):
        if symbol == DOOMED:
            fixed_cost += EDIT_COSTS["D"]
        elif symbol != CLOSE:
            fixed_cost += TRUNCATION_COST * symbol.isupper()
            unpaired_cost = edit_cost + min_edit_cost(symbol) * (symbol in "xX")
            has_conflict = next_symbol.lower() in (symbol.lower(), "s")
            edit_cost, edit_cost_without_next = (
                max(
                    unpaired_cost,
                    edit_cost_without_next
                    + min_edit_cost(symbol, next_symbol) * has_conflict,
                ),
                edit_cost,
            )
            next_symbol = symbol
        bounds.append(fixed_cost + edit_cost)
    return bounds[::-1]


class _RouteSearch:
    """IDA* search over one outline to the state ``goal``. All entry states share one transposition table."""

    def __init__(self, outline: str, goal: int):
        self._outline, self._goal = outline, goal
        # Transposition table: for each position and state, the smallest budget that is not known to fail.
        self._table = [[bound] * (END + 1) for bound in _compute_lower_bounds(outline)]
        if goal < AFTER_USER:
            # No user-assistant pair may start, so all turns except at most one system turn must be deleted.
            for n_remaining, budgets in enumerate(reversed(self._table)):
                budgets[:] = [
                    EDIT_COSTS["D"] * (n_remaining - goal + state)
                    for state in range(goal + 1)
                ]
                budgets += [math.inf] * (END - goal)
        self._table[-1] = [0 if state == goal else math.inf for state in range(END + 1)]

    def _within(self, entry_state: int, bound: int) -> list[str] | None:
        """Return the first path in depth-first order that reaches the goal at a cost of at most ``bound``, or None."""
        stack, path = [(entry_state, bound)], []
        while len(path) < len(self._outline):
            (state, budget), next_bounds = stack[-1], self._table[len(path) + 1]
            moves = _MOVES[state, self._outline[len(path)]]
            for edits, cost, next_state in moves:
                if cost + next_bounds[next_state] <= budget:
                    stack.append((next_state, budget - cost))
                    path.append(edits)
                    break
            else:
                self._table[len(path)][state] = min(
                    (cost + next_bounds[target] for _, cost, target in moves),
                    default=math.inf,
                )
                if not path:
                    return None
                del stack[-1], path[-1]
        return path

    def from_state(self, entry_state: int) -> Route | None:
        """Increase the bound until a path is found. The result has minimum cost, with ties broken lexicographically."""
        while (bound := self._table[0][entry_state]) < math.inf:
            if (path := self._within(entry_state, bound)) is not None:
                return Route(entry_state, self._goal, bound, path)
        return None


def find_best_route(outline: str) -> Route:
    """Return the minimum-cost route through a full conversation. Its steps are one move per outline symbol."""
    return _RouteSearch(outline, END).from_state(START)


def find_chunk_routes(outline: str) -> list[Route]:
    """Return a conversation chunk's best route per entry and exit state, sorted by edit string. Steps are moves."""
    searches = [
        _RouteSearch(outline, goal)
        for goal in ([END] if outline.endswith(CLOSE) else range(END))
    ]
    routes = (
        search.from_state(entry_state)
        for search in searches
        for entry_state in range(END)
    )
    return sorted(filter(None, routes), key=lambda route: "".join(route.steps))


def chain_routes(routes_by_chunk: Sequence[Sequence[Route]]) -> Iterator[Route]:
    """Yield the best routes across consecutive chunks, preserving their order. Steps are the chunk boundary states."""
    for entry_state in range(END):
        partial_routes = [Route(entry_state, entry_state, 0, (entry_state,))]
        for chunk_routes in routes_by_chunk:
            best_by_exit = {}
            for head in partial_routes:
                for tail in (
                    route for route in chunk_routes if route.entry == head.exit
                ):
                    if (
                        tail.exit not in best_by_exit
                        or head.cost + tail.cost < best_by_exit[tail.exit].cost
                    ):
                        best_by_exit.pop(tail.exit, None)
                        best_by_exit[tail.exit] = Route(
                            entry_state,
                            tail.exit,
                            head.cost + tail.cost,
                            (*head.steps, tail.exit),
                        )
            partial_routes = list(best_by_exit.values())
        yield from partial_routes
