"""Cheapest edits that give a conversation legal turns, as a parallel Viterbi.

Legal is an optional system turn, then pairs of a user and an assistant turn.
Edits are Keep (free), Rerole to user or assistant (3), Delete (4) and Insert of
an empty turn (3); keeping or reroling a truncated turn costs 3 more.

Turns are read backwards. In front of each stands a vector: what the rest costs
from each state. Vectors that differ by a constant lead to the same edits, so
only their differences matter, and very few exist. ``tables`` lists them all.
That lets a chunk of a conversation start before the turns behind it are known:
it runs from every vector at once until all runs agree.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

# States: before the first turn, after system, after user, after assistant.
FIRST, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)  # state after an inserted or reroled turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEEPS = {(FIRST, "s"): SYSTEM, (FIRST, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# A turn's kind is 4 times its fault plus the place of its role's initial.
INITIALS = "sua "
TRUNCATED, UNWANTED = 4, 8
INSERTS = ("", "II", "I", "")  # what ends a conversation legally, for each state
NEVER = 1 << 20


class Step(NamedTuple):
    """What happens at one turn: its edits with inserts before it, the state
    after it, and the cost."""

    edits: str
    state: int
    cost: int


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    first, system, user, assistant = costs
    user, assistant = min(user, 3 + assistant), min(assistant, 3 + user)
    return min(first, 3 + user), min(system, 3 + user), user, assistant


def _before(kind: int, rest: tuple[int, ...]) -> tuple[tuple[int, ...], list[Step]]:
    """Costs in front of a turn and the least of the cheapest edits from each
    state, given the costs behind it."""
    fault, initial = kind & 12, INITIALS[kind & 3]
    ways = []
    for state in range(4):
        found = {"D": (4, state)}
        if fault != UNWANTED:
            more = 3 if fault == TRUNCATED else 0
            found["R"] = (3 + more, FOLLOWS[state])
            if (state, initial) in KEEPS:
                found["K"] = (more, KEEPS[state, initial])
        ways.append(found)
    costs = _with_inserts([min(cost + rest[to] for cost, to in found.values()) for found in ways])
    steps = []
    for state in range(4):
        edits, spent = "", 0
        while True:
            options = {edit: (cost, to) for edit, (cost, to) in ways[state].items() if cost + rest[to] == costs[state]}
            if 3 + costs[FOLLOWS[state]] == costs[state]:
                options["I"] = (3, FOLLOWS[state])
            edit = min(options)
            cost, state = options[edit]
            edits, spent = edits + edit, spent + cost
            if edit != "I":
                break
        steps.append(Step(edits, state, spent))
    return costs, steps


class Tables(NamedTuple):
    """``before[kind, vector]`` is the vector in front of a turn of that kind,
    ``steps[kind][vector][state]`` what is done there, ``after[kind, vector, state]``
    the state behind it. Vector 0 is the end of a conversation."""

    before: np.ndarray
    steps: list[list[list[Step]]]
    after: np.ndarray


@lru_cache(maxsize=1)
def tables() -> Tables:
    """All cost vectors that any conversation can have, up to constants."""
    vectors = [_with_inserts([0, NEVER, NEVER, 0])]
    before, steps = ([[] for _ in range(12)] for _ in range(2))
    for vector in vectors:  # grows on the way
        for kind in range(12):
            costs, found = _before(kind, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in vectors:
                vectors.append(costs)
            before[kind].append(vectors.index(costs))
            steps[kind].append(found)
    after = [[[s.state for s in found] for found in kinds] for kinds in steps]
    return Tables(np.array(before, np.uint8), steps, np.array(after, np.uint8))


def speculate(kinds: bytes) -> tuple[bytes, bytes, bytes]:
    """Run a chunk backwards without knowing what follows it.

    Returns the vectors behind its turns, from the first turn on as far as they
    are the same whatever follows; the vector in front of the chunk for each
    vector behind it; and for each of those, the state behind the chunk for
    each state in front of it.
    """
    t = tables()
    runs = np.arange(t.before.shape[1], dtype=np.uint8)
    ends = np.tile(np.arange(4, dtype=np.uint8), (len(runs), 1))
    at = len(kinds)
    while at and (runs != runs[0]).any():
        at -= 1
        ends = np.take_along_axis(ends, t.after[kinds[at], runs], axis=1)
        runs = t.before[kinds[at], runs]
    vectors = fix_up(kinds[:at], int(runs[0])) if at else b""
    if at:
        states = list(range(4))
        for kind, vector in zip(kinds, vectors):
            states = [t.steps[kind][vector][s].state for s in states]
        ends = ends[:, states]
        runs = np.full(len(runs), t.before[kinds[0], vectors[0]], np.uint8)
    return vectors, runs.tobytes(), ends.tobytes()


def fix_up(kinds: bytes, behind: int, known: bytes = b"") -> bytes:
    """The vector behind each turn, run backwards from the one behind the last
    turn. Stops where ``known`` vectors of the first turns begin."""
    before, found = tables().before, bytearray()
    for kind in reversed(kinds[len(known):]):
        found.append(behind)
        behind = int(before[kind, behind])
    return known + bytes(reversed(found))


def trace(kinds: bytes, vectors: bytes, state: int, last: bool) -> tuple[list[str], list[str | None], int]:
    """Follow the cheapest edits forwards, the least in ASCII order where several
    are.

    Returns the edits at each turn, the new role of every turn that results
    (none for one that is kept), and the cost. At the end of a conversation
    one more entry of edits may complete its last pair.
    """
    steps, edits, roles, total = tables().steps, [], [], 0
    for kind, vector in zip(kinds, vectors):
        step = steps[kind][vector][state]
        for edit in step.edits:
            if edit == "K":
                roles.append(None)
            elif edit != "D":
                state = FOLLOWS[state]
                roles.append(ROLES[state])
        edits.append(step.edits)
        total += step.cost
        state = step.state
    if last and INSERTS[state]:
        edits.append(INSERTS[state])
        total += 3 * len(INSERTS[state])
        for _ in INSERTS[state]:
            state = FOLLOWS[state]
            roles.append(ROLES[state])
    return edits, roles, total
