"""Suffix arrays by grouping suffixes with the same Lyndon prefix.

First, suffixes are grouped by their longest Lyndon prefix.  Groups are
taken in descending order; each extends the prefix of the nearest smaller
suffix before its members, which thereby moves to a higher group.  Then
suffixes come out in ascending order: each one puts those that it directly
follows into the next free places of their groups.  No group is renamed or
sorted again, and the work is linear in the text.
"""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` in ascending order.

    Symbols are whole numbers from 0.  A 0 ends a text: no comparison goes
    past it, and suffixes that start with it come first, by position.  The
    last symbol must be 0.  An empty array gives an empty one.
    """
    size = len(symbols)
    if not size:
        return np.empty(0, np.int64)
    # One group per first symbol.  Groups are linked in order, and a suffix that moved on stays listed in its old group.
    order = np.argsort(symbols, kind="stable")
    kinds, firsts = np.unique(symbols[order], return_index=True)
    members = [part.tolist() for part in np.split(order, firsts[1:])]
    group = np.searchsorted(kinds, symbols).tolist()
    lower, higher = [*range(-1, len(members) - 1)], [*range(1, len(members) + 1)]
    # The nearest smaller suffix before each one, -1 until its group is taken.  Ends of texts keep -1.
    previous = [-1] * size
    settled = []
    now = len(members) - 1
    while now:
        own = [s for s in members[now] if group[s] == now]
        if len(own) > 1:
            own.sort()
        extended: dict[int, int] = {}
        for s in own:
            p = (s or size) - 1
            while previous[p] >= 0:
                p = previous[p]
            previous[s] = p
            if group[p]:
                extended[p] = extended.get(p, 0) + 1
        # Prefixes that the group extends more often become larger, so they are put directly above their old group first.
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in extended.items():
            moves.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, above, moved = len(members), higher[old], moves[times, old]
            members.append(moved)
            lower.append(old)
            higher.append(above)
            lower[above] = higher[old] = new
            for p in moved:
                group[p] = new
        if own:
            settled.append((now, len(own)))
        now = lower[now]

    free = [0] * len(members)
    place = len(members[0])
    result = members[0] + [0] * (size - place)
    for number, count in reversed(settled):
        free[number] = place
        place += count
    waiting = bytearray(b"\1") * size
    for s in members[0]:
        waiting[s] = 0
    for at in range(size):
        s = result[at] - 1
        while s >= 0 and waiting[s]:
            waiting[s] = 0
            number = group[s]
            result[free[number]] = s
            free[number] += 1
            s = previous[s]
    return np.array(result)
