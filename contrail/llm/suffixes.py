"""Suffix order of token sequences by grouping suffixes on their Lyndon prefixes.

The construction takes linear time and names nothing anew. Suffixes start out grouped by their first
token. Groups are taken from the largest down. Each suffix of a group looks left for the nearest suffix
of a smaller group (the previous-smaller pointer): that one's prefix is continued by the group's prefix, so it
moves to a new group just above its old one. When all groups are done, every group shares one Lyndon prefix, and
what follows the prefix is a smaller suffix. So walking through the suffixes in ascending order and placing,
for each, the suffixes whose prefix it ends emits each group in its final order.
"""

from __future__ import annotations


def suffix_order(tokens: list[int], kinds: int) -> list[int]:
    """Positions of all suffixes in ascending order.

    ``tokens`` are numbers from 1 to ``kinds``, with a 0 after each sequence. A 0 is smaller than
    every token and ends the comparison; suffixes that are equal up to it stay in the order of their zeros.
    """
    size = len(tokens)
    members: list[list[int]] = [[] for _ in range(kinds + 1)]
    for at, token in enumerate(tokens):
        members[token].append(at)
    group = list(tokens)
    count = [len(m) for m in members]
    above = list(range(1, kinds + 2))  # neighbours in the order of groups
    below = list(range(-1, kinds))
    above[kinds] = -1
    previous = [0] * size
    done = bytearray(size)
    zeros = members[0]

    current = kinds
    while current > 0:
        if count[current]:
            last, times = -1, 0  # the suffix that the pointers lead to, and how many do
            moves: dict[int, dict[int, list[int]]] = {}
            for at in members[current]:
                if group[at] != current:
                    continue  # it has moved to a larger group
                left = at - 1
                while left >= 0 and done[left]:
                    left = previous[left]
                previous[at] = left
                done[at] = 1
                if times and left == last:
                    times += 1
                    continue
                if times and count[group[last]] > 1:
                    moves.setdefault(group[last], {}).setdefault(times, []).append(last)
                # To the left a sequence ends at a zero, which needs no group.
                last, times = left, 1 if left >= 0 and tokens[left] else 0
            if times and count[group[last]] > 1:
                moves.setdefault(group[last], {}).setdefault(times, []).append(last)
            for old, by_times in moves.items():
                under = old
                for times in sorted(by_times):
                    moved = by_times[times]
                    if under == old and len(moved) == count[old]:
                        continue  # the whole group goes on together
                    new = len(members)
                    members.append(moved)
                    count.append(len(moved))
                    count[old] -= len(moved)
                    for at in moved:
                        group[at] = new
                    over = above[under]
                    above.append(over)
                    below.append(under)
                    above[under] = new
                    if over >= 0:
                        below[over] = new
                    under = new
        current = below[current]

    free = [0] * len(members)
    at, current = len(zeros), above[0]
    while current >= 0:
        free[current] = at
        at += count[current]
        current = above[current]
    order = zeros + [0] * (size - len(zeros))
    placed = bytearray(size)
    for at in zeros:
        placed[at] = 1
    for index in range(size):
        at = order[index] - 1
        while at >= 0 and not placed[at]:
            own = group[at]
            order[free[own]] = at
            free[own] += 1
            placed[at] = 1
            at = previous[at]
    return order
