"""Suffix arrays by linear grouping.

Every suffix is grouped by its longest prefix that is a Lyndon word.  Groups are visited from the
largest down.  Each member points to the nearest suffix before it in a smaller group; suffixes that
are pointed at grow their own prefix by the visited group's, and so move to a new group just above
their old one.  With all groups in order, one pass from the smallest suffix up places every suffix
in its group.  Nothing is renamed and no recursion is needed.
"""

from __future__ import annotations

from collections import Counter


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    n = len(text)
    if n == 0:
        return []
    order = sorted(range(n), key=text.__getitem__)  # byte values only: a stable counting order
    place = [0] * n  # of a suffix in ``order``
    group = [0] * n  # of a suffix: where its group starts in ``order``
    end = [0] * n  # of a group, by its start
    start = 0
    for k, i in enumerate(order):
        if text[i] != text[order[start]]:
            start = k
        place[i], group[i], end[start] = k, start, k + 1
    before = [-1] * n  # nearest earlier suffix in a smaller group, as far as known
    upper = n
    while upper > 0:
        g = group[order[upper - 1]]
        members = sorted(order[g:upper])
        counts: Counter[int] = Counter()
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= g:
                j = before[j]
            before[i] = j
            if j >= 0:
                counts[j] += 1
        upper = g
        if counts:
            _split(counts, order, place, group, end)
    return _placed(n, group, before)


def _split(counts: Counter[int], order: list[int], place: list[int], group: list[int], end: list[int]) -> None:
    """Move the counted suffixes of each group above its others; a higher count goes further up."""
    grown: dict[int, list[int]] = {}
    for j in sorted(counts, key=counts.__getitem__, reverse=True):
        grown.setdefault(group[j], []).append(j)
    for g, members in grown.items():
        top = end[g]
        at = 0
        while at < len(members):
            count, last = counts[members[at]], top
            while at < len(members) and counts[members[at]] == count:
                j, top = members[at], top - 1
                other, hole = order[top], place[j]
                order[hole], place[other] = other, hole
                order[top], place[j] = j, top
                at += 1
            for k in range(top, last):
                group[order[k]] = top
            end[top] = last
        if top > g:
            end[g] = top


def _placed(n: int, group: list[int], before: list[int]) -> list[int]:
    """Suffixes in order: each one places those that hang on it at the front of their groups."""
    result, filled, done = [-1] * n, [0] * n, [False] * n
    s, k = n - 1, -1
    while True:
        while s >= 0 and not done[s]:
            g = group[s]
            result[g + filled[g]] = s
            filled[g] += 1
            done[s] = True
            s = before[s]
        k += 1
        if k == n:
            return result
        s = result[k] - 1
