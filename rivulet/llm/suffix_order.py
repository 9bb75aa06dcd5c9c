"""Suffix arrays by linear grouping, without sorting names recursively.

Suffixes are first grouped by the Lyndon word that each starts with, then
every group is put in order in a single pass.  ``suffix_order`` does so for one
text; ``suffix_orders`` takes the same steps in many short texts at once.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_order(data: bytes) -> list[int]:
    """Starts of the suffixes of ``data`` in ascending order of the suffixes.

    Linear in the length of the data but for sorting the members of groups
    by place; needs some 200 bytes of memory for each byte.
    """
    n = len(data) + 1  # an end mark that is smaller than every byte
    starts = defaultdict(list)
    for i, byte in enumerate(data):
        starts[byte].append(i)
    starts[-1].append(n - 1)
    # a group is named by the rank of its first suffix; groups are neighbours in rank
    group, size, members, group_before = [0] * n, {}, {}, {}
    rank = 0
    for byte in sorted(starts):
        members[rank], size[rank] = starts[byte], len(starts[byte])
        for i in starts[byte]:
            group[i] = rank
        group_before[rank + size[rank]] = rank
        rank += size[rank]

    # From the highest group down: find each member's nearest earlier suffix of a lower group.
    # Those suffixes go on with this group's word, so they rank above the rest of their own group.
    smaller = [-1] * n
    while rank > 0:
        rank = group_before[rank]
        followed = defaultdict(int)
        for i in sorted(members.pop(rank)):
            if group[i] != rank:
                continue  # it has moved to a higher group
            j = i - 1
            while j >= 0 and group[j] >= rank:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                followed[j] += 1
        moving = defaultdict(list)
        for j, times in followed.items():
            moving[times, group[j]].append(j)
        for times, old in sorted(moving, reverse=True):
            some = moving[times, old]
            if len(some) == size[old]:
                continue
            end = old + size[old]
            new = end - len(some)
            size[old] -= len(some)
            size[new], members[new] = len(some), some
            group_before[end], group_before[new] = new, old
            for j in some:
                group[j] = new

    # From the lowest suffix up: the suffixes that lead to it come next in their groups.
    order, free, placed = [n - 1] * n, list(range(n)), bytearray(n)
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = 1
            j = smaller[j]
    return order[1:]


def suffix_orders(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Suffix orders of many texts, which lie one after the other in ``data`` (bytes).

    Returns places in ``data``: first the suffixes of the first text in
    ascending order, then those of the second, and so on.  Every numpy step
    advances all texts, so they should be short and of similar length.
    """
    sizes = np.concatenate(([1], lengths + 1))  # with an end mark each; that of an empty text stands before the first
    ends = np.cumsum(sizes)
    begins, text = ends - sizes, np.repeat(np.arange(len(sizes)), sizes)
    is_end = np.zeros(len(text), bool)
    is_end[ends - 1] = True
    names = text * 512
    names[~is_end] += data.astype(np.int64) + 1
    # a group takes consecutive slots and is named by the first; slots of earlier texts are lower
    held = np.argsort(names, kind="stable")
    first = _changes(names[held])
    size, group, slot = np.zeros(len(text), np.int64), np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    size[first] = np.diff(np.append(first, len(text)))
    group[held], slot[held] = np.repeat(first, size[first]), np.arange(len(text))

    smaller, moving = np.zeros(len(text), np.int64), np.zeros(len(text), bool)
    live = np.flatnonzero(sizes > 1)
    top = ends[live]
    while len(live):
        top = group[held[top - 1]]  # each text's highest group that is left
        member = held[_ranges(top, size[top])]
        rank = group[member]
        before = member - 1
        higher = np.flatnonzero(group[before] > rank)
        while len(higher):
            before[higher] = smaller[before[higher]]
            higher = higher[group[before[higher]] > rank[higher]]
        smaller[member] = before
        fellow = np.flatnonzero(group[before] == rank)  # behind a member of the same group: has the same smaller one
        while len(fellow):
            before[fellow] = smaller[before[fellow]]
            smaller[member[fellow]] = before[fellow]
            fellow = fellow[group[before[fellow]] == rank[fellow]]
        _raise(*np.unique(before[~is_end[before]], return_counts=True), held, slot, group, size, moving)
        more = top > begins[live] + 1
        live, top = live[more], top[more]

    order, free, placed = np.empty(len(text), np.int64), np.arange(len(text)), is_end.copy()
    order[begins] = ends - 1
    live = np.flatnonzero(sizes > 1)
    for step in range(int(sizes.max())):
        live = live[sizes[live] > step]
        some = order[begins[live] + step] - 1
        while len(some := some[~placed[some]]):
            at = free[group[some]]
            order[at], placed[some] = some, True
            free[group[some]] = at + 1
            some = smaller[some]
    order = order[~is_end[order]]
    return order - text[order]


def _raise(some: np.ndarray, times: np.ndarray, held: np.ndarray, slot: np.ndarray, group: np.ndarray, size: np.ndarray, moving: np.ndarray) -> None:
    """Move suffixes to the end of their groups as groups of their own, those with higher ``times`` further up."""
    if not len(some):
        return
    by_group = np.lexsort((times, group[some]))
    some, times = some[by_group], times[by_group]
    old = group[some]
    first = _changes(old)
    count = np.diff(np.append(first, len(some)))
    end = old[first] + size[old[first]]
    to, own, tail = _ranges(end - count, count), slot[some], np.repeat(end - count, count)
    moving[some] = True
    there = held[to]
    displaced, left = there[~moving[there]], own[own < tail]
    moving[some] = False
    held[left], slot[displaced] = displaced, left
    held[to], slot[some] = some, to
    size[old[first]] -= count
    new = _changes(old * (int(times.max()) + 1) + times)
    size[to[new]] = np.diff(np.append(new, len(some)))
    group[some] = np.repeat(to[new], size[to[new]])


def _changes(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each ``start`` on."""
    return np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
