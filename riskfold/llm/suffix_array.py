"""Suffix arrays in linear time by grouping suffixes that start with the same Lyndon word."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Starts of all suffixes of ``symbols`` (small non-negative integers) in ascending order.

    First, groups of suffixes are visited from the highest down. Each member
    points to the nearest earlier suffix of a lower group; the suffixes pointed
    at are followed by the group's word and so move up within their own groups,
    the more words in a row the higher. In the end a group holds the suffixes
    that start with one Lyndon word. Then the order within the groups follows in
    one pass: each suffix, taken in ascending order, settles those whose word
    ends where it starts. No symbols are ever renamed.
    """
    n = len(symbols)
    if not n:
        return []
    slots = sorted(range(n), key=symbols.__getitem__)
    slot = [0] * n
    group = [0] * n  # first slot of each suffix's group
    size = [0] * n
    for place, suffix in enumerate(slots):
        slot[suffix] = place
        same = place and symbols[slots[place - 1]] == symbols[suffix]
        group[suffix] = group[slots[place - 1]] if same else place
        size[group[suffix]] += 1
    smaller = [-1] * n

    last = n - 1
    while last >= 0:
        first = group[slots[last]]
        words: dict[int, int] = {}
        for suffix in sorted(slots[first : last + 1]) if last > first else (slots[first],):
            before = suffix - 1
            while before >= 0 and group[before] >= first:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0:
                words[before] = words.get(before, 0) + 1
        if words:
            _move_up(words, slots, slot, group, size)
        last = first - 1

    ordered, free, settled = [-1] * n, list(range(n)), [False] * n
    for place in range(-1, n):
        suffix = (ordered[place] if place >= 0 else n) - 1
        while suffix >= 0 and not settled[suffix]:
            settled[suffix] = True
            start = group[suffix]
            ordered[free[start]] = suffix
            free[start] += 1
            suffix = smaller[suffix]
    return ordered


def _move_up(words: dict[int, int], slots: list[int], slot: list[int], group: list[int], size: list[int]) -> None:
    """Split the suffixes in ``words`` off the top of their groups, those followed by most words first."""
    by_count: dict[int, list[int]] = {}
    for suffix, count in words.items():
        by_count.setdefault(count, []).append(suffix)
    for count in sorted(by_count, reverse=True):
        moved: dict[int, int] = {}
        for suffix in by_count[count]:
            old = group[suffix]
            moved[old] = moved.get(old, 0) + 1
            top = old + size[old] - moved[old]
            other, place = slots[top], slot[suffix]
            slots[place], slots[top], slot[other], slot[suffix] = other, suffix, place, top
        for suffix in by_count[count]:
            old = group[suffix]
            if moved[old] < size[old]:
                group[suffix] = old + size[old] - moved[old]
        for old, number in moved.items():
            if number < size[old]:
                size[old] -= number
                size[old + size[old]] = number
