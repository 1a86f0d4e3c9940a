"""Suffix arrays by linear grouping: groups of suffixes with the same Lyndon prefix, then their order."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """The starts of all suffixes of ``text`` (numbers from 1 up) in ascending order of the suffix.

    Suffixes start out grouped by their first symbol. From the greatest group down, each member
    points to the last place before it that lies in a smaller group; that suffix's Lyndon prefix goes
    on with the group's own, so it moves behind the rest of its group, the further the more members
    point to it. In the end a group holds the suffixes with one longest Lyndon prefix, and their
    order is that of what follows the prefix. So a walk over the sorted suffixes from the least up
    puts every suffix in its place by following the pointers from the place before, without
    renaming symbols or sorting again.
    """
    n = len(text) + 1
    symbols = [*text, 0]
    order = sorted(range(n), key=symbols.__getitem__)
    place, first, last = [0] * n, [0] * n, [0] * n
    start = 0
    for i, suffix in enumerate(order):
        place[suffix] = i
        if symbols[suffix] != symbols[order[start]]:
            start = i
        first[suffix] = start
        last[start] = i
    smaller = [-1] * n

    def raise_up(suffixes: list[int]) -> None:
        """Move suffixes behind the others of their groups, as new groups."""
        moved: dict[int, int] = {}
        for suffix in suffixes:
            group = first[suffix]
            count = moved.get(group, 0)
            to, at = last[group] - count, place[suffix]
            other = order[to]
            order[to], order[at] = suffix, other
            place[suffix], place[other] = to, at
            moved[group] = count + 1
        for group, count in moved.items():
            end = last[group]
            start = end - count + 1
            if start > group:
                last[group], last[start] = start - 1, end
                for i in range(start, end + 1):
                    first[order[i]] = start

    end = n - 1
    while end > 0:
        group = first[order[end]]
        if group == end:
            suffix = order[end]
            before = suffix - 1
            while before >= 0 and first[before] >= group:
                before = smaller[before]
            smaller[suffix] = before
            if before >= 0 and last[first[before]] > first[before]:
                raise_up([before])
        else:
            pointed: dict[int, int] = {}
            for suffix in sorted(order[group:end + 1]):
                before = suffix - 1
                while before >= 0 and first[before] >= group:
                    before = smaller[before]
                smaller[suffix] = before
                if before >= 0:
                    pointed[before] = pointed.get(before, 0) + 1
            by_count: dict[int, list[int]] = {}
            for suffix, count in pointed.items():
                by_count.setdefault(count, []).append(suffix)
            for count in sorted(by_count, reverse=True):
                raise_up(by_count[count])
        end = group - 1

    free = list(range(n))  # the next place in each group, by the group's start
    result, done = [0] * n, [False] * n
    result[0], done[n - 1] = n - 1, True
    for i in range(n):
        suffix = result[i] - 1
        while suffix >= 0 and not done[suffix]:
            group = first[suffix]
            result[free[group]] = suffix
            free[group] += 1
            done[suffix] = True
            suffix = smaller[suffix]
    return result[1:]
