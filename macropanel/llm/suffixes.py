"""Suffix sorting in two stages, for many groups of short pieces at once."""

from __future__ import annotations

import numpy as np

_END = -1  # stands after each piece and is smaller than every byte


def _next(at: np.ndarray) -> np.ndarray:
    """For each position the first one from there on where ``at`` holds; the length if none."""
    n = len(at)
    return np.minimum.accumulate(np.where(at, np.arange(n), n)[::-1])[::-1]


def _sorted_directly(words: np.ndarray, chosen: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """``chosen`` positions by group and the ``depth`` bytes from each on, 8 at a time, ties only."""
    order = np.lexsort([words[chosen], group[chosen]])
    chosen = chosen[order]
    same = (words[chosen][1:] == words[chosen][:-1]) & (group[chosen][1:] == group[chosen][:-1])
    for at in range(8, depth, 8):
        tied = np.flatnonzero(np.r_[same, False] | np.r_[False, same])
        if not len(tied):
            break
        part = chosen[tied]
        run = np.cumsum(~np.r_[False, same][tied])
        key = words[np.minimum(part + at, len(words) - 1)]
        inside = run[1:] == run[:-1]
        if (inside & (key[1:] != key[:-1])).any():
            order = np.lexsort([key, run])
            part, key = part[order], key[order]
            chosen[tied] = part
        linked = np.flatnonzero(inside)
        same[tied[linked]] = key[1:][linked] == key[:-1][linked]
    return chosen


def suffix_order(text: np.ndarray, words: np.ndarray, group: np.ndarray, wanted: np.ndarray,
                 depth: int) -> np.ndarray:
    """The ``wanted`` positions of ``text`` in the order of their suffixes, within groups.

    ``text`` holds bytes with _END after each piece, ``words`` the 8 bytes from each position on.
    Only suffixes smaller than their successor are sorted directly, by ``depth`` bytes. A
    suffix that is larger follows from its successor: scanned in order, every suffix puts the one
    before it at the end of its byte's bucket, if that one is larger than it.
    """
    n = len(text)
    differs = np.r_[text[1:] != text[:-1], True]
    at = np.minimum(_next(differs), n - 1)
    smaller = np.r_[text, _END][at] < np.r_[text, _END][at + 1]
    end = text == _END
    smaller[end] = True
    # What follows a wanted suffix up to the next one sorted directly is needed to place it.
    reach = _next(smaller)
    needed = np.zeros(n + 1, dtype=np.int32)
    np.add.at(needed, wanted, 1)
    np.add.at(needed, reach[wanted] + 1, -1)
    needed = np.cumsum(needed[:-1]) > 0
    direct = _sorted_directly(words, np.flatnonzero(needed & smaller), group, depth)
    placed: list[list[np.ndarray]] = [[] for _ in range(257)]
    byte = text[direct] + 1
    by_byte = np.argsort(byte, kind="stable")
    direct = direct[by_byte]
    borders = np.searchsorted(byte[by_byte], np.arange(258))
    buckets = []

    def put_predecessors(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[needed[before] & ~smaller[before]]
        codes = text[before] + 1
        for code in np.unique(codes):
            placed[code].append(before[codes == code])

    for code in range(257):
        larger = placed[code]
        k = 0
        while k < len(larger):  # runs of one byte add to their own bucket
            put_predecessors(larger[k])
            k += 1
        own = direct[borders[code]:borders[code + 1]]
        put_predecessors(own)
        buckets += [*larger, own]
    order = np.concatenate(buckets)
    order = order[np.argsort(group[order], kind="stable")]
    keep = np.zeros(n, dtype=bool)
    keep[wanted] = True
    return order[keep[order]]


def repeated_starts(pieces: list[bytes], group: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the first ``starts[i]`` positions of each piece begin ``length`` bytes that recur.

    Only pieces of one group are compared, also with themselves. Returns flags, piece after piece.
    """
    size = np.array([len(p) + 1 for p in pieces])
    raw = b"\0".join(pieces) + b"\0" * (length + 16)
    n = int(size.sum())
    text = np.frombuffer(raw, dtype=np.uint8)[:n].astype(np.int16)
    first = np.cumsum(size) - size
    text[first + size - 1] = _END
    words = np.ndarray((n + length,), dtype=">u8", buffer=raw, strides=(1,)).astype(np.uint64)
    wanted = np.repeat(first - (np.cumsum(starts) - starts), starts) + np.arange(starts.sum())
    groups = np.repeat(group, size)
    order = suffix_order(text, words, groups, wanted, length)
    # Common prefixes of neighbours, as far as needed to tell whether they reach the length.
    near = np.flatnonzero(groups[order[1:]] == groups[order[:-1]])
    for at in [*range(0, length - 7, 8), length - 8]:
        near = near[words[order[near] + at] == words[order[near + 1] + at]]
    flags = np.zeros(n, dtype=bool)
    flags[order[near]] = flags[order[near + 1]] = True
    return flags[wanted]
