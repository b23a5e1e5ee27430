"""Which places of a text begin a long string that also begins elsewhere in it.

The suffixes are sorted once.  Common prefixes are then derived by increasing
length, the way backward extension on a Burrows-Wheeler transform does it: two
neighbouring suffixes agree in one more block when their first blocks agree and
no border found so far lies between the suffixes that follow those blocks.  All
borders of one length are found together, and the search ends at the length
asked for; longer common prefixes are never measured.  Blocks of up to eight
bytes stand for single symbols, which takes an eighth of the turns.
"""

from __future__ import annotations

import numpy as np


def _blocks(text: np.ndarray, width: int) -> np.ndarray:
    """The `width` bytes at every place as one number, with zeros beyond the end."""
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    values = np.zeros(len(text), np.uint64)
    for i in range(width):
        values = (values << np.uint64(8)) | padded[i:i + len(text)]
    return values


def _group_starts(borders: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """For sorted items with a border before each new value: the slot of the value's first item."""
    return slots[np.maximum.accumulate(np.where(borders, np.arange(len(borders)), 0))]


def sort_suffixes(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(places in suffix order, rank of every place), by doubling the compared length."""
    n = len(text)
    keys = _blocks(text, width)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    slots = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)  # the place behind the end ranks lowest
    ranks[order] = _group_starts(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]), slots) + 1
    reach = width
    while True:
        sorted_ranks = ranks[order[slots]]
        same = sorted_ranks[1:] == sorted_ranks[:-1]
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        slots = slots[tied]
        if not len(slots):
            return order, ranks[:n] - 1
        places = order[slots]
        keys = (ranks[places] << 32) | ranks[np.minimum(places + reach, n)]
        turn = np.argsort(keys)
        places, keys = places[turn], keys[turn]
        order[slots] = places
        ranks[places] = _group_starts(np.concatenate([[True], keys[1:] != keys[:-1]]), slots) + 1
        reach *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Places, in no order, whose next `length` bytes also follow another place of `text`."""
    if len(text) <= length:
        return np.empty(0, np.int64)
    width = next(w for w in range(8, 0, -1) if length % w == 0)
    order, ranks = sort_suffixes(text, width)
    first = _blocks(text, width)[order]
    border = np.concatenate([[True], first[1:] != first[:-1]])
    follower = np.concatenate([ranks, np.zeros(width, np.int64)])[order + width]
    open_ = np.flatnonzero(~border)
    for _ in range(length // width - 1):
        passed = np.cumsum(border, dtype=np.int32)
        parted = passed[follower[open_]] != passed[follower[open_ - 1]]
        border[open_[parted]] = True
        open_ = open_[~parted]
    whole = order[np.unique(np.concatenate([open_, open_ - 1]))]
    return whole[whole + length <= len(text)]
