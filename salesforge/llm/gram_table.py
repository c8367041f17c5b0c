"""An open-addressed hash table of byte strings in numpy, filled for all strings of a batch at once."""

from __future__ import annotations

import zlib

import numpy as np
import xxhash

_PRIMES = [np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)]
#: Strings from this length on are hashed and compared one by one.
_LONG = 32


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _words_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as a number. The data must go on for eight bytes after the last place."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view("<u8")[:, 0]


def xxhash64(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """xxhash64 of every string, given by its first byte and size, with seed 0."""
    one, two, three, four, five = _PRIMES
    out = five + sizes.astype(np.uint64)
    for at in range(0, _LONG, 8):
        own = np.flatnonzero(sizes >= at + 8)
        lane = _turned(_words_at(data, starts[own] + at) * two, 31) * one
        out[own] = _turned(out[own] ^ lane, 27) * one + four
    done = sizes & ~7
    own = np.flatnonzero(sizes & 4)
    lane = _words_at(data, starts[own] + done[own]) & np.uint64(0xFFFFFFFF)
    out[own] = _turned(out[own] ^ (lane * one), 23) * two + three
    done = sizes & ~3
    for at in range(3):
        own = np.flatnonzero((sizes & 3) > at)
        out[own] = _turned(out[own] ^ (data[starts[own] + done[own] + at] * five), 11) * one
    out = (out ^ (out >> np.uint64(33))) * two
    out = (out ^ (out >> np.uint64(29))) * three
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(sizes >= _LONG):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return out


def _equal(data: np.ndarray, left: np.ndarray, right: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the strings of equal sizes at two lists of places have the same bytes."""
    same = np.ones(len(left), bool)
    for at in range(0, _LONG, 8):
        own = np.flatnonzero((sizes > at) & (sizes < _LONG))
        beyond = np.uint64(8) * np.maximum(at + 8 - sizes[own], 0).astype(np.uint64)
        same[own] &= (_words_at(data, left[own] + at) ^ _words_at(data, right[own] + at)) << beyond == 0
    for i in np.flatnonzero((sizes >= _LONG) & (left != right)):
        same[i] = np.array_equal(data[left[i] : left[i] + sizes[i]], data[right[i] : right[i] + sizes[i]])
    return same


class GramTable:
    """Interned strings of one batch: `slots` has the slot of each string, `bucket` and `count` have an entry for each slot.

    A string's xxhash64 names the slot where its search begins; a slot is its own only if all bytes agree. `data` must
    go on for eight bytes after the last string.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: int):
        size = 1 << (2 * len(starts) + 1).bit_length()
        keys = xxhash64(data, starts, sizes)
        owner = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        left = np.arange(len(starts))
        while len(left):
            at = self.slots[left]
            free = owner[at] < 0
            owner[at[free]] = left[free]  # one of the strings that want a free slot gets it
            held = owner[at]
            same = (keys[held] == keys[left]) & (sizes[held] == sizes[left])
            same[same] = _equal(data, starts[left[same]], starts[held[same]], sizes[left[same]])
            left = left[~same]
            self.slots[left] = (self.slots[left] + 1) & (size - 1)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        used, text = np.flatnonzero(owner >= 0), memoryview(np.ascontiguousarray(data))
        first = starts[owner[used]]
        self.bucket[used] = [zlib.crc32(text[a:b]) % buckets for a, b in zip(first.tolist(), (first + sizes[owner[used]]).tolist())]
