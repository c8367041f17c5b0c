"""Words of UTF-8 text as 64-bit hashes, for whole Arrow columns at a time.

A word is a run of bytes that a `separators` table doesn't mark. Letters A-Z count as a-z.
A null text is an empty one. Equal words have equal hashes in every process and on every run.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, unless one word is longer.
_SPAN = 1 << 18
_STEP = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _table(separators: bytes) -> np.ndarray:
    table = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(separators)] = 0
    return table


#: Words between white space; punctuation belongs to the word.
SPACED = _table(b" \t\n\v\f\r")
#: Words of ASCII letters and digits and of all characters beyond ASCII; punctuation separates.
PLAIN = _table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the step and of its inverse modulo 2**64."""
    out = []
    for factor in (_STEP, pow(_STEP, -1, 2**64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; one more entry marks the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split(texts: pa.Array, table: np.ndarray = PLAIN) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; for each text the index of its first word, and one more entry; first bytes of the words."""
    data, rows = utf8(texts)
    inside = (table != 0)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = rows[:-1][rows[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + _SPAN, "right")) - 1)
        high = starts[to] if to < len(starts) else len(data)
        powers, inverse = _powers(_SPAN) if high - low <= _SPAN else _powers.__wrapped__(int(high - low))
        own = starts[at:to] - low
        hashes[at:to] = np.add.reduceat(table[data[low:high]] * powers[: high - low], own) * inverse[own]
        at = to
    return mixed(hashes), np.searchsorted(starts, rows), starts


def spans(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, first bytes and ends of the words, and for each text the index of its first word, and one more entry.

    A word is a run of bytes that the table `inside` marks.
    """
    data, rows = utf8(texts)
    marks = np.zeros(len(data) + 2, np.int8)
    marks[1:-1] = inside[data]
    steps = np.diff(marks)
    starts, ends = np.flatnonzero(steps > 0), np.flatnonzero(steps < 0)
    # A text's end also ends its last word.
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    edges = np.unique(edges[(marks[edges] > 0) & (marks[edges + 1] > 0)])
    starts, ends = np.sort(np.concatenate([starts, edges])), np.sort(np.concatenate([ends, edges]))
    return data, starts, ends, np.searchsorted(starts, rows)


def ngrams(words: np.ndarray, rows: np.ndarray, n: int, whole: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every n words in a row within a text, their rows as `split` gives them, and each one's first word.

    With `whole`, a text of one to n - 1 words has one n-gram, made of all its words.
    """
    sizes = np.diff(rows)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    ends = np.repeat(rows[1:], sizes)
    first = np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    for k in range(n):
        own = np.where(first + k < ends, padded[k : k + len(words)], np.uint64(0)) if whole else padded[k : k + len(words)]
        out = mixed(out * np.uint64(_STEP) + own)
    keep = first + n <= ends
    if whole:
        keep[rows[:-1][(sizes > 0) & (sizes < n)]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[rows], first[keep]
