"""Stretches of a text that repeat with a fixed period, counted in words, and the text with each repeat taken once.

A run is a stretch of at least `least` words, and of at least two periods, in which words `period`
apart are the same. No neighbouring word continues it, and no smaller period fits it.

Words are read once, in order. A word that stood earlier in the text, after the same words as now,
puts the lag between the two places on the list of active diagonals. Every following word lengthens
the match of each active lag or ends it; a lag that ends after enough matches is a run.

Words are separated by ASCII white space and compared exactly. Null and empty texts have no words, no
runs and an empty collapsed text. The time for a text of n words grows as n log n, whatever repeats in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from salesforge.llm.batches import column_function
from salesforge.llm.words import mixed, spans

LEAST_WORDS = 12
_INSIDE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def earlier_occurrences(words: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a place and a lag: the word there, and those before it, stood so many words earlier in the same text.
    Where the same lag holds for words in a row, only the first is given.

    `words` are numbers, `texts` tells which text each word is from. A run with lag q has at least
    max(q, least - q) matches in a row, so a lag between g and 2g counts only where g words in a row
    agree, which is rare in prose. Where they agree at more than two such lags, these words are
    periodic themselves, and the nearest and the farthest of the lags are enough to find every run.
    """
    size, count = max(1, least // 2), len(words)
    place = np.arange(count) - np.searchsorted(texts, texts)
    single = mixed(words.astype(np.uint64) * _STEP + texts.astype(np.uint64) + np.uint64(1))
    grams = single.copy()
    for k in range(1, size):
        grams[k:] = mixed(grams[k:] * _STEP + single[: count - k])
    grams[place < size - 1] = 0
    found = []
    for lag in range(1, 2 * size):
        at = np.flatnonzero((grams[lag:] == grams[:-lag]) & (grams[lag:] != 0)) + lag
        found.append((at, np.full(len(at), lag)))
    at = np.flatnonzero(grams)
    while len(at):
        order = np.argsort(grams[at], kind="stable")
        changes = np.diff(grams[at[order]]) != 0
        group = np.concatenate([[0], np.cumsum(changes)])
        repeated = (np.bincount(group) > 1)[group]
        places, group = at[order[repeated]], group[repeated]
        if size > least // 2:
            keys = group * 4 * count + places
            near = np.searchsorted(keys, keys - size, "right") - 1
            far = np.searchsorted(keys, keys - 2 * size + 1)
            known = np.flatnonzero((far <= near) & (near >= 0))
            for other in (near, far):
                found.append((places[known], places[known] - places[other[known]]))
        # The words in a row of the next round are two of this one, one after the other.
        at = np.sort(places)
        held = np.zeros(count, np.uint64)
        held[at] = grams[at]
        at = at[(place[at] >= 2 * size - 1)]
        at = at[held[at - size] != 0]
        grams[at] = mixed(held[at] * _STEP + held[at - size])
        size *= 2
    places, lags = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((places, lags))
    places, lags = places[order], lags[order]
    # Where the word before has the same lag, the diagonal is active already.
    begins = np.ones(len(places), bool)
    begins[1:] = (np.diff(places) > 1) | (np.diff(lags) > 0) | (np.diff(places) < 0)
    return places[begins], lags[begins]


def find_runs(words: list[int], occurrences: list[tuple[int, int]], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of one text, by start and then period.

    `occurrences` are the places and lags of earlier occurrences, in order of place.
    """
    found = []
    active: dict[int, int] = {}  # lag: the first word of its match
    at = following = 0
    while active or following < len(occurrences):
        if not active:
            at = occurrences[following][0]
        ended = [lag for lag in active if at == len(words) or words[at] != words[at - lag]]
        for lag in ended:
            start = active[lag] - lag
            smaller = any(other < lag and first - other <= start for other, first in active.items())
            if at - active[lag] >= lag and at - start >= least and not smaller:
                found.append((start, at - start, lag))
        for lag in ended:
            del active[lag]
        while following < len(occurrences) and occurrences[following][0] == at:
            lag = occurrences[following][1]
            following += 1
            # A multiple of an active lag, inside the same stretch, has a smaller period.
            inside = any(lag % other == 0 and at - lag >= first - other for other, first in active.items())
            if lag not in active and not inside:
                first = at + 1
                while first > lag and words[first - 1] == words[first - 1 - lag]:
                    first -= 1
                if first <= at:
                    active[lag] = first
        at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def periodic_runs(text: Column, least: int = LEAST_WORDS) -> Column:
    """The runs of a text, by start and then period, and the text without the words of a run after its first period."""
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def work(texts: pa.Array) -> pa.Array:
        data, starts, ends, rows = spans(texts, _INSIDE)
        raw, known = data.tobytes(), {}
        pieces = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        words = np.array([known.setdefault(piece, len(known)) for piece in pieces], np.int64)
        places, lags = earlier_occurrences(words, np.repeat(np.arange(len(texts)), np.diff(rows)), least)
        order = np.lexsort((lags, places))
        places, lags = places[order], lags[order]
        edges = np.searchsorted(places, rows)
        runs, collapsed = [], []
        for number, (low, high) in enumerate(zip(rows.tolist(), rows[1:].tolist())):
            own = slice(edges[number], edges[number + 1])
            occurrences = list(zip((places[own] - low).tolist(), lags[own].tolist()))
            runs.append(find_runs(words[low:high].tolist(), occurrences, least) if occurrences else [])
            kept = pieces[low:high]
            if runs[-1]:
                keep = np.ones(high - low, bool)
                for start, length, period in runs[-1]:
                    keep[start + period : start + length] = False
                kept = [kept[i] for i in np.flatnonzero(keep)]
            collapsed.append(b" ".join(kept))
        flat = [x for own in runs for x in own]
        offsets = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
        columns = [pa.array([x[i] for x in flat], pa.int64()) for i in range(3)]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(run)))
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return column_function(lambda: work, RUNS)(text)
