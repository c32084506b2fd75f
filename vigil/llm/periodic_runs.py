"""Runs of words that repeat with a fixed period, such as a phrase said again and again.

A run is a stretch of words with smallest period q, at least ``shortest`` words
and two periods long, that can't be extended. Words q apart agree all along it,
so in at least max(shortest - q, q) places in a row: the overlap that every run
of that period guarantees. The search takes the periods in ranges, each with its
least overlap, and in each range

1. indexes the k-grams, with k half the overlap, so that a run is sure to hold
   one that starts at a multiple of k;
2. pairs each such seed with its occurrences one period of the range later;
3. keeps, per lag, how far the matches reach, so that seeds inside a stretch
   already covered at their lag are not extended again, and extends the rest
   both ways.

Seeds inside a run of a short period are passed over, as there all longer
periods are multiples of it. That keeps the pairs proportional to the text,
also where one word fills all of it. Many short texts are searched at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.blocks import WHITE_SPACE, mix, prefix_hash, range_hash, text_blocks, word_spans

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _agreeing(sums: np.ndarray, at: np.ndarray, lag: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, or before it if ``step`` is -1, equal those ``lag`` later; at most ``room``."""
    low, high = np.zeros_like(room), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        start, end = (at, at + middle) if step > 0 else (at - middle, at)
        same = range_hash(sums, start, end) == range_hash(sums, start + lag, end + lag)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def _pairs(sums: np.ndarray, size: int, least: int, most: int, passed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of ``size`` words and the lags, from ``least`` to ``most``, at which they occur again."""
    n = len(sums) - 1
    place = np.arange(n - size + 1)
    _, gram, count = np.unique(range_hash(sums, place, place + size), return_inverse=True, return_counts=True)
    index = np.sort(gram * (n + 1) + place)
    seed = place[::size]
    seed = seed[(count[gram[seed]] > 1) & ~passed[seed]]
    base = gram[seed] * (n + 1)
    first = np.searchsorted(index, base + np.minimum(seed + least, n))
    found = np.searchsorted(index, base + np.minimum(seed + most, n), "right") - first
    nth = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
    at = np.repeat(seed, found)
    return at, index[np.repeat(first, found) + nth] % (n + 1) - at


def _stretches(sums: np.ndarray, at: np.ndarray, lag: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the longest stretches around seeds that occur again ``lag`` later."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    # Seeds side by side at one lag lie in one stretch: the first is extended backwards, the last forwards.
    covered = np.zeros(len(at) + 1, bool)
    covered[1:-1] = (lag[1:] == lag[:-1]) & (at[1:] == at[:-1] + size)
    first, last, lag = at[~covered[:-1]], at[~covered[1:]], lag[~covered[:-1]]
    start = first - _agreeing(sums, first, lag, first, -1)
    end = last + size + _agreeing(sums, last + size, lag, len(sums) - 1 - lag - last - size, 1)
    return start, end + lag, lag


def find_runs(words: np.ndarray, lengths: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Rows of (start, end, period), by start, then period, of all runs in ``words``.

    ``words`` holds one number per word, equal for equal words, of texts with
    ``lengths`` words. Each text must end with a number that occurs nowhere
    else and counts in its length; so no run leaves its text.
    """
    home, runs = np.arange(len(words)), np.zeros((0, 3), np.int64)
    least, most, overlap = 1, shortest - 1, (shortest + 1) // 2
    while True:
        long_enough = lengths > max(shortest, 2 * least)
        kept = np.repeat(long_enough, lengths)
        words, home, lengths = words[kept], home[kept], lengths[long_enough]
        if not len(words):
            break
        size = (overlap + 1) // 2
        reach = np.zeros(len(words) + 1, np.int64)
        known = runs[(runs[:, 2] <= size) & np.isin(runs[:, 0], home)]
        begin = np.searchsorted(home, known[:, 0])
        np.maximum.at(reach, begin, begin + known[:, 1] - known[:, 0])
        passed = np.maximum.accumulate(reach)[:-1] >= np.arange(len(words)) + most + size
        sums = prefix_hash(words)
        at, lag = _pairs(sums, size, least, most, passed)
        if len(at):
            start, end, period = _stretches(sums, at, lag, size)
            whole = end - start >= np.maximum(shortest, 2 * period)
            begin = home[start[whole]]
            runs = np.concatenate([runs, np.stack([begin, begin + (end - start)[whole], period[whole]], 1)])
        least, most, overlap = most + 1, 2 * most + 1, most + 1
    # A stretch found with several periods has the smallest; the others are multiples of it.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    before = np.append(0, np.cumsum(kept))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # The byte after a word that another kept one follows in its text is white space and becomes the blank.
    follows = kept & (before[1:] < before[first[1:]][row])
    data, inside = data.copy(), np.zeros(len(data) + 1, np.int8)
    data[ends[follows]] = 32
    np.add.at(inside, starts[kept], 1)
    np.add.at(inside, (ends + follows)[kept], -1)
    size = np.append(0, np.cumsum(np.where(kept, ends + follows - starts, 0)))
    out = data[np.cumsum(inside[:-1]) > 0]
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(size[first].astype(np.int32)), pa.py_buffer(out)])


def _search(offsets: np.ndarray, data: np.ndarray, shortest: int) -> tuple[pa.Array, ...]:
    starts, ends, first = word_spans(data, offsets, WHITE_SPACE)
    rows = len(offsets) - 1
    counts = np.diff(first)
    # Between texts stands a number that no word has.
    place = np.arange(len(starts)) + np.repeat(np.arange(rows), counts)
    words = mix(np.arange(len(starts) + rows, dtype=np.uint64) + np.uint64(1 << 63))
    words[place] = range_hash(prefix_hash(data), starts, ends)
    runs = find_runs(words, counts + 1, shortest)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped)[place] == 0
    begin = first + np.arange(rows + 1)
    edges = np.searchsorted(runs[:, 0], begin)
    start = runs[:, 0] - np.repeat(begin[:-1], np.diff(edges))
    items = pa.StructArray.from_arrays([pa.array(c) for c in (start, runs[:, 1] - runs[:, 0], runs[:, 2])],
                                       ["start", "length", "period"])
    return pa.array(counts), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), items), _kept_text(data, starts, ends, kept, first)


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find every periodic run of each text and the text with one period of each left.

    Words are parted by ASCII white space and numbered from 0. Returns
    ``doc_id``, ``n_words``, the ``runs`` as (start, length, period) by start,
    then period, and ``collapsed``: the words outside runs and in the first
    period of those that hold them, joined by single blanks. A null, empty or
    blank text has no words and collapses to an empty one. Repeated rows are
    judged one by one, other columns are dropped, an empty table gives no rows.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                found = _search(offsets, data, shortest)
                yield pa.record_batch([batch.column(0).slice(row, len(offsets) - 1), *found],
                                      names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, SCHEMA)
