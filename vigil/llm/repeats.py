"""Removal of long byte strings that occur more than once in a corpus.

Equal groups of a radix sort that orders suffixes only through their first
``length`` bytes are exactly the repeated strings of that length. Sorting
every suffix would move each byte hundreds of times, so the passes, most
significant digit first, work on ranges of neighbouring windows:

1. Every window (a string of ``length`` bytes) is assigned to the inner piece
   with the smallest hash. The choice depends on the window's bytes alone, so
   equal windows choose equal pieces, and neighbours mostly share one. The
   piece is the first digit. A range of windows about one piece is settled at
   once if the bytes under the whole range repeat, or if its piece does not.
2. Ranges that share their digit but not all their bytes are split into
   smaller ranges, whose digit is the longer string common to their windows.
3. The last pass compares single windows.

Groups of equal ranges are counted and pass on one member, so a passage with a
million copies costs one row in the next pass.

Byte strings tell little about prose that was quoted with other case, spacing or
punctuation, or that is shorter than ``length``. Such passages are found by their
words: of every run of ``words`` words one piece is chosen by its hash, so two
texts that share the run share the piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.blocks import LOWER, NOT_ALNUM, prefix_hash, range_hash, text_blocks, word_hashes
from vigil.llm.storage import stored

#: Windows in a range of the second pass; the last pass takes single ones.
SPLITS = (16, 1)
DOCUMENT = ["doc", "version"]
RANGES = "doc long, version long, at int, lo int, hi int, digit long, whole long, known boolean"


def _spread(length: int) -> int:
    """Pieces that a window chooses from: a power of two that leaves a third of it or more as the piece."""
    return 1 << max(0, (2 * length // 3).bit_length() - 1)


def _ranges(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Chosen piece, first and last window, and both hashes of each range."""
    spread = _spread(length)
    size, sums = length - spread + 1, prefix_hash(data)
    n = len(data) - size + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    value = range_hash(sums, np.arange(n), np.arange(n) + size)
    piece, step = np.arange(n, dtype=np.int32), 1
    while step < spread and step < len(value):
        smaller = value[step:] < value[:-step]
        piece = np.where(smaller, piece[step:], piece[:-step])
        value = np.where(smaller, value[step:], value[:-step])
        step *= 2
    ends = np.repeat(offsets[1:], np.diff(offsets))
    start = np.flatnonzero(np.arange(len(data)) + length <= ends)
    piece = piece[start]
    first = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))[:len(start)]
    last = np.append(first[1:], len(start))[:len(first)] - 1
    at, lo, hi = piece[first].astype(np.int64), start[first], start[last]
    return at, lo, hi, range_hash(sums, at, at + size), _whole(sums, at, lo, hi + length)


def _whole(sums: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of all bytes under a range and of where its piece lies in them."""
    return range_hash(sums, start, end) + (at - start).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _record(*columns) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.bool_()]
    names = [part.split()[0] for part in RANGES.split(", ")]
    return pa.record_batch([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(k)
                            for c, k in zip(columns, kinds)], names=names)


def _first_ranges(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, version = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for row, offsets, data in text_blocks(batch.column(2)):
                at, lo, hi, digit, whole = _ranges(data, offsets, length)
                which = np.searchsorted(offsets, lo, "right") - 1
                begin = offsets[which]
                yield _record(doc[row + which], version[row + which], at - begin, lo - begin, hi - begin, digit, whole,
                              np.zeros(len(at), bool))

    return docs.mapInArrow(find, RANGES)


def _split(ranges: DataFrame, length: int, size: int) -> DataFrame:
    """Ranges of ``size`` windows from rows that also hold the ``bytes`` from window ``base`` on."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            fields = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(7)]
            for row, offsets, data in text_blocks(batch.column(7)):
                doc, version, at, lo, hi, base, known = (f[row:row + len(offsets) - 1] for f in fields)
                shift = offsets[:-1] - base
                # Cuts lie at fixed distances from the piece, and so alike in every copy.
                near, far = (at - hi) // size, (at - lo) // size
                count = far - near + 1
                r = np.repeat(np.arange(len(at)), count)
                k = np.arange(len(r)) - np.repeat(np.cumsum(count) - count, count) + near[r]
                start, end = np.maximum(at[r] - (k + 1) * size + 1, lo[r]), np.minimum(at[r] - k * size, hi[r])
                sums, move = prefix_hash(data), shift[r]
                # The digit covers what all windows of the full cut share, wherever this range is clipped.
                digit = range_hash(sums, at[r] - k * size + move, at[r] - (k + 1) * size + 1 + length + move)
                yield _record(doc[r], version[r], at[r], start, end, digit + k.astype(np.uint64),
                              _whole(sums, at[r] + move, start + move, end + length + move), known[r])

    return ranges.select(*DOCUMENT, "at", "lo", "hi", "base", "known", "bytes").mapInArrow(split, RANGES)


def _settle(ranges: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Covered byte spans, and one range of each kind that must be split further."""
    alike = ranges.groupBy("digit", "whole").agg(
        F.count("*").alias("n"), F.bool_or("known").alias("known"),
        F.min(F.struct(*DOCUMENT, "at", "lo", "hi")).alias("one"))
    # Most ranges are alone with their digit and need not be stored.
    alike = stored(alike.withColumn("kinds", F.count("*").over(Window.partitionBy("digit")))
                   .where("n > 1 OR kinds > 1"), "repeat-groups")
    repeated = alike.where((F.col("n") > 1) | F.col("known")).select("digit", "whole")
    covered = (ranges.where(~F.col("known")).join(repeated, ["digit", "whole"], "left_semi")
               .select(*DOCUMENT, F.col("lo").alias("start"), (F.col("hi") + length).alias("end")))
    unsettled = alike.where("kinds > 1").select("one.*", (F.col("known") | (F.col("n") > 1)).alias("known"))
    return covered, unsettled


def _pieces(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct pieces chosen from each row's runs of ``words`` words."""
    word, first = word_hashes(LOWER[data], offsets, NOT_ALNUM)
    spread = max(1, words // 2)
    n = len(word) - words + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start, reach = np.arange(n + spread - 1), 1
    value = range_hash(prefix_hash(word), start, start + words - spread + 1)
    while reach < spread:
        step = min(reach, spread - reach)
        value, reach = np.minimum(value[step:], value[:-step]), reach + step
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:n]
    inside = np.arange(n) + words <= first[row + 1]
    row, value = row[inside], value[inside]
    new = np.append(True, (value[1:] != value[:-1]) | (row[1:] != row[:-1]))[:len(row)]
    row, value = row[new], value[new]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.append(True, (value[1:] != value[:-1]) | (row[1:] != row[:-1]))[:len(row)]
    return row[new], value[new].view(np.int64)


def sharing_texts(texts: DataFrame, words: int = 51) -> DataFrame:
    """Keys of the rows (key, text) that share a passage of ``words`` words with another row.

    Words are letters and digits, in any case. Every such passage is found; one
    of fewer words may be, if it has more than half of them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy(zero_copy_only=False)
            for first, offsets, data in text_blocks(batch.column(1)):
                row, piece = _pieces(data, offsets, words)
                yield pa.record_batch([pa.array(key[first + row]), pa.array(piece)], names=["key", "piece"])

    # Finding the pieces twice is cheaper than storing them.
    pieces = texts.select("key", "text").mapInArrow(find, "key long, piece long")
    shared = pieces.groupBy("piece").count().where("count > 1").select("piece")
    return pieces.join(shared, "piece", "left_semi").select("key").distinct()


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows are told apart by id and text, so a repeated id does no harm."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("doc"),
                       F.xxhash64(text).alias("version"), text.alias("text"), F.col("doc_id").cast("long"))


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc, version, start, end) of bytes under a ``length``-byte string that also starts elsewhere.

    Spans may overlap. Strings are judged on the texts as they are given.
    """
    keyed = _keyed(docs)
    ranges = stored(_first_ranges(keyed.select(*DOCUMENT, "text"), length), "repeat-ranges")
    covered, unsettled = _settle(ranges, length)
    found = [covered]
    inside = (unsettled.join(keyed.select(*DOCUMENT, "text").dropDuplicates(DOCUMENT), DOCUMENT)
              .withColumn("bytes", F.expr(f"substring(encode(text, 'UTF-8'), lo + 1, hi - lo + {length})"))
              .withColumn("base", F.col("lo")).drop("text"))
    inside = stored(inside, "repeat-texts")
    rest = inside
    for size in SPLITS:
        ranges = stored(_split(rest, length, size), "repeat-ranges")
        covered, unsettled = _settle(ranges, length)
        found.append(covered)
        rest = unsettled.join(inside.select(*DOCUMENT, "at", "base", "bytes"), [*DOCUMENT, "at"])
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def remove_repeats(docs: DataFrame, length: int = 400, words: int = 51) -> DataFrame:
    """Cut every byte under a repeated ``length``-byte string out of every text.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed
    ``spans`` (maximal runs, as flat start and end offsets), the ``kept``
    bytes, and whether it has a passage of ``words`` words that is ``shared``
    with another row (see ``sharing_texts``), removed or not.

    Matches never cross texts; all copies are cut, so a text whose every part
    occurs elsewhere ends up empty. A null text counts as empty, repeated rows
    are copies of each other, an empty table gives no rows.
    """
    key = F.xxhash64(*DOCUMENT).alias("key")
    keyed = _keyed(docs).select(key, "doc_id", "text")
    sharing = stored(sharing_texts(keyed, words), "sharing-texts").withColumn("shared", F.lit(True))
    found = (repeated_spans(docs, length).select(key, F.struct("start", "end").alias("span"))
             .unionByName(sharing, allowMissingColumns=True))
    spans = found.groupBy("key").agg(F.collect_set("span").alias("spans"), F.bool_or("shared").alias("shared"))
    joined = keyed.join(spans, "key", "left").select(
        "doc_id", "text", F.col("spans.start").alias("start"), F.col("spans.end").alias("end"),
        F.coalesce("shared", F.lit(False)).alias("shared"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, start, end, shared in zip(*(batch.column(i) for i in range(5))):
                data, runs = text.as_py().encode(), []
                if start.is_valid:
                    for a, b in sorted(zip(start.as_py(), end.as_py())):
                        if runs and a <= runs[-1]:
                            runs[-1] = max(runs[-1], b)
                        else:
                            runs += [a, b]
                edges = [0, *runs, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id.as_py(), len(data), runs, kept, shared.as_py()))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.bool_()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "n_bytes", "spans", "kept", "shared"])

    return joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<long>, kept binary, shared boolean")
