"""Groups of near-duplicate documents by SetSketch registers.

Each document is a set of word shingles. Each register of its sketch keeps the
smallest of the shingles' hash values on an exponential scale, so sketches of
two parts merge into that of the whole by taking the larger registers, and two
sketches agree in a register about as often as the sets overlap. Documents
that agree in a band of registers become candidates; the likelihood of the
registers compared estimates their similarity; what may pass is confirmed on
the full shingle sets.

Within a band's bucket, documents are compared with one leader first, which
joins large groups without comparing all their members. The leader is the most
typical text, whatever its id. Where members are still apart, they form a group
around such a text, its centre. In a small group, all that are apart
are compared. In a large one, most texts are edits of the centre, and two of them
can only be linked if they share enough of their differences from it. So only
those are compared that share one of the first few differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.blocks import LOWER, WHITE_SPACE, mix, text_blocks, word_hashes
from vigil.llm.components import connect
from vigil.llm.storage import stored

#: Four registers of two bytes make a band. At a similarity of 0.8, all bands miss once in ten million pairs.
REGISTERS, ROWS = 120, 4
#: Ratio of neighbouring register values, and the largest value told apart from "no shingle".
RATIO, LARGEST = 1.001, 20.0
#: The estimate's standard error is 0.04 near the threshold; candidates this far below it are not confirmed.
MARGIN = 0.2
#: Groups of up to so many documents compare all members that are apart.
SMALL_GROUP = 32

_seeds = mix(np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = (_seeds[:REGISTERS] >> np.uint64(32) | np.uint64(1)).astype(np.uint32), _seeds[REGISTERS:].astype(np.uint32)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row; a shorter text is one shingle."""
    hashes, first = word_hashes(LOWER[data], offsets, WHITE_SPACE)
    joined = hashes.copy()
    for k in range(1, words):
        after = hashes[k:]
        joined[:len(after)] = mix(joined[:len(after)] * np.uint64(0x9E3779B97F4A7C15) + after)
    found = []
    for a, b in zip(first, first[1:]):
        if b - a < words:
            # Chained with another factor than full shingles, so that the two never meet.
            found.append(reduce(lambda x, y: mix(x * np.uint64(0xC2B2AE3D27D4EB4F) + y), hashes[a:b, None],
                                np.ones(1, np.uint64)) if b > a else hashes[:0])
            continue
        part = np.sort(joined[a:b - words + 1])
        found.append(part[np.append(True, part[1:] != part[:-1])])
    return found


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set; none may be empty. Larger registers mean smaller hash values."""
    begin = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), REGISTERS), np.uint32)
    for i in range(REGISTERS):
        least[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], begin)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(1 + np.log(LARGEST / exponential) / np.log(RATIO), 0, 65535).astype(np.uint16)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair, from equal, larger and smaller registers and both set sizes."""
    grid = np.linspace(0.005, 0.995, 199)
    equal, more, less = ((op(a, b)).sum(1)[:, None] for op in (np.equal, np.greater, np.less))
    share = (size_a / (size_a + size_b))[:, None]
    only_a, only_b = (s * (1 + grid) - grid for s in (share, 1 - share))
    chance = equal * np.log(grid) + more * np.log(np.maximum(only_a, 1e-9)) + less * np.log(np.maximum(only_b, 1e-9))
    # Sets of different sizes can't overlap more than the smaller one allows.
    return grid[np.where(np.minimum(only_a, only_b) > -0.005, chance, -np.inf).argmax(1)]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                sets = shingles(data, offsets, words)
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                registers = [b""] * len(sets)
                if len(full):
                    for i, line in zip(full, sketch([sets[i] for i in full])):
                        registers[i] = line.tobytes()
                digests = np.array([[s.sum(), mix(s).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.record_batch([batch.column(0).slice(row, len(sets)), pa.array(size), pa.array(digests[:, 0]),
                                       pa.array(digests[:, 1]), pa.array(registers, pa.binary())],
                                      names=["doc", "size", "digest", "check", "registers"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("string"))
            .mapInArrow(build, "doc long, size long, digest long, check long, registers binary"))


def _promising(pairs: DataFrame, sketches: DataFrame, least: float) -> DataFrame:
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = (batch.column(i).to_numpy() for i in (2, 3))
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS) for i in (4, 5))
            if len(batch):
                likely = np.concatenate([estimate(*(x[i:i + 1000] for x in (a, b, size_a, size_b))) for i in range(0, len(a), 1000)])
                yield batch.select([0, 1]).filter(pa.array(likely >= least))

    side = lambda s: sketches.select(*(F.col(c).alias(f"{n}{s}") for c, n in (("doc", ""), ("size", "size_"), ("registers", "r_"))))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "size_a", "size_b", "r_a", "r_b")
            .mapInArrow(judge, "a long, b long"))


def _with_text(rows: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """Add the text of the document that column ``key`` names."""
    return rows.join(docs.select(F.col("doc_id").cast("long").alias(key), F.col("text").cast("string").alias(f"text_{key}")), key)


def _beside(batch: pa.RecordBatch, key: int, text: int, other: int, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Place and shingles of each row's ``text``, with those of its ``other`` text, read once for neighbours with one ``key``."""
    ids, last, known = batch.column(key).to_pylist(), None, None
    for row, offsets, data in text_blocks(batch.column(text)):
        for i, own in enumerate(shingles(data, offsets, words), row):
            if known is None or ids[i] != last:
                (_, at, centre), = text_blocks(batch.column(other).slice(i, 1))
                last, known = ids[i], shingles(centre, at, words)[0]
            yield i, own, known


def _confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap enough. ``b`` is the leader that many pairs share."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, own, leader in _beside(batch, 1, 2, 3, words):
                both = len(np.intersect1d(own, leader, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(own) + len(leader) - both)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return (_with_text(_with_text(pairs, docs, "a"), docs, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(compare, "a long, b long"))


def first_differences(own: np.ndarray, centre: np.ndarray, common: np.ndarray, near: bool, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Differences of a set from its group's centre by which its links are found, and the number of all.

    Let two sets have x and y differences from the centre, and p and q shingles.
    They are linked only if they differ in at most t * (p + q) shingles, with
    t = (100 - percent) / (100 + percent), so they share (x + y - t * (p + q)) / 2
    differences or more. If both list theirs in one order, a shared one is among
    the first few of each. Any order will do; few sets meet by chance if the
    differences that are ``common`` in the group, listed from rare to frequent,
    come last, and other shingles of the centre just before them. The first list is
    for meeting a set that is not linked with the centre and, unless this one is
    ``near``, has no fewer differences. The second is for a set that is not near,
    to be met so.
    """
    order = np.concatenate([np.setdiff1d(own, centre, assume_unique=True), np.setdiff1d(centre, own, assume_unique=True)])
    order = np.concatenate([order[~np.isin(order, common)], common[np.isin(common, order)]])
    n, rest = len(order), 100 - percent
    # The other is more than t * (q + size of the centre) away from the centre.
    shared = (n * (100 + percent) + rest * (len(centre) - len(own))) // (2 * (100 + percent)) + 1
    if not near:
        shared = max(shared, n - len(own) * rest // (2 * percent))
    return order[:max(0, n - shared + 1)], order[:0 if near else len(own) * rest // percent + 1], n


def _common(members: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(centre, common): differences from the centre that several of a few members have, from rare to frequent."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.setxor1d(own, centre, assume_unique=True).view(np.int64) for _, own, centre in _beside(batch, 0, 1, 2, words)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["centre", "shingles"])

    few = members.withColumn("place", F.row_number().over(Window.partitionBy("centre").orderBy(F.xxhash64("doc"), "doc"))).where(
        F.col("place") <= SMALL_GROUP)
    return (_with_text(_with_text(few, docs, "doc"), docs, "centre").select("centre", "text_doc", "text_centre").mapInArrow(spread, "centre long, shingles array<long>").select("centre", F.explode("shingles").alias("shingle"))
            .groupBy("centre", "shingle").agg(F.count("*").alias("n")).where("n > 1")
            .groupBy("centre").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).getField("shingle").alias("common")))


def _sharing(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of a group's members that are apart and share one of their first differences from the centre."""

    def list_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, found, last, common = batch.column(4).to_pylist(), [], None, None
            for i, own, centre in _beside(batch, 0, 5, 6, words):
                if centre is not last:
                    last, common = centre, np.array(batch.column(7)[i].as_py() or [], np.int64).view(np.uint64)
                found.append(first_differences(own, centre, common, near[i], percent))
            meeting, met = (pa.array([f[k].view(np.int64) for f in found], pa.list_(pa.int64())) for k in (0, 1))
            yield pa.record_batch([*batch.columns[:5], pa.array([f[2] for f in found], pa.int64()), meeting, met],
                                  names=["centre", "doc", "n", "component", "near", "away", "meeting", "met"])

    listed = stored(_with_text(_with_text(members, docs, "doc"), docs, "centre").join(_common(members, docs, words), "centre", "left")
                    .select("centre", "doc", "n", "component", "near", "text_doc", "text_centre", "common")
                    .mapInArrow(list_differences, "centre long, doc long, n long, component long, near boolean, away long, "
                                                  "meeting array<long>, met array<long>"), "differences")
    one = listed.select("centre", "doc", "n", "component", "near", "away", F.explode("meeting").alias("shingle"))
    other = listed.select("centre", *(F.col(c).alias(f"other_{c}") for c in ("doc", "n", "component", "away")), F.explode("met").alias("shingle"))
    differ = (100 + percent) * F.abs(F.col("away") - F.col("other_away")) <= (100 - percent) * (F.col("n") + F.col("other_n"))
    return (one.join(other, ["centre", "shingle"])
            .where((F.col("component") != F.col("other_component")) & (F.col("near") | (F.col("away") <= F.col("other_away"))) & differ)
            .select(F.greatest("doc", "other_doc").alias("a"), F.least("doc", "other_doc").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row.

    Documents are linked when the sizes of their sets' intersection and union
    stand at ``percent`` to 100 or closer; a component is named by its
    smallest doc_id. A null text or one without words has no shingle and stays
    alone; a text of fewer than ``words`` words is one shingle. Rows that
    repeat an id must repeat its text. A null id keeps a null component unless
    its set equals another document's. An empty table gives no rows.
    """
    sketches = stored(_sketches(docs, words), "sketches")
    same = ["size", "digest", "check"]
    # Equal sets are one class, so a text with a million copies is compared once.
    classes = stored(sketches.where("size > 0").groupBy(*same).agg(
        F.min("doc").alias("doc"), F.first("registers").alias("registers")), "classes")
    bands = F.array(*(F.xxhash64(F.lit(k), F.expr(f"substring(registers, {2 * ROWS * k + 1}, {2 * ROWS})"))
                      for k in range(REGISTERS // ROWS)))
    entries = classes.where("doc IS NOT NULL").select("doc", F.col("size").alias("n"), F.explode(bands).alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    buckets = stored(entries.join(shared, "band"), "buckets")
    texts = docs.join(buckets.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = stored(texts.select("doc_id", "text"), "candidate-texts")

    found = tried = components = None

    def compare(pairs: DataFrame) -> None:
        nonlocal found, tried, components
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "candidates")
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tried = both if tried is None else tried.unionByName(both)
        links = stored(_confirmed(stored(_promising(pairs, classes, percent / 100 - MARGIN), "promising"),
                                  texts, words, percent), "links")
        if links.limit(1).count():
            found = links if found is None else found.unionByName(links)
            components = connect(found)

    def placed(members: DataFrame) -> DataFrame:
        if components is None:
            return members.withColumn("component", F.col("doc"))
        return (members.join(components.select(F.col("node").alias("doc"), F.col("component").alias("known")), "doc", "left")
                .withColumn("component", F.coalesce("known", "doc")).drop("known"))

    def around(groups: DataFrame) -> DataFrame:
        """Tell which members are ``near``, which is in the component of their group's centre."""
        home = placed(groups.select(F.col("centre").alias("doc")).distinct()).select(F.col("doc").alias("centre"), F.col("component").alias("home"))
        return placed(groups).join(home, "centre").select("centre", "doc", "n", "component", (F.col("component") == F.col("home")).alias("near"))

    # Sets whose sizes differ too much can't overlap enough.
    alike = 100 * F.least("n", "size") >= percent * F.greatest("n", "size")
    # A text is typical if it shares many and large buckets; each edit takes it out of some. The most typical one leads.
    typical = buckets.groupBy("doc").agg((-F.sum("members")).alias("rank"))
    leaders = buckets.join(typical, "doc").groupBy("band").agg(F.min(F.struct("rank", "doc", "n")).alias("first")).select(
        "band", "first.rank", F.col("first.doc").alias("leader"), F.col("first.n").alias("size"))
    led = stored(buckets.join(leaders, "band").select("band", "doc", "n", "rank", "leader", "size"), "leaders")
    # One leader each joins most of a large group.
    compare(led.where((F.col("doc") != F.col("leader")) & alike)
            .groupBy(F.col("doc").alias("a")).agg(F.min(F.struct("rank", "leader")).getField("leader").alias("b")))

    # Buckets where members are still apart form a group around the most typical text that any of them has met.
    best = led.groupBy("doc").agg(F.min(F.struct("rank", "leader")).alias("best"))
    apart = (placed(led.select("band", "doc")).join(best, "doc").groupBy("band")
             .agg(F.min("best").getField("leader").alias("centre"), F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least != most").select("band", "centre"))
    groups = stored(led.join(apart, "band").select("centre", "doc", "n").distinct(), "groups")
    compare(around(groups).where(~F.col("near")).select(F.col("doc").alias("a"), F.col("centre").alias("b")))

    groups = around(groups)
    sizes = groups.groupBy("centre").agg(F.count("*").alias("members"), F.min("component").alias("least"),
                                         F.max("component").alias("most")).where("least != most").select("centre", "members")
    groups = stored(groups.join(sizes, "centre"), "groups")
    small = groups.where(F.col("members") <= SMALL_GROUP)
    others = small.select("centre", F.col("doc").alias("other"), F.col("n").alias("size"), F.col("component").alias("other_component"))
    pairs = (small.join(others, "centre").where((F.col("doc") > F.col("other")) & (F.col("component") != F.col("other_component")) & alike)
             .select(F.col("doc").alias("a"), F.col("other").alias("b")))
    large = groups.where(F.col("members") > SMALL_GROUP).drop("members")
    compare(pairs.unionByName(_sharing(large, texts, words, percent)).distinct())

    classes = classes.select(*same, "doc")
    if components is not None:
        classes = classes.join(components, classes.doc == components.node, "left").select(
            *same, F.coalesce("component", "doc").alias("doc"))
    return (sketches.join(classes.withColumnRenamed("doc", "component_id"), same, "left")
            .select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc").alias("component_id")))
