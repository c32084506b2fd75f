"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model gives each document a worth, so that the chance of one
being preferred to another is the logistic function of their difference. The
worth is linear in a few measures of the text, which makes the fit a logistic
loss on feature differences. The cut between good and poor is a quantile of
the worths. Both come from all labelled documents; Spark adds up what the fit
needs, so the driver only sees sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.blocks import WHITE_SPACE, text_blocks, word_hashes
from vigil.llm.storage import stored
from vigil.llm.training import known_labels

FEATURES = ("log words", "word length", "capitals", "digits", "punctuation", "sentence marks", "line ends",
            "repeated words", "lone marks", "distinct words")

#: Documents of the rarer label in a group, about, and how many of the other label each document meets.
DEALT, PARTNERS = 50, 8

_BYTE = np.arange(256)
_CLASSES = [np.isin(_BYTE, np.frombuffer(chars, np.uint8)) for chars in (
    bytes(range(65, 91)), bytes(range(48, 58)), b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b".,;?", b"\n")]


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text, as shares where that makes sense."""
    words, first = word_hashes(data, offsets, WHITE_SPACE)
    count, size = np.diff(first), np.diff(offsets)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[at])

    row = np.repeat(np.arange(len(count)), count)
    again = np.append(False, words[1:] == words[:-1]) & np.append(False, row[1:] == row[:-1])
    order = np.lexsort((words, row))
    new = np.append(True, (np.diff(words[order]) != 0) | (np.diff(row[order]) != 0))[:len(words)]
    mark = ~np.isin(data, np.frombuffer(b" \n\t\r", np.uint8)) & _CLASSES[2][data]
    space = np.append(True, WHITE_SPACE[data])
    lone = mark & space[:-1] & np.append(space[2:], True)[:len(data)]
    n, m = np.maximum(count, 1), np.maximum(size, 1)
    return np.stack([np.log1p(count), size / n, *(total(c[data], offsets) / m for c in _CLASSES), total(again, first) / n,
                     total(lone, offsets) / n, total(new, first) / n], 1)


@dataclass
class Ranking:
    """Worth of a text: weighted measures, capped where training saw no more, less ``cut``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def worth(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights - self.cut

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worth(x), -30, 30)))


def _sums(deals: DataFrame, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean log likelihood over all pairs."""
    n = len(FEATURES)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + n + n * n)
        for batch in batches:
            for sides in zip(*(batch.column(i) for i in (0, 1))):
                good, poor = (np.clip((side.values.to_numpy().reshape(-1, n) - model.mean) / model.scale, -8, 8) for side in sides)
                if len(good) and len(poor):
                    i = np.arange(max(len(good), len(poor)))
                    for shift in range(PARTNERS):
                        difference = good[i % len(good)] - poor[(i + shift) % len(poor)]
                        miss = 1 / (1 + np.exp(np.clip(difference @ model.weights, -30, 30)))
                        curved = difference.T @ (difference * (miss * (1 - miss))[:, None])
                        total += np.concatenate([[len(i)], difference.T @ miss, curved.ravel()])
        yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    found = deals.mapInArrow(add, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")
    total = found["value"].to_numpy() if len(found) else np.zeros(1 + n + n * n)
    pairs = max(total[0], 1)
    return total[1:1 + n] / pairs, total[1 + n:].reshape(n, n) / pairs


def fit(measured: DataFrame, rounds: int = 8) -> Ranking:
    """Learn weights from pairs of a good and a poor document, then set the cut.

    ``measured`` holds (doc_id, label, x) of all labelled documents. They are
    dealt into small groups, in which each meets some of the other label.
    Without both kinds of label nothing can be compared: all texts score 0.5.
    """
    n = len(FEATURES)
    measured = stored(measured, "measures")
    seen = measured.agg(F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") == 0).alias("poor"),
                        *(f(F.col("x")[i]).alias(f"{name}{i}") for name, f in (("mean", F.avg), ("scale", F.stddev_pop)) for i in range(n))).first()
    mean, scale = (np.array([seen[f"{name}{i}"] or 0.0 for i in range(n)]) for name in ("mean", "scale"))
    model = Ranking(mean, scale + 1e-6, np.zeros(n))
    if not seen["good"] or not seen["poor"]:
        return model
    groups = max(1, min(seen["good"], seen["poor"]) // DEALT)
    side = lambda label: F.flatten(F.sort_array(F.collect_list(F.when(F.col("label") == label, F.struct("doc_id", "x"))))["x"])
    deals = stored(measured.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("deal"))
                   .agg(side(1).alias("good"), side(0).alias("poor")).drop("deal"), "deals")
    for _ in range(rounds):
        gradient, curvature = _sums(deals, model)
        step = np.linalg.solve(curvature + 0.001 * np.eye(n), gradient - 0.001 * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-3:
            break

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, n)
            yield pa.record_batch([batch.column(0), pa.array(model.worth(x))], names=["label", "worth"])

    model.cut = quantile_cut(measured.select("label", "x").mapInArrow(judge, "label int, worth double"))
    return model


def quantile_cut(worths: DataFrame) -> float:
    """The worth that separates the labels of all (label, worth) rows with fewest errors.

    Errors are counted within narrow bins of worth, on top of those in all lower bins.
    """
    steps = stored(worths.groupBy("worth").agg(F.sum(2 * F.col("label") - 1).alias("more"))
                   .withColumn("bin", F.floor(F.col("worth") * 100)), "worths")
    bins = steps.groupBy("bin").agg(F.sum("more").alias("all"))
    below = bins.select("bin", (F.sum("all").over(Window.orderBy("bin")) - F.col("all")).alias("below"))
    errors = F.col("below") + F.sum("more").over(Window.partitionBy("bin").orderBy("worth"))
    # Errors are counted from those of a cut below all documents; of equal cuts the highest is taken.
    fewest, last = steps.join(below, "bin").select(errors.alias("errors"), "worth").agg(
        F.min(F.struct("errors", -F.col("worth")))).first()[0]
    if fewest > 0:
        return steps.agg(F.min("worth")).first()[0]
    above = steps.where(F.col("worth") > -last).agg(F.min("worth")).first()[0]
    return -last if above is None else (above - last) / 2


def _measured(docs: DataFrame, label: list[str]) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                part = batch.slice(row, len(offsets) - 1)
                yield pa.record_batch([part.column(0), *part.columns[2:], pa.array(list(measures(data, offsets)))],
                                      names=["doc_id", *label, "x"])

    schema = "doc_id long, " + "".join(f"{c} int, " for c in label) + "x array<double>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *label).mapInArrow(measure, schema)


def train_on(labelled: DataFrame) -> Ranking:
    """Fit to all (doc_id, text, label) rows; label 1 is good."""
    return fit(_measured(labelled, ["label"]))


def train_on_labels(docs: DataFrame, labels: DataFrame, label: str) -> Ranking:
    """Fit to all documents with a label of 0 or 1 in ``labels``. Only their measures are joined, not their texts."""
    return fit(_measured(docs, []).join(known_labels(labels, label), "doc_id").select("doc_id", "label", "x"))


def score_texts(docs: DataFrame, model: Ranking) -> DataFrame:
    """(doc_id, score) of every row's whole text: 0.5 at the cut, higher is better.

    A null text scores as an empty one, repeated rows alike; an empty table
    gives no rows.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)] + [model.score(measures(data, offsets)) for _, offsets, data in text_blocks(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(scores))], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id long, score double"))


def keep_good(docs: DataFrame, model: Ranking, least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [np.zeros(0, bool)] + [model.score(measures(data, offsets)) >= least
                                          for _, offsets, data in text_blocks(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate(good)))

    return docs.mapInArrow(keep, docs.schema)
