"""Labelled documents for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from, at most.
SAMPLE_ROWS = 8000


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document falls in one fold of the split by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of every document labelled 0 or 1; the smaller one, if it has both."""
    return (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
            .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)).groupBy("doc_id").agg(F.min("label").alias("label")))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Up to ``rows`` labelled documents in an order that depends on their ids alone.

    Rows without a label or an id are left out. Only the chosen ids, whose
    number is bounded by ``rows``, are broadcast.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows).dropDuplicates(["doc_id"]))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
