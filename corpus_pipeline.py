"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps; the last returns packed pieces. ``run`` applies them all, with a written
table between stages, so a failure costs one stage and no lineage grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import decontamination, near_duplicates, packing, personal_data, quality
from vigil.llm.jobs import read, tokenizer_file
from vigil.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that rank below the cut between good and poor texts."""
    ranking = quality.train_on_labels(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "quality")
    return quality.keep_good(docs, ranking)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id.

    Rows are told apart by a stored key, as ids may repeat or be missing. Texts
    without words are in no group; of these, a row repeated with its id counts once.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    grouped = (F.col("n_shingles") > 0) | F.col("doc_id").isNull()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id", F.xxhash64("text").alias("version")).join(groups, "_row")
            .groupBy(F.when(grouped, F.col("component_id")).alias("group"), F.when(~grouped, F.col("doc_id")).alias("id"),
                     F.when(~grouped, F.col("version")).alias("version")).agg(first.alias("first")).select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_passages(docs, read(spark, data_dir, "benchmark"))


def anonymous_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [("quality", good_documents), ("near duplicates", distinct_documents), ("decontamination", unseen_documents),
          ("personal data", anonymous_documents), ("packing", packed_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
