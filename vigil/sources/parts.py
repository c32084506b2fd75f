"""Small summary tables that add up.

Every run, or micro-batch of a stream, writes the summary of its own input as
one part, and readers merge the parts. A run that is repeated replaces its own
part, so it counts once, and late events only add to the groups they belong to.
``fold_parts`` merges the parts written so far into one snapshot, which takes
their place at once; readers see each part exactly once at any time.

Run ids must sort in the order of their runs, such as zero-padded numbers or
times, because a snapshot stands for all runs up to the last one it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigil.sources.lake import SNAPSHOT_PREFIX, current_snapshot, replace_snapshot, write_partitions


def add_part(summary: DataFrame, path: str, run: str) -> None:
    """Add the summary of run ``run``, or replace it if that run is repeated."""
    write_partitions(summary.withColumn("run", F.lit(run)), f"{path}/parts", ["run"])


def _parts(spark: SparkSession, path: str, schema: StructType) -> tuple[DataFrame | None, str, DataFrame]:
    """The snapshot, the last run it holds, and all parts."""
    folder = current_snapshot(spark, f"{path}/folded")
    parts = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(f"{path}/parts")
    if folder is None:
        return None, "", parts
    return spark.read.schema(schema).parquet(folder), folder.rsplit(SNAPSHOT_PREFIX, 1)[1], parts


def read_parts(spark: SparkSession, path: str, schema: StructType, before: str | None = None) -> DataFrame:
    """Summaries of every run so far, or of those before a run that is not folded yet.

    Those of one group still have to be merged.
    """
    folded, last, parts = _parts(spark, path, schema)
    newer = parts.where(F.col("run") > last)
    newer = (newer if before is None else newer.where(F.col("run") < before)).drop("run")
    return newer if folded is None else folded.unionByName(newer)


def fold_parts(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge all parts written so far into one snapshot, so that their number stays small.

    Parts that are added meanwhile stay parts. Folded ones are no longer read
    and may expire.
    """
    folded, last, parts = _parts(spark, path, schema)
    newest = parts.where(F.col("run") > last).agg(F.max("run")).first()[0]
    if newest is None:
        return
    fresh = parts.where((F.col("run") > last) & (F.col("run") <= newest)).drop("run")
    replace_snapshot(spark, merge(fresh if folded is None else folded.unionByName(fresh)), f"{path}/folded", newest)
