"""Reading the monitoring tables from a data folder.

Each table is Parquet, either one file ``<name>.parquet`` or a folder of that
name (possibly partitioned). Reads always use the declared schema so that no
schema inference pass runs over the data and partition values stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Smallest input slice worth its own task when a scan is spread.
MIN_SPLIT_BYTES = 256 * 1024


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give an under-split scan more tasks, about one per 256 KB of input.

    A small table stored as one row group is read by a single task, and
    everything up to the first shuffle (JSON parsing, partial aggregation)
    would run on one core. The target is the number of input slices of
    ``MIN_SPLIT_BYTES``, capped at the default parallelism, so a modest
    table on a large cluster is not scattered over thousands of tiny tasks.
    Large tables already arrive in enough splits and pass through unchanged.
    Filters and column pruning are pushed below the round-robin repartition,
    so only the surviving rows and columns move.
    """
    try:
        cap = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        # Sessions without RDD or plan access (Spark Connect) keep the scan as planned.
        return df
    target = min(cap, max(1, -(-size // MIN_SPLIT_BYTES)))
    return df if current >= target else df.repartition(target)


def read_table(spark: SparkSession, data_dir: str, name: str, spread_small: bool = False) -> DataFrame:
    """Read one monitoring table of ``data_dir`` under its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return spread(df) if spread_small else df


def read_events(spark: SparkSession, data_dir: str, spread_small: bool = False) -> DataFrame:
    """The stored event fact table ``rum_events``."""
    return read_table(spark, data_dir, "rum_events", spread_small)


def register_views(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the monitoring tables of ``data_dir`` as temporary views.

    Ad-hoc questions then run as ``spark.sql(...)`` over ``rum_events``,
    ``ingest_requests`` and the other tables, planned by Catalyst like any
    other job. Tables missing from the folder are skipped.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    done = []
    for name in names or list(TABLE_SCHEMAS):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        if path.getFileSystem(conf).exists(path):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            done.append(name)
    return done


def run_sql(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run one ad-hoc Spark SQL statement over the registered monitoring tables."""
    register_views(spark, data_dir)
    return spark.sql(sql)
