"""The storage lake: event folders, dead letters, rollups and the bucket listing.

Layout (under one bucket root)::

    raw/platform=P/year=YYYY/month=MM/day=DD/hour=HH/<file>     stored events
    errors/<kind>/year=YYYY/month=MM/day=DD/hour=HH/<file>     failed records
    aggregated/hourly/metric=M/dt=YYYY-MM-DD/<file>            hourly rollup
    aggregated/daily/dt=YYYY-MM-DD/<file>                      daily summary

Writers shuffle once on the partition keys (plus a bounded spread so one busy
hour is written by several tasks), overwrite only the partitions they touch,
and never delete paths they did not create.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, BooleanType

from vigil.functions.time import MS_PER_DAY, MS_PER_HOUR, as_date, floor_ms, utc_date
from vigil.schema import DATA_COLUMNS, EVENTS_SCHEMA, PARTITION_COLUMNS
from vigil.sources.publish import publish

# Storage classes used by the lifecycle rules.
STANDARD_IA = "STANDARD_IA"
GLACIER = "GLACIER"
# Lifecycle rules by key prefix: raw events expire after 90 days and failed
# records after 30; aggregates move to infrequent access at 90 days and to
# archive at 365.
RAW_EXPIRE_DAYS = 90
ERRORS_EXPIRE_DAYS = 30
AGG_IA_DAYS = 90
AGG_ARCHIVE_DAYS = 365

RAW_KEY = (r"^raw/platform=([^/]+)/year=(\d{4})/month=(\d{2})/day=(\d{2})/hour=(\d{2})/([^/]+)$")


# -- event folders -----------------------------------------------------------------

def write_events(ev: DataFrame, path: str, mode: str = "append") -> None:
    """Write events as Snappy Parquet partitioned by platform/year/month/day/hour.

    A ``REBALANCE`` on the partition columns groups rows of one hour and
    platform together; adaptive execution then splits a busy hour into
    several similar-sized writer tasks and merges quiet hours, so files stay
    near the advisory partition size whatever the traffic mix.
    """
    keyed = ev.select(*DATA_COLUMNS, *PARTITION_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    (keyed.write.mode(mode).option("compression", "snappy")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_event_folder(spark: SparkSession, path: str, platform: str | None = None,
                      dates: list[dt.date | str] | None = None) -> DataFrame:
    """Read a partitioned event folder back under the table schema.

    The declared schema keeps partition values as text (``'04'``, never
    ``4``). Optional ``platform`` and ``dates`` become partition filters, so
    only the matching folders are listed and read.
    """
    df = spark.read.schema(EVENTS_SCHEMA).option("basePath", path).parquet(path)
    if platform is not None:
        df = df.where(F.col("platform") == platform)
    if dates:
        cond = None
        for d in dates:
            d = as_date(d)
            term = ((F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}")
                    & (F.col("day") == f"{d.day:02d}"))
            cond = term if cond is None else cond | term
        df = df.where(cond)
    return df.select(*EVENTS_SCHEMA.fieldNames())


def read_evolved(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read event files written before and after columns were added.

    Files that lack a column of the current schema read it as null; the
    current schema is applied to every file instead of being merged from
    file footers.
    """
    return spark.read.schema(EVENTS_SCHEMA).parquet(*paths)


def select_raw(spark: SparkSession, path: str, session_id: str | Column,
               limit: int | None = None, fmt: str | None = None) -> DataFrame:
    """Every stored raw event of one session, read straight from the event files.

    Files ending in ``.json``/``.jsonl`` are read as JSON lines, anything else
    as Parquet, always under the table schema. The session filter is pushed
    to the Parquet scan.
    """
    fmt = fmt or ("json" if path.endswith((".json", ".jsonl")) else "parquet")
    reader = spark.read.schema(EVENTS_SCHEMA)
    df = reader.json(path) if fmt == "json" else reader.parquet(path)
    df = df.where(F.col("session_id") == session_id)
    return df.limit(limit) if limit is not None else df


def busiest_session(ev: DataFrame) -> DataFrame:
    """One row: the non-null session id with most rows (ties: smallest id)."""
    counts = (ev.where(F.col("session_id").isNotNull()).groupBy("session_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.desc("n"), F.asc("session_id")).limit(1).select("session_id")


def describe_events(spark: SparkSession, ev: DataFrame) -> DataFrame:
    """Columns of the event table in order, with type names and partition flags."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in PARTITION_COLUMNS)
            for i, f in enumerate(ev.schema.fields)]
    schema = StructType([StructField("position", IntegerType(), False),
                         StructField("col_name", StringType(), False),
                         StructField("data_type", StringType(), False),
                         StructField("is_partition", BooleanType(), False)])
    return spark.createDataFrame(rows, schema)


# -- rollups and state --------------------------------------------------------------

def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

    Rerunning a job for the same input replaces exactly the partitions it
    wrote before and leaves every other partition alone.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).format(fmt).save(path))


def write_hourly_rollup(rollup: DataFrame, path: str) -> None:
    """The hourly rollup under ``metric=<name>/dt=<date>`` folders."""
    write_partitions(rollup.withColumn("metric", F.col("metric_name")), path, ["metric", "dt"])


def write_daily_summary(summary: DataFrame, path: str) -> None:
    """The daily summary under ``dt=<date>`` folders."""
    write_partitions(summary.withColumn("dt", F.col("date")), path, ["dt"])


SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def current_snapshot(spark: SparkSession, base: str, before: str | None = None) -> str | None:
    """The newest complete snapshot folder below ``base``, if any, optionally among those before an id.

    A snapshot is complete once Spark's commit has written its ``_SUCCESS``
    marker, which happens after every data file is in place; readers never
    see a half-written table.
    """
    fs, hbase, jvm = _fs(spark, base)
    if not fs.exists(hbase):
        return None
    done = []
    for status in fs.listStatus(hbase):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker) and (before is None or name < SNAPSHOT_PREFIX + before):
                done.append(name)
    return f"{base.rstrip('/')}/{max(done)}" if done else None


def replace_snapshot(spark: SparkSession, df: DataFrame, base: str, snapshot_id: str) -> str:
    """Write ``df`` as snapshot ``snapshot_id``; it becomes current when its commit completes.

    Snapshot ids must sort in time order (for example a zero-padded run
    number or timestamp) and a completed id is never written again. Older
    snapshots are kept for the caller's retention policy.
    """
    folder = f"{base.rstrip('/')}/{SNAPSHOT_PREFIX}{snapshot_id}"
    fs, _, jvm = _fs(spark, folder)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
        raise ValueError(f"snapshot {snapshot_id!r} is already complete; use a new id")
    # Only an unfinished attempt of this same snapshot can be replaced here.
    df.write.mode("overwrite").parquet(folder)
    return folder


def read_snapshot(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    folder = current_snapshot(spark, base)
    if folder is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)


# -- dead letters -------------------------------------------------------------------

def write_dead_letters(bad: DataFrame, path: str, time_col: str = "received_at",
                       kind_col: str = "reason", run_id: str | None = None) -> None:
    """Failed records as JSON lines under <kind>/year/month/day/hour of their delivery.

    Without ``run_id`` the records are appended. With it they are published
    once, so retrying a run adds nothing.
    """
    ms = F.unix_millis(F.col(time_col))
    d = utc_date(ms)
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    out = bad.select(
        "*", F.col(kind_col).alias("kind"),
        F.date_format(d, "yyyy").alias("year"), F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"), F.lpad(hour.cast("string"), 2, "0").alias("hour"))
    keys = ["kind", "year", "month", "day", "hour"]
    if run_id is None:
        out.hint("rebalance", *keys).write.mode("append").partitionBy(*keys).json(path)
    else:
        publish(out, path, keys, run_id, "json")


def dead_letter_summary(dl: DataFrame) -> DataFrame:
    """Failed records per delivery hour and error kind, as the error folders are laid out."""
    hour = F.timestamp_millis(floor_ms(F.unix_millis("delivered_at"), MS_PER_HOUR))
    return dl.groupBy(hour.alias("delivery_hour"), "error_kind").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.max("attempts").alias("max_attempts"))


# -- bucket listing -------------------------------------------------------------------

def raw_partitions(objects: DataFrame) -> DataFrame:
    """Partitions of the raw event table found in a bucket listing.

    Only keys of exactly ``raw/platform=P/year=YYYY/month=MM/day=DD/hour=HH/NAME``
    count (lower-case names, zero-padded values, no ``_SUCCESS`` or
    ``_$folder$`` markers).
    """
    key = F.col("object_key")
    parts = {name: F.regexp_extract(key, RAW_KEY, i + 1)
             for i, name in enumerate(["platform", "year", "month", "day", "hour", "name"])}
    data = objects.where(key.rlike(RAW_KEY) & ~key.contains("_$folder$")
                         & (parts["name"] != "_SUCCESS"))
    return (data.select(*[parts[k].alias(k) for k in PARTITION_COLUMNS], "size_bytes", "last_modified")
            .groupBy(*PARTITION_COLUMNS).agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("size_bytes").alias("bytes"),
                F.max("last_modified").alias("newest")))


def register_partitions(spark: SparkSession, table: str, partitions: DataFrame,
                        location_root: str | None = None, batch: int = 500) -> int:
    """Add the found partitions to a catalog table; existing ones are left alone.

    Only the partition values travel to the Spark driver (one row per hour and
    platform), in batches of ``batch`` partitions per statement.
    """
    values = partitions.select(*PARTITION_COLUMNS).distinct().toLocalIterator()
    pending: list[str] = []
    added = 0

    def flush() -> None:
        if pending:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(pending))
            pending.clear()

    def literal(value: str) -> str:
        # Partition values come from object keys; quote them as SQL string literals.
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    for row in values:
        spec = ", ".join(f"{c}={literal(row[c])}" for c in PARTITION_COLUMNS)
        loc = ""
        if location_root is not None:
            sub = "/".join(f"{c}={row[c]}" for c in PARTITION_COLUMNS)
            loc = f" LOCATION {literal(location_root.rstrip('/') + '/' + sub)}"
        pending.append(f"PARTITION ({spec}){loc}")
        added += 1
        if len(pending) >= batch:
            flush()
    flush()
    return added


def retention_plan(objects: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Objects that the lifecycle rules expire or move to a colder class as of a date."""
    as_of_d = as_date(as_of)
    age = F.datediff(F.lit(as_of_d), utc_date(F.unix_millis("last_modified"))).cast("int")
    key = F.col("object_key")
    area = F.substring_index(key, "/", 1)
    raw, errors, agg = key.startswith("raw/"), key.startswith("errors/"), key.startswith("aggregated/")
    action = (F.when(raw & (age >= RAW_EXPIRE_DAYS), "expire")
              .when(errors & (age >= ERRORS_EXPIRE_DAYS), "expire")
              .when(agg & (age >= AGG_IA_DAYS), "transition"))
    target = F.when(agg & (age >= AGG_ARCHIVE_DAYS), GLACIER).when(
        agg & (age >= AGG_IA_DAYS), STANDARD_IA)
    return (objects.select("object_key", area.alias("area"), age.alias("age_days"),
                           action.alias("action"), target.alias("target_class"), "size_bytes")
            .where(F.col("action").isNotNull()))
