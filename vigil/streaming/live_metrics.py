"""Live hourly traffic metrics over the event stream.

Events are windowed by the hour of their own timestamp. The watermark (two
hours by default) bounds the state: once it passes the end of an hour, that
hour is final and its state is dropped, and events arriving later than the
watermark are ignored. Results are written in update mode, one folder per
micro-batch, and read back as the latest value per hour, so a replayed batch
overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from vigil.schema import EVENTS_SCHEMA

RESULT_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("events", LongType()), StructField("errors", LongType()),
    StructField("page_views", LongType()), StructField("approx_users", LongType()),
    StructField("batch_id", LongType())])


def read_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored events arriving in ``folder``; a micro-batch takes all waiting files unless limited."""
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def live_metrics(events: DataFrame, watermark: str = "2 hours", window: str = "1 hour",
                 rsd: float = 0.01) -> DataFrame:
    """Streaming aggregate: events, errors, page views and approximate users per hour."""
    e = (events.where(F.col("timestamp").isNotNull())
         .withColumn("ts", F.timestamp_millis("timestamp"))
         .withWatermark("ts", watermark))
    return (e.groupBy(F.window("ts", window).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.count_if(F.col("event_name") == "page_view").alias("page_views"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "events", "errors", "page_views", "approx_users"))


def _write_updates(batch: DataFrame, batch_id: int, sink_path: str) -> None:
    # One small file per batch; repartition (not coalesce) keeps the stateful
    # aggregation above it running on all of its partitions.
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).repartition(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(sink_path))


def start_live_metrics(events: DataFrame, sink_path: str, checkpoint_path: str,
                       watermark: str = "2 hours", trigger_seconds: int = 60,
                       available_now: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Start the live metrics stream.

    ``state_partitions`` sets how many state-store partitions a new query
    uses (it is fixed by the checkpoint afterwards); size it to the hourly
    key count rather than to the session's batch shuffle width. The session
    setting is restored once the query has started.
    """
    writer = (live_metrics(events, watermark).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, bid: _write_updates(df, bid, sink_path)))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    if state_partitions is None:
        return writer.start()
    spark = events.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_live_metrics(spark: SparkSession, sink_path: str) -> DataFrame:
    """Latest value of every hour written so far."""
    df = spark.read.schema(RESULT_SCHEMA).option("basePath", sink_path).parquet(sink_path)
    latest = F.max_by(F.struct("window_end", "events", "errors", "page_views", "approx_users"),
                      F.col("batch_id"))
    return (df.groupBy("window_start").agg(latest.alias("r"))
            .select("window_start", "r.window_end", "r.events", "r.errors", "r.page_views",
                    "r.approx_users"))
