"""Per-address request rates, checked before client addresses are stripped.

Windows are five minutes long and start at every whole minute, so a burst is
caught whichever minute it starts in. The grouping key (address, window) is
aggregated partially before the shuffle, so one very busy address costs one
partial row per task and window, not one row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigil.sources.lake import write_partitions

# Requests allowed per address in any five-minute window.
REQUEST_LIMIT = 2000


def request_counts(req: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    return (req.groupBy("source_ip", F.window("received_at", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("source_ip", F.col("w.start").alias("window_start"), "requests"))


def rate_limit_offenders(req: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """(address, window) pairs with more than ``limit`` requests."""
    return request_counts(req).where(F.col("requests") > limit)


def start_offender_stream(requests: DataFrame, sink_path: str, checkpoint_path: str,
                          limit: int = REQUEST_LIMIT, watermark: str = "10 minutes",
                          available_now: bool = False) -> StreamingQuery:
    """Streaming variant: a window is reported as soon as it passes the limit.

    Each micro-batch writes the windows whose count changed to a folder of its
    own, which a repeated micro-batch replaces. ``read_offenders`` gives the
    latest count of each window.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        write_partitions(changed.withColumn("batch", F.lit(batch_id)), sink_path, ["batch"])

    counts = request_counts(requests.withWatermark("received_at", watermark))
    writer = (counts.where(F.col("requests") > limit).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="60 seconds")
    return writer.start()


def read_offenders(spark: SparkSession, sink_path: str) -> DataFrame:
    """One row per offending address and window; counts only grow, so the largest is the latest."""
    written = spark.read.schema("source_ip string, window_start timestamp, requests long, batch long").parquet(sink_path)
    return written.groupBy("source_ip", "window_start").agg(F.max("requests").alias("requests"))
