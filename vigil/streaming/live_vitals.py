"""Hourly web vitals that stay current while events arrive.

Each micro-batch adds a mergeable summary of its own events, and readers merge
them, so a late event counts in its own hour however late it is. No state is
kept between batches and no watermark applies. A batch that is replayed after
a failure replaces its own summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigil.operators.summaries import VITAL_SUMMARY, merge_vitals, summarize_vitals, vitals_by_hour
from vigil.sources.parts import add_part, fold_parts, read_parts


def start_live_vitals(events: DataFrame, path: str, checkpoint_path: str, trigger_seconds: int = 60,
                      available_now: bool = False) -> StreamingQuery:
    """Keep the vitals below ``path`` current with the stream ``events``; one stream may write there."""
    writer = (events.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda batch, batch_id: add_part(summarize_vitals(batch), path, f"{batch_id:012d}")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{trigger_seconds} seconds")).start()


def read_live_vitals(spark: SparkSession, path: str) -> DataFrame:
    """Samples, ratings and 75th percentile of each vital and hour so far."""
    return vitals_by_hour(read_parts(spark, path, VITAL_SUMMARY))


def fold_live_vitals(spark: SparkSession, path: str) -> None:
    """Merge the summaries of past micro-batches; run it now and then, also while the stream runs."""
    fold_parts(spark, path, VITAL_SUMMARY, merge_vitals)
