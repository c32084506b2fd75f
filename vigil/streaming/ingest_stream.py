"""Continuous ingest: requests in, stored events and dead letters out.

Each micro-batch runs the batch ingest transform and is published once into
the event table, under the stream's name and its batch id. A micro-batch that
is replayed after a failure adds nothing twice, and the checkpoint makes a
restart resume where the last committed batch ended. No watermark applies: a
late event is stored in the partition of its own timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from vigil.operators.ingest import ingest_requests
from vigil.schema import EVENTS_SCHEMA, INGEST_REQUESTS_SCHEMA, PARTITION_COLUMNS
from vigil.sources.lake import write_dead_letters
from vigil.sources.publish import publish

SINK_SCHEMA = StructType(
    [StructField("request_id", LongType()), StructField("position", IntegerType())]
    + list(EVENTS_SCHEMA.fields))
DEAD_SCHEMA = StructType([
    StructField("request_id", LongType()), StructField("position", IntegerType()),
    StructField("raw", StringType()), StructField("received_at", StringType()),
    StructField("reason", StringType())])


def read_request_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest requests arriving as Parquet files in ``folder``, oldest files first.

    A micro-batch takes all waiting files unless ``files_per_batch`` limits it.
    """
    reader = spark.readStream.schema(INGEST_REQUESTS_SCHEMA)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


def write_ingest_batch(batch: DataFrame, batch_id: int, events_path: str, dead_path: str, name: str = "stream") -> None:
    """Publish one micro-batch; running the same batch id again adds nothing."""
    batch.persist()
    try:
        good, bad = ingest_requests(batch)
        publish(good, events_path, PARTITION_COLUMNS, f"{name}-{batch_id}")
        write_dead_letters(bad, dead_path, run_id=f"{name}-{batch_id}")
    finally:
        batch.unpersist()


def start_ingest_stream(requests: DataFrame, events_path: str, dead_path: str,
                        checkpoint_path: str, flush_seconds: int = 60,
                        available_now: bool = False) -> StreamingQuery:
    """Start the ingest stream; it flushes at most every ``flush_seconds``."""
    writer = (requests.writeStream
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda df, bid: write_ingest_batch(df, bid, events_path, dead_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{flush_seconds} seconds")
    return writer.start()


def read_ingested_events(spark: SparkSession, events_path: str) -> DataFrame:
    """The event sink as a table keyed by (request_id, position)."""
    return spark.read.schema(SINK_SCHEMA).option("basePath", events_path).parquet(events_path)


def read_ingest_dead_letters(spark: SparkSession, dead_path: str) -> DataFrame:
    return spark.read.schema(DEAD_SCHEMA).json(dead_path)
