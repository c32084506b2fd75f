"""Intermediate tables that later steps of a job read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigil.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This computes it once and cuts its lineage; a lost executor costs only
    the tasks that it was running.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
