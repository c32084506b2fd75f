"""Spark session helpers.

All time arithmetic in this package is done on epoch milliseconds, so results
do not depend on the session time zone; the session is still pinned to UTC so
that timestamps print the way the stored partitions are named.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "vigil",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below this
    folder, which on a cluster is shared storage reachable by every executor.
    Only a session whose tasks all run in the driver's own process may leave
    it unset; such a session gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example with SparkContext.setCheckpointDir) before running this job")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/vigil-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Jobs that feed one projected input into several aggregations use this so
    the source is scanned and parsed once instead of once per branch.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
