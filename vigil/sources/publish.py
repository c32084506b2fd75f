"""Adding one run's rows to a partitioned table exactly once.

A run writes to a folder of its own below ``_runs``, which readers of the
table skip, and its files are then moved into the table's partitions. The
steps leave marks, so a run that is repeated, whole or after a failure at any
point, goes on where it stopped and adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def publish(df: DataFrame, path: str, keys: list[str], run_id: str, fmt: str = "parquet") -> None:
    """Add ``df`` to the table at ``path``, partitioned by ``keys``, unless run ``run_id`` already did."""
    spark = df.sparkSession
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path_of(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = f"{path.rstrip('/')}/_runs/{run_id}"
    published = path_of(f"{base}/published")
    if files.exists(published):
        return
    # A complete attempt is kept; one that was cut short is left alone and replaced by a new one.
    complete = files.globStatus(path_of(f"{base}/attempt-*/_SUCCESS"))
    if complete:
        staged = complete[0].getPath().getParent()
    else:
        staged = path_of(f"{base}/attempt-{uuid.uuid4().hex}")
        df.hint("rebalance", *keys).write.partitionBy(*keys).format(fmt).save(staged.toString())
    prefix, found = files.makeQualified(staged).toUri().getPath(), files.listFiles(staged, True)
    while found.hasNext():
        file = found.next().getPath()
        folder = file.getParent().toUri().getPath()[len(prefix):]
        if file.getName().startswith("part-"):
            target = path_of(f"{path.rstrip('/')}{folder}")
            files.mkdirs(target)
            if not files.rename(file, path_of(target, f"run-{run_id}-{file.getName()}")):
                raise OSError(f"could not move {file} into {target}")
    files.create(published).close()
