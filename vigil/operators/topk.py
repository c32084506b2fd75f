"""Top-k selection.

A global top-k is ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by one small merge. Per-group top-k uses a window rank; to keep
one hot group (a single day and platform can hold a large share of all
values) from landing in one task, values are first ranked inside salted
sub-groups, and only the k best of each sub-group compete in the final rank.
The result is exact: the overall top k of a group are always among the top k
of their own sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt_col: str | None = None, salt_buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of each group by ``order``, numbered 1..k.

    ``salt_col`` names a column whose hash spreads one group over
    ``salt_buckets`` sub-groups for the first ranking pass.
    """
    if salt_col is not None and salt_buckets > 1:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        w_salted = Window.partitionBy(*group_cols, salt).orderBy(*order)
        df = (df.withColumn("_salt_rank", F.row_number().over(w_salted))
              .where(F.col("_salt_rank") <= k).drop("_salt_rank"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
