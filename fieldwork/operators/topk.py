"""Top-k rows per group without gathering a whole group into one task.

A hot group (one genre or key holding a third of the rows) is first split by
a salt bucket; each (group, bucket) keeps its own top k, and the final top k
per group is taken over at most ``buckets * k`` survivors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, salt_key: str,
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_key), F.lit(buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    partial = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return partial.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)
