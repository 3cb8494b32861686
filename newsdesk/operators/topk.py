"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_on: str, buckets: int = 64) -> DataFrame:
    """Keep the first k rows of each group under `order`, with their 1-based rank.

    A plain window would sort a whole group in one task. Rows are first ranked inside
    (group, hash(salt_on) % buckets) sub-groups and cut to k there; the final window then
    sees at most k * buckets rows per group. The order must be total (include a unique
    tie-breaker) for the result to be exact.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_on)), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = df.withColumn("_salt", salt).withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k).drop("_salt", "_r")
