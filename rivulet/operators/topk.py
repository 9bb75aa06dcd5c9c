"""Exact top-k per group in two stages.

A single window over a large group sorts all of its rows in one task.  The
first stage keeps the k best rows of each (group, hash bucket); the second
ranks the at most ``k * buckets`` survivors per group.  Both stages are exact
because the k best of a group are among the k best of its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", bucket_by: Sequence[str] | None = None,
                    buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    ``bucket_by`` names the columns hashed to spread one group over
    ``buckets`` tasks in the first stage; without it a single stage runs.
    """
    if bucket_by:
        bucket = F.pmod(F.xxhash64(*bucket_by), F.lit(buckets))
        first = Window.partitionBy(*groups, bucket).orderBy(*order)
        df = (df.withColumn("_b", bucket)
                .withColumn("_r", F.row_number().over(first))
                .filter(F.col("_r") <= k)
                .drop("_b", "_r"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(final).cast("int"))
              .filter(F.col(rank_col) <= k))
