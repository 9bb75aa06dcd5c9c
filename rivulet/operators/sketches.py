"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary behind ``percentile_approx``; both merge partial
sketches map-side, so memory per group is fixed however large it grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str | Column, rsd: float = 0.02) -> Column:
    """Estimated number of distinct non-null values (relative std. dev. ``rsd``)."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str | Column, probabilities: Sequence[float],
                     accuracy: int = 10000) -> Column:
    """Array of values of ``col`` at ``probabilities``; rank error <= 1/accuracy.

    Each returned value is one that occurs in the group.
    """
    return F.percentile_approx(col, list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, item: str, share: float, count_col: str = "messages") -> DataFrame:
    """Items that make up at least ``share`` of all rows, with their counts.

    Counting runs as one grouped aggregation with a map-side partial count,
    so a dominant item costs one row per input partition in the shuffle.
    The total is the sum of the per-item counts (null items included), a
    scalar subquery over the same aggregate, so the input is read once.
    Only non-null items are reported.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias(count_col))
    total = counts.select(F.sum(count_col)).scalar()
    return counts.filter(F.col(item).isNotNull() & (F.col(count_col) >= F.lit(share) * total))
