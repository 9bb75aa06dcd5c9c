"""Bounded training samples for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(examples: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` distinct rows of (text, label) at most, chosen by a hash of the text.

    The same text is always in or out, in whatever order rows arrive, and a
    text with many copies counts once for each label that it has.
    """
    total = examples.count()
    share = min(1.0, limit / max(1, total))
    chosen = examples.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return chosen.dropDuplicates(examples.columns)


def sample_of_each(examples: DataFrame, limit: int, least: int, label_col: str) -> DataFrame:
    """As ``bounded_sample``, but a label whose share of ``limit`` is below ``least`` has about ``least`` rows, or all of its own."""
    rows = examples.groupBy(label_col).count().collect()  # one for each label
    total = sum(n for _, n in rows)
    shares = [(label, min(1.0, max(limit / total, least / n))) for label, n in rows]
    shares = examples.sparkSession.createDataFrame(shares, f"{label_col} {examples.schema[label_col].dataType.simpleString()}, share double")
    chosen = examples.join(F.broadcast(shares), label_col).where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    return chosen.select(examples.columns).dropDuplicates()
