"""Checks of rows against a table's declared rules before a write.

For each column in declared order the reasons are ``<tag>_null`` (a null in
a not-null or key column), ``<tag>_repeated`` (a key value held by more
than one row; every such row is flagged) and ``<tag>_length`` (more
characters than declared).  Lengths count Unicode characters and an empty
text is not null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.catalog import TableSpec


def check_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with ``ok`` and ``reasons`` (comma-separated, empty when ok).

    Key repeats are found with a grouped count joined back on the key, so a
    repeated hot key is pre-aggregated and the join can be split by AQE.
    """
    checked = df
    if spec.key:
        counts = (df.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_key_rows"))
                    .filter(F.col("_key_rows") > 1))
        checked = checked.join(counts, list(spec.key), "left")
    parts = []
    required = set(spec.not_null())
    for c in spec.columns:
        col = F.col(c.name)
        if c.name in required:
            parts.append(F.when(col.isNull(), F.lit(f"{c.tag}_null")))
        if c.name in spec.key and len(spec.key) == 1:
            parts.append(F.when(F.col("_key_rows") > 1, F.lit(f"{c.tag}_repeated")))
        if c.max_length is not None:
            parts.append(F.when(F.length(col) > c.max_length, F.lit(f"{c.tag}_length")))
    if spec.key and len(spec.key) > 1:
        parts.insert(0, F.when(F.col("_key_rows") > 1, F.lit("key_repeated")))
    reasons = F.concat_ws(",", *parts)
    out = checked.withColumn("reasons", reasons).withColumn("ok", F.col("reasons") == "")
    return out.drop("_key_rows") if spec.key else out


def enforce(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Strict mode: rows pass through unchanged; the first violation fails the job."""
    checked = check_rows(df, spec)
    guard = F.when(~F.col("ok"), F.raise_error(
        F.concat(F.lit(f"{spec.name}: constraint violated: "), F.col("reasons"))))
    return checked.withColumn("_guard", guard).filter(F.col("_guard").isNull()).select(*df.columns)


def split_violations(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Quarantine mode: (passing rows, violating rows with their reasons)."""
    checked = check_rows(df, spec)
    return (checked.filter(F.col("ok")).select(*df.columns),
            checked.filter(~F.col("ok")).select(*df.columns, "reasons"))
