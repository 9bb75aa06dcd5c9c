"""Quarantine folders: rows a check sets aside, kept whole for repair and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Append the set-aside rows, all their columns and their reason, to ``path``.

    Appending never touches rows already quarantined by earlier runs.
    """
    rows.write.mode("append").parquet(path)
