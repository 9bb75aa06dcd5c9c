"""Column edits that fail loudly instead of silently.

Spark's ``withColumns`` replaces an existing column and ``drop`` ignores an
unknown one; these edits raise on a name clash and on an unknown name.
Names compare without regard to case, as Spark resolves them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def _has(df: DataFrame, name: str) -> bool:
    return name.lower() in {c.lower() for c in df.columns}


def add_columns(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Append computed columns; raises if any name already exists."""
    for name in new:
        if _has(df, name):
            raise ValueError(f"column {name!r} already exists")
    return df.withColumns(dict(new))


def replace_columns(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place (keeping their position) or append them."""
    return df.withColumns(dict(new))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove columns; raises if a name is unknown."""
    for name in names:
        if not _has(df, name):
            raise ValueError(f"column {name!r} does not exist")
    return df.drop(*names)


def rename_by_position(df: DataFrame, *names: str) -> DataFrame:
    """Rename all columns by position (``table.as(names...)``)."""
    return df.toDF(*names)
