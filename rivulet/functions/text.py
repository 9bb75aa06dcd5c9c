"""Text rendering of fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_null(c: Column) -> Column:
    """The value as text, or the text ``null`` when it is null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def format_pair(left: Column, right: Column, sep: str = "->") -> Column:
    """``left`` + ``sep`` + ``right``, with nulls written as ``null``.

    Unlike ``concat`` (null if any part is null) or ``concat_ws`` (skips
    nulls), every field keeps its place.
    """
    return F.concat(text_or_null(left), F.lit(sep), text_or_null(right))


def format_fields(*cols: Column, sep: str = " ") -> Column:
    """Fields joined by ``sep`` with nulls written as ``null``."""
    return F.concat_ws(sep, *[text_or_null(c) for c in cols])


def upper_text(c: Column) -> Column:
    """Upper case by full Unicode case mapping; null stays null."""
    return F.upper(c)


def append_text(c: Column, suffix: str) -> Column:
    """``c`` followed by ``suffix``; null when ``c`` is null."""
    return F.concat(c, F.lit(suffix))
