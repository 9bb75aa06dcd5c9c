"""Word tokens of a text line.

Lines are split at every single space (U+0020 only).  Trailing empty tokens
are dropped, while leading and inner ones stay, so ``"a  b"`` gives
``["a", "", "b"]`` and ``" a"`` gives ``["", "a"]``.  An empty line gives one
empty token and a line of spaces only gives none.  Tabs, carriage returns,
case, punctuation and other characters stay inside tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """Array of the tokens of ``line`` (null for a null line)."""
    trimmed = F.rtrim(line)  # removes trailing U+0020 characters only
    return (F.when(line == F.lit(""), F.array(F.lit("")))
             .when(trimmed == F.lit(""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))
