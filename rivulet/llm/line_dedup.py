"""Boilerplate lines of web sites: lines that many pages of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

LISTS = 1 << 25  # bytes of common lines that are copied to every task, at most
SPLIT = 32  # tasks that the pages of one host are dealt to, where the lists are too large to copy to all
# possessive and atomic: no step back over long pages
SKIPPED = r"<(?>(?i:(script|style|head|template))\b(?s:.*?)</(?i:\1)\s*+>|!--(?s:.*?)-->)"
BLOCK = r"<(?>/?+(?i:p|div|li|ul|ol|h[1-6]|br|tr|table|nav|article|section|header|footer|body|html|pre|blockquote)\b)[^>]*+>"


def html_lines(html: Column | str) -> Column:
    """The text of a web page, a line for each block element; null stays null."""
    text = F.regexp_replace(F.regexp_replace(html, SKIPPED, " "), BLOCK, "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(text, "<[^>]*+>", ""), r"[ \t\r]*+\n\s*+", "\n"), F.lit("\n "))


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))


def drop_boilerplate_lines(pages: DataFrame, host_col: str, text_col: str = "text", ratio: float = 0.05,
                           min_pages: int = 5, count_col: str | None = None, few_pages: int | None = None, few_ratio: float = 0.25,
                           most: float = 1.0) -> DataFrame:
    """``pages`` without the lines that more than ``ratio`` of their host's pages contain.

    A line counts once per page, without the white space around it, and must
    be on at least ``min_pages`` pages of the host.  For small hosts,
    ``few_pages`` are enough if they are more than ``few_ratio`` of the host's
    pages; leave it out where edited copies of a text are common.  Pages with the same lines
    count as one: copies of a text do not make its lines boilerplate, and pages
    without any line do not count.  A page that would lose more than ``most`` of its
    characters stays whole: it is one of many edited copies, not a page with
    boilerplate around it.

    Blank lines, pages with a null text and pages without a host stay as they
    are; an empty table stays empty.  All columns are kept; ``count_col`` adds
    (or replaces) a column with the number of lines dropped from each page.

    A host has at most (lines per page / ratio) such lines, so they travel as
    one short list per host and the pages themselves are not regrouped by line.
    """
    keys = F.array_distinct(F.filter(F.transform(F.split(text_col, "\n"), _key), lambda x: x != F.xxhash64(F.lit(""))))
    texts = pages.select(F.col(host_col).alias("host"), keys.alias("lines")).where("host is not null and size(lines) > 0").distinct()
    seen = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    totals = texts.groupBy("host").agg(F.count("*").alias("pages"))
    few = F.lit(False) if few_pages is None else F.col("n") > F.col("pages") * few_ratio
    common = stored(seen.where(F.col("n") >= min(min_pages, few_pages or min_pages)).join(totals, "host")
                        .where((F.col("n") > F.col("pages") * ratio) & ((F.col("n") >= min_pages) | few))
                        .groupBy("host").agg(F.collect_list("line").alias("common")), "common-lines")

    rows = pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("row"), F.col(host_col).alias("host"), F.split(text_col, "\n").alias("lines"))
    hosts, lines = common.agg(F.count("*"), F.coalesce(F.sum(F.size("common")), F.lit(0))).first()
    if 64 * hosts + 8 * lines <= LISTS:
        rows = rows.join(F.broadcast(common), "host", "left")
    else:  # pages of a large host go to several tasks, each with a copy of its list
        part = F.pmod(F.xxhash64("lines"), F.lit(SPLIT)).cast("int")
        parts = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1))))
        rows = rows.withColumn("part", part).join(parts, ["host", "part"], "left")
    hit = F.array_intersect(F.transform("lines", _key), "common")
    rows = rows.withColumn("hit", F.coalesce(hit, F.array().cast("array<long>")))
    rows = rows.withColumn("kept", F.when(F.size("hit") == 0, F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("hit", _key(x)))))
    if most < 1:
        left = F.char_length(F.array_join("kept", "\n"))
        rows = rows.withColumn("kept", F.when(left < (1 - most) * F.char_length(F.array_join("lines", "\n")), F.col("lines")).otherwise(F.col("kept")))
    columns = [F.array_join("kept", "\n").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in pages.columns if c != count_col]
    if count_col:
        columns.append(F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias(count_col))
    return rows.select(*columns)
