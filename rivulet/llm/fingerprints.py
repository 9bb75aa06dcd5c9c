"""Document fingerprints from closed syncmers over words.

Of all runs of five words, those are kept as anchors whose smallest inner
pair of words (by hash) is the first or the last pair.  Whether a run is an
anchor depends on its own words alone, so equal passages have equal anchors
wherever they stand.  A fingerprint keeps all anchors with their positions, and
texts are alike as far as their anchors match in the same order.  All steps
are array expressions of Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN = 5  # words in an anchor


def with_anchors(df: DataFrame, text_col: str, anchors_col: str) -> DataFrame:
    """Add ``anchors_col``: an array of (position, hash), in order of position.

    Positions count words from 0.  A text of one to four words is a single
    anchor; a null or blank text has none.
    """
    t = f"{anchors_col}_"
    columns = df.columns
    df = df.withColumn(f"{t}words", F.transform(F.filter(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w)))
    # the last word has no next one; no run reaches that pair
    df = df.withColumn(f"{t}pairs", F.transform(f"{t}words", lambda w, i: F.xxhash64(w, F.get(f"{t}words", i + 1))))

    def anchor(first: Column, i: Column) -> Column:  # the run from word i on, hashed only if it is an anchor
        second, third, last = [F.get(f"{t}pairs", i + n) for n in range(1, RUN - 1)]
        run = F.xxhash64(F.xxhash64(first, third), F.get(f"{t}words", i + RUN - 1))
        return F.when(F.least(first, last) <= F.least(second, third), F.struct(i.alias("position"), run.alias("hash")))

    starts = F.slice(f"{t}pairs", F.lit(1), F.greatest(F.size(f"{t}words") - (RUN - 1), F.lit(0)))
    found = F.filter(F.transform(starts, anchor), lambda x: x.isNotNull())
    short = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(f"{t}words").alias("hash")))
    size = F.size(f"{t}words")
    return df.select(*[c for c in columns if c != anchors_col],
                     F.when(size >= RUN, found).when(size > 0, short).otherwise(F.slice(short, 1, 0)).alias(anchors_col))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _hashes(anchors: Column | str) -> Column:
    return (F.col(anchors) if isinstance(anchors, str) else anchors)["hash"]


def _numbered(ordered: Column) -> Column:
    """Anchors in order of hash and position; the second and later ones of a hash get a hash of their own."""
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])

    def earlier(x: Column, i: Column) -> Column:  # anchors before this one with its hash, by bisection
        return F.aggregate(steps, F.lit(0), lambda n, step: n + F.when(F.get(ordered, i - n - step)["hash"] == x["hash"], step).otherwise(0))

    return F.transform(ordered, lambda x, i: F.struct(x["position"].alias("position"), F.when(
        F.get(ordered, i - 1)["hash"] == x["hash"], F.xxhash64(x["hash"], earlier(x, i))).otherwise(x["hash"]).alias("hash")))


def sketch(anchors: Column | str) -> Column:
    """A text's fingerprint: all its anchors, with distinct hashes; the n-th of equal anchors has the same hash in every text."""
    ordered = F.sort_array(F.transform(anchors, lambda a: F.struct(a["hash"].alias("hash"), a["position"].alias("position"))))
    return F.when(F.size(F.array_distinct(_hashes(anchors))) == F.size(anchors), F.col(anchors) if isinstance(anchors, str) else anchors).otherwise(
        F.sort_array(_let(ordered, _numbered)))


def as_text(sketch: Column | str) -> Column:
    """A sketch as a string: for each anchor 8 hexadecimal digits of its position and 16 of its hash."""
    return F.array_join(F.transform(sketch, lambda a: F.concat(F.lpad(F.hex(a["position"]), 8, "0"), F.lpad(F.hex(a["hash"]), 16, "0"))), "")


def _longest_in_order(x: Column, y: Column) -> Column:
    """How many of the same distinct values, given in two orders, can be kept so that both orders agree."""
    def by_value(values: Column) -> Column:
        return F.sort_array(F.transform(values, lambda v, i: F.struct(v.alias("value"), i.alias("at"))))

    def starts(place: Column) -> Column:  # of stretches that both orders have in one piece
        return F.filter(F.transform(place, lambda p, i: F.when(F.coalesce(F.get(place, i - 1)["y"] + 1 != p["y"], F.lit(True)), F.struct(i.alias("x"), p["y"].alias("y")))),
                        lambda s: s.isNotNull())

    def sizes(start: Column) -> Column:
        return F.transform(start, lambda s, i: F.struct(s["y"].alias("y"), (F.coalesce(F.get(start, i + 1)["x"], F.size(x)) - s["x"]).alias("n")))

    def extend(chains: Column, piece: Column) -> Column:  # the best chain for each last stretch, without those that another one beats
        longest = F.array_max(F.transform(F.filter(chains, lambda c: c["y"] < piece["y"]), lambda c: c["n"]))
        return _let(piece["n"] + F.coalesce(longest, F.lit(0)), lambda n: F.concat(
            F.filter(chains, lambda c: (c["y"] < piece["y"]) | (c["n"] > n)), F.array(F.struct(piece["y"].alias("y"), n.alias("n")))))

    place = F.sort_array(F.zip_with(by_value(x), by_value(y), lambda a, b: F.struct(a["at"].alias("x"), b["at"].alias("y"))))
    none = F.array().cast("array<struct<y:int,n:int>>")
    return F.aggregate(_let(_let(place, starts), sizes), none, extend, lambda chains: F.array_max(chains["n"]))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Overlap of two texts' anchors, 0 to 1, from their sketches: those that match in the same order, of all.

    Two texts without anchors are alike (1).
    """
    shared = F.struct(F.array_intersect(_hashes(a), _hashes(b)).alias("x"), F.array_intersect(_hashes(b), _hashes(a)).alias("y"))
    matched = _let(shared, lambda s: F.when(s["x"] == s["y"], F.size(s["x"])).otherwise(_longest_in_order(s["x"], s["y"])))
    both = F.size(a) + F.size(b)
    return _let(matched, lambda n: F.when(both > 0, n / (both - n)).otherwise(F.lit(1.0)))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, next_text): each text with that of the next higher id; the last gets the first.

    Ids are unique and not null; null texts count as empty.  Rows are dealt by
    ranges of ids with about equally many rows.  The first row of each range is
    also given to the range before it, so no step needs all rows in one task.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()[0] if ranges > 1 else None
    bounds = F.split(F.lit(",".join(map(str, sorted(set(cuts or []))))), ",").cast("array<long>")
    part = F.size(F.filter(bounds, lambda c: c < F.col("id"))) if cuts else F.lit(0)
    rows = rows.withColumn("part", part)
    firsts = sorted(tuple(r) for r in rows.groupBy("part").agg(F.min("id")).collect())  # one row for each range
    before = [(first, firsts[i - 1][0], i == 0) for i, (_, first) in enumerate(firsts)]
    before = spark.createDataFrame(before, "id long, part int, last boolean")
    borrowed = rows.drop("part").join(F.broadcast(before), "id").select("id", "text", "part", F.lit(True).alias("borrowed"))
    order = Window.partitionBy("part").orderBy("borrowed", "id")
    return (rows.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
                .withColumn("next_text", F.lead("text").over(order)).where("not borrowed")
                .select(F.col("id").alias(id_col), F.col("text").alias(text_col), "next_text"))
