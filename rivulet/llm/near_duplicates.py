"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two texts are linked when their shingle sets overlap by at least ``percent``
per cent of their union.  The join finds every link that matters for the
groups without comparing all pairs:

* Equal sets form one class; one text stands for it.
* Each set is ordered rare-first, by a fixed-size sketch of how often
  shingles occur in all texts.  Sets that overlap enough share a shingle
  within a short prefix of that order, so only prefixes are joined.
* The prefix is longer by one shingle for every fifty of a set, and as many
  more must be shared: long texts often have a few shingles in common.
* Pairs of very different length, whose common shingles stand too far back
  (positional filter, inside the join), or whose sets are spread too differently over
  hash ranges (suffix filter) cannot overlap enough and are dropped.
* The rest are verified on the whole sets, once per pair.

A prefix shingle that many texts share would give a pair for every two of
them.  So rounds over these shingles alone first link their texts to a few
leaders each.  The last round takes all shingles and every pair of texts that
are still in different groups; hence the groups are exactly those of the full
join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected
from .shingles import Shingler, mix
from .sketches import slot_counts, slots
from .tables import stored
from .words import in_slices

BINS = 64
LEADERS = 16
CROWD = 2 * LEADERS  # texts that share a shingle; beyond that they are compared with leaders first
MEMBERS = 1 << 23  # bits that mark the texts whose whole sets are needed


def _signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per text: set size, a 128-bit name of the set, its rare-first prefix and its spread over hash ranges."""
    counts = texts.sparkSession.sparkContext.broadcast(slot_counts(texts, lambda: Shingler(width).sets))
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("name", pa.binary()),
                        ("prefix", pa.list_(pa.int64())), ("bins", pa.list_(pa.int32()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, often = Shingler(width), counts.value
        for batch in in_slices(batches):
            n, names, prefixes, bins = [], [], [], []
            for s in shingler.sets(batch.column("text").to_pylist()):
                keep = len(s) - -(-percent * len(s) // 100) + _shared(len(s)) if len(s) else 0
                order = np.lexsort((s, often[slots(s)]))[:keep]
                n.append(len(s))
                names.append(np.array([s.sum(), mix(s).sum()], np.uint64).tobytes())
                prefixes.append(s[order].view(np.int64))
                bins.append(np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=BINS).astype(np.int32))
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(names, pa.binary()),
                                   pa.array(prefixes, schema.field("prefix").type), pa.array(bins, schema.field("bins").type)], schema=schema)

    return texts.mapInArrow(sign, "id long, n long, name binary, prefix array<long>, bins array<int>")


def _shared(n: int) -> int:
    """How many prefix shingles a set of ``n`` must share with one that overlaps enough and is no smaller."""
    return 1 + n // 50


def _sets(texts: DataFrame, near: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of the texts in ``near`` (and of a few others, where marks collide).

    A fixed number of bits marks the texts, so they are picked while reading
    and no text is sent over the network.  In a table so large that most bits
    are set, more sets than needed are kept.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MEMBERS)) + 1  # Spark's bitmaps count from 1
    marks = np.zeros(MEMBERS // 8, np.uint8)
    bits = near.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit")).groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits"))
    for bucket, some in bits.collect():  # at most MEMBERS / 32768 rows
        marks[(bucket - 1) * len(some):bucket * len(some)] = np.frombuffer(some, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, marks = Shingler(width), np.unpackbits(shared.value, bitorder="little").astype(bool)
        for batch in in_slices(batches):
            batch = batch.filter(pa.array(marks[batch.column("place").to_numpy()]))
            sets = [s.tobytes() for s in shingler.sets(batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return texts.select("id", "text", (place - 1).alias("place")).mapInArrow(build, "id long, shingles binary")


def _enough(percent: int, common: Column, n_a: Column, n_b: Column) -> Column:
    """Whether ``common`` shingles of two sets reach ``percent`` of their union."""
    return common * (100 + percent) >= (n_a + n_b) * percent


def _may_overlap(percent: int) -> Column:
    """Whether two sets can overlap enough, judged by one prefix shingle that they share.

    Sets that do share at least ``_shared`` shingles of their prefixes.  Before
    the first so many of these there is less than that in common, and behind
    each no more than the rest of the shorter remainder.  So a pair that
    overlaps enough passes at all of them, and most others nowhere.
    """
    earlier = F.floor(F.least("n_a", "n_b") / 50)
    rest = F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    return _enough(percent, earlier + rest, F.col("n_a"), F.col("n_b"))


def _candidates(pairs: DataFrame, spread: DataFrame, tested: DataFrame | None, percent: int) -> DataFrame:
    """Pairs (a, b, with a common prefix shingle at pos_a and pos_b) that the filters leave, once each."""
    flip = F.col("a") > F.col("b")
    pairs = (pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent).where(_may_overlap(percent))
                  .select(*[F.when(flip, F.col(y)).otherwise(F.col(x)).alias(z) for x, y, z in
                            (("a", "b", "a"), ("b", "a", "b"), ("n_a", "n_b", "n_a"), ("n_b", "n_a", "n_b"),
                             ("pos_a", "pos_b", "pos_a"), ("pos_b", "pos_a", "pos_b"))])
                  .groupBy("a", "b", "n_a", "n_b").agg(F.min("pos_a").alias("pos_a"), F.min("pos_b").alias("pos_b"), F.count("*").alias("common"))
                  .where(F.col("common") > F.least("n_a", "n_b") / 50)
                  .where(_enough(percent, F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b")), F.col("n_a"), F.col("n_b"))))
    if tested is not None:
        pairs = pairs.join(tested.select("a", "b"), ["a", "b"], "left_anti")
    for x in ("a", "b"):
        pairs = pairs.join(spread.select(F.col("id").alias(x), F.col("bins").alias(f"bins_{x}")), x)
    apart = F.aggregate(F.zip_with("bins_a", "bins_b", lambda p, q: F.abs(p - q)), F.lit(0), lambda s, d: s + d)
    return pairs.where(_enough(percent, (F.col("n_a") + F.col("n_b") - apart) / 2, F.col("n_a"), F.col("n_b"))).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs with whether their whole sets overlap enough."""
    for x in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")), x)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            linked = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())], names=["a", "b", "linked"])

    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long, linked boolean")


def _joined(groups: DataFrame, links: DataFrame, steps: int = 3) -> DataFrame:
    """Each text takes the smallest group within a few links, enough for texts around common leaders."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    for _ in range(steps):
        heard = both.join(groups.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("group").alias("heard"))
        groups = groups.join(heard, "id", "left").select("id", F.least("group", "heard").alias("group"))
    return groups


def _side(held: DataFrame, side: str) -> DataFrame:
    """The columns of a pair's one text."""
    return held.select("shingle", F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in held.columns if c not in ("shingle", "id")])


def _mixed(held: DataFrame) -> DataFrame:
    """Shingles with texts of several groups: how many texts, how many pairs between groups, and the largest group."""
    return (held.groupBy("shingle", "group").count().groupBy("shingle")
                .agg(F.sum("count").alias("size"), F.sum(F.col("count") * F.col("count")).alias("same"), F.max(F.struct("count", "group"))["group"].alias("main"))
                .select("shingle", "size", ((F.col("size") * F.col("size") - F.col("same")) / 2).alias("pairs"), "main").where("pairs > 0"))


def _with_leaders(held: DataFrame, round_no: int) -> DataFrame:
    """Each text of a shingle with a few of the others, which change from round to round."""
    held = held.select("shingle", "id", "n", "pos", "group")
    chosen = [F.min_by(F.struct("id", "n", "pos", "group"), F.xxhash64("id", F.lit(round_no * LEADERS + k))) for k in range(LEADERS)]
    leaders = held.groupBy("shingle").agg(F.array(*chosen).alias("b")).select("shingle", F.explode(F.array_distinct("b")).alias("b")).select("shingle", "b.*")
    return _side(held, "a").join(_side(leaders, "b"), "shingle").where("group_a != group_b")


def _between_groups(held: DataFrame) -> DataFrame:
    """Every pair of texts of different groups, once for each shingle that they share.

    The largest group of a crowded shingle (``main``) stands on one side only,
    so that its texts never meet each other.  Where a crowded shingle has no
    ``main``, all its texts are in one group and there is no pair.
    """
    rest = held.where((F.col("texts") <= CROWD) | (F.col("group") != F.col("main")))
    every = held.select("shingle", "id", "n", "pos", "group", F.col("group").eqNullSafe(F.col("main")).alias("main"))
    return _side(rest.select("shingle", "id", "n", "pos", "group"), "a").join(_side(every, "b"), "shingle").where("group_a != group_b and (main_b or a < b)")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, representative): the near-duplicate group of each text.

    ``component_id`` is the smallest id that a text reaches over links, its
    own included; ``representative`` the smallest id with an equal shingle
    set.  A null or blank text has no shingles and is linked with nothing,
    not even with another blank text.  Ids are whole numbers, unique and not
    null.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, width, percent), "signatures")
    classes = signed.where("n > 0").groupBy("name").agg(F.min("id").alias("rep"))
    firsts = signed.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    entries = firsts.select("id", "n", F.posexplode("prefix").alias("pos", "shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = stored(entries.join(shared, "shingle"), "shared-shingles")
    near = shared.groupBy("id").agg(F.count("*").alias("common"), F.first("n").alias("n")).where("common > n / 50").select("id")
    near = stored(firsts.select("id", "bins").join(near, "id"), "near-texts")
    sets = stored(_sets(texts, near, width), "sets")

    groups = near.select("id", F.col("id").alias("group"))
    crowded = shared.where(F.col("texts") > CROWD)
    few = stored(crowded.select("id").distinct(), "crowded-texts")  # so that rounds with leaders don't move all sets
    few_near, few_sets = near.join(few, "id", "left_semi"), sets.join(few, "id", "left_semi")
    tested, before, round_no = None, None, 0
    while True:
        held = stored(crowded.join(groups, "id"), "crowded-shingles")
        mixed = stored(_mixed(held), "mixed-shingles")
        left, size = mixed.agg(F.sum("pairs"), F.sum("size")).first()
        if not left or left <= LEADERS * size or (before is not None and left > before / 2):
            break
        checked = _verified(_candidates(_with_leaders(held.join(mixed, "shingle", "left_semi"), round_no), few_near, tested, percent), few_sets, percent)
        checked = stored(checked, "verified-pairs")
        tested = checked if tested is None else tested.unionByName(checked)
        groups = stored(_joined(groups, checked.where("linked")), "groups")
        before, round_no = left, round_no + 1
    held = stored(shared.join(groups, "id").join(mixed.select("shingle", "main"), "shingle", "left"), "grouped-shingles")
    checked = stored(_verified(_candidates(_between_groups(held), near, tested, percent), sets, percent), "verified-pairs")
    tested = checked if tested is None else tested.unionByName(checked)
    groups = connected(tested.where("linked")).select(F.col("node").alias("id"), F.col("root").alias("group"))

    return (signed.select("id", "n", "name").join(classes, "name", "left")
                  .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
                  .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                          F.when(F.col("n") > 0, F.coalesce("group", "rep")).otherwise(F.col("id")).alias("component_id"),
                          F.when(F.col("n") > 0, F.col("rep")).otherwise(F.col("id")).alias("representative")))
