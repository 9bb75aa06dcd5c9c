"""Training shards in random order, by an external shuffle in two passes.

The first pass scatters records over shards, and within a shard over buckets
that fit into a task's memory.  The second shuffles each bucket and writes it.
All choices follow from the seed and the records' ids, so a repeated task
writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BUCKET = 1 << 25  # bytes of text, about


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard, from 0, that a key belongs to.

    Each shard draws a number for the key and the highest wins.  So one more
    shard takes keys only into itself; no key moves between the others.
    """
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit("shard"), key, s).alias("drawn"), s.alias("shard")))
    return F.array_max(drawn)["shard"]


def _shuffled(batches: Iterator[pa.RecordBatch], seed: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Rows of each bucket in random order, with their slots; ``batches`` hold one bucket after the other."""
    held, size, bucket, slot = [], 0, None, 0

    def put() -> Iterator[pa.RecordBatch]:
        nonlocal held, size, slot
        rows = pa.Table.from_batches(held)
        # numpy permutes by Fisher and Yates' method
        rows = rows.take(np.random.default_rng([seed % (1 << 64), *bucket, slot]).permutation(len(rows)))
        slots = pa.array(np.arange(slot, slot + len(rows)))
        rows = pa.table({"shard": rows["shard"], "slot": slots, "record": rows["record"]})
        slot += len(rows)
        held, size = [], 0
        yield from rows.to_batches(max_chunksize=1000)

    for batch in batches:
        key = np.stack([batch.column(c).to_numpy() for c in ("shard", "bucket")])
        cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if bucket != tuple(key[:, start].tolist()):
                if held:
                    yield from put()
                bucket, slot = tuple(key[:, start].tolist()), batch.column("before")[start].as_py()
            held.append(batch.slice(start, end - start))
            size += held[-1].nbytes
            if size > limit:  # only where one id has very many rows: these are shuffled in several lots
                yield from put()
    if held:
        yield from put()


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all rows to the new folder ``path``, a folder for each shard, and return what it holds.

    The files have ``slot``, the place in the shard's random order, which
    starts at 0 and has no gaps, and ``record``, the whole row.  Rows of a
    file are in that order.  The id and the number of shards decide on the
    shard, so equal texts with different ids spread evenly.  Null and empty
    texts are rows like any other; rows with a null id share a shard, as do
    those with equal ids.  An empty table gives an empty result.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = 1 + total // (shards * bucket_bytes)
    bucket = F.pmod(F.xxhash64(F.lit("bucket"), F.lit(seed), F.col(id_col)), F.lit(buckets))
    places = docs.select(shard_of(F.col(id_col), shards).alias("shard"), bucket.alias("bucket"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each bucket
    before = places.groupBy("shard", "bucket").count().select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    rows = docs.select(shard_of(F.col(id_col), shards).alias("shard"), bucket.alias("bucket"), F.struct(*[docs[c] for c in docs.columns]).alias("record"))
    rows = rows.join(before, ["shard", "bucket"]).repartition("shard", "bucket").sortWithinPartitions("shard", "bucket", F.col("record")[id_col])
    schema = StructType([StructField("shard", IntegerType()), StructField("slot", LongType()), StructField("record", rows.schema["record"].dataType)])
    shuffled = rows.mapInArrow(lambda batches: _shuffled(batches, seed, 4 * bucket_bytes), schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
