"""Hard negatives, resampling and shards against plain-Python versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import hard_negatives
from rivulet.llm.hard_negatives import mine_hard_negatives, product
from rivulet.llm.sharding import shard_of, write_shards
from rivulet.llm.target_sampling import WordCodes, resample_towards
from rivulet.session import scratch_dir

VECTORS = "vec_id long, embedding array<float>, label int, id string, score string, rank int"  # with columns that the operator uses inside
TEXTS = "doc_id long, text string, shard string, slot int, record int, id string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", None, 1) for i, v, label in rows], VECTORS).repartition(3)


@pytest.mark.parametrize("shape", [(1, 1, 1), (17, 33, 18), (40, 64, 70), (3, 100, 50), (65, 0, 20)])
def test_matrix_product(shape):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-1 << 25, 1 << 25, (m, k)), rng.integers(-1 << 25, 1 << 25, (k, n))
    assert (product(a, b) == a @ b).all()


def negatives(rows, every, positives=5, keep=10, low=30, high=90):
    rows = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a, v, label in rows:
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=False)), i, other == label) for i, w, other in rows if i != a)
        for score, p, _ in [s for s in scores if s[2]][:positives]:
            inside = [s for s in scores if not s[2] and low * -score <= 100 * -s[0] <= high * -score][:keep]
            yield from ((a, p, rank, n, -score, -other) for rank, (other, n, _) in enumerate(inside, 1))


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)  # several blocks
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0.1, 0.3) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    rows += [(i, rows[4][1], i % 3) for i in range(300, 360)]  # equal scores
    rows += [(360, None, 1), (361, [None] * 6, 1), (365, [float("nan")] * 6, 1), (370, [float("inf")] * 6, 1), (375, rows[0][1], None), (380, [], 1), (385, [0.5], 1), (390, [0.5] * 9, 2), (395, [0.2] * 6, 9)]
    got = mine_hard_negatives(vectors(spark, rows), F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = list(negatives(rows, 5))
    assert len(want) > 2000 and sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_of_nothing(spark):
    assert mine_hard_negatives(vectors(spark, []), F.lit(True)).count() == 0
    assert mine_hard_negatives(vectors(spark, [(1, [0.5], 1), (2, [0.5], 1)]), F.lit(False)).count() == 0
    with pytest.raises(Exception, match="do not fit"):
        mine_hard_negatives(vectors(spark, [(1, [1e30], 1), (2, [1e30], 1)]), F.lit(True)).count()


def runs(text, longest):
    w = [x.encode() for x in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]
    return len(w), [b" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


ODD_TEXTS = [None, "", " .,;\n", "É é ÀB-c 12", "東京 tower", "x" * 5000, "Same words, same words!", "Same words, same words!"]


@pytest.mark.parametrize("common", [[], [b"same", b"w1", b"w2", "é".encode()]])
def test_codes_of_word_runs(common):
    texts = [*ODD_TEXTS, "w1 w2 W3 w1", "w1"]
    found = [[] for _ in texts]
    for n_words, owner, run in WordCodes(common, 3).of_texts([None if t is None else t.encode() for t in texts]):
        assert n_words.tolist() == [runs(t, 1)[0] for t in texts]
        for text, code in zip(owner.tolist(), run.tolist(), strict=True):
            found[text].append(code)
    assert found == [[zlib.crc32(r) for r in runs(t, 3)[1]] for t in texts]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling(spark, longest):
    rng = random.Random(8)
    texts = [*ODD_TEXTS, *(" ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(rng.randrange(10, 60))) for _ in range(200))]
    target = ["w1 w2 w3 w4, w5", None, "w1 W2"]
    have, want = (Counter(zlib.crc32(r) % 500 for t in some for r in runs(t, longest)[1]) for some in (texts, target))
    rows = {}
    for i, text in enumerate(texts):
        n, features = runs(text, longest)
        gains = [math.floor(1000 * math.log((want[b] + 1) * (have.total() + 500) / ((have[b] + 1) * (want.total() + 500)))) for b in (zlib.crc32(f) % 500 for f in features)]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows[i] = n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    fit = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    rank = {i: k for k, i in enumerate(fit[:len(fit) * 30 // 100], 1)}
    docs = spark.createDataFrame([(i, t, "x", 1, 1, "y") for i, t in enumerate(texts)], TEXTS).repartition(3)
    got = resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest, buckets=500, percent=30)
    assert sorted(map(tuple, got.collect())) == sorted((i, *rows[i][1:], rank.get(i)) for i in rows)
    assert len(rank) > 30


def test_resampling_of_nothing(spark):
    docs, none = spark.createDataFrame([(1, "a b", "x", 1, 1, "y")], TEXTS), spark.createDataFrame([], TEXTS)
    assert resample_towards(none, docs).count() == 0
    assert [tuple(r)[:2] for r in resample_towards(docs, none).collect()] == [(1, 3)]


def test_shards(spark):
    rows = [(i, "t" * (i % 50) if i % 9 else None, "x", i, 1, None) for i in range(2000)] + [(7, "again", "x", 1, 1, "y")] * 300
    docs = spark.createDataFrame(rows, TEXTS).repartition(5)
    path = scratch_dir(spark, "test-shards")
    found = [r.asDict(recursive=True) for r in write_shards(docs, path, 4, bucket_bytes=1000).collect()]
    key = str
    assert sorted((tuple(r["record"].values()) for r in found), key=key) == sorted(rows, key=key)  # every row once, as it was
    sizes = Counter(r["shard"] for r in found if r["record"]["doc_id"] != 7)
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) < 600
    for shard in range(4):
        own = sorted((r["slot"], r["record"]["doc_id"]) for r in found if r["shard"] == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        ids = [i for _, i in own if i != 7]
        ups = sum(a < b for a, b in zip(ids, ids[1:]))
        assert 0.4 < ups / len(ids) < 0.6  # neither ascending nor descending
    again = write_shards(docs.repartition(2), scratch_dir(spark, "test-shards"), 4, bucket_bytes=1000)
    assert {(r["shard"], r["slot"], r["record"]["doc_id"]) for r in found} == {tuple(r) for r in again.select("shard", "slot", "record.doc_id").collect()}


def test_one_more_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(5000).select(shard_of("id", 16).alias("old"), shard_of("id", 17).alias("new")).where("old != new").groupBy("new").count().collect()
    assert [r["new"] for r in moved] == [16] and 200 < moved[0]["count"] < 400


def test_shards_of_nothing(spark):
    assert write_shards(spark.createDataFrame([], TEXTS), scratch_dir(spark, "test-shards"), 4).count() == 0
