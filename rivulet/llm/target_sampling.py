"""Importance resampling: draw documents whose words are distributed like those of target texts.

Runs of words fall into buckets by their CRC-32.  How much more often a bucket
occurs in the target texts than in all documents is its gain; a document's
weight is the mean gain of its runs.  Adding noise drawn from a Gumbel
distribution to the weights makes the highest scores a weighted sample.

Texts are read with an Aho-Corasick automaton over common words, each between
two delimiters and with its code and length attached, so that known words are
neither cut out nor hashed again.  Codes of longer runs are put together from
those of neighbouring words.  Words that the automaton lacks are hashed where
they stand: which words it holds changes the speed, never a result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .words import in_groups, in_slices

# bytes of a word: 0-9, a-z and all of other alphabets; A-Z become lower case and the rest a space
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _by_byte(change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``change``, which is linear over bits, makes of each value of each byte of a code."""
    return np.stack([change(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)])


def _changed(tables: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return tables[0][codes & 255] ^ tables[1][codes >> 8 & 255] ^ tables[2][codes >> 16 & 255] ^ tables[3][codes >> 24]


_ZERO = np.array([zlib.crc32(b"\0", i ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(256)], np.uint32)
_ZEROS = [_by_byte(lambda c: _ZERO[c & 255] ^ (c >> np.uint32(8)))]  # a code moved on by 1, 2, 4, 8, ... bytes
while len(_ZEROS) < 31:
    _ZEROS.append(_by_byte(lambda c: _changed(_ZEROS[-1], _changed(_ZEROS[-1], c))))


def joined_codes(left: np.ndarray, right: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """CRC-32 of strings from the codes of their two halves and the length of the second."""
    left = left.copy()
    for bit in range(int(right_size.max(initial=0)).bit_length()):
        some = (right_size >> bit & 1) > 0
        left[some] = _changed(_ZEROS[bit], left[some])
    return left ^ right


class WordCodes:
    """CRC-32 of all runs of up to ``longest`` words, joined by one space."""

    def __init__(self, common: list[bytes], longest: int) -> None:
        self.longest = longest
        self.codes = np.array([zlib.crc32(w) for w in common], np.uint32)
        self.automaton = ahocorasick.Automaton()
        for i, word in enumerate(common):
            self.automaton.add_word(f" {word.decode('latin-1')} ", i)  # a character for each byte
        self.automaton.make_automaton()

    def of_texts(self, texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For some texts at a time: their number of words, then the text (by number among these) and the code of each run."""
        for group in in_groups(texts):
            plain = [(t or b"").translate(_PLAIN) for t in group]
            data = b" ".join((b"", *plain, b""))
            letter = np.frombuffer(data, np.uint8) != 32
            start, end = (np.flatnonzero(letter[1:] != letter[:-1]) + 1).reshape(-1, 2).T
            codes, known = np.empty(len(end), np.uint32), np.zeros(len(end), bool)
            if len(self.codes):
                found = np.fromiter(self.automaton.iter(data.decode("latin-1")), [("end", np.int64), ("word", np.int64)])
                at = np.searchsorted(end, found["end"])
                codes[at], known[at] = self.codes[found["word"]], True
            other = np.flatnonzero(~known)
            codes[other] = [zlib.crc32(data[a:b]) for a, b in zip(start[other].tolist(), end[other].tolist(), strict=True)]
            text = np.searchsorted(np.cumsum([len(p) + 1 for p in plain]), start, side="right") if len(start) else start
            runs, owners = [codes], [text]
            size = end - start + 1
            spaced = joined_codes(np.full(len(codes), zlib.crc32(b" "), np.uint32), codes, size - 1) if self.longest > 1 else codes
            for n in range(1, min(self.longest, len(codes))):
                m = len(codes) - n
                runs.append(joined_codes(runs[-1][:m], spaced[n:], size[n:]))
                owners.append(np.where(text[n:] == text[:m], text[:m], -1))  # no run spans two texts
            run, owner = np.concatenate(runs), np.concatenate(owners)
            yield np.bincount(text, minlength=len(group)), owner[owner >= 0], run[owner >= 0]


def common_words(texts: DataFrame, limit: int = 50_000, sample: int = 20_000) -> list[bytes]:
    """The most frequent words of about ``sample`` of the ``texts`` (column ``text``, binary), at most ``limit``."""
    share = min(1.0, sample / max(1, texts.count()))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for group in in_groups(batch.column(0).to_pylist()):
                words, n = np.unique(np.array(b" ".join((t or b"").translate(_PLAIN) for t in group).split(), object), return_counts=True)
                yield pa.record_batch([pa.array(words, pa.binary()), pa.array(n, pa.int64())], names=["word", "n"])

    counts = some.mapInArrow(cut, "word binary, n long").where(F.octet_length("word") < 64).groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(limit).collect()]


def _bucket_counts(texts: DataFrame, words: object, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = WordCodes(words.value, longest), np.zeros(buckets, np.int64)
        for batch in in_slices(batches):
            for _, _, run in codes.of_texts(batch.column(0).to_pylist()):
                total += np.bincount(run % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        out[bucket] = n
    return out


def _ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3... for the ``percent`` highest scores of the eligible rows, null for others.

    Scores are whole numbers in a narrow range.  So rows are ranked within
    each score, and one small table says how many have a higher one.
    """
    inside = scored.where(eligible)
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = inside.groupBy("score").count().select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"))
    drawn = inside.count() * percent // 100
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    inside = inside.join(before, "score").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return inside.drop("before").unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))


def resample_towards(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024,
                     id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank): each document's likeness to the ``target`` texts, and its rank if drawn.

    Features are all runs of 1 to ``longest`` words, repeats counted.  Words
    consist of digits, letters a-z (A-Z count as these) and all other
    characters beyond ASCII.  Of the documents with ``least_words`` words or more,
    ``percent`` per cent are drawn; ties go to the smaller id.  Weights and
    scores are in thousandths.  The noise depends on ``seed`` and id alone.

    Null and empty texts have no features and weight 0.  Without target texts
    only the documents' own distribution counts.  Empty tables give no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    wanted = target.select(F.col(target_col).cast("binary").alias("text"))
    words = docs.sparkSession.sparkContext.broadcast(common_words(texts))
    have, want = (_bucket_counts(x, words, longest, buckets).astype(np.float64) for x in (texts, wanted))
    gain = np.floor(1000 * np.log((want + 1) * (have.sum() + buckets) / ((have + 1) * (want.sum() + buckets)))).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes(words.value, longest)
        for batch in in_slices(batches):
            columns = [[], [], []]
            for n_words, owner, run in codes.of_texts(batch.column("text").to_pylist()):
                n = np.bincount(owner, minlength=len(n_words))
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, owner, gain[run % buckets])
                for column, values in zip(columns, (n_words, n, total // np.maximum(n, 1)), strict=True):
                    column.append(values)
            if batch.num_rows:
                yield pa.record_batch([batch.column("id"), *[pa.array(np.concatenate(c)) for c in columns]], names=["id", "n_words", "n_features", "weight"])

    weighed = texts.mapInArrow(weigh, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "target-likeness")
    return _ranked(scored, F.col("n_words") >= least_words, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
