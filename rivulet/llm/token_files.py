"""Files of compressed token ids, written and read by Spark.

A file is a row of segments.  A segment holds the ids of some consecutive
texts: a header, an index (id of each text and how many token ids it has) and
the coded blocks, followed by a line feed.  Files and the segments in them
are in ascending order of the texts' ids, so the files, by name, are the token
ids of the whole table one after the other.

Spark's own text writer and binary reader move the bytes.  They work on any
storage that Spark reaches, and a repeated task leaves no half-written file.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .id_coder import BLOCK, DamagedBlock, decode_ids, encode_ids

MARK = b"SEG1"
_HEADER = struct.Struct("<4sIQI")  # mark, bytes of index, bytes of blocks, checksum of the index
SEGMENT = BLOCK  # token ids, unless the texts of one step have more
WORDS, BATCH = 50, 2000  # joined to one text for the tokenizer, and given to it at once; its answers take far more memory than their ids
TEXT = 1 << 21  # bytes of texts, about, that a task cuts into words at once
PLAIN = re.compile(r"[^\W\d_]+[!-&(-/:-@\[-`{-~]*").fullmatch  # letters, and any punctuation but apostrophes behind them


class WordIds:
    """Token ids of texts by a tokenizers file whose tokens span neither white space nor letters and punctuation.

    The special tokens that the file would add are left out.  The first
    ``limit`` words, among them all frequent ones, are encoded once and then
    looked up; others are encoded once for each call.  Texts that are mostly
    made up of other words start the table anew.
    """

    def __init__(self, tokenizer_json: str, limit: int = 400_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        suffix, vocabulary = json.loads(tokenizer_json)["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.lowers = self._encode(["aZ"])[0].tolist() == self._encode(["az"])[0].tolist()
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the number of ids of each."""
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, which takes far longer for many words than for the same words in one text.

        Plain words, with or without punctuation behind them, are joined.  The
        tokens that end a word then tell them apart, if there are as many as there should be.
        """
        parts = [1 + (not w.isalpha()) for w in words]
        ids, _ = self._encode([" ".join(words[i:i + WORDS]) for i in range(0, len(words), WORDS)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != sum(parts):
            return self._encode(words)
        return ids, np.diff(ends[np.cumsum(parts) - 1], prepend=0)

    def _learn(self, words: list[str]) -> None:
        plain, odd = [], []
        for word in words:
            (plain if PLAIN(word) else odd).append(word)
        all_ids, all_counts = [self.ids], []
        for encode, some in ((self._encode_words, plain), (self._encode, odd)):
            for i in range(0, len(some), BATCH):
                ids, counts = encode(some[i:i + BATCH])
                all_ids.append(ids)
                all_counts.append(counts)
        self.numbers.update(zip(chain(plain, odd), count(len(self.numbers))))
        if all_counts:
            self.ids = np.concatenate(all_ids)
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.concatenate(all_counts))))

    def of_texts(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each with ``end_id`` behind its own, and the number of ids of each."""
        texts = pc.fill_null(texts, "")
        if self.lowers:  # then words have fewer forms
            texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        forms = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in forms if w not in self.numbers]
        if len(self.numbers) >= self.limit and 2 * len(new) > len(forms):
            self._forget()
            new = forms
        known = len(self.numbers)
        self._learn(new)
        codes = np.fromiter(map(self.numbers.__getitem__, forms), np.int64, len(forms))[words.indices.to_numpy()]
        starts = self.starts[codes]
        n = self.starts[codes + 1] - starts
        ends = np.concatenate(([0], np.cumsum(n)))
        ids = self.ids[np.repeat(starts - ends[:-1], n) + np.arange(ends[-1])]
        ends = ends[np.cumsum(pc.list_value_length(lists).to_numpy())]  # of texts
        if known >= self.limit:
            for word in new:
                del self.numbers[word]
            self.starts = self.starts[:known + 1]
            self.ids = self.ids[:self.starts[-1]]
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """Kept by a Python worker for its next task."""
    return WordIds(tokenizer_json)


def in_parts(batch: pa.RecordBatch, size: int = TEXT) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about ``size`` bytes; no text is cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in pairwise(cuts):
        yield batch.slice(start, end - start)


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode each whole text, add ``end_id`` to it, and write all as files in the new folder ``path``.

    ``tokenizer_json`` is the content of the tokenizer's file.  Null and empty
    texts consist of the end id.  Text ids are whole numbers, unique and not null.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_ids(shared.value)
        names, counts, parts, size = [], [], [], 0
        for part in chain.from_iterable(map(in_parts, batches)):
            ids, lengths = tokenizer.of_texts(part.column("text"), end_id)
            if size and size + len(ids) > SEGMENT:
                yield _segment(names, counts, parts)
                names, counts, parts, size = [], [], [], 0
            names.append(part.column("id").to_numpy())
            counts.append(lengths)
            parts.append(ids)
            size += len(ids)
        if size:
            yield _segment(names, counts, parts)

    (texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(segments, "segment binary")
          .select(F.col("segment").cast("string")).write.option("maxRecordsPerFile", 4).option("lineSep", "\n").text(path))


def _segment(names: list[np.ndarray], counts: list[np.ndarray], parts: list[np.ndarray]) -> pa.RecordBatch:
    index = zlib.compress(np.concatenate(names).astype("<i8").tobytes() + np.concatenate(counts).astype("<u4").tobytes())
    blocks = encode_ids(np.concatenate(parts))
    return pa.record_batch({"segment": pa.array([_HEADER.pack(MARK, len(index), len(blocks), zlib.crc32(index)) + index + blocks], pa.binary())})


def read_segments(data: memoryview, file: str, step: int = 2000) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Text ids and packed token ids of a file's content, for ``step`` texts at a time."""
    at = 0
    while at < len(data):
        if len(data) - at < _HEADER.size:
            raise DamagedBlock(f"{file}: segment header is cut short")
        mark, index_size, size, checksum = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        index = bytes(data[at:at + index_size])
        if mark != MARK or zlib.crc32(index) != checksum or at + index_size + size >= len(data):
            raise DamagedBlock(f"{file}: broken segment")
        index = zlib.decompress(index)
        n = len(index) // 12
        names, counts = np.frombuffer(index, "<i8", n), np.frombuffer(index, "<u4", n, 8 * n)
        ids = decode_ids(data[at + index_size:at + index_size + size]).astype("<u4")
        at += index_size + size + 1
        ends = np.cumsum(counts, dtype=np.int64)
        for i in range(0, n, step):
            yield names[i:i + step], [ids[e - c:e].tobytes() for e, c in zip(ends[i:i + step].tolist(), counts[i:i + step].tolist(), strict=True)]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(file, id, token_ids): each text's ids as little-endian unsigned 32-bit integers.

    Fails on a damaged file instead of leaving anything out.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                for names, ids in read_segments(memoryview(content.as_buffer()), file):
                    yield pa.record_batch([pa.array([file] * len(ids)), pa.array(names), pa.array(ids, pa.binary())], names=["file", "id", "token_ids"])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(texts, "file string, id long, token_ids binary")
