"""Byte-level BPE: token ids of whole texts and back.

The split pattern cuts a text into pieces, which are encoded on their own.
A task encodes all the distinct pieces that it has not met before at once: an
index from token pair to the positions where the pair stands lists what to
merge, merges are replayed in rank order over all pieces, and after each only
the pairs next to a merged position are looked up anew.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import PieceIds, in_groups, in_slices

GPT2_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.int64(1 << 40)  # the rank of a pair that never merges


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: bytes of each token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeReplay:
    """Encodes many pieces at once by replaying merges in rank order."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: r for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        # tokens whose own pairs can come before them in rank: their merges must go one at a time in a piece
        self.early = np.zeros(max(ranks.values()) + 1, bool)
        for half in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.early[half[self.merged < half]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], NONE)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after the other, and how many belong to each piece."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        n = len(token)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        after = np.arange(1, n + 2)  # the next token's position; n stands for none, also between pieces
        before = np.arange(-1, n)
        ends = np.cumsum(sizes)[sizes > 0]
        after[ends - 1] = n
        before[ends[:-1]] = n
        if n:
            before[0] = n
        alive = np.ones(n + 1, bool)
        token = np.append(token, 0)
        rank = np.full(n + 1, NONE)

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(at: np.ndarray) -> None:
            """Look up the pairs that start at these positions and put them into the index."""
            nxt = after[at]
            found = np.where(nxt < n, self._rank(token[at], token[nxt]), NONE)
            rank[at] = found
            at, found = at[found < NONE], found[found < NONE]
            if not len(at):
                return
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for r, group in zip(found[np.concatenate(([0], cuts))].tolist(), np.split(at, cuts), strict=True):
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(group)

        note(np.arange(n))
        while queue:
            r = heapq.heappop(queue)
            groups = index.pop(r)
            at = np.unique(np.concatenate(groups)) if len(groups) > 1 else np.sort(groups[0])
            at = at[alive[at] & (rank[at] == r)]
            if not len(at):
                continue
            if self.early[r]:  # only the first in each piece; the rest wait
                first = np.concatenate(([True], piece[at[1:]] != piece[at[:-1]]))
                if not first.all():
                    index[r] = [at[~first]]
                    heapq.heappush(queue, r)
                at = at[first]
            elif len(at) > 1:  # in a chain such as "aaaa", every second pair
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                if chained.any():
                    place = np.arange(len(at))
                    start = np.maximum.accumulate(np.where(chained, 0, place))
                    at = at[(place - start) % 2 == 0]
            gone = after[at]
            token[at] = r
            alive[gone] = False
            after[at] = after[gone]
            inner = after[gone] < n
            before[after[gone][inner]] = at[inner]
            left = before[at]
            note(np.unique(np.concatenate((at, left[left < n]))))
        kept = alive[:n]
        return token[:n][kept].astype(np.uint32), np.bincount(piece[kept], minlength=len(pieces))


def piece_encoder(ranks: dict[bytes, int], pattern: str) -> PieceIds:
    """Token ids of texts that the pattern cuts into pieces."""
    replay, split = MergeReplay(ranks), regex.compile(pattern).findall

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        whole = [ranks.get(p) for p in raw]  # a piece that is a token is that token
        ids, counts = replay.encode([b"" if w is not None else p for p, w in zip(raw, whole, strict=True)])
        is_whole = np.array([w is not None for w in whole])
        ids = np.insert(ids, np.cumsum(counts)[is_whole], np.array([w for w in whole if w is not None], np.uint32))
        return ids, np.where(is_whole, 1, counts)

    return PieceIds(split, encode)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = GPT2_PATTERN, id_col: str = "doc_id",
                 text_col: str = "text", decode: bool = False) -> DataFrame:
    """(id, token_ids) for each whole text, and with ``decode`` also ``decoded``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.
    ``decoded`` holds the bytes that they stand for, taken from the ids alone.
    There are no special tokens; text that looks like one is ordinary text.
    Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(*shared.value)
        for batch in in_slices(batches):
            ids = [x.astype("<u4").tobytes() for group in in_groups(batch.column("text").to_pylist(), 1 << 22) for x in encoder.of_texts(group)]
            yield pa.record_batch([batch.column("id"), pa.array(ids, pa.binary())], names=["id", "token_ids"])

    def encode_and_decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_bytes(shared.value[0])
        for batch in encode(batches):
            text = [decode_ids(x.as_buffer(), tokens) for x in batch.column("token_ids")]
            yield pa.record_batch([*batch.columns, pa.array(text, pa.binary())], names=["id", "token_ids", "decoded"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if decode:
        return texts.mapInArrow(encode_and_decode, f"id {id_type}, token_ids binary, decoded binary").withColumnRenamed("id", id_col)
    return texts.mapInArrow(encode, f"id {id_type}, token_ids binary").withColumnRenamed("id", id_col)


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token id."""
    out = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        out[rank] = token
    return out


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that packed 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
