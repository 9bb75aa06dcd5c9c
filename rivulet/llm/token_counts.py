"""Token counts of a unigram tokenizer, without producing the tokens.

For every distinct word an Aho-Corasick automaton lists the vocabulary pieces
that end at each character, and a dynamic program keeps the best score and
the number of pieces up to there.  Ties follow the tokenizers library: of
equal scores the one whose last piece starts first wins, a character that is
no piece costs 10 more than the worst piece, and neighbouring unknown
characters are one token unless the vocabulary has pieces for single bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordTable, in_groups, in_slices, sums

SPACE = "▁"  # stands for a space in front of a word
UNKNOWN_PENALTY = 10.0


def read_pieces(model_file: str) -> list[tuple[str, float]]:
    """The pieces and scores of a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of the best split of a word."""

    def __init__(self, pieces: list[tuple[str, float]]) -> None:
        self.automaton = ahocorasick.Automaton()
        self.singles = set()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
                if len(piece) == 1:
                    self.singles.add(piece)
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.has_bytes = all(f"<0x{b:02X}>" in names for b in range(256))

    def count(self, word: str) -> int:
        n = len(word)
        ends: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, match in self.automaton.iter(word):
            ends[last + 1].append(match)
        score, pieces, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            best = None
            for length, gain in sorted(ends[end], reverse=True):
                total = score[end - length] + gain
                if best is None or total > best:
                    best, pieces[end] = total, pieces[end - length] + 1
            char = word[end - 1]
            if char not in self.singles:
                total = score[end - 1] + self.unknown
                if best is None or total > best:
                    best, unknown[end] = total, True
                    more = len(char.encode("utf-8", "surrogatepass")) if self.has_bytes else int(not unknown[end - 1])
                    pieces[end] = pieces[end - 1] + more
            score[end] = best
        return pieces[n]


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens): how many tokens each whole text has.

    Words are what stands between spaces; each is split on its own, with the
    space before it, as is the start of the text.  A null or empty text has no
    tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        table = WordTable(lambda words: np.fromiter((counter.count(SPACE + w) for w in words), np.int64, len(words)))
        for batch in in_slices(batches):
            out = []
            for group in in_groups(batch.column("text").to_pylist()):
                words = [t.replace(SPACE, " ").removeprefix(" ").split(" ") if t else [] for t in group]
                out.append(sums(table.take([w for ws in words for w in ws]), np.array([len(w) for w in words])))
            yield pa.record_batch([batch.column("id"), pa.array(np.concatenate(out or [[]]).astype(np.int64))], names=["id", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, f"id {id_type}, n_tokens long").withColumnRenamed("id", id_col)
