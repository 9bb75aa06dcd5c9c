"""Language identification by words first, then by ever shorter letter groups.

A known word is scored by how frequent it is in each language.  A word that
the model has never met is scored by its longest letter groups that are
known: groups of four letters, else three, two or one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .samples import sample_of_each
from .tables import stored
from .words import WordTable, in_groups, in_slices, sums

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")  # marks alone are no word
LONGEST = 4
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def letter_groups(word: str, size: int) -> list[str]:
    """The groups of ``size`` letters in a word; ends of the word count as letters but for size 1."""
    word = f"<{word}>" if size > 1 else word
    return [word[i:i + size] for i in range(len(word) - size + 1)]


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, np.ndarray]  # log frequency in each language
    groups: list[dict[str, np.ndarray]]  # the same for letter groups, by size from 1

    def rows(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.languages)))
        for i, word in enumerate(words):
            known = self.words.get(word)
            size = LONGEST
            while known is None and size:
                table = self.groups[size - 1]
                found = [table[g] for g in letter_groups(word, size) if g in table]
                known = np.mean(found, axis=0) if found else None
                size -= 1
            if known is not None:
                out[i] = known
        return out


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> dict[str, np.ndarray]:
    """Log share of each entry in each language, smoothed by half an occurrence."""
    table = np.array([[c[x] for x in languages] for c in counts.values()], float).reshape(len(counts), len(languages)) + 0.5
    return dict(zip(counts, np.log(table / table.sum(axis=0)), strict=True))


def learn_languages(examples: DataFrame, max_texts: int = 6000, max_words: int = 60_000, least_texts: int = 1500, least_words: int = 15_000) -> LanguageModel:
    """Learn from rows (text, lang); rows with a null in either are left out.

    About ``max_texts`` distinct texts are used, and of their words the
    ``max_words`` most frequent (word, language) pairs.  However rare a language
    is, up to ``least_texts`` of its texts and its ``least_words`` most frequent
    words are among them.  So the size of the model, which is sent to every
    task, depends on the number of languages but not on the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            seen = Counter()
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                seen.update((lang, w) for w in words_of(text))
            yield pa.record_batch([pa.array([k[0] for k in seen], pa.string()), pa.array([k[1] for k in seen], pa.string()),
                                   pa.array(seen.values(), pa.int64())], names=["lang", "word", "n"])

    sample = sample_of_each(examples.select("text", "lang").dropna(), max_texts, least_texts, "lang")
    order = [F.desc("n"), "word", "lang"]
    counts = stored(sample.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    own = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= least_words).drop("rank")
    rows = sorted({tuple(r) for part in (counts.orderBy(*order).limit(max_words), own) for r in part.collect()})
    languages = sorted({lang for lang, _, _ in rows})
    words, groups = defaultdict(Counter), [defaultdict(Counter) for _ in range(LONGEST)]
    for lang, word, n in rows:
        words[word][lang] += n
        for size in range(1, LONGEST + 1):
            for g in letter_groups(word, size):
                groups[size - 1][g][lang] += n
    return LanguageModel(languages, _log_frequencies(words, languages), [_log_frequencies(g, languages) for g in groups])


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score): the likeliest language of each whole text and its probability.

    Texts that are null or have no letter are ``und`` with score 0, as is
    everything when the model has learned no language.  Of equally likely
    languages the first in alphabetical order is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = WordTable(model.rows)
        for batch in in_slices(batches):
            langs, scores = [], []
            for group in in_groups(batch.column("text").to_pylist()):
                words = [words_of(t) if model.languages else [] for t in group]
                counts = np.array([len(w) for w in words])
                total = sums(table.take([w for ws in words for w in ws]), counts) if counts.any() else np.zeros((len(group), 1))
                chance = np.exp(total - total.max(axis=1, keepdims=True))
                best = chance.argmax(axis=1)
                scores += np.where(counts > 0, 1 / chance.sum(axis=1), 0.0).tolist()
                langs += [model.languages[b] if n else UNKNOWN for b, n in zip(best.tolist(), counts.tolist(), strict=True)]
            yield pa.record_batch([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(identify, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
