"""Toxic passages as maximum-scoring runs of words.

A word's score is its log-odds between toxic and other texts, under a
Dirichlet prior that follows the word's overall frequency, so that a few
occurrences prove little.  The first letters of a word are scored as well,
for insults with many endings, and the stronger score counts.  Words that are
not clearly toxic cost a little.
One linear pass finds all maximal runs of words whose scores add up.

How high a run scores by chance follows an extreme-value law: in ``n`` words
of ordinary text, at most ``n * exp(-rate * score)`` runs are expected to
score as much.  Runs expected less than once are reported, and a logistic
curve turns their joint evidence into the probability that the text is toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample
from .words import WordTable, in_groups, in_slices

WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
COST = 0.5  # of each word that is not clearly toxic
PRIOR_WORDS = 10_000  # weight of the prior, in words
CLEAR = 4.0  # standard errors by which a toxic word's log-odds must exceed 0


def forms(word: str) -> list[str]:
    """What a word is scored by: itself (marked by a space) and its beginnings of four to six letters."""
    return [f"{word} ", *[word[:n] for n in (4, 5, 6) if len(word) >= n]]


@dataclass
class ToxicityModel:
    words: dict[str, float]  # scores of the clearly toxic forms
    rate: float = 1.0  # of the extreme-value law
    base: float = -4.0  # of the logistic curve
    slope: float = 8.0


def maximal_runs(scores: Sequence[float]) -> list[tuple[int, int, float]]:
    """(first, last, total) of all maximal runs with a positive total.

    No run can be made longer or shorter without lowering its total, and
    runs do not overlap.  Linear time: each run points to the nearest earlier
    one that starts at a lower running total.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, running total before and after, pointer
    total = 0.0
    for i, score in enumerate(scores):
        total += score
        if score <= 0:
            continue
        first, before = i, total - score
        j = len(runs) - 1
        while True:
            while j >= 0 and runs[j][2] >= before:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= total:
                break
            first, _, before, _, after = runs[j]
            del runs[j:]
            j = after
        runs.append((first, i, before, total, j))
    return [(a, b, right - left) for a, b, left, right, _ in runs]


def passages(at: np.ndarray, gains: np.ndarray, n: int, rate: float) -> list[tuple[int, int, float, float]]:
    """Significant runs of a text of ``n`` words, given where its toxic words stand and their scores.

    Each is (first word, last word, score, runs of that score expected by chance).
    """
    scores = np.empty(2 * len(at) - 1)
    scores[::2] = gains
    scores[1::2] = -COST * (np.diff(at) - 1)  # the words in between, as one step
    found = [(int(at[a // 2]), int(at[b // 2]), s, n * math.exp(-rate * s)) for a, b, s in maximal_runs(scores.tolist())]
    return [x for x in found if x[3] < 1]


def evidence(runs: list[tuple[int, int, float, float]]) -> float:
    """From 0 (no significant run) towards 1."""
    total = -sum(math.log(max(x[3], 1e-300)) for x in runs)
    return total / (1 + total)


def _score_words(rows: list[tuple[str, int, int]]) -> tuple[dict[str, float], float]:
    """Scores of the clearly toxic words, and their share of ordinary text.  rows: word, count in toxic texts, in others."""
    toxic, other = sum(r[1] for r in rows), sum(r[2] for r in rows)
    scores, share = {}, 0.0
    for word, t, o in rows:
        prior = PRIOR_WORDS * (t + o) / (toxic + other)
        t, o = t + prior, o + prior
        odds = math.log(t / (toxic + PRIOR_WORDS - t)) - math.log(o / (other + PRIOR_WORDS - o)) if t < toxic + PRIOR_WORDS and o < other + PRIOR_WORDS else 0.0
        if odds > max(COST, CLEAR * math.sqrt(1 / t + 1 / o)):
            scores[word] = odds
            share += o / (other + PRIOR_WORDS)
    return scores, share


def _rate(rows: list[tuple[str, int, int]], scores: dict[str, float], share: float) -> float:
    """The rate at which exp(rate * score) averages 1 over ordinary words."""
    other = sum(r[2] for r in rows) + PRIOR_WORDS
    total = sum(r[1] + r[2] for r in rows)
    gains = [(scores[w], (o + PRIOR_WORDS * (t + o) / total) / other) for w, t, o in rows if w in scores]
    low, high = 0.0, 10.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = sum(p * math.exp(rate * s) for s, p in gains) + (1 - share) * math.exp(-rate * COST)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def _fit_curve(points: list[tuple[float, int, int, int]]) -> tuple[float, float]:
    """Logistic regression of (evidence, label, count) by Newton's steps, with a weak pull of the slope to 0."""
    x, y, w = (np.array([p[k] for p in points], float) for k in range(3))
    features, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-features @ beta))
        slope = features.T @ (w * (y - p)) - [0.01 * beta[0], 0.1 * beta[1]]
        bend = (features * (w * p * (1 - p))[:, None]).T @ features + np.diag([0.01, 0.1])
        beta += np.clip(np.linalg.solve(bend, slope), -4, 4)
    return float(beta[0]), float(beta[1])


def learn_toxicity(examples: DataFrame, max_texts: int = 20_000) -> ToxicityModel:
    """Learn from rows (text, label), label 1 for toxic; rows with a null in either are left out.

    At most about ``max_texts`` distinct texts are used, which bounds the model.
    Without examples of both kinds no word is toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                # once per text: a burst proves no more
                seen[label].update({f for w in set(WORD.findall(text.lower())) for f in forms(w)})
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.record_batch([pa.array(words, pa.string()), pa.array([seen[1][w] for w in words], pa.int64()),
                                   pa.array([seen[0][w] for w in words], pa.int64())], names=["word", "toxic", "other"])

    sample = bounded_sample(examples.select("text", F.col("label").cast("int").alias("label")).where("text is not null and label in (0, 1)"), max_texts)
    counts = sample.mapInArrow(count, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    # a word needs a few toxic occurrences to stand out; the others matter only by their totals
    rest = F.when(F.col("toxic") >= 3, F.col("word"))
    rows = [tuple(r) for r in counts.groupBy(rest.alias("word")).agg(F.sum("toxic"), F.sum("other")).collect()]
    if not sum(r[1] for r in rows) or not sum(r[2] for r in rows):
        return ToxicityModel({})
    scores, share = _score_words([r for r in rows if r[0] is not None] + [("", t, o) for w, t, o in rows if w is None])
    scores.pop("", None)
    model = ToxicityModel(scores, _rate(rows, scores, share))
    scored = _scan(sample.select(F.col("label").alias("id"), "text"), model)
    points = scored.groupBy(F.round("evidence", 3), "id").count().collect()
    base, slope = _fit_curve([(r[0], r[1], r[2]) for r in points])
    return replace(model, base=base, slope=slope)


class _Scanner:
    """Finds the significant toxic passages of texts."""

    def __init__(self, model: ToxicityModel) -> None:
        self.rate = model.rate
        self.table = WordTable(lambda words: np.array([max(model.words.get(f, 0.0) for f in forms(w)) for w in words], np.float32))

    def scan(self, texts: list[str | None]) -> Iterator[tuple[str | None, list[tuple[int, int, float, float]]]]:
        for group in in_groups(texts):
            lower = [t.lower() if t else "" for t in group]
            words = [WORD.findall(t) for t in lower]
            gains, end = self.table.take([w for ws in words for w in ws]), 0
            toxic = np.flatnonzero(gains)
            for text, ws in zip(group, words, strict=True):
                start, end = end, end + len(ws)
                at = toxic[np.searchsorted(toxic, start):np.searchsorted(toxic, end)]
                at = at[[i == start or ws[i - start] != ws[i - start - 1] for i in at.tolist()]]  # a word said over and over counts once
                yield text, passages(at - start, gains[at], len(ws), self.rate) if len(at) else []


def _scan(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(model)
    id_type = texts.schema["id"].dataType.simpleString()
    runs = "array<struct<start: int, end: int, score: double, expected: double>>"
    run_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(shared.value)
        for batch in in_slices(batches):
            found, strength = [], []
            for text, best in scanner.scan(batch.column("text").to_pylist()):
                strength.append(evidence(best))
                found.append(_in_characters(text, best))
            yield pa.record_batch([batch.column("id"), pa.array(strength, pa.float64()), pa.array(found, run_type)], names=["id", "evidence", "passages"])

    return texts.select("id", "text").mapInArrow(scan, f"id {id_type}, evidence double, passages {runs}")


def drop_toxic_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text ``score_toxicity`` would not predict as toxic.

    Rows are dropped where they are read, so no text is sent over the network.
    """
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scanner = _Scanner(model)
        for batch in in_slices(batches):
            clean = [model.base + model.slope * evidence(best) < 0 for _, best in scanner.scan(batch.column(at).to_pylist())]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _in_characters(text: str | None, runs: list[tuple[int, int, float, float]]) -> list[dict]:
    """Runs of words as runs of characters of the text; ``end`` is the first character after."""
    if not runs:
        return []
    spans, done, out = WORD.finditer(text.lower()), 0, []
    for first, last, score, expected in runs:
        start = next(islice(spans, first - done, None))
        stop = next(islice(spans, last - first - 1, None)) if last > first else start
        done = last + 1
        out.append({"start": start.start(), "end": stop.end(), "score": score, "expected": expected})
    return out


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, predicted, passages) for each whole text.

    ``score`` is the probability that the text is toxic and ``predicted`` 1
    from 0.5 on.  ``passages`` lists the significant toxic passages: start and
    end character (in the lower-cased text), score, and how many such passages
    ordinary text of that length would hold by chance.  Null, empty and
    wordless texts have none and get the score of clean text.
    """
    scanned = _scan(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), model)
    score = 1 / (1 + F.exp(-(F.lit(model.base) + F.lit(model.slope) * F.col("evidence"))))
    return (scanned.withColumn("score", score)
                   .select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"))
