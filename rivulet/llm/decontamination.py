"""Benchmark questions in training texts, also with other numbers and names.

Texts become templates: numbers, units after a number, and names give way to
typed placeholders.  Texts and questions are joined on windows of template
words.  A question with new numbers or names still matches; it counts as the
same question if equal slots of the question are filled equally in the text.
Questions too short for a window, or made up mostly of placeholders, are
looked for word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix
from .sketches import slot_counts, slots
from .words import WordTable, in_groups, in_slices

WINDOW = 8  # template words
LITERAL = 5  # of them at least so many that are no placeholder
NUMBER = regex.compile(r"[$€£]?[+-]?\p{N}+(?:[.,:/]\p{N}+)*%?")
AROUND = regex.compile(r"^[^\p{L}\p{N}$€£+-]+|[^\p{L}\p{N}%]+$")  # punctuation before and behind a word
_BEFORE, _BEHIND = ("".join(chr(c) for c in range(128) if not chr(c).isalnum() and chr(c) not in kept) for kept in ("$+-", "%"))  # the same for ASCII
UNITS = frozenset("""mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton tons ml l liter
liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years
percent degrees dollar dollars euro euros cent cents mph kmh w kw v hz""".split())
_NUMBER, _UNIT, _NAME, _STOP, _WORD = 1, 2, 4, 8, 16
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _all_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; those for the usual number of words are kept."""
    power, inverse = _all_powers(1 << max(18, n.bit_length()))
    return power[:n], inverse[:n]


def _run_hashes(word: np.ndarray, text: np.ndarray, lengths: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the first words (by index) of all runs of so many words within one text, and the runs' hashes."""
    if not lengths:
        return
    power, inverse = _powers(len(word))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(word * power)))
    for length in lengths:
        n = max(len(word) - length + 1, 0)
        at = np.flatnonzero(text[:n] == text[length - 1:])
        yield length, at, mix((sums[at + length] - sums[at]) * inverse[at] + np.uint64(length)) | np.uint64(1)


class Templates:
    """Windows over the template words of texts."""

    def __init__(self) -> None:
        self.words = WordTable(self._rows)
        self.placeholders = mix(np.arange(101, 104, dtype=np.uint64))

    @staticmethod
    def _rows(words: list[str]) -> np.ndarray:
        """For each word: its hash in lower case without punctuation around it, and what it can be."""
        out = np.zeros((len(words), 2), np.uint64)
        for i, word in enumerate(words):
            core = word.lstrip(_BEFORE).rstrip(_BEHIND) if word.isascii() else AROUND.sub("", word)
            kind, lower = (_WORD if core else 0) | (_STOP if word[-1] in ".!?:" else 0), (core or word).lower()
            if not core.isalpha() and NUMBER.fullmatch(core):
                kind |= _NUMBER
            elif lower in UNITS:
                kind |= _UNIT
            elif core[:1].isupper():
                kind |= _NAME
            out[i] = xxhash.xxh3_64_intdigest(lower.encode("utf-8", "surrogatepass")), kind
        return out

    def windows(self, texts: list[str | None], lengths: Sequence[int] | None = None) -> Iterator[tuple]:
        """For some texts at a time: 0, each window's first word (by index) and hash, and a function that tells about the words.

        That function gives text (by number), position, slot type and hash of
        each word.  It is called for windows that matter, which are few.

        Windows with too few literal words are left out.  Runs of words as they
        stand follow in the same form, with their length in place of 0 and no
        slots: those of the given ``lengths`` or, by default, each text without
        a window as a whole.
        """
        done = 0
        for group in in_groups(texts):
            split = [t.split() if t else [] for t in group]
            word, kind = self.words.take([w for ws in split for w in ws]).T
            every_word, every_text = word, np.repeat(np.arange(done, done + len(group)), [len(ws) for ws in split])  # signs between numbers tell one sum from another
            done += len(group)
            real = (kind & np.uint64(_WORD)) > 0  # punctuation on its own is skipped
            word, kind, text = (every_word, kind, every_text) if real.all() else (word[real], kind[real], every_text[real])
            if not len(word):
                continue
            first = np.concatenate(([True], text[1:] != text[:-1]))
            special = np.flatnonzero(kind & np.uint64(_NUMBER | _UNIT | _NAME))  # most words are none of these
            before = special - 1  # what counts for the first word of all is ``first``
            begins, kinds = first[special], kind[special]
            opens = begins | ((kind[before] & np.uint64(_STOP)) > 0)  # a capital at a sentence's start is no name
            number = (kinds & np.uint64(_NUMBER)) > 0
            unit = ((kinds & np.uint64(_UNIT)) > 0) & ~begins & ((kind[before] & np.uint64(_NUMBER)) > 0)
            found = number * 1 + unit * 2 + (((kinds & np.uint64(_NAME)) > 0) & ~opens) * 3
            slot, template = np.zeros(len(word), np.int8), word.copy()
            slot[special] = found
            template[special[found > 0]] = self.placeholders[found[found > 0] - 1]
            slots_before = np.concatenate(([0], np.cumsum(slot > 0)))
            for _, at, h in _run_hashes(template, text, [WINDOW]):
                good = slots_before[at + WINDOW] - slots_before[at] <= WINDOW - LITERAL
                at, h = at[good], h[good]
            yield 0, at, h, partial(self._about, text, slot, word)
            about = partial(self._about, every_text, np.zeros(len(every_text), np.int8), every_word)
            if lengths is None:
                bare = np.setdiff1d(text, text[at])
                size = np.bincount(every_text)[bare]
                for length in np.unique(size).tolist():
                    those = np.isin(every_text, bare[size == length])
                    for _, at, h in _run_hashes(every_word[those], every_text[those], [length]):
                        yield length, np.flatnonzero(those)[at], h, about
            else:
                for length, at, h in _run_hashes(every_word, every_text, lengths):
                    yield length, at, h, about

    @staticmethod
    def _about(text: np.ndarray, slot: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        return text, np.arange(len(text)) - np.searchsorted(text, text), slot, word


def _matches(texts: DataFrame, wanted: np.ndarray | None, lengths: Sequence[int] | None = None) -> DataFrame:
    """(id, hash, position, windows, slots, run) for each window or run of words, or for those whose hash may be ``wanted``.

    ``windows`` is how many rows the text has, ``run`` the length of a run of words and 0 for a window.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    shared = texts.sparkSession.sparkContext.broadcast(None if wanted is None else np.packbits(wanted > 0))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        bits = None if shared.value is None else np.unpackbits(shared.value).astype(bool)
        for batch in in_slices(batches):
            row, h, position, filled, run = [], [], [], [], []
            for length, at, hashes, about in templates.windows(batch.column("text").to_pylist(), lengths):
                if bits is not None:
                    hit = bits[slots(hashes >> np.uint64(20))]
                    at, hashes = at[hit], hashes[hit]
                if not len(at):
                    continue
                text, place, slot, word = about()
                row.append(text[at])
                h.append(hashes.view(np.int64))
                position.append(place[at])
                filled += [word[k:k + WINDOW][slot[k:k + WINDOW] > 0].view(np.int64) for k in at.tolist()]
                run.append(np.full(len(at), length))
            if row:
                row = np.concatenate(row)
                yield pa.record_batch([batch.column("id").take(pa.array(row)), pa.array(np.concatenate(h)), pa.array(np.concatenate(position), pa.int32()),
                                       pa.array(np.bincount(row, minlength=1)[row], pa.int32()), pa.array(filled, pa.list_(pa.int64())), pa.array(np.concatenate(run), pa.int32())],
                                      names=["id", "hash", "position", "windows", "slots", "run"])

    return texts.select("id", "text").mapInArrow(find, f"id {id_type}, hash long, position int, windows int, slots array<long>, run int")


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, coverage, exact): texts that hold a benchmark item, one row for each such pair.

    ``coverage`` is the share of the item's windows that the text holds, at
    least the given one.  Only places count where equal slots of the item are
    filled equally; ``exact`` tells that all are filled as in the item.  Windows
    made up mostly of placeholders do not count; an item without any other, or
    of fewer than eight words, is found where all its words stand in a row as
    they are.  Null texts and items without words match nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    wanted = slot_counts(items, lambda: lambda some: (h >> np.uint64(20) for _, _, h, *_ in Templates().windows(some)))
    asked = _matches(items, None)
    lengths = sorted(r["run"] for r in asked.where("run > 0").select("run").distinct().collect())
    asked = asked.select("hash", F.col("id").alias("item"), F.col("position").alias("item_position"), F.col("windows").alias("item_windows"), F.col("slots").alias("item_slots"))
    found = _matches(texts, wanted, lengths).select("id", "hash", "position", "slots").join(asked, "hash")
    # one occurrence of an item: the windows at one distance between text and item
    place = found.groupBy("id", "item", (F.col("position") - F.col("item_position")).alias("shift"), "item_windows").agg(
        F.collect_set("item_position").alias("at"), F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("filled"))
    place = place.where(F.size(F.array_distinct(F.transform("filled", lambda x: x["item_slots"]))) == F.size("filled"))
    return (place.withColumn("same", F.forall("filled", lambda x: x["item_slots"] == x["slots"]))
                 .groupBy("id", "item", "item_windows").agg(F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("covered"), F.bool_and("same").alias("exact"))
                 .withColumn("coverage", F.col("covered") / F.col("item_windows")).where(F.col("coverage") >= coverage)
                 .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "coverage", "exact"))
