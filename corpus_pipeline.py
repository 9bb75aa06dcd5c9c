"""Preparation of a document table for training: filter, clean, deduplicate, encode.

Each stage takes the documents that its predecessor left and returns them in
the same columns; the last one returns token ids.  ``run`` writes every
stage's result to the shared folder and starts the next from those files.
Lists of ids to leave out are written too: Spark then knows their size before
it decides whether the texts must be sent over the network to meet them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.byte_bpe import encode_texts, read_ranks
from rivulet.llm.decontamination import find_leaks
from rivulet.llm.line_dedup import drop_boilerplate_lines
from rivulet.llm.near_duplicates import near_duplicate_groups
from rivulet.llm.tables import stored
from rivulet.llm.toxicity import drop_toxic_texts, learn_toxicity
from rivulet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that are more likely toxic than not, judged by the labelled ones."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return drop_toxic_texts(docs, learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out the lines that many documents of one source share; no document is left out.

    Documents that consist mostly of such lines are edited copies of each
    other; they stay whole for the next stage, which keeps one of them.
    """
    cleaned = drop_boilerplate_lines(docs, "source", most=0.5)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = stored(near_duplicate_groups(docs).where("component_id != doc_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item."""
    leaks = stored(find_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return encode_texts(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
