"""Jobs that apply the text operators to whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import read_table
from .byte_bpe import encode_texts, read_ranks
from .decontamination import find_leaks
from .fingerprints import as_text, likeness, sketch, with_anchors, with_next_text
from .language import identify_language, learn_languages
from .line_dedup import drop_boilerplate_lines, html_lines
from .near_duplicates import near_duplicate_groups
from .repeats import remove_repeats
from .sharding import shard_of, write_shards
from .tables import stored
from .target_sampling import resample_towards
from .token_counts import count_tokens, read_pieces
from .token_files import read_token_files, write_token_files
from .toxicity import learn_toxicity, score_toxicity


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0 of 5."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    known = docs.where(fold("doc_id", 5) != 0).join(labels.where(fold("doc_id", 5) != 0), "doc_id")
    return score_toxicity(docs, learn_toxicity(known)).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "passages")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its near-duplicate group: 4-word shingles, overlap of 85 per cent or more."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), width=4, percent=85)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the languages given outside fold 2 of 4."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.where(fold("doc_id", 4) != 2))
    return identify_language(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the decoded text."""
    encoded = encode_texts(read_table(spark, base_dir, "documents"), read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), decode=True)
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_lines_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every web page without the lines that many pages of its host share."""
    pages = read_table(spark, base_dir, "pages").select("page_id", F.parse_url("url", F.lit("HOST")).alias("host"), html_lines("html").alias("text"))
    # taking pages apart costs more than all that follows, which reads them twice
    return drop_boilerplate_lines(stored(pages, "page-texts"), "host", count_col="n_dropped", few_pages=3)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers and names."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document.

    Shows how far a fingerprint follows an edit (``near_edited``) and how far
    it is from an unrelated text (``near_next``).
    """
    docs = with_next_text(read_table(spark, base_dir, "documents")).withColumn("n_chars", F.char_length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half)))
    for name in ("text", "edited", "next_text"):
        docs = with_anchors(docs, name, f"{name}_sketch").withColumn(f"{name}_sketch", sketch(f"{name}_sketch"))
    return docs.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       as_text("text_sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
                       likeness("text_sketch", "edited_sketch").alias("near_edited"), likeness("text_sketch", "next_text_sketch").alias("near_next"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary of a sentencepiece file."""
    return count_tokens(read_table(spark, base_dir, "documents"), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document repeats of earlier ones: bytes and stretches removed, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, base_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in the written token files, with the length and checksum of its ids as read back."""
    path = scratch_dir(spark, "token-files")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as tokenizer:
        write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer.read(), end_id=2)
    texts = stored(read_token_files(spark, path).select("file", "id", (F.octet_length("token_ids") / 4).cast("long").alias("n"), F.crc32("token_ids").alias("crc")), "token-lengths")
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each file
    files = texts.groupBy("file").agg(F.min("id").alias("first"), F.sum("n").alias("n")).select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("file").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (texts.withColumn("end", F.sum("n").over(within)).join(files, "file")
                 .select(F.col("id").alias("doc_id"), (F.col("before") + F.col("end") - F.col("n")).alias("start"), F.col("n").alias("n_tokens"), F.col("crc").alias("ids_crc32")))


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's words, and the tenth of all longer documents drawn by it."""
    return resample_towards(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), longest=1)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 16 written training shards, and its shard if there were one more."""
    rows = write_shards(read_table(spark, base_dir, "documents"), scratch_dir(spark, "shards"), 16)
    doc_id, text = F.col("record")["doc_id"], F.coalesce(F.col("record")["text"].cast("binary"), F.lit(b""))
    return rows.select(doc_id.alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
                       "shard", "slot", shard_of(doc_id, 17).alias("grown_shard"))
