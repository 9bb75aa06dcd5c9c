"""The jobs over stored tables, on small tables made up for the tests, and on empty ones."""

import hashlib
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from rivulet.llm import jobs
from rivulet.llm.byte_bpe import GPT2_PATTERN, read_ranks

SCHEMAS = {"documents": "doc_id long, text string, lang string, source string, n_chars int", "labels": "doc_id long, quality int, toxic int",
           "benchmark": "item_id long, text string", "pages": "page_id long, url string, html string"}
QUESTION = "which of these small harbours freezes first when the northern wind turns in late autumn"


CLEAN, NASTY = 400, 100


def texts():
    """Clean texts, nasty ones, and then odd ones, the first of which is a copy and the second a leak."""
    rng = random.Random(12)
    plain = [" ".join(rng.choice(["river", "stone", "amber", "candle", "winter", "meadow"]) + rng.choice("abcdefgh") * rng.randrange(5) for _ in range(60)) for _ in range(CLEAN + NASTY)]
    nasty = [f"{t[:200]} {' '.join(rng.choice(['grolk', 'snarb', 'vexul']) for _ in range(12))} {t[200:]}" for t in plain[CLEAN:]]  # made-up insults
    return [*plain[:CLEAN], *nasty, plain[0], f"intro words here {QUESTION} and an end", None, "", " \n", "\u0301\u0301", "é" * 3000, "\n".join([plain[1], plain[2]])]


@pytest.fixture(scope="module")
def folders(spark):
    """A folder with small tables and one with the same tables without rows."""
    rows = {"documents": [(3 * i, t, None if t is None else "en", "s", len(t or "")) for i, t in enumerate(texts())],
            "labels": [(3 * i, None, int(CLEAN <= i < CLEAN + NASTY)) for i in range(CLEAN + NASTY)], "benchmark": [(1, QUESTION), (2, None), (3, "")],
            "pages": [(i, f"http://h/{i}", f"<p>menu</p><p>own {i}</p>") for i in range(9)] + [(9, None, None), (10, "http://h/x", "")]}
    full, none = (tempfile.mkdtemp(prefix="rivulet-jobs-") for _ in range(2))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).repartition(2).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{none}/{name}.parquet")
    return full, none


def by_id(df):
    return {r["doc_id"]: r.asDict() for r in df.collect()}


def crc(text):
    return zlib.crc32(str(text).encode())


def test_learned_jobs(spark, folders):
    toxic = by_id(jobs.document_toxicity(spark, folders[0]))
    language = by_id(jobs.document_languages(spark, folders[0]))
    for i, text in enumerate(texts()):
        assert toxic[3 * i]["held_out"] == (crc(3 * i) % 5 == 0) and toxic[3 * i]["predicted"] == int(CLEAN <= i < CLEAN + NASTY)
        assert language[3 * i]["held_out"] == (crc(3 * i) % 4 == 2)
        assert language[3 * i]["lang_pred"] == ("en" if any(c.isalpha() for c in text or "") else "und")


def test_token_jobs(spark, folders):
    folder = os.environ["TOKENIZER_DIR"]
    bpe = tiktoken.Encoding("own", pat_str=GPT2_PATTERN, mergeable_ranks=read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), special_tokens={})
    words = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    encoded, files, start = by_id(jobs.document_token_ids(spark, folders[0])), by_id(jobs.document_token_files(spark, folders[0])), 0
    for i, text in enumerate(texts()):
        ids = np.array(bpe.encode_ordinary(text or ""), "<u4").tobytes()
        assert encoded[3 * i] == {"doc_id": 3 * i, "n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                                  "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest()}
        ids = np.array([*words.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert files[3 * i] == {"doc_id": 3 * i, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.tobytes())}
        start += len(ids)


def test_fingerprint_and_shard_jobs(spark, folders):
    prints, shards, some = by_id(jobs.document_fingerprints(spark, folders[0])), by_id(jobs.document_shards(spark, folders[0])), [t or "" for t in texts()]
    for i, text in enumerate(some):
        half = len(text) // 2
        edited = text[:len(text) - half] + some[(i + 1) % len(some)][:half]
        assert prints[3 * i]["n_chars"] == len(text) and prints[3 * i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (shards[3 * i]["size"], shards[3 * i]["text_crc32"]) == (len(text.encode()) + 1, crc(text))
        assert shards[3 * i]["grown_shard"] in (shards[3 * i]["shard"], 16)
    assert prints[0]["fingerprint"] == prints[3 * (CLEAN + NASTY)]["fingerprint"]


def test_jobs_on_copies_leaks_and_pages(spark, folders):
    assert by_id(jobs.near_duplicate_documents(spark, folders[0]))[3 * (CLEAN + NASTY)]["component_id"] == 0
    assert {r["doc_id"] for r in jobs.benchmark_leaks(spark, folders[0]).collect()} == {3 * (CLEAN + NASTY + 1)}
    assert by_id(jobs.documents_without_repeats(spark, folders[0]))[3 * (CLEAN + NASTY)]["n_removed"] == len(texts()[0])
    pages = {r["page_id"]: r["text"] for r in jobs.page_lines_without_boilerplate(spark, folders[0]).collect()}
    assert pages == {**{i: f"own {i}" for i in range(9)}, 9: None, 10: ""}


def test_pipeline(spark, folders):
    stage_ids, docs = [], spark.read.parquet(f"{folders[0]}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, folders[0])
        assert name == "encode" or docs.columns == columns
        stage_ids.append({r["doc_id"] // 3 for r in docs.select("doc_id").collect()})
    copy, leak = CLEAN + NASTY, CLEAN + NASTY + 1
    clean = set(range(len(texts()))) - set(range(CLEAN, CLEAN + NASTY))
    assert stage_ids == [clean, clean, clean - {copy}, clean - {copy, leak}, clean - {copy, leak}]


@pytest.mark.parametrize("job", [jobs.document_toxicity, jobs.near_duplicate_documents, jobs.document_languages, jobs.document_token_ids, jobs.page_lines_without_boilerplate,
                                 jobs.documents_without_repeats, jobs.benchmark_leaks, jobs.document_fingerprints, jobs.document_token_counts, jobs.document_token_files,
                                 jobs.documents_like_benchmark, jobs.document_shards, corpus_pipeline.run])
def test_jobs_on_empty_tables(spark, folders, job):
    assert job(spark, folders[1]).collect() == []
