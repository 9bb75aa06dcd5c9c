"""Text operators against plain-Python versions, on small rows made up for the tests."""

import bisect
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import line_dedup, near_duplicates, repeats
from rivulet.llm.byte_bpe import GPT2_PATTERN, decode_ids, encode_texts, piece_encoder, read_ranks, token_bytes
from rivulet.llm.components import connected
from rivulet.llm.decontamination import find_leaks
from rivulet.llm.fingerprints import likeness, sketch, with_anchors, with_next_text
from rivulet.llm.id_coder import BLOCK, DamagedBlock
from rivulet.llm.id_coder import decode_ids as decode_blocks
from rivulet.llm.id_coder import encode_ids
from rivulet.llm.language import identify_language, learn_languages
from rivulet.llm.line_dedup import drop_boilerplate_lines, html_lines
from rivulet.llm.near_duplicates import near_duplicate_groups
from rivulet.llm.repeats import remove_repeats
from rivulet.llm.suffix_order import suffix_order, suffix_orders
from rivulet.llm.token_counts import SPACE, PieceCounter, count_tokens
from rivulet.llm.token_files import WordIds, read_token_files, write_token_files
from rivulet.llm.toxicity import drop_toxic_texts, learn_toxicity, maximal_runs, score_toxicity
from rivulet.llm.words import in_slices

SCHEMA = "doc_id long, text string, id string, n long, word string"  # with columns that operators use inside


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unrelated, copied and edited texts, and odd ones."""
    rng = random.Random(5)
    base = [words(rng, rng.randrange(5, 400)) for _ in range(12)]
    edited = []
    for _ in range(60):
        w = rng.choice(base[:3]).split()
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = "new"
        edited.append(" ".join(w))
    return [*base, *edited, *base[:4], None, "", "  \n ", "one", "one", "two words", "É é", words(rng, 9000), "a" * 3000, "a" * 3000]


def shingles(text, width):
    w = re.findall(r"[^ \t-\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicate_groups(spark, texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(table(spark, texts), width, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_large_group_of_near_copies(spark, monkeypatch):
    """The join on prefix shingles hardly grows faster than the number of copies, and no link is lost."""
    rng = random.Random(6)
    base, edited = words(rng, 300, 5000).split(), []
    for _ in range(240):
        w = list(base)
        for k in rng.sample(range(300), rng.randrange(2, 13)):
            w[k] = f"new{rng.randrange(10**6)}"
        edited.append(" ".join(w))
    joined = []
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest, check=near_duplicates._verified: joined.append(pairs.count()) or check(pairs, *rest))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table(spark, edited), 4, 85).collect()}
    sets, group = [shingles(t, 4) for t in edited], list(range(len(edited)))
    for a, b in itertools.combinations(range(len(edited)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group)) and len(set(group)) < 240
    assert sum(joined) < 240 * 239 / 8


def test_one_large_group_among_many_small_ones(spark, monkeypatch):
    """Copies of one text are not all paired with each other, however many other texts have few copies."""
    rng = random.Random(8)
    copies = []
    for size in [120, *[2] * 700]:
        base = words(rng, 120, 10**6).split()
        copies += [(" ".join([*base[:k], "edited", *base[k + 1:]]), len(copies)) for k in (rng.randrange(120) for _ in range(size))]
    joined = []
    monkeypatch.setattr(near_duplicates, "_candidates", lambda pairs, *rest, check=near_duplicates._candidates: joined.append(pairs.count()) or check(pairs, *rest))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(table(spark, [t for t, _ in copies]), 4, 85).collect()}
    assert got == {i: first for i, (_, first) in enumerate(copies)}
    assert sum(joined) < 35_000


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected(links).collect()} == {(i, 0) for i in range(41)} | {(60, 60), (61, 60)}


def test_repeats_to_the_byte(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = [False] * len(data)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = [True] * 50
        seen |= set(strings)
        spans = [(len(list(g)), v) for v, g in itertools.groupby(gone)]
        want[i] = (len(data), sum(n for n, v in spans if v), sum(v for _, v in spans), bytes(x for x, v in zip(data, gone, strict=True) if not v))
    got = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["spans"]), len(r["spans"]), bytes(r["kept"])) for r in remove_repeats(table(spark, texts)).collect()}
    assert got == want


@pytest.mark.parametrize("limits", [(60, 1000), (1 << 17, 2)])
def test_repeats_do_not_depend_on_how_runs_are_grouped(spark, texts, monkeypatch, limits):
    docs = table(spark, [*texts, "=" * 900, "-" + "=" * 700])
    want = {r["doc_id"]: r["spans"] for r in remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "ORDERED", limits[0])
    monkeypatch.setattr(repeats, "SPREAD", limits[1])
    pieces = [p for n in (30, 40) for p in repeats._pieces(b"x" * 400, n, np.array([7], np.uint64), np.array([0]), np.array([350]), np.array([1 + 3 // limits[1]]))]
    found = [r for b in repeats._ordered([pa.record_batch([pa.array(c) for c in zip(*sorted(pieces), strict=True)], names=list("goiap"))]) for r in b.to_pylist()]
    firsts = {}
    for r in found:
        if r["string"]:
            firsts[r["string"]] = min(r["id"], firsts.get(r["string"], r["id"]))
    later = {r["at"] for r in found if r["id"] == 40 and (r["string"] is None or firsts[r["string"]] == 30)}
    assert later == set(range(351)) and not any(r["id"] == 30 and r["string"] is None for r in found)
    assert {r["doc_id"]: r["spans"] for r in remove_repeats(docs).collect()} == want


def test_suffix_order_against_sorting():
    rng = random.Random(8)
    for _ in range(2000):
        data = bytes(rng.choice(b"ab\xff"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(40)))
        assert suffix_order(data) == sorted(range(len(data)), key=lambda i: data[i:])


def test_suffix_orders_of_many_texts_against_sorting():
    rng = random.Random(9)
    for _ in range(300):
        texts = [bytes(rng.choices(range(rng.choice([1, 2, 3, 256])), k=rng.choice([0, 1, 2, 5, 30, 200]))) for _ in range(rng.randint(1, 12))]
        starts = itertools.accumulate(map(len, texts), initial=0)
        want = [start + i for start, text in zip(starts, texts, strict=False) for i in sorted(range(len(text)), key=lambda i: text[i:])]
        assert suffix_orders(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts])).tolist() == want


def test_byte_bpe_matches_tiktoken_and_decodes(spark, texts):
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choice("ab  \n▁é漢𝄞<|>0x'sthe\t\x85") for _ in range(rng.randrange(60))) for _ in range(300)]
    for row in encode_texts(table(spark, texts + odd), ranks, decode=True).collect():
        text = (texts + odd)[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_piece_cache_forgets_without_changing_ids():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder, tokens = piece_encoder(ranks, GPT2_PATTERN), token_bytes(ranks)
    encoder.limit = 3
    for text in ("one two three four five", "six one seven two", "one"):
        assert decode_ids(encoder.of_texts([text])[0].astype("<u4").tobytes(), tokens) == text.encode()


def test_a_task_gives_back_what_earlier_ones_freed():
    def resident():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    blocks = [b"x" * (60_000 + i) for i in range(4000)]  # 240 MB
    full, last = resident(), blocks.pop()
    blocks.clear()
    assert list(in_slices([])) == [] and last
    assert resident() < full - 200


def test_token_counts_match_the_library(spark, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = [("<unk>", 0.0), (SPACE, -2.0), ("a", -3.0), ("aa", -6.0), ("aaa", -9.0), (f"{SPACE}w", -3.0), ("w1", -5.0), ("1", -4.0), ("11", -8.0), ("one", -4.0), (f"{SPACE}one", -6.0)]
    library = Tokenizer(models.Unigram(pieces, 0, False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(table(spark, texts), pieces).collect()}
    assert got == {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}
    assert PieceCounter(pieces).count("aaaa") == 2  # of equal scores, the longer last piece


def test_token_files_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, path = Tokenizer.from_file(file), str(tmp_path / "ids")
    odd = [*texts, "<|endoftext|> It's\tİ Σ é\x85x", "end. So?! a.b c,\nIt's, e\u0301, x1. ... can't.", "tail.", "I'll, we'd."]
    with open(file, encoding="utf-8") as content:
        write_token_files(table(spark, odd), path, content.read(), end_id=2)
    rows = read_token_files(spark, path).collect()
    assert {r["id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in rows} == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(odd)}
    files = sorted({r["file"] for r in rows})
    ids = [sorted(r["id"] for r in rows if r["file"] == f) for f in files]
    assert [i for some in ids for i in some] == list(range(len(odd)))  # files are in order of ids


def test_words_are_encoded_together_and_looked_up_later():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    library, rng = Tokenizer.from_str(content), random.Random(4)
    encoder, given = WordIds(content, limit=2000), []
    encode = encoder._encode
    encoder._encode = lambda texts: given.extend(texts) or encode(texts)
    forms = ["".join(rng.choices("abcdeé", k=7)) + rng.choice(["", ".", "?!"]) for _ in range(5000)]
    for some in (forms[:3000], forms[:3000], forms[1000:], ["it's x² \x01", None, "", *forms[:9]], forms[4000:]):
        ids, counts = encoder.of_texts(pa.array([t and f"{t} {t}" for t in some]), 2)
        want = [[*library.encode(f"{t} {t}" if t else "", add_special_tokens=False).ids, 2] for t in some]
        assert ids.tolist() == [i for text in want for i in text] and counts.tolist() == [len(text) for text in want]
    assert len(given) < 300  # texts for the tokenizer, though there are 5000 words


@pytest.mark.parametrize("ids", [[], [65535], [7] * (BLOCK + 1), list(range(0, 65536, 3)), [1, 2, 3, 4] * 3000])
def test_id_blocks(ids):
    coded = encode_ids(np.array(ids, np.uint32))
    assert decode_blocks(coded).tolist() == ids
    for broken in (coded[:-1], coded[:17] + bytes([coded[17] ^ 255]) + coded[18:]) if len(ids) > 1 else ():
        with pytest.raises(DamagedBlock):
            decode_blocks(broken)


def test_coded_ids_are_shorter_than_deflated_ones():
    """On ids of made-up words, a few hundred of which make up most of the text."""
    rng = np.random.default_rng(2)
    forms = [rng.integers(0, 49_000, rng.integers(1, 5)) for _ in range(20_000)]
    ids = np.concatenate([forms[k] for k in np.minimum(rng.zipf(1.3, 150_000), len(forms)) - 1]).astype(np.uint32)
    assert len(encode_ids(ids)) < 0.9 * len(zlib.compress(ids.astype("<u2").tobytes(), 9))


def test_toxic_passages(spark):
    """Made-up insults: two words, and one stem with changing endings."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        w, toxic = words(rng, rng.randrange(5, 200)).split(), i % 6 == 0
        for _ in range(3 * toxic):
            w.insert(rng.randrange(len(w)), rng.choice(["grolk", "Snarb", f"vexul{rng.randrange(99)}"]))
        rows.append((" ".join(w), int(toxic)))
    examples = spark.createDataFrame([*rows[:600], (None, 1), ("w1", None)], "text string, label int")
    model = learn_toxicity(examples)
    got = {r["doc_id"]: r for r in score_toxicity(table(spark, [t for t, _ in rows[600:]] + [None, "", "?"]), model).collect()}
    left = drop_toxic_texts(table(spark, [t for t, _ in rows[600:]] + [None, "", "?"]), model)
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in got.items() if not r["predicted"]} and left.columns == ["doc_id", "text", "id", "n", "word"]
    right = sum(got[i]["predicted"] == label for i, (_, label) in enumerate(rows[600:]))
    assert right >= 295
    assert all(got[i]["score"] < 0.5 and not got[i]["passages"] for i in (300, 301, 302))
    first = next(i for i, (_, label) in enumerate(rows[600:]) if label and got[i]["predicted"])
    found = [rows[600 + first][0][p["start"]:p["end"]].lower() for p in got[first]["passages"]]
    assert any(re.search("grolk|snarb|vexul", f) for f in found)
    assert learn_toxicity(examples.where("label = 0")).words == {}


def test_maximal_runs_against_repeated_search():
    def search(s, start=0):
        best = max(((sum(s[i:j + 1]), i - j, i, j) for i in range(len(s)) for j in range(i, len(s))), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return [*search(s[:i], start), (start + i, start + j), *search(s[j + 1:], start + j + 1)]

    rng = random.Random(2)
    for _ in range(500):
        s = [rng.choice([-3, -2, 1.25, 2, 5]) + rng.random() / 100 for _ in range(rng.randrange(12))]
        assert [(a, b) for a, b, _ in maximal_runs(s)] == search(s)


def test_language_of_known_and_unseen_words(spark):
    known = [("the cat and the dog sleep in the house", "en"), ("die katze und der hund schlafen im haus", "de"), ("le chat et le chien dorment", "fr"), ("nothing", None), (None, "en")]
    model = learn_languages(spark.createDataFrame(known * 3, "text string, lang string"))
    got = [(r["lang_pred"], r["score"]) for r in identify_language(table(spark, ["the dog", "der hund", "le chien", "hunden katzen", None, "", "123 !"]), model).orderBy("doc_id").collect()]
    assert [x for x, _ in got] == ["en", "de", "fr", "de", "und", "und", "und"]
    assert all(0 < s <= 1 for _, s in got[:4]) and all(s == 0 for _, s in got[4:])
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_language(table(spark, ["the dog"]), nothing).first()["lang_pred"] == "und"


def test_rare_languages_are_learned(spark):
    common = [(f"the dog and cat number {i}", "en") for i in range(3000)]
    model = learn_languages(spark.createDataFrame([*common, ("le chien et les chats", "fr"), ("der hund und die katzen", "de")], "text string, lang string"), max_texts=50, max_words=5, least_texts=20, least_words=10)
    assert model.languages == ["de", "en", "fr"] and {"hund", "chien", "dog"} <= set(model.words)
    assert [r["lang_pred"] for r in identify_language(table(spark, ["les chats", "die katzen", "the cat"]), model).orderBy("doc_id").collect()] == ["fr", "de", "en"]


def test_boilerplate_lines(spark):
    pages = [("a", f"Menu\nown {i}\n\n  Menu\t\nlast") for i in range(10)] + [("a", None), ("a", ""), (None, "Menu"), ("b", "Menu\nx")]
    df = spark.createDataFrame([(i, h, t, 7) for i, (h, t) in enumerate(pages)], "id long, host string, text string, line long")
    got = [tuple(r) for r in drop_boilerplate_lines(df, "host", ratio=0.5, count_col="dropped").orderBy("id").collect()]
    assert got == [(i, "a", f"own {i}\n", 7, 3) for i in range(10)] + [(10, "a", None, 7, 0), (11, "a", "", 7, 0), (12, None, "Menu", 7, 0), (13, "b", "Menu\nx", 7, 0)]
    html = spark.createDataFrame([("<html><script>a<b</script><p>One <b>two</b></p><!-- no --><ul><li>three</li></ul>",), (None,)], "html string")
    assert [r[0] for r in html.select(html_lines("html")).collect()] == ["One two\nthree", None]


def test_copies_of_a_page_are_no_boilerplate(spark):
    copy = "first line\nsecond line\nMenu"
    texts = [copy] * 20 + [copy.replace("\n", " \n\n")] * 5 + [f"Menu\nown {i}" for i in range(9)]
    df = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "id long, host string, text string")
    got = [r["text"] for r in drop_boilerplate_lines(df, "host").orderBy("id").collect()]
    assert got == ["first line\nsecond line"] * 20 + ["first line \n\nsecond line \n"] * 5 + [f"own {i}" for i in range(9)]


@pytest.mark.parametrize("copied", [False, True])
def test_edited_copies_keep_the_lines_that_they_share(spark, monkeypatch, copied):
    if not copied:  # as if the lists were too long to copy to every task
        monkeypatch.setattr(line_dedup, "LISTS", 0)
    shared = [f"a shared paragraph, number {k}" for k in range(6)]
    edited = ["\n".join([*shared[:i % 6], f"edited {i}", *shared[i % 6 + 1:]]) for i in range(30)]
    pages = ["\n".join(["menu", *[f"own text {i} {k}" for k in range(3)]]) for i in range(30)]
    rows = spark.createDataFrame([(i, t, "h") for i, t in enumerate([*edited, *pages, None, ""])], "n long, text string, host string")
    got = [r["text"] for r in drop_boilerplate_lines(rows, "host", most=0.5).orderBy("n").collect()]
    assert got == [*edited, *[p.removeprefix("menu\n") for p in pages], None, ""]


def test_boilerplate_of_small_hosts(spark):
    pages = [("small", f"Menu\nown {i}") for i in range(3)] + [("middle", f"Menu\nown {i}" if i < 4 else f"own {i}\nRare" if i < 7 else f"own {i}") for i in range(15)]
    df = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(pages)], "id long, host string, text string")
    got = [r["text"] for r in drop_boilerplate_lines(df, "host", few_pages=3).orderBy("id").collect()]
    assert got == [t.removeprefix("Menu\n") for _, t in pages]


def test_benchmark_leaks_with_other_numbers_and_names(spark):
    """Made-up questions in made-up texts."""
    item = "When the farmer Anton sold 12 apples for 30 cents each at noon how much did Anton earn from the apples"
    items = spark.createDataFrame([(7, item), (8, "too short to tell"), (9, None), (10, "")], "item_id long, text string")
    other = item.replace("12", "45").replace("30", "99").replace("Anton", "Berta")
    mixed = item.replace("Anton", "Berta", 1)  # one person became two
    docs = [f"so it goes and on it went {x} and then it was over" for x in (item, other, mixed, "nothing at all")] + [None, "", item[:40]]
    got = {(r["doc_id"], r["item_id"]): r["exact"] for r in find_leaks(table(spark, docs), items).collect()}
    assert got == {(0, 7): True, (1, 7): False}


def test_benchmark_leaks_whose_new_numbers_coincide(spark):
    """A made-up question."""
    item = "When the farmer sold 12 apples for 30 cents each at noon how much did he earn from the apples"
    leaks = find_leaks(table(spark, [item.replace("12", "20").replace("30", "20")]), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["coverage"], r["exact"]) for r in leaks.collect()] == [(0, 1, False)]


def test_benchmark_leaks_of_short_items_and_sums(spark):
    """Made-up questions in made-up texts."""
    items = ["What is the capital of France?", "12 + 7 = 19 and 19 + 3 = 22 so 22 + 1 = 23", "Why?", "...", "one two three four five six seven eight"]
    docs = [f"He asked: {items[0]} Nobody knew.", f"{items[1]}", f"so {items[1]} it is", items[1].replace("+", "-"), "What is the capital", "of France?", "... why not", items[4], None]
    got = {(r["doc_id"], r["item_id"], r["coverage"], r["exact"]) for r in find_leaks(table(spark, docs), table(spark, items).withColumnRenamed("doc_id", "item_id")).collect()}
    assert got == {(0, 0, 1, True), (1, 1, 1, True), (2, 1, 1, True), (6, 2, 1, True), (7, 4, 1, True)}


def test_fingerprints(spark, texts):
    df = with_anchors(table(spark, texts), "text", "anchors")
    assert df.columns == ["doc_id", "text", "id", "n", "word", "anchors"]
    rows = {r["doc_id"]: r["anchors"] for r in df.collect()}
    for i, text in enumerate(texts):
        n = len((text or "").split())
        assert [a["position"] for a in rows[i]] == sorted(a["position"] for a in rows[i])
        assert (len(rows[i]) == min(n, 1)) if n < 5 else all(a["position"] <= n - 5 for a in rows[i])
    assert {a["hash"] for a in rows[0]} == {a["hash"] for a in rows[72]}  # a copy
    moved = spark.createDataFrame([(texts[11], f"x y z {texts[11]}", "")], "a string, b string, c string")
    for c in "abc":
        moved = with_anchors(moved, c, f"{c}s").withColumn(f"{c}s", sketch(f"{c}s"))
    same, near, far, empty = moved.select(likeness("as", "as"), likeness("as", "bs"), likeness("as", "cs"), likeness("cs", "cs")).first()
    assert (same, far, empty) == (1, 0, 1) and near > 0.8


def test_anchors_are_runs_with_their_smallest_pair_at_an_end(spark, texts):
    texts = [*texts[:20], *texts[72:], "a a a a a a a", "a b a b a b a b", "  a b c d e\n"]
    docs = table(spark, texts).unionByName(table(spark, texts[:3]))  # some ids come twice
    df = with_anchors(docs, "text", "anchors")
    runs = [(i, n, *w[n:n + 5]) for i, text in enumerate(texts) for w in [(text or "").split()] for n in range(len(w) - 4)]
    rows = spark.createDataFrame(runs, "doc_id long, position int, a string, b string, c string, d string, e string")
    a, b, c, d, e = (F.xxhash64(x) for x in "abcde")
    pairs = [F.xxhash64(x, y) for x, y in itertools.pairwise((a, b, c, d, e))]
    expected = {i: [] for i in range(len(texts))}
    for i, n, run, *p in sorted(rows.select("doc_id", "position", F.xxhash64(F.xxhash64(pairs[0], pairs[2]), e), *pairs).collect()):
        if min(p) in (p[0], p[3]):
            expected[i].append((n, run))
    got = [(r["doc_id"], [tuple(x) for x in r["anchors"]]) for r in df.collect()]
    assert len(got) == len(texts) + 3
    assert all(anchors == expected[i] for i, anchors in got if len((texts[i] or "").split()) >= 5)
    plan = with_anchors(table(spark, texts), "text", "anchors")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("lambdafunction(") == 5  # passes over the words of a text


def test_likeness_counts_every_anchor_in_order(spark):
    rng = random.Random(8)
    long, passage = words(rng, 3000, 10**6), words(rng, 40, 10**6)
    few = [words(rng, 300, 2) for _ in range(6)]  # with many equal anchors
    parts = [words(rng, 30, 10**6) for _ in range(12)]
    pairs = [(long, f"{long} {passage}"), (long + passage, passage), *itertools.pairwise(few), *[(" ".join(parts), " ".join(rng.sample(parts, 12))) for _ in range(6)]]
    df = spark.createDataFrame(pairs, "a string, b string")
    for c in "ab":
        df = with_anchors(df, c, f"{c}s").withColumn(f"{c}s", sketch(f"{c}s"))
    rows = df.select("a", "as", "bs", likeness("as", "bs").alias("near")).collect()
    assert len(rows) == len(pairs)
    for r in rows:
        a, b = ([x["hash"] for x in r[c]] for c in ("as", "bs"))
        assert len(set(a)) == len(a) and len(set(b)) == len(b)
        at, tails = {h: i for i, h in enumerate(b)}, []
        for i in (at[h] for h in a if h in at):
            k = bisect.bisect_left(tails, i)
            tails[k:k + 1] = [i]
        assert r["near"] == pytest.approx(len(tails) / (len(a) + len(b) - len(tails))) and 0 < r["near"] < 1


def test_next_text(spark, texts):
    got = {r["doc_id"]: (r["text"], r["next_text"]) for r in with_next_text(table(spark, texts)).collect()}
    assert got == {i: (t or "", texts[(i + 1) % len(texts)] or "") for i, t in enumerate(texts)}
    assert [tuple(r) for r in with_next_text(table(spark, ["a"])).collect()] == [(0, "a", "a")]


def test_empty_tables(spark, tmp_path):
    docs = table(spark, ["x"]).where("doc_id < 0")
    ranks = {bytes([b]): b for b in range(256)}
    results = [near_duplicate_groups(docs), remove_repeats(docs), encode_texts(docs, ranks), count_tokens(docs, [("a", 0.0)]), with_next_text(docs),
               drop_boilerplate_lines(docs, "id"), find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_digest_of_nothing_is_defined(spark):
    row = remove_repeats(table(spark, [None])).first()
    assert (row["n_bytes"], row["spans"]) == (0, []) and hashlib.sha256(row["kept"]).hexdigest() == hashlib.sha256(b"").hexdigest()
