"""The corpus operators against brute force, exact round trips and odd rows.

All texts, pages and vectors below are made up for the tests.
"""

from __future__ import annotations

import math

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventloom.llm import contamination, language_model, licences, main_text, nearest, toxicity, url_filter
from eventloom.llm.components import connected_components
from eventloom.llm.near_duplicates import keep_one_of_each, near_duplicate_components, shingle_set
from eventloom.llm.pieces import PieceCoder, read_model
from eventloom.llm.quality import fit_quality, quality_score
from eventloom.workspace import new_run_dir

DOCS = "doc_id long, text string"
#: Texts that every operator must take: nothing, blanks, one word, marks only, and a long one without spaces.
ODD = [None, "", " \n\t ", "word", "?!", "x" * 50_000]


def _variants(seed: int, groups: int = 6, size: int = 12) -> list[tuple[int, str | None]]:
    """Random texts, each with edited copies, and the odd ones."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = []
    for _ in range(groups):
        base = [rnd.choice(words) for _ in range(60)]
        for _ in range(size):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(60)] = rnd.choice(words)
            texts.append(" ".join(copy))
    texts += ODD + ["a b", "A b", "word"]
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_brute_force(spark, seed):
    rows = _variants(seed)
    sets = {i: set(shingle_set(t, 4).tolist()) for i, t in rows}
    low = {i: i for i in sets}
    before = None
    while low != before:
        before = dict(low)
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    low[i] = min(low[i], low[j])
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS + ", node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs, 4).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}
    assert near_duplicate_components(docs.limit(0), 4).count() == 0


def test_links_beside_the_centre_of_a_group(spark):
    """Made-up groups whose members are mostly not linked to one centre, some of them parts of a longer text."""
    rnd = random.Random(11)
    base, texts = [f"b{i}" for i in range(120)], []
    for family in range(12):
        changed = list(base)
        for i in rnd.sample(range(120), 4):
            changed[i] = f"f{family}"
        for member in range(5):
            copy = list(changed)
            copy[rnd.randrange(120)] = f"m{family}.{member}"
            texts.append(copy)
    texts += [base[:n] for n in range(88, 121, 4)] + [base[30 - n:] for n in range(0, 31, 6)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    sets = [{tuple(t[i:i + 4]) for i in range(len(t) - 3)} for t in texts]
    low = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = min(low[i], low[j])
    assert len(set(low)) > 1
    assert [r.component_id for r in near_duplicate_components(docs, 4).orderBy("doc_id").collect()] == low


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(None, a), (None, a + " more"), (3, b), (3, b), (None, b), (9, c), (7, c + " more"), (7, "alone"), (None, None), (None, None)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text"]
    got = [tuple(r) for r in kept.collect()]
    assert sum((r[1] or "").startswith("a0 ") for r in got) == 1
    assert sorted((r for r in got if not (r[1] or "").startswith("a0 ")), key=str) == sorted(
        [(3, b), (7, c + " more"), (7, "alone"), (None, None), (None, None)], key=str)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_components_that_are_settled_take_no_more_rounds(spark, monkeypatch):
    edges = spark.createDataFrame([(5, 1), (1, 7), (7, 1), (6, 2), (3, 3), (None, 4)], "a long, b long")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda frame, *args: stored.append(1) or checkpoint(frame, *args))
    got = sorted(map(tuple, connected_components(edges).collect()))
    assert got == [(1, 1), (2, 2), (5, 1), (6, 2), (7, 1)]
    assert len(stored) == 1


def test_contamination_equals_word_windows(spark, monkeypatch):
    words = [f"q{i}" for i in range(60)]
    items = [(1, " ".join(words[:20])), (2, "Short, item!"), (3, " ".join(words[25:38])), (4, None), (5, "..."), (2, "Short, item!")]
    texts = [" ".join(words[3:17]).upper(), "a short-item b " + "c " * 60, " ".join(words[25:37]), "é " + "; ".join(words[20:40]), *ODD]
    docs, benchmark = spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string")
    want = {0: (14, 14, ["1"]), 1: (64, 2, ["2"]), 2: (12, 0, []), 3: (21, 13, ["3"])}
    for most in (contamination.MOST_WORDS, 10):
        monkeypatch.setattr(contamination, "MOST_WORDS", most)
        got = {r.doc_id: r for r in contamination.find_contamination(docs, benchmark).collect()}
        assert len(got) == len(texts)
        assert {i: (got[i].n_words, got[i].n_hit, got[i]["items"]) for i in want} == want
        span = got[1].spans[0]
        assert texts[1][span.start:span.end] == "short-item"


def test_contamination_is_judged_row_by_row(spark, monkeypatch, tmp_path):
    words = [f"q{i}" for i in range(60)]
    items = [(1, " ".join(words[:20])), (2, " ".join(words[20:40])), (3, " ".join(words[10:30]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    hit, clean = " ".join(words[:40]), "nothing to see"
    docs = spark.createDataFrame([(1, hit), (1, clean), (1, clean), (None, hit), (None, clean), (None, None), (2, "so " + hit)], DOCS)
    seen = []
    for most in (contamination.MOST_WORDS, 10):
        monkeypatch.setattr(contamination, "MOST_WORDS", most)
        found = contamination.find_contamination(docs, spark.read.parquet(f"{tmp_path}/benchmark.parquet"))
        kept = contamination.drop_contaminated(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        seen.append([sorted(map(str, f.collect())) for f in (found, kept)])
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, clean), (1, clean), (None, clean), (None, None)], key=str)
    assert seen[0] == seen[1] and len(seen[0][0]) == 7


def test_pieces_equal_the_library_and_decode():
    coder, rnd = PieceCoder(read_model()), random.Random(3)
    pieces = [p.replace("▁", " ") for p in coder.ids]
    texts = [t for t in ODD if t is not None] + ["a\tb\n\nc ", "漢字 𝔘 é", "of" * 3_000]
    texts += ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 40))) for _ in range(500)]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == coder.model.encode(text), text[:80]
        assert coder.decode(ids) == text


def test_search_reads_few_parts_of_a_word():
    class Counted(str):
        reads = 0

        def __getitem__(self, part):
            Counted.reads += 1
            return super().__getitem__(part)

    # Made-up words, which no vocabulary has as a whole.
    text = Counted("▁thatshly▁anonbleon▁tiontiontion")
    assert "".join(PieceCoder(read_model()).search(text)) == text
    assert Counted.reads <= 2.5 * len(text)


def test_language_model_counts_are_exact(spark):
    rows = [(i, t) for i, t in _variants(4)]
    docs = spark.createDataFrame(rows, DOCS)
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in rows}
    seen = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(seen.values()) + len(seen) + 1
    counts = language_model.count_corpus(docs.where("doc_id % 3 <> 0"), new_run_dir(spark, "t_counts"))
    assert (counts.tokens, counts.distinct) == (sum(seen.values()), len(seen))
    for r in language_model.score_texts(docs, counts).collect():
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in seen for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / total) for w in words))
        assert r.score <= 0


def test_pairs_seen_once_raise_the_score_of_a_copy(spark):
    texts = [[f"t{i}w{j}" for j in range(50)] for i in range(10)]
    counts = language_model.count_corpus(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS), new_run_dir(spark, "t_counts"))
    docs = spark.createDataFrame([(0, " ".join(texts[0])), (1, " ".join(texts[0][::-1]))], DOCS)
    copy, turned = language_model.score_texts(docs, counts).orderBy("doc_id").collect()
    assert copy.base_score == pytest.approx(turned.base_score)
    assert copy.score > copy.base_score + 49 and turned.score < turned.base_score + 10


def test_count_filter_never_misses():
    keys = np.arange(1, 5_000, dtype=np.uint64) * np.uint64(7919)
    filters = language_model.CountFilter(2)
    levels = np.array([n.bit_length() for n in range(1, 5_000)])
    for level in range(1, levels.max() + 1):
        filters.add(language_model.PAIR, keys[levels == level], level)
    assert (filters.count(language_model.PAIR, keys) >= np.arange(1, 5_000) * 0.75).all()
    assert (filters.count(language_model.PAIR, keys + np.uint64(1)) > 0).mean() < 0.01


def test_nearest_neighbours_of_odd_vectors(spark):
    rnd = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rnd.normal(size=(400, 8)).astype(np.float32))]
    rows += [(400 + i, rows[0][1]) for i in range(40)] + [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    got: dict[int, list] = {}
    for r in nearest.nearest(vectors, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    ids, points = np.array([i for i, v in rows[:440]]), np.array([v for i, v in rows[:440]])
    found = 0
    for query in (i for i in ids if i % 50 == 0):
        away = np.sqrt(((points - points[query]) ** 2).sum(1))
        want = [int(ids[k]) for k in np.lexsort((ids, away)) if ids[k] != query][:10]
        assert len(got[query]) == 10
        found += len(set(want) & set(got[query]))
    assert got[0] == list(range(400, 410)) and found >= 0.9 * 10 * len(got)
    assert nearest.nearest(vectors.limit(0), queries.limit(0)).count() == 0


def test_main_text_leaves_out_what_is_not_content():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>One <b>two</b>
    three.<div class="ad">Buy now</div><p>Four&nbsp;five<form>Name</form></p></article>
    <section id="comments"><p>First! A long comment that says a lot about nothing at all</p></section><footer>&copy; us</footer>"""
    weights = {"": -0.1, "article": main_text.BOUNDARY_SCORE, "main": main_text.BOUNDARY_SCORE}
    assert main_text.main_text(page, weights) == "Head & line\n\nOne two three.\n\nFour five"
    assert [main_text.main_text(p, weights) for p in (None, "", "<", "<p>")] == ["", "", "<", ""]


@pytest.mark.parametrize("page, want", [
    ('<div class="layout has-sidebar"><p>One two</p></div>', "One two"),
    ('<div class="content no-ads"><article><p>One two</p></article></div>', "One two"),
    ('<div class="ad">Buy<article><p>One two</p></article>', "One two"),
    ('<form><main><p>One two</p></main></form>', "One two"),
    ('<p class="notice">Closed on Monday<p>One two', "One two"),
])
def test_main_text_survives_what_looks_like_an_aside(page, want):
    weights = {"": -0.1, "article": main_text.BOUNDARY_SCORE, "main": main_text.BOUNDARY_SCORE}
    assert main_text.main_text(page, weights) == want


@pytest.mark.parametrize("page, want", [
    ('<article><p>One two</p><div class="ad">Buy</article><article><p>Three four five</p></article>', "Three four five"),
    ('<article><p>One two</p><article><p>Three</p></article><p>Four five</p></article>', "One two\n\nThree\n\nFour five"),
    ('<article><p>One two</p><article class="promo"><p>Buy</p></article><p>Four five</p></article>', "One two\n\nFour five"),
    ('<article><p>One two</p><aside><article><p>Buy</p></article></aside><p>Four five</p></article>', "One two\n\nFour five"),
    ('<main><p>One two</p><article><p>Three</p></article><p>Four five</p></main>', "One two\n\nThree\n\nFour five"),
    ('<article><p>One two</p></article><div class="comments"><article><p>I say so too</p></article></div>', "One two"),
    ('<article><p>' + "one " * 3_000 + "</p></article><p>" + "two " * 2_000 + "</p>", " ".join(["one"] * 3_000)),
])
def test_main_text_is_the_whole_article(page, want):
    weights = {"": -0.1, "article": main_text.BOUNDARY_SCORE, "main": main_text.BOUNDARY_SCORE}
    assert main_text.main_text(page, weights) == want


@pytest.mark.parametrize("page", [
    "<div><a>Home</a></div><div><a>News</a></div><article><div><h1>Storm 1</h1></div><div>{}</div><div>The end.</div></article><div>Us</div>",
    "<div><div><a>Home</a></div><div><h1>Storm 1</h1><div><p>{}</p></div><div>The end.</div></div><div><a>News of today</a></div></div>",
    "<td><h1>Storm 1</h1><div><div>{}</div></div><p>The end.",
])
def test_main_text_keeps_headings_and_last_lines(page):
    weights = {"": -0.1, "div": -5.0, "article": main_text.BOUNDARY_SCORE}
    body = " ".join(["rain"] * 40)
    assert main_text.main_text(page.format(body), weights) == f"Storm 1\n\n{body}\n\nThe end."


def test_main_text_of_pages_with_menus_of_divs(spark, tmp_path):
    page = "<div><div><a>Home</a></div><div><a>News</a></div></div><article><h1>Storm {0}</h1><div>Rain fell on town {0}.</div><p>The end.</p></article>"
    rows = [(i, "u", page.format(i)) for i in range(50)] + [(50, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.page_main_text(spark, str(tmp_path)).collect()}
    want = {i: f"Storm {i}\n\nRain fell on town {i}.\n\nThe end." for i in range(50)} | {50: ""}
    assert got == {i: (t, len(t)) for i, t in want.items()}


def test_url_rules_and_cascade(spark):
    urls = {"http://A.example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "x": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "https://spam.net": ("spam.net", "", None, "block"), "s://b.com/de/#a": ("b.com", "/de/", "com/de/", "block"),
            "http://notorg/": ("notorg", "/", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    unwanted = spark.createDataFrame([("spam.net",), ("spam.net",), (None,)], "host string")
    rows = url_filter.filter_urls(pages, unwanted, url_filter.RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == list(urls.values())
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = url_filter.build_cascade(keys)
    assert len(levels) > 1
    assert keys.where(url_filter.is_listed(F.col("key"), levels) != F.col("listed")).count() == 0


def test_hosts_of_every_unwanted_category_are_blocked(spark, tmp_path):
    hosts = {"casino-win.net": "block", "free-bets.net": "block", "cheap-pills.net": "block", "xxx.b.net": "block", "scam.net": "block",
             "alphabet.net": "allow", "essex.net": "allow", "caterpillar-pillow.net": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate(hosts)], "page_id long, url string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.host: r.verdict for r in url_filter.page_url_verdicts(spark, str(tmp_path)).collect()} == hosts


def test_licence_notices_are_found(spark):
    rows = [(i, t) for i, t in _variants(6)] + [(500, "text\nReleased under the MIT License.\n\nAll rights reserved."), (501, "the right to a licence")]
    docs = spark.createDataFrame(rows, DOCS)
    found = licences.find_licences(docs, licences.fit_licences(docs))
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(500, 1, "MIT"), (500, 3, "All rights reserved")]


@pytest.mark.parametrize("text, toxic", [
    ("You are an idiot", True), ("such an idiot.", True), ("You are not an idiot", False), ("She said he was an idiot", False),
    ("I will kill you", True), ("we will hurt all of you", True), ("You will be killed", True), ("I will never hurt you", False),
    ("kill the process", False), ("We kill time while you wait", False), ("I kill time with you", False), ("The storm killed them", False),
    ("He wrote that they will kill him", False), ("She said so. You are an idiot", True), ("She said so because you are an idiot", True),
])
def test_grammar_decides(text, toxic):
    """Made-up sentences: context, not the word alone, makes the verdict."""
    reader = toxicity.Reader({})
    assert (toxicity.logistic(np.array([reader.evidence(text)]), list(toxicity.DEFAULT_CURVE))[0] >= 0.5) == toxic


def test_learned_insults_pass_through_the_grammar():
    reader = toxicity.Reader({"blorg": 3.0})
    aimed, plain, negated, reported = (reader.evidence(t)[0] for t in (
        "you are a blorgish one", "such a blorg", "that is not a blorg", "she said what a blorg"))
    assert aimed > plain > negated == reported > 0
    assert [reader.evidence(t) for t in ODD] == [(0.0, 0.0, 0.0)] * len(ODD)


def test_composed_transducer_equals_one_after_the_other():
    rnd, symbols = random.Random(8), sorted(toxicity.SYMBOLS)
    parts = (toxicity.REPORTED_SPEECH, toxicity.NEGATION, toxicity.AIM)
    for _ in range(300):
        states, state = [next(iter(p))[0] for p in parts], toxicity.START
        for symbol in rnd.choices(symbols, k=12):
            state, got = toxicity.CLAUSE[state, symbol]
            for i, part in enumerate(parts):
                states[i], symbol = part.get((states[i], symbol), (states[i], symbol))
            assert (got, state) == (symbol, "|".join(states))


def test_toxicity_of_held_out_documents(spark, sf001):
    scored = toxicity.document_toxicity(spark, sf001).where("held_out")
    judged = scored.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count()
    counts = {(r.toxic, r.predicted): r["count"] for r in judged.collect()}
    assert sum(n for (a, b), n in counts.items() if a == b) >= 0.97 * sum(counts.values())


def test_quality_without_labels_keeps_everything(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality(docs, labels, F.lit(True))
    assert docs.select(quality_score(F.col("text"), model).alias("s")).where("s < 0.7").count() == 0



def test_pipeline_classifies_held_out_documents(spark, sf001):
    data_dir = sf001
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    for name, label, keep in (("quality", "quality", 1), ("toxicity", "toxic", 0)):
        stage = dict(corpus_pipeline.STAGES)[name]
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns
        judged = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").na.fill(0, ["kept"])
        right = judged.select(F.avg(((F.col("kept") == 1) == (F.col(label) == keep)).cast("int"))).first()[0]
        assert right > 0.95
