"""The text operators on small rows made up for the tests, against plain versions of the same rules."""

from __future__ import annotations

import os
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardflow.llm import (extraction, language_model, mixing, order_minhash, packing, quality, repetition, simhash,
                          token_store, toxicity)
from wardflow.llm.encoding import Encoder
from wardflow.llm.jobs import tokenizer_file
from wardflow.operators.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, hash string, prefix string"
TEXTS = ["", None, "one", "a  b\n\n c 0", "<|endoftext|> x0 0", "Zwölf Boxkämpfer, it's 5 o'clock.\nAnd more", "日本語 です。\t\tx",
         " ".join(f"word{i}" for i in range(3000)), "same text here again and again", "same text here again and again"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, f"s{i % 3}" if i % 4 else None, None, "x", "y", "z") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA).repartition(3).cache()


def test_encoder_equals_tokenizer():
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = Encoder(tokenizer_file(name), kept=3)
        for _ in range(2):
            ids, starts = encoder.encode(pa.array(TEXTS), 2)
            want = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in TEXTS]
            assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want


def test_codes_give_random_access():
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 65535, 65536, 2 ** 24 + 7], 5000).astype(np.uint32)
    levels = token_store.pack(ids)
    assert (token_store.unpack(levels) == ids).all()
    at = np.array([0, 63, 64, 65, 4999, 17])
    assert (token_store.lookup(levels, at) == ids[at]).all()
    assert token_store.unpack(token_store.pack(ids[:0])).size == 0


def test_token_files(spark, docs):
    path = os.path.join(tempfile.mkdtemp(prefix="tokens-"), "t")
    token_store.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [*range(10), 9]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    every = []
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(every)
        assert ids == tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        every += ids
    asked = [0, 7, 7, len(every) - 1]
    places = spark.createDataFrame([(p,) for p in [*asked, len(every)]], "place long")
    assert sorted(token_store.tokens_at(spark, path, places).collect()) == [(p, every[p]) for p in asked]


def test_special_tokens_as_text():
    plain, as_text = (Encoder(tokenizer_file("byte_bpe_50k.json"), special_as_text=x) for x in (False, True))
    texts = pa.array(["x <|endoftext|> y", "<|EndOfText|>"])
    assert plain.encode(texts)[0].tolist().count(50256) == 1
    assert 50256 not in as_text.encode(texts)[0]


def test_packing_fills_sequences(docs):
    pieces = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), length=64).toPandas().sort_values(["sequence_id", "offset"])
    for _, s in pieces.groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum()[:-1]]
        assert s["length"].sum() == 64 or s["sequence_id"].iat[0] == pieces["sequence_id"].max()
    assert (pieces["ids"].str.len() == 4 * pieces["length"]).all()
    tokens = pieces.groupby("doc_id").agg(n=("length", "sum"), whole=("doc_tokens", "max"))
    assert tokens.loc[9, "n"] == 2 * tokens.loc[9, "whole"] and tokens.loc[0, "n"] == 1
    assert packing.pack(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    total = got["size"].sum()
    for _, s in got.groupby("source", dropna=False):
        assert abs((s["size"] * s["copies"]).sum() - s["target"].iat[0]) <= 14
        assert s["copies"].max() <= 2 and s["target"].iat[0] <= 2 * s["source_size"].iat[0] + 1e-6
    assert abs(got.groupby("source", dropna=False)["target"].first().sum() - 1.5 * total) < 1e-3


def test_mixed_rows_follow_copies(docs):
    copies = Counter()
    for r in mixing.mix(docs).collect():
        copies[r.doc_id] += r.copies
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +copies
    assert mixing.mixed(docs.limit(0)).count() == 0


def plain_repetition(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
    inside = {i + k for i in range(len(found) - 4) if grams[tuple(found[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_repetition_counts(spark):
    texts = [*TEXTS, "a b c d e f a b c d e", "x\nx\n\n\nx \ny", "# " * 40, "a b c d e " * 3 + " ".join(map(str, range(100)))]
    rows = repetition.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        m = r.repetition
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == plain_repetition(texts[r.doc_id])
        assert m.base_failed == (m.n_words < 10 or 100 * m.n_repeat_words > 20 * m.n_words)
        assert not (m.base_failed and m.kept)
    assert {r.doc_id: r.repetition.kept for r in rows}[7]


def test_near_duplicates_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 400)) for _ in range(30)]
    texts = [*TEXTS, *base, *(t.replace(t.split()[9], "Changed", 1) for t in base), *(t + " end" for t in base)]
    prints = np.array([simhash.fingerprint(t) for t in texts], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    want = np.arange(len(texts))
    while (new := np.array([want[row].min() for row in near])).tolist() != want.tolist():
        want = new
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in simhash.near_duplicates(rows).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want.tolist()
    assert [got[i].fingerprint & (2 ** 64 - 1) for i in range(len(texts))] == prints.tolist()
    assert {r.doc_id for r in simhash.without_near_duplicates(rows.unionByName(rows)).collect()} == set(want.tolist())
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_large_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 4)
    values = [0] + [1 << i for i in range(40)] + [(1 << i) | (1 << (i + 1)) | (7 << 50) for i in range(20)]
    found = components(simhash.links(spark.createDataFrame([(v,) for v in values], "fingerprint long")))
    near = {a: {b for b in values if (a ^ b).bit_count() <= 3} for a in values}
    roots = dict(found.select("node", "root").collect())
    assert all(roots.get(a, a) == roots.get(b, b) for a in values for b in near[a])


def test_pages_follow_their_site(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='story-%d'><h1>A &amp; B</h1>"
            "<p>One<br>two\n <b>three<p>Four</div><div class='x'><p>%s</div><section id='comments'>No</section><script>'</p>'</script><footer>f</footer>")
    rows = [(i, "http://h.example/1", page % (i, "short")) for i in range(9)] + [(9, "http://h.example/2", page % (9, "long words " * 90)),
                                                                                (10, None, None), (11, "bad", "plain <"), (12, "", "")]
    rows = [(i, u, h.replace("One", "One " * 60) if h and i < 9 else h) for i, u, h in rows]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B\n\n" + "One " * 60 + "two three\n\nFour"
    assert got[9] == "A & B\n\nOne two three\n\nFour"  # its own largest container is another one
    assert got[10] == got[12] == "" and got[11].startswith("plain")


def page_text(html):
    page = extraction.Page(html)
    return page.text([page.best() or ""])


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class='page no-comments'", "div id='site-content sticky-nav'",
                                     "form id='aspnetForm'", "div class='sidebar'"])
def test_marked_wrappers_keep_the_article(wrapper):
    story = "<h1>T</h1><p>" + "Words of the story. " * 20 + "</p>"
    want = "T\n\n" + ("Words of the story. " * 20).strip()
    around = "<nav>Menu</nav><aside>Aside</aside><div id='comments'><article>Reply</article></div><footer>End</footer>"
    for inner in (f"<article>{story}</article>", f"<main>{story}</main>", f"<div class='x'>{story}</div>", story):
        assert page_text(f"<body><{wrapper}>{inner}{around}</{wrapper.split()[0]}></body>") == want
    assert page_text(f"<body><p>{'Other text. ' * 9}</p><{wrapper.replace('sidebar', 'has-sidebar')}><article>Short</article>").endswith("Short")


@pytest.mark.parametrize("around", ["<article>%s</article>", "<main>%s</main>", "<div class='post'>%s</div>", "%s",
                                    "<main><h1>Over</h1><article>%s</article></main>", "<div class='page has-sidebar'><div>%s</div></div>"])
def test_text_beside_the_main_container_is_kept(spark, around):
    inner = "<h1>T</h1><p>lead</p><div class='entry-content'><p>%s</p></div><p>end</p>" % ("Story " * 50)
    page = "<body><nav>Menu</nav>" + around % inner + "<div class='ad'>Buy</div><footer>End</footer></body>"
    rows = spark.createDataFrame([(i, "http://h.example/", page) for i in range(3)], "page_id long, url string, html string")
    want = "\n\n".join([*(["Over"] if "Over" in around else []), "T", "lead", ("Story " * 50).strip(), "end"])
    assert [r.text for r in extraction.extract(rows).collect()] == [want] * 3


def test_marked_parts_of_an_article_follow_the_site(spark):
    page = "<article><h1>Long title</h1><p>" + "Lead " * 20 + "</p><div class='entry share-on'><p>%s</p></div><div id='comments'><p>%s</p></div></article>"
    rows = [(i, "http://h.example/", page % ("Story " * 50, "Reply " * (900 if i == 3 else 5))) for i in range(9)]
    got = extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"\n\n".join(["Long title", ("Lead " * 20).strip(), ("Story " * 50).strip()])}
    assert page_text("<nav>Menu</nav><footer>End</footer>") == ""


@pytest.mark.parametrize("part", ["p class='share-price'", "p class='notice-period'", "h2 id='related-work'", "div class='search-results-study'",
                                  "div data-v2='hidden'", "div class='x' data-state=\"hidden\""])
def test_one_word_of_a_name_removes_nothing_from_an_article(part):
    tag, story = part.split()[0], "Words of the story. " * 12
    page = f"<article><p>{story}</p><{part}>A part that counts.</{tag}><p>{story}</p></article>"
    assert page_text(page) == f"{story.strip()}\n\nA part that counts.\n\n{story.strip()}"
    if tag == "div":
        assert page_text(f"<body><{part}><article><p>{story}</p></article></div><footer>End</footer>") == story.strip()


@pytest.mark.parametrize("part", ["div class='comment-list'><p>First!</p", "ul class='share-this-page'><li><a>Post it</a></li", "div hidden>Later</div",
                                  "form class='search-this-site'>Find</form", "div class='ad-box'>Buy</div", "section id='related-posts'><p>More</p"])
def test_what_surrounds_an_article_goes_from_inside_it(part):
    story = "Words of the story. " * 12
    assert page_text(f"<article><p>{story}</p><{part}></{part.split()[0]}></article>".replace("</div></div>", "</div>")) == story.strip()


def test_order_minhash(spark, docs):
    long = " ".join(f"w{i}" for i in range(400))
    moved = " ".join(f"w{(i + 200) % 400}" for i in range(400))
    sign = order_minhash.signature
    assert order_minhash.likeness(sign(long), sign(long)) == 1
    assert 0.5 < order_minhash.likeness(sign(long), sign(long[:-60] + "z" * 60)) < 1
    assert order_minhash.likeness(sign(long), sign(moved)) < 0.95
    rows = order_minhash.compare(docs).toPandas().sort_values("doc_id", ascending=False)
    assert rows["doc_id"].tolist() == [9, 9, *range(8, -1, -1)]
    assert rows["n_chars"].tolist() == [len(TEXTS[i] or "") for i in rows["doc_id"]]
    assert rows["near_next"].iat[0] == 1 and order_minhash.compare(docs.limit(0)).count() == 0


def test_classifiers_learn_made_up_labels(spark):
    """Texts and the word "gorp" for an insult are made up."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(900):
        words = [f"w{x}" for x in rng.integers(0, 300, 60)]
        toxic, good = int(i % 5 == 0), int(i % 3 > 0)
        if toxic:
            words[7] = words[30] = "gorp"
        rows.append((i, " ".join(words) if good else " | ".join(w + "#" for w in words), toxic, good))
    rows += [(900, None, None, None), (901, "", 0, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    held = F.col("doc_id") % 4 == 1
    good = quality.score(table, quality.fit(table, table.where(~held))).where(held & (F.col("doc_id") < 900)).toPandas()
    assert ((good["quality_score"] >= 0.5) == (good["quality"] == 1)).mean() > 0.97
    bad = toxicity.score(table, toxicity.fit(table, table.where(~held))).where(held & (F.col("doc_id") < 900)).toPandas()
    assert ((bad["toxicity"] >= 0.5) == (bad["toxic"] == 1)).mean() > 0.97
    none = table.limit(0)
    assert quality.score(table, quality.fit(none, none)).where("quality_score between 0 and 1").count() == 902
    assert toxicity.score(table, toxicity.fit(none, none)).where("toxicity < 0.5").count() == 902


def test_factorisation_identity():
    rng = np.random.default_rng(0)
    model = quality.Machine(0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=(1, 6))
    pairs = sum(model.vectors[i] @ model.vectors[j] * x[0, i] * x[0, j] for i in range(6) for j in range(i))
    assert np.isclose(model.margin(x)[0], 0.5 + x[0] @ model.weights + pairs)


def test_language_model(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 40)  # so that most words are looked up by the join
    got = language_model.score(docs, "doc_id % 3 != 1").toPandas()
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in enumerate(TEXTS)}
    counts = Counter(w for i in [*range(10), 9] if i % 3 != 1 for w in words[i])
    total = sum(counts.values())
    for r in got.itertuples():
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[r.doc_id])
        assert np.isclose(r.base_score, want) and r.train_tokens == total and r.n_known == sum(counts[w] > 0 for w in words[r.doc_id])
    assert np.isfinite(got["score"]).all() and (got["score"] < 0).all() and len(got) == 11
    assert language_model.score(docs, "false").where("isnan(score)").count() == 0


def test_language_model_knows_the_context_of_many_words(spark):
    """Texts of made-up words: each of 600 first words always has the same second word."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"a{x}q b{x}q" for x in rng.integers(0, 600, 200)) for _ in range(600)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    model = language_model.fit(table, language_model.count_words(table))
    assert (model.symbols >= 0).sum() == 1200
    before = np.array([[language_model.START, language_model.START], [200, 300], [1000, language_model.END]])
    for pair in before:
        every = model.log_probability(np.tile(pair, (len(model.share), 1)), np.arange(len(model.share)))
        assert np.isclose(np.exp(every.astype(float)).sum(), 1, atol=1e-4)
    held = language_model.score(table, "doc_id % 5 > 0").where("doc_id % 5 = 0").toPandas()
    assert held["score"].sum() > 0.97 * held["base_score"].sum()


def test_toxic_phrases_of_ordinary_words(spark):
    """Texts and the threat "w1 w2 w3" are made up; each of its words is common in other texts."""
    rng = np.random.default_rng(6)
    rows = []
    for i in range(900):
        words = [f"w{x}" for x in rng.integers(0, 100, 60)]
        if i % 5 == 0:
            words[20:23] = words[40:43] = ["w1", "w2", "w3"]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = F.col("doc_id") % 4 == 1
    got = toxicity.score(table, toxicity.fit(table, table.where(~held))).where(held).toPandas()
    assert ((got["toxicity"] >= 0.5) == (got["toxic"] == 1)).mean() > 0.95


def test_compression_finds_joined_insults():
    """Insults (made up: "gorpling", "snarfard") written as one word are in no dictionary, yet compress well with the toxic one."""
    insults, common = ["gorpling", "snarfard", "blivetty"], ["window", "garden", "morning", "letter", "table", "yellow"]
    toxic, ordinary = (b" ".join(map(toxicity.window, words * 20)) for words in (insults, common))
    gain = toxicity.distance(toxic, ordinary).gain
    assert min(gain(a + b) for a in insults for b in insults if a != b) > 3
    assert max(gain(w) for w in [*common, "gardenwindow", "mornings", "lantern", "understand"]) < 2
