"""Per-document operators of the corpus package: small odd inputs, brute force, and held-out accuracy."""

from __future__ import annotations

import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listingflow.llm import crf, decontaminate, html_text, language, personal_data, quality
from listingflow.llm.tables import table
from listingflow.llm.words import NON_ALPHANUMERIC, SPACES, byte_table, split_words, text_of
from tests.conftest import data_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(name: str) -> str:
    return os.path.join(data_root(), name)


def test_words_match_their_definition():
    texts = [None, "", " \n", "Ab c d\x00e f\x0bg", "é" * 50 + "-x1 ÀB", "a" * 70_000, "x y " * 9]
    for separators, lower, pattern in (
        (SPACES, True, r"[^\x20\x09-\x0D]+"),
        (NON_ALPHANUMERIC, True, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = split_words(pa.array(texts), byte_table(separators, lower))
        want = [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
        flat = [w.encode().replace(b"\0", b"\xff") for own in want for w in own]
        assert words.counts.tolist() == [len(own) for own in want]
        assert text_of(words, 0, len(words.row)) == flat
        assert len(set(words.hash.tolist())) == len(set(flat))


def test_chain_against_all_label_sequences():
    rng = np.random.default_rng(5)
    chain = crf.Chain(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)), rng.normal(size=2))
    lengths = np.array([3, 1, 0, 4])
    x = rng.normal(size=(8, 3))
    got, _ = crf.marginals(chain, x, lengths)
    best = crf.viterbi(chain, x, lengths)
    at = 0
    for n in lengths.tolist():
        emit, total, share, top = x[at : at + n] @ chain.weights, 0.0, np.zeros((n, 2)), (-np.inf, None)
        for code in range(2**n):
            y = [code >> k & 1 for k in range(n)]
            score = sum(emit[k, y[k]] for k in range(n)) + sum(chain.moves[a, b] for a, b in zip(y, y[1:])) + (chain.first[y[0]] if n else 0)
            total += np.exp(score)
            for k in range(n):
                share[k, y[k]] += np.exp(score)
            top = max(top, (score, y), key=lambda t: t[0])
        assert np.allclose(got[at : at + n], share / total)
        assert best[at : at + n].tolist() == (top[1] if n else [])
        at += n


def test_decontamination_against_brute_force(spark, monkeypatch):
    item = " ".join(f"w{k}" for k in range(14))
    items = [(1, item), (2, "Only Four words here"), (3, None), (4, ""), (10, "again " * 12), (2, "only four words here")]
    texts = [
        None, "", "nothing of it", f"x {item.upper()} y", " ".join(item.split()[2:12]), " ".join(item.split()[2:11]),
        "so ONLY, four; words - here!", "again " * 30, "a" * 50_000 + " " + item, f"{item} {item} only four words here",
    ]

    def words(t):
        return re.findall(r"[a-z0-9]+", (t or "").lower())

    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))
    want = []
    for t in texts:
        w, hit, ids = words(t), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    ids |= of
        want.append((len(w), len(hit), sorted(ids)))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 20):  # the benchmark in one block, and in several
        monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", limit)
        rows = docs.select("doc_id", decontaminate.contamination(docs["text"], bench).alias("m")).orderBy("doc_id").collect()
        assert [(r.m.n_words, r.m.n_hit, r.m["items"]) for r in rows] == want
        assert [r.m.longest for r in rows][3] == 14
    kept = decontaminate.decontaminate(docs, bench)
    assert {r.doc_id for r in kept.collect()} == {k for k, w in enumerate(want) if not w[1]}
    assert decontaminate.decontaminate(docs, bench.limit(0)).count() == len(texts)
    assert decontaminate.decontaminate(docs.limit(0), bench).count() == 0


def test_short_items_match_only_their_own_last_word(spark):
    texts = [f"alpha beta w{k}" for k in range(600)]
    rows = spark.createDataFrame([(str(k), t) for k, t in enumerate(texts)], "item_id string, text string")
    found = rows.select("item_id", decontaminate.contamination(F.concat(F.lit("so "), "text", F.lit(" w1 w2")), rows).alias("m")).collect()
    assert all(r.m["items"] == [r.item_id] for r in found)


def test_language_on_held_out_documents(spark):
    docs = table(spark, corpus("sf0.01"), "documents").select("doc_id", "lang", F.length("text").alias("size"))
    found = language.document_language(spark, corpus("sf0.01")).join(docs, "doc_id").where("held_out and size > 20").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_texts(spark):
    rows = [(k, "the cat sat on the mat and then the other " * 3, "en") for k in range(9)]
    rows += [(k, "die katze saß auf der matte und dann die andere " * 3, "de") for k in range(10, 19)]
    models = language.fit(spark.createDataFrame([*rows, (30, None, "en"), (31, "x", None)], "doc_id long, text string, lang string"))
    texts = [None, "", "123 !?", "THE OTHER CAT", "saß die", "the " * 30_000]
    got = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r[0] for r in got.select("k", language.identify(F.col("t"), models).alias("r")).orderBy("k").select("r.lang").collect()]
    assert got == ["und", "und", "und", "en", "de", "en"]
    assert language.fit(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_language_limits_come_from_all_training_texts(spark):
    # Invented texts: one in 100 is unlike the others, so the limit of the language lies among these.
    texts = [f"qz{chr(97 + k // 100 % 26)}x jvk" if k % 100 == 0 else "the cat sat on the mat" for k in range(6000)]
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    models = language.fit(docs)
    entropy = np.sort(language.cross_entropy(models, pa.array(texts))[0][:, 0])
    assert models.limits[0] == pytest.approx(np.quantile(entropy, 1 - language.REJECT_SHARE), abs=1e-4)


def test_rare_grams_of_a_varied_language_are_learned(spark):
    rng = np.random.default_rng(2)
    # Invented text of random Chinese characters: nearly every 4-gram is new.
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 6000))) for _ in range(100)]
    models = language.fit(spark.createDataFrame([(k, t, "zh") for k, t in enumerate(texts)], "doc_id long, text string, lang string"))
    assert len(models.levels[-1].grams) == len(np.unique(language.characters(pa.array(texts))[0])) > 590_000


def test_probabilities_of_a_language_model_add_up(spark):
    texts = pa.array(["abracadabra banana", "a bad cab"])
    gram, _ = language.characters(texts)
    models = language.kneser_ney({"x": np.unique(gram, return_counts=True)})
    letters = np.unique(gram & np.uint64(0xFFFF))
    context = (gram[5] >> np.uint64(16)) << np.uint64(16)
    p = np.exp(language.log_probability(models.levels, models.unseen, context | letters)).sum()
    assert 0.9 < p <= 1.0001


def test_quality_on_held_out_documents(spark):
    labels = table(spark, corpus("sf0.1"), "labels").select("doc_id", "quality")
    found = quality.document_quality(spark, corpus("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    assert len(found) > 500
    assert sum(r.quality == r.predicted for r in found) >= 0.97 * len(found)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "a fine line of text"), (2, "BAD!! BAD!! BAD!!")] * 3 + [(3, None), (4, ""), (5, "\n" * 3000), (6, "y" * 200_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, q in ((1, 1), (2, 0), (3, None), (4, 1), (4, 0))], "doc_id long, quality int")
    field = quality.fit(docs, labels)
    scores = [r[0] for r in docs.select(quality.quality(docs["text"], field)).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    assert quality.fit(docs, labels.limit(0)) is None
    assert docs.select(quality.quality(docs["text"], None)).distinct().count() == 1


def test_personal_data_patterns_are_leftmost_and_linear():
    # Made-up addresses and numbers.
    text = "a@b.c.d_x@y.zz @q.r 1.2.3.4.5 300.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (212) 555-0188 +12-"
    got = {(personal_data.KINDS[s.kind], text[s.start : s.end]) for s in personal_data.pattern_spans(text)}
    assert got == {("email", "a@b.c.d"), ("email", "_x@y.zz"), ("ip", "1.2.3.4"), ("phone", "+1 (212) 555-0188")}
    for long in ("1" * 200_000, "a" * 200_000 + "@", "@" * 100_000, "1." * 100_000, "+1" * 50_000, "+1" + "(" * 100_000):
        personal_data.pattern_spans(long)


def test_field_adds_what_patterns_miss(spark):
    # Made-up numbers.
    texts = ["cards 4111111111111111 5500000000000004 were read", "call (212) 555-0147 today", "version 3.0 of 1998", None, ""]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = [r[0] for r in docs.select("k", personal_data.personal_data(F.col("t")).alias("p")).orderBy("k").select("p.spans").collect()]
    assert got == ["card:6:22,card:23:39", "phone:5:19", "", "", ""]


PAGE = """<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><{tag}><h1>Title {n}</h1><p>One {n} &amp; <b>two\n three<br>four<p>Line {n}<p>Get our newsletter
</{tag}><div id=comments><p>Nice {n}</p></div><form>Mail<input></form><aside>More</aside><footer>End</footer></body>"""


@pytest.mark.parametrize("tag", ["article", 'div class="text"'])
def test_main_text_of_pages_of_one_template(spark, tag):
    page = PAGE.replace("</{tag}>", f"</{tag.split()[0]}>")
    rows = [(n, "https://a.example/x", page.format(tag=tag, n=n)) for n in range(6)]
    rows += [(7, "https://b.example/", None), (8, None, ""), (9, "https://c.example", "<p>" * 5000 + "x"), (9, "https://c.example", "<" * 20_000)]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page.page_id: r.text for r in got if r.page.page_id < 9}
    assert len(got) == len(rows)
    assert [texts[n] for n in range(6)] == [f"Title {n}\nOne {n} & two three four\nLine {n}" for n in range(6)]
    assert texts[7] == texts[8] == ""


def main_texts(spark, bodies: list[str]) -> list[str]:
    """Main texts of invented pages of one host."""
    rows = spark.createDataFrame([(k, "https://a.example/x", f"<html><body>{b}</body></html>") for k, b in enumerate(bodies)], "page_id long, url string, html string")
    return [r.text for r in html_text.extract(rows).orderBy("page.page_id").collect()]


def test_names_of_elements_do_not_drop_the_article(spark):
    story = '<h2 id="naval-history">Ships {n}</h2><section class="related-work"><p>Others {n} wrote this</p></section><p>Long story {n}</p>'
    for around in ('<main class="has-sidebar">{}</main>', '<div class="layout no-sidebar">{}</div>', '<div class="no-sidebar"><article>{}</article></div>'):
        got = main_texts(spark, [around.format(story.format(n=n)) + '<div class="related"><a href=/>More</a></div>' for n in range(4)])
        assert got == [f"Ships {n}\nOthers {n} wrote this\nLong story {n}" for n in range(4)]


def test_repeated_text_inside_articles_is_template_text(spark):
    got = main_texts(spark, [f'<article><h1>Title {n}</h1><p>Story {n}</p><div class="x1">Follow us for more</div></article>' for n in range(4)])
    assert got == [f"Title {n}\nStory {n}" for n in range(4)]


def test_copies_and_texts_that_begin_alike_are_kept(spark):
    assert main_texts(spark, ["<h1>One</h1><p>Story</p>"] * 4) == ["One\nStory"] * 4
    start = "The same words " * 20
    got = main_texts(spark, [f"<h1>Title {n}</h1><p>{start}{n}</p><p>End {n}</p>" for n in range(4)])
    assert got == [f"Title {n}\n{start}{n}\nEnd {n}" for n in range(4)]


def test_rare_elements_of_articles_are_kept(spark):
    bodies = [f"<a href=#x>Skip to content</a><article><p>Story {n}</p>{'<pre>code</pre>' if n == 7 else ''}</article>" for n in range(30)]
    assert main_texts(spark, bodies)[7] == "Story 7\ncode"


def test_comments_and_notices_in_main_are_not_the_article(spark):
    # Invented comments, under neutral names.
    comment = '<div class="x7"><p>Reader {n} says</p></div>'
    story = "<h1>Title {n}</h1><article><p>Story {n}</p><p>Read more in our letter</p><p>End {n}</p>{inner}</article>"
    for body in (
        "<main>" + story.format(n="{n}", inner="") + comment + "</main>",
        "<main>" + story.format(n="{n}", inner="<article><p>I agree {n}</p></article>") + "</main>",
        "<main>" + story.format(n="{n}", inner='<div id="comments"><p>Nice {n}</p></div>') + "</main>",
    ):
        assert main_texts(spark, [body.format(n=n) for n in range(5)]) == [f"Title {n}\nStory {n}\nEnd {n}" for n in range(5)]


def test_optional_parts_of_the_template_nest_in_one_element(spark):
    notice = '<div class="n3"><p>Closed on Monday</p><p>Open on Tuesday</p></div>'
    # Four pages share a passage that stands among their own text.
    shared = "<p>A passage</p><p>that was copied</p>"
    got = main_texts(spark, [f"<article><p>Story {n} of many</p>{notice if n % 3 == 0 else ''}{shared if n % 3 == 1 else ''}<p>End {n}</p></article>" for n in range(12)])
    assert got == [f"Story {n} of many\n{'A passage' + chr(10) + 'that was copied' + chr(10) if n % 3 == 1 else ''}End {n}" for n in range(12)]


def test_template_against_brute_force(spark):
    rng = np.random.default_rng(4)
    bodies = []
    for n in range(20):
        own = [f"<p>Own text {n} {k} {'word ' * 9}</p>" for k in range(4)]
        often = [f"<p>Line {k}</p>" for k in range(6) if rng.random() < (0.97, 0.95, 0.9, 0.8, 0.5, 0.2)[k]]
        bodies.append("<article>" + "".join(rng.permutation(own + often)) + "</article>")
    lines = [re.findall("<p>(.*?) *</p>", b) for b in bodies]
    gone = {x for own in lines for x in own if sum(x in other for other in lines) >= 0.9 * len(lines)}
    assert 0 < len(gone) < 6
    assert main_texts(spark, bodies) == ["\n".join(x for x in own if x not in gone) for own in lines]


def test_deeply_nested_pages_take_time_by_length(spark):
    page = "<div class=a>" * 20_000 + "x" + "</p></span></li>" * 20_000
    found = list(html_text.tokens(page))
    assert len(found) == 20_001
    assert html_text.slots(found) == ["x"]


def test_main_text_of_an_empty_table_and_clashing_names(spark):
    names = "page_id long, url string, html string, text string, host string, page string, template string, token long"
    rows = [(1, None, "<p>A</p>", "t", "h", "p", "m", 1), (1, None, "<p>A</p>", "t", "h", "p", "m", 1)]
    pages = spark.createDataFrame(rows, names)
    got = html_text.extract(pages).collect()
    assert [(r.text, r.page.text, r.page.host) for r in got] == [("A", "t", "h")] * 2
    assert html_text.extract(pages.limit(0)).count() == 0


def test_suffixes_of_long_items_are_sorted_in_little_memory():
    rng = np.random.default_rng(3)
    for n, words in ((60, 3), (200, 1), (1, 1), (0, 1)):
        tokens = rng.integers(1, words + 1, n).astype(">u4")
        end = np.where(np.arange(n) < n // 3, n // 3, n)
        order = decontaminate.suffix_order(tokens, end).tolist()
        assert [tokens[i : end[i]].tolist() for i in order] == sorted(tokens[i : end[i]].tolist() for i in range(n))
    tracemalloc.start()
    decontaminate.TestSuffixes(["a"], [" ".join(map(str, rng.integers(0, 5000, 60_000)))], 10)
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_long_documents_are_learned_from_in_pieces():
    assert quality.pieces(1) == [(0, 1)]
    assert quality.pieces(600) == [(0, 250), (250, 500), (500, 600)]
    long = quality.pieces(1_000_000)
    assert len(long) == quality.PIECES and long[0][0] == 0 and long[-1][1] == 1_000_000


def test_language_of_a_long_text_in_pieces(monkeypatch):
    gram, _ = language.characters(pa.array(["some words of a text", "and more of them"]))
    models = language.kneser_ney({"x": np.unique(gram, return_counts=True), "y": np.unique(gram[:9], return_counts=True)})
    texts = pa.array(["more words " * 40, None, "", "text", "of them all " * 7])
    whole = language.cross_entropy(models, texts)
    monkeypatch.setattr(language, "PIECE", 10)
    for a, b in zip(whole, language.cross_entropy(models, texts), strict=True):
        assert np.allclose(a, b)
