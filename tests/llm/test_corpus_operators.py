"""Operators that compare or place documents: brute force and laws on small odd inputs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from listingflow.llm import components, exact_dedup, mixing, near_dedup, sharding, substring_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], DOCS)


def sentence(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(300)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts: copies with more and fewer changes, shared passages, repeats, and odd rows."""
    rng = random.Random(3)
    base, passage = sentence(rng, 120), sentence(rng, 45)
    out: list[list[str] | None] = [base, base]
    for changes in (1, 1, 2, 3, 5, 8, 30):
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
        out.append(copy)
    out += [sentence(rng, 30) + passage + sentence(rng, 20) for _ in range(5)]
    out += [["the"] * 60, ["The"] * 61, sentence(rng, 19), ["a", "b"], ["A", "b"], [], None, passage + passage]
    rows = [(i, None if w is None else " ".join(w)) for i, w in enumerate(out)]
    return [*rows, (50, "x y\x00z " * 30), (51, "z" * 60_000), (52, " \t\n ")]


def linked(sets: dict[int, set], percent: int) -> dict[int, int]:
    """Smallest id reachable from each document by links."""
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 4096), (5, 80, 4096), (5, 80, 3)])
def test_near_copies_against_all_pairs(spark, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    want = linked(sets, percent)
    docs = frame(spark, [(i, t, "s") for i, t in texts])
    got = {r.doc: (r.n, r.component) for r in near_dedup.groups(docs, size, percent).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    if block > 3 and size == 5:
        kept = near_dedup.keep_one(docs.unionByName(docs.limit(3)))
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted({want[i] for i in sets})


def test_near_copies_of_nothing(spark):
    assert near_dedup.groups(frame(spark, []).where("false")).count() == 0
    alone = near_dedup.groups(frame(spark, [(None, "a b", "s"), (None, None, "s")])).collect()
    assert [r.component for r in alone] == [None, None]


def test_one_of_each_group_where_ids_are_null_or_repeated(spark):
    a, b, c, d, e = (" ".join(f"{x}{k}" for k in range(20)) for x in "abcde")
    rows = [(None, a, "s"), (None, b, "s"), (None, b, "s"), (7, c, "s"), (7, d, "s"), (8, d, "s"), (None, e, "s"), (3, e, "s")]
    empty = [(None, None, "s"), (None, "", "s"), (None, "", "t"), (4, " ", "s")]
    got = near_dedup.keep_one(frame(spark, rows + empty)).collect()
    want = [(None, a, "s"), (None, b, "s"), (7, c, "s"), (7, d, "s"), (3, e, "s"), *empty]
    assert sorted(map(repr, ((r.doc_id, r.text, r.source) for r in got))) == sorted(map(repr, want))


def test_components_of_a_long_path_and_a_star(spark):
    rng = random.Random(1)
    names = rng.sample(range(10_000), 200)
    links = [*zip(names[:100], names[1:100]), *((names[100], x) for x in names[101:])]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(names[:100], min(names[:100])), **dict.fromkeys(names[100:], min(names[100:]))}


@pytest.mark.parametrize("window", [20, 7, 40])
def test_repeats_against_brute_force(spark, texts, window):
    seen: dict[tuple, int] = {}
    want = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = set()
        for k in range(len(w) - window + 1):
            h = tuple(w[k : k + window])
            if h in seen:
                gone |= {*range(k, k + window)}
            seen.setdefault(h, i)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = substring_dedup.remove_repeats(frame(spark, [(i, t, "s") for i, t in texts]), window)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got.collect()} == want


def test_repeats_with_null_and_repeated_ids(spark):
    text = " ".join(f"v{k}" for k in range(30))
    rows = frame(spark, [(None, text, "s"), (5, text, "s"), (5, text, "s"), (9, text + " end", "s")])
    got = sorted(((r.doc_id or 99, r.n_removed) for r in substring_dedup.remove_repeats(rows).collect()))
    assert got == [(5, 0), (5, 0), (9, 30), (99, 30)]
    assert substring_dedup.remove_repeats(rows.where("false")).count() == 0


def test_exact_copies(spark):
    rows = [(3, "a b"), (1, "ab"), (2, "a\n b"), (None, "a   b"), (None, "ab    "), (7, None), (8, " "), (9, ""), (9, ""), (4, "a b")]
    got = exact_dedup.winners(frame(spark, [(i, t, "s") for i, t in rows])).collect()
    assert {(r.content, r.keep_id, r.group_size) for r in got} == {("ab", None, 5), ("", 8, 4), ("a b", 4, 1)}


def test_poisson_distribution(spark):
    means = [0.0, 0.01, 1.0, 7.5, 900.0]
    for r in spark.createDataFrame([(m,) for m in means], "m double").select("m", mixing.poisson_cdf(F.col("m")).alias("c")).collect():
        assert r.c == sorted(r.c) and abs(r.c[-1] - 1) < 1e-9
        assert abs(sum(1 - p for p in r.c) - r.m) < 1e-6 * max(1, r.m)  # the mean


def test_mixture_reaches_its_weights(spark):
    rows = [(k, "x" * 99, "big") for k in range(20_000)] + [(k, "y" * 99, "small") for k in range(2000)] + [(1, None, None), (2, "z", "off")]
    docs = frame(spark, rows)
    weights = spark.createDataFrame([("big", 1.0), ("small", 3.0), ("off", 0.0), ("absent", 5.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights, total_bytes=1_000_000)
    sizes = {r[0]: r[1] for r in mixed.groupBy("doc.source").count().collect()}
    assert sizes.keys() == {"big", "small"}
    assert abs(sizes["big"] - 2500) < 250 and abs(sizes["small"] - 7500) < 430
    assert mixed.groupBy("doc.doc_id", "doc.source").agg(F.countDistinct("copy").alias("n"), F.max("copies").alias("c")).where("n != c").count() == 0
    assert sorted(map(tuple, mixed.select("doc.doc_id", "copy").collect())) == sorted(map(tuple, mixing.mix(docs, weights, total_bytes=1_000_000).select("doc.doc_id", "copy").collect()))
    assert mixing.mix(docs.where("false")).count() == 0


@pytest.mark.parametrize("shards", [8, 3])
def test_shards_have_equal_bytes_and_gapless_slots(spark, shards):
    rng = random.Random(2)
    rows = [(k, f"{k} " * rng.randrange(1, 60), "s") for k in range(3000)] + [(5000 + k, "copy " * 20, "s") for k in range(900)]
    rows += [(1, None, "s"), (1, None, "s"), (None, "", "s")]
    placed = sharding.slots(sharding.kd_shards(sharding.metadata(frame(spark, rows)).cache(), ["by_size", "by_script"], shards), 7).collect()
    assert len(placed) == len(rows)
    size = [0] * shards
    slots: dict[int, list[int]] = {}
    for r in placed:
        size[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(size) < 1.03 * min(size)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_few_documents(spark):
    for rows in ([], [(1, None, "s")], [(1, "a", "s"), (2, "a", "s"), (3, "b" * 100_000, "s")]):
        docs = frame(spark, [*rows, (0, "", "s")]).where("doc_id > 0")
        placed = sharding.byte_shards(spark, "", docs).collect()
        assert sorted(r.doc_id for r in placed) == [r[0] for r in rows]


def test_equal_texts_share_a_shard_whatever_their_metadata(spark):
    rows = [(k, f"{k % 400} текст " * (1 + k % 7) if k % 2 else f"{k % 400} text " * (1 + k % 5), ("en", "ru", None, "zh")[k // 400 % 4]) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    placed = {r.doc_id: r for r in sharding.byte_shards(spark, "", docs).collect()}
    shards: dict[str, set[int]] = {}
    for k, text, _ in rows:
        shards.setdefault(text, set()).add(placed[k].shard)
    assert len(placed) == len(rows) and len(shards) < 3000
    assert all(len(s) == 1 for s in shards.values())


def test_mixing_does_not_shuffle_texts_by_source(spark):
    docs = spark.createDataFrame([(k, "text " * 9, "ab"[k % 2]) for k in range(100)], "doc_id long, text string, source string")
    plan = mixing.mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
