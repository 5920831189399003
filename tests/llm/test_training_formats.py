"""Resampling, tokens and infilling: brute force, another library, and exact round trips on small odd rows."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from listingflow.llm import byte_bpe, importance, infill

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Invented texts: null, empty, repeated, long, without white space, with markers, and with characters of every width.
TEXTS = [
    None, "", " ", "\n\n  \n", "The cat sat on the mat. " * 3, "The cat sat on the mat. " * 3, "naïve café 中文字符 🙂🙂 é",
    "it's we'll I'd 'S  x　 y  \x1c!\x1c \x85z", "a" * 3000, "=" * 500 + " " * 700 + "end", "<|endoftext|> <P> kept", "almost <S",
    "ÀB-c d_E\x00f 12é34 " * 9, "один два три " * 400, "𝟘 x\U000e0001" * 50,
]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    rows = [(k, t, k, "x", "y") for k, t in enumerate(TEXTS)] + [(None, "no id " * 12, 1, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, rank int, output string, ids string")


def brute_buckets(text: str | None) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("section", [1 << 20, 5])
def test_importance_against_brute_force(spark, docs, monkeypatch, section):
    monkeypatch.setattr(importance, "SECTION", section)
    target = spark.createDataFrame([("a", "the cat sat on a mat"), ("b", None), ("c", "кот один")], "item_id string, text string")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    have = [b for _, t in rows for b in brute_buckets(t)]
    want = [b for r in target.collect() for b in brute_buckets(r.text)]

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((want.count(b) + 1) * (len(have) + 10_000) / ((have.count(b) + 1) * (len(want) + 10_000))))

    expected = {}
    for k, t in rows:
        own = brute_buckets(t)
        h = int(hashlib.sha256(f"42:{'' if k is None else k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        expected[k] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    eligible = sorted((-s, k is None, k) for k, (n, _, s) in expected.items() if n >= 3 * 20 - 3)
    ranks = {k: place for place, (_, _, k) in enumerate(eligible[: 80 * len(eligible) // 100], 1)}
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in importance.rank(docs, target, percent=80).collect()}
    assert 2 <= len(ranks) < len(eligible)
    assert got == {k: (*v, ranks.get(k)) for k, v in expected.items()}
    drawn = importance.resample(docs, target, percent=80)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(ranks)


def test_importance_of_empty_tables_and_repeated_rows(spark, docs):
    target = docs.select("text")
    assert importance.rank(docs.limit(0), target).count() == 0
    twice = docs.unionAll(docs)
    ranks = [r["rank"] for r in importance.rank(twice, target.limit(0), percent=100).where("rank is not null").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) % 2 == 0


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(RANKS)


@pytest.fixture(scope="module")
def other():
    """The same ranks in another library."""
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("same", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("section", [1 << 20, 7])
def test_tokens_equal_those_of_another_library(vocabulary, other, monkeypatch, section):
    monkeypatch.setattr(byte_bpe, "SECTION", section)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 10 * section)
    rng = random.Random(4)
    bits = ["a", "aa", " ", "  ", "\n", "\t", "'s", "é", "中", "12", "!", "...", " The", "́", "　", "\x85", "\x1c", "==", "🙂", "\r\n"]
    texts = TEXTS + ["".join(rng.choices(bits, k=rng.randrange(30))) for _ in range(1500)]
    found = byte_bpe.encode_texts(byte_bpe.Encoder(vocabulary.tokenizer), pa.array(texts)).to_pylist()
    for text, own in zip(texts, found, strict=True):
        want = other.encode_ordinary(text or "")
        assert own["ids"] == want
        # A token inside a character starts at that character.
        sizes = [len(other.decode_single_token_bytes(k)) for k in want]
        at = [i for i, c in enumerate(text or "") for _ in c.encode()]
        assert own["starts"] == [at[sum(sizes[:k])] for k in range(min(len(sizes), 40))] + own["starts"][40:]


def test_a_large_batch_is_encoded_in_pieces(vocabulary):
    texts = [f"text {k} " * (k % 7) for k in range(2 * byte_bpe.TEXTS + 5)]
    encoder = byte_bpe.Encoder(vocabulary.tokenizer)
    pieces = list(byte_bpe.encode_batches(encoder, iter([pa.array(texts), pa.array([], pa.string())])))
    assert [len(p) for p in pieces] == [byte_bpe.TEXTS, byte_bpe.TEXTS, 5, 0]
    assert pa.concat_arrays(pieces).to_pylist() == byte_bpe.encode_texts(encoder, pa.array(texts)).to_pylist()


def test_decoding_gives_every_text_back(docs, vocabulary, other):
    tokens = docs.select("doc_id", "text", byte_bpe.encode(docs["text"], vocabulary)["ids"].alias("own"))
    back = tokens.select("text", "own", byte_bpe.decode_text(F.col("own"), vocabulary).alias("back"), byte_bpe.packed(F.col("own")).alias("packed")).collect()
    assert [r.back for r in back] == [r.text or "" for r in back]
    assert all(r.packed == struct.pack(f"<{len(r.own)}I", *r.own) for r in back)


def test_characters_split_over_tokens(spark, vocabulary, other):
    ids = other.encode_ordinary("🙂")
    assert len(ids) > 1
    rows = spark.createDataFrame([(ids,), (ids[:-1],), ([],), (None,)], "ids array<int>")
    got = [r[0] for r in rows.select(byte_bpe.decode_text(rows["ids"], vocabulary)).collect()]
    assert got[0] == "🙂" and set(got[1]) == {"�"} and got[2:] == ["", ""]
    with pytest.raises(Exception, match="token id|out of bounds"):
        spark.createDataFrame([([10**6],)], "ids array<int>").select(byte_bpe.decode(F.col("ids"), vocabulary)).collect()


def brute_infill(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not n or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", text
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("window", [1 << 19, 10])
def test_infill_against_brute_force(spark, docs, monkeypatch, window):
    monkeypatch.setattr(infill, "WINDOW", window)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    more = [(100 + k, t) for k in range(20) for t in TEXTS]
    frame = spark.createDataFrame(rows + more, "doc_id long, text string")
    planned = frame.select("doc_id", "text", infill.plan(frame["text"], frame["doc_id"]).alias("p"))
    out = planned.select("doc_id", "text", "p", infill.arrange(F.col("text"), F.col("p")).alias("out"))
    got = out.select("doc_id", "text", "p.n", "p.form", "out", infill.restore(F.col("out"), F.col("p.form")).alias("back")).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.out) == brute_infill(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_parts_in_small_windows(monkeypatch):
    monkeypatch.setattr(infill, "WINDOW", 3)
    texts = pa.array(TEXTS)
    low = np.array([min(2, len(t or "")) for t in TEXTS])
    high = np.array([len(t or "") * 2 // 3 for t in TEXTS])
    high = np.maximum(low, high)
    got = [p.to_pylist() for p in infill.split_parts(texts, low, high)]
    want = [((t or "")[:a], (t or "")[a:b], (t or "")[b:]) for t, a, b in zip(TEXTS, low, high, strict=True)]
    assert list(zip(*got, strict=True)) == want
    assert [len(p) for p in infill.split_parts(texts[:0], low[:0], high[:0])] == [0, 0, 0]


def test_jobs_over_an_empty_table(spark, docs, vocabulary):
    none = docs.limit(0)
    assert none.select(byte_bpe.encode(none["text"], vocabulary)).count() == 0
    assert none.select(infill.arrange(none["text"], infill.plan(none["text"], none["doc_id"]))).count() == 0
