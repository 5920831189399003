"""Language identification with interpolated Kneser-Ney character models.

For every language the character 4-grams of all its training documents are
counted with Spark.  From these counts come the smoothed probabilities of a
character after its three predecessors, as sorted arrays of packed n-grams with
one column per language, so that one binary search serves all languages.  A text
has the language with the lowest cross-entropy per character.

Letters are folded to lower case; everything else is a blank, and runs of blanks
are one.  A text without letters, or null, is ``und`` with score 0.  Languages
within ties are taken in alphabetical order.  A text is ``accepted`` if its
cross-entropy is not above what ``REJECT_SHARE`` of all training documents of that
language exceed; texts in a language that was never learned mostly are.  A model holds every n-gram of its training
texts, so its memory grows with their variety.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import staged, table
from listingflow.llm.words import blocks

ORDER = 4
REJECT_SHARE = 0.005
UNKNOWN = "und"
# Characters scored at once, so that a long text needs little more memory than a short one.
PIECE = 1 << 19

_SHIFT = np.uint64(16)


# Code point -> 16-bit letter in lower case, or a blank; the last entry stands for all beyond.
_LETTERS = np.array([ord(chr(c).lower()[0]) & 0xFFFF if chr(c).isalpha() else 32 for c in range(0x32000)] + [32], np.uint16)


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-grams ending at every character of every text, and the row of each."""
    parts = [t or "" for t in texts.to_pylist()]
    points = np.frombuffer("\n".join(["", *parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(parts)), np.array([len(p) + 1 for p in parts], np.int64))
    c = _LETTERS[np.minimum(points[1:], len(_LETTERS) - 1)]
    blank = c == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    # A row begins after the blank that ends the row before it.
    c, row = c[keep].astype(np.uint64), row[keep]
    gram = c.copy()
    for k in range(1, ORDER):
        earlier = np.full(len(c), 32, np.uint64)
        same = np.zeros(len(c), bool)
        same[k:] = row[k:] == row[:-k]
        earlier[k:] = c[:-k]
        earlier[~same] = 32
        gram |= earlier << (_SHIFT * np.uint64(k))
    return gram, row


def count_grams(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, packed ``gram`` and its number ``n`` over all documents with a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(which, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        for batch in blocks(batches, "text"):
            names = np.array(batch.column("lang").to_pylist(), object)
            gram, row = characters(batch.column("text"))
            for name in set(names.tolist()):
                parts = held.setdefault(name, [])
                parts.append(np.unique(gram[(names == name)[row]], return_counts=True))
                if len(parts) > 8:
                    held[name] = [merged(parts)]
        for name, parts in held.items():
            keys, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class Level(NamedTuple):
    """Known n-grams with log-probabilities, and known contexts with log back-off weights, by language."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_back: np.ndarray


class Models(NamedTuple):
    languages: list[str]
    levels: list[Level]
    unseen: np.ndarray
    limits: np.ndarray


def log_probability(levels: list[Level], unseen: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Log-probability, by language, of the last character of each packed n-gram."""
    if not levels:
        return np.broadcast_to(unseen, (len(gram), len(unseen)))
    level = levels[-1]
    at = np.minimum(np.searchsorted(level.grams, gram), len(level.grams) - 1)
    out = level.log_p[at]
    missing = np.flatnonzero(level.grams[at] != gram)
    if len(missing):
        rest = gram[missing]
        shorter = log_probability(levels[:-1], unseen, rest & ((np.uint64(1) << (_SHIFT * np.uint64(len(levels) - 1))) - np.uint64(1)))
        context = rest >> _SHIFT
        near = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        known = (level.contexts[near] == context)[:, None]
        out[missing] = shorter + np.where(known, level.log_back[near], 0)
    return out


def kneser_ney(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Models:
    """Interpolated Kneser-Ney models from the packed 4-grams and counts of each language."""
    languages = sorted(counts)
    width = len(languages)
    # By order, each language's n-grams: below the highest order a count is the number of different predecessors.
    tables = [[counts[name] for name in languages]]
    for n in range(ORDER - 1, 0, -1):
        mask = (np.uint64(1) << (_SHIFT * np.uint64(n))) - np.uint64(1)
        tables.insert(0, [np.unique(keys & mask, return_counts=True) for keys, _ in tables[0]])
    letters = len(np.unique(np.concatenate([k for k, _ in tables[0]])))
    levels: list[Level] = []
    unseen = np.full(width, -np.log(letters + 1.0))
    for order in tables:
        grams = np.unique(np.concatenate([k for k, _ in order]))
        contexts, of = np.unique(grams >> _SHIFT, return_inverse=True)
        p = np.exp(log_probability(levels, unseen, grams & ((np.uint64(1) << (_SHIFT * np.uint64(len(levels)))) - np.uint64(1))))
        back = np.ones((len(contexts), width))
        for k, (keys, n) in enumerate(order):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            at = np.searchsorted(grams, keys)
            total = np.bincount(of[at], n, len(contexts))
            back[:, k] = np.where(total > 0, discount * np.bincount(of[at], minlength=len(contexts)) / np.maximum(total, 1), 1)
            p[:, k] *= back[of, k]
            p[at, k] += (n - discount) / total[of[at]]
        levels.append(Level(grams, np.log(p).astype(np.float32), contexts, np.log(back).astype(np.float32)))
    return Models(languages, levels, unseen, np.full(width, np.inf))


def cross_entropy(models: Models, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Mean negative log-probability of a character by text and language, and the letters of each text."""
    gram, row = characters(texts)
    size = np.bincount(row, minlength=len(texts))
    letters = np.bincount(row, (gram & np.uint64(0xFFFF)) != 32, len(texts))
    sums = np.zeros((len(texts), len(models.languages)))
    for at in range(0, len(gram), PIECE):
        log_p = log_probability(models.levels, models.unseen, gram[at : at + PIECE])
        first = row[at]
        own = np.column_stack([np.bincount(row[at : at + PIECE] - first, log_p[:, k]) for k in range(len(models.languages))])
        sums[first : first + len(own)] += own
    return -sums / np.maximum(size, 1)[:, None], letters


def learn(docs: DataFrame) -> Models | None:
    """Models of all languages in ``docs`` (``text``, ``lang``) that accept every text; None without any text."""
    found = count_grams(docs).toArrow()
    if not len(found):
        return None
    names = found.column("lang").combine_chunks().dictionary_encode()
    of, keys, n = names.indices.to_numpy(), found.column("gram").to_numpy().astype(np.uint64), found.column("n").to_numpy()
    counts = {}
    for k, name in enumerate(names.dictionary.to_pylist()):
        own = np.flatnonzero(of == k)
        own = own[np.argsort(keys[own])]
        counts[name] = keys[own], n[own]
    return kneser_ney(counts)


def acceptance_limits(found: DataFrame) -> dict[str, float]:
    """By language, the cross-entropy that ``REJECT_SHARE`` of its documents exceed.

    ``found`` holds the ``lang`` of each training document and what ``identify`` says
    of it, ``r``.  Values are rounded up to four decimals, so that a language has few
    different ones, however many its documents are.
    """
    entropy = F.ceil(F.col("r.cross_entropy") * 10_000) / 10_000
    own = found.where("lang = r.lang").groupBy("lang").agg(F.percentile(entropy, 1 - REJECT_SHARE).alias("limit"))
    return {r.lang: r.limit for r in own.collect()}


def fit(docs: DataFrame) -> Models | None:
    """Models of all languages in ``docs`` (``text``, ``lang``), with limits from all of these texts; None without any text."""
    models = learn(docs)
    if models is None:
        return None
    limits = acceptance_limits(docs.select("lang", identify(F.col("text"), models).alias("r")))
    return models._replace(limits=np.array([limits.get(name, np.inf) for name in models.languages]))


def identify(text: Column, models: Models) -> Column:
    """A struct: ``lang``, ``score`` (0 to 1), ``cross_entropy`` and whether the language is ``accepted``."""
    schema = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()), ("accepted", pa.bool_())])

    @F.arrow_udf("struct<lang: string, score: double, cross_entropy: double, accepted: boolean>")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for part in blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            entropy, letters = cross_entropy(models, part.column("text"))
            best = entropy.argmin(axis=1)
            least = entropy.min(axis=1)
            # The evidence of at most 100 letters, so that long texts don't all score 1.
            odds = np.exp((least[:, None] - entropy) * np.minimum(letters, 100)[:, None]).sum(axis=1)
            some = letters > 0
            names = np.where(some, np.array(models.languages, object)[best], UNKNOWN)
            out.append(pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.where(some, 1 / odds, 0.0)), pa.array(least, mask=~some), pa.array(some & (least <= models.limits[best]))],
                fields=list(schema),
            ))
        return pa.concat_arrays(out) if out else pa.array([], schema)

    return run(text)


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from: every fourth by a hash of the id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(4)) == 2


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models of the documents not held out."""
    docs = table(spark, folder, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text", "lang")
    models = learn(docs.where("not held_out"))
    if models is None:
        return docs.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    # The limits need the training documents' cross-entropy: written, every text is read only once.
    found = staged(docs.select("doc_id", "held_out", "lang", identify(F.col("text"), models).alias("r")), "languages")
    limits = acceptance_limits(found.where("not held_out"))
    above = [(F.col("r.lang") == name) & (F.col("r.cross_entropy") > limit) for name, limit in limits.items()]
    accepted = F.col("r.accepted") & ~functools.reduce(operator.or_, above, F.lit(False))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.cross_entropy", accepted.alias("accepted"))
