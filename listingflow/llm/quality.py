"""Document quality from a conditional random field over lines.

A linear-chain CRF labels every line of a text good or bad, from what the line
and its two neighbours look like.  Forward-backward gives each line's
probability of being good; their mean, weighted by line length, is the score
of the document.

The field is fitted on a sample of about ``SAMPLE`` labelled documents for each
label, chosen by a hash of the id; all their lines carry the document's label.
Of a document of over ``PIECE * PIECES`` lines it takes evenly spread pieces, so the
sample stays small; scores always come from all lines, in time that grows with their number.
Documents labelled both ways are not used.  Null text counts as one empty line.
Without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import crf
from listingflow.llm.tables import table, uniform
from listingflow.llm.words import SPACES, blocks, byte_table, split_words, text_bytes

SAMPLE = 1500
# Longer documents are learned from in pieces of so many lines, side by side, and from so many pieces at most.
PIECE = 250
PIECES = 20

_WORDS = byte_table(SPACES, lower=False)
# Kinds of bytes that are counted: lower case, upper case, digits, blanks, sentence marks, other marks, beyond ASCII.
_KIND = np.full(256, 5, np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 6
_KIND[list(SPACES)] = 3
_KIND[list(b".,;:'\"-?")] = 4
_KINDS = 7


def _own_features(lines: pa.Array) -> np.ndarray:
    """What each line looks like by itself."""
    data, offsets = text_bytes(lines)
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)) * _KINDS, size)
    kinds = np.bincount(row + _KIND[data], minlength=len(size) * _KINDS).reshape(-1, _KINDS)
    words = split_words(lines, _WORDS)
    count = np.maximum(words.counts, 1)
    again = np.zeros(len(words.row))
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    repeated = np.bincount(words.row, again, len(size)) / count
    shares = kinds / np.maximum(size, 1)[:, None]
    return np.column_stack([
        shares, shares[:, 1] > 0.4, shares[:, 5] > 0.03, repeated, repeated > 0.3,
        np.log1p(size) / 8, np.minimum(size / count, 40) / 10, size == 0,
    ]).astype(np.float32)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, lines per text, and line sizes."""
    lists = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    lines, counts = lists.flatten(), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    own = _own_features(lines)
    edge = np.zeros(len(own) + 1, bool)
    edge[np.concatenate([[0], np.cumsum(counts)])] = True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[edge[:-1]], after[edge[1:]] = 0, 0
    full = np.column_stack([own, before, after, edge[:-1], edge[1:], np.ones(len(own))]).astype(np.float32)
    return full, counts, pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)


def pieces(lines: int) -> list[tuple[int, int]]:
    """The lines that a document of so many ``lines`` is learned from, as ranges."""
    starts = range(0, lines, PIECE)
    some = np.unique(np.linspace(0, len(starts) - 1, min(PIECES, len(starts))).astype(int)).tolist()
    return [(starts[k], min(lines, starts[k] + PIECE)) for k in some]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> crf.Chain | None:
    """A field fitted on the ``labels`` of ``docs`` that aren't held out; None without any."""
    known = usable_labels(labels)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, sample / max(1, counts.get(1, 0))).otherwise(sample / max(1, counts.get(0, 0)))
    # About 2 * sample ids, however many labels there are, so the texts needn't be shuffled.
    ids = F.broadcast(known.where(uniform("doc_id", F.lit("quality")) < share))
    chosen = docs.select("doc_id", "text").join(ids, "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            x, counts, _ = line_features(batch.column("text"))
            starts = np.cumsum(counts) - counts
            labels, parts = [], []
            for label, start, n in zip(batch.column("label").to_pylist(), starts.tolist(), counts.tolist(), strict=True):
                for a, b in pieces(n):
                    labels.append(label)
                    parts.append(x[start + a : start + b].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(parts, pa.binary())], ["label", "x"])

    found = chosen.select("text", "label").mapInArrow(features, "label int, x binary").collect()
    if not found:
        return None
    width = line_features(pa.array([""]))[0].shape[1]
    parts = [np.frombuffer(r.x, np.float32).reshape(-1, width) for r in found]
    lengths = np.array([len(p) for p in parts])
    labels = np.repeat([r.label for r in found], lengths)
    return crf.train(np.concatenate(parts), labels, lengths, 2)


def quality(text: Column, field: crf.Chain | None) -> Column:
    """The share of ``text``, by length, that the field holds to be good lines: 0 to 1."""
    if field is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for part in blocks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            x, counts, size = line_features(part.column("text"))
            good = crf.marginals(field, x, counts)[0][:, 1]
            row = np.repeat(np.arange(len(counts)), counts)
            out.append(np.bincount(row, good * (size + 1), len(counts)) / np.bincount(row, size + 1.0, len(counts)))
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: every third by a hash of the id."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(3)) == 1


def usable_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that may be learned from."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
    return known.where("label = other").where(~held_out(F.col("doc_id"))).drop("other")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, with a field fitted on the labels not held out."""
    docs = table(spark, folder, "documents")
    field = fit(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), quality(docs["text"], field).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
