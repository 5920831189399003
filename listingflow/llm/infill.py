"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two places into prefix, middle and suffix, and written with the
middle last, behind markers: ``psm`` is prefix, suffix, middle, and ``spm`` is
suffix, prefix, middle.  A share of the documents stays ``plain``.  The places and
the form are hashed from the id, so a rerun writes the same texts.

The columns of an Arrow batch are rearranged as a whole: the texts are split into
lists of characters, these are numbered within their text, filtered by the part
they belong to and joined again.  Long texts pass in windows of ``WINDOW`` bytes.

Null counts as empty.  Empty texts, and texts that contain a marker, stay plain.
Rows repeated under one id are cut in the same way if they are equally long.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import table
from listingflow.llm.words import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
# Documents in 100 that are rearranged, and of these the ones with the suffix first.
REARRANGED = 90
SUFFIX_FIRST = 20
# Bytes of text split into characters at once.
WINDOW = 1 << 19


def _characters(data: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
    """Lists of the characters of UTF-8 texts, in one copy of their bytes."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    characters = pa.Array.from_buffers(pa.large_string(), len(starts), [None, ends, pa.py_buffer(np.ascontiguousarray(data))])
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int64()), characters)


def _join(parent: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """The ``values`` of each parent row as one string."""
    ends = np.cumsum(np.bincount(parent, minlength=rows))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)
    return pc.binary_join(lists, pa.scalar("", values.type))


def split_parts(texts: pa.Array, low: np.ndarray, high: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each text, cut before the characters ``low`` and ``high``."""
    data, offsets = text_bytes(texts)
    found: list[list[pa.Array]] = [[], [], []]
    rows: list[np.ndarray] = []
    begin, passed = 0, np.zeros(len(texts), np.int64)
    while begin < len(data):
        end = min(begin + WINDOW, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        # The texts that lie in this window, in whole or in part.
        first, last = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end)
        lists = _characters(data[begin:end], np.clip(offsets[first : last + 1], begin, end) - begin)
        parent = pc.list_parent_indices(lists)
        own = parent.to_numpy()
        ordinal = pc.subtract(pa.array(np.arange(len(own))), pc.take(lists.offsets, parent))
        ordinal = pc.add(ordinal, pc.take(pa.array(passed[first:last]), parent))
        in_prefix = pc.less(ordinal, pc.take(pa.array(low[first:last]), parent))
        in_suffix = pc.greater_equal(ordinal, pc.take(pa.array(high[first:last]), parent))
        in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
        for parts, role in zip(found, (in_prefix, in_middle, in_suffix), strict=True):
            parts.append(_join(own[role.to_numpy(zero_copy_only=False)], pc.filter(lists.values, role), last - first))
        rows.append(np.arange(first, last))
        passed[first:last] += lists.value_lengths().to_numpy()
        begin = end
    row = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    return [_join(row, pa.concat_arrays([*parts, pa.array([], pa.large_string())]), len(texts)) for parts in found]


def plan(text: Column, doc_id: Column, seed: int = SEED) -> Column:
    """A struct: characters ``n`` of a text, the ``form`` it takes, and where it is cut, ``low`` and ``high``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    text = F.coalesce(text, F.lit(""))
    n = F.length(text).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((n == 0) | marked | (h[2] % 100 >= REARRANGED), "plain")
        .when(h[3] % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    cuts = h[0] % (n + 1), h[1] % (n + 1)
    return F.struct(n.alias("n"), form.alias("form"), F.least(*cuts).alias("low"), F.greatest(*cuts).alias("high"))


def arrange_texts(texts: pa.Array, plans: pa.Array) -> pa.Array:
    """Every text in the form of its plan."""
    prefix, middle, suffix = split_parts(texts, plans.field("low").to_numpy(), plans.field("high").to_numpy())
    first, last, end, empty = (pa.scalar(mark, pa.large_string()) for mark in (PREFIX, SUFFIX, MIDDLE, ""))
    psm = pc.binary_join_element_wise(first, prefix, last, suffix, end, middle, empty)
    spm = pc.binary_join_element_wise(last, suffix, first, prefix, end, middle, empty)
    form = plans.field("form")
    whole = texts.cast(pa.large_string()).fill_null("")
    return pc.if_else(pc.equal(form, "psm"), psm, pc.if_else(pc.equal(form, "spm"), spm, whole)).cast(pa.string())


def arrange(text: Column, planned: Column) -> Column:
    """A text in the form of its ``plan``."""
    return F.arrow_udf(arrange_texts, "string")(text, planned)


def restore(output: Column, form: Column) -> Column:
    """The text that ``arrange`` was given."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_infill(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its form, the sizes of its parts, and digests of the output and of the text rebuilt from it."""
    docs = table(spark, folder, "documents")
    planned = docs.select("doc_id", "text", plan(docs["text"], docs["doc_id"]).alias("plan"))
    output = planned.select("doc_id", "plan", arrange(F.col("text"), F.col("plan")).alias("output"))
    cut = F.col("plan.form") != "plain"
    return output.select(
        "doc_id",
        "plan.n",
        "plan.form",
        F.when(cut, F.col("plan.low")).alias("prefix_chars"),
        F.when(cut, F.col("plan.high") - F.col("plan.low")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("plan.form")), 256).alias("restored_sha256"),
    )
