"""Run a page-reading callback over a page table: the extension point for new page layouts.

A reader is a plain Python function ``html -> list of dicts`` (one dict per
output row).  ``apply_reader`` runs it inside Arrow batches with
``mapInPandas``, carrying chosen columns of the page row along, so a new site
section needs a reader and an output schema, not a new job.  Readers are
registered by name in ``READERS`` for jobs that pick one by configuration; a
name that isn't there is refused.  With ``set_aside`` a page on which the reader
fails gives one row with the ``error`` and no fields, and the other pages go on.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import udtf
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult

from listingflow.functions import html as _html
from listingflow.functions.html import read_item_page
from listingflow.operators.sizing import spread

# The batch body and the readers travel to the Python workers by value.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Reader = Callable[[str | None], list[dict]]


def _item_fields(html: str | None) -> list[dict]:
    return [read_item_page(html)]


# Readers by name.
READERS: dict[str, Reader] = {
    "item_page": _item_fields,
    "index_cards": _html.read_index_cards,
}

# Columns of the readers that SQL can call.
COLUMNS: dict[str, T.StructType] = {
    "item_page": T.StructType([
        *[T.StructField(name, T.StringType()) for name in ("currency", "loc_text", "price_text", "seller", "posted", "renewed")],
        *[T.StructField(name, T.ArrayType(T.StringType())) for name in ("titles", "values")],
    ]),
    "index_cards": T.StructType([
        T.StructField("pos", T.IntegerType()), *[T.StructField(name, T.StringType()) for name in ("href", "price", "title")],
    ]),
}


class ReadPage:
    """Table function ``read_page(html, reader)``: the rows that a reader, chosen by name, finds on a page.

    Its columns are those that ``COLUMNS`` declares for the reader, and ``error``: a
    page on which the reader fails gives one row that says why.
    """

    @staticmethod
    def analyze(html: AnalyzeArgument, reader: AnalyzeArgument) -> AnalyzeResult:
        if reader.value not in COLUMNS or reader.value not in READERS:
            raise ValueError(f"no page reader named {reader.value!r} with declared columns; there are {', '.join(sorted(COLUMNS))}")
        return AnalyzeResult(T.StructType([*COLUMNS[reader.value].fields, T.StructField("error", T.StringType())]))

    def eval(self, html: str | None, reader: str) -> Iterator[tuple]:
        names = COLUMNS[reader].names
        try:
            rows = [tuple(found.get(name) for name in names) for found in READERS[reader](html) or []]
        except Exception as failure:
            yield *[None] * len(names), f"{type(failure).__name__}: {failure}"
            return
        for row in rows:
            yield *row, None


def register_read_page(spark: SparkSession) -> None:
    """Let SQL call the readers known so far: ``FROM index_pages, LATERAL read_page(html, 'index_cards')``."""
    spark.udtf.register("read_page", udtf(ReadPage))


def _run(batches: Iterator, reader: Reader, keep: list[str], fields: list[str], set_aside: bool) -> Iterator:
    import pandas as pd

    for pdf in batches:
        rows = []
        for rec in pdf[keep + ["html"]].itertuples(index=False):
            base = dict(zip(keep, rec[:-1]))
            try:
                found = [{**base, **{f: out.get(f) for f in fields}} for out in reader(rec[-1]) or []]
            except Exception as failure:
                if not set_aside:
                    raise
                found = [{**base, "error": f"{type(failure).__name__}: {failure}"}]
            rows += found
        yield pd.DataFrame(rows, columns=keep + fields + ["error"] * set_aside, dtype=object)


def apply_reader(pages: DataFrame, reader: Reader | str, schema: T.StructType, keep: list[str],
                 set_aside: bool = False) -> DataFrame:
    """Rows produced by ``reader`` for every page, with the ``keep`` columns of the page.

    ``schema`` describes the reader's fields; the result schema is the kept
    columns followed by those fields and, with ``set_aside``, ``error``: null where
    the page was read.
    """
    if isinstance(reader, str) and reader not in READERS:
        raise ValueError(f"no page reader named {reader!r}; there are {', '.join(sorted(READERS))}")
    fn = READERS[reader] if isinstance(reader, str) else reader
    kept = [f for f in pages.schema.fields if f.name in keep]
    out_schema = T.StructType([*kept, *schema.fields, *[T.StructField("error", T.StringType())] * set_aside])
    body = functools.partial(_run, reader=fn, keep=[f.name for f in kept], fields=schema.names,
                             set_aside=set_aside)
    return spread(pages.select(*keep, "html")).mapInPandas(body, out_schema)
