"""Loading: insert-if-absent by key, wide per-category tables, CSV bulk append.

Inserts never rewrite a target: new rows are found with a ``left_anti`` join on
the key and appended.  Duplicates inside a batch are resolved first with a
mergeable ``min`` over an ordering struct, so a hot key costs one row per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listingflow.operators.items import last_per_name


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (ascending, nulls first), then by the other columns."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    # Map columns have no ordering: they ride along but do not break ties.
    ordered = [f.name for f in df.schema.fields if f.name in rest and "map<" not in f.dataType.simpleString()]
    best = df.groupBy(*keys).agg(
        F.min_by(F.struct(*order, *rest), F.struct(*order, *ordered)).alias("__r")
    )
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in [*order, *rest]])


def new_rows(target_keys: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is absent from the target (key columns must be non-null)."""
    return batch.join(target_keys.select(*keys).distinct(), keys, "left_anti")


def attribute_columns(taken: list[str], names: list[str]) -> dict[str, str]:
    """A table column for each attribute name.  Columns are told apart without regard to case, so some get a prefix."""
    used, columns = {c.lower() for c in taken}, {}
    for name in sorted(names):
        column = name or "attr_"
        while column.lower() in used:
            column = f"attr_{column}"
        used.add(column.lower())
        columns[name] = column
    return columns


def with_attributes(records: DataFrame) -> DataFrame:
    """``records`` with the name/value pairs of ``attrs`` as one VARIANT object ``attributes``, the last value of a name.

    Names and types of the values are free, so records with any attributes fit one table.
    """
    named = last_per_name(F.filter("attrs", lambda a: a["name"].isNotNull()))
    entries = F.transform(named, lambda a: F.struct(a["name"], a["value"].cast("variant")))
    return records.withColumn("attributes", F.to_variant_object(F.map_from_entries(entries))).drop("attrs")


def attribute_types(records: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the names in ``attributes`` with the type that holds all their values, as ``columns``.

    Values of types with nothing in common, lists and objects stay VARIANT.
    """
    pairs = records.select(*keys, F.explode_outer(F.col("attributes").cast("map<string, variant>")).alias("name", "value"))
    types = pairs.groupBy(*keys, "name").agg(F.schema_of_variant_agg("value").alias("type"))
    kept = F.when(F.col("type").rlike("^(OBJECT|ARRAY)"), "VARIANT").when(F.col("type") == "VOID", "STRING").otherwise(F.col("type"))
    column = F.when(F.col("name").isNotNull(), F.struct("name", kept.alias("type")))
    return types.groupBy(*keys).agg(F.collect_list(column).alias("columns"))


def widen(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Each attribute of ``types`` as a column of its type; null where a record lacks it."""
    fixed = [c for c in records.columns if c != "attributes"]
    columns = attribute_columns(fixed, list(types))
    values = records.withColumn("attributes", F.col("attributes").cast("map<string, variant>"))
    return values.select(*fixed, *[F.col("attributes")[name].cast(types[name]).alias(c) for name, c in columns.items()])


def with_row_position(df: DataFrame, order: list[Column | str], name: str = "id") -> DataFrame:
    """Row position 0, 1, 2, ... following ``order`` (see ``keys.dense_serial``)."""
    from listingflow.operators.keys import dense_serial

    return dense_serial(df, order, 0, name)


def csv_columns(df: DataFrame) -> DataFrame:
    """Flatten non-scalar columns to JSON text so every column fits in CSV."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
