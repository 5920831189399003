"""Cleaning rules for raw listing records, as column expressions plus two statistics.

Per-value rules (areas, counts, codes, heights, flags, prices) are built-in
expressions, so they run in generated code.  The two rules that depend on the
data of a whole category -- the rental gate and the sparse-column rule -- are
ordinary aggregates grouped by ``cat_name`` (one scan for every category) whose
small results are joined back; adaptive execution broadcasts them when their
measured size is small.

Values a strict integer reading would fail on (a count like ``basement``) are not fatal
here: every rule returns ``ok`` and such values are reported per category.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow import constants as K
from listingflow.functions.text import is_rental_price, strip_currency, usplit, ustrip
from listingflow.sources.workspace import staged

FIXED_CANDIDATES = ("item_id", "cat_id", "currency", "address", "price", "date_posted", "scraped_at", "reg_id")

# --- per-value rules ---------------------------------------------------------


def area(value: Column) -> Column:
    """First run of ASCII digits as bigint; 0 when there is none (or no value)."""
    digits = F.regexp_extract(value, r"([0-9]+)", 1)
    return F.coalesce(F.when(digits != "", digits.try_cast("bigint")), F.lit(0).cast("bigint"))


def count_value(value: Column) -> tuple[Column, Column]:
    """(count, ok): '+' removed, the rest trimmed must be an optional sign and ASCII digits."""
    rest = ustrip(F.replace(value, F.lit("+"), F.lit("")))
    good = rest.rlike(r"^[+-]?[0-9]+$") & rest.try_cast("bigint").isNotNull()
    return F.when(good, rest.try_cast("bigint")), good


def coded_value(value: Column, table: tuple[tuple[str, int], ...]) -> tuple[Column, Column]:
    """(code, ok): first listed substring found anywhere wins; else trimmed ASCII digits as int."""
    trimmed = ustrip(value)
    digits = trimmed.rlike(r"^[0-9]+$") & trimmed.try_cast("int").isNotNull()
    expr = None
    for text, code in table:
        expr = (F.when(value.contains(text), F.lit(code)) if expr is None
                else expr.when(value.contains(text), F.lit(code)))
    code = expr.when(digits, trimmed.try_cast("int"))
    ok = F.lit(False)
    for text, _ in table:
        ok = ok | value.contains(text)
    return code.cast("int"), ok | digits


def ternary_code(value: Column) -> tuple[Column, Column]:
    return coded_value(value, K.TERNARY_CODES)


def utility_code(value: Column) -> tuple[Column, Column]:
    return coded_value(value, K.UTILITY_CODES)


def height(value: Column) -> Column:
    """First ASCII decimal number as double; null when there is none."""
    num = F.regexp_extract(value, r"([0-9]+(?:\.[0-9]+)?)", 1)
    return F.when(num != "", num.try_cast("double"))


def flag(value: Column, yes_text: str) -> Column:
    """1 when the text equals ``yes_text`` exactly, else 0 (null too)."""
    return F.when(value.eqNullSafe(F.lit(yes_text)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def sale_amount(price: Column) -> tuple[Column, Column]:
    """(amount, ok) of a sale price: currency marks removed, trimmed, all ASCII digits."""
    cleaned = ustrip(strip_currency(price))
    good = cleaned.rlike(r"^[0-9]+$") & cleaned.try_cast("bigint").isNotNull()
    return F.when(good, cleaned.try_cast("bigint")), good


def rental_split(price: Column) -> tuple[Column, Column, Column]:
    """(amount, duration, ok) of a rental price: one token = amount, two = amount + duration."""
    tokens = usplit(strip_currency(price))
    n = F.size(tokens)
    first = F.try_element_at(tokens, F.lit(1))
    good = (n >= 1) & (n <= 2) & first.rlike(r"^[0-9]+$") & first.try_cast("bigint").isNotNull()
    amount = F.when(good, first.try_cast("bigint"))
    duration = F.when(good & (n == 2), F.try_element_at(tokens, F.lit(2)))
    return amount, duration, good


# --- attribute access ----------------------------------------------------------


def attr(name: str, attrs: str = "attrs") -> Column:
    """Value of attribute ``name`` in an array of (name, value) structs; last one if repeated."""
    return F.try_element_at(F.filter(attrs, lambda a: a["name"] == F.lit(name)), F.lit(-1))["value"]


def exploded_attrs(raw: DataFrame, names: tuple[str, ...] | None = None) -> DataFrame:
    """One row per record attribute: cat_name, name, value (optionally only ``names``)."""
    out = raw.select("cat_name", F.explode("attrs").alias("a")).select(
        "cat_name", F.col("a.name").alias("name"), F.col("a.value").alias("value")
    )
    if names is not None:
        out = out.filter(F.col("name").isin(*names))
    return out


# --- category statistics -------------------------------------------------------


def rental_gate(raw: DataFrame) -> DataFrame:
    """cat_name, rental: any non-null price of the category names a rental period."""
    return raw.groupBy("cat_name").agg(
        F.coalesce(F.bool_or(is_rental_price(F.col("price"))), F.lit(False)).alias("rental")
    )


def with_gate(raw: DataFrame) -> DataFrame:
    """Raw rows with the category's ``rental`` flag.

    The gate has a row per category; written first, it is broadcast by its
    known size and the records are not shuffled.
    """
    return raw.join(staged(rental_gate(raw), "rental-gate"), "cat_name", "left")


def price_columns(rental: Column) -> tuple[Column, Column, Column]:
    """(price, duration, ok) of the ``price`` column under the category gate; null price stays null."""
    r_amount, r_duration, r_ok = rental_split(F.col("price"))
    s_amount, s_ok = sale_amount(F.col("price"))
    is_null = F.col("price").isNull()
    amount = F.when(is_null, F.lit(None).cast("bigint")).when(rental, r_amount).otherwise(s_amount)
    duration = F.when(rental & ~is_null, r_duration)
    ok = is_null | F.when(rental, r_ok).otherwise(s_ok)
    return amount, duration, ok


def candidate_counts(raw: DataFrame) -> DataFrame:
    """Per category: n rows and, per candidate column name, c rows having it non-null.

    Candidates are the record's attribute names and the fixed columns.  Columns:
    cat_name, name, n, c, fixed (bool).
    """
    fixed = raw.groupBy("cat_name").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.col(c)).alias(c) for c in FIXED_CANDIDATES]
    )
    n = fixed.select("cat_name", "n")
    fixed_long = fixed.select(
        "cat_name",
        F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("c")) for c in FIXED_CANDIDATES])).alias("x"),
    ).select("cat_name", F.col("x.name").alias("name"), F.col("x.c").alias("c"), F.lit(True).alias("fixed"))
    names = F.array_distinct(F.transform("attrs", lambda a: a["name"]))
    per_row = raw.select(
        "cat_name",
        F.explode(
            F.transform(
                names,
                lambda nm: F.struct(
                    nm.alias("name"),
                    F.exists("attrs", lambda a: (a["name"] == nm) & a["value"].isNotNull()).alias("present"),
                ),
            )
        ).alias("x"),
    )
    attrs = per_row.groupBy("cat_name", F.col("x.name").alias("name")).agg(
        F.count_if(F.col("x.present")).alias("c")
    ).withColumn("fixed", F.lit(False))
    return fixed_long.unionByName(attrs).join(n, "cat_name")


def keep_rule(n: Column, c: Column) -> Column:
    """The sparse-column rule: present on at least floor(n / 5) rows; under 5 rows keep all."""
    return (n < K.SPARSE_DIVISOR) | (c >= F.floor(n / K.SPARSE_DIVISOR))


def kept_columns(raw: DataFrame) -> DataFrame:
    """cat_name, name, n, c, fixed for every candidate the sparse-column rule keeps."""
    cc = candidate_counts(raw)
    return cc.filter(keep_rule(F.col("n"), F.col("c")))


# --- typed records -------------------------------------------------------------

_attr = attr

TYPED_ATTRIBUTES: dict[str, str] = {
    **{a: "bigint" for a in K.AREA_ATTRIBUTES},
    **{a: "bigint" for a in K.COUNT_ATTRIBUTES},
    **{a: "int" for a in K.TERNARY_ATTRIBUTES},
    **{a: "int" for a in K.UTILITY_ATTRIBUTES},
    **{a: "double" for a in K.HEIGHT_ATTRIBUTES},
    **{name: "int" for name, _ in K.FLAG_TEXT},
}


def raw_value_column(name: str) -> str:
    """Name of the column holding the raw text of typed attribute ``name``."""
    return f"__raw_{name}"


def with_raw_values(df: DataFrame) -> DataFrame:
    """``df`` plus one column per typed attribute holding its raw text.

    Each rule reads its attribute several times; looking the value up once in
    its own projection keeps the array scan out of every later reference.
    """
    return df.select("*", *[attr(a).alias(raw_value_column(a)) for a in TYPED_ATTRIBUTES])


def typed_attributes(staged: bool = False, kept: Column | None = None) -> tuple[list[Column], Column]:
    """Cleaned columns of every typed attribute and the conjunction of their ok flags.

    With ``staged`` the raw texts come from the columns of ``with_raw_values``.
    With ``kept``, an array of column names, only attributes in it can be not ok.
    """
    cols: list[Column] = []
    oks: list[Column] = []

    def attr(a: str) -> Column:
        return F.col(raw_value_column(a)) if staged else _attr(a)

    def unused(a: str) -> Column:
        return F.lit(False) if kept is None else ~F.array_contains(kept, a)

    for a in K.AREA_ATTRIBUTES:
        cols.append(area(attr(a)).alias(a))
    for a in K.COUNT_ATTRIBUTES:
        v = attr(a)
        cnt, ok = count_value(v)
        cols.append(F.when(v.isNull(), F.lit(0).cast("bigint")).otherwise(cnt).alias(a))
        oks.append(v.isNull() | ok | unused(a))
    for a in K.TERNARY_ATTRIBUTES:
        v = attr(a)
        code, ok = ternary_code(v)
        cols.append(F.when(v.isNull(), F.lit(0)).otherwise(code).cast("int").alias(a))
        oks.append(v.isNull() | ok | unused(a))
    for a in K.UTILITY_ATTRIBUTES:
        v = attr(a)
        code, ok = utility_code(v)
        cols.append(F.when(v.isNull(), F.lit(0)).otherwise(code).cast("int").alias(a))
        oks.append(v.isNull() | ok | unused(a))
    for a in K.HEIGHT_ATTRIBUTES:
        cols.append(height(attr(a)).alias(a))
    for a, yes in K.FLAG_TEXT:
        cols.append(flag(attr(a), yes).alias(a))
    return cols, reduce(lambda x, y: x & y, oks)


def not_ok_values(raw: DataFrame) -> DataFrame:
    """cat_name, name, value of every unreadable count, code or rental price, one row per occurrence."""
    ex = exploded_attrs(raw, K.COUNT_ATTRIBUTES + K.TERNARY_ATTRIBUTES + K.UTILITY_ATTRIBUTES)
    _, c_ok = count_value(F.col("value"))
    _, t_ok = ternary_code(F.col("value"))
    _, u_ok = utility_code(F.col("value"))
    ok = (
        F.when(F.col("name").isin(*K.COUNT_ATTRIBUTES), c_ok)
        .when(F.col("name").isin(*K.TERNARY_ATTRIBUTES), t_ok)
        .otherwise(u_ok)
    )
    bad_attrs = ex.filter(F.col("value").isNotNull() & ~ok)
    gated = with_gate(raw.select("cat_name", "price"))
    _, _, r_ok = rental_split(F.col("price"))
    bad_prices = gated.filter(F.col("rental") & F.col("price").isNotNull() & ~r_ok).select(
        "cat_name", F.lit("price").alias("name"), F.col("price").alias("value")
    )
    return bad_attrs.unionByName(bad_prices)
