"""Text expressions with the exact semantics the cleaning and parsing rules need.

Java regexes differ from Python's by default: ``\\s`` and ``\\d`` are ASCII
only and ``trim`` strips blanks only.  These helpers state the wanted
behaviour explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow import constants as K

# Unicode whitespace as Python's str.isspace sees it (White_Space plus the
# four ASCII information separators).
_WS = r"[\s\x1c-\x1f]"


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (Python ``str.strip()``)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def usplit(c: Column) -> Column:
    """Whitespace tokens of a text (Python ``str.split()``): empty text gives an empty array."""
    stripped = ustrip(c)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, rf"(?U){_WS}+")
    )


def attribute_name(title: Column) -> Column:
    """Normalised attribute name: stripped, ASCII spaces to '_', lower-cased."""
    return F.lower(F.replace(ustrip(title), F.lit(" "), F.lit("_")))


def strip_currency(price: Column) -> Column:
    """Remove every currency sign and thousands separator; other characters stay."""
    return F.translate(price, K.CURRENCY_MARKS, "")


def is_rental_price(price: Column) -> Column:
    """The price text names a rental period (case-sensitive)."""
    cond = F.lit(False)
    for word in K.RENTAL_WORDS:
        cond = cond | price.contains(word)
    return cond


def ascii_int(text: Column, cast: str = "bigint") -> Column:
    """Text as an integer when it is an optional sign and ASCII digits only, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(cast))
