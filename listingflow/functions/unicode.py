"""Unicode text normalisation that Spark has no built-in for (NFKC, case folding).

Used through an Arrow-batched pandas UDF; the Python work is one vectorised
pass over a batch of strings.
"""

from __future__ import annotations

import re
import unicodedata

_WS_RUN = re.compile(r"\s+")


def normalise(text: str | None) -> str | None:
    """NFKC, every run of Unicode whitespace to one space, trimmed, case-folded."""
    if text is None:
        return None
    return _WS_RUN.sub(" ", unicodedata.normalize("NFKC", text)).strip().casefold()


def normalise_series(s):
    """pandas Series version of ``normalise``."""
    return s.map(normalise, na_action="ignore")
