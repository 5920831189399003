"""Personal data in texts: exact patterns, and a conditional random field beside them.

E-mail and IP addresses, card numbers and phone numbers in their plain form are
found by patterns (``pattern_spans``).  A linear-chain CRF over word shapes,
trained on the small table ``LABELLED``, adds what the patterns miss, such as
national phone numbers or two card numbers in a row.  It reads the words around
every digit and ``@``, since no kind can do without one, and what it finds must
not overlap a pattern's span and must pass the checks of its kind.

Null and empty texts have no spans.  Offsets are code points, ends exclusive.
All steps are linear in the length of the text.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import crf
from listingflow.llm.tables import table

KINDS = ("email", "ip", "card", "phone")

# Made-up lines for training: [kind text] marks personal data.
LABELLED = """
Write to [email anna.k@mail.example.org] or call [phone +44 20 7946 0958] today
Contact: [email <info@shop.example.com>] for questions about order 4711
mail me at [email x_y-9@sub.example.net], thanks
La dirección es [email juan.perez@correo.example.es] y el teléfono [phone 555-0147-882]
Bitte an [email h.maier@firma.example.de] oder Telefon [phone 030/5550 1234]
Appelez le [phone 01 55 50 12 34] avant 18 h
Call [phone (555) 123-4567] now
Phone: [phone 555-123-4567]
tel [phone 555.010.9988] after 5 pm
Reach us on [phone +1 (212) 555-0188] or [phone (212) 555-0189]
the number [phone +49 30 5550123] is new and
was [phone (659) 555-3949] thing of the
My phone is [phone 212-555-0166].
the server [ip 192.0.2.17] answered in 20 ms
login from [ip 198.51.100.23] at 10:45
hosts [ip 203.0.113.5], [ip 203.0.113.77] and [ip 192.0.2.1] are down
of the [ip 10.20.30.40] and in
card [card 4111 1111 1111 1111] expires 12/27
paid with [card 5500-0000-0000-0004] on Monday
the [card 4012888888881881] was declined
numbers [card 4111111111111111] [card 5500000000000004] were listed
and er [card 378282246310005] in the
Licensed under the Apache License, Version 2.0.
GNU General Public License, version 3.
In 1998 there were 1,250 people and 37 houses
Section 4.2.1 of the 2nd edition, pages 120-135
On 2024-03-15 at 14:30 the price was 99.95
token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"
the id is 20240315123045 and the next 20240315123046
chapter 12 begins on page 345 of 900
12 34 56 78 are even or odd numbers
build 10.4.2.118-beta was released in 2019
Call 911 in 5 minutes or see room 101
ISBN 978-3-16-148410-0 was printed 3000 times
It costs 1200 dollars for 3 weeks, 7 days each
follow @reader and @writer for 2 more days
the sum 1234567 was split 50 50
at 5 of the 7 places and on 3.
"""

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't begin inside a run of digits if it can't at the run's start.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_NEAR = 40  # characters read on either side of a digit or @


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Leftmost addresses: each @ with the longest run of name characters before it and a domain after it."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append(Span(start, done, 0))
        at = text.find("@", done)
    return found


def _valid(kind: int, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == 1:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0")[:4] or 0) <= 255 for p in text.split("."))
    return 14 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Plain addresses and numbers, by start and then kind."""
    found = _emails(text)
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        found += [Span(m.start(), m.end(), kind) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return sorted(found, key=lambda s: (s.start, s.kind))


def _shape(word: str) -> list[float]:
    digits = sum("0" <= c <= "9" for c in word)
    letters = sum(c.isalpha() for c in word)
    dots, dashes = word.count("."), word.count("-") + word.count("/")
    core = word.strip(".,;:!?\"'()<>")
    return [
        "@" in word[1:-1], "@" in word and "." in word.partition("@")[2][1:-1], digits == 0, digits in (1, 2), digits == 3, digits == 4,
        5 <= digits <= 8, 9 <= digits <= 12, 13 <= digits <= 19, digits > 19, letters > 0, letters > 0 and digits > 0, core.count(".") == 3 and not letters,
        dots in (1, 2) and digits > 0, dashes == 1, dashes == 2, dashes > 2, word[0] == "+", word[0] == "(" and digits > 0, core.isdigit(), word[-1] in ",;:.", word.lower().startswith(("tel", "phone", "call", "fon", "appel")),
    ]


def _features(words: list[list[str]]) -> np.ndarray:
    """Shapes of every word and its neighbours in its window."""
    shapes = [np.array([_shape(w) for w in window], np.float32) for window in words]
    padded = [np.pad(s, ((1, 1), (0, 0))) for s in shapes]
    rows = [np.column_stack([p[1:-1], p[:-2], p[2:], np.ones(len(p) - 2, np.float32)]) for p in padded]
    return np.concatenate(rows)


@lru_cache(1)
def field() -> crf.Chain:
    """The CRF trained on ``LABELLED``; label 0 is no personal data, ``k + 1`` is kind ``k``."""
    windows, labels = [], []
    for line in LABELLED.strip().splitlines():
        words = []
        for kind, marked, plain in re.findall(r"\[(\w+) ([^\]]+)\]|([^\[]+)", line):
            own = (marked or plain).split()
            words += own
            labels += [KINDS.index(kind) + 1 if kind else 0] * len(own)
        windows.append(words)
    return crf.train(_features(windows), np.array(labels), np.array([len(w) for w in windows]), len(KINDS) + 1, steps=300)


def _windows(text: str) -> list[tuple[int, int]]:
    """Stretches around digits and @, joined where they meet."""
    found: list[tuple[int, int]] = []
    for m in _TELLING.finditer(text):
        start, end = max(0, m.start() - _NEAR), m.end() + _NEAR
        if found and start <= found[-1][1]:
            found[-1] = found[-1][0], end
        else:
            found.append((start, end))
    return found


def field_spans(texts: list[str], chain: crf.Chain) -> list[list[Span]]:
    """What the CRF finds in each text and the checks of its kind confirm."""
    places, words = [], []
    for row, text in enumerate(texts):
        for start, end in _windows(text):
            own = list(_WORD.finditer(text, start, end))
            places.append((row, own))
            words.append([m[0] for m in own])
    out: list[list[Span]] = [[] for _ in texts]
    if not words:
        return out
    labels = iter(crf.viterbi(chain, _features(words), np.array([len(w) for w in words])).tolist())
    for row, own in places:
        run: list[re.Match] = []
        last = 0
        for m, label in [*((m, next(labels)) for m in own), (None, 0)]:
            # Words of one label are one span, but a full card number or address is complete.
            whole = bool(run) and (last in (1, 2) or (last == 3 and sum(c.isdigit() for c in run[-1][0]) >= 13))
            if run and (label != last or whole):
                out[row] += _confirmed(texts[row], run[0].start(), run[-1].end(), last - 1)
                run = []
            if label:
                run.append(m)
            last = label
    return out


def _confirmed(text: str, start: int, end: int, kind: int) -> list[Span]:
    inner = re.search(r"[+(]?[^\W_](?:.*[^\W_])?", text[start:end], re.S)
    if not inner:
        return []
    found = text[start + inner.start() : start + inner.end()]
    digits = sum("0" <= c <= "9" for c in found)
    right = {0: "@" in found and "." in found.partition("@")[2], 1: found.count(".") == 3 and _IP.fullmatch(found) is not None and _valid(1, found), 2: _valid(2, found), 3: 7 <= digits <= 15 and not any(c.isalpha() for c in found)}
    return [Span(start + inner.start(), start + inner.end(), kind)] if right[kind] else []


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def personal_data(text: Column) -> Column:
    """A struct: ``counts`` by kind and ``plain`` spans of the patterns, and ``spans`` with those of the CRF."""
    chain = field()
    kind = pa.struct([("counts", pa.list_(pa.int64())), ("plain", pa.string()), ("spans", pa.string())])

    @F.arrow_udf("struct<counts: array<bigint>, plain: string, spans: string>")
    def run(column: pa.Array) -> pa.Array:
        out = []
        for at in range(0, len(column), 500):
            texts = [t or "" for t in column.slice(at, 500).to_pylist()]
            for text, more in zip(texts, field_spans(texts, chain), strict=True):
                plain = pattern_spans(text) if _TELLING.search(text) else []
                spans = sorted(plain + _free(more, plain), key=lambda s: (s.start, s.kind))
                counts = [sum(s.kind == k for s in plain) for k in range(len(KINDS))]
                out.append({"counts": counts, "plain": _written(plain), "spans": _written(spans)})
        return pa.array(out, kind)

    return run(text)


def _free(more: list[Span], taken: list[Span]) -> list[Span]:
    """Spans that overlap none of ``taken``, which stand by start."""
    if not taken:
        return more
    starts = np.array([s.start for s in taken])
    ends = np.maximum.accumulate([s.end for s in taken])
    before = np.searchsorted(starts, [s.end for s in more])
    return [s for s, k in zip(more, before, strict=True) if k == 0 or ends[k - 1] <= s.start]


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", personal_data(docs["text"]).alias("p"))
    counts = [F.col("p.counts")[k].alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2("p.plain", 256).alias("base_sha256"), "p.spans")
