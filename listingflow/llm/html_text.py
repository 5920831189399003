"""Main text of web pages by deducing the template of each host.

Pages of one host come from one template, which shows in what repeats:

1. Tokens.  A page is a series of tokens: its elements with a class, id or role, and
   its text blocks, each told apart by the elements around it.
2. Classes.  Tokens that occur equally often on every page of the host share an
   occurrence vector and form a class.  Pages with the same main text are copies
   and count once.
3. Template.  Text of a class that stands on nearly every page is template text,
   inside articles too.  A class on fewer pages is an optional part of the template if
   it is valid: its tokens come in the same order on every page, and nest in one element
   of the class, as a notice does that some pages carry.  Passages that copied articles
   share don't nest so, and stay.
4. Slots.  What is left between the template's tokens is the page's own text.

Slots of menus, footers, forms and the like go by their tags or roles, and so do
those labelled as adverts, comments and so on, by the whole name.  In an ``article``,
an inner ``article`` is a reader's comment; in ``main``, so is what follows its last
article.  Without ``article`` and ``main`` all other slots count that aren't mostly links.
If little varies between the pages of a host, they are near copies and have no template.

References are decoded, white space in a block becomes one space, and blocks
are joined by newlines.  Null or empty html has an empty text, and unclosed
elements end with the element around them.  Time and memory grow with the length of a
page, however deep it nests.  Pages without a host, or without a url, share one template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm.tables import staged, table

# Tokens on a smaller share of a host's pages, or on fewer pages, are not in its template.
SUPPORT = 0.1
LEAST_PAGES = 3
# Text on this share of the pages is template text by itself.
REPEATED = 0.9
# If less than this share of the text varies, the pages are near copies of each other.
VARIED = 0.25

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-zA-Z][^>]*+>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_RAW = {t: re.compile(rf"</{t}\s*>|\Z", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg")}
_BLOCKS = frozenset(
    "address article aside blockquote body button dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# An open element of the value ends where one of the key begins.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_DROP_TAGS = frozenset("nav footer aside form menu head button select dialog".split())
# Whole names of elements that aren't the article's, though their text may change from page to page.
_BESIDE = re.compile(
    r"(?:^|\+)(?:ads?|adverts?|advertisement|breadcrumbs?|comments?|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice|popup|promo|promotion|related|"
    r"replies|share|sidebar|social|sponsored|subscribe)"
    r"(?:[_-](?:area|articles|banner|bar|block|box|container|links|list|notice|posts|section|stories|thread|wrapper))*(?:$|\+)",
    re.I,
)
_WHITE = re.compile(r"[ \t\n\r\f\v]+")


class Element(NamedTuple):
    """An open element: its path from the root and that of the nearest labelled element, as hashes, and the kind of its text."""

    name: str
    path: int
    labelled: int
    kind: str


class Token(NamedTuple):
    """A text block, or a labelled element (without text), in the labelled element ``within``."""

    path: int
    within: int
    kind: str
    text: str
    linked: int


_ROOT = Element("", 0, 0, "other")


@lru_cache(1 << 16)
def _step(path: int, label: str) -> int:
    return _hash(f"{path}/{label}")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _kind(around: str, name: str, marks: str) -> str:
    """Kind of the text in an element, from that around it: ``other``, ``main``, ``article``, ``comment``, ``beside`` or ``drop``."""
    if around == "drop" or name in _DROP_TAGS or (name == "header" and around in ("other", "beside")):
        return "drop"
    if around == "beside" or (marks and name not in ("html", "body", "main", "article") and _BESIDE.search(marks)):
        return "beside"
    if name == "article":
        return "comment" if around in ("article", "comment") else "article"
    return "main" if name == "main" and around == "other" else around


def tokens(html: str) -> Iterator[Token]:
    """The text blocks and labelled elements of a page in order."""
    stack = [_ROOT]
    depth: Counter[str] = Counter()
    parts: list[str] = []
    at = linked = links = 0

    def flush() -> Iterator[Token]:
        nonlocal linked
        text = _WHITE.sub(" ", unescape("".join(parts))).strip(" ")
        if text:
            yield Token(stack[-1].path, stack[-1].labelled, stack[-1].kind, text, linked)
        parts.clear()
        linked = 0

    while at < len(html):
        tag = _MARKUP.search(html, at)
        end = tag.start() if tag else len(html)
        if end > at:
            parts.append(html[at:end])
            linked += (end - at) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "br":
            parts.append("\n")
        elif name == "a":
            links = int(not tag[1])
        elif name in _RAW and not tag[1]:
            at = _RAW[name].search(html, at).end()
        elif name in _BLOCKS:
            yield from flush()
            if tag[1]:
                closed = not depth[name]
                while not closed:
                    last = stack.pop().name
                    depth[last] -= 1
                    closed = last == name
            elif name != "hr":
                if stack[-1].name in (*_ENDS.get(name, ()), "p"):
                    depth[stack.pop().name] -= 1
                marks = " ".join(x for m in _NAMES.findall(tag[3] or "") for x in m if x)
                marks = re.sub(r"[\d/]+", "", marks).replace(" ", "+")
                around = stack[-1]
                path = _step(around.path, f"{name}.{marks}")
                stack.append(Element(name, path, path if marks else around.labelled, _kind(around.kind, name, marks)))
                depth[name] += 1
                if marks or name in ("article", "main"):
                    yield Token(path, around.labelled, stack[-1].kind, "", 0)
    yield from flush()


def token_id(token: Token) -> int:
    """Names a labelled element by its path, and a text block by its path and text."""
    return _hash(f"{token.path} {token.text}") if token.text else token.path


def slots(found: list[Token], template: Container[int] = ()) -> list[str]:
    """The page's own text: its blocks that are not in the template, from the article if there is one."""
    own = [t for t in found if t.text and t.kind != "drop" and not (template and token_id(t) in template)]
    kinds = {t.kind for t in found}
    if "article" in kinds:
        last = max((k for k, t in enumerate(own) if t.kind == "article"), default=-1)
        return [t.text for t in own[: last + 1] if t.kind in ("article", "main")]
    if "main" in kinds:
        return [t.text for t in own if t.kind == "main"]
    other = [t.text for t in own if t.kind == "other" and t.linked <= len(t.text) / 2]
    return other or [t.text for t in own if t.kind == "beside" and t.linked <= len(t.text) / 2]


_PAGE_TOKENS = "array<struct<page: bigint, token: bigint, within: bigint, chars: bigint, n: int, at: int>>"


def _page_tokens(pages: pa.Array) -> pa.Array:
    """Distinct tokens of each page, with a hash of its main text; token 0 is the page itself, with all its characters."""
    rows: list[tuple[int, ...]] = []
    ends = [0]
    for html in pages:
        found = list(tokens(html.as_py() or ""))
        page = _hash("\n".join(slots(found)))
        known = [t for t in found if t.kind != "drop"]
        names = [token_id(t) for t in known]
        often = Counter(names)
        rows.append((page, 0, 0, sum(len(t.text) for t in known), 1, -1))
        for at, (name, t) in enumerate(zip(names, known, strict=True)):
            if n := often.pop(name, 0):
                rows.append((page, name, t.within, len(t.text) * n, n, at))
        ends.append(len(rows))
    kinds = {"page": pa.int64(), "token": pa.int64(), "within": pa.int64(), "chars": pa.int64(), "n": pa.int32(), "at": pa.int32()}
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    flat = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)


def deduce_template(found: pd.DataFrame) -> list[int]:
    """The text tokens of one host's template.

    ``found`` has a row per frequent token: its occurrence ``vector``, the ``pages`` it
    stands on, the element it stands ``within``, its ``chars`` over all pages (0 for an
    element) and whether its class is ``ordered``; token 0 stands for the page.
    """
    whole = found[found.token == 0].iloc[0]
    template = found[(found.chars > 0) & (found.token != 0) & (found.pages >= REPEATED * whole.pages)]
    if template.chars.sum() > (1 - VARIED) * whole.chars:
        return []
    names = template.token.tolist()
    for _, held in found[found.ordered & (found.pages < REPEATED * whole.pages)].groupby("vector"):
        outer = held[~held.within.isin(held.token)]
        if len(outer) == 1 and outer.chars.iloc[0] == 0:
            names += held.token[held.chars > 0].tolist()
    return names


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and the tokens of its ``template``; ``pages`` has ``host`` and ``html``."""
    read = F.arrow_udf(_page_tokens, _PAGE_TOKENS)
    rows = staged(pages.select("host", F.explode(read("html")).alias("t")).select("host", "t.*"), "page-tokens")
    # Copies of a page count once.
    once = rows.groupBy("host", "token", "page").agg(*(F.max(c).alias(c) for c in ("within", "chars", "n")))
    vectors = once.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("within").alias("within"), F.sum("chars").alias("chars")
    )
    vectors = staged(vectors.where(F.col("pages") >= LEAST_PAGES), "page-token-vectors")
    total = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    # So few are left that a host has at most 1 / SUPPORT times as many as a page.
    frequent = staged(vectors.join(total, "host").where(F.col("pages") >= SUPPORT * F.col("all_pages")), "page-template-tokens")

    optional = frequent.where(F.col("pages") < REPEATED * F.col("all_pages")).select("host", "token", "vector")
    in_page = rows.join(optional, ["host", "token"]).groupBy("host", "vector", "page").agg(F.sort_array(F.collect_set(F.struct("at", "token"))).alias("found"))
    order = in_page.groupBy("host", "vector").agg((F.min(F.xxhash64("found.token")) == F.max(F.xxhash64("found.token"))).alias("ordered"))
    classes = frequent.join(order, ["host", "vector"], "left").withColumn("ordered", F.coalesce("ordered", F.lit(False)))

    def deduce(found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [found.host.iloc[0]], "template": [deduce_template(found)]})

    return classes.groupBy("host").applyInPandas(deduce, "host string, template array<bigint>")


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """A struct ``page`` with all columns of ``pages``, and its main ``text``."""
    host = F.coalesce(F.regexp_extract(F.lower(pages[url]), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]*)", 1), F.lit(""))
    known = pages.select(host.alias("host"), pages[html].alias("html"))
    # Written first, so that Spark knows the size of the templates when it chooses the join.
    by_host = staged(templates(known), "page-templates")

    @F.arrow_udf("string")
    def text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(htmls, templates, strict=True)
        return pa.array(("\n".join(slots(list(tokens(h.as_py() or "")), frozenset(t.as_py() or ()))) for h, t in pairs), pa.string())

    rows = pages.select(F.struct("*").alias("page"), host.alias("host")).join(by_host, "host", "left")
    return rows.select("page", text(F.col("page")[html], F.col("template")).alias("text"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    found = extract(table(spark, folder, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
