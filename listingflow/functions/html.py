"""Reading the fixed fields of a listing page out of its HTML.

Spark's ``xpath`` functions need well-formed XML, which fetched pages are not,
so the one step that needs an HTML tokenizer runs in Python: ``read_item_page``
walks a page once with the standard library's ``html.parser`` and returns the
raw texts of the few elements the pipeline needs.  Everything after that
(normalising names, dates, hashes, reject reasons) is done by Spark
expressions.  ``item_page_fields`` applies the reader to Arrow batches for
``mapInArrow``.

Element text is all descendant text concatenated with character references
decoded.  Void elements (``<br>``, ``<meta>`` ...) never open a scope, and an
end tag closes every element opened after its matching start tag.
"""

from __future__ import annotations

from html.parser import HTMLParser
from typing import Iterator

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Pages read at once.
PAGES = 256

FIELDS = (
    "crumb_type",  # text of the span in the 4th child (an li) of the first ol
    "crumb_deal",  # text of the first span inside a div inside #crumb's ol
    "currency",  # content of the first meta itemprop=priceCurrency (None when absent)
    "price_text",  # text of the first span.price (None when absent)
    "loc_text",  # text of the first div.loc (None when absent)
    "seller",  # href of the first a inside #uinfo (None when absent)
    "titles",  # texts of div.t, document order
    "values",  # texts of div.i, document order
    "renewed",  # text of the 3rd child of the first .footer when it is a span
    "posted",  # text of the first span itemprop=datePosted
)


class _Frame:
    __slots__ = ("tag", "id", "classes", "children", "marks")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.id = attrs.get("id")
        self.classes = (attrs.get("class") or "").split()
        self.children = 0
        self.marks: set[str] = set()


class _ItemPageReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Frame] = []
        self.open: list[tuple[int, str, list[str], int]] = []  # (depth, field, parts, slot)
        self.out: dict = {f: None for f in FIELDS}
        self.out["titles"] = []
        self.out["values"] = []
        self.seen: set[str] = set()

    # -- helpers ------------------------------------------------------------
    def _capture(self, field: str, slot: int = -1) -> None:
        self.open.append((len(self.stack), field, [], slot))

    def _close_to(self, depth: int) -> None:
        keep = []
        for d, field, parts, slot in self.open:
            if d >= depth:
                self._store(field, "".join(parts), slot)
            else:
                keep.append((d, field, parts, slot))
        self.open = keep

    def _store(self, field: str, text: str, slot: int) -> None:
        if slot >= 0:
            self.out[field][slot] = text
        else:
            self.out[field] = text

    def _first(self, key: str) -> bool:
        if key in self.seen:
            return False
        self.seen.add(key)
        return True

    def _has_ancestors(self, *tests, upto: int | None = None) -> bool:
        """True when the open elements (``stack[:upto]``) match ``tests`` in this order, outermost first."""
        i = 0
        for frame in self.stack[:upto]:
            if i < len(tests) and tests[i](frame):
                i += 1
        return i == len(tests)

    # -- parser callbacks ---------------------------------------------------
    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._element(tag, dict(attrs), void=tag in _VOID)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._element(tag, dict(attrs), void=True)

    def _element(self, tag: str, attrs: dict, void: bool) -> None:
        parent = self.stack[-1] if self.stack else None
        index = 0
        if parent is not None:
            parent.children += 1
            index = parent.children
        frame = _Frame(tag, attrs)
        classes = frame.classes

        if tag == "meta" and attrs.get("itemprop") == "priceCurrency" and self._first("currency"):
            self.out["currency"] = attrs.get("content")
        if tag == "a" and self._has_ancestors(lambda f: f.id == "uinfo") and self._first("seller"):
            self.out["seller"] = attrs.get("href")

        if void:
            return
        self.stack.append(frame)

        if tag == "ol" and self._first("first_ol"):
            frame.marks.add("first_ol")
        if parent is not None and "first_ol" in parent.marks and index == 4 and tag == "li":
            frame.marks.add("crumb_li")
        if tag == "span":
            if "crumb_type" not in self.seen and any("crumb_li" in f.marks for f in self.stack[:-1]):
                self.seen.add("crumb_type")
                self._capture("crumb_type")
            if "crumb_deal" not in self.seen and self._has_ancestors(
                lambda f: f.id == "crumb", lambda f: f.tag == "ol", lambda f: f.tag == "div", upto=-1
            ):
                self.seen.add("crumb_deal")
                self._capture("crumb_deal")
            if "price" in classes and self._first("price"):
                self._capture("price_text")
            if attrs.get("itemprop") == "datePosted" and self._first("posted"):
                self._capture("posted")
        if tag == "div":
            if "loc" in classes and self._first("loc"):
                self._capture("loc_text")
            if "t" in classes:
                self.out["titles"].append("")
                self._capture("titles", len(self.out["titles"]) - 1)
            if "i" in classes:
                self.out["values"].append("")
                self._capture("values", len(self.out["values"]) - 1)
        if "footer" in classes and self._first("footer"):
            frame.marks.add("footer")
        if parent is not None and "footer" in parent.marks and index == 3 and tag == "span":
            self._capture("renewed")

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                self._close_to(depth + 1)
                del self.stack[depth:]
                return

    def handle_data(self, data: str) -> None:
        for _, _, parts, _ in self.open:
            parts.append(data)

    def result(self) -> dict:
        self._close_to(0)
        return self.out


def read_item_page(html: str | None) -> dict:
    """Raw field texts of one listing page (see ``FIELDS``)."""
    reader = _ItemPageReader()
    if html:
        reader.feed(html)
        reader.close()
    return reader.result()


def item_page_fields(batches: Iterator, passthrough: list[str]) -> Iterator:
    """``mapInArrow`` body: the ``passthrough`` columns plus the raw fields of ``html``.

    Pages are read ``PAGES`` at a time, so that only the texts of these are held as Python objects.
    """
    import pyarrow as pa

    types = [pa.list_(pa.string()) if f in ("titles", "values") else pa.string() for f in FIELDS]
    for batch in batches:
        for at in range(0, len(batch), PAGES):
            part = batch.slice(at, PAGES)
            rows = [read_item_page(page.as_py()) for page in part.column("html")]
            fields = [pa.array([r[f] for r in rows], t) for f, t in zip(FIELDS, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*map(part.column, passthrough), *fields], [*passthrough, *FIELDS])


class _CardReader(HTMLParser):
    """Listing cards of an index page: links to listings with a price inside."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.cards: list[dict] = []
        self._card: dict | None = None
        self._open: list[str | None] = []  # for each open div of the card, the field whose text it holds

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        given = dict(reversed(attrs))
        if tag == "a":
            self._finish()
            href = given.get("href") or ""
            if href.startswith("/en/item/"):
                self._card = {"href": href}
        elif tag == "div" and self._card is not None:
            classes = (given.get("class") or "").split()
            field = next((f for c, f in (("p", "price"), ("l", "title")) if c in classes and f not in self._card), None)
            if field:
                self._card[field] = ""
            self._open.append(field)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._finish()
        elif tag == "div" and self._open:
            self._open.pop()

    def handle_data(self, data: str) -> None:
        for field in filter(None, self._open):
            self._card[field] += data

    def _finish(self) -> None:
        if self._card is not None and "price" in self._card:
            self.cards.append(self._card)
        self._card, self._open = None, []


def read_index_cards(html: str | None) -> list[dict]:
    """Cards of an index page in order: pos from 1, href, price and title (None without one)."""
    reader = _CardReader()
    reader.feed(html or "")
    reader.close()
    reader._finish()
    return [{**card, "pos": k} for k, card in enumerate(reader.cards, 1)]


class _DimensionReader(HTMLParser):
    """Category sections (div.s: heading text + links) and region entries (div.i with data-name)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[_Frame] = []
        self.sections: list[dict] = []  # {"heading": str | None, "links": [[text, href], ...]}
        self.regions: list[tuple[str, str | None]] = []
        self.open_links: list[tuple[int, list, list[str]]] = []  # (depth, link record, parts)
        self.first_node: dict | None = None  # section waiting for its first node
        self.enclosing: list[tuple[int, dict]] = []  # open sections with their depth

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self._element(tag, dict(attrs), void=tag in _VOID)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self._element(tag, dict(attrs), void=True)

    def _element(self, tag: str, attrs: dict, void: bool) -> None:
        if self.first_node is not None:
            # The first node after a section's start tag is an element: no heading text.
            self.first_node = None
        frame = _Frame(tag, attrs)
        if tag == "div" and "i" in frame.classes and "data-name" in attrs:
            self.regions.append((attrs.get("data-name"), attrs.get("data-value")))
        if tag == "a" and self.enclosing:
            # A link counts under every section around it.
            record = [None, attrs.get("href")]
            for _, section in self.enclosing:
                section["links"].append(record)
            if not void:
                self.open_links.append((len(self.stack) + 1, record, []))
        if void:
            return
        self.stack.append(frame)
        if tag == "div" and "s" in frame.classes:
            self.sections.append({"heading": None, "links": []})
            self.first_node = self.sections[-1]
            self.enclosing.append((len(self.stack), self.first_node))

    def handle_endtag(self, tag: str) -> None:
        self.first_node = None
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                keep = []
                for d, record, parts in self.open_links:
                    if d >= depth + 1:
                        record[0] = "".join(parts)
                    else:
                        keep.append((d, record, parts))
                self.open_links = keep
                del self.stack[depth:]
                self.enclosing = [s for s in self.enclosing if s[0] <= depth]
                return

    def handle_data(self, data: str) -> None:
        if self.first_node is not None:
            self.first_node["heading"] = data
            self.first_node = None
        for _, _, parts in self.open_links:
            parts.append(data)

    def result(self) -> tuple[list[dict], list[tuple]]:
        for _, record, parts in self.open_links:
            record[0] = "".join(parts)
        self.open_links = []
        return self.sections, self.regions


def read_dimension_page(html: str | None) -> tuple[list[dict], list[tuple]]:
    """(category sections, region entries) of a dimension page, in document order."""
    reader = _DimensionReader()
    if html:
        reader.feed(html)
        reader.close()
    return reader.result()


def dimension_entries(batches: Iterator) -> Iterator:
    """``mapInPandas`` body over (page_id, html): one row per category link or region entry.

    Output columns: page_id, kind ('category' | 'region'), pos (document order),
    section (index of the category section), heading, text, href, name, value.
    """
    import pandas as pd

    for pdf in batches:
        out = []
        for page_id, html in zip(pdf["page_id"], pdf["html"]):
            sections, regions = read_dimension_page(html)
            pos = 0
            for s_idx, section in enumerate(sections):
                for text, href in section["links"]:
                    pos += 1
                    out.append((page_id, "category", pos, s_idx, section["heading"], text, href, None, None))
            for r_pos, (name, value) in enumerate(regions, start=1):
                out.append((page_id, "region", r_pos, None, None, None, None, name, value))
        yield pd.DataFrame(
            out, columns=["page_id", "kind", "pos", "section", "heading", "text", "href", "name", "value"]
        ).astype({"section": "Int64", "pos": "int64", "page_id": "int64"})
