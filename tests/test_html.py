"""The listing-page reader on made-up pages with the awkward cases of real crawls."""

from __future__ import annotations

import pyarrow as pa

from listingflow.functions.html import item_page_fields, read_dimension_page, read_item_page

# A made-up listing page.
FULL = (
    '<html><head><meta itemprop="priceCurrency" content="USD"></head><body>'
    '<div id="crumb"><ol><li><a href="/"><span>Home</span></a></li><li><span>A</span></li>'
    '<li><span>B</span></li><li><b>x</b><span>Town&amp;House</span></li>'
    '<div><p><span>For <i>Sale</i></span></p></div></ol></div>'
    '<div class="xp big"><span class="price">$1,000</span></div><div class="loc"> Main St 1 </div>'
    '<div id="uinfo"><a href="/en/user/9">Seller</a></div>'
    '<div class="t">\n Floor Area </div><div class="i">85 sq.m.</div>'
    '<div class="t">Floor</div><div class="i">3<br>rd</div>'
    '<div class="footer"><span>Item 1</span><span itemprop="datePosted">Posted  1.2.2024</span>'
    '<span>Renewed 03.04.2024</span></div></body></html>'
)


def test_full_page():
    r = read_item_page(FULL)
    assert r["crumb_type"] == "Town&House"
    assert r["crumb_deal"] == "For Sale"
    assert r["currency"] == "USD"
    assert r["price_text"] == "$1,000"
    assert r["loc_text"] == " Main St 1 "
    assert r["seller"] == "/en/user/9"
    assert r["titles"] == ["\n Floor Area ", "Floor"]
    assert r["values"] == ["85 sq.m.", "3rd"]
    assert r["renewed"] == "Renewed 03.04.2024"
    assert r["posted"] == "Posted  1.2.2024"


def test_missing_parts():
    r = read_item_page('<div class="footer"><span>Item</span><span>x</span><b>Renewed 1.1.2024</b></div>')
    assert r["crumb_type"] is None and r["crumb_deal"] is None
    assert r["currency"] is None and r["price_text"] is None and r["loc_text"] is None
    assert r["seller"] is None
    assert r["renewed"] is None  # the third child is not a span
    assert r["titles"] == [] and r["values"] == []


def test_seller_without_href_and_empty_page():
    assert read_item_page('<div id="uinfo"><a name="x">n</a><a href="/u/2">m</a></div>')["seller"] is None
    assert read_item_page("")["titles"] == []
    assert read_item_page(None)["seller"] is None


def test_unclosed_elements_keep_text():
    r = read_item_page('<div class="t">Rooms<div class="i">4')
    assert r["titles"] == ["Rooms4"] and r["values"] == ["4"]


def test_dimension_page_sections_and_regions():
    # Made-up category and region pages.
    html = ('<div class="s">\n For Rent\n<a href="/c/1"> Flats </a><a href="/c/2">Rooms</a></div>'
            '<div class="s"><b>x</b><a href="/c/3">Odd</a></div>'
            '<div class="i" data-name="All" data-value="0"></div><div class="i" data-name="A&amp;B" data-value="5"></div>')
    sections, regions = read_dimension_page(html)
    assert sections[0]["heading"] == "\n For Rent\n"
    assert sections[0]["links"] == [[" Flats ", "/c/1"], ["Rooms", "/c/2"]]
    assert sections[1]["heading"] is None
    assert regions == [("All", "0"), ("A&B", "5")]


def test_links_of_nested_sections_count_under_each():
    page = '<div class="s">Out<a href="/1">A</a><div class="s">In<a href="/2">B</a></div><a href="/3">C</a></div><a href="/4">D</a>'
    sections, _ = read_dimension_page(page)
    assert [(s["heading"], [tuple(x) for x in s["links"]]) for s in sections] == [
        ("Out", [("A", "/1"), ("B", "/2"), ("C", "/3")]), ("In", [("B", "/2")]),
    ]


def test_pages_are_read_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict({"fetch_id": range(1000), "html": [f'<span class="price">{k}</span>' for k in range(999)] + [None]})
    parts = list(item_page_fields(iter([pages]), ["fetch_id"]))
    assert max(map(len, parts)) <= 256
    found = pa.Table.from_batches(parts)
    assert found["fetch_id"].to_pylist() == list(range(1000))
    assert found["price_text"].to_pylist() == [*map(str, range(999)), None]
