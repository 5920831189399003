"""URL expressions: RFC 3986 reference resolution and link capture, as Spark SQL.

Everything here is a built-in Column expression, so it runs inside whole-stage
code generation on the executors; no Python runs per link.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listingflow import constants as K

# RFC 3986 unreserved, sub-delims, ':' and '@' plus '/' and '?' (path and query characters).
_PCHARS = r"[A-Za-z0-9\-._~!$&'()*+,;=:@/?%]*"
# A URI reference: a valid scheme, or no ':' in the first segment; then characters
# of path/query; then at most one fragment.  Brackets (IP literals) are not admitted.
# Repeating one character class needs no stack, so a link may have any length;
# that every '%' begins an escape is tested apart.
_VALID_REFERENCE = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:|(?![^/?#]*:))" + _PCHARS + r"(?:#" + _PCHARS + r")?$"
_BROKEN_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_HAS_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def is_valid_reference(ref: Column) -> Column:
    """True when ``ref`` is a syntactically valid RFC 3986 URI reference."""
    return ref.rlike(_VALID_REFERENCE) & ~ref.rlike(_BROKEN_ESCAPE)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on an absolute path: drop '.' and resolve '..' segments.

    Done as a fold over the '/'-separated segments; a path without dot segments
    is returned untouched so the common case costs one regex test.
    """
    segs = F.split(path, "/")
    folded = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    closed = F.when(last.isin(".", ".."), F.concat(folded, F.array(F.lit("")))).otherwise(folded)
    return F.when(path.rlike(r"(^|/)\.\.?(/|$)"), F.array_join(closed, "/")).otherwise(path)


def resolve_reference(
    ref: Column,
    scheme: str = K.SITE_SCHEME,
    authority: str = K.SITE_AUTHORITY,
    base_path: str = K.ITEM_BASE_PATH,
) -> Column:
    """Resolve a relative reference against ``scheme://authority + base_path`` (RFC 3986 5.2).

    The query and fragment of the reference are kept, dot segments removed and
    a trailing slash kept.  Invalid references resolve to null.
    """
    before_frag = F.regexp_extract(ref, r"^([^#]*)", 1)
    has_frag = ref.contains("#")
    frag = F.regexp_extract(ref, r"#(.*)$", 1)
    has_query = before_frag.contains("?")
    query = F.regexp_extract(before_frag, r"\?(.*)$", 1)
    hier = F.regexp_extract(before_frag, r"^([^?]*)", 1)

    has_scheme = hier.rlike(_HAS_SCHEME)
    ref_scheme = F.regexp_extract(hier, _SCHEME, 1)
    after_scheme = F.when(has_scheme, F.regexp_replace(hier, _HAS_SCHEME, "")).otherwise(hier)
    has_auth = after_scheme.startswith("//")
    ref_auth = F.regexp_extract(after_scheme, r"^//([^/]*)", 1)
    ref_path = F.when(has_auth, F.regexp_replace(after_scheme, r"^//[^/]*", "")).otherwise(after_scheme)

    base_dir = base_path[: base_path.rfind("/") + 1]
    merged = F.when(ref_path == "", F.lit(base_path)).when(
        ref_path.startswith("/"), ref_path
    ).otherwise(F.concat(F.lit(base_dir), ref_path))
    # With a scheme or an authority the reference's own path is used as is.
    own_path = has_scheme | has_auth
    path = remove_dot_segments(F.when(own_path, ref_path).otherwise(merged))

    out_scheme = F.when(has_scheme, F.lower(ref_scheme)).otherwise(F.lit(scheme))
    out_auth = F.when(has_auth, ref_auth).when(has_scheme, F.lit(None)).otherwise(F.lit(authority))
    target = F.concat(
        out_scheme,
        F.lit(":"),
        F.when(out_auth.isNotNull(), F.concat(F.lit("//"), out_auth)).otherwise(F.lit("")),
        path,
        F.when(has_query, F.concat(F.lit("?"), query)).otherwise(F.lit("")),
        F.when(has_frag, F.concat(F.lit("#"), frag)).otherwise(F.lit("")),
    )
    return F.when(is_valid_reference(ref), target)


def item_links(html: Column) -> Column:
    """All captured listing-link texts of a page, left to right, repeats included."""
    return F.regexp_extract_all(html, F.lit(K.ITEM_LINK_PATTERN), 1)


# A plain relative reference: one segment without dots or colon, an optional
# trailing slash and a query of ordinary characters.  Resolving it is a
# concatenation, so the general resolution runs only for other shapes.
_PLAIN_REFERENCE = r"^[A-Za-z0-9_~-]+/?(\?[A-Za-z0-9._~!$&'()*+,;=:@/?-]*)?$"


def resolve_item_link(text: Column) -> Column:
    """Absolute URL of a captured listing-link text (null when not a valid reference)."""
    return F.when(text.rlike(_PLAIN_REFERENCE), F.concat(F.lit(K.ITEM_BASE), text)).otherwise(
        resolve_reference(text)
    )


def resolved_item_links(html: Column) -> Column:
    """Distinct resolved listing URLs of a page, in order of first occurrence.

    Invalid references are dropped here (they have no URL to harvest).
    """
    resolved = F.transform(item_links(html), resolve_item_link)
    return F.array_distinct(F.filter(resolved, lambda u: u.isNotNull()))


def has_next_link(html: Column) -> Column:
    """The page carries a next-page link."""
    return html.rlike(K.NEXT_LINK_PATTERN)


def next_link(html: Column, site: str = K.SITE) -> Column:
    """Absolute next-page URL: the site prefixed to the first next-page href."""
    return F.when(
        has_next_link(html),
        F.concat(F.lit(site), F.regexp_extract(html, K.NEXT_LINK_PATTERN, 1)),
    )
