"""Parse HTML into an outline: a page's text fragments and the range each element spans.

Spark cannot parse HTML, so only this step runs in Python. Element selection and text concatenation
use column expressions. Elements store offsets into the fragment list instead of duplicating their
descendants' text, so an outline is never much larger than its page, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrow_udf,
    get,
    least,
    length,
    lit,
    make_valid_utf8,
    replace,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.arrays import let, array_scan

EXTRACTED_TAGS = frozenset({"span", "div", "p", "meta"})
# Void elements, which cannot have content according to the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML attributes to extract, mapped to their struct field names.
ATTRIBUTES = {
    "class": "css_class",
    "property": "property",
    "name": "name",
    "content": "content",
}

_ELEMENT_TYPE = pa.struct(
    [(field, pa.string()) for field in ("tag", *ATTRIBUTES.values())]
    + [(field, pa.int32()) for field in ("pos", "parent_pos", "text_from", "text_to")]
)
_OUTLINE_TYPE = pa.struct(
    [("elements", pa.list_(_ELEMENT_TYPE)), ("pieces", pa.list_(pa.string()))]
)

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style)(?=[\s/>]){_INSIDE_TAG}(?<!/)>(?:[^<]++|<(?!/\1[\s/>]))*+
      | (/[a-z][^>]*+ | [a-z]{_INSIDE_TAG})>
      | [a-z].*          # a start tag that is cut off by the end of the page
      | [/!?][^>]*+>?    # declarations and processing instructions
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LONG_CHAR_REF = re.compile("&#([0-9]{8,})")
_TAG_NAME = re.compile(r"(/?)([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def parse_html_outline(html: Column) -> Column:
    """Parse a page into `struct<elements, pieces>`. Both arrays are empty for a null page.

    `elements` holds the span, div, p and meta elements in document order, with a 1-based `pos`.
    `parent_pos` is the position of the nearest such ancestor, or 0 if there is none.
    """
    return arrow_udf(_parse_outline_batch, from_arrow_type(_OUTLINE_TYPE))(
        make_valid_utf8(html)
    )


def element_text(outline: Column, element: Column) -> Column:
    """Concatenate the stripped text fragments inside an element, without a separator."""
    n_fragments = element["text_to"] - element["text_from"]
    return array_join(
        F.slice(outline["pieces"], element["text_from"] + 1, n_fragments), ""
    )


def first_text_fragment(outline: Column, element: Column) -> Column:
    """Return an element's first text fragment, or null. Cheaper to test than the full text."""
    has_text = element["text_to"] > element["text_from"]
    return when(has_text, get(outline["pieces"], element["text_from"]))


def numeric_elements(outline: Column) -> Column:
    """Return elements whose text has digits, any commas, and at most one dot and one other char.

    Concatenating the text would be quadratic in the nesting depth. Instead, characters are counted
    once per fragment, and each element's counts are a difference of prefix sums.
    """

    def count_chars(text: Column) -> Column:
        n_others = least(length(translate(text, "0123456789,.", "")), lit(2))
        n_dots = least(length(text) - length(replace(text, lit("."))), lit(2))
        return array(n_others, n_dots, text.rlike("[0-9]").cast("int"))

    def filter_numeric(prefix_sums: Column) -> Column:
        def is_numeric(element: Column) -> Column:
            before = prefix_sums[element["text_from"]]
            after = prefix_sums[element["text_to"]]
            n_others, n_dots, n_with_digits = (after[i] - before[i] for i in range(3))
            return (n_others <= 1) & (n_dots <= 1) & (n_with_digits > 0)

        return F.filter(outline["elements"], is_numeric)

    counts = array_prepend(
        transform(outline["pieces"], count_chars), count_chars(lit(""))
    )
    return let(
        array_scan(counts, lambda a, b: zip_with(a, b, lambda x, y: x + y)),
        filter_numeric,
    )


def _parse_outline_batch(pages: pa.Array) -> pa.Array:
    # Pages are generated from templates, so most tags in a batch are cache hits.
    parse_tag = lru_cache(maxsize=10_000)(_parse_tag)
    # Convert pages to Python objects in small chunks to limit memory use.
    chunks = (
        pages[start : start + 100].to_pylist() for start in range(0, len(pages), 100)
    )
    outlines = (
        [_parse_outline(page or "", parse_tag) for page in chunk] for chunk in chunks
    )
    return pa.chunked_array(outlines, _OUTLINE_TYPE).combine_chunks()


def _parse_outline(html: str, parse_tag: Callable[[str], tuple]) -> tuple[list, list]:
    """Parse one page into its elements and text fragments.

    An end tag closes the innermost open element with that name and all of its open descendants.
    """
    elements, fragments, open_tags, open_counts = [], [], [], defaultdict(int)
    parent_pos = 0

    def close_innermost() -> str:
        nonlocal parent_pos
        name, pos, parent_pos = open_tags.pop()
        open_counts[name] -= 1
        if pos:
            elements[pos - 1] += (len(fragments),)
        return name

    parts = _MARKUP.split(html)
    for text, tag in zip_longest(parts[::3], parts[2::3]):
        if fragment := (_unescape(text) if "&" in text else text).strip():
            fragments.append(fragment)
        if not tag:
            continue
        name, fields, is_end_tag, is_empty = parse_tag(tag)
        if is_end_tag:
            while open_counts[name] and close_innermost() != name:
                pass
            continue
        pos = len(elements) + 1 if fields else 0
        open_tags.append((name, pos, parent_pos))
        open_counts[name] += 1
        if fields:
            elements.append(fields + (pos, parent_pos, len(fragments)))
            parent_pos = pos
        if is_empty:
            close_innermost()
    while open_tags:
        close_innermost()
    return elements, fragments


def _parse_tag(tag: str) -> tuple[str, tuple | None, bool, bool]:
    """Parse a tag into `(name, fields, is_end_tag, is_empty)`.

    `fields` holds the tag name and attribute values, or is None for tags not in `EXTRACTED_TAGS`.
    """
    match = _TAG_NAME.match(tag)
    name, attrs, unquoted = match[2].lower(), {}, ""
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
        tag, match.end()
    ):
        attrs[key.lower()] = _unescape(double_quoted or single_quoted or unquoted)
    fields = (name, *map(attrs.get, ATTRIBUTES)) if name in EXTRACTED_TAGS else None
    is_self_closing = tag.endswith("/") and not (unquoted and tag.endswith(unquoted))
    return name, fields, bool(match[1]), is_self_closing or name in VOID_TAGS


def _unescape(text: str) -> str:
    """Decode HTML character references, truncating overlong numeric ones first.

    `unescape` raises on a reference with thousands of digits. Truncating to eight significant
    digits is safe because such a value already exceeds the maximum code point.
    """
    return unescape(
        _LONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
