"""Extract the visible text, title, meta tags and links from an HTML page in linear time."""

import html
import re
from typing import NamedTuple

# Unclosed markup matches to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|template)(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LONG_CHAR_REF = re.compile(r"&#(\d{8,}+)")

# Elements that start a new line, and the URL attribute of each link element.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li main nav ol option p pre section table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


class PageContent(NamedTuple):
    """A parsed page. `text` has the title, then one line per block. Link URLs are not resolved."""

    title: str
    text: str
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def extract_page_content(page: str) -> PageContent:
    """Parse a page, tolerating malformed HTML. The text excludes comments, scripts and styles."""
    leading_text, *parts = _MARKUP.split(page.replace("\0", ""))
    title = ""
    fragments = [leading_text]
    metas = []
    links = []
    for hidden_tag, inner_text, tag, attributes, trailing_text in zip(
        *[iter(parts)] * 5
    ):
        if tag:
            tag = tag.lower()
            if tag.lstrip("/") in _BLOCK_TAGS:
                fragments.append("\0")
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif hidden_tag and not title and hidden_tag.lower() == "title":
            title = " ".join(_unescape(inner_text).split())
        fragments.append(trailing_text)
    lines = (
        " ".join(block.split())
        for block in _unescape("".join(fragments)).split("\0")
        if block
    )
    return PageContent(title, "\n".join(filter(None, [title, *lines])), metas, links)


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes = {}
    for name, *values in _ATTRIBUTE.findall(raw_attributes):
        attributes.setdefault(name.lower(), _unescape("".join(values)))
    return attributes


def _unescape(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's int digit limit."""
    if "&" not in text:
        return text
    return html.unescape(
        _LONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
