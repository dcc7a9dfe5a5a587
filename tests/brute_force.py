"""Slow pure-Python reference implementations of page parsing and robots.txt evaluation."""

import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from urllib.parse import unquote

import pyarrow.parquet as pq

from tallyhouse.functions.html import VOID_TAGS


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


class _ElementParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements, self.open = [], []

    def handle_startendtag(self, tag, attrs):
        attributes = {name: value or "" for name, value in attrs}
        self.elements.append(attributes | {"tag": tag, "text": ""})

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element["tag"] == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not self.cdata_elem:
            for element in self.open:
                element["text"] += data.strip()


def parse_elements(html: str | None) -> list[dict]:
    """Extract span, div, p and meta elements using Python's HTML parser."""
    parser = _ElementParser()
    # Escape bare "<" so the parser does not split text there; append "<" to flush trailing text.
    parser.feed(re.sub("<(?![a-zA-Z/!?])", "&lt;", html or "") + "<")
    return [
        elem for elem in parser.elements if elem["tag"] in ("span", "div", "p", "meta")
    ]


def parse_price_text(text: str) -> float | None:
    digits = "".join(character for character in text if character in "0123456789.")
    return float(digits) if digits.strip(".") and digits.count(".") < 2 else None


def extract_tier_prices(html: str | None) -> list[float | None]:
    elements = parse_elements(html)

    def find_values(tag: str, attribute: str, pattern: str, field: str) -> list[str]:
        candidates = [elem for elem in elements if elem["tag"] == tag]
        matches = [
            elem for elem in candidates if re.search(pattern, elem.get(attribute, ""))
        ]
        return [elem.get(field, "") for elem in matches]

    by_class = find_values("span", "class", r"sc-.*/sc-.*\.sc-.*-0", "text")
    by_class += find_values("div", "class", "priceValue", "text")
    by_meta = find_values("meta", "property", "^og:price:amount$", "content")
    by_meta += find_values("meta", "name", "^twitter:data1$", "content")
    amounts = [
        elem["text"] for elem in elements if re.fullmatch(r"\$[0-9,.]+", elem["text"])
    ]
    by_text = [text for text in amounts if parse_price_text(text) is not None]
    return [
        parse_price_text(texts[0]) if texts else None
        for texts in (by_class, by_meta, by_text)
    ]


def extract_tier_and_price(html: str | None) -> tuple:
    tiers = [
        pair for pair in enumerate(extract_tier_prices(html), 1) if pair[1] is not None
    ]
    return tiers[0] if tiers else (None, None)


def parse_robots_groups(site: dict) -> list[tuple[set[str], list[tuple[bool, str]]]]:
    """Parse a site's robots.txt into (user agents, rules) groups."""
    if site["body"] is None or site["status"] not in range(200, 300):
        return []
    groups, current = [], None
    for line in re.split("\r\n|\r|\n", site["body"]):
        name, colon, value = line.split("#")[0].partition(":")
        name = name.strip().lower() + colon
        value = unquote(value.strip())
        if not line:
            current = None
        elif name == "user-agent:":
            if current is None or current["is_used"]:
                groups.append(
                    current := {"agents": set(), "rules": [], "is_used": False}
                )
            current["agents"].add(value.lower())
        elif current and name in (
            "allow:",
            "disallow:",
            "crawl-delay:",
            "request-rate:",
        ):
            current["is_used"] = True
            if name.endswith("allow:"):
                current["rules"].append((name == "allow:" or not value, value))
    return [(group["agents"], group["rules"]) for group in groups if group["is_used"]]


def get_url_origin(url: str) -> str | None:
    scheme, separator, rest = url.partition("://")
    return (
        (scheme + separator + re.split("[/?#]", rest)[0]).lower() if separator else None
    )


def get_robots_verdict(url: str, sites: dict[str, dict]) -> tuple[bool, str]:
    site = sites.get(get_url_origin(url))
    if site is None or site["status"] is None:
        return True, "no_policy"
    if site["status"] // 100 != 2:
        return site["status"] // 100 == 4 and site["status"] not in (401, 403), "status"
    groups = parse_robots_groups(site)
    agent_rules = [
        rules
        for agents, rules in groups
        if "*" not in agents and any(agent in "mozilla" for agent in agents)
    ]
    wildcard_rules = [rules for agents, rules in groups if "*" in agents]
    target = unquote(url[len(site["origin"]) :]) or "/"
    for allow, prefix in [*agent_rules, *wildcard_rules, []][0]:
        if target.startswith(prefix):
            return allow, "rule"
    return True, "no_match"


def read_robots_by_origin(data_dir: str) -> dict[str, dict]:
    return {site["origin"]: site for site in read_records(data_dir, "robots_files")}


def compute_scrape_results(data_dir: str) -> list[dict]:
    """Return each page with its expected scrape job result."""
    sites = read_robots_by_origin(data_dir)
    pages = read_records(data_dir, "price_pages")
    for page in pages:
        tier, price = extract_tier_and_price(page["html"])
        page.update(
            allowed=get_robots_verdict(page["url"], sites)[0],
            tier=None,
            price=None,
            label=None,
        )
        if page["status"] is None:
            page["error"] = "fetch_failed"
        elif 400 <= page["status"] <= 599:
            page["error"] = "http_error"
        elif price is None:
            page["error"] = "no_price"
        else:
            rounded_price = Decimal(repr(price)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            page.update(
                tier=tier, price=price, label=f"${rounded_price} USD", error=None
            )
    return pages
