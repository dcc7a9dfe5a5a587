"""Extract prices from HTML pages using three fallback tiers. No step requires a shuffle."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from tallyhouse.functions.arrays import let
from tallyhouse.functions.html import (
    ATTRIBUTES,
    element_text,
    first_text_fragment,
    parse_html_outline,
    numeric_elements,
)
from tallyhouse.functions.prices import clean_price
from tallyhouse.operators.evaluation import evaluate_once

TIER_PRICE_COLUMNS = ("class_price", "meta_price", "pattern_price")


@dataclass(frozen=True)
class PriceSelectors:
    """Case-sensitive selectors for price elements. Class selectors are regular expressions."""

    # Match the four fragments in order. Atomic groups prevent backtracking on long class names.
    span_class: str = r"(?s)\A(?>.*?sc-)(?>.*?/sc-)(?>.*?\.sc-).*?-0"
    div_class: str = "priceValue"
    meta_property: str = "og:price:amount"
    meta_name: str = "twitter:data1"


def parse_page_outlines(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with its parsed `outline`."""
    return pages.withColumn("outline", parse_html_outline(col("html"))).drop("html")


def extract_elements(pages: DataFrame) -> DataFrame:
    """Return one row per span, div, p and meta element, with its position, attributes and text."""
    element = col("element")
    return (
        parse_page_outlines(pages)
        .select(
            "page_id", "outline", explode_outer("outline.elements").alias("element")
        )
        .filter(element.isNotNull())
        .select(
            "page_id",
            *[
                element[field].alias(field)
                for field in ("pos", "tag", *ATTRIBUTES.values())
            ],
            element_text(col("outline"), element).alias("text"),
        )
    )


def tier_price_exprs(selectors: PriceSelectors = PriceSelectors()) -> dict[str, Column]:
    """Build each tier's nullable price expression over `outline`. Runtime is linear in page size.

    1. `class_price`: the text of the first span with the price class, else the first matching div.
    2. `meta_price`: the content of the first meta tag matching by property, else by name.
    3. `pattern_price`: the first element whose entire text is a well-formed dollar amount.

    Each tier selects its element before parsing it, so an unparseable span yields null instead of
    falling back to the div.
    """
    outline = col("outline")

    def find_first(tag: str, predicate: Callable[[Column], Column]) -> Column:
        matches = F.filter(
            outline["elements"], lambda elem: (elem["tag"] == tag) & predicate(elem)
        )
        return get(matches, 0)

    def starts_with_dollar(element: Column) -> Column:
        return first_text_fragment(outline, element).startswith("$")

    def parse_element_price(element: Column) -> Column:
        return clean_price(element_text(outline, element))

    class_element = coalesce(
        find_first("span", lambda span: span["css_class"].rlike(selectors.span_class)),
        find_first("div", lambda div: div["css_class"].rlike(selectors.div_class)),
    )
    meta_element = coalesce(
        find_first("meta", lambda meta: meta["property"] == selectors.meta_property),
        find_first("meta", lambda meta: meta["name"] == selectors.meta_name),
    )
    amount_element = get(F.filter(numeric_elements(outline), starts_with_dollar), 0)
    may_have_amount = exists(outline["elements"], starts_with_dollar)
    return {
        "class_price": let(class_element, parse_element_price),
        "meta_price": let(meta_element["content"], clean_price),
        "pattern_price": when(
            may_have_amount, let(amount_element, parse_element_price)
        ),
    }


def with_tier_prices(
    parsed_pages: DataFrame, selectors: PriceSelectors = PriceSelectors()
) -> DataFrame:
    """Add one price column per tier."""
    return evaluate_once(parsed_pages, **tier_price_exprs(selectors))


def extract_tier_price(
    pages: DataFrame, tier_column: str, selectors: PriceSelectors = PriceSelectors()
) -> DataFrame:
    """Extract one of the `TIER_PRICE_COLUMNS` per page, without evaluating the other tiers."""
    return parse_page_outlines(pages).select(
        "page_id", tier_price_exprs(selectors)[tier_column].alias(tier_column)
    )


def best_price_exprs() -> dict[str, Column]:
    """Build `tier` and `price` expressions for the first tier with a price; both null if none."""
    tiers = [
        when(col(name).isNotNull(), tier)
        for tier, name in enumerate(TIER_PRICE_COLUMNS, 1)
    ]
    return {"tier": coalesce(*tiers), "price": coalesce(*TIER_PRICE_COLUMNS)}


def tiers_agree() -> Column:
    """Check whether all non-null tier prices are equal; null if there are fewer than two."""
    n_found = size(array_compact(array(*TIER_PRICE_COLUMNS)))
    return when(
        n_found >= 2, least(*TIER_PRICE_COLUMNS) == greatest(*TIER_PRICE_COLUMNS)
    )


def extract_prices(
    pages: DataFrame, selectors: PriceSelectors = PriceSelectors()
) -> DataFrame:
    """Replace `html` with `tier` and `price`, short-circuiting at the first tier with a price."""

    def build_match(tier: int, price: Column) -> Column:
        return when(
            price.isNotNull(), struct(lit(tier).alias("tier"), price.alias("price"))
        )

    tiers = enumerate(tier_price_exprs(selectors).values(), 1)
    first_match = coalesce(
        *[let(price, partial(build_match, tier)) for tier, price in tiers]
    )
    parsed_pages = parse_page_outlines(pages)
    return (
        evaluate_once(parsed_pages, hit=first_match)
        .select(*parsed_pages.columns, "hit.*")
        .drop("outline")
    )


def compare_tiers(
    pages: DataFrame, selectors: PriceSelectors = PriceSelectors()
) -> DataFrame:
    """Return every tier's price for each page, with an `agree` flag."""
    tier_prices = with_tier_prices(parse_page_outlines(pages), selectors)
    return tier_prices.select(
        "page_id", *TIER_PRICE_COLUMNS, tiers_agree().alias("agree")
    )
