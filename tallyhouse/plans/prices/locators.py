"""Learn per-site price locators so that extraction keeps working when the fixed selectors break.

Each candidate amount has a locator (an element, a meta tag or an embedded JSON key), and elements
also have a region (their parent element). Pages with a confirmed price serve as labeled data to
distinguish locations that hold the actual price from those with stale values, promotions and other
false positives. Accuracy is computed per site and smoothed with a cross-site prior, so prices can
be extracted from the first page after a site redesign.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.html import element_text, numeric_elements
from tallyhouse.functions.prices import clean_price
from tallyhouse.functions.urls import url_origin
from tallyhouse.operators.evaluation import evaluate_once
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import keep_max_per_group
from tallyhouse.plans.prices import extraction
from tallyhouse.plans.prices.extraction import TIER_PRICE_COLUMNS, PriceSelectors
from tallyhouse.scratch import write_scratch_table

_NUMBER = r"\$?[0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?"
_JSON_AMOUNT = rf'"[A-Za-z_]++"\s*+:\s*+"?{_NUMBER}(?=["\s}}]|,\s*+")'
_PAGE_COLUMNS = ("page_id", "url", "selector_price")


def extract_candidate_amounts(
    pages: DataFrame, selectors: PriceSelectors = PriceSelectors()
) -> DataFrame:
    """Return one row per page and `(locator, region, amount)` candidate.

    A page without candidates gets one row with those fields null. `selector_price` comes from the
    fixed tiers, and `is_confirmed` is true if a second tier or the page's JSON matches it.
    """
    price = extraction.best_price_exprs()["price"]
    with_json = pages.withColumn("in_json", _extract_json_amounts(col("html")))
    tier_prices = extraction.with_tier_prices(
        extraction.parse_page_outlines(with_json), selectors
    )
    observed_prices = concat(array(*TIER_PRICE_COLUMNS), "in_json.amount")
    candidates = array_union(_extract_element_amounts(col("outline")), "in_json")
    return evaluate_once(
        tier_prices,
        origin=url_origin(col("url")),
        selector_price=price,
        is_confirmed=size(F.filter(observed_prices, lambda observed: observed == price))
        >= 2,
    ).select(*_PAGE_COLUMNS, "origin", "is_confirmed", inline_outer(candidates))


def compute_locator_stats(candidates: DataFrame) -> DataFrame:
    """Count total and correct amounts on confirmed pages per site and `place` (locator/region)."""
    locations = explode(array_compact(array("locator", "region")))
    return (
        candidates.filter("is_confirmed")
        .withColumn("place", locations)
        .groupBy("origin", "place")
        .agg(
            count("*").alias("n_seen"),
            count_if(col("amount") == col("selector_price")).alias("n_right"),
        )
    )


def predict_prices(
    candidates: DataFrame,
    locator_stats: DataFrame,
    prior_weight: float = 2.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Predict each page's `learned_price` from its best `locator` that meets `min_confidence`.

    `confidence` is the location's accuracy on the site, smoothed with `prior_weight`
    pseudo-observations from the cross-site prior. The prior weights all sites equally, regardless
    of page count. A locator unseen on any site falls back to its region's score. `recovered` flags
    prices that the fixed selectors missed.
    """
    site_accuracy = col("n_right") / col("n_seen")
    priors = locator_stats.groupBy("place").agg(
        (F.sum(site_accuracy) / (count("*") + 1)).alias("prior")
    )
    smoothed_accuracy = (zeroifnull("n_right") + prior_weight * col("prior")) / (
        zeroifnull("n_seen") + prior_weight
    )
    for level in ("locator", "region"):
        with_stats = lookup_join(
            candidates,
            locator_stats.withColumnRenamed("place", level),
            ["origin", level],
            "left",
        )
        with_prior = lookup_join(
            with_stats, priors.withColumnRenamed("place", level), [level], "left"
        )
        candidates = with_prior.select(
            *candidates.columns, smoothed_accuracy.alias(f"by_{level}")
        )
    # Round so that floating-point summation order cannot break ties between locators.
    confidence = F.round(coalesce("by_locator", "by_region"), 6)
    choice = struct(confidence.alias("confidence"), "locator", "amount")
    scored = candidates.select(
        *_PAGE_COLUMNS, when(confidence >= min_confidence, choice).alias("choice")
    )
    return keep_max_per_group(scored, ["page_id"], ["choice"]).select(
        *_PAGE_COLUMNS,
        col("choice.amount").alias("learned_price"),
        "choice.locator",
        "choice.confidence",
        (col("selector_price").isNull() & col("choice").isNotNull()).alias("recovered"),
    )


def learn_and_predict_prices(
    pages: DataFrame, selectors: PriceSelectors = PriceSelectors()
) -> DataFrame:
    """Learn locator statistics and predict prices on the same pages, parsing each page once."""
    candidates = write_scratch_table(
        extract_candidate_amounts(pages, selectors), "amounts"
    )
    return predict_prices(
        candidates, write_scratch_table(compute_locator_stats(candidates), "places")
    )


def _build_candidate_struct(locator: Column, region: Column, text: Column) -> Column:
    amount = when(text.rlike(rf"^{_NUMBER}\z"), clean_price(text))
    return struct(
        locator.alias("locator"), region.alias("region"), amount.alias("amount")
    )


def _extract_element_amounts(outline: Column) -> Column:
    def build_selector(element: Column) -> Column:
        # Mask digits in generated class names, since they change with every site release.
        stable_class = regexp_replace(element["css_class"], "[0-9]+", "#")
        parts = element["tag"], stable_class, element["property"], element["name"]
        return when(element.isNotNull(), concat_ws(".", *parts))

    def build_candidate(element: Column) -> Column:
        parent_selector = build_selector(
            get(outline["elements"], element["parent_pos"] - 1)
        )
        text = coalesce(element["content"], element_text(outline, element))
        locator = concat_ws(" > ", parent_selector, build_selector(element))
        return _build_candidate_struct(
            locator, concat(parent_selector, lit(" > *")), text
        )

    content_elements = F.filter(
        outline["elements"], lambda element: element["content"].isNotNull()
    )
    candidates = transform(
        concat(content_elements, numeric_elements(outline)), build_candidate
    )
    return F.filter(candidates, lambda candidate: candidate["amount"].isNotNull())


def _extract_json_amounts(html: Column) -> Column:
    def build_candidate(field: Column) -> Column:
        key, text = (
            regexp_extract(field, '^"(.*?)"[\\s:"]*(.*)', group) for group in (1, 2)
        )
        return _build_candidate_struct(
            concat(lit("json."), key), lit(None).cast("string"), text
        )

    fields = regexp_extract_all(coalesce(html, lit("")), lit(_JSON_AMOUNT), 0)
    return transform(fields, build_candidate)
