"""Scraper monitoring: failure counts, crawl delay compliance and site layout changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tallyhouse.functions.dates import epoch_micros
from tallyhouse.functions.urls import url_origin
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import with_previous


def compute_site_health(scrape_results: DataFrame) -> DataFrame:
    """Aggregate scrape results into per-site fetch counts: total, denied, by error and by tier."""
    errors = ("fetch_failed", "http_error", "no_price")
    return scrape_results.groupBy(url_origin(col("url")).alias("origin")).agg(
        count("*").alias("n_fetches"),
        count_if(~col("allowed")).alias("n_denied"),
        *[count_if(col("error") == error).alias(f"n_{error}") for error in errors],
        *[count_if(col("tier") == tier).alias(f"n_tier{tier}") for tier in (1, 2, 3)],
    )


def check_crawl_delay_compliance(pages: DataFrame, policies: DataFrame) -> DataFrame:
    """Return fetch count, violation count and minimum interval per site with a `crawl_delay`."""
    delays = policies.select("origin", "crawl_delay").dropna()
    fetched_at = col("fetched_at")
    fetches = pages.select(
        "page_id", url_origin(col("url")).alias("origin"), fetched_at
    )
    with_delay = lookup_join(fetches, delays, ["origin"])
    timeline = with_previous(
        with_delay, ["origin"], "fetched_at", "page_id", carry=["fetched_at"]
    )
    interval_seconds = (
        epoch_micros(fetched_at) - epoch_micros(col("previous.fetched_at"))
    ) / 1e6
    return timeline.groupBy("origin", "crawl_delay").agg(
        count("*").alias("n_fetches"),
        count_if(interval_seconds < col("crawl_delay")).alias("n_too_soon"),
        F.min(interval_seconds).alias("shortest_pause"),
    )


def detect_tier_changes(page_prices: DataFrame) -> DataFrame:
    """Return fetches whose tier (0 if no price) differs from the previous fetch of the same URL."""
    fetches = page_prices.select(
        "page_id", "url", "fetched_at", zeroifnull("tier").alias("tier")
    )
    return (
        with_previous(
            fetches, ["url"], "fetched_at", "page_id", carry=["page_id", "tier"]
        )
        .filter(col("tier") != col("previous.tier"))
        .select(
            *fetches.columns,
            col("previous.page_id").alias("previous_page_id"),
            col("previous.tier").alias("previous_tier"),
        )
    )
