"""Jobs that build scrape results and crawl plans from a crawl log and robots.txt files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.prices import price_label
from tallyhouse.plans.prices.extraction import PriceSelectors, extract_prices
from tallyhouse.plans.prices.planning import crawl_plan
from tallyhouse.plans.prices.robots import (
    USER_AGENT,
    build_site_policies,
    with_robots_verdicts,
)
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.parquet import write_and_read_back


def response_error() -> Column:
    """Map the HTTP `status` to an error code, or null if the response body should be parsed."""
    status = col("status")
    return when(status.isNull(), "fetch_failed").when(
        status.between(400, 599), "http_error"
    )


def flag_failed_responses(pages: DataFrame) -> DataFrame:
    """Set `error` and null out `html` for failed fetches, since error pages can contain amounts."""
    error = response_error()
    return pages.withColumns(
        {"html": when(error.isNull(), col("html")), "error": error}
    )


def run_price_scrape(
    pages: DataFrame,
    robots: DataFrame,
    user_agent: str = USER_AGENT,
    selectors: PriceSelectors = PriceSelectors(),
    enforce_robots: bool = False,
) -> DataFrame:
    """Return one row per fetched page with its robots.txt verdict and a price or an `error`.

    The verdict is informational unless `enforce_robots` is set, in which case disallowed pages get
    the error `denied`. Pages are parsed before the policy join to avoid shuffling their HTML.
    """
    page_prices = extract_prices(flag_failed_responses(pages), selectors)
    with_verdicts = with_robots_verdicts(
        page_prices, build_site_policies(robots, user_agent)
    )
    error = coalesce(
        when(lit(enforce_robots) & ~col("allowed"), "denied"),
        "error",
        when(col("price").isNull(), "no_price"),
    )
    price_exprs = {
        "tier": col("tier"),
        "price": col("price"),
        "label": price_label(col("price")),
    }
    return with_verdicts.select(
        "page_id",
        "url",
        "allowed",
        *[when(error.isNull(), expr).alias(name) for name, expr in price_exprs.items()],
        error.alias("error"),
    )


def run_crawl_plan(
    pages: DataFrame,
    robots: DataFrame,
    output_dir: str,
    user_agent: str = USER_AGENT,
    selectors: PriceSelectors = PriceSelectors(),
) -> DataFrame:
    """Build a `crawl_plan` from the crawl log, overwrite the stored plan and read it back."""
    page_prices = extract_prices(flag_failed_responses(pages), selectors)
    return write_and_read_back(
        crawl_plan(page_prices, checkpoint(build_site_policies(robots, user_agent))),
        output_dir,
    )
