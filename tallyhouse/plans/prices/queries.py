"""Price queries over the `price_pages`, `robots_files` and `price_quotes` tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.functions.prices import clean_price, is_dollar_amount
from tallyhouse.functions.text import strip
from tallyhouse.operators.evaluation import spread
from tallyhouse.plans.prices import (
    extraction,
    jobs,
    locators,
    monitoring,
    quotes,
    robots,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table


def screened_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch with its response body, or an error code if the fetch failed."""
    pages = read_table(spark, data_dir, "price_pages")
    return jobs.flag_failed_responses(pages).select("page_id", "url", "html", "error")


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the span, div, p and meta elements from each page."""
    return extraction.extract_elements(_read_pages(spark, data_dir))


def price_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's price using the CSS class selectors."""
    return extraction.extract_tier_price(_read_pages(spark, data_dir), "class_price")


def price_by_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's price from its meta tags."""
    return extraction.extract_tier_price(_read_pages(spark, data_dir), "meta_price")


def price_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first standalone dollar amount from each page."""
    return extraction.extract_tier_price(_read_pages(spark, data_dir), "pattern_price")


def page_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's price from the first tier that finds one, regardless of HTTP status."""
    return extraction.extract_prices(
        _read_pages(spark, data_dir).select("page_id", "html")
    )


def price_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch with its tier and price, or a `no_price` error if no tier finds one."""
    page_prices = extraction.extract_prices(_read_pages(spark, data_dir))
    return page_prices.withColumn("error", when(col("price").isNull(), "no_price"))


def page_tier_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all three tiers to find pages where a fallback would return a different price."""
    return extraction.compare_tiers(_read_successful_pages(spark, data_dir))


def page_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches where a URL's extraction tier changed, including to or from no price."""
    return monitoring.detect_tier_changes(
        extraction.extract_prices(_read_successful_pages(spark, data_dir))
    )


def price_locator_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned-locator price and the fixed-selector price for each successful fetch."""
    return locators.learn_and_predict_prices(
        _read_pages(spark, data_dir).filter(jobs.response_error().isNull())
    )


def robots_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's robots.txt into ordered rule rows."""
    return robots.parse_rule_rows(_read_robots(spark, data_dir))


def robots_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each fetch was allowed by its site's robots.txt, with the reason."""
    fetches = read_table(spark, data_dir, "price_pages").select("page_id", "url")
    return robots.with_robots_verdicts(fetches, _policies(spark, data_dir)).drop(
        "origin"
    )


def allowed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct URL and whether the crawler may fetch it again."""
    urls = read_table(spark, data_dir, "price_pages").select("url").distinct()
    return robots.with_robots_verdicts(urls, _policies(spark, data_dir)).select(
        "url", "allowed"
    )


def price_scrape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the robots.txt verdict and the price or error for each fetch."""
    return jobs.run_price_scrape(
        _read_pages(spark, data_dir), _read_robots(spark, data_dir)
    )


def crawl_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the next crawl plan, which schedules a fetch for each allowed URL."""
    output_dir = new_scratch_path(spark, "crawl-plan")
    return jobs.run_crawl_plan(
        _read_pages(spark, data_dir), _read_robots(spark, data_dir), output_dir
    )


def site_scrape_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count denied, failed and priced fetches per site."""
    return monitoring.compute_site_health(price_scrape_job(spark, data_dir))


def site_crawl_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the crawler respected the crawl delay in each site's robots.txt."""
    pages = read_table(spark, data_dir, "price_pages")
    return monitoring.check_crawl_delay_compliance(pages, _policies(spark, data_dir))


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price string with its parsed numeric value."""
    price = clean_price(col("price_text")).alias("price")
    return read_table(spark, data_dir, "price_quotes").select(
        "quote_id", "price_text", price
    )


def plain_dollar_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quotes whose text contains only a dollar amount."""
    is_plain = is_dollar_amount(strip(col("price_text")))
    return read_table(spark, data_dir, "price_quotes").filter(is_plain)


def price_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quote's text into a price and label, or an error."""
    return quotes.clean_price_texts(read_table(spark, data_dir, "price_quotes"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes priced at more than twice or less than half their asset's daily median."""
    return quotes.find_outliers(read_table(spark, data_dir, "price_quotes"))


def asset_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's price level and daily growth over its last ten days with quotes."""
    return quotes.compute_price_trend(read_table(spark, data_dir, "price_quotes"))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "price_pages"))


def _read_successful_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_pages(spark, data_dir).filter(col("status") == 200)


def _read_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "robots_files"))


def _policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return robots.build_site_policies(_read_robots(spark, data_dir))
