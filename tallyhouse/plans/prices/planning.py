"""Prioritize and schedule URLs for the next crawl."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    greatest,
    lit,
    lpad,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import epoch_micros
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import with_rank
from tallyhouse.plans.prices.robots import with_robots_verdicts


def crawl_plan(page_prices: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each URL in the `(url, fetched_at, price)` history a position in its site's queue.

    URLs that never yielded a price come first, then those with the oldest last price, with ties
    broken by URL. `start_seconds` spaces a site's fetches by its crawl delay and is rounded up.
    Disallowed URLs get a null position, and values without `://` are dropped as invalid URLs.
    """
    last_priced_at = F.max(when(col("price").isNotNull(), col("fetched_at")))
    fetches_by_url = page_prices.filter(col("url").contains("://")).groupBy("url")
    with_verdicts = with_robots_verdicts(
        fetches_by_url.agg(last_priced_at.alias("last_priced_at")), policies
    )

    # Encode (timestamp, URL) as one string sort key so a skewed site can span multiple partitions.
    unsigned_micros = epoch_micros(col("last_priced_at")).cast("decimal(20,0)") - lit(
        -(2**63)
    )
    sort_key = concat(lpad(zeroifnull(unsigned_micros).cast("string"), 20, "0"), "url")
    with_sort_key = with_verdicts.withColumn("turn", sort_key)
    ranked = with_rank(with_sort_key, "turn", by=["origin", "allowed"], ascending=True)

    position = when(col("allowed"), col("rank"))
    start_offset = (position - 1) * greatest("crawl_delay", lit(0.0))
    return lookup_join(
        ranked, policies.select("origin", "crawl_delay"), ["origin"], "left"
    ).select(
        "url",
        "origin",
        "allowed",
        "last_priced_at",
        position.alias("position"),
        ceil(F.round(start_offset, 6)).alias("start_seconds"),
    )
