"""Clean and analyze the feed of scraped price quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    when,
)

from tallyhouse.functions.numbers import compound_growth
from tallyhouse.functions.prices import clean_price, is_dollar_amount, price_label
from tallyhouse.functions.text import empty_as_null, strip
from tallyhouse.operators.evaluation import evaluate_once
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import exact_medians
from tallyhouse.operators.ranking import top_n
from tallyhouse.scratch import checkpoint


def clean_price_texts(quotes: DataFrame) -> DataFrame:
    """Parse each quote into a price and label or an `error`, and flag plain dollar amounts."""
    text, price = col("price_text"), col("price")
    error = when(empty_as_null(text).isNull(), "empty").when(
        price.isNull(), "not_a_number"
    )
    is_literal = coalesce(is_dollar_amount(strip(text)), lit(False))
    return (
        quotes.withColumn("price", clean_price(text))
        .select("quote_id", price, is_literal.alias("is_literal"), error.alias("error"))
        .distinct()
        .select(
            "quote_id", price, price_label(price).alias("label"), "is_literal", "error"
        )
    )


def parse_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Replace `price_text` with `price` and keep only positive prices. Does not deduplicate."""
    parsed_quotes = evaluate_once(quotes, price=clean_price(col("price_text")))
    return parsed_quotes.filter(col("price") > 0).drop("price_text")


def find_outliers(
    quotes: DataFrame, factor: float = 2.0, min_quotes: int = 3
) -> DataFrame:
    """Return quotes more than `factor` times above or below their asset's daily median."""
    unique_quotes = _deduplicate_priced_quotes(quotes)
    daily_medians = _compute_daily_medians(unique_quotes).filter(
        col("n_values") >= min_quotes
    )
    price, median = col("price"), col("median")
    return (
        lookup_join(unique_quotes, daily_medians, ["asset", "quote_date"])
        .filter((price > median * factor) | (price < median / factor))
        .select(*unique_quotes.columns, median.alias("day_median"))
    )


def compute_price_trend(quotes: DataFrame, n_days: int = 10) -> DataFrame:
    """Compute the mean, median and compound growth of each asset's last `n_days` daily medians."""
    recent_medians = top_n(
        _compute_daily_medians(_deduplicate_priced_quotes(quotes)),
        ["asset"],
        [desc("quote_date")],
        n_days,
    )
    first_price = min_by("median", "quote_date")
    last_price = max_by("median", "quote_date")
    return recent_medians.groupBy("asset").agg(
        F.min("quote_date").alias("date_start"),
        F.max("quote_date").alias("date_end"),
        count("*").cast("int").alias("n_days"),
        avg("median").alias("mean_price"),
        F.median("median").alias("median_price"),
        compound_growth(first_price, last_price, count("*") - 1).alias("daily_growth"),
    )


def _deduplicate_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Deduplicate quotes with a valid price. Assumes duplicates are identical in every column."""
    quote_date = col("seen_at").cast("date").alias("quote_date")
    valid_quotes = parse_valid_quotes(quotes).select(
        "quote_id", "asset", "origin", quote_date, "price"
    )
    return checkpoint(valid_quotes.distinct())


def _compute_daily_medians(quotes: DataFrame) -> DataFrame:
    return exact_medians(quotes, ["asset", "quote_date"], "price")
