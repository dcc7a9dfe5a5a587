"""Parsing and formatting of scraped prices."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace

from tallyhouse.functions.numbers import label


def clean_price(text: Column) -> Column:
    """Parse a price after removing everything but digits and dots, or return null if invalid.

    This is lossy: signs, decimal commas and suffixes are dropped, so `-$8` is 8 and `$3.1K` is 3.1.
    Values that overflow a double become null, so a price is never infinite.
    """
    return nullif(
        regexp_replace(text, "[^0-9.]+", "").try_cast("double"), lit(math.inf)
    )


def is_dollar_amount(text: Column) -> Column:
    """Check whether the entire string is `$` followed by digits, commas or dots."""
    return text.rlike(r"^\$[0-9,.]+\z")


def price_label(price: Column) -> Column:
    """Format a price for display, e.g. `$1204.50 USD`."""
    return label(price, "$%.2f USD")
