"""Annual time series stored in a single row as `array<struct<year, value>>`, sorted by year.

Each series comes from one row of a sheet, so its length is bounded by the sheet's column count and
per-series calculations need no shuffle. Missing values are null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    get,
    lit,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
)


def point(year: Column, value: Column) -> Column:
    """Build a `struct<year, value>` data point."""
    return struct(year.alias("year"), value.alias("value"))


def observations(series: Column) -> Column:
    """Return the points with a non-null value."""
    return F.filter(series, lambda x: x["value"].isNotNull())


def last_observations(series: Column, n: int) -> Column:
    """Return the latest `n` non-null points, which span more than `n` years if there are gaps."""
    return reverse(F.slice(reverse(observations(series)), 1, n))


def observations_since(series: Column, year: int) -> Column:
    """Return the points from `year` onward, including those with null values."""
    return F.filter(series, lambda x: x["year"] >= year)


def value_for_year(series: Column, year: int) -> Column:
    """Return the value for `year`, or null if the value or the year is missing."""
    return get(F.filter(series, lambda x: x["year"] == year), 0)["value"]


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def array_median(values: Column) -> Column:
    """Return the exact median of a numeric array, averaging the middle pair for even lengths."""
    ordered, n = sort_array(values), size(values)
    return (get(ordered, shiftright(n - 1, 1)) + get(ordered, shiftright(n, 1))) / 2
