"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, median, percentile_approx, when

from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import write_scratch_table


def exact_medians(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    large_group: int = 100_000,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute `n_rows`, the non-null count `n_values` and the exact `median` for each group.

    Spark's `median` holds every distinct value of a group in one task's memory. For groups with
    more than `large_group` values, a quantile sketch first finds bounds guaranteed to contain the
    median, and values are clamped to those bounds. This preserves the median while reducing the
    distinct values to roughly `8 / accuracy` of the group's size.

    The input is scanned two or three times; materialize it first if it is expensive to compute.
    """
    if large_group < accuracy:
        raise ValueError("large_group must be at least the accuracy of the sketch")
    sizes = df.groupBy(*by).agg(count(value).alias("n_values"))
    hot_keys = write_scratch_table(
        sizes.filter(col("n_values") > large_group).select(*by), "large-groups"
    )
    value_expr = col(value)
    if not hot_keys.isEmpty():
        # Allow for the sketch's rank error and the two middle values of an even-sized group.
        margin = 3 / accuracy
        bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
        bounds_df = (
            lookup_join(df, hot_keys, by, "semi")
            .groupBy(*by)
            .agg(bounds.alias("_bracket"))
        )
        df = lookup_join(df, write_scratch_table(bounds_df, "brackets"), by, "left")
        low = col("_bracket")[0]
        high = col("_bracket")[1]
        value_expr = (
            when(value_expr < low, low)
            .when(value_expr > high, high)
            .otherwise(value_expr)
        )
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(value).alias("n_values"),
        median(value_expr).alias("median"),
    )
