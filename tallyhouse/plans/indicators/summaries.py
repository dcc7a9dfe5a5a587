"""Per-series statistics. Each series is stored in a single row, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    explode,
    get,
    greatest,
    inline,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from tallyhouse.functions.numbers import compound_growth, label
from tallyhouse.functions.series import (
    array_mean,
    array_median,
    array_sum,
    last_observations,
    observations,
)
from tallyhouse.operators.evaluation import evaluate_once

NUM_RECENT_OBSERVATIONS = 10


def get_latest_observations(
    series_df: DataFrame, n: int = NUM_RECENT_OBSERVATIONS, at_least: int = 1
) -> DataFrame:
    """Trim each series to its last `n` observations, dropping series with fewer than `at_least`."""
    latest_df = evaluate_once(series_df, series=last_observations(col("series"), n))
    return latest_df.filter(size("series") >= at_least)


def summarize_series(
    series_df: DataFrame,
    n: int = NUM_RECENT_OBSERVATIONS,
    by_elapsed_years: bool = False,
) -> DataFrame:
    """Compute summary statistics over the last `n` observations of each series.

    Includes the year range, first and last values, mean, exact median and compound growth rate.
    Growth is compounded per interval between observations, so gaps overstate the annual rate.
    Set `by_elapsed_years` to compound per calendar year instead.
    """
    first = get("series", 0)
    last = get("series", size("series") - 1)
    n_periods = last["year"] - first["year"] if by_elapsed_years else size("series") - 1
    stats = {
        "year_start": first["year"],
        "year_end": last["year"],
        "n_years": size("series"),
        "first_value": first["value"],
        "last_value": last["value"],
        "mean_value": array_mean(col("series.value")),
        "median_value": array_median(col("series.value")),
        "cagr": compound_growth(first["value"], last["value"], n_periods),
    }
    summary_df = get_latest_observations(series_df, n).withColumns(stats).drop("series")
    return summary_df.withColumn("cagr_label", format_percent(100 * col("cagr")))


def format_percent(percentage: Column) -> Column:
    """Format a percentage to three decimal places, e.g. `2.417%`."""
    return label(percentage, "%.3f%%")


def interpolate_gaps(series_df: DataFrame) -> DataFrame:
    """Linearly interpolate each series to one row per year, from first observation to last."""
    id_cols = [name for name in series_df.columns if name != "series"]
    observed_df = evaluate_once(series_df, series=observations(col("series")))
    next_observations = F.slice("series", 2, size("series"))
    segments_df = observed_df.select(
        *id_cols, inline(arrays_zip("series", next_observations)).alias("a", "b")
    )

    start = col("a")
    end = col("b")
    year = col("year")
    years = sequence(start["year"], greatest(end["year"] - 1, start["year"]))
    fraction = try_divide(year - start["year"], end["year"] - start["year"])
    is_gap = year > start["year"]
    interpolated_value = start["value"] + (end["value"] - start["value"]) * fraction
    return segments_df.withColumn("year", explode(years)).select(
        *id_cols,
        year,
        when(is_gap, interpolated_value).otherwise(start["value"]).alias("value"),
        is_gap.alias("filled"),
    )


def forecast(
    series_df: DataFrame, n: int = NUM_RECENT_OBSERVATIONS, years_ahead: int = 3
) -> DataFrame:
    """Fit a least-squares line to the last `n` observations and extrapolate `years_ahead` years.

    Series with fewer than three observations are excluded.
    """
    id_cols = [name for name in series_df.columns if name != "series"]
    with_means_df = evaluate_once(
        get_latest_observations(series_df, n, at_least=3),
        mean_year=array_mean(col("series.year")),
        mean_value=array_mean(col("series.value")),
    )

    def sum_deviation_products(field: str) -> Column:
        def multiply_deviations(obs: Column) -> Column:
            return (obs["year"] - col("mean_year")) * (
                obs[field] - col(f"mean_{field}")
            )

        return array_sum(transform("series", multiply_deviations))

    slope = try_divide(sum_deviation_products("value"), sum_deviation_products("year"))
    last_year = array_max("series.year")
    predicted_value = col("mean_value") + col("slope") * (
        col("year") - col("mean_year")
    )
    return (
        with_means_df.withColumns({"slope": slope, "n_years": size("series")})
        .withColumn("year", explode(sequence(last_year + 1, last_year + years_ahead)))
        .select(*id_cols, "year", predicted_value.alias("forecast"), "slope", "n_years")
    )
