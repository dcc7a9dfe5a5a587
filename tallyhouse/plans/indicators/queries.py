"""Indicator queries over the `indicator_panel` and `indicator_lines` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.operators.columns import normalize_column_names, rename_columns
from tallyhouse.operators.evaluation import spread
from tallyhouse.plans.indicators import comparisons, growth, releases, sheets, summaries
from tallyhouse.plans.indicators.countries import is_country, matches_country_name
from tallyhouse.plans.indicators.jobs import IndicatorStore, export_observations
from tallyhouse.plans.indicators.panel import (
    ID_COLUMNS,
    SERIES_KEY,
    explode_series,
    panel_to_series,
    unpivot_years,
    get_year_columns,
)
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table


def normalized_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header fields with their raw and snake_case names."""
    return sheets.normalize_headers(_read_sheet_lines(spark, data_dir))


def renamed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's header fields with their canonical column names."""
    return sheets.rename_headers(_read_sheet_lines(spark, data_dir))


def normalized_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all sheets into one table of string columns with snake_case names."""
    return normalize_column_names(
        sheets.parse_sheet_table(_read_sheet_lines(spark, data_dir))
    )


def renamed_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `normalized_sheets` with canonical column names."""
    normalized_df = normalized_sheets(spark, data_dir)
    # Keep any existing column that collides with a rename target by adding a suffix.
    collision_renames = {name: f"{name}_2" for name in sheets.RENAMED_HEADERS.values()}
    return rename_columns(normalized_df, collision_renames | sheets.RENAMED_HEADERS)


def indicator_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's columns, flagging year columns and name collisions."""
    return sheets.build_header_report(_read_sheet_lines(spark, data_dir))


def indicator_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new indicator store from all sheets in two batches and return its contents."""
    store = IndicatorStore(spark, new_scratch_path(spark, "indicator-store"))
    store.backfill("sheets", spread(_read_sheet_lines(spark, data_dir)), n_batches=2)
    return store.read()


def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published values revised by a later release, with their relative change."""
    return releases.find_revisions(
        releases.extract_published_values(spread(_read_sheet_lines(spark, data_dir)))
    )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five panel rows, ordered by indicator and country."""
    return _read_panel(spark, data_dir).orderBy(*SERIES_KEY).limit(5)


def focus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to the focus country."""
    return _read_panel(spark, data_dir).filter(matches_country_name())


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the panel to countries, excluding regions and income groups."""
    return _read_panel(spark, data_dir).filter(is_country())


def compared_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the panel's ID columns and the year columns used in the benchmark comparison."""
    panel = _read_panel(spark, data_dir)
    return panel.select(
        *ID_COLUMNS, *get_year_columns(panel, comparisons.BENCHMARK_START_YEAR).values()
    )


def panel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel to one row per series and year, including null values."""
    return unpivot_years(_read_panel(spark, data_dir))


def panel_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpivoted panel rows that have a finite value."""
    return panel_cells(spark, data_dir).dropna(subset="value")


def indicator_long_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the panel's observations partitioned by year and read them back."""
    return export_observations(
        _read_panel(spark, data_dir), new_scratch_path(spark, "observations")
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten observations of each series."""
    return explode_series(
        summaries.get_latest_observations(_read_series(spark, data_dir))
    )


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and compound growth of each series' last ten observations."""
    return summaries.summarize_series(_read_series(spark, data_dir))


def series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the mean from `series_summary`."""
    return series_summary(spark, data_dir).select(*SERIES_KEY, "mean_value")


def series_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the median from `series_summary`."""
    return series_summary(spark, data_dir).select(*SERIES_KEY, "median_value")


def series_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first and last observations and the observation count from `series_summary`."""
    endpoint_cols = ["year_start", "year_end", "first_value", "last_value", "n_years"]
    return series_summary(spark, data_dir).select(*SERIES_KEY, *endpoint_cols)


def series_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the compound growth rate from `series_summary`."""
    return series_summary(spark, data_dir).select(*SERIES_KEY, "cagr")


def summary_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the summary statistics as percentage labels."""
    return series_summary(spark, data_dir).select(
        *SERIES_KEY,
        summaries.format_percent(col("mean_value")).alias("mean_label"),
        summaries.format_percent(col("median_value")).alias("median_label"),
        "cagr_label",
    )


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each series' interior gaps by linear interpolation."""
    return summaries.interpolate_gaps(_read_series(spark, data_dir))


def series_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each series' linear trend three years ahead."""
    return summaries.forecast(_read_series(spark, data_dir))


def series_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all series into five clusters by their shape from 2012 to 2022."""
    return comparisons.cluster_series_by_shape(_read_panel(spark, data_dir))


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's absolute and relative growth from 2012 to 2022."""
    return growth.compute_panel_growth(_read_panel(spark, data_dir))


def growth_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `period_growth` sorted by absolute growth, descending."""
    return period_growth(spark, data_dir).orderBy(desc(growth.ABSOLUTE), *SERIES_KEY)


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's top ten countries by absolute and by relative growth, with ties."""
    return growth.leaders(period_growth(spark, data_dir))


def absolute_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's top ten countries by absolute growth, with ties."""
    return growth.leaders(period_growth(spark, data_dir), measures=["absolute"]).drop(
        "measure"
    )


def growth_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten labelled rows for each indicator's growth bar chart."""
    return growth.build_chart_rows(period_growth(spark, data_dir))


def indicator_growth_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by growth within each indicator."""
    return growth.rank_within_indicator(period_growth(spark, data_dir))


def growth_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by growth within each indicator and across all indicators."""
    return growth.add_growth_ranks(period_growth(spark, data_dir))


def benchmark_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series with the regional benchmark for every year from 2010 onward."""
    series_df = panel_to_series(
        _read_panel(spark, data_dir), comparisons.BENCHMARK_START_YEAR
    )
    return comparisons.compare_to_benchmark(series_df)


def focus_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data comparing the focus country with the benchmark."""
    return benchmark_compare(spark, data_dir).filter(matches_country_name()).drop("gap")


def indicator_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data coverage and the median value per indicator and year."""
    return comparisons.compute_year_coverage(spread(_read_panel(spark, data_dir)))


def _read_sheet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheets.filter_sheet_files(read_table(spark, data_dir, "indicator_lines"))


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_panel")


def _read_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_to_series(_read_panel(spark, data_dir)).drop("country_code")
