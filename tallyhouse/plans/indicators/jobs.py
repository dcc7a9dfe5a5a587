"""Indicator jobs that read a directory of CSV sheets or write tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, inline, lit, pmod, when, xxhash64

from tallyhouse.functions.series import observations_since, value_for_year
from tallyhouse.operators.joins import union_with_labels
from tallyhouse.plans.indicators import countries, growth, releases, sheets
from tallyhouse.plans.indicators.comparisons import BENCHMARK_START_YEAR
from tallyhouse.plans.indicators.panel import explode_series, unpivot_years
from tallyhouse.plans.indicators.summaries import summarize_series
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.parquet import write_and_read_back
from tallyhouse.sources.stored import MergeTable
from tallyhouse.sources.text_files import read_lines

_SUMMARY_MEASURES = ["year_start", "year_end", "mean_value", "median_value", "cagr"]


@dataclass(frozen=True)
class ReportSettings:
    """Indicator report configuration: countries, year ranges and the sheets' header offset."""

    focus_country: str = countries.FOCUS_COUNTRY
    benchmark_code: str = countries.BENCHMARK_CODE
    aggregate_codes: tuple[str, ...] = countries.AGGREGATE_CODES
    benchmark_since: int = BENCHMARK_START_YEAR
    start_year: int = growth.START_YEAR
    end_year: int = growth.END_YEAR
    preamble_lines: int = sheets.PREAMBLE_LINES


def read_sheet_series(
    spark: SparkSession,
    input_dir: str,
    prefix: str = sheets.PREFIX,
    preamble_lines: int = sheets.PREAMBLE_LINES,
) -> DataFrame:
    """Read the time series from all CSV sheets whose file name starts with `prefix`.

    Raises `FileNotFoundError` if no file matches.
    """
    return sheets.parse_sheet_series(
        _read_sheet_lines(spark, input_dir, prefix), preamble_lines
    )


def read_sheets_long(
    spark: SparkSession,
    input_dir: str,
    prefix: str = sheets.PREFIX,
    preamble_lines: int = sheets.PREAMBLE_LINES,
) -> DataFrame:
    """Read the matching sheets in long format, with one row per sheet row and year column."""
    return explode_series(
        read_sheet_series(spark, input_dir, prefix, preamble_lines).drop("released")
    )


def read_panel(
    spark: SparkSession,
    input_dir: str,
    prefix: str = sheets.PREFIX,
    preamble_lines: int = sheets.PREAMBLE_LINES,
    renames: Mapping[str, str] = sheets.RENAMED_HEADERS,
) -> DataFrame:
    """Read the matching sheets in the wide `sheet_panel` format, which preserves every column."""
    return sheets.sheet_panel(
        _read_sheet_lines(spark, input_dir, prefix), preamble_lines, renames
    )


def run_panel_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    preamble_lines: int = sheets.PREAMBLE_LINES,
    renames: Mapping[str, str] = sheets.RENAMED_HEADERS,
    prefix: str = sheets.PREFIX,
) -> DataFrame:
    """Overwrite the stored panel used by the series reports, and read it back."""
    return write_and_read_back(
        read_panel(spark, input_dir, prefix, preamble_lines, renames), output_dir
    )


def run_indicator_report(
    spark: SparkSession,
    input_dir: str,
    prefix: str = sheets.PREFIX,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Build a report on each sheet in a directory, with one row per metric value.

    The `summary` section describes the focus country's last ten observations. `top_absolute` and
    `top_relative` list the top countries by growth. `benchmark` contains the yearly values of the
    focus country and the benchmark region.
    """
    series = col("series")
    is_focus = countries.matches_country_name(settings.focus_country)
    is_benchmark = countries.is_benchmark(settings.benchmark_code)
    # Checkpoint so the sheets are parsed only once. Most rows need only their start and end values.
    parsed_df = checkpoint(
        read_sheet_series(spark, input_dir, prefix, settings.preamble_lines).select(
            "file_name",
            "country",
            "country_code",
            value_for_year(series, settings.start_year).alias("start"),
            value_for_year(series, settings.end_year).alias("end"),
            when(is_focus | is_benchmark, series).alias("series"),
        )
    )
    id_cols = ["file_name", "country"]

    summary_df = summarize_series(parsed_df.filter(is_focus)).unpivot(
        id_cols, _SUMMARY_MEASURES, "measure", "value"
    )
    comparison_df = union_with_labels(
        "measure",
        focus=parsed_df.filter(is_focus),
        benchmark=parsed_df.filter(is_benchmark),
    )
    benchmark_df = comparison_df.select(
        *id_cols,
        "measure",
        inline(observations_since(series, settings.benchmark_since)),
    )
    growth_df = growth.compute_country_growth(
        parsed_df, id_cols, col("start"), col("end"), settings.aggregate_codes
    )
    leaders_df = growth.leaders(growth_df, within="file_name").withColumns(
        {
            "section": concat(lit("top_"), "measure"),
            "measure": lit("growth"),
            "value": col("growth"),
        }
    )
    return (
        union_with_labels("section", summary=summary_df, benchmark=benchmark_df)
        .unionByName(leaders_df, allowMissingColumns=True)
        .select("file_name", "section", "country", "measure", "year", "rank", "value")
    )


def export_observations(panel: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the export with a panel's finite values, partitioned by year, and read it back."""
    return write_and_read_back(
        unpivot_years(panel).dropna(subset="value"), output_dir, ["year"]
    )


class IndicatorStore:
    """Persistent table of the latest released value per indicator, country and year.

    An empty cell never overwrites an earlier value. Merges are idempotent and order-independent.
    """

    _SCHEMA = (
        "indicator_code string, country string, year int, "
        "value double, released date, file_name string"
    )

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = MergeTable(spark, table_dir, self._SCHEMA, releases.newest)

    def merge(self, batch_id: str, lines: DataFrame) -> None:
        """Upsert the values from a batch of sheets."""
        self._table.merge(batch_id, releases.extract_published_values(lines))

    def backfill(self, archive_name: str, lines: DataFrame, n_batches: int) -> None:
        """Merge an archive in batches of whole files, so a failure loses at most one batch."""
        file_bucket = pmod(xxhash64("file_name"), lit(n_batches))
        for bucket in range(n_batches):
            self.merge(
                f"{archive_name}-{bucket + 1}-of-{n_batches}",
                lines.filter(file_bucket == bucket),
            )

    def read(self) -> DataFrame:
        """Return the current values, each with its source release."""
        return self._table.read()


def _read_sheet_lines(spark: SparkSession, input_dir: str, prefix: str) -> DataFrame:
    """Read and checkpoint the lines of the matching sheets.

    Headers and data rows are scanned separately, so checkpointing avoids reopening the many
    small files.
    """
    return checkpoint(read_lines(spark, input_dir, prefix, sheets.SUFFIX))
