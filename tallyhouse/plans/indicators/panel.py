"""Helpers for panels: wide tables with one column per year."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, posexplode, zip_with

from tallyhouse.functions.numbers import finite
from tallyhouse.functions.series import point

SERIES_KEY = ("indicator_code", "country")
ID_COLUMNS = (*SERIES_KEY, "country_code")


def get_year_columns(
    panel: DataFrame, start_year: int = 0, prefix: str = "y"
) -> dict[int, str]:
    """Map each year from `start_year` onward to its `<prefix><year>` column, in ascending order."""
    pattern = re.compile(re.escape(prefix) + "([0-9]+)")
    year_cols = {
        int(match[1]): name
        for name in panel.columns
        if (match := pattern.fullmatch(name))
    }
    return {year: year_cols[year] for year in sorted(year_cols) if year >= start_year}


def get_year_value(panel: DataFrame, year: int, prefix: str = "y") -> Column:
    """Return the value for `year`, reading only that column. Null if missing or not finite."""
    col_name = get_year_columns(panel, prefix=prefix).get(year)
    return finite((panel[col_name] if col_name else lit(None)).try_cast("double"))


def panel_to_series(
    panel: DataFrame, start_year: int = 0, prefix: str = "y"
) -> DataFrame:
    """Return each row's ID columns and a `series` array of its years from `start_year` onward.

    NaN and infinite values become null.
    """
    years, values = _build_year_and_value_arrays(panel, start_year, prefix)
    series = zip_with(years, values, lambda year, value: point(year, finite(value)))
    return panel.select(*ID_COLUMNS, series.alias("series"))


def unpivot_years(
    panel: DataFrame, start_year: int = 0, prefix: str = "y"
) -> DataFrame:
    """Unpivot the year columns to long format.

    Equivalent to `explode_series(panel_to_series(...))`, but several times faster because it does
    not build the `series` array.
    """
    years, values = _build_year_and_value_arrays(panel, start_year, prefix)
    return panel.select(*ID_COLUMNS, posexplode(values).alias("index", "cell")).select(
        *ID_COLUMNS,
        get(years, "index").alias("year"),
        finite(col("cell")).alias("value"),
    )


def explode_series(series_df: DataFrame) -> DataFrame:
    """Explode each series into one row per `year` with its `value`, keeping null values."""
    return series_df.select("*", inline("series")).drop("series")


def _build_year_and_value_arrays(
    panel: DataFrame, start_year: int, prefix: str
) -> tuple[Column, Column]:
    year_cols = get_year_columns(panel, start_year, prefix)
    values = array(*[panel[name].try_cast("double") for name in year_cols.values()])
    return lit(list(year_cols)).cast("array<int>"), values
