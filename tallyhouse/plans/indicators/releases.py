"""Deduplication and revision tracking across releases of the same indicator.

A sheet without a valid release date is treated as the oldest. Ties are broken by the greater file
name, then the greater value, so results do not depend on ingestion order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.numbers import relative_growth
from tallyhouse.operators.sequences import keep_max_per_group
from tallyhouse.plans.indicators.panel import SERIES_KEY, explode_series
from tallyhouse.plans.indicators.sheets import parse_sheet_series

_OBSERVATION_KEY = (*SERIES_KEY, "year")
_RELEASE_ORDER = ("released", "file_name", "value")


def extract_published_values(lines: DataFrame) -> DataFrame:
    """Extract observations with a non-null indicator, country and value, plus release metadata."""
    observations_df = explode_series(parse_sheet_series(lines)).dropna(
        subset=[*SERIES_KEY, "value"]
    )
    return observations_df.select(*_OBSERVATION_KEY, "value", "released", "file_name")


def newest(values: DataFrame) -> DataFrame:
    """Return the latest published value per indicator, country and year."""
    return keep_max_per_group(values, _OBSERVATION_KEY, _RELEASE_ORDER)


def find_revisions(values: DataFrame) -> DataFrame:
    """Return the observations whose latest value differs from the first published value."""
    version = struct(*_RELEASE_ORDER)
    first_value = col("first_value")
    current_value = col("current_value")
    return (
        values.groupBy(*_OBSERVATION_KEY)
        .agg(
            F.min(version)["value"].alias("first_value"),
            F.max(version)["value"].alias("current_value"),
            F.max("released").alias("released"),
        )
        .filter(first_value != current_value)
        .withColumn("relative_change", relative_growth(first_value, current_value))
    )
