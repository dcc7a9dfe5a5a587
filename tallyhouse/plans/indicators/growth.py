"""Country growth between two years, and growth rankings."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tallyhouse.functions.numbers import label, relative_growth
from tallyhouse.operators.ranking import Ranking, top_n, top_with_ties, with_ranks
from tallyhouse.plans.indicators.countries import AGGREGATE_CODES, is_country
from tallyhouse.plans.indicators.panel import SERIES_KEY, get_year_value

START_YEAR, END_YEAR = 2012, 2022
ABSOLUTE = "crecimiento_absoluto"
RELATIVE = "crecimiento_relativo"


def compute_country_growth(
    df: DataFrame,
    id_cols: Sequence[str],
    start_value: Column,
    end_value: Column,
    aggregate_codes: Collection[str] = AGGREGATE_CODES,
) -> DataFrame:
    """Compute absolute and relative growth per country.

    Rows are dropped if either value is null or both are zero.
    """
    growth_cols = [
        (end_value - start_value).alias(ABSOLUTE),
        relative_growth(start_value, end_value).alias(RELATIVE),
    ]
    return (
        df.filter(is_country(aggregate_codes))
        .select(*id_cols, *growth_cols)
        .dropna(subset=RELATIVE)
    )


def compute_panel_growth(
    panel: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Apply `compute_country_growth` to two year columns of a wide panel."""
    return compute_country_growth(
        panel,
        SERIES_KEY,
        get_year_value(panel, start_year),
        get_year_value(panel, end_year),
    )


def leaders(
    growth_df: DataFrame,
    within: str = "indicator_code",
    k: int = 10,
    measures: Sequence[str] = ("absolute", "relative"),
) -> DataFrame:
    """Return the top `k` countries per group for each growth measure, including ties."""
    renamed_df = growth_df.withColumnsRenamed(
        {ABSOLUTE: "absolute", RELATIVE: "relative"}
    )
    long_df = renamed_df.unpivot(
        [within, "country"], list(measures), "measure", "growth"
    )
    ranked_df = top_with_ties(long_df, [within, "measure"], "growth", k)
    return ranked_df.select(within, "measure", "country", "growth", "rank")


def build_chart_rows(growth_df: DataFrame, n: int = 10) -> DataFrame:
    """Build labelled bar chart rows for each indicator's top `n` countries by absolute growth."""
    top_df = top_n(growth_df, ["indicator_code"], [desc(ABSOLUTE), "country"], n)
    return top_df.select(
        "indicator_code",
        col("rank").alias("position"),
        "country",
        ABSOLUTE,
        label(col(ABSOLUTE), "%+.2f%%").alias("label"),
    )


def rank_within_indicator(growth_df: DataFrame, *extra_rankings: Ranking) -> DataFrame:
    """Add each country's `rank_abs` and `rank_rel` within its indicator. Ties share a rank."""
    measures = {"rank_abs": ABSOLUTE, "rank_rel": RELATIVE}
    rankings = [
        Ranking(measure, name, ["indicator_code"]) for name, measure in measures.items()
    ]
    ranked_df = with_ranks(growth_df, *rankings, *extra_rankings)
    return ranked_df.withColumns({name: col(name).cast("int") for name in measures})


def add_growth_ranks(growth_df: DataFrame) -> DataFrame:
    """Add the `rank_within_indicator` ranks and a global rank by relative growth."""
    return rank_within_indicator(growth_df, Ranking(RELATIVE, "overall_rank_rel"))
