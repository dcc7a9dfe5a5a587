"""Predicates for identifying country, focus country and benchmark rows."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import col, lower

FOCUS_COUNTRY = "guatemala"
BENCHMARK_CODE = "LAC"

# Region and income group codes, which appear alongside countries but are excluded from rankings.
AGGREGATE_CODES = tuple("""
    WLD LMY MIC IBD IBT LMC EAS ECS UMC EAP LTE EMU ECA LAC
    MEA HIC MNA SAS TSA SSF TSS PRE IDA IBRD IDX FCS LCN
    """.split())


def is_country(aggregate_codes: Collection[str] = AGGREGATE_CODES) -> Column:
    """Check that the row is not an aggregate. Rows with a null code count as countries."""
    code = col("country_code")
    return code.isNull() | ~code.isin(list(aggregate_codes))


def matches_country_name(country: str = FOCUS_COUNTRY) -> Column:
    """Match the country name case-insensitively, without trimming whitespace."""
    return lower("country").eqNullSafe(country.lower())


def is_benchmark(code: str = BENCHMARK_CODE) -> Column:
    """Check whether `country_code` exactly matches the benchmark code."""
    return col("country_code").eqNullSafe(code)
