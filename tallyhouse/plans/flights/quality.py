"""Data quality checks for parsed flights and exports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.plans.flights.ingest import COLUMNS
from tallyhouse.plans.flights.reports import ROUTE, flight_date, month_index

_AIRPORT_CODE = r"^[A-Z]{3,4}\z"


def count_rule_violations(flights: DataFrame) -> DataFrame:
    """Compute the count and share of flights violating each rule in a single pass."""
    origin = col("origin")
    dest = col("dest")
    cancelled = col("cancelled")
    has_arrival = col("arr_delay").isNotNull()
    row_count = col("count")
    violation_conditions = {
        "bad_date": flight_date().isNull(),
        "missing_airport": origin.isNull() | dest.isNull(),
        "odd_airport_code": ~origin.rlike(_AIRPORT_CODE) | ~dest.rlike(_AIRPORT_CODE),
        "same_airport": origin == dest,
        "bad_cancelled": cancelled.isNull() | ~cancelled.isin(0, 1),
        "cancelled_with_arrival": (cancelled == 1) & has_arrival,
        "flown_without_arrival": (cancelled == 0) & ~has_arrival,
    }
    violations = {
        rule: when(cond, row_count) for rule, cond in violation_conditions.items()
    }
    violations["repeated_row"] = row_count - 1
    return (
        flights.groupBy(*COLUMNS)
        .count()
        .agg(
            F.sum(row_count).alias("n_flights"),
            *[zeroifnull(F.sum(n)).alias(rule) for rule, n in violations.items()],
        )
        .unpivot("n_flights", list(violations), "rule", "n_rows")
        .select("rule", "n_rows", try_divide("n_rows", "n_flights").alias("share"))
    )


def find_late_deliveries(flights: DataFrame) -> DataFrame:
    """Count late-arriving records, which predate their file's most frequent month, by file and month.

    Reports for these earlier months become stale once the file is loaded.
    """
    dated = flights.filter(col("year").isNotNull() & col("month").between(1, 12))
    monthly = (
        dated.groupBy("file_name", "year", "month")
        .agg(count("*").alias("total_vuelos"))
        .withColumn("number", month_index())
    )
    file_window = Window.partitionBy("file_name")
    primary_month = max_by("number", struct("total_vuelos", "number")).over(file_window)
    with_lag = monthly.withColumn("months_late", primary_month - col("number")).drop(
        "number"
    )
    return with_lag.filter(col("months_late") > 0)


def compute_export_totals(exported: DataFrame) -> DataFrame:
    """Compute monthly control totals and file counts for flights read from an export."""
    delay_sums = [
        F.sum(name).alias(name) for name in ("sum_dep_delay", "sum_arr_delay")
    ]
    per_file_and_route = (
        exported.withColumn("file", input_file_name())
        .groupBy("month", "file", *ROUTE)
        .agg(
            count("*").alias("total_vuelos"),
            F.sum("dep_delay").alias("sum_dep_delay"),
            F.sum("arr_delay").alias("sum_arr_delay"),
        )
    )
    return per_file_and_route.groupBy("month").agg(
        F.sum("total_vuelos").alias("total_vuelos"),
        count_distinct(struct(*ROUTE)).alias("n_routes"),
        *delay_sums,
        count_distinct("file").alias("n_files"),
    )
