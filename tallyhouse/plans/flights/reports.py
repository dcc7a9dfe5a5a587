"""Delay and traffic reports.

Counts include duplicate and cancelled flights. Codes are matched exactly, and null keys form their
own group. Each report starts with an aggregation, so the hub's flights are pre-aggregated map-side
and only totals are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    grouping_id,
    inline,
    lit,
    percentile,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import calendar_date
from tallyhouse.functions.numbers import relative_growth, rounded_mean
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n, top_with_ties, with_rank
from tallyhouse.scratch import checkpoint

HUB = "LAX"
ROUTE = ("origin", "dest")
LATE_MINUTES = 15
TOTALS = ("total_vuelos", "n_delays", "sum_arr_delay")


def aggregate_flight_totals(flights: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute additive totals per group: flight count, and non-null arrival delay count and sum."""
    return flights.groupBy(*group_cols).agg(*_total_agg_exprs())


def reaggregate_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Reaggregate flight totals to a coarser grain."""
    return totals.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in TOTALS]
    )


def avg_arrival_delay() -> Column:
    """Derive `avg_arr_delay` from flight totals, rounded to 2 decimal places."""
    return rounded_mean(col("sum_arr_delay"), col("n_delays")).alias("avg_arr_delay")


def flight_date() -> Column:
    """Build the flight date from `year`, `month` and `day`, or null if the date is invalid."""
    return calendar_date(col("year"), col("month"), col("day")).alias("flight_date")


def month_index() -> Column:
    """Combine `year` and `month` into a sequential month index."""
    return col("year").cast("bigint") * 12 + col("month")


def route_traffic_order() -> list[Column | str]:
    """Return sort keys for descending traffic, breaking ties by origin, then destination."""
    return [desc("total_vuelos"), *ROUTE]


def get_avg_delay_for_dest(totals: DataFrame, dest: str = HUB) -> DataFrame:
    """Return the mean arrival delay at `dest` from destination totals; empty if it has no flights."""
    return reaggregate_totals(totals.filter(col("dest") == dest), "dest").select(
        "dest", avg_arrival_delay()
    )


def compute_route_traffic(totals: DataFrame) -> DataFrame:
    """Compute the flight count and mean arrival delay per route from route totals."""
    return reaggregate_totals(totals, *ROUTE).select(
        *ROUTE, "total_vuelos", avg_arrival_delay()
    )


def get_busiest_routes(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` routes from route totals, sorted by descending flight count."""
    return compute_route_traffic(totals).orderBy(*route_traffic_order()).limit(k)


def get_busiest_routes_per_group(
    totals: DataFrame, group_cols: Sequence[str], n: int = 3
) -> DataFrame:
    """Return each group's top `n` routes by flight count, given totals per group and route."""
    return top_n(
        totals.drop("n_delays", "sum_arr_delay"), group_cols, route_traffic_order(), n
    )


def rank_routes_by_traffic(flights: DataFrame) -> DataFrame:
    """Return each route's flight count, mean arrival delay and traffic rank; ties share a rank."""
    return with_rank(
        compute_route_traffic(aggregate_flight_totals(flights, *ROUTE)), "total_vuelos"
    )


def compute_dest_delay_stats(flights: DataFrame) -> DataFrame:
    """Compute the mean and exact median arrival delay per destination.

    Delays are integer minutes, so the median is computed from a histogram. It has a few thousand
    rows per airport regardless of flight volume.
    """
    histogram = flights.groupBy("dest", "arr_delay").count()
    delay = col("arr_delay")
    frequency = col("count")
    return (
        histogram.groupBy("dest")
        .agg(
            F.sum(frequency).alias("total_vuelos"),
            F.sum(when(delay.isNotNull(), frequency).otherwise(0)).alias("n_delays"),
            F.sum(delay * frequency).alias("sum_arr_delay"),
            percentile(delay, 0.5, frequency).alias("median_arr_delay"),
        )
        .select(
            "dest", "total_vuelos", "n_delays", avg_arrival_delay(), "median_arr_delay"
        )
    )


def estimate_delay_quantiles(flights: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the `p50`, `p90` and `p99` arrival delay per destination and year.

    Each is a value observed in the group, with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("arr_delay", list(quantiles.values()), accuracy)
    return (
        flights.dropna(subset="arr_delay")
        .groupBy("dest", "year")
        .agg(
            count("*").alias("n_delays"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def compare_delay_to_network(flights: DataFrame) -> DataFrame:
    """Compare each destination's monthly mean delay with the network-wide mean.

    The result covers every destination-month pair, including those with no flights. The network's
    monthly means are collected into a small array, which is exploded for each destination.
    """
    month_cols = ["year", "month"]
    dated = flights.filter(col("year").isNotNull() & col("month").between(1, 12))
    dest_totals = checkpoint(aggregate_flight_totals(dated, "dest", *month_cols))
    entry = struct(*month_cols, avg_arrival_delay().alias("network_avg_arr_delay"))
    network_means = (
        reaggregate_totals(dest_totals, *month_cols).agg(collect_list(entry)).scalar()
    )
    return (
        dest_totals.select("dest")
        .dropna()
        .distinct()
        .select("dest", inline(network_means))
        .join(dest_totals, ["dest", *month_cols], "left")
        .select(
            "dest",
            *month_cols,
            zeroifnull("total_vuelos").alias("total_vuelos"),
            avg_arrival_delay(),
            "network_avg_arr_delay",
        )
    )


def compute_rolling_delay(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute mean delay over the trailing calendar `days` per destination and flight date.

    The window runs over daily totals, so its size is bounded by the number of dates.
    """
    daily_totals = (
        aggregate_flight_totals(
            flights.dropna(subset="dest"), "dest", "year", "month", "day"
        )
        .withColumn("flight_date", flight_date())
        .dropna(subset="flight_date")
    )
    dest_window = Window.partitionBy("dest").orderBy(unix_date("flight_date"))
    window = dest_window.rangeBetween(1 - days, Window.currentRow)
    n_delays = F.sum("n_delays").over(window)
    return daily_totals.select(
        "dest",
        "flight_date",
        "total_vuelos",
        n_delays.alias(f"n_delays_{days}d"),
        rounded_mean(F.sum("sum_arr_delay").over(window), n_delays).alias(
            f"avg_arr_delay_{days}d"
        ),
    )


def compute_ontime_rollup(flights: DataFrame) -> DataFrame:
    """Roll up on-time and cancellation rates by year, month and origin, with a grand total."""
    has_arrived = (col("cancelled") == 0) & col("arr_delay").isNotNull()
    conditions = {
        "n_cancelled": col("cancelled") == 1,
        "n_arrived": has_arrived,
        "n_on_time": has_arrived & (col("arr_delay") < LATE_MINUTES),
    }
    group_cols = ["year", "month", "origin"]
    # Pre-aggregate because a rollup duplicates each input row once per grouping level.
    base_totals = flights.groupBy(*group_cols).agg(
        *_total_agg_exprs(),
        *[count_if(cond).alias(name) for name, cond in conditions.items()],
    )
    level = get(lit(["origin", "month", "year", "total"]), bit_count(grouping_id()))
    return (
        base_totals.rollup(*group_cols)
        .agg(
            level.alias("level"),
            *[F.sum(name).alias(name) for name in (*TOTALS, *conditions)],
        )
        .select(
            "level",
            *group_cols,
            "total_vuelos",
            try_divide("n_cancelled", "total_vuelos").alias("cancelled_rate"),
            try_divide("n_on_time", "n_arrived").alias("ontime_rate"),
            avg_arrival_delay(),
        )
    )


def compute_traffic_growth(
    flights: DataFrame, start_year: int = 2019, end_year: int = 2025, k: int = 10
) -> DataFrame:
    """Return the top `k` routes by absolute and by relative growth between two years, with ties."""
    year = col("year")
    n_start = col("flights_start")
    n_end = col("flights_end")
    growth = (
        flights.filter(year.isin(start_year, end_year))
        .dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(
            count_if(year == start_year).alias("flights_start"),
            count_if(year == end_year).alias("flights_end"),
        )
        .filter((n_start > 0) & (n_end > 0))
        .withColumns(
            {"absolute": n_end - n_start, "relative": relative_growth(n_start, n_end)}
        )
        .unpivot(
            [*ROUTE, n_start, n_end], ["absolute", "relative"], "measure", "growth"
        )
        .select("measure", *ROUTE, n_start, n_end, "growth")
    )
    return top_with_ties(growth, ["measure"], "growth", k)


def find_frequent_routes(flights: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find the routes that account for at least `min_share` of a year's flights.

    Each task shuffles one partial count per route. Route cardinality is low relative to flights, so
    this is about as cheap as a sketch, and `est_flights` is exact.
    """
    valid_flights = flights.dropna(subset=["year", *ROUTE])
    route_counts = valid_flights.groupBy("year", *ROUTE).agg(
        count("*").alias("est_flights")
    )
    yearly_totals = route_counts.groupBy("year").agg(
        F.sum("est_flights").alias("year_flights")
    )
    return lookup_join(route_counts, yearly_totals, ["year"]).filter(
        col("est_flights") >= min_share * col("year_flights")
    )


def _total_agg_exprs() -> list[Column]:
    return [
        count("*").alias("total_vuelos"),
        count("arr_delay").alias("n_delays"),
        F.sum("arr_delay").alias("sum_arr_delay"),
    ]
