"""Flight queries over the `flights` and `flight_lines` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.plans.flights import ingest, jobs, models, network, quality, reports
from tallyhouse.plans.flights.reports import HUB, ROUTE, aggregate_flight_totals
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table


def parsed_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered records into typed fields, keeping the raw text of malformed records."""
    return ingest.parse_lines(read_table(spark, data_dir, "flight_lines"))


def delivered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid flights parsed from the delivered lines."""
    return ingest.valid_flights(parsed_flight_lines(spark, data_dir))


def flight_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of malformed lines with their source file and reason."""
    lines = read_table(spark, data_dir, "flight_lines")
    return jobs.quarantine_lines(lines, new_scratch_path(spark, "flight-quarantine"))


def flight_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, valid and malformed lines in each delivered file and validate its header."""
    return ingest.audit_files(read_table(spark, data_dir, "flight_lines"))


def flight_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving records per delivered file and month."""
    return quality.find_late_deliveries(delivered_flights(spark, data_dir))


def exported_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flight history to compacted month partitions and read it back."""
    flights = read_table(spark, data_dir, "flights")
    return jobs.export_by_month(flights, new_scratch_path(spark, "flights-by-month"))


def flight_month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the flights and return monthly control totals for reconciliation."""
    return quality.compute_export_totals(exported_flights(spark, data_dir))


def flight_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that violate each data quality rule."""
    return quality.count_rule_violations(read_table(spark, data_dir, "flights"))


def hub_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights whose destination is the hub."""
    return read_table(spark, data_dir, "flights").filter(col("dest") == HUB)


def hub_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean arrival delay at the hub."""
    return reports.get_avg_delay_for_dest(
        aggregate_flight_totals(read_table(spark, data_dir, "flights"), "dest")
    )


def monthly_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide mean arrival delay per calendar month, to 2 decimal places."""
    monthly = aggregate_flight_totals(
        read_table(spark, data_dir, "flights"), "year", "month"
    )
    return monthly.select("year", "month", reports.avg_arrival_delay())


def dest_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and exact median arrival delay per destination."""
    return reports.compute_dest_delay_stats(read_table(spark, data_dir, "flights"))


def dest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 arrival delay per destination and year."""
    return reports.estimate_delay_quantiles(read_table(spark, data_dir, "flights"))


def dest_delay_vs_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each destination's monthly mean delay with the network-wide mean."""
    return reports.compare_delay_to_network(read_table(spark, data_dir, "flights"))


def dest_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each destination's rolling mean delay over the trailing 28 days."""
    return reports.compute_rolling_delay(read_table(spark, data_dir, "flights"))


def route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and mean arrival delay per route."""
    return reports.compute_route_traffic(
        aggregate_flight_totals(read_table(spark, data_dir, "flights"), *ROUTE)
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by flight count, with their mean arrival delay."""
    return reports.get_busiest_routes(
        aggregate_flight_totals(read_table(spark, data_dir, "flights"), *ROUTE)
    )


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count, mean arrival delay and traffic rank of each route."""
    return reports.rank_routes_by_traffic(read_table(spark, data_dir, "flights"))


def monthly_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per route and month of the year."""
    monthly = aggregate_flight_totals(
        read_table(spark, data_dir, "flights"), "month", *ROUTE
    )
    return monthly.select("month", *ROUTE, "total_vuelos")


def monthly_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest routes in each month of the year."""
    return reports.get_busiest_routes_per_group(
        monthly_route_traffic(spark, data_dir), ["month"]
    )


def airport_monthly_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest outbound routes per airport and calendar month."""
    group_cols = ["year", "month", "origin"]
    routes = aggregate_flight_totals(
        read_table(spark, data_dir, "flights"), *group_cols, "dest"
    )
    return reports.get_busiest_routes_per_group(routes, group_cols).select(
        *group_cols, "rank", "dest", "total_vuelos"
    )


def route_traffic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top routes by absolute and by relative traffic growth from 2019 to 2025."""
    return reports.compute_traffic_growth(read_table(spark, data_dir, "flights"))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.25% of a year's flights."""
    return reports.find_frequent_routes(read_table(spark, data_dir, "flights"))


def ontime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up on-time and cancellation rates from origin airport to grand total."""
    return reports.compute_ontime_rollup(read_table(spark, data_dir, "flights"))


def airport_hub_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank centrality."""
    return network.hub_scores(read_table(spark, data_dir, "flights"))


def airport_legs_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum number of legs from each airport to the hub."""
    return network.legs_to_hub(read_table(spark, data_dir, "flights"))


def airport_round_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's strongly connected component in the route network."""
    return network.find_strongly_connected_airports(
        read_table(spark, data_dir, "flights")
    )


def arrival_delay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of arrival delay on departure delay per destination."""
    return models.fit_arrival_delay_regression(read_table(spark, data_dir, "flights"))


def late_arrival_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probability per route and date in 2025, training on earlier years."""
    return models.predict_late_arrival_risk(read_table(spark, data_dir, "flights"))
