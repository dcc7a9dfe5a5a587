"""Run a job or a query from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.films import queries as film_queries
from tallyhouse.plans.films.jobs import ReviewStore, run_film_report
from tallyhouse.plans.films.reviews import DEFAULT_START_DATE
from tallyhouse.plans.flights import queries as flight_queries
from tallyhouse.plans.flights.jobs import (
    FlightHistory,
    export_by_month,
    run_flight_report,
)
from tallyhouse.plans.flights.quality import compute_export_totals
from tallyhouse.plans.flights.reports import HUB
from tallyhouse.plans.indicators import queries as indicator_queries
from tallyhouse.plans.indicators.countries import BENCHMARK_CODE, FOCUS_COUNTRY
from tallyhouse.plans.indicators.jobs import (
    IndicatorStore,
    ReportSettings,
    export_observations,
    run_indicator_report,
    run_panel_build,
)
from tallyhouse.plans.indicators.sheets import (
    PREAMBLE_LINES,
    PREFIX,
    RENAMED_HEADERS,
    SUFFIX,
)
from tallyhouse.plans.prices import queries as price_queries
from tallyhouse.plans.prices.jobs import run_crawl_plan, run_price_scrape
from tallyhouse.plans.prices.robots import USER_AGENT
from tallyhouse.session import session_builder
from tallyhouse.sources.parquet import write_and_read_back
from tallyhouse.sources.tables import stream_table
from tallyhouse.sources.text_files import read_lines, stream_lines
from tallyhouse.streaming.films import FilmSummaries
from tallyhouse.streaming.flights import FlightIngest, RouteBoard
from tallyhouse.streaming.pages import LatestPrices, SiteOutages
from tallyhouse.streaming.quotes import PriceAlerts, PriceBars

_MAX_DISPLAY_ROWS = 100

# Streaming job name -> (job class, Parquet source table). The table is None for CSV input.
STREAMS = {
    "flight-ingest": (FlightIngest, None),
    "route-board": (RouteBoard, "flights"),
    "film-summaries": (FilmSummaries, "film_reviews"),
    "latest-prices": (LatestPrices, "price_pages"),
    "site-outages": (SiteOutages, "price_pages"),
    "price-bars": (PriceBars, "price_quotes"),
    "price-alerts": (PriceAlerts, "price_quotes"),
}


def flight_report(
    spark: SparkSession, csv_dir: str, output_dir: str, hub: str = HUB
) -> None:
    """Ingest flight CSV files, export them by month, and report delays and the busiest routes."""
    report = run_flight_report(spark, csv_dir, output_dir, hub)
    report.orderBy("report", "month", "rank").show(_MAX_DISPLAY_ROWS, truncate=False)


def load_flights(spark: SparkSession, csv_dir: str, history_dir: str) -> None:
    """Incrementally load new flight CSV files into the stored history."""
    print(
        f"Loaded {FlightHistory(spark, history_dir).load_new_files(csv_dir)} new files."
    )


def export_flights(spark: SparkSession, flights: str, output_dir: str) -> None:
    """Export Parquet flights partitioned by month, and show the control totals."""
    compute_export_totals(
        export_by_month(spark.read.parquet(flights), output_dir)
    ).orderBy("month").show()


def film_report(
    spark: SparkSession,
    reviews: str,
    catalog_csv: str,
    output_dir: str,
    since: str = DEFAULT_START_DATE,
) -> None:
    """Aggregate Parquet reviews per film in a CSV catalog, and export by release year."""
    run_film_report(spark.read.parquet(reviews), catalog_csv, output_dir, since).show()


def merge_reviews(
    spark: SparkSession, batch: str, reviews: str, store_dir: str
) -> None:
    """Merge a named batch of Parquet reviews into the stored best reviews."""
    ReviewStore(spark, store_dir).merge(batch, spark.read.parquet(reviews))


def indicator_report(
    spark: SparkSession,
    sheet_dir: str,
    output_dir: str,
    prefix: str = PREFIX,
    country: str = FOCUS_COUNTRY,
    benchmark: str = BENCHMARK_CODE,
) -> None:
    """Report a country's summary, the growth leaders and the benchmark for each indicator sheet."""
    settings = ReportSettings(focus_country=country, benchmark_code=benchmark)
    report = write_and_read_back(
        run_indicator_report(spark, sheet_dir, prefix, settings), output_dir
    )
    sorted_report = report.orderBy(
        "file_name", "section", "rank", "country", "measure", "year"
    )
    sorted_report.show(_MAX_DISPLAY_ROWS, truncate=False)


def build_panel(
    spark: SparkSession,
    sheet_dir: str,
    output_dir: str,
    prefix: str = PREFIX,
    preamble_lines: int = PREAMBLE_LINES,
    renames: str = "",
) -> None:
    """Write indicator sheets as a wide panel. --renames adds header mappings: old=new,old=new."""
    mapping = RENAMED_HEADERS | dict(
        pair.split("=", 1) for pair in renames.split(",") if pair
    )
    run_panel_build(
        spark, sheet_dir, output_dir, preamble_lines, mapping, prefix
    ).show()


def merge_sheets(
    spark: SparkSession,
    batch: str,
    sheet_dir: str,
    store_dir: str,
    prefix: str = PREFIX,
) -> None:
    """Merge a named batch of indicator sheets into the stored current values."""
    IndicatorStore(spark, store_dir).merge(
        batch, read_lines(spark, sheet_dir, prefix, SUFFIX)
    )


def export_panel(spark: SparkSession, panel: str, output_dir: str) -> None:
    """Unpivot a wide Parquet panel and export the observations partitioned by year."""
    export_observations(spark.read.parquet(panel), output_dir).show()


def price_scrape(
    spark: SparkSession,
    pages: str,
    robots: str,
    output_dir: str,
    user_agent: str = USER_AGENT,
) -> None:
    """Check robots.txt rules and extract the price from every page in a Parquet crawl log."""
    prices = run_price_scrape(
        spark.read.parquet(pages), spark.read.parquet(robots), user_agent
    )
    write_and_read_back(prices, output_dir).orderBy("page_id").show()


def plan_crawl(
    spark: SparkSession,
    pages: str,
    robots: str,
    output_dir: str,
    user_agent: str = USER_AGENT,
) -> None:
    """Schedule the allowed URLs in a Parquet crawl log, stalest price first."""
    tables = spark.read.parquet(pages), spark.read.parquet(robots)
    run_crawl_plan(*tables, output_dir, user_agent).orderBy("origin", "position").show()


def stream(
    spark: SparkSession, job: str, inbox: str, job_dir: str, table: str = ""
) -> None:
    """Run a streaming job until it has processed all available files in its input directory.

    film-summaries requires the Parquet catalog as --table; latest-prices requires the robots table.
    """
    job_cls, source = STREAMS[job]
    if bool(table) != (job_cls in (FilmSummaries, LatestPrices)):
        raise SystemExit(f"{job} {'takes no' if table else 'needs'} --table")
    input_stream = (
        stream_table(spark, inbox, source) if source else stream_lines(spark, inbox)
    )
    job_cls(spark, job_dir, *([spark.read.parquet(table)] if table else [])).catch_up(
        input_stream
    )


def query(spark: SparkSession, name: str, data_dir: str, output_dir: str = "") -> None:
    """Run a query on the tables in a data directory, and optionally write its result."""
    result = discover_queries()[name](spark, data_dir)
    (write_and_read_back(result, output_dir) if output_dir else result).show()


COMMANDS = (
    flight_report,
    load_flights,
    export_flights,
    film_report,
    merge_reviews,
    indicator_report,
    build_panel,
    merge_sheets,
    export_panel,
    price_scrape,
    plan_crawl,
    stream,
    query,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all `queries` modules, keyed by name."""
    return {
        name: function
        for module in (flight_queries, film_queries, indicator_queries, price_queries)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    command(SparkSession.getActiveSession() or session_builder().getOrCreate(), **args)


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser from the command signatures. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices_by_param = {"name": sorted(discover_queries()), "job": list(STREAMS)}
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *params = inspect.signature(command).parameters.values()
        for param in params:
            if param.default is not param.empty:
                option = f"--{param.name.replace('_', '-')}"
                subparser.add_argument(
                    option, default=param.default, type=type(param.default)
                )
            else:
                choices = choices_by_param.get(param.name)
                subparser.add_argument(
                    param.name,
                    choices=choices,
                    metavar=param.name,
                    help=", ".join(choices or []),
                )
    return parser
