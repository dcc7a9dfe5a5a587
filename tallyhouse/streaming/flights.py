"""Streaming jobs for flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.evaluation import cached
from tallyhouse.operators.joins import union_with_labels
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.sequences import keep_max_per_group
from tallyhouse.plans.flights import ingest
from tallyhouse.plans.flights.reports import (
    ROUTE,
    route_traffic_order,
    avg_arrival_delay,
    aggregate_flight_totals,
)
from tallyhouse.sources.stored import AppendTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.job import StreamJob, UpsertJob

_MONTH_COLUMNS = ("year", "month")


class FlightIngest(StreamJob):
    """Ingest flight CSVs from `stream_lines`, partitioning by month and quarantining bad lines."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"file_name string, {SCHEMAS['flights']}"
        self._flights = AppendTable(spark, f"{folder}/flights", schema, ["month"])
        self._quarantine = AppendTable(
            spark, f"{folder}/quarantine", ingest.QUARANTINE_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ingest.parse_lines(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The quarantine is written last, and that write commits the batch for both tables.
        if batch_id > self._quarantine.last_batch():
            with cached(batch_df) as parsed_df:
                self._flights.write(batch_id, ingest.valid_flights(parsed_df))
                self._quarantine.write(batch_id, ingest.rejected_lines(parsed_df))

    def flights(self) -> DataFrame:
        """Return the valid flights ingested so far, with their source file names."""
        return self._flights.read(through=self._quarantine.last_batch())

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self._quarantine.read()

    def totals(self) -> DataFrame:
        """Return each file's monthly flight counts and delay totals, and its quarantine count."""
        n_rows = count("*").alias("n_rows")
        total_delay = F.sum("arr_delay").alias("sum_arr_delay")
        return union_with_labels(
            "outcome",
            valid=self.flights().groupBy("file_name", "month").agg(n_rows, total_delay),
            quarantined=self.quarantine().groupBy("file_name").agg(n_rows),
        ).select("file_name", "outcome", "month", "n_rows", "sum_arr_delay")


class RouteBoard(UpsertJob):
    """Maintain the three busiest routes of each calendar month from a stream of flights.

    The state store holds totals per month and route, with no watermark because late flights are
    always accepted. Counts only increase, so the new top routes are always among the previous top
    routes and the routes that changed.
    """

    output_mode = "update"
    places = 3
    schema = (
        "year int, month int, origin string, dest string, "
        "total_vuelos bigint, n_delays bigint, sum_arr_delay bigint"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_flight_totals(stream_df, *_MONTH_COLUMNS, *ROUTE)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(self._leaders(batch_df), batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        return self._leaders(
            keep_max_per_group(df, [*_MONTH_COLUMNS, *ROUTE], ["total_vuelos"])
        ).drop("rank")

    def read(self) -> DataFrame:
        """Return the current top routes for each month, with their ranks."""
        ranked_df = self._leaders(self.table.read())
        return ranked_df.select(
            *_MONTH_COLUMNS, "rank", *ROUTE, "total_vuelos", avg_arrival_delay()
        )

    def _leaders(self, totals_df: DataFrame) -> DataFrame:
        return top_n(totals_df, _MONTH_COLUMNS, route_traffic_order(), self.places)
