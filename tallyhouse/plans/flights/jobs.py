"""Flight ETL jobs that read input directories and write tables."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.evaluation import cached
from tallyhouse.operators.joins import union_with_labels
from tallyhouse.plans.flights import ingest, reports
from tallyhouse.sources.parquet import write_and_read_back, write_parquet
from tallyhouse.sources.stored import AppendTable
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.sources.text_files import list_files, read_lines


def read_flight_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of flight CSV files and parse the records with `ingest.parse_lines`."""
    return ingest.parse_lines(read_lines(spark, input_dir))


def run_flight_report(
    spark: SparkSession, input_dir: str, output_dir: str, hub: str = reports.HUB
) -> DataFrame:
    """Ingest a directory of flight CSV files and return three reports in one table.

    The reports are the hub's mean arrival delay, the ten busiest routes, and the three busiest
    routes per month across all years. Each run overwrites three tables in `output_dir`: `flights`
    (valid flights, partitioned by month), `quarantine` (malformed lines) and `reports`.
    """
    with cached(read_flight_files(spark, input_dir)) as parsed:
        write_parquet(ingest.rejected_lines(parsed), f"{output_dir}/quarantine")
        valid_flights = ingest.valid_flights(parsed).drop("file_name")
        flights = export_by_month(valid_flights, f"{output_dir}/flights")

    with cached(
        reports.aggregate_flight_totals(flights, "month", *reports.ROUTE)
    ) as monthly:
        report = union_with_labels(
            "report",
            dest_delay=reports.get_avg_delay_for_dest(monthly, hub),
            top_routes=reports.get_busiest_routes(monthly),
            monthly_routes=reports.get_busiest_routes_per_group(monthly, ["month"]),
        ).select(
            "report", "month", *reports.ROUTE, "total_vuelos", "avg_arr_delay", "rank"
        )
        return write_and_read_back(report, f"{output_dir}/reports")


def quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the malformed input lines and read it back."""
    return write_and_read_back(
        ingest.rejected_lines(ingest.parse_lines(lines)), output_dir
    )


def export_by_month(flights: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with flights in compacted month partitions and read them back."""
    return write_and_read_back(flights, output_dir, ["month"])


class FlightHistory:
    """Append-only flight history that ingests each delivered file exactly once.

    Each batch writes its flights and rejected lines to new directories, leaving existing data
    untouched. It then commits by recording its file names in the ledger. An uncommitted batch is
    invisible to readers and is overwritten by the next batch.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._flights = AppendTable(
            spark,
            f"{base_dir}/flights",
            SCHEMAS["flights"],
            partition_by=["year", "month"],
        )
        self._quarantine = AppendTable(
            spark, f"{base_dir}/quarantine", ingest.QUARANTINE_SCHEMA
        )
        self._ledger = AppendTable(
            spark, f"{base_dir}/loaded_files", "file_name string"
        )

    def start_from(self, flights: DataFrame) -> None:
        """Seed the history with an initial batch. No-op if a batch has already been committed."""
        if self._ledger.last_batch() < 0:
            self._store(flights, self.quarantine(), [])

    def load_new_files(self, input_dir: str, files_per_load: int = 10_000) -> int:
        """Ingest the files in `input_dir` whose names are not in the ledger and return their count.

        A large backlog is processed in batches of at most `files_per_load` files.
        """
        n_loaded = 0
        while True:
            pending = list_files(self._spark, input_dir).subtract(self.loaded_files())
            names = [
                row.file_name
                for row in pending.orderBy("file_name").take(files_per_load)
            ]
            if names:
                lines = read_lines(self._spark, input_dir, names=names)
                with cached(ingest.parse_lines(lines)) as parsed:
                    self._store(
                        ingest.valid_flights(parsed),
                        ingest.rejected_lines(parsed),
                        names,
                    )
            n_loaded += len(names)
            if len(names) < files_per_load:
                return n_loaded

    def flights(self) -> DataFrame:
        """Return all committed flights. Filters on `year` and `month` use partition pruning."""
        return self._flights.read(through=self._ledger.last_batch())

    def monthly_totals(self) -> DataFrame:
        """Return control totals for the committed flights per calendar month."""
        return reports.aggregate_flight_totals(self.flights(), "year", "month")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines from the loaded files."""
        return self._quarantine.read(through=self._ledger.last_batch())

    def loaded_files(self) -> DataFrame:
        """Return the `file_name` of each loaded file."""
        return self._ledger.read()

    def _store(
        self, flights: DataFrame, rejected: DataFrame, file_names: list[str]
    ) -> None:
        batch_id = self._ledger.last_batch() + 1
        self._flights.write(batch_id, flights)
        self._quarantine.write(batch_id, rejected)
        manifest = pa.table({"file_name": pa.array(file_names, pa.string())})
        self._ledger.write(batch_id, self._spark.createDataFrame(manifest).coalesce(1))
