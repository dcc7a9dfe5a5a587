"""Streaming jobs for fetched pages. Late-arriving pages are always accepted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.urls import url_origin
from tallyhouse.operators.sequences import keep_max_per_group, merge_spans
from tallyhouse.plans.prices.extraction import extract_prices
from tallyhouse.plans.prices.jobs import response_error
from tallyhouse.plans.prices.robots import build_site_policies, with_robots_verdicts
from tallyhouse.scratch import write_scratch_table
from tallyhouse.streaming.job import UpsertJob


class LatestPrices(UpsertJob):
    """Maintain the latest fetched price for each URL. Failed fetches never overwrite a price."""

    schema = (
        "url string, page_id bigint, fetched_at timestamp_ntz, tier int, price double, "
        "allowed boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, robots_df: DataFrame):
        super().__init__(spark, folder)
        self._policies = write_scratch_table(build_site_policies(robots_df), "policies")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return extract_prices(stream_df.filter(response_error().isNull())).dropna(
            subset="price"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(
            with_robots_verdicts(self.combine(batch_df), self._policies), batch_id
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return keep_max_per_group(df, ["url"], ["fetched_at", "page_id"])

    def read(self) -> DataFrame:
        """Return one row for each URL that has ever had a price."""
        return self.table.read()


class SiteOutages(UpsertJob):
    """Sessionize failed fetches by site. A late failure can extend a session or merge two."""

    gap = timedelta(minutes=60)
    schema = "origin string, start timestamp_ntz, end timestamp_ntz, count bigint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        status = col("status")
        fetched_at = col("fetched_at")
        failures_df = stream_df.filter(
            status.isNull() | (status == 429) | status.between(500, 599)
        )
        spans_df = failures_df.select(
            url_origin(col("url")), fetched_at, fetched_at, lit(1)
        )
        return spans_df.toDF("origin", "start", "end", "count").dropna(subset="origin")

    def combine(self, df: DataFrame) -> DataFrame:
        return merge_spans(df, ["origin"], self.gap)

    def read(self, min_failures: int = 2) -> DataFrame:
        """Return outages, defined as sessions with at least `min_failures` failed fetches."""
        sessions_df = self.table.read().toDF(
            "origin", "started_at", "ended_at", "n_failures"
        )
        return sessions_df.filter(col("n_failures") >= min_failures)
