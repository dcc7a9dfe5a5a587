"""Streaming jobs for price quotes, which arrive in `received_at` order.

Lateness is determined by a quote's own `seen_at` and `received_at`, independently of other records,
so results do not depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions.dates import start_of_hour
from tallyhouse.operators.sequences import keep_max_per_group, with_previous
from tallyhouse.plans.prices.quotes import parse_valid_quotes
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.stored import AppendTable, MergeTable
from tallyhouse.streaming.job import StreamJob, UpsertJob
from tallyhouse.streaming.state import deduplicate_stream

MAX_DELAY = timedelta(hours=24)

_ASSET_SITE_KEY = ("asset", "origin")
_ORDER_COLUMNS = ("seen_at", "quote_id")
_QUOTE_SCHEMA = (
    "quote_id bigint, asset string, origin string, seen_at timestamp_ntz, price double"
)
_RECEIVED_QUOTE_SCHEMA = f"{_QUOTE_SCHEMA}, received_at timestamp_ntz"
_TICK_TYPE = "struct<seen_at: timestamp_ntz, quote_id: bigint, price: double>"


def drop_late_quotes(quotes_df: DataFrame) -> DataFrame:
    """Return quotes with a valid price that were received at most `MAX_DELAY` after `seen_at`."""
    return parse_valid_quotes(
        quotes_df.filter(col("received_at") <= col("seen_at") + lit(MAX_DELAY))
    )


class PriceBars(UpsertJob):
    """Maintain hourly OHLC bars per asset. A bar is available as soon as it has one quote."""

    schema = (
        f"asset string, hour_start timestamp_ntz, first {_TICK_TYPE}, last {_TICK_TYPE}, "
        "high_price double, low_price double, n_quotes bigint"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Duplicates share an arrival time, so IDs can be evicted as the watermark passes it.
        deduped_df = deduplicate_stream(
            drop_late_quotes(stream_df), "quote_id", "received_at", MAX_DELAY
        )
        tick = struct(*_ORDER_COLUMNS, "price")
        price = col("price")
        return deduped_df.withColumns(
            {
                "hour_start": start_of_hour(col("seen_at")),
                "first": tick,
                "last": tick,
                "high_price": price,
                "low_price": price,
                "n_quotes": lit(1),
            }
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("asset", "hour_start").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.sum("n_quotes").alias("n_quotes"),
        )

    def read(self) -> DataFrame:
        """Return the current OHLC bars."""
        return self.table.read().select(
            "asset",
            "hour_start",
            col("first.price").alias("open_price"),
            "high_price",
            "low_price",
            col("last.price").alias("close_price"),
            "n_quotes",
        )


class PriceAlerts(StreamJob):
    """Alert when a site's asset price moves by at least `threshold` relative to its previous quote.

    Quotes are evaluated in event-time (`seen_at`) order. Each is buffered until the latest arrival
    time is more than `MAX_DELAY` past it, when no earlier quote can still arrive, so its alert is
    written once and never retracted. Every batch rewrites the pending quotes, so use a trigger
    interval on the order of minutes.
    """

    threshold = 0.1

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        alert_schema = f"{_QUOTE_SCHEMA}, previous_price double, change double"
        self._alerts = AppendTable(spark, f"{folder}/alerts", alert_schema)
        self._closing_alerts = AppendTable(
            spark, f"{folder}/closing_alerts", alert_schema
        )
        self._waiting = AppendTable(spark, f"{folder}/waiting", _RECEIVED_QUOTE_SCHEMA)
        self._last_settled = MergeTable(
            spark,
            f"{folder}/last_settled",
            _QUOTE_SCHEMA,
            lambda df: keep_max_per_group(df, _ASSET_SITE_KEY, _ORDER_COLUMNS),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_late_quotes(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Finalized quotes are merged last. Until that commits, a retry rewrites the same rows.
        if self._last_settled.has_merged(batch_id):
            return
        # A duplicate has the same arrival time as its original, so the original is still pending.
        quotes_df = checkpoint(
            self._waiting.read_batch(batch_id - 1).unionByName(batch_df).distinct()
        )
        watermark = quotes_df.agg(F.max("received_at") - lit(MAX_DELAY)).scalar()
        finalized_df = quotes_df.filter(col("seen_at") < watermark)
        self._alerts.write(batch_id, self._alerts_for(finalized_df))
        self._waiting.write(batch_id, quotes_df.filter(col("seen_at") >= watermark))
        self._last_settled.merge(batch_id, finalized_df)

    def close(self) -> None:
        """Flush alerts for the quotes still pending at the end of the feed.

        If the feed resumes, `read` excludes these alerts and the quotes are re-evaluated.
        """
        batch_id = self._waiting.last_batch()
        if batch_id >= 0 and not self._last_settled.has_merged(batch_id):
            raise RuntimeError(
                "The last batch was interrupted. Catch up before closing."
            )
        if batch_id > self._closing_alerts.last_batch():
            self._closing_alerts.write(
                batch_id, self._alerts_for(self._waiting.read_batch(batch_id))
            )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        closing_batch_id = self._closing_alerts.last_batch()
        if closing_batch_id < self._alerts.last_batch():
            return self._alerts.read()
        return self._alerts.read().unionByName(
            self._closing_alerts.read_batch(closing_batch_id)
        )

    def _alerts_for(self, quotes_df: DataFrame) -> DataFrame:
        last_finalized_df = self._last_settled.read(
            matching=quotes_df.select(*_ASSET_SITE_KEY).distinct()
        )
        timeline_df = last_finalized_df.unionByName(quotes_df, allowMissingColumns=True)
        is_new = col("received_at").isNotNull()
        previous_price = col("previous.price")
        relative_change = (col("price") - previous_price) / previous_price
        return (
            with_previous(
                timeline_df, _ASSET_SITE_KEY, *_ORDER_COLUMNS, carry=["price"]
            )
            .withColumns({"previous_price": previous_price, "change": relative_change})
            .filter(is_new & (F.abs("change") >= self.threshold))
        )
