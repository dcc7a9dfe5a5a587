"""Stateful streaming operators that do not depend on processing time."""

from collections.abc import Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_set,
    lit,
    struct,
    timestamp_micros,
)

from tallyhouse.functions.dates import epoch_micros


def deduplicate_stream(
    stream_df: DataFrame, key: str, arrival_col: str, retention: timedelta
) -> DataFrame:
    """Deduplicate on `key`, keeping each key in state until `arrival_col` advances by `retention`."""
    return (
        stream_df.withColumn(
            "_instant", timestamp_micros(epoch_micros(col(arrival_col)))
        )
        .withWatermark("_instant", f"{retention.total_seconds():.0f} seconds")
        .dropDuplicatesWithinWatermark([key])
        .select(*stream_df.columns)
    )


def aggregate_arrivals(
    stream_df: DataFrame, group_by: Sequence[str], value: Column
) -> DataFrame:
    """Collect the distinct `(batch, value)` pairs seen so far for each key into `arrivals`.

    In update mode, each batch emits only the keys it contains. Partial aggregation combines
    duplicates and hot keys before the shuffle.
    """
    batch_id_udf = arrow_udf(_get_batch_id, "bigint").asNondeterministic()
    arrivals = collect_set(struct("batch", value.alias("value"))).alias("arrivals")
    return (
        stream_df.withColumn("batch", batch_id_udf(lit(True)))
        .groupBy(*group_by)
        .agg(arrivals)
    )


def max_before_batch(batch_id: int) -> Column:
    """Return the maximum value in `arrivals` from batches before `batch_id`."""
    return array_max(
        F.filter("arrivals", lambda arrival: arrival["batch"] < batch_id)["value"]
    )


def _get_batch_id(rows: pa.Array) -> pa.Array:
    """Return the batch ID for each row, from a task property that Spark also sets on replay."""
    return pa.repeat(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), len(rows)
    )
