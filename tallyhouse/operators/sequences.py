"""Operators on the ordered rows of each key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    max_by,
    struct,
)

from tallyhouse.functions.dates import epoch_micros, periods_since_epoch
from tallyhouse.operators.hot_groups import CONTEXT, RANGE, HotGroups


def keep_max_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return one row per group: the maximum by `order_by`, with nulls sorting lowest.

    This is an aggregation, so each task shuffles only one row per group.
    """
    value_cols = [name for name in df.columns if name not in by]
    max_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return df.groupBy(*by).agg(max_row).select(*by, "_winner.*").select(*df.columns)


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    tiebreaker_col: str,
    carry: Sequence[str],
) -> DataFrame:
    """Add `previous`: the `carry` columns of the key's previous row, or null for its first row.

    Rows are ordered by `time_col` (`timestamp_ntz`), then by `tiebreaker_col` (a unique integer).
    Equivalent to `lag`, but avoids sorting a hot key in one task: `lag` runs within each time
    range, and the first row of a range gets its values from the last row of the previous range.
    """
    payload = struct(*carry)

    def get_previous_range_last_row(window: WindowSpec) -> Column:
        return lag(max_by(payload, struct(time_col, tiebreaker_col))).over(window)

    sort_key = array(epoch_micros(col(time_col)), tiebreaker_col)
    range_window = Window.partitionBy(*by, RANGE).orderBy(time_col, tiebreaker_col)
    previous = coalesce(lag(payload).over(range_window), CONTEXT).alias("previous")
    return (
        HotGroups(df)
        .cut(by, sort_key, get_previous_range_last_row)
        .select(*df.columns, previous)
    )


def merge_spans(spans: DataFrame, by: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge each key's spans `(start, end, count)` that overlap or are at most `max_gap` apart.

    Spans starting in the same time bucket of length `max_gap` always merge, so they are
    pre-aggregated. Even a hot key then has at most one row per bucket left to sort.
    """
    agg_exprs = [F.min("start").alias("start"), F.max("end").alias("end")]
    agg_exprs.append(F.sum("count").alias("count"))
    time_bucket = periods_since_epoch(col("start"), max_gap)
    bucketed_spans = spans.groupBy(*by, time_bucket.alias("_stretch")).agg(*agg_exprs)

    window = Window.partitionBy(*by).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_spans.withColumn(
            "_opens_run", col("start") > previous_max_end + lit(max_gap)
        )
        .withColumn("_run", count_if("_opens_run").over(window))
        .groupBy(*by, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
