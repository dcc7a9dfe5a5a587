"""Top-N and full rankings. A measure must be numeric or a string, and neither null nor NaN."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyhouse.operators.hot_groups import CONTEXT, RANGE, HotGroups


class Ranking(NamedTuple):
    """Specification of a rank column `name`, ordered by `measure` and partitioned by `by`."""

    measure: str
    name: str = "rank"
    by: Sequence[str] = ()
    ascending: bool = False


def top_n(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per group with a 1-based `rank`. `order_by` should break all ties.

    Spark limits each group to `n` rows per task before the shuffle, so hot groups cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(col("rank") <= n)


def top_with_ties(df: DataFrame, by: Sequence[str], measure: str, k: int) -> DataFrame:
    """Return rows with `rank` at most `k` by descending measure; ties can yield more than `k` rows.

    Each task first prunes rows whose rank within its partition exceeds `k`. Ties can still leave
    any number of rows, so the remaining candidates are ranked by `with_rank`.
    """
    local_rank = F.rank().over(Window.partitionBy("_task", *by).orderBy(desc(measure)))
    candidates = (
        df.withColumn("_task", spark_partition_id())
        .withColumn("rank", local_rank)
        .filter(col("rank") <= k)
        .select(*df.columns)
    )
    top_rows = with_rank(candidates, measure, by=by).filter(col("rank") <= k)
    return top_rows.withColumn("rank", col("rank").cast("int"))


def with_rank(
    df: DataFrame,
    measure: str,
    name: str = "rank",
    by: Sequence[str] = (),
    ascending: bool = False,
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows sorting strictly before it.

    A `rank` window would sort a hot group, or the whole table, in one task. Instead, its ranges are
    ranked in parallel and offset by the row count of the preceding ranges. All rows in a
    single-value range tie, so they can be salted across tasks.
    """
    return with_ranks(df, Ranking(measure, name, by, ascending))


def with_ranks(df: DataFrame, *rankings: Ranking) -> DataFrame:
    """Add several rank columns from a single checkpoint. See `with_rank`.

    Consecutive rankings with the same grouping keys also share a shuffle, unless a group is hot.
    """
    # Checkpoint the ids so that a retried task sends each row to the same partition.
    groups = HotGroups(df.withColumn("_id", monotonically_increasing_id()))
    ranked = groups.rows
    for ranking in rankings:
        ranked = _apply_ranking(groups, ranked, ranking)
    return ranked.select(*df.columns, *[ranking.name for ranking in rankings])


def _apply_ranking(groups: HotGroups, df: DataFrame, ranking: Ranking) -> DataFrame:
    measure, name, by, ascending = ranking
    sort_order = asc if ascending else desc

    def count_preceding_rows(window: WindowSpec) -> Column:
        preceding = window.orderBy(sort_order(RANGE)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.sum(count("*")).over(preceding)

    with_ranges = groups.cut(by, col(measure), count_preceding_rows, extended=df)
    salt = when(col(RANGE) % 2 == 1, col("_id"))
    range_window = Window.partitionBy(*by, RANGE, salt).orderBy(sort_order(measure))
    rank = F.rank().over(range_window) + coalesce(CONTEXT, lit(0)).cast("bigint")
    return with_ranges.select(*df.columns, rank.alias(name))
