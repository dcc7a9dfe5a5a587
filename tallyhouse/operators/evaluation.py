"""Control the parallelism and recomputation of expensive per-row work."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown through `withColumn` inlines the column's expression at every reference in
    the filter. Wrapping the expressions in a generator prevents this.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(values)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it would leave at least half the cores idle.

    One highly compressed split can hold minutes of per-row work. Large scans are returned as is.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.select().rdd.getNumPartitions()
    return df.repartition(parallelism) if 2 * n_partitions <= parallelism else df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist `rows` for multiple writes. Blocks are recomputed on executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
