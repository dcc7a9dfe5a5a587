"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The tables written since the innermost `releases_scratch` operator began.
_owned_table_paths: ContextVar[list[str]] = ContextVar("own_tables")


def get_app_checkpoint_dir(spark: SparkSession) -> str:
    """This application's place in `spark.checkpoint.dir`. Only local sessions may omit that."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="tallyhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return f"{root}/{context.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{get_app_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute the rows once and cut their lineage."""
    get_app_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """`checkpoint` the rows, and compute some aggregates of them in the same pass."""
    observation = Observation()
    named = [figure.alias(name) for name, figure in figures.items()]
    return checkpoint(rows.observe(observation, *named)), observation.get


def write_scratch_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Like `checkpoint`, but as Parquet: readers prune columns, and Spark knows the true size."""
    return _stored_at(new_scratch_path(rows.sparkSession, purpose), rows)


def write_scratch_table_with_count(
    rows: DataFrame, purpose: str
) -> tuple[DataFrame, int]:
    """A `scratch_table`, and its number of rows, counted while they are written."""
    observation = Observation()
    table = write_scratch_table(
        rows.observe(observation, count("*").alias("n")), purpose
    )
    return table, observation.get["n"]


class IterationCheckpointer:
    """The scratch tables of a loop in which each step reads only the table of the step before.

    Storing a step removes the table that this object made for the one before it.
    """

    def __init__(self, purpose: str):
        self._purpose, self._last_path = purpose, None

    def store(self, rows: DataFrame) -> DataFrame:
        """The rows as a `scratch_table`, valid until the next call."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, self._purpose)
        table = _stored_at(path, rows)
        if self._last_path:
            _delete_scratch_table(spark, self._last_path)
        self._last_path = path
        return table


def releases_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have an operator store its result, and then remove the scratch tables that it wrote."""

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        outer = _owned_table_paths.set(paths := [])
        try:
            rows = operator(*args, **kwargs)
        finally:
            _owned_table_paths.reset(outer)
        result = write_scratch_table(rows, operator.__name__)
        for path in paths:
            _delete_scratch_table(rows.sparkSession, path)
        return result

    return run


def _delete_scratch_table(spark: SparkSession, own_table: str) -> None:
    """Only ever given a fresh `scratch_folder` that this module has written itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(own_table)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _stored_at(path: str, rows: DataFrame) -> DataFrame:
    # Nothing reads the write's shuffle files again, so Spark may drop them at once. Otherwise they
    # pile up on the executors' disks until a garbage collection happens to release them.
    spark = rows.sparkSession
    before = spark.conf.get(_DROP_SHUFFLE_FILES)
    spark.conf.set(_DROP_SHUFFLE_FILES, True)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLE_FILES, before)
    _owned_table_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)
