"""Parquet output."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_PART_FILE = r"part-\d+-[0-9a-f-]{36}[.-]c\d+(?:\.\w+)?\.parquet"
_OUTPUT_FILE = rf"(?:{_SUCCESS_MARKER}|_metadata|_common_metadata|{_PART_FILE})"
_SPARK_FILE_PATTERN = re.compile(rf"{_OUTPUT_FILE}|\.{_OUTPUT_FILE}\.crc")
_STAGING_DIR_PATTERN = re.compile(r"_temporary|\.spark-staging-[0-9a-f-]{36}")
_PARTITION_DIR_PATTERN = re.compile(r"\w+=.*")
# Recovery depends on both options, so set them on every write regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the dataset at `path`, partitioned by the `partition_by` columns.

    Rows are rebalanced on those columns first. A small partition becomes one file rather than one
    per task, and a skewed partition is split across tasks, which `repartition` would not do.

    Raises `FileExistsError` if the directory contains anything other than Spark's Parquet output.
    """
    root, fs = _resolve_hadoop_path(df.sparkSession, path)
    if fs.exists(root) and (
        unexpected_entry := next(_find_unexpected_entries(fs, root), None)
    ):
        raise FileExistsError(
            f"Not replacing {path}, which also holds {unexpected_entry}"
        )
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
        path, mode="overwrite"
    )


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` with `write_parquet` and read it back, preserving column types and order."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def list_completed_writes(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories of `folder` that have a success marker."""
    markers = glob(spark, f"{folder}/*/{_SUCCESS_MARKER}")
    return sorted(marker.getParent().getName() for marker in markers)


def glob(spark: SparkSession, pattern: str) -> Iterator:
    """Return the Hadoop paths matching `pattern`, using the file system it specifies."""
    path, fs = _resolve_hadoop_path(spark, pattern)
    return (status.getPath() for status in fs.globStatus(path) or [])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `Path` and its `FileSystem`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _find_unexpected_entries(fs, folder) -> Iterator[str]:
    """Yield the names of entries in `folder` or its partitions not created by a Parquet write."""
    for status in fs.listStatus(folder):
        entry = status.getPath()
        name = entry.getName()
        is_dir = status.isDirectory()
        if is_dir and _PARTITION_DIR_PATTERN.fullmatch(name):
            yield from _find_unexpected_entries(fs, entry)
        elif not (_STAGING_DIR_PATTERN if is_dir else _SPARK_FILE_PATTERN).fullmatch(
            name
        ):
            yield name
