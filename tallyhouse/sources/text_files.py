"""Readers that load directories of text files as `(file_name, line_no, line)` DataFrames.

Archived deliveries have the same schema, so every parser works on both.

Spark ignores files whose names start with `_` or `.`, and cannot open names containing a colon.
Such files must be delivered under the name from `escape_file_name`; readers restore the original.
"""

import re
import warnings
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    when,
    xxhash64,
)

from tallyhouse.functions.urls import percent_decode
from tallyhouse.sources.parquet import glob
from tallyhouse.sources.tables import STREAM_OPTIONS

_LINE_END = r"\r\n?|\n"
_ESCAPES = "25|2E|2F|3A|5F"
_NEEDS_ESCAPE = re.compile(rf"^[_.]|[:/]|%(?={_ESCAPES})|(?<=\._COPYING)_\Z")
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_temporary|_spark_metadata|\..*\.crc")


def escape_file_name(name: str) -> str:
    """Percent-encode the characters in a file name that would stop Spark reading it correctly."""
    return _NEEDS_ESCAPE.sub(lambda match: f"%{ord(match[0]):02X}", name)


def read_lines(
    spark: SparkSession,
    folder: str,
    prefix: str = "",
    suffix: str = "",
    names: Collection[str] | None = None,
) -> DataFrame:
    """Read the lines of the files in `folder` that match a case-sensitive prefix and suffix.

    `names` restricts the selection further; other files are not opened. Large files are read in
    parallel splits. `line_no` is exact in a file's first split, which holds headers and preambles.
    Later splits are numbered from their byte offset, so line numbers stay ordered but have gaps.

    Raises `FileNotFoundError` if a prefix or suffix is given and no file matches. Warns about
    matching files that Spark ignores as hidden.
    """
    _warn_of_hidden_files(spark, folder, prefix, suffix)
    pattern = f"{escape_glob(escape_file_name(prefix))}*{escape_glob(suffix)}"
    raw_df = spark.read.text(folder, pathGlobFilter=pattern)
    if (prefix or suffix) and not raw_df.inputFiles():
        raise FileNotFoundError(f"No file named {prefix}*{suffix} in {folder}")
    if names is not None:
        raw_df = raw_df.filter(_decoded_file_name().isin(list(names)))
    return _add_line_numbers(raw_df)


def read_line_ranges(
    spark: SparkSession, folder: str, prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Read files that were written in parallel as line ranges, with the schema of `read_lines`.

    Each range is one text file in `file_name=<name>/lines_before=<count>` and is read whole, so
    every `line_no` is exact. Ranges of non-matching files are not opened. Raises
    `FileNotFoundError` if no file matches.
    """
    if next(glob(spark, f"{folder}/file_name=*"), None) is not None:
        reader = spark.read.schema(
            "value string, file_name string, lines_before bigint"
        )
        name = col("file_name")
        name_matches = name.startswith(prefix) & name.endswith(suffix)
        ranges_df = reader.text(folder, wholetext=True).filter(name_matches)
        if not ranges_df.isEmpty():
            without_bom = when(
                col("lines_before") == 0, regexp_replace("value", "^\ufeff", "")
            )
            text = regexp_replace(
                coalesce(without_bom, "value"), rf"(?:{_LINE_END})\z", ""
            )
            lines_df = ranges_df.select(
                name, "lines_before", posexplode(split(text, _LINE_END))
            )
            return lines_df.selectExpr(
                "file_name", "lines_before + pos + 1 AS line_no", "col AS line"
            )
    raise FileNotFoundError(f"No file named {prefix}*{suffix} in {folder}")


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the lines of files as they arrive in `folder`, with the schema of `read_lines`."""
    _warn_of_hidden_files(spark, folder)
    return _add_line_numbers(
        spark.readStream.options(**STREAM_OPTIONS | options).text(folder)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of every file in `folder` without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(_decoded_file_name().alias("file_name"))
    )


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


def _warn_of_hidden_files(
    spark: SparkSession, folder: str, prefix: str = "", suffix: str = ""
) -> None:
    """Warn about hidden files instead of raising, since they are often in-progress uploads."""
    for name in (path.getName() for path in glob(spark, f"{folder}/[_.]*")):
        if (
            name.startswith(prefix)
            and name.endswith(suffix)
            and not _METADATA_FILE_PATTERN.fullmatch(name)
        ):
            warnings.warn(
                f"{name} in {folder} is not read unless it is named {escape_file_name(name)}."
            )


def _decoded_file_name() -> Column:
    """Return the original file name by decoding Spark's escapes, then `escape_file_name`'s."""
    encoded_name = col("_metadata.file_name")
    name = percent_decode(encoded_name)
    for char in "_.:/%":
        name = replace(name, lit(f"%{ord(char):02X}"), lit(char))
    return when(encoded_name.contains("%"), name).otherwise(encoded_name)


def _add_line_numbers(raw_df: DataFrame) -> DataFrame:
    """Add file names and line numbers to a text scan without a shuffle.

    Spark's text source has no row index, and a window would shuffle all the text to compute one.
    Numbering rows within the scan task only sends one integer per line to Python.
    """
    offset = col("_metadata.file_block_start")
    # Mark the UDF nondeterministic so that filters are not pushed below the row numbering.
    row_number_udf = arrow_udf(_number_rows_in_split, "bigint").asNondeterministic()
    return raw_df.select(
        _decoded_file_name().alias("file_name"),
        (offset + (offset > 0).cast("int")).alias("lines_before"),
        row_number_udf(xxhash64("_metadata.file_path", offset)).alias("position"),
        col("value").alias("line"),
    ).select(
        "file_name", (col("lines_before") + col("position")).alias("line_no"), "line"
    )


def _number_rows_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Number consecutive rows with the same split ID from 1. A split may span Arrow batches."""
    last_split_id, last_position = None, 0
    for batch in batches:
        split_ids = batch.to_numpy()
        index = np.arange(len(split_ids))
        run_start = np.maximum.accumulate(
            np.where(split_ids != np.roll(split_ids, 1), index, 0)
        )
        positions = index - run_start + 1
        if split_ids[0] == last_split_id:
            positions[run_start == 0] += last_position
        last_split_id = split_ids[-1]
        last_position = positions[-1]
        yield pa.array(positions)
