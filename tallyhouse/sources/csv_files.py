"""CSV parsing with a declared or inferred schema."""

from collections.abc import Callable, Collection
from functools import reduce
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lead,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    regexp_count,
    size,
    struct,
    substring,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.functions.csv import csv_fields
from tallyhouse.functions.dates import iso_date
from tallyhouse.functions.numbers import parse_int, parse_number
from tallyhouse.functions.text import empty_as_null
from tallyhouse.operators.evaluation import evaluate_once
from tallyhouse.sources.text_files import escape_glob

_OPEN_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)
_VALID_QUOTING = rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|[^,"]*+)(?:,|\z))*+\z'

_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": empty_as_null,
    "integer": parse_int,
    "double": parse_number,
    "date": iso_date,
}


def parse_records(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each `line` by position into the schema's string, int, double and date columns.

    Empty and unparseable fields become null. A malformed line gets a `reason`: `too_few_fields`,
    `too_many_fields`, or `bad_<type>` with the first invalid column in `bad_column`.

    Spark's permissive CSV mode validates only the columns a query reads, so the same line can be
    valid in one report and corrupt in another. This function always validates every field.
    """
    types = {
        field.name: field.dataType.typeName() for field in StructType.fromDDL(schema)
    }
    raw_values = {name: get("_fields", index) for index, name in enumerate(types)}
    split_df = evaluate_once(lines_df, _fields=csv_fields(col("line")))
    typed_df = evaluate_once(
        split_df, **{name: _PARSERS[types[name]](raw_values[name]) for name in types}
    )

    field_count_diff = size("_fields") - len(types)
    invalid_columns = [
        when(col(name).isNull() & (raw != ""), name) for name, raw in raw_values.items()
    ]
    error_codes = [f"bad_{type_name}" for type_name in types.values()]
    reason_by_column = map_from_arrays(lit(list(types)), lit(error_codes))
    reason = (
        when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .otherwise(reason_by_column[col("bad_column")])
    )
    validated_df = typed_df.withColumn(
        "bad_column", when(field_count_diff == 0, coalesce(*invalid_columns))
    )
    return validated_df.withColumn("reason", reason).drop("_fields")


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    text_columns: Collection[str] = (),
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files, taking column names from the headers and inferring types from all values.

    Integers are always 64-bit, so that a column's type does not change as its values grow.
    `text_columns` remain strings even if all their values look like numbers or dates.

    Files are read in parallel splits unless a quoted field contains a line break. An initial scan
    detects these multiline files and raises `ValueError` for an unclosed quote, which would consume
    the following rows. Set `multi_line` to skip the scan and use one mode for all files.
    """
    paths_by_mode = (
        _group_paths_by_multiline(spark, path)
        if multi_line is None
        else {multi_line: [path]}
    )

    def read_groups(**options) -> list[DataFrame]:
        options |= {"header": True, "escape": '"'}
        return [
            spark.read.csv(files, multiLine=mode, **options)
            for mode, files in paths_by_mode.items()
        ]

    def merge_fields(*fields: StructField) -> StructField:
        types = {
            LongType() if field.dataType == IntegerType() else field.dataType
            for field in fields
        }
        if types == {LongType(), DoubleType()}:
            types = {DoubleType()}
        is_string = fields[0].name in text_columns or len(types) > 1
        return StructField(fields[0].name, StringType() if is_string else types.pop())

    schema = StructType(
        list(map(merge_fields, *[df.schema for df in read_groups(inferSchema=True)]))
    )
    return reduce(lambda acc, df: acc.union(df), read_groups(schema=schema))


def _group_paths_by_multiline(spark: SparkSession, path: str) -> dict[bool, list[str]]:
    """Group the files under `path` by whether they contain a multiline quoted field."""
    raw_df = spark.read.text(path)
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        "value",
    )
    quoted_df = lines_df.filter(col("value").contains('"'))
    open_quote_df = (
        quoted_df.filter(col("value").rlike(_ENDS_INSIDE_QUOTES))
        .select("file")
        .distinct()
    )
    multiline_files = [row.file for row in open_quote_df.collect()]
    if not multiline_files:
        return {False: [path]}
    _validate_quoting(quoted_df.filter(col("file").isin(multiline_files)))
    paths_by_mode = {}
    multiline_files = set(map(_uri_to_path, multiline_files))
    for file in raw_df.inputFiles():
        paths_by_mode.setdefault(_uri_to_path(file) in multiline_files, []).append(
            escape_glob(unquote(file))
        )
    return paths_by_mode


def _uri_to_path(address: str) -> str:
    return unquote(urlsplit(address).path)


def _validate_quoting(lines_df: DataFrame) -> None:
    """Raise `ValueError` for a misplaced or unclosed quote in `(file, split, place, value)` rows.

    Each split is validated independently for both possible starting states: outside and inside
    quotes. Cumulative quote counts then determine which applies, so no task needs a whole file.
    """
    n_quotes = regexp_count("value", lit('"'))
    quote = lit('"')
    split_window = Window.partitionBy("file", "split").orderBy("place")
    line = struct("place", substring("value", 1, 80).alias("text"))

    def first_invalid_line(initial_count: int) -> Column:
        running_count = col("so_far") + initial_count
        opening, closing = (
            when(n % 2 == 1, quote) for n in (running_count - n_quotes, running_count)
        )
        return F.min(
            when(~concat_ws("", opening, "value", closing).rlike(_VALID_QUOTING), line)
        )

    splits_df = (
        lines_df.withColumn("so_far", F.sum(n_quotes).over(split_window))
        .groupBy("file", "split")
        .agg(F.max("so_far"), first_invalid_line(0), first_invalid_line(1), F.max(line))
        .toDF("file", "split", "n_quotes", "if_outside", "if_inside", "last_line")
    )
    file_window = Window.partitionBy("file").orderBy("split")
    cumulative_quotes = F.sum("n_quotes").over(file_window)
    starts_in_quotes = (cumulative_quotes - col("n_quotes")) % 2 == 1
    unclosed_at_eof = (cumulative_quotes % 2 == 1) & lead("split").over(
        file_window
    ).isNull()
    misquoted_line = when(starts_in_quotes, col("if_inside")).otherwise(
        col("if_outside")
    )
    error_line = coalesce(misquoted_line, when(unclosed_at_eof, col("last_line")))[
        "text"
    ]
    errors_df = splits_df.withColumn("line", error_line).filter("line IS NOT NULL")
    if error := errors_df.orderBy("file", "split").first():
        raise ValueError(
            f"A quote in {error.file} does not close, at or before the line {error.line!r}. "
            "Mend the file, or read it line by line with multi_line=False."
        )
