"""Parsers for raw CSV sheets, given as `(file_name, line_no, line)` rows.

A sheet has a preamble, a header, and one row per country. Column names, column order and year
ranges vary between sheets, so each file's header is treated as data: it is mapped to column indexes
and joined to the file's rows. This lets a single job load any number of layouts.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.csv import csv_fields
from tallyhouse.functions.dates import iso_date
from tallyhouse.functions.numbers import parse_number
from tallyhouse.functions.series import point
from tallyhouse.functions.text import empty_as_null, is_blank, snake_case
from tallyhouse.operators.evaluation import evaluate_once
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint_with_metrics

# File name prefix and suffix of the health expenditure sheets.
PREFIX, SUFFIX = "API_SH.XPD.CHEX", ".csv"
PREAMBLE_LINES, RELEASE_LINE = 4, 3
RENAMED_HEADERS = {"country_name": "country"}
PANEL_IDS = ("country", "country_code", "indicator_name", "indicator_code")
PANEL_YEARS = range(1995, 2025)

_ID_HEADERS = ("indicator_code", "country_name", "country_code")
_YEAR_HEADER = r"^[0-9]+\z"
_MAX_BROADCAST_ENTRIES = 500_000
_MAX_COLUMNS = 10_000


def filter_sheet_files(
    lines: DataFrame, prefix: str = PREFIX, suffix: str = SUFFIX
) -> DataFrame:
    """Filter lines by file name prefix and suffix (case-sensitive)."""
    file_name = col("file_name")
    return lines.filter(file_name.startswith(prefix) & file_name.endswith(suffix))


def parse_sheet_series(
    lines: DataFrame, preamble_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Parse each sheet row into `file_name`, the file's `released` date, ID columns and `series`.

    Columns are resolved by normalized name, using the first occurrence of a duplicate. Empty or
    missing IDs become null, as do values that are empty, missing from a truncated row or not a
    finite number.
    """
    year_headers = F.filter(
        array_distinct("names"), lambda name: name.rlike(_YEAR_HEADER)
    )
    year_positions = transform(
        year_headers,
        lambda name: struct(
            name.try_cast("int").alias("year"), _header_index(name).alias("at")
        ),
    )
    layouts = _parse_sheet_metadata(lines, preamble_lines).withColumns(
        {"ids_at": _header_indexes(_ID_HEADERS), "years": sort_array(year_positions)}
    )
    id_cols = _extract_text_columns(
        [RENAMED_HEADERS.get(header, header) for header in _ID_HEADERS], "ids_at"
    )
    series = transform(
        "years",
        lambda entry: point(entry["year"], parse_number(get("fields", entry["at"]))),
    )
    data_rows = _rows(lines, preamble_lines, layouts)
    return evaluate_once(data_rows, series=series).select(
        "file_name", "released", *id_cols, "series"
    )


def sheet_panel(
    lines: DataFrame,
    preamble_lines: int = PREAMBLE_LINES,
    renames: Mapping[str, str] = RENAMED_HEADERS,
    years: Sequence[int] = PANEL_YEARS,
) -> DataFrame:
    """Parse each sheet row into `file_name`, `PANEL_IDS`, a `y<year>` column per year and `extras`.

    Headers are normalized and then renamed, and values are parsed as in `parse_sheet_series`.
    `extras` holds the file's remaining columns as `name=text` strings, in their original order.
    """

    def apply_renames(name: Column) -> Column:
        return coalesce(*[when(name == old, new) for old, new in renames.items()], name)

    def build_extra_entry(name: Column, index: Column) -> Column:
        is_mapped = array_contains("ids_at", index) | array_contains("years_at", index)
        return when(
            name.isNotNull() & ~is_mapped, struct(name.alias("name"), index.alias("at"))
        )

    def format_extra_entry(entry: Column) -> Column:
        return concat_ws("", entry["name"], lit("="), get("fields", entry["at"]))

    layouts = (
        _parse_sheet_metadata(lines, preamble_lines)
        .withColumn("names", transform("names", apply_renames))
        .withColumns(
            {
                "ids_at": _header_indexes(PANEL_IDS),
                "years_at": _header_indexes(map(str, years)),
            }
        )
        .withColumn("extras", array_compact(transform("names", build_extra_entry)))
    )
    values = transform("years_at", lambda index: parse_number(get("fields", index)))
    return evaluate_once(_rows(lines, preamble_lines, layouts), values=values).select(
        "file_name",
        *_extract_text_columns(PANEL_IDS, "ids_at"),
        *[get("values", index).alias(f"y{year}") for index, year in enumerate(years)],
        transform("extras", format_extra_entry).cast("array<string>").alias("extras"),
    )


def parse_sheet_table(
    lines: DataFrame, preamble_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Parse all sheets into one table with `file_name` and a string column per distinct header.

    Headers with the same normalized name share a column, named after the raw header that sorts
    first.
    """
    grouped_headers = normalize_headers(lines, preamble_lines).groupBy("clean_name")
    clean_to_raw = dict(grouped_headers.agg(F.min("raw_name")).take(_MAX_COLUMNS + 1))
    if len(clean_to_raw) > _MAX_COLUMNS:
        raise ValueError(
            f"The sheets have more than {_MAX_COLUMNS} headers. Use sheet_panel."
        )
    clean_names = sorted(clean_to_raw, key=lambda name: (name.isdigit(), name))
    layouts = _parse_sheet_metadata(lines, preamble_lines).withColumn(
        "at", _header_indexes(clean_names)
    )
    text_cols = _extract_text_columns(
        [clean_to_raw[name] for name in clean_names], "at"
    )
    return _rows(lines, preamble_lines, layouts).select("file_name", *text_cols)


def normalize_headers(
    lines: DataFrame, preamble_lines: int = PREAMBLE_LINES
) -> DataFrame:
    """Return the `position`, `raw_name` and `clean_name` of each non-empty header field."""
    fields = posexplode(csv_fields(col("line"))).alias("index", "raw_name")
    return (
        lines.filter(col("line_no") == preamble_lines + 1)
        .select("file_name", fields)
        .filter(col("raw_name") != "")
        .select("file_name", (col("index") + 1).alias("position"), "raw_name")
        .withColumn("clean_name", snake_case(col("raw_name")))
    )


def rename_headers(lines: DataFrame) -> DataFrame:
    """Apply `normalize_headers`, then map each `clean_name` to its canonical column name."""
    return normalize_headers(lines).replace(RENAMED_HEADERS, subset="clean_name")


def build_header_report(lines: DataFrame) -> DataFrame:
    """Apply `rename_headers`, then flag year columns and name collisions within each file."""
    name_count = count("*").over(Window.partitionBy("file_name", "clean_name"))
    return rename_headers(lines).withColumns(
        {"is_year": col("clean_name").rlike(_YEAR_HEADER), "collides": name_count > 1}
    )


def _parse_sheet_metadata(lines: DataFrame, preamble_lines: int) -> DataFrame:
    """Return each file's `released` date and normalized header `names`. Empty names become null."""

    def get_line(line_no: int) -> Column:
        return F.max(when(col("line_no") == line_no, col("line")))

    metadata_df = (
        lines.filter(col("line_no") <= preamble_lines + 1)
        .groupBy("file_name")
        .agg(
            get_line(RELEASE_LINE).alias("release"),
            get_line(preamble_lines + 1).alias("header"),
        )
        .filter(~is_blank(col("header")))
    )
    names = transform(
        csv_fields(col("header")), lambda name: snake_case(empty_as_null(name))
    )
    release_date = iso_date(get(csv_fields(col("release")), 1)).alias("released")
    return evaluate_once(metadata_df, names=names).select(
        "file_name", release_date, "names"
    )


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in `names`, or -1 if absent."""
    return (array_position("names", name) - 1).cast("int")


def _header_indexes(names: Iterable[str]) -> Column:
    return transform(lit(list(names)).cast("array<string>"), _header_index)


def _extract_text_columns(names: Sequence[str], indexes_col: str) -> list[Column]:
    values = (get("fields", get(indexes_col, i)) for i in range(len(names)))
    return [empty_as_null(value).alias(name) for value, name in zip(values, names)]


def _rows(lines: DataFrame, preamble_lines: int, layouts: DataFrame) -> DataFrame:
    """Join each non-blank data line to its file's layout and parse it into `fields`."""
    data_lines = lines.filter(
        (col("line_no") > preamble_lines + 1) & ~is_blank(col("line"))
    )
    layouts, metrics = checkpoint_with_metrics(
        layouts, n_entries=zeroifnull(F.sum(size("names")))
    )
    layouts = layouts.drop("names")
    if metrics["n_entries"] <= _MAX_BROADCAST_ENTRIES:
        # Without the hint, Spark would switch to a broadcast join only after shuffling all rows.
        layouts = broadcast(layouts)
    return evaluate_once(
        lookup_join(data_lines, layouts, ["file_name"]), fields=csv_fields(col("line"))
    )
