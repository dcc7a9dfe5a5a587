"""Parse raw flight CSV lines `(file_name, line_no, line)` into typed flights and rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, try_divide, when

from tallyhouse.functions.text import is_blank
from tallyhouse.sources.csv_files import parse_records
from tallyhouse.sources.tables import SCHEMAS

# The fields of a flight line, in order.
COLUMNS = (
    "year",
    "month",
    "day",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
)
QUARANTINE_SCHEMA = (
    "file_name string, corrupt_record string, reason string, bad_column string"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header, non-blank line into a row, mapping fields by position.

    Empty fields are null and nothing is trimmed. A malformed line keeps its raw text in
    `corrupt_record`, with a `reason` and, for an invalid integer, the leftmost `bad_column`.
    """
    records = lines.filter(~_is_header() & ~is_blank(col("line")))
    return parse_records(records, SCHEMAS["flights"]).select(
        "file_name",
        *COLUMNS,
        when(col("reason").isNotNull(), col("line")).alias("corrupt_record"),
        "reason",
        "bad_column",
    )


def valid_flights(parsed: DataFrame) -> DataFrame:
    """Return `file_name` and the eight flight fields for the valid rows from `parse_lines`."""
    return parsed.filter(col("reason").isNull()).select("file_name", *COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows from `parse_lines` in the quarantine table schema."""
    rejected = parsed.filter(col("reason").isNotNull())
    return rejected.select("file_name", "corrupt_record", "reason", "bad_column")


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its blank, valid and corrupt lines."""
    line = col("line")
    is_record = ~_is_header() & ~is_blank(line)
    n_valid = count_if(is_record & col("reason").isNull())
    n_corrupt = count_if(is_record & col("reason").isNotNull())
    is_expected_header = _is_header() & line.rlike(rf"(?i)^{','.join(COLUMNS)}\z")
    return (
        parse_records(lines, SCHEMAS["flights"])
        .groupBy("file_name")
        .agg(
            bool_or(is_expected_header).alias("header_ok"),
            count_if(~_is_header() & is_blank(line)).alias("n_blank"),
            n_valid.alias("n_valid"),
            n_corrupt.alias("n_corrupt"),
            try_divide(n_corrupt, n_valid + n_corrupt).alias("corrupt_share"),
        )
    )


def _is_header() -> Column:
    return col("line_no") == 1
