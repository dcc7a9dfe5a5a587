"""Whitespace handling and header normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, translate, trim, when

# Every character that Python's `str.strip` removes, including the non-breaking space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def snake_case(name: Column) -> Column:
    """Strip and lowercase a header, replacing each space, slash and hyphen with `_`."""
    return translate(lower(strip(name)), " /-", "___")
