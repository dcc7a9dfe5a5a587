"""Parsing for CSV records whose field count is not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace, split, substr, when

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_COMMA_AND_FIELD = r',(?:"([^"]*+(?:""[^"]*+)*+)"(?=,|\z)|([^,]*+))'
_DOUBLED_QUOTE_OR_PLAIN_TEXT = r'"(")|\n([^\n]*+\n?)'


def csv_fields(line: Column) -> Column:
    """Split one physical CSV line into an array of untrimmed string fields.

    Double-quoted fields are unquoted and may contain commas or quotes escaped by doubling. Any
    other quote is literal text. Unlike `from_csv`, this needs no schema, so it can count the
    fields of a malformed line and read files with different layouts.
    """
    # A line contains no newline, so it is a safe delimiter for the quoted and unquoted groups.
    delimited = regexp_replace(concat(lit(","), line), _COMMA_AND_FIELD, "\n$1\n$2")
    unescaped = regexp_replace(
        substr(delimited, lit(2)), _DOUBLED_QUOTE_OR_PLAIN_TEXT, "$1$2"
    )
    return when(line.contains('"'), split(unescaped, "\n")).otherwise(split(line, ","))
