"""Helpers for normalizing and renaming DataFrame columns."""

import re
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and lowercase column names, replacing each space, slash and hyphen with `_`.

    Raises `ValueError` if this produces duplicate column names.
    """
    return _apply_column_names(
        df, [re.sub("[ /-]", "_", name.strip().lower()) for name in df.columns]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Missing columns are ignored.

    Raises `ValueError` if this produces duplicate column names.
    """
    return _apply_column_names(df, [mapping.get(name, name) for name in df.columns])


def _apply_column_names(df: DataFrame, names: list[str]) -> DataFrame:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)
