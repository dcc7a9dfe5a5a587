"""Join and union helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a lookup table with one row per join key.

    `how` is `inner`, `left` or `semi`. No broadcast hint is set: Spark broadcasts the lookup table
    if it is small enough. Otherwise both sides are shuffled, and adaptive query execution (AQE)
    splits skewed partitions across tasks.

    AQE skew handling requires both sides to come directly from a shuffle, which is not the case in
    a plain join to a table grouped by the same keys. A null-safe join hashes the keys differently,
    which forces that shuffle.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in aliases.items()
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), expr(join_condition), how)
    return joined.drop(*aliases.values())


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str = "semi", max_broadcast: int = 1_000_000
) -> DataFrame:
    """Filter `df` with a `semi` or `anti` join against a materialized table of fixed-width keys.

    Counts `keys_df` and broadcasts it if it has at most `max_broadcast` rows, to avoid shuffling
    wide rows. Larger key sets use a regular join. Null keys never match.
    """
    key_cols = keys_df.columns
    keys_df = keys_df.toDF(*[f"_key_{name}" for name in key_cols])
    join_condition = " AND ".join(f"`{name}` = `_key_{name}`" for name in key_cols)
    can_broadcast = keys_df.count() <= max_broadcast
    return df.join(
        broadcast(keys_df) if can_broadcast else keys_df, expr(join_condition), how
    )


def union_with_labels(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, labeling each with its keyword. Missing columns are null."""
    labeled = [df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled
    )
