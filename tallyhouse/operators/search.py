"""Binary search over a sorted array column."""

from pyspark.sql import DataFrame

# A row is limited to 2 GB, so it holds fewer than 2 ** 28 strings or 64-bit numbers.
_BINARY_SEARCH_STEPS = 28


def with_floor_index(
    df: DataFrame, array_col: str, value_col: str, index_col: str
) -> DataFrame:
    """Add the index of the last element <= `value_col` in an ascending array, or -1 if none.

    Each step is a separate projection. Unlike a lambda, projections stay in generated code, where
    an array joined to many rows is read in place instead of copied per row. Pass the result
    through `evaluate_once` before filtering on it, or Spark inlines all the steps.
    """
    input_cols = [f"`{column}`" for column in df.columns]
    df = df.selectExpr(*input_cols, f"-1 AS `{index_col}`")
    for power in reversed(range(_BINARY_SEARCH_STEPS)):
        probe = f"`{index_col}` + {2**power}"
        step_expr = (
            f"if(get(`{array_col}`, {probe}) <= `{value_col}`, {probe}, `{index_col}`)"
        )
        df = df.selectExpr(*input_cols, f"{step_expr} AS `{index_col}`")
    return df
