"""Shared helpers for embedding operators."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, size, sqrt, struct, zip_with


def filter_valid_vectors(df: DataFrame, dimension: int) -> DataFrame:
    """Keep rows with a non-null `vec_id` and a finite, nonzero `embedding` of size `dimension`."""
    return df.filter(_is_valid_vector() & (size("embedding") == dimension))


def infer_dimension(df: DataFrame) -> int:
    """Return the most common dimension among valid vectors, or 0 if there are none."""
    counts = (
        df.filter(_is_valid_vector()).groupBy(size("embedding").alias("size")).count()
    )
    return counts.agg(F.max(struct("count", "size"))["size"]).first()[0] or 0


def cosine_similarity(a: str, b: str) -> Column:
    """Compute the cosine similarity of two columns of valid vectors in double precision."""

    def dot(left: str, right: str) -> Column:
        products = zip_with(
            left, right, lambda x, y: x.cast("double") * y.cast("double")
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return dot(a, b) / (sqrt(dot(a, a)) * sqrt(dot(b, b)))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision."""
    matrix = matrix.astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_valid_vector() -> Column:
    """Check for an id and a finite, nonzero norm. Null, NaN and infinity propagate to the sum."""
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return col("vec_id").isNotNull() & squared_norm.between(5e-324, 1.7e308)
