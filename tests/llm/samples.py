"""Synthetic data helpers and reference implementations shared by the operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

_INTERNAL_COLUMN_NAMES = (
    "a b block bucket category code component_id count ids kept least n_links n_tokens node pivot "
    "pivots predicted query_id rank root route rules score shard spans terms toxic weight words"
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(_INTERNAL_COLUMN_NAMES.split(), lit("extra")))


def words(rng: random.Random, n: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    """Generate `n` random five-letter words. Duplicates are possible but rare."""
    return ["".join(rng.choices(alphabet, k=5)) for _ in range(n)]


def compute_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}
