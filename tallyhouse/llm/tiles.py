"""Split arbitrarily large groups into bounded tiles for parallel pairwise comparison.

Group members are hash-partitioned into blocks. A tile pairs two blocks, or one block with itself.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm.batches import lists_to_matrix, lengths_to_offsets

# A tile's members in columnar form. `is_low` and `is_high` flag which blocks a member belongs to.
Tile = dict[str, np.ndarray]


def compute_block_count(n_members: Column, block_size: int) -> Column:
    """Return the number of blocks needed for about `block_size` members per block."""
    return ceil(n_members / block_size).cast("int")


def assign_block(member: Column | str, n_blocks: Column | int) -> Column:
    """Assign a member to a block by hash, deterministically across runs and task retries."""
    return pmod(xxhash64(member), lit(n_blocks)).cast("int")


def group_into_tiles(
    members: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per tile, with its `group_keys` and a `members` array of the given `columns`.

    Each member's `block` is paired with each of the first `reach` blocks in its group.
    """
    block = col("block")

    def build_tile_key(other_block: Column) -> Column:
        return struct(
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
        )

    side_flags = [(block == col(side)).alias(f"is_{side}") for side in ("low", "high")]
    return (
        members.select(
            "*", inline(transform(sequence(lit(0), col("reach") - 1), build_tile_key))
        )
        .repartition(*group_keys, "low", "high")
        .groupBy(*group_keys, "low", "high")
        .agg(collect_list(struct(*columns, *side_flags)).alias("members"))
    )


def iter_tiles(member_lists: pa.ListArray) -> Iterator[Tile]:
    """Yield each tile in the `members` column of `group_into_tiles`. Array columns become matrices."""
    members = member_lists.flatten()
    columns = {
        field.name: (
            lists_to_matrix(values)
            if pa.types.is_list(field.type)
            else np.array(values)
        )
        for field, values in zip(members.type, members.flatten())
    }
    offsets = lengths_to_offsets(member_lists.value_lengths().to_numpy())
    for start, stop in zip(offsets, offsets[1:]):
        yield {name: values[start:stop] for name, values in columns.items()}
