"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is one Spark write to its own directory and is committed only when that write completes.
An interrupted write is invisible to readers and is overwritten when the batch is retried. Earlier
batches are never modified or deleted. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.parquet import list_completed_writes, write_parquet


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of numbered batches, stored as `<path>/batch=<n>/<partition dirs>`."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        dir_names = list_completed_writes(self.spark, self.path)
        return max((int(name.removeprefix("batch=")) for name in dir_names), default=-1)

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        write_parquet(
            df.select(self._columns()), self._folder(batch_id), self.partition_by
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if `batch_id` is negative."""
        if batch_id < 0:
            return _create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self._folder(batch_id))
        return df.select(self._columns())

    def read(self, through: int | None = None) -> DataFrame:
        """Read all committed batches, or those up to and including batch ID `through`."""
        through = self.last_batch() if through is None else through
        if through < 0:
            return _create_empty_df(self.spark, self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch bigint").parquet(self.path)
        return df.filter(col("batch") <= through).select(self._columns())

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class MergeTable:
    """A current-state table that upserts each batch exactly once, identified by its batch ID.

    `combine` defines the upsert: it reduces any mix of existing and new rows to the rows to keep,
    such as the highest score per key. It must give the same result when applied incrementally.

    Rewriting a large table for every small batch would not scale, so compaction follows a binary
    counter: every second merge compacts the previous one, every fourth the previous three, and so
    on. After n merges, a row has been written at most 1 + log2(n) times, and `read` combines at
    most that many directories.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]

    def has_merged(self, batch_id: str | int) -> bool:
        """Return whether the batch has already been merged."""
        return any(
            name.split("-", 1)[1] == _escape_batch_name(batch_id)
            for name in self._folders().values()
        )

    def merge(self, batch_id: str | int, df: DataFrame) -> None:
        """Upsert a batch, skipping it if `batch_id` has already been merged."""
        if self.has_merged(batch_id):
            return
        folders = self._folders()
        next_merge_id = max(folders, default=0) + 1
        schema = StructType.fromDDL(self.schema)
        df = df.select(schema.names).to(schema)
        if ids_to_compact := _active_merge_ids(next_merge_id - 1) - _active_merge_ids(
            next_merge_id
        ):
            df = df.unionByName(
                self._scan([folders[merge_id] for merge_id in ids_to_compact])
            )
        write_parquet(
            self.combine(df),
            f"{self.path}/{next_merge_id:08d}-{_escape_batch_name(batch_id)}",
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtering to the keys in `matching` before combining."""
        folders = self._folders()
        active_folders = [
            folders[merge_id] for merge_id in _active_merge_ids(max(folders, default=0))
        ]
        df = self._scan(active_folders)
        if matching is not None:
            df = lookup_join(df, matching, matching.columns, "semi")
        return self.combine(df) if len(active_folders) > 1 else df

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, which a retention job may delete."""
        folders = self._folders()
        superseded_ids = folders.keys() - _active_merge_ids(max(folders, default=0))
        return [
            f"{self.path}/{folders[merge_id]}" for merge_id in sorted(superseded_ids)
        ]

    def _folders(self) -> dict[int, str]:
        return {
            int(name.split("-")[0]): name
            for name in list_completed_writes(self.spark, self.path)
        }

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        if not dir_names:
            return _create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{name}" for name in dir_names]
        return self.spark.read.schema(self.schema).parquet(*paths)


def _active_merge_ids(n_merges: int) -> set[int]:
    """Return the IDs of the merges that make up the table, e.g. 8, 12 and 13 after 13 (0b1101)."""
    return {n_merges >> bit << bit for bit in range(n_merges.bit_length())}


def _escape_batch_name(batch_id: str | int) -> str:
    return quote(str(batch_id), safe="")


def _create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
