"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.stored import MergeTable


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint in `folder`.

    On restart, Spark replays the unfinished batch with the same batch ID. Jobs commit each ID only
    once, so a new job using the same directory resumes without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the job, with a trigger such as `processingTime="5 minutes"`.

        Every batch checkpoints each state partition, and the first run fixes the partition count
        permanently. `partitions` overrides the session's `spark.sql.shuffle.partitions` to set it.
        """
        writer = self.prepare(stream_df).writeStream.outputMode(self.output_mode)
        writer = writer.trigger(**trigger) if trigger else writer
        # No job emits rows on a watermark alone, so a no-data batch would only add a directory.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": False}
        if partitions:
            settings["spark.sql.shuffle.partitions"] = partitions
        with _override_session_conf(stream_df.sparkSession, settings):
            checkpoint_dir = f"{self.folder}/checkpoint"
            return writer.foreachBatch(self.store).start(
                checkpointLocation=checkpoint_dir
            )

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, partitions, availableNow=True).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""


class UpsertJob(StreamJob):
    """A streaming job that upserts each micro-batch into a single table."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergeTable(spark, f"{folder}/table", self.schema, self.combine)

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce existing and new rows to the rows to keep. See `MergeTable`."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_merged(batch_id):
            # Stateful operators only commit their state when the batch is executed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.table.merge(batch_id, batch_df)


@contextmanager
def _override_session_conf(
    spark: SparkSession, settings: dict[str, bool | int]
) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies when it starts."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
