"""Streaming jobs for film reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from tallyhouse.functions.numbers import finite
from tallyhouse.plans.films import reviews
from tallyhouse.streaming.job import UpsertJob
from tallyhouse.streaming.state import max_before_batch, aggregate_arrivals


class FilmSummaries(UpsertJob):
    """Maintain a summary of each catalog film from a stream of reviews.

    The state store tracks the score counted for each review. There is no watermark because late
    reviews are always accepted. A higher score retracts the previous one from the film's totals, so
    each batch aggregates only its own reviews instead of a popular film's full history.
    """

    output_mode = "update"
    schema = (
        "pelicula_id bigint, exact_sum decimal(38,15), oversized_sum double, n_resenas bigint, "
        "ultima_fecha_resena string"
    )

    def __init__(self, spark: SparkSession, folder: str, films: DataFrame):
        super().__init__(spark, folder)
        self._catalog_ids = films.select("pelicula_id").distinct()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_arrivals(
            reviews.filter_recent(stream_df),
            reviews.REVIEW_KEY,
            finite(col("puntuacion")),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        old_score = max_before_batch(batch_id)
        new_score = max_before_batch(batch_id + 1)
        signed_scores = stack(lit(2), lit(1), new_score, lit(-1), old_score)
        signed_df = batch_df.select(
            *reviews.REVIEW_KEY, signed_scores.alias("sign", "puntuacion")
        )
        deltas_df = reviews.compute_film_totals(signed_df, col("sign"))
        super().store(deltas_df.join(self._catalog_ids, "pelicula_id"), batch_id)

    def combine(self, df: DataFrame) -> DataFrame:
        return reviews.merge_totals(df)

    def read(self) -> DataFrame:
        """Return the mean score, score count and latest review date for each film."""
        return reviews.summarize_totals(self.table.read())
