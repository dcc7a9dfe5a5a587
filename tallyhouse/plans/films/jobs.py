"""Review jobs that write tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_date, xxhash64

from tallyhouse.plans.films.catalog import read_catalog
from tallyhouse.plans.films.reports import film_report
from tallyhouse.plans.films.reviews import (
    REVIEW_KEY,
    DEFAULT_START_DATE,
    best_versions,
    film_summaries,
    find_invalid_reviews,
    clean_reviews,
    filter_recent,
)
from tallyhouse.sources.parquet import write_and_read_back
from tallyhouse.sources.stored import MergeTable


def run_film_report(
    reviews: DataFrame,
    catalog_path: str,
    output_dir: str,
    since: str = DEFAULT_START_DATE,
    multi_line: bool | None = None,
) -> DataFrame:
    """Summarize recent reviews per film in a CSV catalog and export, partitioned by release year.

    Each run overwrites the whole export and returns it as read back. For `multi_line`, see
    `read_inferred_csv`.
    """
    films = read_catalog(reviews.sparkSession, catalog_path, multi_line)
    summaries = film_summaries(clean_reviews(reviews, since))
    return write_and_read_back(film_report(summaries, films), output_dir, ["anio"])


def quarantine_reviews(
    reviews: DataFrame, films: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite a quarantine table with the reviews that fail validation, and read it back."""
    return write_and_read_back(find_invalid_reviews(reviews, films), output_dir)


class ReviewStore:
    """A table of the highest-scoring version of each review, updated as batches arrive.

    Merges are idempotent and independent of batch order.
    """

    _SCHEMA = (
        "pelicula_id bigint, critico string, fecha string, "
        "puntuacion double, received_at timestamp_ntz"
    )

    def __init__(
        self, spark: SparkSession, table_dir: str, since: str = DEFAULT_START_DATE
    ):
        self._table = MergeTable(spark, table_dir, self._SCHEMA, best_versions)
        self._since = since

    def merge(self, batch_id: str, reviews: DataFrame) -> None:
        """Upsert a batch: insert new reviews and update those that now have a higher score."""
        self._table.merge(batch_id, filter_recent(reviews, self._since))

    def backfill(self, reviews: DataFrame) -> None:
        """Merge a review log in one batch per arrival year. A restart skips completed years.

        The batch id combines the year with an order-independent fingerprint of its rows, so a year
        is skipped only if exactly the same reviews have already been merged.
        """
        received_at = col("received_at")
        fingerprint_expr = F.sum(
            xxhash64(*REVIEW_KEY, "puntuacion", received_at).cast("decimal(28,0)")
        )
        fingerprints = (
            filter_recent(reviews, self._since)
            .groupBy(F.year(received_at))
            .agg(fingerprint_expr)
        )
        for year, fingerprint in sorted(fingerprints.collect()):
            # A range predicate, unlike `year(...)`, lets Parquet skip other years' row groups.
            start = make_date(lit(year), lit(1), lit(1)).cast("timestamp_ntz")
            in_year = (received_at >= start) & (
                received_at < start + expr("INTERVAL 1 YEAR")
            )
            self.merge(f"{year}-{fingerprint}", reviews.filter(in_year))

    def read(self) -> DataFrame:
        """Return the stored reviews, one row per film, critic and date."""
        return self._table.read()
