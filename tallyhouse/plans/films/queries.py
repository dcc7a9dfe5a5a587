"""Film queries over the `film_reviews` and `films` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.films import catalog, reports, reviews
from tallyhouse.plans.films.jobs import ReviewStore, quarantine_reviews
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.parquet import write_and_read_back
from tallyhouse.sources.tables import read_table


def catalog_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog partitioned by release year and read it back."""
    return write_and_read_back(
        _read_films(spark, data_dir), new_scratch_path(spark, "catalog"), ["anio"]
    )


def film_catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate catalog ids and films listed under multiple ids."""
    return catalog.find_duplicate_films(_read_films(spark, data_dir))


def recent_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews dated 2019 or later."""
    return reviews.filter_recent(_read_reviews(spark, data_dir))


def best_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring row per film, critic and date, including old reviews."""
    return reviews.best_versions(_read_reviews(spark, data_dir))


def review_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate recent reviews by film, critic and date, keeping the highest score."""
    return reviews.clean_reviews(_read_reviews(spark, data_dir))


def review_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of invalid reviews with their failure reasons."""
    output_dir = new_scratch_path(spark, "review-quarantine")
    return quarantine_reviews(
        _read_reviews(spark, data_dir), _read_films(spark, data_dir), output_dir
    )


def review_catalog_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's reviews dropped by the date filter, deduplication and the catalog join."""
    return catalog.reconcile(
        _read_reviews(spark, data_dir), _read_films(spark, data_dir)
    )


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new review store one arrival year at a time and return its contents."""
    store = ReviewStore(spark, new_scratch_path(spark, "review-store"))
    store.backfill(_read_reviews(spark, data_dir))
    return store.read()


def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, score count and latest review date per film."""
    return reviews.film_summaries(review_keep_best(spark, data_dir))


def reviewed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows of reviewed films, joined with their summaries."""
    return reports.join_catalog_with_summaries(
        review_summary(spark, data_dir), _read_films(spark, data_dir)
    )


def film_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published columns of the reviewed catalog."""
    return reports.film_report(
        review_summary(spark, data_dir), _read_films(spark, data_dir)
    )


def film_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank films by mean score and by review count."""
    return reports.rank_films(review_summary(spark, data_dir))


def genre_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated films per genre, including ties."""
    return reports.top_films_by_genre(
        review_summary(spark, data_dir), _read_films(spark, data_dir)
    )


def genre_yearly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's yearly mean score with that of all reviews."""
    return reports.genre_scores_by_year(
        review_keep_best(spark, data_dir), _read_films(spark, data_dir)
    )


def genre_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct critics by genre and release year, by genre and in total."""
    return reports.estimate_genre_audiences(
        _read_reviews(spark, data_dir), _read_films(spark, data_dir)
    )


def critic_vs_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each critic's scores with other critics' scores for the same films."""
    return reports.critics_vs_consensus(review_keep_best(spark, data_dir))


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of films reviewed by largely the same critics."""
    return reports.find_similar_films(_read_reviews(spark, data_dir))


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_reviews")


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")
