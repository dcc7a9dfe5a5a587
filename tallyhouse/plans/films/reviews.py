"""Cleaning and summarizing reviews.

`fecha` is stored and compared as a string, so a review with a malformed date may be kept or
dropped, but never fails a job. Use `find_invalid_reviews` to find such rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, lit, try_divide, when, zeroifnull

from tallyhouse.functions.dates import epoch_micros, iso_date
from tallyhouse.functions.numbers import finite, rounded_mean
from tallyhouse.functions.text import is_blank
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import keep_max_per_group

REVIEW_KEY = ("pelicula_id", "critico", "fecha")
DEFAULT_START_DATE = "2019-01-01"
MIN_SCORE, MAX_SCORE = 0.0, 5.0

# Scores are summed as decimals for exactness. Extremely large values would overflow that sum, so
# they are summed separately as doubles.
_EXACT_TYPE, _EXACT_BELOW = "decimal(24,15)", 1e9


def filter_recent(reviews: DataFrame, since: str = DEFAULT_START_DATE) -> DataFrame:
    """Return reviews dated `since` or later."""
    return reviews.filter(col("fecha") >= since)


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return the highest finite score and the version count per film, critic and date."""
    return reviews.groupBy(*REVIEW_KEY).agg(
        F.max(finite(col("puntuacion"))).alias("puntuacion"),
        count("*").alias("n_versions"),
    )


def best_versions(reviews: DataFrame) -> DataFrame:
    """Return the highest-scoring full row per film, critic and date; ties keep the first received."""
    scored = reviews.withColumn("puntuacion", finite(col("puntuacion")))
    return keep_max_per_group(
        scored, REVIEW_KEY, ["puntuacion", -epoch_micros(col("received_at"))]
    )


def clean_reviews(reviews: DataFrame, since: str = DEFAULT_START_DATE) -> DataFrame:
    """Build the reports' input: recent reviews, deduplicated to keep the highest score."""
    return deduplicate_reviews(filter_recent(reviews, since))


def compute_film_totals(
    cleaned_reviews: DataFrame, sign: Column | int = 1
) -> DataFrame:
    """Compute the totals for each film's summary. Rows with a `sign` of -1 retract a review."""
    score = col("puntuacion") * sign
    fits_decimal = F.abs(score) < _EXACT_BELOW
    return merge_totals(
        cleaned_reviews.select(
            "pelicula_id",
            when(fits_decimal, score).cast(_EXACT_TYPE).alias("exact_sum"),
            when(~fits_decimal, score).alias("oversized_sum"),
            when(score.isNotNull(), sign).otherwise(0).alias("n_resenas"),
            col("fecha").alias("ultima_fecha_resena"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per film."""
    return totals.groupBy("pelicula_id").agg(
        *[
            F.sum(name).alias(name)
            for name in ("exact_sum", "oversized_sum", "n_resenas")
        ],
        F.max("ultima_fecha_resena").alias("ultima_fecha_resena"),
    )


def summarize_totals(totals: DataFrame) -> DataFrame:
    """Return each film's mean score (to 2 decimal places), score count and latest review date."""
    exact = zeroifnull("exact_sum")
    oversized = col("oversized_sum")
    n = col("n_resenas")
    mean = when(oversized != 0, F.round(try_divide(exact + oversized, n), 2)).otherwise(
        rounded_mean(exact, n)
    )
    return totals.select(
        "pelicula_id", mean.alias("promedio_puntuacion"), n, "ultima_fecha_resena"
    )


def film_summaries(cleaned_reviews: DataFrame) -> DataFrame:
    """Summarize the cleaned reviews for each non-null film id. See `summarize_totals`."""
    return summarize_totals(
        compute_film_totals(cleaned_reviews.filter(col("pelicula_id").isNotNull()))
    )


def find_invalid_reviews(reviews: DataFrame, films: DataFrame) -> DataFrame:
    """Return incomplete, malformed and unmatched reviews as is, with the first failure `reason`."""
    catalog_ids = (
        films.select("pelicula_id").distinct().withColumn("is_known", lit(True))
    )
    score = col("puntuacion")
    reason = (
        when(col("pelicula_id").isNull(), "no_film_id")
        .when(is_blank(col("critico")), "no_critic")
        .when(iso_date(col("fecha")).isNull(), "bad_date")
        .when(score.isNull() | isnan(score), "no_score")
        .when(~score.between(MIN_SCORE, MAX_SCORE), "score_out_of_range")
        .when(col("is_known").isNull(), "unknown_film")
    )
    joined = lookup_join(reviews, catalog_ids, ["pelicula_id"], "left")
    return joined.select(*reviews.columns, reason.alias("reason")).dropna(
        subset="reason"
    )
