"""Reading and auditing the film catalog, whose ids may be missing or duplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lower,
    regexp_replace,
    struct,
    trim,
    when,
)

from tallyhouse.functions.text import empty_as_null
from tallyhouse.operators.overlaps import count_group_peers
from tallyhouse.plans.films.reviews import REVIEW_KEY, DEFAULT_START_DATE
from tallyhouse.sources.csv_files import read_inferred_csv


def read_catalog(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read a catalog CSV file or directory, casting ids and years to integers (null if invalid)."""

    def parse_integer(value: Column) -> Column:
        return coalesce(
            value.try_cast("bigint"), value.try_cast("double").try_cast("bigint")
        )

    films = read_inferred_csv(spark, path, ("titulo", "genero"), multi_line)
    return films.withColumns(
        {name: parse_integer(films[name]) for name in ("pelicula_id", "anio")}
    )


def find_duplicate_films(films: DataFrame) -> DataFrame:
    """Return ids that appear in multiple rows or share a title and year with another id.

    Title matching ignores case and leading, trailing and repeated spaces.
    """
    title = empty_as_null(regexp_replace(trim(lower("titulo")), " +", " "))
    normalized = films.select("pelicula_id", title.alias("title"), "anio").dropna()
    title_groups = normalized.select("pelicula_id", struct("title", "anio")).toDF(
        "member", "group"
    )
    duplicate_counts = count_group_peers(title_groups).toDF(
        "pelicula_id", "n_twins", "first_twin_id"
    )
    return (
        _count_rows_per_id(films)
        .join(duplicate_counts, "pelicula_id", "left")
        .fillna({"n_twins": 0})
        .filter((col("catalog_rows") > 1) | (col("n_twins") > 0))
    )


def reconcile(
    reviews: DataFrame, films: DataFrame, since: str = DEFAULT_START_DATE
) -> DataFrame:
    """For each film id in either table, count reviews dropped per cleaning step and add a status."""
    is_recent = col("fecha") >= since
    version_counts = (
        reviews.filter(col("pelicula_id").isNotNull()).groupBy(*REVIEW_KEY).count()
    )
    review_counts = version_counts.groupBy("pelicula_id").agg(
        F.sum("count").alias("n_received"),
        F.sum(when(is_recent, 0).otherwise(col("count"))).alias("n_filtered"),
        F.sum(when(is_recent, col("count") - 1)).alias("n_duplicates"),
        count_if(is_recent).alias("n_kept"),
    )
    status = (
        when(col("catalog_rows") == 0, "not_in_catalog")
        .when(col("n_kept") == 0, "no_reviews")
        .otherwise("reported")
    )
    joined = _count_rows_per_id(films).join(review_counts, "pelicula_id", "full")
    return joined.fillna(0).withColumn("status", status)


def _count_rows_per_id(films: DataFrame) -> DataFrame:
    films_with_id = films.filter(col("pelicula_id").isNotNull())
    return films_with_id.groupBy("pelicula_id").agg(count("*").alias("catalog_rows"))
