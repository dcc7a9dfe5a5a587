"""Reports on films, genres and critics.

Reviews are aggregated to a few rows per film before joining the catalog, so even a film with a
third of all reviews does not skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    substring,
    try_divide,
    xxhash64,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import Ranking, top_with_ties, with_ranks
from tallyhouse.operators.similarity import similar_sets
from tallyhouse.scratch import checkpoint


def join_catalog_with_summaries(summaries: DataFrame, films: DataFrame) -> DataFrame:
    """Inner join the catalog with the review summaries on film id."""
    return lookup_join(films, summaries, ["pelicula_id"])


def film_report(summaries: DataFrame, films: DataFrame) -> DataFrame:
    """Return the published columns of the reviewed catalog, which exclude ids."""
    return join_catalog_with_summaries(summaries, films).select(
        "titulo",
        "anio",
        "genero",
        "promedio_puntuacion",
        "n_resenas",
        "ultima_fecha_resena",
    )


def rank_films(summaries: DataFrame) -> DataFrame:
    """Rank scored films by mean score and by review count; ties share a rank."""
    scored = summaries.filter(col("n_resenas") > 0).select(
        "pelicula_id", "n_resenas", "promedio_puntuacion"
    )
    score_ranking = Ranking("promedio_puntuacion", "score_rank")
    return with_ranks(scored, score_ranking, Ranking("n_resenas", "count_rank"))


def top_films_by_genre(
    summaries: DataFrame, films: DataFrame, k: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the top `k` films per genre, with ties, among those with at least `min_reviews`."""
    candidates = (
        _get_film_genres(films)
        .join(summaries.filter(col("n_resenas") >= min_reviews), "pelicula_id")
        .select("genero", "pelicula_id", "promedio_puntuacion", "n_resenas")
    )
    return top_with_ties(candidates, ["genero"], "promedio_puntuacion", k)


def genre_scores_by_year(cleaned_reviews: DataFrame, films: DataFrame) -> DataFrame:
    """Return each genre's mean score per review year, with that year's overall mean."""
    film_totals = checkpoint(
        cleaned_reviews.filter(
            col("puntuacion").isNotNull() & col("fecha").rlike("^[0-9]{4}")
        )
        .groupBy(
            "pelicula_id", substring("fecha", 1, 4).try_cast("int").alias("review_year")
        )
        .agg(count("*").alias("n"), F.sum("puntuacion").alias("total"))
    )
    mean = F.sum("total") / F.sum("n")
    return (
        film_totals.join(_get_film_genres(films), "pelicula_id")
        .groupBy("genero", "review_year")
        .agg(F.sum("n").alias("n_resenas"), mean.alias("mean_score"))
        .join(
            film_totals.groupBy("review_year").agg(mean.alias("benchmark_score")),
            "review_year",
        )
        .select("genero", "review_year", "n_resenas", "mean_score", "benchmark_score")
    )


def critics_vs_consensus(cleaned_reviews: DataFrame) -> DataFrame:
    """Compare each critic's scores with the mean that other critics gave the same films.

    This leave-one-out mean subtracts the critic's scores from the film totals to avoid a self-join.
    """
    scored = cleaned_reviews.select("pelicula_id", "critico", "puntuacion").dropna()
    film_totals = scored.groupBy("pelicula_id").agg(
        count("*").alias("n"), F.sum("puntuacion").alias("total")
    )
    # Reviews are unique per film, critic and date, so the number of dates bounds the window size.
    window = Window.partitionBy("pelicula_id", "critico")
    consensus = try_divide(
        col("total") - F.sum("puntuacion").over(window),
        col("n") - count("*").over(window),
    )
    return (
        lookup_join(scored, film_totals, ["pelicula_id"])
        .withColumn("consensus", consensus)
        .dropna(subset="consensus")
        .groupBy("critico")
        .agg(
            count("*").alias("n_resenas"),
            avg("puntuacion").alias("mean_score"),
            avg("consensus").alias("mean_consensus"),
            avg(F.abs(col("puntuacion") - col("consensus"))).alias("mean_abs_gap"),
        )
    )


def estimate_genre_audiences(reviews: DataFrame, films: DataFrame) -> DataFrame:
    """Estimate distinct critics per genre and release year, per genre and in total.

    Each film's critics are aggregated into a HyperLogLog sketch of at most 4 KB, with a standard
    error of 1.6%. Only the sketches are joined and merged.
    """
    film_sketches = (
        reviews.filter(col("critico").isNotNull()).groupBy("pelicula_id")
        # Hash first, because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("critico"), 12).alias("critics"))
    )
    genre_year_sketches = (
        films.select("pelicula_id", "genero", "anio")
        .distinct()
        .join(film_sketches, "pelicula_id")
        .groupBy("genero", "anio")
        .agg(hll_union_agg("critics").alias("critics"))
    )
    level = get(lit(["genre_year", "genre", "total"]), bit_count(grouping_id()))
    estimate = hll_sketch_estimate(hll_union_agg("critics"))
    return (
        genre_year_sketches.rollup("genero", "anio")
        .agg(level.alias("level"), estimate.alias("est_critics"))
        .select("level", "genero", "anio", "est_critics")
    )


def find_similar_films(
    reviews: DataFrame, threshold: float = 0.5, min_critics: int = 5
) -> DataFrame:
    """Return film pairs whose sets of critics have a Jaccard similarity of at least `threshold`.

    About 1% of the pairs exactly at the threshold are missed.
    """
    film_critics = (
        reviews.select("pelicula_id", "critico").dropna().toDF("set_id", "member")
    )
    pairs = similar_sets(film_critics, threshold, min_critics)
    return pairs.withColumnsRenamed({"set_a": "film_a", "set_b": "film_b"})


def _get_film_genres(films: DataFrame) -> DataFrame:
    return films.select("genero", "pelicula_id").dropna().distinct()
