"""Tests for sketches and models, checked against error bounds or held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr
from tallyhouse.plans.films import queries as films
from tallyhouse.plans.films import sql as film_sql
from tallyhouse.plans.flights import models as flight_models
from tallyhouse.plans.flights import queries as flights
from tallyhouse.plans.indicators import queries as indicators
from tallyhouse.sources.tables import read_table
from tests.awkward import at
from tests.brute_force import read_records
from tests.compare import assert_rows, collect_sorted_rows, run_sql


def load_rated_reviews(data_dir):
    return run_sql(film_sql.REVIEW_KEEP_BEST, data_dir).to_pandas().dropna()


def test_delay_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = "select dest, year, list(arr_delay) from flights where arr_delay is not null group by all"
    groups = {
        row[:2]: np.array(row[2]) for row in collect_sorted_rows(run_sql(sql, data_dir))
    }
    for dest, year, n_delays, *quantiles in collect_sorted_rows(
        flights.dest_delay_quantiles(spark, data_dir)
    ):
        delays = groups.pop((dest, year))
        assert n_delays == len(delays)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in delays
            assert (delays < quantile).mean() <= probability + 0.002
            assert (delays <= quantile).mean() >= probability - 0.002
    assert not groups


def test_genre_audiences_are_within_relative_error_bound(spark, data_dir):
    sql = """
    select ['genre_year', 'genre', '', 'total'][grouping(genero, anio) + 1], genero, anio,
           count(distinct critico)
    from film_reviews join films using (pelicula_id) where critico is not null
    group by rollup (genero, anio) having count(*) > 0
    """
    exact = {row[:3]: row[3] for row in collect_sorted_rows(run_sql(sql, data_dir))}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(films.genre_audiences(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_similar_films_have_perfect_precision_and_high_recall(spark, data_dir):
    expected = collect_sorted_rows(run_sql(film_sql.ALL_SIMILAR_FILMS, data_dir))
    actual = collect_sorted_rows(films.similar_films(spark, data_dir))
    assert actual == [pair for pair in expected if pair in set(actual)]
    assert len(actual) >= 0.98 * len(expected)


def test_late_arrival_risk_covers_every_flown_route_and_date(spark, data_dir):
    sql = """
    select origin, dest, try(make_date(year, month, day)) as flight_date, count(*),
           count(*) filter (arr_delay >= 15)
    from flights
    where year = 2025 and cancelled = 0 and columns(['origin', 'dest', 'arr_delay']) is not null
    group by all having flight_date is not null
    """
    risk_df = flights.late_arrival_risk(spark, data_dir).where(
        col("p_late").between(0, 1)
    )
    assert_rows(risk_df.drop("p_late"), collect_sorted_rows(run_sql(sql, data_dir)))


def test_late_arrival_risk_beats_base_rate_without_leakage(spark, sample_dir):
    flights_df = read_table(spark, sample_dir, "flights")
    risk_df = flight_models.predict_late_arrival_risk(flights_df)
    risk = risk_df.toPandas()
    train_df = flights_df.where("year < 2025 and cancelled = 0")
    base_rate = train_df.agg(avg((col("arr_delay") >= 15).cast("int"))).first()[0]

    def sum_squared_errors(p_late):
        return (
            risk.n_late * (1 - p_late) ** 2 + (risk.n_flights - risk.n_late) * p_late**2
        ).sum()

    assert sum_squared_errors(risk.p_late) < 0.97 * sum_squared_errors(base_rate)

    perturbed_df = flights_df.withColumn(
        "arr_delay", expr("arr_delay + if(year = 2025, 60, 0)")
    )
    perturbed_risk_df = flight_models.predict_late_arrival_risk(perturbed_df)
    assert_rows(
        perturbed_risk_df.drop("n_late"), collect_sorted_rows(risk_df.drop("n_late"))
    )


def test_shape_clusters_converge_with_low_inertia(spark, data_dir):
    z_scores = {}
    for row in read_records(data_dir, "indicator_panel"):
        series = np.array([row[f"y{year}"] for year in range(2012, 2023)], float)
        if np.isfinite(series).all() and np.ptp(series) > 0:
            z_scores[row["indicator_code"], row["country"]] = (
                series - series.mean()
            ) / series.std()
    rows = collect_sorted_rows(indicators.series_shape_clusters(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(z_scores)
    if not rows:
        return

    points = np.array([z_scores[row[:2]] for row in rows])
    cluster_ids, labels = np.unique([row[2] for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == k].mean(axis=0) for k in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=0.005)
    if len(rows) >= 100:
        assert list(cluster_ids) == [0, 1, 2, 3, 4]
        assert (assigned_distances == distances.min(axis=1)).mean() >= 0.99
        assert (assigned_distances**2).sum() <= 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()
