"""Time series comparisons: benchmark gaps, yearly coverage and clustering by shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    get,
    lit,
    min_by,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from tallyhouse.functions.series import array_mean, array_sum
from tallyhouse.operators.evaluation import evaluate_once
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.medians import exact_medians
from tallyhouse.plans.indicators.countries import (
    BENCHMARK_CODE,
    is_benchmark,
    is_country,
)
from tallyhouse.plans.indicators.growth import END_YEAR, START_YEAR
from tallyhouse.plans.indicators.panel import SERIES_KEY, unpivot_years, get_year_value
from tallyhouse.scratch import checkpoint

BENCHMARK_START_YEAR = 2010


def compare_to_benchmark(series: DataFrame, code: str = BENCHMARK_CODE) -> DataFrame:
    """Compare each non-benchmark series with its indicator's benchmark by year, preserving nulls.

    All series must cover the same years. The benchmark is joined before exploding, so the join
    handles one row per series. If there are several benchmark rows, the first by name is used.
    """
    benchmarks = (
        series.filter(is_benchmark(code))
        .groupBy("indicator_code")
        .agg(min_by("series.value", "country").alias("benchmark"))
    )
    return (
        lookup_join(
            series.filter(~is_benchmark(code)), benchmarks, ["indicator_code"], "left"
        )
        .select(*SERIES_KEY, "benchmark", posexplode("series").alias("index", "point"))
        .select(
            *SERIES_KEY, "point.*", get("benchmark", "index").alias("benchmark_value")
        )
        .withColumn("gap", col("value") - col("benchmark_value"))
    )


def compute_year_coverage(panel: DataFrame) -> DataFrame:
    """Compute non-null country coverage and the exact median value per indicator and year."""
    observations = unpivot_years(panel.filter(is_country()))
    return exact_medians(observations, ["indicator_code", "year"], "value").select(
        "indicator_code",
        "year",
        col("n_rows").alias("n_countries"),
        "n_values",
        (col("n_values") / col("n_rows")).alias("coverage"),
        col("median").alias("median_value"),
    )


def cluster_series_by_shape(
    panel: DataFrame, k: int = 5, start_year: int = START_YEAR, end_year: int = END_YEAR
) -> DataFrame:
    """Return each series' k-means `cluster` over the year range and its `distance` to the centroid.

    Series are standardized to z-scores first, so level and scale have no effect. Series that are
    constant or have missing values in the range are excluded.
    """
    scaled = checkpoint(_standardize_series(panel, range(start_year, end_year + 1)))
    if scaled.isEmpty():
        return scaled.select(
            *SERIES_KEY, lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features = scaled.withColumn("features", array_to_vector(col("shape")))
    # The default solver fails on fewer than k distinct points.
    kmeans = KMeans(
        k=k, predictionCol="cluster", maxIter=100, tol=1e-3, seed=0, solver="row"
    )
    clustered = kmeans.fit(features).transform(features)

    # Recompute the centroids because the model's lag its assignments by one iteration.
    mean = array(
        *[avg(col("shape")[index]) for index in range(end_year - start_year + 1)]
    )
    centroids = broadcast(clustered.groupBy("cluster").agg(mean.alias("centre")))
    squared_diffs = zip_with("shape", "centre", lambda x, y: F.pow(x - y, 2))
    distance = sqrt(array_sum(squared_diffs)).alias("distance")
    return clustered.join(centroids, "cluster").select(*SERIES_KEY, "cluster", distance)


def _standardize_series(panel: DataFrame, years: range) -> DataFrame:
    values = col("values")
    series = evaluate_once(
        panel, values=array(*[get_year_value(panel, year) for year in years])
    )
    is_valid = (array_compact(values) == values) & (
        array_min(values) < array_max(values)
    )
    with_mean = evaluate_once(series.filter(is_valid), mean=array_mean(values))
    squared_diffs = transform(values, lambda value: F.pow(value - col("mean"), 2))
    with_stddev = evaluate_once(with_mean, deviation=sqrt(array_mean(squared_diffs)))
    z_scores = transform(values, lambda value: (value - col("mean")) / col("deviation"))
    return with_stddev.filter(col("deviation") > 0).select(
        *SERIES_KEY, z_scores.alias("shape")
    )
