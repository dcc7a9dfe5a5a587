"""Delay models, fitted from aggregates to avoid shuffling an airport's flights to a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    weekday,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.flights.reports import LATE_MINUTES, ROUTE, flight_date
from tallyhouse.scratch import write_scratch_table

_FACTORS = ("origin", "dest", "month", "weekday")


def fit_arrival_delay_regression(
    flights: DataFrame, min_flights: int = 10
) -> DataFrame:
    """Fit an OLS regression of arrival delay on departure delay per destination, with its RMSE."""
    flown = flights.filter(col("cancelled") == 0).dropna(
        subset=["dest", "dep_delay", "arr_delay"]
    )
    delay_cols = ("arr_delay", "dep_delay")
    residual_ss = regr_syy(*delay_cols) - regr_slope(*delay_cols) * regr_sxy(
        *delay_cols
    )
    return (
        flown.groupBy("dest")
        .agg(
            count("*").alias("n_flights"),
            regr_slope(*delay_cols).alias("slope"),
            regr_intercept(*delay_cols).alias("intercept"),
            sqrt(greatest(residual_ss, lit(0.0)) / count("*")).alias("rmse"),
            (F.min("dep_delay") < F.max("dep_delay")).alias("has_spread"),
        )
        .filter((col("n_flights") >= min_flights) & col("has_spread"))
        .drop("has_spread")
    )


def predict_late_arrival_risk(
    flights: DataFrame, year: int = 2025, prior_flights: int = 30
) -> DataFrame:
    """Predict the probability `p_late` per route and date in `year`, with total and late counts.

    The model is trained on earlier years only. It multiplies the baseline odds of a late arrival by
    one odds ratio each for origin, destination, month and weekday. Each rate is smoothed toward the
    baseline with a pseudo-count of `prior_flights`, so rare or unseen airports have little effect.
    """
    flown = (
        flights.filter(col("cancelled") == 0)
        .withColumn("flight_date", flight_date())
        .dropna(subset=[*ROUTE, "arr_delay", "flight_date"])
        .withColumn("weekday", weekday("flight_date"))
    )
    history = write_scratch_table(
        _count_late_by_factor(flown.filter(col("year") < year)), "lateness"
    )
    # A pseudo-count of 0.5 per class keeps the odds finite, even with no training data.
    base_rate_expr = (zeroifnull(F.sum("seen_late")) + 0.5) / (
        zeroifnull(F.sum("seen")) + 1
    )
    base_rate = lit(history.dropna(subset="month").agg(base_rate_expr).first()[0])

    smoothed = (col("seen_late") + prior_flights * base_rate) / (
        col("seen") + prior_flights
    )
    effect = _log_odds(smoothed) - _log_odds(base_rate)
    predictions = _count_late(
        flown.filter(col("year") == year), *_FACTORS, "flight_date"
    )
    log_odds = _log_odds(base_rate)
    for factor in _FACTORS:
        effects = history.dropna(subset=factor).select(
            factor, effect.alias(f"{factor}_shift")
        )
        predictions = lookup_join(predictions, effects, [factor], "left")
        log_odds += zeroifnull(f"{factor}_shift")
    p_late = 1 / (1 + exp(-log_odds))
    return predictions.select(
        *ROUTE, "flight_date", "n_flights", "n_late", p_late.alias("p_late")
    )


def _count_late(flights: DataFrame, *group_cols: str) -> DataFrame:
    n_late = count_if(col("arr_delay") >= LATE_MINUTES)
    return flights.groupBy(*group_cols).agg(
        count("*").alias("n_flights"), n_late.alias("n_late")
    )


def _count_late_by_factor(flights: DataFrame) -> DataFrame:
    """Count all (`seen`) and late (`seen_late`) flights per factor level, other factors null."""
    return (
        _count_late(flights, *_FACTORS)
        .groupingSets([[factor] for factor in _FACTORS], *_FACTORS)
        .agg(F.sum("n_flights").alias("seen"), F.sum("n_late").alias("seen_late"))
    )


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
