"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from tallyhouse import scratch
from tallyhouse.cli import discover_queries
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_with_ties, with_rank
from tallyhouse.operators.sequences import with_previous
from tallyhouse.plans.films.reports import critics_vs_consensus
from tallyhouse.plans.flights.jobs import read_flight_files
from tallyhouse.plans.indicators import sheets
from tallyhouse.plans.indicators.jobs import read_sheets_long
from tallyhouse.plans.prices.extraction import extract_prices
from tallyhouse.plans.prices.robots import build_site_policies, with_robots_verdicts
from tallyhouse.sources.tables import read_table
from tests.awkward import make_sheet_lines, write_files
from tests.compare import assert_rows, collect_sorted_rows

N_ROWS = 60_000


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Return a function that gets a query's physical plan, including its checkpoints' plans."""
    session = spark.newSession()
    plans = []
    original_checkpoint = scratch.checkpoint
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def recording_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    def get_full_plan(name):
        plans.clear()
        plans.append(get_executed_plan(discover_queries()[name](session, sample_dir)))
        return "".join(plans)

    monkeypatch.setattr(scratch, "checkpoint", recording_checkpoint)
    return get_full_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key.

    Its session disables auto-broadcast and lowers the skew thresholds to simulate large data.
    """
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 32,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.forceOptimizeSkewedJoin": False,
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    return session.range(0, N_ROWS, 1, 16).withColumn("key", key)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def test_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(dest,LAX)" in plan("hub_arrival_delay")
    assert "struct<dest:string,arr_delay:int>" in plan("hub_arrival_delay")
    assert "GreaterThanOrEqual(fecha,2019-01-01)" in plan("review_keep_best")
    assert set(re.findall(r"y(\d+):double", plan("growth_leaders"))) == {"2012", "2022"}
    assert "html" not in plan("robots_verdicts")


@pytest.mark.parametrize(
    "name",
    ["delivered_flights", "series_summary", "series_gap_fill", "series_trend_forecast"],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python", plan(name))


def test_csv_lines_are_split_once_without_shuffle(spark, plan, tmp_path):
    assert plan("delivered_flights").count("regexp_replace(concat(") == 1
    assert "Exchange" not in get_executed_plan(
        read_flight_files(spark, write_files(tmp_path, {"a": ["x"]}))
    )


def test_sheet_rows_are_shuffled_only_when_layouts_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lines = read_table(session, awkward_dir, "indicator_lines")
    broadcast = sheets.parse_sheet_series(lines)
    monkeypatch.setattr(sheets, "_MAX_BROADCAST_ENTRIES", 1)
    shuffled = sheets.parse_sheet_series(lines)
    assert "Exchange hashpartitioning" not in get_executed_plan(broadcast)
    assert "Broadcast" not in get_executed_plan(shuffled)
    assert_rows(shuffled, collect_sorted_rows(broadcast))


def test_sheet_files_are_scanned_once(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path, {"S.csv": make_sheet_lines("", "Country Name,2020", "Alpha,1")}
    )
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def recording_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    plans.append(get_executed_plan(read_sheets_long(spark, folder, "S")))
    assert "".join(plans).count("FileScan text") == 1


def test_plans_omit_unused_expressions(plan):
    assert "priceValue" not in plan("price_by_meta")
    assert ", relative," not in plan("absolute_growth_leaders")
    assert ", relative," in plan("growth_leaders")


def test_robots_files_are_parsed_once_and_searched_with_whole_stage_codegen(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    plan_nodes = get_executed_plan(
        discover_queries()["robots_verdicts"](session, sample_dir)
    ).splitlines()
    assert sum("Exchange hashpartitioning" in node for node in plan_nodes) == 1
    search_nodes = [node for node in plan_nodes if "AS _at" in node]
    assert search_nodes and all("*(" in node for node in search_nodes)


def test_growth_ranks_share_one_checkpoint(spark, sample_dir, monkeypatch):
    checkpointed = []
    original_checkpoint = scratch.checkpoint
    monkeypatch.setattr(
        scratch,
        "checkpoint",
        lambda df: checkpointed.append(df) or original_checkpoint(df),
    )
    discover_queries()["growth_ranks"](spark, sample_dir)
    assert len(checkpointed) == 1


def test_pages_are_parsed_once_without_shuffle(spark, sample_dir, plan):
    assert plan("price_scrape_job").count("ArrowEvalPython") == 1
    assert plan("page_layout_changes").count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(
        extract_prices(read_table(spark, sample_dir, "price_pages"))
    )


@pytest.mark.parametrize(
    "name", ["airport_monthly_top_routes", "growth_leaders", "genre_top_films"]
)
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan(name))


def test_lookup_join_with_own_aggregate_splits_skewed_key(skewed):
    joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert max_partition_fraction(joined) < 0.1


def test_critics_vs_consensus_uses_skew_join(skewed):
    reviews = skewed.selectExpr(
        "key as pelicula_id", "id as critico", "id / 7 as puntuacion"
    )
    comparison = critics_vs_consensus(reviews)
    comparison.collect()
    assert "skew=true" in get_executed_plan(comparison)


def test_robots_rule_matching_uses_skew_join(skewed):
    origin = format_string("http://s%d", "key").alias("origin")
    body = lit("User-agent: *\nDisallow: /").alias("body")
    sites = skewed.select(origin, lit(200).alias("status"), body).distinct()
    urls = skewed.select(concat_ws("/", origin, "id").alias("url"))
    verdicts = with_robots_verdicts(urls, build_site_policies(sites))
    verdicts.collect()
    final_plan = get_executed_plan(verdicts).partition("== Initial Plan ==")[0]
    url_joins = re.findall(r"\w+Join.*_table_origin", final_plan)
    assert url_joins and all("skew=true" in join for join in url_joins)


@pytest.mark.parametrize(("measure", "by"), [("id", []), ("key", []), ("id", ["key"])])
def test_ranking_distributes_skewed_groups_and_values(skewed, measure, by):
    assert max_partition_fraction(with_rank(skewed, measure, by=by)) < 0.2


def test_with_previous_distributes_skewed_key(skewed):
    same_timestamp_df = skewed.withColumn(
        "time", lit("2026-01-01").cast("timestamp_ntz")
    )
    assert (
        max_partition_fraction(
            with_previous(same_timestamp_df, ["key"], "time", "id", carry=["id"])
        )
        < 0.2
    )


def test_top_with_ties_distributes_large_tie_across_partitions(skewed):
    leaders = top_with_ties(skewed.withColumn("key", -col("key")), [], "key", 10)
    assert max_partition_fraction(leaders) < 0.1
