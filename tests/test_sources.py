"""Tests for file sources, Parquet exports and stored tables."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tallyhouse.scratch import (
    IterationCheckpointer,
    releases_scratch,
    write_scratch_table,
    get_app_checkpoint_dir,
)
from tallyhouse.sources.csv_files import parse_records, read_inferred_csv
from tallyhouse.sources.parquet import write_and_read_back
from tallyhouse.sources.stored import AppendTable, MergeTable
from tallyhouse.sources.text_files import list_files, read_lines, escape_file_name
from tests.awkward import make_line_rows, write_files
from tests.compare import assert_rows

PAIR_SCHEMA = "key string, n bigint"


def create_session_with_config(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def count_scratch_tables(spark, prefix):
    return len(
        list(
            Path(get_app_checkpoint_dir(spark).removeprefix("file:")).glob(
                f"{prefix}-*"
            )
        )
    )


def add_per_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_lines_numbers_lines_per_file_within_a_partition(
    spark, tmp_path, line_end
):
    files = {f"f {i}+%.csv": ["head", "", *["same"] * i] for i in range(30)}
    session = create_session_with_config(
        spark, files_minPartitionNum=1, execution_arrow_maxRecordsPerBatch=7
    )
    lines_df = read_lines(session, write_files(tmp_path, files, line_end))
    expected = [
        row for name, content in files.items() for row in make_line_rows(name, *content)
    ]
    assert_rows(lines_df, expected)
    assert_rows(
        lines_df.filter("line = 'same'"), [row for row in expected if row[2] == "same"]
    )


def test_read_lines_preserves_order_and_leading_line_numbers_across_splits(
    spark, tmp_path
):
    content = [f"line {i}" if i % 50 < 9 else "" for i in range(3000)]
    session = create_session_with_config(spark, files_maxPartitionBytes=500)
    lines_df = read_lines(session, write_files(tmp_path, {"big.csv": content}))
    rows = sorted(lines_df.collect())
    assert lines_df.rdd.getNumPartitions() > 10
    assert [row.line for row in rows] == content
    assert [row.line_no for row in rows[:6]] == [1, 2, 3, 4, 5, 6]
    assert len({row.line_no for row in rows}) == len(content)


def test_read_lines_filters_files_by_literal_prefix_and_suffix(spark, tmp_path):
    names = ["a[1]x.csv", "a1x.csv", "A[1]x.csv", "a[1]x.csv.bak"]
    input_dir = write_files(tmp_path, dict.fromkeys(names, ["x"]))
    assert_rows(read_lines(spark, input_dir, "a[1]", ".csv"), [("a[1]x.csv", 1, "x")])
    assert_rows(
        read_lines(spark, input_dir, names=["A[1]x.csv"]), [("A[1]x.csv", 1, "x")]
    )
    assert_rows(list_files(spark, input_dir), [(name,) for name in names])
    with pytest.raises(FileNotFoundError, match=r"No file named b\*\.csv"):
        read_lines(spark, input_dir, "b", ".csv")


def test_unsupported_file_names_round_trip_when_escaped(spark, tmp_path):
    names = [
        "_late.csv",
        ".dot.csv",
        "feed 10:30.csv",
        "a/b.csv",
        "%5F 5%.csv",
        "x._COPYING_",
    ]
    input_dir = write_files(tmp_path, {escape_file_name(name): ["x"] for name in names})
    assert_rows(read_lines(spark, input_dir), [(name, 1, "x") for name in names])
    assert_rows(list_files(spark, input_dir), [(name,) for name in names])
    assert_rows(read_lines(spark, input_dir, prefix="_la"), [("_late.csv", 1, "x")])


def test_read_lines_warns_about_hidden_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ["x"], "_late.csv": ["x"], "_SUCCESS": []}
    )
    with pytest.warns(UserWarning, match="%5Flate.csv") as caught_warnings:
        read_lines(spark, input_dir)
    assert not any("SUCCESS" in str(warning.message) for warning in caught_warnings)


def test_parse_records_validates_against_declared_schema(frame):
    expected = [
        ('"a,b",1.5,2020-02-29', "a,b", 1.5, date(2020, 2, 29), None, None),
        (",,", None, None, None, None, None),
        ("a,x,never", "a", None, None, "size", "bad_double"),
        ("a,,2021-02-29", "a", None, None, "day", "bad_date"),
        ("a,x", "a", None, None, None, "too_few_fields"),
        (",,,", None, None, None, None, "too_many_fields"),
    ]
    lines_df = frame([row[:1] for row in expected], "line string")
    assert_rows(parse_records(lines_df, "name string, size double, day date"), expected)


def test_inferred_csv_widens_integers_and_preserves_text_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": ["id,code,share", "1,007,0.5", ",12,1"]}
    )
    df = read_inferred_csv(spark, input_dir, text_columns=["code"])
    assert df.dtypes == [("id", "bigint"), ("code", "string"), ("share", "double")]
    assert_rows(df, [(1, "007", 0.5), (None, "12", 1.0)])


@pytest.mark.parametrize(("note", "is_split"), [("a, b", True), ("a\nb", False)])
def test_inferred_csv_is_split_unless_fields_are_multiline(
    spark, tmp_path, note, is_split
):
    input_dir = write_files(
        tmp_path, {"a.csv": ["id,note", *[f'{n},"{note}"' for n in range(200)]]}
    )
    df = read_inferred_csv(
        create_session_with_config(spark, files_maxPartitionBytes=500), input_dir
    )
    assert_rows(df, [(n, note) for n in range(200)])
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_inferred_csv_disables_splitting_only_for_multiline_files(spark, tmp_path):
    files = {"plain [1].csv": ["id,note", *[f'{n},12" disc' for n in range(200)]]}
    files["two lines 1%.csv"] = ["id,note", '0.5,"a""', "", '"", b"']
    session = create_session_with_config(spark, files_maxPartitionBytes=500)
    df = read_inferred_csv(session, write_files(tmp_path, files))
    assert_rows(
        df, [(0.5, 'a"\n\n", b'), *[(float(n), '12" disc') for n in range(200)]]
    )
    assert df.rdd.getNumPartitions() > 3


@pytest.mark.parametrize("later", ["plain", '"quoted"', '"also open'])
def test_unclosed_quote_does_not_silently_drop_rows(spark, tmp_path, later):
    rows = ['0,"open', *[f"{n},plain" for n in range(1, 99)], f"99,{later}"]
    input_dir = write_files(tmp_path, {"a.csv": ["id,note", *rows]})
    with pytest.raises(ValueError, match="a.csv does not close"):
        read_inferred_csv(spark, input_dir)
    assert len(read_inferred_csv(spark, input_dir, multi_line=False).collect()) == 100


def test_quotes_are_validated_per_split(spark, tmp_path, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []

    def first_with_plan_capture(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.head()

    monkeypatch.setattr(dataframe_cls, "first", first_with_plan_capture)
    # Each note spans several splits, so some splits start inside a quoted field.
    note = "\n".join(['a ""b"", c'] * 20)
    rows = ["id,note", *[f'{n},"{note}"' for n in range(5)]]
    session = create_session_with_config(spark, files_maxPartitionBytes=100)
    df = read_inferred_csv(session, write_files(tmp_path, {"a.csv": rows}))
    assert_rows(df, [(n, note.replace('""', '"')) for n in range(5)])
    assert re.search(r"windowspecdefinition\(file#\w+, split#\w+, place#", plans[0])

    rows.insert(4, '9,"closed"early')
    with pytest.raises(ValueError, match='9,"closed"early'):
        read_inferred_csv(session, write_files(tmp_path, {"a.csv": rows}))


def test_export_replaces_all_partitions_in_dynamic_overwrite_mode(spark, tmp_path):
    session = create_session_with_config(
        spark, sources_partitionOverwriteMode="dynamic"
    )
    write_and_read_back(
        session.createDataFrame([("old", 1)], PAIR_SCHEMA), str(tmp_path), ["key"]
    )
    rows = [("07", 2), ("07", 2), (None, 3)]
    assert_rows(
        write_and_read_back(
            session.createDataFrame(rows, PAIR_SCHEMA), str(tmp_path), ["key"]
        ),
        rows,
    )


def test_export_refuses_to_overwrite_unrelated_files(frame, tmp_path):
    output_dir = write_files(tmp_path, {"notes.txt": ["keep me"]})
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_and_read_back(frame([("a", 1)], PAIR_SCHEMA), output_dir)
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "name", ["notes.txt", ".git", "_mine", "part-time.txt", "key=7/notes.txt"]
)
def test_export_detects_unrelated_file_among_many_partitions(frame, tmp_path, name):
    for key in range(150):
        (tmp_path / f"key={key}").mkdir()
    (tmp_path / name).write_text("keep me")
    with pytest.raises(FileExistsError, match=Path(name).name):
        write_and_read_back(frame([("a", 1)], PAIR_SCHEMA), str(tmp_path), ["key"])
    assert (tmp_path / name).exists()


def test_export_splits_skewed_partition_and_compacts_small_ones(spark, tmp_path):
    session = create_session_with_config(
        spark, adaptive_advisoryPartitionSizeInBytes="200k", shuffle_partitions=64
    )
    df = session.range(0, 200_000, 1, 16).select(
        xxhash64("id"), expr("id % 100 > 0 as hot")
    )
    assert (
        write_and_read_back(df.toDF("id", "hot"), str(tmp_path), ["hot"]).count()
        == 200_000
    )
    assert len(list(tmp_path.glob("hot=false/*.parquet"))) == 1
    assert len(list(tmp_path.glob("hot=true/*.parquet"))) > 3


def test_append_table_ignores_uncommitted_batch(spark, frame, tmp_path, stop_at_write):
    table = AppendTable(spark, str(tmp_path), PAIR_SCHEMA, ["key"])
    assert_rows(table.read(), [])
    table.write(0, frame([("a", 1)], PAIR_SCHEMA))
    table.write(1, frame([], PAIR_SCHEMA))
    with stop_at_write(1):
        table.write(2, frame([("lost", 2)], PAIR_SCHEMA))
    assert_rows(table.read(), [("a", 1)])
    table.write(2, frame([(None, 3)], PAIR_SCHEMA))
    assert_rows(table.read(), [("a", 1), (None, 3)])


def test_merge_table_applies_each_batch_exactly_once(
    spark, frame, tmp_path, stop_at_write
):
    table = MergeTable(spark, str(tmp_path), PAIR_SCHEMA, add_per_key)
    for batch in range(1, 8):
        batch_df = frame([("all", 1), (f"only {batch}", 1)], PAIR_SCHEMA)
        with stop_at_write(1, finished=batch % 3 == 0):
            table.merge(f"day-{batch}/x", batch_df)
        table.merge(f"day-{batch}/x", batch_df)
        assert_rows(
            table.read(),
            [("all", batch), *[(f"only {n + 1}", 1) for n in range(batch)]],
        )
    assert_rows(table.read(matching=frame([("all",)], "key string")), [("all", 7)])
    assert [int(Path(path).name.split("-")[0]) for path in table.superseded()] == [
        1,
        2,
        3,
        5,
    ]


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer("counting")
    df = checkpointer.store(spark.range(3))
    for _ in range(2):
        df = checkpointer.store(df.selectExpr("id + 1 AS id"))
    assert_rows(df, [(2,), (3,), (4,)])
    assert count_scratch_tables(spark, "counting") == 1


def test_operator_releases_only_its_own_scratch_tables(spark):
    @releases_scratch
    def double_ids(rows):
        return write_scratch_table(rows, "inner").selectExpr("2 * id AS id")

    input_df = write_scratch_table(spark.range(2), "given")
    assert_rows(double_ids(input_df), [(0,), (2,)])
    assert [count_scratch_tables(spark, prefix) for prefix in ("inner", "given")] == [
        0,
        1,
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_app_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
