"""End-to-end tests for the batch jobs, using small synthetic inputs and hand-computed results."""

import re
from datetime import date, datetime
from math import inf

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse import cli
from tallyhouse.plans.films.catalog import read_catalog
from tallyhouse.plans.films.jobs import ReviewStore, run_film_report
from tallyhouse.plans.films.reviews import film_summaries, clean_reviews
from tallyhouse.plans.flights import ingest
from tallyhouse.plans.flights import queries as flight_queries
from tallyhouse.plans.flights.jobs import (
    FlightHistory,
    read_flight_files,
    run_flight_report,
)
from tallyhouse.plans.indicators import queries as indicator_queries
from tallyhouse.plans.indicators.growth import compute_panel_growth
from tallyhouse.plans.indicators.jobs import (
    IndicatorStore,
    ReportSettings,
    read_sheet_series,
    run_indicator_report,
    run_panel_build,
)
from tallyhouse.plans.indicators.summaries import summarize_series
from tallyhouse.sources.tables import SCHEMAS
from tests.awkward import (
    FLIGHT_HEADER,
    at,
    make_line_rows,
    make_sheet_lines,
    write_files,
    write_tables,
)
from tests.compare import assert_rows, collect_sorted_rows, run_sql

JANUARY_CSV_LINES = [
    FLIGHT_HEADER,
    "2026,1,5,SEA,LAX,15,12,0",
    "2026,1,5,BOS,LAX,5,-4,0",
    "2026,1,6,DEN,ATL,45,50,0",
    "2026,1,7,SEA,ATL,90,95,0",
]
FEBRUARY_CSV_LINES = [
    FLIGHT_HEADER,
    "cut off,1",
    "2026,2,1,BOS,LAX,30,21,0",
    "2026,2,2,ATL,DEN,10,,1",
]

CATALOG_CSV_LINES = [
    "pelicula_id,titulo,anio,genero",
    '1,"One, Two",2010,Drama',
    "2,0300,,",
    "3,New,1999,",
]

INDICATOR_SHEET = make_sheet_lines(
    "2000-01-01",
    '"Country Name","Country Code","2012","2017","2022",',
    '"Alpha, Rep.","AAA","1","2","4",',
    '"Beta","BBB","3","","6",',
    '"Gamma","CCC","0","1","2",',
    '"Delta","DDD","0","0","0",',
    '"Epsilon","EEE","","5","",',
    '"Region","LAC","2","","8",',
)


def list_subfolders(folder):
    return sorted(child.name for child in folder.iterdir() if child.is_dir())


def test_flight_report(spark, tmp_path):
    output_dir = tmp_path / "out"
    previous_input_dir = write_files(
        tmp_path / "earlier", {"march.csv": ["", "2026,3,1,A,B,0,0,0"]}
    )
    report_without_hub = run_flight_report(spark, previous_input_dir, str(output_dir))
    assert "dest_delay" not in [row.report for row in report_without_hub.collect()]

    folder = write_files(
        tmp_path / "in", {"jan.csv": JANUARY_CSV_LINES, "feb.csv": FEBRUARY_CSV_LINES}
    )
    assert_rows(
        run_flight_report(spark, folder, str(output_dir)),
        [
            ("dest_delay", None, None, "LAX", None, 9.67, None),
            ("top_routes", None, "BOS", "LAX", 2, 8.5, None),
            ("top_routes", None, "ATL", "DEN", 1, None, None),
            ("top_routes", None, "DEN", "ATL", 1, 50.0, None),
            ("top_routes", None, "SEA", "ATL", 1, 95.0, None),
            ("top_routes", None, "SEA", "LAX", 1, 12.0, None),
            ("monthly_routes", 1, "BOS", "LAX", 1, None, 1),
            ("monthly_routes", 1, "DEN", "ATL", 1, None, 2),
            ("monthly_routes", 1, "SEA", "ATL", 1, None, 3),
            ("monthly_routes", 2, "ATL", "DEN", 1, None, 1),
            ("monthly_routes", 2, "BOS", "LAX", 1, None, 2),
        ],
    )
    assert list_subfolders(output_dir / "flights") == ["month=1", "month=2"]
    assert sorted(spark.read.parquet(f"{output_dir}/flights").columns) == sorted(
        ingest.COLUMNS
    )
    quarantine = spark.read.parquet(f"{output_dir}/quarantine")
    assert_rows(quarantine, [("feb.csv", "cut off,1", "too_few_fields", None)])


def test_validation_is_unaffected_by_column_pruning(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": [*JANUARY_CSV_LINES[:2], "2026,1,5,SEA,JFK,15,12,false"]}
    )
    assert_rows(
        ingest.valid_flights(read_flight_files(spark, folder)).select("dest"),
        [("LAX",)],
    )


def test_month_export_totals(spark, data_dir):
    sql = """
    select month, count(*), count(distinct (origin, dest)), sum(dep_delay)::bigint,
           sum(arr_delay)::bigint, 1
    from flights group by month
    """
    totals = flight_queries.flight_month_export(spark, data_dir)
    assert_rows(totals, collect_sorted_rows(run_sql(sql, data_dir)))


@pytest.mark.parametrize(
    ("write", "finished"), [(1, False), (2, True), (3, False), (3, True)]
)
def test_history_loads_each_file_exactly_once(
    spark, frame, tmp_path, stop_at_write, write, finished
):
    history = FlightHistory(spark, str(tmp_path / "history"))
    initial_flights = frame(
        [(2026, 1, 1, "A", "B", 0, 100, 0), (None,) * 8], SCHEMAS["flights"]
    )
    history.start_from(initial_flights)
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }

    landing_dir = write_files(tmp_path / "inbox", {"b.csv": FEBRUARY_CSV_LINES})
    with stop_at_write(write, finished):
        history.load_new_files(landing_dir)
    assert history.flights().count() == (4 if (write, finished) == (3, True) else 2)

    write_files(
        tmp_path / "inbox", {"a.csv": JANUARY_CSV_LINES, "c.csv": [FLIGHT_HEADER]}
    )
    history.start_from(initial_flights)
    history.load_new_files(landing_dir, files_per_load=2)
    assert history.load_new_files(landing_dir) == 0
    expected = [(2026, 1, 5, 5, 253), (2026, 2, 2, 1, 21), (None, None, 1, 0, None)]
    assert_rows(history.monthly_totals(), expected)
    assert_rows(history.quarantine().select("corrupt_record"), [("cut off,1",)])
    assert_rows(history.loaded_files(), [("a.csv",), ("b.csv",), ("c.csv",)])
    assert initial_mtimes == {file: file.stat().st_mtime_ns for file in initial_mtimes}


def test_film_report(frame, tmp_path):
    reviews = [
        (1, "a", 4.5, "2020-05-12"),
        (1, "a", 5.0, "2020-05-12"),
        (1, "b", 4.0, "2018-11-01"),
        (2, "a", 4.8, "2019-01-01"),
        (2, "c", 3.5, "2022-01-20"),
        (9, "c", 1.0, "2022-01-20"),
    ]
    report = run_film_report(
        frame([(*review, at(0)) for review in reviews], SCHEMAS["film_reviews"]),
        write_files(tmp_path / "in", {"films.csv": CATALOG_CSV_LINES}) + "/films.csv",
        str(tmp_path / "out"),
    )
    assert_rows(
        report,
        [
            ("One, Two", 2010, "Drama", 5.0, 1, "2020-05-12"),
            ("0300", None, None, 4.15, 2, "2022-01-20"),
        ],
    )
    assert list_subfolders(tmp_path / "out") == [
        "anio=2010",
        "anio=__HIVE_DEFAULT_PARTITION__",
    ]


def test_film_summaries_include_outlier_scores(frame):
    reviews = [
        (1, critic, score, "2020", at(0))
        for critic, score in (("a", 1e300), ("b", 4.0))
    ]
    summary = film_summaries(clean_reviews(frame(reviews, SCHEMAS["film_reviews"])))
    assert_rows(summary, [(1, 5e299, 2, "2020")])


def test_review_store_resumes_backfill_and_is_order_independent(
    spark, frame, tmp_path, stop_at_write
):
    scores = {2019: 3.0, 2020: 4.0, 2021: 4.0, 2022: inf}
    rows = [
        (1, None, score, "2019-06-01", datetime(year, 1, 1))
        for year, score in scores.items()
    ]
    reviews = frame(rows, SCHEMAS["film_reviews"])
    best_review = (1, None, "2019-06-01", 4.0, rows[1][4])

    store = ReviewStore(spark, str(tmp_path / "stopped"))
    with stop_at_write(2):
        store.backfill(reviews)
    assert_rows(store.read().select("puntuacion"), [(3.0,)])
    store.backfill(reviews)
    assert_rows(store.read(), [best_review])
    assert len(list_subfolders(tmp_path / "stopped")) == len(scores)

    out_of_order_store = ReviewStore(spark, str(tmp_path / "backwards"))
    for batch_id, year in enumerate([2022, 2021, 2020, 2021, 2019]):
        out_of_order_store.merge(
            str(batch_id), reviews.filter(F.year("received_at") == year)
        )
    assert_rows(out_of_order_store.read(), [best_review])


def test_backfills_with_same_year_and_row_count_are_both_merged(spark, frame, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    reviews = [(1, critic, 3.0, "2020-01-01", at(0)) for critic in ("a", "b")]
    for review in reviews:
        store.backfill(frame([review], SCHEMAS["film_reviews"]))
    assert_rows(store.read().select("critico"), [("a",), ("b",)])


def test_unparseable_catalog_year_is_null(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.csv": [CATALOG_CSV_LINES[0], "1,A,N/A,", "2,B,1999,", "3,C,2001.0,"]},
    )
    years = read_catalog(spark, folder).select("pelicula_id", "anio")
    assert_rows(years, [(1, None), (2, 1999), (3, 2001)])


def test_panel_built_from_sheets_is_valid_report_input(spark, tmp_path):
    header = "Note,Land,Country Code,Indicator Name,Indicator-Code,2012,2022,2022,,1990"
    lines = [
        "One line of preamble",
        header,
        " x,Alpha,AAA,Beds,B,2,3,9,lost,1",
        ",Beta,,Beds,B,..",
    ]
    folder = write_files(tmp_path / "sheets", {"S.csv": lines})
    panel = run_panel_build(
        spark, folder, str(tmp_path / "panel"), 1, {"land": "country"}, "S"
    )
    assert_rows(
        panel.select(
            "country", "country_code", "indicator_name", "y2012", "y2013", "extras"
        ),
        [
            ("Alpha", "AAA", "Beds", 2.0, None, ["note= x", "2022=9", "1990=1"]),
            ("Beta", None, "Beds", None, None, ["note=", "2022=", "1990="]),
        ],
    )
    assert_rows(compute_panel_growth(panel), [("B", "Alpha", 1.0, 0.5)])


def test_sheets_with_different_headers_share_normalized_columns(spark, tmp_path):
    first_file, second_file = (f"API_SH.XPD.CHEX{i}.csv" for i in (1, 2))
    lines = make_line_rows(
        first_file, *make_sheet_lines("", "Country Name,2020,Foot/Note", "Alpha,1.5,x")
    )
    lines += make_line_rows(
        second_file, *make_sheet_lines("", "2019, country-name ", "2,Beta")
    )
    folder = write_tables(tmp_path, {"indicator_lines": lines})
    expected_columns = ["file_name", "country_name", "foot_note", "2019", "2020"]
    assert (
        indicator_queries.normalized_sheets(spark, folder).columns == expected_columns
    )
    renamed = indicator_queries.renamed_sheets(spark, folder)
    assert renamed.columns[1] == "country"
    assert_rows(
        renamed,
        [
            (first_file, "Alpha", "x", None, "1.5"),
            (second_file, "Beta", None, "2", None),
        ],
    )


def test_late_deliveries_are_relative_to_most_frequent_month_in_file(spark, tmp_path):
    months = [
        "2026,2",
        "2026,2",
        "2026,2",
        "2026,1",
        "2025,11",
        "2025,11",
        "2026,3",
        "2025,13",
    ]
    lines = make_line_rows(
        "feb.csv", FLIGHT_HEADER, *[f"{month},1,A,B,0,0,0" for month in months]
    )
    folder = write_tables(tmp_path, {"flight_lines": lines})
    late_deliveries = flight_queries.flight_late_deliveries(spark, folder)
    assert_rows(
        late_deliveries, [("feb.csv", 2026, 1, 1, 1), ("feb.csv", 2025, 11, 2, 3)]
    )


def test_growth_is_sorted_descending(spark, sample_dir):
    rows = indicator_queries.growth_in_order(spark, sample_dir).collect()
    sort_keys = [
        (-row.crecimiento_absoluto, row.indicator_code, row.country) for row in rows
    ]
    assert len(sort_keys) > 100 and sort_keys == sorted(sort_keys)


def test_revisions_compare_first_and_latest_release(spark, tmp_path):
    releases = {"2021-01-01": "2,5,", "2022-01-01": "9,6,1", "2023-01-01": "3,5,"}
    header = "Indicator Code,Country Name,2018,2019,2020"
    lines = [
        line
        for day, values in releases.items()
        for line in make_line_rows(
            f"API_SH.XPD.CHEX{day}.csv", *make_sheet_lines(day, header, f"I,X,{values}")
        )
    ]
    folder = write_tables(tmp_path, {"indicator_lines": lines})
    revisions = indicator_queries.indicator_revisions(spark, folder)
    assert_rows(revisions, [("I", "X", 2018, 2.0, 3.0, date(2023, 1, 1), 0.5)])


def test_sheet_summaries(spark, tmp_path):
    series = read_sheet_series(
        spark, write_files(tmp_path, {"S.csv": INDICATOR_SHEET}), prefix="S"
    )
    assert_rows(
        summarize_series(series).select(
            "country_code", "n_years", "mean_value", "median_value", "cagr"
        ),
        [
            ("AAA", 3, 7 / 3, 2.0, 1.0),
            ("BBB", 2, 4.5, 4.5, 1.0),
            ("CCC", 3, 1.0, 1.0, 0.0),
            ("DDD", 3, 0.0, 0.0, 0.0),
            ("EEE", 1, 5.0, 5.0, None),
            ("LAC", 2, 5.0, 5.0, 3.0),
        ],
    )
    annualized = summarize_series(
        series.filter("country_code = 'BBB'"), by_elapsed_years=True
    )
    assert_rows(annualized.select("cagr", "cagr_label"), [(2**0.1 - 1, "7.177%")])


def test_summary_labels(spark, awkward_dir):
    labels = indicator_queries.summary_labels(spark, awkward_dir)
    assert_rows(
        labels.filter(col("country").isin("Single", "Two signs")),
        [
            ("J", "Single", "5.000%", "5.000%", None),
            ("J", "Two signs", "0.500%", "0.500%", "-150.000%"),
        ],
    )


def test_indicator_report(spark, tmp_path):
    folder = write_files(
        tmp_path, {"S.csv": INDICATOR_SHEET, "Metadata_S.csv": ["other", "things"]}
    )
    report = run_indicator_report(
        spark, folder, "S", ReportSettings(focus_country="ALPHA, rep.")
    )
    summary = dict(
        year_start=2012.0, year_end=2022.0, mean_value=7 / 3, median_value=2.0, cagr=1.0
    )
    rankings = {
        "top_absolute": [("Alpha, Rep.", 1, 3.0), ("Beta", 1, 3.0), ("Gamma", 3, 2.0)],
        "top_relative": [("Gamma", 1, inf), ("Alpha, Rep.", 2, 3.0), ("Beta", 3, 1.0)],
    }
    benchmark_series = {
        ("Alpha, Rep.", "focus"): (1.0, 2.0, 4.0),
        ("Region", "benchmark"): (2.0, None, 8.0),
    }
    expected = []
    for measure, value in summary.items():
        expected.append(("summary", "Alpha, Rep.", measure, None, None, value))
    for section, leaders in rankings.items():
        for country, rank, value in leaders:
            expected.append((section, country, "growth", None, rank, value))
    for series_key, values in benchmark_series.items():
        for year, value in zip((2012, 2017, 2022), values):
            expected.append(("benchmark", *series_key, year, None, value))
    assert_rows(report, [("S.csv", *row) for row in expected])

    with pytest.raises(FileNotFoundError, match="API_SH.XPD.CHEX"):
        run_indicator_report(spark, folder)


def test_indicator_store_keeps_latest_value(spark, frame, tmp_path, stop_at_write):
    def make_release(file_name, release_date, cells):
        lines = make_sheet_lines(
            release_date, "Country Name,Indicator Code,2020,2021", f"X,I,{cells}"
        )
        return frame(make_line_rows(file_name, *lines), SCHEMAS["indicator_lines"])

    store = IndicatorStore(spark, str(tmp_path))
    store.merge("first", make_release("a.csv", "2025-01-01", "2,"))
    latest_record = ("I", "X", 2020, 2.0, date(2025, 1, 1), "a.csv")
    with stop_at_write(1):
        store.merge("second", make_release("b.csv", "pending", "9,7"))
    assert_rows(store.read(), [latest_record])
    store.merge("second", make_release("b.csv", "pending", "9,7"))
    assert_rows(store.read(), [latest_record, ("I", "X", 2021, 7.0, None, "b.csv")])


def test_cli_commands(spark, awkward_dir, tmp_path, capsys):
    flights = write_files(tmp_path / "flights", {"jan.csv": JANUARY_CSV_LINES})
    sheets = write_files(tmp_path / "sheets", {"S.csv": INDICATOR_SHEET})
    catalog = write_files(tmp_path / "films", {"a.csv": CATALOG_CSV_LINES})
    reviews, pages, robots = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("film_reviews", "price_pages", "robots_files")
    )
    cases = [
        (["flight-report", flights], "dest_delay"),
        (["load-flights", flights], "Loaded 1 new"),
        (["export-flights", f"{awkward_dir}/flights.parquet"], "n_files"),
        (["export-panel", f"{awkward_dir}/indicator_panel.parquet"], "country_code"),
        (["film-report", reviews, catalog], "One, Two"),
        (["merge-reviews", "all", reviews], ""),
        (["indicator-report", "--prefix", "S", "--country", "Beta", sheets], "Beta"),
        (["merge-sheets", "--prefix", "S", "all", sheets], ""),
        (["price-scrape", pages, robots], "$1001.50 USD"),
        (["plan-crawl", pages, robots], "start_seconds"),
        (["build-panel", "--prefix", "S", "--preamble-lines", "4", sheets], "y2022"),
        (["stream", "flight-ingest", flights], ""),
        (["query", "hub_arrival_delay", awkward_dir, "--output-dir"], "LAX"),
    ]
    for args, expected_text in cases:
        output_dir = tmp_path / args[0]
        cli.main([*args, str(output_dir)])
        assert expected_text in capsys.readouterr().out
        assert list(output_dir.rglob("_SUCCESS"))
    with pytest.raises(SystemExit, match="needs --table"):
        cli.main(["stream", "film-summaries", flights, str(tmp_path / "unused")])


def test_cli_prints_growth_leaders_in_rank_order(spark, tmp_path, capsys):
    rows = [f"Land {n},1,{n}" for n in (3, 9, 2, 7, 5)]
    folder = write_files(
        tmp_path / "in",
        {"S.csv": make_sheet_lines("", "Country Name,2012,2022", *rows)},
    )
    cli.main(["indicator-report", "--prefix", "S", folder, str(tmp_path / "out")])
    assert re.findall(r"top_absolute\|Land (\d)", capsys.readouterr().out) == list(
        "97532"
    )
