"""The streaming jobs on made-up rows. Each is stopped within a batch and started anew."""

import os
import re
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.tables import SCHEMAS, stream_table
from tallyhouse.sources.text_files import stream_lines
from tallyhouse.streaming.films import FilmSummaries
from tallyhouse.streaming.flights import FlightIngest, RouteBoard
from tallyhouse.streaming.pages import LatestPrices, SiteOutages
from tallyhouse.streaming.quotes import PriceAlerts, PriceBars
from tests.awkward import FLIGHT_HEADER, to_arrow_table, at, write_files
from tests.compare import assert_rows


def get_failure_points(n_writes):
    """A stop in the middle of each of a batch's writes, and one after the last."""
    points = [(write, False) for write in range(1, n_writes + 1)] + [(n_writes, True)]
    return pytest.mark.parametrize("stop", points, ids=str)


@pytest.fixture
def run(spark, tmp_path, stop_at_write):
    """Delivers rows as one batch and lets a new job catch up, after a run that stops if asked."""
    inbox, numbers = tmp_path / "inbox", count()
    inbox.mkdir()

    def deliver(job_type, table, rows, *arguments, stop=None):
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[table]), inbox / f"{next(numbers)}.parquet"
        )
        stream = stream_table(spark, str(inbox), table)
        folder = str(tmp_path / "job")
        if stop:
            with stop_at_write(*stop):
                job_type(spark, folder, *arguments).catch_up(stream)
        job = job_type(spark, folder, *arguments)
        job.catch_up(stream)
        return job

    return deliver


def quote(quote_id, seen, received, text, origin="site"):
    return (quote_id, "gold", origin, at(seen), at(received), text)


@get_failure_points(2)
def test_flight_ingest(spark, tmp_path, stop_at_write, stop):
    flight = "2026,1,5,SEA,LAX,15,12,0"
    inbox = write_files(
        tmp_path / "inbox", {"a.csv": [FLIGHT_HEADER, flight, flight, "", "\t"]}
    )
    job = FlightIngest(spark, str(tmp_path / "job"))
    job.catch_up(stream_lines(spark, inbox))
    write_files(tmp_path / "inbox", {"b.csv": [flight, ",,,,,,,", FLIGHT_HEADER]})
    with stop_at_write(*stop):
        job.catch_up(stream_lines(spark, inbox))
    job.catch_up(stream_lines(spark, inbox))
    assert_rows(
        job.totals(),
        [
            ("a.csv", "valid", 1, 2, 24),
            ("a.csv", "quarantined", None, 1, None),
            ("b.csv", "valid", None, 1, None),
            ("b.csv", "quarantined", None, 1, None),
        ],
    )


def test_a_file_with_an_old_date_is_not_skipped(spark, tmp_path):
    job = FlightIngest(spark, str(tmp_path / "job"))
    for name, modified in (("new.csv", 1.8e9), ("old.csv", 1.7e9)):
        inbox = write_files(tmp_path / "inbox", {name: [FLIGHT_HEADER, ",,,,,,,"]})
        os.utime(f"{inbox}/{name}", (modified, modified))
        job.catch_up(stream_lines(spark, inbox))
    assert_rows(job.flights().select("file_name"), [("new.csv",), ("old.csv",)])


@get_failure_points(1)
def test_route_board_lets_a_route_climb_back(run, stop):
    def flights(origins, delay):
        return [(2025, None, 1, origin, "LAX", 0, delay, 0) for origin in origins]

    board = run(RouteBoard, "flights", flights("AABBCCD", 0)).read()
    assert_rows(board.select("rank", "origin"), [(1, "A"), (2, "B"), (3, "C")])
    run(RouteBoard, "flights", flights("DD", 1), stop=stop)
    board = run(RouteBoard, "flights", flights("CCD", None)).read()
    expected = [
        (1, "C", "LAX", 4, 0.0),
        (2, "D", "LAX", 4, 0.67),
        (3, "A", "LAX", 2, 0.0),
    ]
    assert_rows(board, [(2025, None, *row) for row in expected])


def test_state_partitions_can_differ_from_the_sessions(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    flight = to_arrow_table([(2025, 1, 1, "A", "B", 0, 0, 0)], SCHEMAS["flights"])
    pq.write_table(flight, tmp_path / "inbox" / "0.parquet")
    stream = stream_table(spark, str(tmp_path / "inbox"), "flights")
    RouteBoard(spark, str(tmp_path / "job")).catch_up(stream, partitions=3)
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@get_failure_points(1)
def test_film_summaries_replace_lower_scores(run, frame, stop):
    films = frame([(1, "A", 2000, "X")] * 2 + [(2, "B", 2000, "X")], SCHEMAS["films"])

    def arrive(*reviews, stop=None):
        rows = [(*review, at(0)) for review in reviews]
        return run(FilmSummaries, "film_reviews", rows, films, stop=stop).read()

    first = arrive(
        (1, None, 1.0, "2020"), (1, "a", None, "2021"), (2, "a", None, "2022")
    )
    assert_rows(first, [(1, 1.0, 1, "2021"), (2, None, 0, "2022")])
    arrive(
        (1, None, 3.0, "2020"), (1, "a", 2.01, "2021"), (9, "a", 1.0, "2020"), stop=stop
    )
    last = arrive((1, None, 2.0, "2020"), (1, "a", 2.01, "2021"), (1, "b", 5.0, "2018"))
    assert_rows(last, [(1, 2.51, 2, "2021"), (2, None, 0, "2022")])


@get_failure_points(1)
def test_latest_prices_survive_late_and_failed_fetches(run, frame, stop):
    robots = frame([("http://a", 403, None)], SCHEMAS["robots_files"])
    url = "http://a/x"
    run(LatestPrices, "price_pages", [(1, url, at(5), 200, "<p>$1</p>")], robots)
    later = [
        (2, url, at(5), 200, '<div class="priceValue">2</div>'),
        (3, url, at(1), 200, "<p>$3</p>"),
        (4, url, at(9), 404, "<p>$4</p>"),
        (5, url, at(9), 200, None),
    ]
    job = run(LatestPrices, "price_pages", later, robots, stop=stop)
    assert_rows(job.read(), [(url, 2, at(5), 1, 2.0, False)])


@get_failure_points(1)
def test_a_late_failure_joins_two_outages(run, stop):
    def fetches(*timed):
        return [(0, "http://A/x", at(hours), status, None) for hours, status in timed]

    job = run(
        SiteOutages, "price_pages", fetches((0, 500), (1, 429), (2, 404), (3, None))
    )
    assert_rows(job.read(), [("http://a", at(0), at(1), 2)])
    job = run(SiteOutages, "price_pages", fetches((2, 599), (4.01, 500)), stop=stop)
    assert_rows(job.read(), [("http://a", at(0), at(3), 4)])


@get_failure_points(1)
def test_price_bars_count_a_repeat_once_and_take_late_quotes(run, stop):
    repeated = quote(2, 2.5, 3, "$30")
    repeated_later = quote(3, 2, 26, "$20")
    run(PriceBars, "price_quotes", [quote(1, 2.5, 2.5, "$10"), repeated])
    run(PriceBars, "price_quotes", [repeated, repeated_later], stop=stop)
    last = [
        repeated_later,
        quote(4, 2, 26.1, "$99"),
        quote(5, 3, 27, "$7"),
        quote(6, 3, 27, "0"),
    ]
    assert_rows(
        run(PriceBars, "price_quotes", last).read(),
        [
            ("gold", at(2), 20.0, 30.0, 10.0, 30.0, 3),
            ("gold", at(3), 7.0, 7.0, 7.0, 7.0, 1),
        ],
    )


def test_streams_do_not_tell_batches_apart_by_the_clock(
    spark, frame, tmp_path, stop_at_write
):
    def again_at_the_same_time(job_type, table, first, second, *arguments):
        """The second batch is stopped, and is given the first one's time before it is run again."""
        inbox = tmp_path / table
        folder = tmp_path / job_type.__name__
        inbox.mkdir()
        job = job_type(spark, str(folder), *arguments)
        stream = stream_table(spark, str(inbox), table)
        pq.write_table(to_arrow_table(first, SCHEMAS[table]), inbox / "0.parquet")
        job.catch_up(stream)
        pq.write_table(to_arrow_table(second, SCHEMAS[table]), inbox / "1.parquet")
        with stop_at_write(1):
            job.catch_up(stream)
        log = folder / "checkpoint" / "offsets"
        time = r'"batchTimestampMs":\d+'
        earlier = re.search(time, (log / "0").read_text())[0]
        (log / "1").write_text(re.sub(time, earlier, (log / "1").read_text()))
        (log / ".1.crc").unlink(missing_ok=True)
        job.catch_up(stream)
        return job.read()

    films = frame([(1, "A", 2000, "X")], SCHEMAS["films"])
    low, high = ([(1, "a", score, "2020", at(0))] for score in (1.0, 3.0))
    summaries = again_at_the_same_time(FilmSummaries, "film_reviews", low, high, films)
    assert_rows(summaries, [(1, 3.0, 1, "2020")])
    repeated = [quote(1, 2, 2, "$10")]
    bars = again_at_the_same_time(PriceBars, "price_quotes", repeated, repeated)
    assert_rows(bars.select("n_quotes"), [(1,)])


@get_failure_points(3)
def test_price_alerts_wait_for_late_quotes(run, stop):
    def alerts(job):
        return job.read().select("quote_id", "previous_price", "change")

    repeated = quote(2, 3, 25, "$200")
    first = [quote(1, 0, 0, "$100"), quote(9, 1, 1, "$5", "other site"), repeated]
    assert_rows(alerts(run(PriceAlerts, "price_quotes", first)), [])

    second = [
        repeated,
        quote(3, 2, 26, "$190"),
        quote(4, 1, 26, "$1"),
        quote(5, 90, 90, "$100"),
    ]
    job = run(PriceAlerts, "price_quotes", second, stop=stop)
    assert_rows(alerts(job), [(3, 100.0, 0.9)])
    job.close()
    job.close()
    assert_rows(alerts(job), [(3, 100.0, 0.9), (5, 200.0, -0.5)])

    job = run(PriceAlerts, "price_quotes", [quote(6, 80, 91, "$100")])
    job.close()
    assert_rows(alerts(job), [(3, 100.0, 0.9), (6, 200.0, -0.5)])
