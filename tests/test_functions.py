"""Tests for column functions with ANSI mode enabled and disabled."""

import csv
import io
from datetime import date, datetime
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import dates, numbers, prices, text, urls
from tallyhouse.functions.csv import csv_fields

# Each case is (function, argument types, {arguments: expected result}).
CASES = [
    (
        prices.clean_price,
        ["string"],
        {
            "$67,542.30": 67542.30,
            "  $1,234.56  ": 1234.56,
            "500": 500.0,
            "-$5": 5.0,
            "1e5": 15.0,
        }
        | {"1.234,56": 1.23456, "$1.2K": 1.2, "7.": 7.0, ".5": 0.5}
        | dict.fromkeys(["", None, "n/a", "1.2.3", ".", "٣", "9" * 400]),
    ),
    (
        prices.is_dollar_amount,
        ["string"],
        {"$1,0.5": True, "$...": True, "$": False, "$1\n": False, "1": False},
    ),
    (
        prices.price_label,
        ["double"],
        {
            1204.5: "$1204.50 USD",
            1.005: "$1.01 USD",
            1e21: f"${10**21}.00 USD",
            None: None,
        },
    ),
    (
        numbers.parse_int,
        ["string"],
        {"+12": 12, "-007": -7}
        | dict.fromkeys([" 1", "1\n", "1.0", "2147483648", "-", ""]),
    ),
    (
        numbers.parse_number,
        ["string"],
        {" -1.5e2 ": -150.0, ".5": 0.5}
        | dict.fromkeys(["1d", "0x1p3", "NaN", "1e999", "..", ""]),
    ),
    (numbers.finite, ["double"], {0.0: 0.0, nan: None, -inf: None, None: None}),
    (
        numbers.rounded_mean,
        ["bigint", "bigint"],
        {(201, 200): 1.01, (-1, 8): -0.13, (2**62, 2**61): 2.0, (0, 0): None},
    ),
    (
        numbers.relative_growth,
        ["double", "double"],
        {
            (2.0, 3.0): 0.5,
            (0.0, 2.0): inf,
            (-0.0, -2.0): -inf,
            (0.0, 0.0): None,
            (None, 1.0): None,
        },
    ),
    (
        numbers.compound_growth,
        ["double", "double", "int"],
        {
            (1.0, 4.0, 2): 1.0,
            (0.0, 4.0, 0): 0.0,
            (2.0, -1.0, 1): -1.5,
            (2.0, 0.0, 3): -1.0,
        }
        | dict.fromkeys([(5.0, 5.0, 0), (2.0, -1.0, 2)]),
    ),
    (
        dates.calendar_date,
        ["int", "int", "int"],
        {(2020, 2, 29): date(2020, 2, 29)}
        | dict.fromkeys(
            [(2021, 2, 29), (2021, 13, 1), (2021, 1, 0), (0, 1, 1), (None, 1, 1)]
        ),
    ),
    (
        dates.iso_date,
        ["string"],
        {"2020-02-29": date(2020, 2, 29)}
        | dict.fromkeys(["2021-02-29", "2020-2-3", "2020-02-03 1"]),
    ),
    (
        dates.epoch_micros,
        ["timestamp_ntz"],
        {datetime(2026, 3, 8, 2, 0, 0, 1): 1772935200000001},
    ),
    (
        dates.start_of_hour,
        ["timestamp_ntz"],
        {
            datetime(2026, 3, 8, 2, 59, 59, 999999): datetime(2026, 3, 8, 2),
            datetime(1969, 12, 31, 23, 1): datetime(1969, 12, 31, 23),
        },
    ),
    (
        urls.url_origin,
        ["string"],
        {
            "HTTPS://A.example:8/x": "https://a.example:8",
            "http://a#/": "http://a",
            "a/b": None,
        },
    ),
    (
        urls.url_target,
        ["string"],
        {"http://a": "/", "http://a?q": "?q", "http://a/%C3%A9+%2B%zz%2": "/é++%zz%2"},
    ),
    (text.snake_case, ["string"], {"\t Unit / Sub-Scale\xa0": "unit___sub_scale"}),
    (
        csv_fields,
        ["string"],
        {"": [""], 'a"b,"c': ['a"b', '"c'], '"a"b,': ['"a"b', ""], ',""': ["", ""]}
        | {'A""B,"C""D",""""': ['A""B', 'C"D', '"']}
        | {'"' + 'a""' * 100_000 + '"': ['a"' * 100_000]},
    ),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("any_ansi_mode")
@pytest.mark.parametrize(
    "function, types, results", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_returns_expected_values(frame, function, types, results):
    rows = [args if len(types) > 1 else (args,) for args in results]
    df = frame(
        rows, ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types))
    )
    actual = df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()
    assert actual == list(results.values())


@settings(max_examples=15, deadline=None, database=None)
@given(
    records=st.lists(st.lists(st.text('a ,"\\é😀'), min_size=1), min_size=20),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_csv_fields_parses_csv_writer_output(frame, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines_df = frame(
        [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines_df.select(csv_fields(col("line"))).collect()
    ] == records
