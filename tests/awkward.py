"""Edge-case data for all nine input tables. All rows, valid or malformed, are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

YEARS = range(1995, 2025)
PANEL_SCHEMA = (
    "country string, country_code string, indicator_name string, indicator_code string"
)
PANEL_SCHEMA += "".join(f", y{year} double" for year in YEARS)
FLIGHT_HEADER = "year,month,day,origin,dest,dep_delay,arr_delay,cancelled"


def to_arrow_table(rows: list, schema: str) -> pa.Table:
    """Convert rows to an Arrow table with the given DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each table as a Parquet file and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name] or PANEL_SCHEMA),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_files(
    output_dir: Path, files: dict[str, list[str]], line_end: str = "\n"
) -> str:
    """Write text files to a directory, creating it if needed, and return its path."""
    output_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (output_dir / name).write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(output_dir)


def make_line_rows(file_name: str, *lines: str, first: int = 1) -> list[tuple]:
    """Build (file name, line number, line) rows for one file, numbered from `first`."""
    return [
        (file_name, line_number, line) for line_number, line in enumerate(lines, first)
    ]


def make_sheet_lines(release_date: str, *lines: str) -> list[str]:
    """Prepend the metadata preamble to a sheet's header and data lines."""
    return [
        '\ufeff"Data Source","Test",',
        "",
        f'"Last Updated Date","{release_date}",',
        "",
        *lines,
    ]


def make_panel_row(
    country: str, code: str | None, indicator: str, values: dict[int, float]
) -> tuple:
    """Build a wide-format panel row with one column per year."""
    return (country, code, None, indicator, *[values.get(year) for year in YEARS])


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after midnight on a DST transition date."""
    return datetime(2026, 3, 8) + timedelta(hours=hours)


FLIGHTS = [
    *[(2019, 1, day, "JFK", "LAX", day, 2 * day + 1, 0) for day in range(1, 13)],
    *[(2025, 2, 1, "JFK", "LAX", 0, 1, 0)] * 3,
    *[(2019, 3, 1, "LAX", "MIA", 5, -int(i == 0), 0) for i in range(8)],
    *[(2024, 3, 1, "LAX", "ORD", 5, i, 0) for i in range(11)],
    (2025, 1, 28, "LAX", "MIA", None, None, 1),
    (2019, 1, 29, "MIA", "LAX", 2**31 - 1, 2**31 - 1, 1),
    (2019, 1, 29, "MIA", "LAX", 2**31 - 1, 2**31 - 1, 2),
    (2020, 2, 29, "lax", " LAX", 0, 14, 0),
    (2021, 2, 29, "AAAA", "BBBB", 0, 15, 0),
    (2021, 13, 0, "BBBB", "AAAA", 0, None, 0),
    (0, 1, 1, "", "LAX\n", 0, 0, 0),
    (10_000, 1, 1, "ORD", "ORD", 0, 0, 0),
    (2**31 - 1, 12, 2**31 - 1, "ÁÉÍ", "😀", 0, 0, None),
    (2025, -1, -(2**31), None, "LAX", 1, 1, 0),
    (2025, 6, 1, "NEW", None, 1, 1, 0),
    (2025, 6, 1, "NEW", "OLD", 1, 99, 0),
    *[(None,) * 8] * 2,
]

FLIGHT_LINES = [
    *make_line_rows(
        "plain.csv",
        FLIGHT_HEADER,
        *["2026,1,15,MIA,LAX,15,10,0"] * 2,
        '2026,"07",+1,"A, B","say ""hi""",-0,,1',
        '2026,13,0, lax ,"",2147483647,-2147483648,2',
        ",,,,,,,",
        "",
        "   ",
        "\t",
        FLIGHT_HEADER,
        "2026,1,15,MIA,LAX,15,10,0,",
        "2026,1,15,MIA,LAX,15,10",
        "2026;1;15;MIA;LAX;15;10;0",
        "2026,1,15,MIA,LAX, 15,1.0,0",
        "2026,1,15,MIA,LAX,15,2147483648,0",
        "2026,1,15,MIA,LAX,15,10,٣",
        "2026,+,15,MIA,LAX,NA,10,0",
        '"' + "x" * 100_000 + '"',
    ),
    *make_line_rows(
        "odd name [1]+50%.csv", FLIGHT_HEADER.upper(), "2025,12,31,JFK,LAX,1,2,0"
    ),
    *make_line_rows(
        "no_header.csv", "2026,2,1,JFK,LAX,1,2,0", "2026,2,2,JFK,LAX,1,2,0"
    ),
    *make_line_rows("blank_header.csv", "", "2026,2,3,JFK,LAX,1,2,0"),
    *make_line_rows("lost_header.csv", "2026,2,4,JFK,LAX,1,2,0", first=2),
    *make_line_rows("header_only.csv", FLIGHT_HEADER + " "),
]

FILMS = [
    *[(1, "Plain", 2001, "Drama")] * 2,
    (1, "Other  Title", 2001, "drama"),
    (2, " PLAIN ", 2001, "Drama"),
    (3, "other title", 2001, None),
    (3, "plain", 2001, ""),
    (4, "Plain", 1950, "Drama"),
    (5, 'Comma, "quote" and \\', None, "Acción"),
    (6, "Line\nbreak\r\nand\rreturn", 2002, "映画"),
    (7, "007", 2002, "Drama"),
    (8, "", 2002, "Drama"),
    (9, "  ", 2002, "Drama"),
    (2**62 + 1, "titulo", 2003, "genero"),
    (None, "Plain", 2001, "Drama"),
    (None, None, None, None),
]

REVIEWS = [
    (
        film,
        critic,
        score,
        date,
        datetime(2019 + index % 3, 1, 1) - timedelta(seconds=index % 2),
    )
    for index, (film, critic, score, date) in enumerate(
        [
            *[
                (film, critic, 4.0, "2020-01-01")
                for film in (1, 2, 4)
                for critic in "abcde"
            ],
            *[
                (1, "a", score, "2019-01-01")
                for score in (4.5, 5.0, 5.0, nan, inf, None)
            ],
            *[
                (3, critic, score, "2021-05-05")
                for critic, score in (("a", 1.0), ("A", 1.01))
            ],
            *[(5, None, score, "2022-02-30") for score in (1.0, -1.0)],
            *[(6, "b", score, "2025-03-01") for score in (nan, -inf)],
            (7, "a", 3.0, "2018-12-31"),
            (7, " ", 3.0, "12/28/2025"),
            (7, "b", 3.0, ""),
            (7, "b", 3.0, None),
            (7, "b", 3.0, "0000-01-01"),
            (8, "", 9.5, "2023-04-05 00:00"),
            (8, "c", -0.0, "soon"),
            (8, "f", 2.0, "2025-01-01"),
            (99, "c", 2.0, "2025-06-01"),
            (None, "c", 2.0, "2024-06-01"),
        ]
    )
]

INDICATOR_LINES = [
    *make_line_rows(
        "API_SH.XPD.CHEX.A_rel1.csv",
        *make_sheet_lines(
            "2025-01-01",
            '"Country Name","Country Code","Indicator Code","2012","2017","2022",',
            '"Alpha, ""Rep.""","AAA","I","1","2","4",',
            *['"Guatemala","GTM","I","3","","6",'] * 2,
            '"Zero","ZZZ","I","0","..","-2",',
            '"Flat","FFF","I","0","n/a","0",',
            '"Region","LAC","I","2","NaN","8","surplus","more"',
            "",
            "  ",
            '"Short",,"I","1e3"',
            ',,,"1d","inf"," 7 "',
        ),
    ),
    *make_line_rows(
        "API_SH.XPD.CHEX.A_rel2.csv",
        *make_sheet_lines(
            "pending",
            "2022,COUNTRY/CODE, Country-Name ,indicator-code,2009,2022,A Note,a-note,2025 est",
            "9,GTM,GUATEMALA,I,1,8,x,y,3",
            "7,GTM,Guatemala,I,5,8,x,y,3",
        ),
    ),
    *make_line_rows(
        "API_SH.XPD.CHEX.A_rel0.csv",
        *make_sheet_lines("2025-02-30", "Country,2012,2022", "X,1,2"),
    ),
    *make_line_rows(
        "API_SH.XPD.CHEX.old.csv",
        *make_sheet_lines("0001-01-01", "Country Name,Indicator Code,1", "X,I,1"),
    ),
    *make_line_rows("API_SH.XPD.CHEX.cut.csv", *make_sheet_lines("2025-01-01")),
    *make_line_rows(
        "API_SH.XPD.CHEX.A_rel1.csv.bak",
        *make_sheet_lines("2030-01-01", "Country Name,2012", "X,1"),
    ),
    *make_line_rows(
        "api_sh.xpd.chex.a.csv",
        *make_sheet_lines("2030-01-01", "Country Name,2012", "X,1"),
    ),
]

PANEL = [
    *[
        make_panel_row(f"Tie {n}", f"T{n}", "I", {2012: 1.0, 2022: 2.005})
        for n in range(12)
    ],
    make_panel_row("Guatemala", "GTM", "I", {year: year % 7 + 0.5 for year in YEARS}),
    make_panel_row(
        "GUATEMALA",
        None,
        "I",
        {1995: 1.0, 2000: nan, 2005: inf, 2012: 3.0, 2022: 2.9999},
    ),
    make_panel_row(" Guatemala", "lac", "I", {2012: 0.0, 2022: 2.0}),
    make_panel_row("Falling", "FAL", "I", {2012: -0.0, 2022: -2.0}),
    make_panel_row("Zeros", "ZER", "I", dict.fromkeys(YEARS, 0.0)),
    make_panel_row("Region B", "LAC", "I", {2012: 9.0, 2013: 9.0}),
    make_panel_row("Region A", "LAC", "I", {2012: 2.0, 2022: 80.0}),
    make_panel_row("World", "WLD", "I", {2012: 1.0, 2022: 99.0}),
    make_panel_row("Empty", "EMP", "J", {2020: nan}),
    make_panel_row("Single", "SIN", "J", {2024: 5.0}),
    make_panel_row("Level below", "NEG", "J", {2012: -3.0, 2022: -3.0}),
    make_panel_row("Level above", "POS", "J", {2012: 3.0, 2022: 3.0}),
    make_panel_row("Two signs", "TWO", "J", {2012: 2.0, 2022: -1.0}),
    make_panel_row("Three signs", "THR", "J", {2012: 2.0, 2015: 1.0, 2022: -1.0}),
    make_panel_row("Slight", "SLI", "J", {2012: 0.125, 2022: 0.124}),
    make_panel_row("World", "WLD", "K", {2012: 1.0}),
]

HTML_PAGES = [
    '<meta property="og:price:amount" content="2">'
    '<div class="priceValue"> <span>$1,001.5</span></div>',
    '<span class="sc-a/sc-b.sc-c-0">n/a</span><div class="priceValue">7</div><p>$9</p>',
    '<meta property="og:price:amount" content=""><meta name="twitter:data1" content="8">',
    "<META NAME=twitter:data1 CONTENT='&#36;8.005'/><div><span>$1</span> <span>2</span></div>",
    "<p>$1.2.3</p><span>$,</span><p>&nbsp;$4\n<!-- 5 --></p>",
    '<!-- <p>$4</p> --><script>"<p>$5</p>"</script><STYLE>p{content:"<p>$6</p>"}</STYLE >',
    "<div title='a > b' class=\"x priceValue__1\">$3<script>tick(9)</script><br>0</br></div>",
    "<div class=pricevalue>a < b &amp; c<p>one<p>two</span></div>three<b><p>$6</b>7",
    '<div class/><span class="a" class="b"/>$1<p class=a/b/>$2<img src=x>5',
    "<div>" * 3000 + "$12",
    '<div class="priceValue">$5<span class="cut',
    "",
    None,
]

URLS = [
    "https://a.example/private/x",
    "https://A.EXAMPLE/private/open?q=1#top",
    "https://a.example/caf%C3%A9/+%zz%",
    "https://a.example",
    "https://a.example?q",
    "https://b.example:8443/x",
    "https://c.example/x",
    "https://d.example/x",
    "https://e.example/x",
    "https://f.example/x",
    "https://g.example/x",
    "https://h.example/x",
    "https://unknown.example/x",
    "a.example/private/x",
]

PAGES = [
    (page_id, *page)
    for page_id, page in enumerate(
        [
            *[
                (URLS[0], at(index // 2), 200, html)
                for index, html in enumerate(HTML_PAGES)
            ],
            *[(url, at(1), 304, "<p>$2.675</p>") for url in URLS],
            *[
                (URLS[1], at(hours), 503, "<p>$1</p>")
                for hours in (0, 1, 2, 3.001, 9, 9)
            ],
            *[
                (URLS[5], at(2.5), status, None)
                for status in (None, 399, 400, 429, 599, 600)
            ],
            *[(URLS[-1], at(1), 500, None)] * 2,
        ]
    )
]

ROBOTS = [
    (
        "https://a.example",
        200,
        "Disallow: /\r\nUser-agent: *\r\nUSER-AGENT : Other # and us\rAllow: /private/open\n  \n"
        "Disallow: /private\nAllow: /private/x\nDisallow: /café/+%zz\nDisallow: ?q\n\nDisallow: /\n"
        "User-agent: *\nDisallow: /",
    ),
    (
        "https://b.example:8443",
        299,
        "User-agent: mozilla\n\nUser-agent: *\nUser-agent: moz\nDisallow:\n"
        "User-agent: ZILLA\nuser-agent: zilla\nSitemap: x\nDisallow: /*\nDisallow: /%78",
    ),
    (
        "https://c.example",
        200,
        "User-agent:Moz\nCrawl-delay:5\nUser-agent:*\nDisallow:/\nAllow",
    ),
    ("https://d.example", 403, None),
    ("https://e.example", 404, "User-agent: *\nDisallow: /"),
    ("https://f.example", 302, ""),
    ("https://g.example", None, "User-agent: *\nDisallow: /"),
    ("https://h.example", 200, None),
    ("https://i.example", 200, "\ufeffUser-agent: *\nDisallow: /"),
]

_EDGE_CASE_PRICE_TEXTS = [
    None,
    "",
    " ",
    "$...",
    "1.2.3",
    "0",
    "-$8",
    "2.345,67",
    "$3.1K",
    "7.",
    ".5",
    "٣",
]
_EDGE_CASE_PRICE_TEXTS += ["\xa0$1,204.5\n", "$ 5", "$1.005", "1e5", "x" * 50_000 + "9"]
_TIMED_QUOTES = [
    *[("texts", "s1", 0, 0, text) for text in _EDGE_CASE_PRICE_TEXTS],
    ("gold", "s1", 1.5, 1.5, "$100"),
    ("gold", "s1", 2, 2, "$110"),
    ("gold", "s2", 2, 2, "$999"),
    ("gold", "s1", 2, 3, "$90"),
    ("gold", "s1", 1.75, 25.75, "$50"),
    ("gold", "s1", 1.8, 25.81, "$5"),
    ("gold", "s1", 500, 30, "$20"),
    ("gold", "s1", 60, 60, "$91"),
    ("Gold", "s1", 300, 300, "$10"),
    *[("silver", "s1", 24 * day, 24 * day, f"${10 + day**2}") for day in range(13)],
]
QUOTES = [
    (quote_id, asset, origin, at(observed), at(received), text)
    for quote_id, (asset, origin, observed, received, text) in enumerate(_TIMED_QUOTES)
]

EDGE_CASE_ROWS = {
    "flights": FLIGHTS,
    "flight_lines": FLIGHT_LINES,
    "films": FILMS,
    "film_reviews": REVIEWS,
    "indicator_lines": INDICATOR_LINES,
    "indicator_panel": PANEL,
    "price_pages": PAGES,
    "robots_files": ROBOTS,
    "price_quotes": QUOTES + QUOTES[::3],
}
