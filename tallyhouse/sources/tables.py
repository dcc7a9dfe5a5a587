"""Schemas and readers for the input tables, each stored as `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_name string, line_no bigint, line string"

# The panel has no fixed schema: it gains a column every year.
SCHEMAS: dict[str, str | None] = {
    "flights": (
        "year int, month int, day int, origin string, dest string, "
        "dep_delay int, arr_delay int, cancelled int"
    ),
    "flight_lines": _LINES_SCHEMA,
    "films": "pelicula_id bigint, titulo string, anio bigint, genero string",
    "film_reviews": (
        "pelicula_id bigint, critico string, puntuacion double, fecha string, "
        "received_at timestamp_ntz"
    ),
    "indicator_lines": _LINES_SCHEMA,
    "indicator_panel": None,
    "price_pages": "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "robots_files": "origin string, status int, body string",
    "price_quotes": (
        "quote_id bigint, asset string, origin string, seen_at timestamp_ntz, "
        "received_at timestamp_ntz, price_text string"
    ),
}

# By default, a stream silently skips files more than a week older than the newest one it has seen.
STREAM_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, applying its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if SCHEMAS[name] else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Stream Parquet files from `folder` and its subdirectories using an input table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    return reader.options(**STREAM_OPTIONS | options).parquet(folder)
