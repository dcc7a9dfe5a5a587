"""Access to corpus tables, stored as `<data_dir>/<name>.parquet`, and tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the `text` column, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)` for every row, with the text cleaned by `sanitized_text`."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitized_text().alias("text")
    )
