"""Build training sequences from raw documents: filter toxicity, deduplicate, redact, and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. All
stages but the last preserve the `documents` schema. Null and empty texts pass through every stage,
as do rows with a null id. Duplicate rows are reduced to one, and empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.llm.corpus import read_corpus, get_tokenizer_path
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_by_retrieval
from tallyhouse.llm.queries import CONTEXT_LENGTH, WORD_TOKENIZER, toxicity_model
from tallyhouse.llm.secret_scans import (
    generate_labelled_samples,
    redact_secrets,
    train_randomness_model,
)
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.scratch import write_scratch_table
from tallyhouse.session import session_builder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs.select(*COLUMNS), toxicity_model(docs, sf_dir))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*COLUMNS))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and adjust `n_chars` by the change in text length."""
    model = train_randomness_model(generate_labelled_samples(docs))
    redacted = redact_secrets(
        docs.select(*COLUMNS, length("text").alias("before")), model
    )
    length_delta = zeroifnull(length("text") - col("before"))
    return redacted.withColumn("n_chars", col("n_chars") + length_delta).drop("before")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the chunks with their token ids."""
    limit_arrow_batch_size(spark)
    return pack_by_retrieval(docs, get_tokenizer_path(WORD_TOKENIZER), CONTEXT_LENGTH)


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("secret_scan", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a corpus and write the packed chunks to a new directory."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    run(session_builder().getOrCreate(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
