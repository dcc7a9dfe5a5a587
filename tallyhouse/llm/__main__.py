"""Run a corpus operator from the command line and write its result to a new directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.warc_derivatives import derive_archives
from tallyhouse.session import session_builder

TABLE_QUERIES = {
    "secrets": queries.secret_report,
    "licenses": queries.license_report,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicates,
    "token-counts": queries.token_counts,
    "pieces": queries.piece_encodings,
    "pack": queries.packed_pieces,
    "neighbours": queries.nearest_neighbours,
    "embedding-duplicates": queries.embedding_duplicates,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected operator."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument("operator", choices=[*TABLE_QUERIES, "warc"])
    parser.add_argument(
        "input_dir", help="the corpus's tables, or for warc the archives"
    )
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    if args.operator in TABLE_QUERIES:
        TABLE_QUERIES[args.operator](spark, args.input_dir).write.parquet(
            args.output_dir
        )
    else:
        derive_archives(spark, args.input_dir, args.output_dir).show(truncate=False)


if __name__ == "__main__":
    main()
