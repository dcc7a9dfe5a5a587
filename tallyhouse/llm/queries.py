"""Queries that apply the operators to a whole corpus, each taking `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import secret_scans, toxicity
from tallyhouse.llm.corpus import read_corpus, get_tokenizer_path
from tallyhouse.llm.factorization_machine import FactorizationMachine
from tallyhouse.llm.license_scans import scan_licenses
from tallyhouse.llm.near_duplicates import near_duplicate_groups
from tallyhouse.llm.neighbour_graph import build_neighbour_graph
from tallyhouse.llm.packing import pack_by_retrieval
from tallyhouse.llm.pivot_index import embedding_duplicate_groups
from tallyhouse.llm.search_recall import search_with_recall
from tallyhouse.llm.sentence_pieces import encode_pieces, load_piece_model
from tallyhouse.llm.token_counts import count_tokens

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_LENGTH = 2048


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of pattern-matched spans, and all spans."""
    docs = read_corpus(spark, data_dir, "documents")
    model = secret_scans.train_randomness_model(
        secret_scans.generate_labelled_samples(docs)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    *pattern_kinds, model_kind = secret_scans.SECRET_KINDS
    return secret_scans.find_secrets(docs, model).select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(model_kind),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    docs = read_corpus(spark, data_dir, "documents")
    pieces = pack_by_retrieval(docs, get_tokenizer_path(WORD_TOKENIZER), CONTEXT_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "seed_score",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = load_piece_model(get_tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(read_corpus(spark, data_dir, "documents"), model)
    return encoded.withColumn("n_pieces", size("ids").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the holdout set."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context length."""
    counts = count_tokens(
        read_corpus(spark, data_dir, "documents"), get_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence sentences, detected licences and most restrictive category."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other vectors for each vector whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    graph = build_neighbour_graph(embeddings)
    return search_with_recall(graph, embeddings.filter("vec_id % 50 = 0"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group within its label and whether it is kept."""
    return embedding_duplicate_groups(read_corpus(spark, data_dir, "embeddings"))
