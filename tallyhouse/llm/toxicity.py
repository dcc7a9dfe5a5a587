"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and every pair of terms in a document contributes
the dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult and a group mention being toxic together when neither is toxic alone.
"""

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, size, xxhash64

from tallyhouse.llm import batches
from tallyhouse.llm.corpus import sanitized_text
from tallyhouse.llm.factorization_machine import (
    FactorizationMachine,
    TermSets,
    fit_factorization_machine,
)
from tallyhouse.scratch import write_scratch_table

THRESHOLD = 0.5

_WORD = re.compile(r"\w+")
# Longer words also emit a prefix of this length, so that inflected forms share a feature.
_STEM_LENGTH = 5


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_factors: int = 8,
    epochs: int = 4,
    max_docs_per_label: int = 10_000,
    max_terms: int = 12_000_000,
) -> FactorizationMachine:
    """Train a model on the documents labelled 0 or 1 in `labels` `(doc_id, toxic)`.

    Training runs in a single process on a bounded sample selected by id hash: at most
    `max_docs_per_label` whole documents per label, downsampled further if they contain more than
    `max_terms` terms in total. Duplicates count once. Null and other labels are ignored, and an id
    with both labels is treated as toxic. If either class has no examples, every text gets the same
    score, which is below `THRESHOLD` unless all examples are toxic.
    """
    valid_labels = labels.filter(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    negatives, positives = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs_per_label)
        for label in (0, 1)
    )
    sampled_labels = broadcast(
        write_scratch_table(negatives.union(positives), "sample")
    )
    get_term_cache = batches.cache_per_worker(docs.sparkSession, _build_term_cache)

    def extract_terms(texts: pa.Array) -> list:
        return [batches.pack_lists(*extract_term_sets(texts, get_term_cache()))]

    doc_terms = batches.map_texts(
        docs.join(sampled_labels, "doc_id", "semi"), extract_terms, "terms array<int>"
    )
    # Deduplicate on the smallest term hashes, which near-duplicates usually share. Otherwise every
    # word in a heavily duplicated toxic text would look toxic.
    duplicate_groups = doc_terms.join(sampled_labels, "doc_id").groupBy(
        "toxic", F.slice("terms", 1, 3).alias("least")
    )
    sample = write_scratch_table(
        duplicate_groups.agg(F.min("terms").alias("terms")), "sample"
    )
    n_terms = sample.agg(F.sum(size("terms"))).first()[0] or 1
    sample = sample.withColumn("lot", F.abs(xxhash64("toxic", "least") / 2.0**63))
    examples = sample.filter(col("lot") <= max_terms / n_terms).toArrow().sort_by("lot")
    term_sets = TermSets(*batches.unpack_lists(examples["terms"].combine_chunks()))
    return fit_factorization_machine(
        term_sets, examples["toxic"].to_numpy(), n_factors, epochs
    )


def toxicity_score(spark: SparkSession, model: FactorizationMachine) -> Column:
    """Return a column scoring each row's full `text` from 0 to 1. Null text is scored as empty."""
    get_model = batches.cache_per_worker(spark, FactorizationMachine, *model)
    get_term_cache = batches.cache_per_worker(spark, _build_term_cache)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        term_batches = (
            extract_term_sets(texts[rows], get_term_cache())
            for rows in batches.iter_slices(texts)
        )
        return pa.array(np.concatenate([[], *map(get_model().chances, term_batches)]))

    return toxicity(sanitized_text())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return `(doc_id, score, predicted)` for every row, including duplicates and null ids.

    `predicted` is 1 when `score >= THRESHOLD`. Scoring uses only the text and requires no shuffle.
    """
    scored = docs.select(
        "doc_id", toxicity_score(docs.sparkSession, model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < THRESHOLD)


def extract_term_sets(
    texts: pa.Array, term_cache: batches.WordEncodingCache
) -> TermSets:
    """Return the distinct hashes of each text's lowercased words and their stems."""
    terms, offsets = batches.unpack_lists(
        term_cache(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    )
    row_indices, terms, _ = batches.count_per_list(terms, offsets)
    return TermSets(
        terms.astype(np.int32), np.searchsorted(row_indices, np.arange(len(offsets)))
    )


def _build_term_cache() -> batches.WordEncodingCache:
    def hash_terms(raw_word: str) -> list[int]:
        words = _WORD.findall(raw_word.casefold())
        stems = [
            word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH
        ]
        return [zlib.crc32(term.encode()) >> 1 for term in words + stems]

    return batches.WordEncodingCache(lambda words: [hash_terms(word) for word in words])
