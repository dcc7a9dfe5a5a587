"""Tests for the toxicity model on held-out rows. The insults and groups are made-up words."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.factorization_machine import FactorizationMachine, TermSets
from tallyhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import words

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_pairwise_interactions_match_reference_formula():
    normal = np.random.default_rng(0).normal
    salience = np.abs(normal(size=5))
    weights = normal(size=5)
    factors = normal(size=(5, 3)) / 2
    model = FactorizationMachine(
        np.arange(5) * 10, salience, weights, factors, np.array([0.3])
    )
    x = {term: salience[term] + 3**-0.5 for term in (0, 2, 4)}
    interactions = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i in x for j in x if i < j
    )
    log_odds = np.array([0.3, 0.3 + sum(weights[i] * x[i] for i in x) + interactions])
    probabilities = model.chances(
        TermSets(np.array([0, 20, 33, 40]), np.array([0, 0, 4]))
    )
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_learns_interactions_that_a_linear_model_cannot(documents, frame, chance):
    # XOR labels: each word is toxic when paired with one group and harmless with the other.
    filler, texts, labels = words(chance, 50), [], []
    for _ in range(1600):
        insult = chance.randrange(2)
        group = chance.randrange(2)
        signal_words = [("blarg", "snorf")[insult], ("zibs", "quons")[group]]
        texts.append(
            " ".join(chance.sample(signal_words + chance.sample(filler, 8), 10))
        )
        labels.append(int(insult == group))
    docs = documents(texts)
    train_labels_df = frame(list(enumerate(labels[:1200])), LABEL_SCHEMA)

    def compute_accuracy(n_factors):
        scores_df = score_toxicity(
            docs, train_toxicity_model(docs, train_labels_df, n_factors)
        )
        return np.mean(
            [labels[n] == pred for n, _, pred in scores_df.collect() if n >= 1200]
        )

    assert compute_accuracy(n_factors=8) > 0.97
    assert compute_accuracy(n_factors=0) < 0.8


def test_held_out_scores_are_accurate_without_leakage(
    spark, sample_dir, sample_texts, tmp_path
):
    scores_df = queries.toxicity_scores(spark, sample_dir).cache()
    expected = [(n, zlib.crc32(str(n).encode()) % 5 == 0, True) for n in sample_texts]
    is_valid = expr("score between 0 and 1 and predicted = int(score >= 0.5)")
    assert_rows(scores_df.select("doc_id", "held_out", is_valid), expected)

    labels_df = read_corpus(spark, sample_dir, "labels")
    held_out = scores_df.where("held_out").join(labels_df, "doc_id").toPandas()
    toxic, clean = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (held_out.predicted == held_out.toxic).mean() >= 0.95
    assert (toxic[:, None] > clean).mean() >= 0.9

    flipped = when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)), collect_sorted_rows(scores_df)
    )


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(
    documents, frame, chance
):
    filler = words(chance, 300)
    texts = [
        " ".join(chance.sample(filler, 20) + ["blarg"] * (n % 5 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    train_data = documents([*texts, None]), frame(
        [*labels, (400, 0), (999, 1)], LABEL_SCHEMA
    )
    model = train_toxicity_model(*train_data, max_docs_per_label=200, max_terms=5000)

    long_text = " ".join(chance.choices(filler, k=200_000))
    clean_rows = [(1, None), (2, ""), (None, "..."), (3, long_text), (3, long_text)]
    docs = documents([*clean_rows, (4, f"{long_text} BLARG!"), (None, "blarg")])
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_model_trained_without_labels_predicts_non_toxic(documents, frame):
    model = train_toxicity_model(documents([]), frame([], LABEL_SCHEMA))
    assert_rows(
        score_toxicity(documents(["a", None]), model).drop("score"), [(0, 0), (1, 0)]
    )
    assert score_toxicity(documents([]), model).isEmpty()
