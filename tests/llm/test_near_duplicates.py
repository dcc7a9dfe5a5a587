"""Test near-duplicate document detection against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates, queries
from tallyhouse.llm.batches import lists_to_matrix
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyhouse.llm.odd_sketches import Sketcher, pairwise_hamming_distances
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import compute_component_ids, words


def shingles(text):
    tokens = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    )
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_dedup_result(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(
            sorted(shingle_sets, key=lambda i: len(shingle_sets[i])), 2
        )
        if 4 * len(shingle_sets[a]) >= 3 * len(shingle_sets[b]) > 0
        and 7 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    roots = compute_component_ids(shingle_sets, edges)
    return [(i, len(shingle_sets[i]), roots[i], roots[i] == i) for i in shingle_sets]


@pytest.fixture
def rows_given_to(monkeypatch):
    """Return a helper that spies on a named function and lists each call's input row count."""

    def spy_on(name):
        row_counts = []
        original = getattr(near_duplicates, name)

        def wrapper(df, *args):
            row_counts.append(df.count())
            return original(df, *args)

        monkeypatch.setattr(near_duplicates, name, wrapper)
        return row_counts

    return spy_on


def test_groups_match_brute_force_on_sample_data(spark, sample_dir, sample_texts):
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        brute_force_dedup_result(sample_texts),
    )


def test_finds_all_duplicates_with_chains_and_shared_passages(documents, chance):
    passage = words(chance, 60)
    chain_words = words(chance, 400)
    boundary_words = words(chance, 45)
    texts = [chain_words[start : start + 80] for start in range(0, 320, 10)]
    texts += [
        boundary_words[:34],
        boundary_words[:44],
        boundary_words[11:],
        boundary_words[1:],
    ]
    # These documents all share a passage, but only some pairs meet the similarity threshold.
    for _ in range(60):
        suffix = words(chance, chance.randrange(8, 30))
        texts += [
            passage + suffix,
            passage + suffix[:-3] + words(chance, chance.randrange(14, 30)),
        ]
    chance.shuffle(texts)
    texts = list(map(" ".join, texts))
    groups_df = near_duplicate_groups(documents(texts), block_size=8)
    assert_rows(groups_df, brute_force_dedup_result(dict(enumerate(texts))))


def test_comparison_count_is_linear_in_group_size(documents, chance, rows_given_to):
    base = words(chance, 100)
    comparison_counts = rows_given_to("_confirmed")
    texts = [" ".join(base + words(chance, 2)) for _ in range(1500)] + [
        " ".join(base)
    ] * 1500
    groups_df = near_duplicate_groups(documents(texts))
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(comparison_counts) <= 1600


def test_below_threshold_pairs_are_pruned_before_text_comparison(
    documents, chance, rows_given_to
):
    base = words(chance, 150)
    comparison_counts = rows_given_to("_confirmed")
    texts = []
    for _ in range(400):
        edits = dict(zip(chance.sample(range(5, 145, 5), 3), words(chance, 3)))
        texts.append(" ".join(edits.get(i, word) for i, word in enumerate(base)))
    assert_rows(
        near_duplicate_groups(documents(texts)),
        brute_force_dedup_result(dict(enumerate(texts))),
    )
    assert sum(comparison_counts) < 3 * len(texts)


def test_documents_sharing_only_a_passage_skip_pairwise_screening(
    documents, chance, rows_given_to
):
    passage = words(chance, 104)
    screened_counts = rows_given_to("_screened_pairs")
    # Every pair has Jaccard similarity 100 / 140, too close to the threshold for a sketch to reject.
    texts = [" ".join(passage + words(chance, 20)) for _ in range(500)]
    assert near_duplicate_groups(documents(texts)).filter("NOT kept").isEmpty()
    assert screened_counts == [0]


def test_groups_handle_edge_case_rows(documents, chance):
    long_doc = words(chance, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        " \n",
        "Two Words",
        "two\x0b words ",
        "words two",
        "É x",
        "é x",
    ]
    texts += [
        "a\xa0b",
        "a b",
        " ".join(long_doc),
        " ".join(long_doc[9000:]),
        " ".join(long_doc[:30_000]),
    ]
    rows = [*enumerate(texts), (6, texts[6]), (None, "two words")]
    expected = [
        *brute_force_dedup_result(dict(enumerate(texts))),
        (6, 1, 5, False),
        (None, 1, None, True),
    ]
    assert_rows(near_duplicate_groups(documents(rows)), expected)


def test_deduplication_keeps_one_row_per_group(documents):
    expected = [(1, "a b"), (3, None), (4, ""), (5, "c"), (None, "a b"), (None, "a b")]
    docs_df = documents([*expected, (2, "A  B"), (2, "A  B"), (1, "a b"), (5, "d")])
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )
    assert drop_near_duplicates(documents([])).isEmpty()


@pytest.mark.parametrize(("n_own", "error"), [(1, 0.008), (10, 0.02), (30, 0.03)])
def test_odd_sketch_error_decreases_with_similarity(chance, n_own, error):
    sketcher = Sketcher()
    similarity = 180 / (180 + 2 * n_own)
    bases = [words(chance, 184) for _ in range(200)]
    texts = [" ".join(base + words(chance, n_own)) for base in bases * 2]
    _, _, _, sketches, _ = sketcher.describe(pa.array(texts))
    distances = pairwise_hamming_distances(
        lists_to_matrix(sketches[:200]), lists_to_matrix(sketches[200:])
    )
    estimates = np.array(list(map(sketcher.estimate, distances.diagonal())))
    assert np.sqrt(np.mean((estimates - similarity) ** 2)) < error
    assert ((distances <= sketcher.max_odd_bits) == np.eye(200)).all()


def test_connected_components_on_chain_and_star_graphs_across_tasks(frame, chance):
    edges = [(i, i + 1) for i in range(150)] + [(-1, -i) for i in range(2, 200)]
    edges += [
        (chance.randrange(1000, 1200), chance.randrange(1000, 1200)) for _ in range(100)
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(frame(edges, "a bigint, b bigint"), 60)
        )
    )
    expected = compute_component_ids({node for edge in edges for node in edge}, edges)
    assert compute_component_ids(roots, roots.items()) == expected
    assert len(set(roots.values())) == len(set(expected.values()))
