"""Tests for secret detection and redaction. All credentials here are fake."""

import hashlib
import re
import string

import pytest

from tallyhouse.llm import queries, secret_scans
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.secret_scans import (
    find_secrets,
    redact_secrets,
    train_randomness_model,
)
from tests.compare import assert_rows, collect_sorted_rows

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "TEST" * 4
RANDOM = "q8ZrT2vXw9LmK4pYb7NcJ1hG"
SAMPLE_SCHEMA = "sample string, is_random boolean"

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Each entry is (kind, regex, capture group, minimum length of that group).
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents")
    return train_randomness_model(secret_scans.generate_labelled_samples(docs))


@pytest.fixture
def spans_in(documents, model):
    def find_spans(texts, model=model):
        rows = sorted(find_secrets(documents(texts), model).collect())
        return [[tuple(span[:3]) for span in row.spans] for row in rows]

    return find_spans


def test_pattern_spans_match_python_regex_on_fuzzed_text(spans_in, chance):
    parts = [
        HEX,
        HEX[:23],
        ACCESS,
        ACCESS[:19],
        "AKIA",
        "Token",
        "api_KEY",
        "passwd",
        "ſecret",
    ]
    parts += [*"=: \n\"'😀é", " = ", "abcde", "abcdef", "token=token: "]
    texts = ["".join(chance.choices(parts, k=25)) for _ in range(400)]
    actual = [
        [span for span in spans if span[0] != "random"] for spans in spans_in(texts)
    ]
    assert actual == [find_pattern_spans(text) for text in texts]


def test_report_matches_python_regex_on_sample_corpus(spark, sample_dir, sample_texts):
    report = collect_sorted_rows(queries.secret_report(spark, sample_dir))
    assert sorted(row[0] for row in report) == sorted(sample_texts)
    for doc_id, *counts, digest, actual_spans, n_random in report:
        spans = find_pattern_spans(sample_texts[doc_id])
        expected_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert counts == [
            sum(span[0] == kind for span in spans) for kind, *_ in PATTERNS
        ]
        assert digest == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (actual_spans, n_random) == (expected_spans, 0)


def test_model_distinguishes_unseen_keys_from_identifiers(spans_in, chance):
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + string.digits]
    keys = ["".join(chance.choices(chance.choice(alphabets), k=32)) for _ in range(300)]
    names = [
        "getUserAccountSettings",
        "MAX_RETRY_INTERVAL_SECONDS",
        "internationalization",
    ]
    names += [
        "usr/local/share/documents",
        "annual-report-2019-final",
        "4111-1111-1111-1111",
    ]
    names += ["Geschwindigkeitsbegrenzung", "load_balancer_health_check"]
    actual = spans_in([f"see {token}." for token in keys + names])
    assert actual[: len(keys)].count([("random", 4, 36)]) >= 0.95 * len(keys)
    assert actual[len(keys) :] == [[]] * len(names)


def test_model_predictions_reflect_training_labels(frame, spans_in):
    samples = [
        ("xy" * 50, True),
        ("ab" * 50, False),
        (None, True),
        ("cd" * 50, None),
        ("é", False),
    ]
    trained = train_randomness_model(frame(samples, SAMPLE_SCHEMA))
    assert spans_in(["xy" * 9, "ab" * 9, "cd" * 9], trained) == [
        [("random", 0, 18)],
        [],
        [],
    ]
    untrained = train_randomness_model(frame([], SAMPLE_SCHEMA))
    assert spans_in([RANDOM, HEX], untrained) == [[], [("hex", 0, 24)]]


def test_long_text_is_fully_scanned_and_redacted(spans_in, documents, model):
    text = f"é {HEX} " * 5000 + "word " * 100_000 + ACCESS
    assert spans_in([text]) == [find_pattern_spans(text)]
    redacted_text = redact_secrets(documents([text]), model, "#").first().text
    assert redacted_text == text.replace(HEX, "#").replace(ACCESS, "#")


def test_handles_edge_case_rows(documents, model):
    rows = [(1, None), (2, ""), (None, HEX), (3, HEX), (3, HEX)]
    span_counts_df = find_secrets(documents(rows), model).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_rows(span_counts_df, [(1, 0), (2, 0), (None, 1), (3, 1), (3, 1)])
    empty_df = documents([])
    untrained = train_randomness_model(secret_scans.generate_labelled_samples(empty_df))
    assert find_secrets(empty_df, untrained).isEmpty()


def test_redaction_preserves_key_names_and_other_columns(documents, model):
    cases = {
        f'😀 token = "{HEX}" and {ACCESS}': '😀 token = "<SECRET>" and <SECRET>',
        f"{RANDOM} password=x.{HEX}.y!": "<SECRET> password=<SECRET>!",
        f"\ufeff{HEX}\ufeff": "\ufeff<SECRET>\ufeff",
        "secret: short": "secret: short",
        "": "",
        None: None,
    }
    docs = documents(list(cases))
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert_rows(
        redacted_df.select("text", "spans"),
        [(text, "extra") for text in cases.values()],
    )
