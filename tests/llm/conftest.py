"""Shared fixtures for the corpus operator tests."""

import random
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import get_tokenizer_path
from tallyhouse.llm.queries import WORD_TOKENIZER
from tests.llm.samples import DOC_SCHEMA, with_conflicting_columns


@pytest.fixture
def chance() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def documents(frame) -> Callable[[list], DataFrame]:
    """Return a DataFrame factory accepting `(doc_id, text)` rows or texts with auto-assigned IDs.

    Each DataFrame includes extra columns that collide with the operators' internal column names.
    """

    def make_documents(rows: list) -> DataFrame:
        rows = [
            row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
        ]
        return with_conflicting_columns(frame(rows, DOC_SCHEMA).coalesce(2))

    return make_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample corpus texts keyed by document ID."""
    table = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return {doc_id: text or "" for doc_id, text in zip(table["doc_id"], table["text"])}


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def token_ids(tokenizer_path) -> Callable[[str | None], list[int]]:
    """Return a function that encodes text as token IDs using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
