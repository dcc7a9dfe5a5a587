"""BM25 inverted index for a single corpus shard."""

import numpy as np

from tallyhouse.llm.batches import count_per_list, lengths_to_offsets, concat_ranges

_K1, _B = 1.2, 0.75

# Terms that occur in more than this fraction of documents have their postings stored as dense rows.
_DENSE_TERM_FRACTION = 1 / 24


class Bm25Index:
    """Scores all documents using the distinct terms of one document as the query.

    `terms` and `offsets` list each document's terms. `idf` (indexed by term id modulo `len(idf)`)
    and `avg_doc_len` are corpus-wide statistics, so scores do not depend on the shard.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        idf: np.ndarray,
        avg_doc_len: float,
    ):
        self._n_docs = len(offsets) - 1
        docs, terms, term_freqs = count_per_list(terms, offsets)
        length_norm = _K1 * (1 - _B + _B * np.diff(offsets) / avg_doc_len)
        weights = (
            idf[terms % len(idf)]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[docs])
        )

        term_order = np.sort(terms << 32 | np.arange(len(terms))) & 0xFFFFFFFF
        self._docs = docs[term_order]
        self._weights = weights[term_order]
        self._starts = np.flatnonzero(np.diff(terms[term_order], prepend=-1))
        self._lengths = np.diff(self._starts, append=len(terms))
        posting_list_ids = np.empty(len(terms), np.int64)
        posting_list_ids[term_order] = np.repeat(
            np.arange(len(self._starts)), self._lengths
        )

        has_dense_row = self._lengths > self._n_docs * _DENSE_TERM_FRACTION
        is_dense = has_dense_row[posting_list_ids]
        dense_row_ids = (np.cumsum(has_dense_row) - 1)[posting_list_ids[is_dense]]
        self._rows = np.zeros((has_dense_row.sum(), self._n_docs), np.float32)
        self._rows[dense_row_ids, docs[is_dense]] = weights[is_dense]
        self._rows_of = self._by_document(dense_row_ids, docs[is_dense])
        self._lists_of = self._by_document(posting_list_ids[~is_dense], docs[~is_dense])

    def scores(self, query_doc: int) -> np.ndarray:
        """Return the BM25 score of every document for the terms of document `query_doc`."""
        posting_list_ids = self._lists_of[query_doc]
        postings = concat_ranges(
            self._starts[posting_list_ids], self._lengths[posting_list_ids]
        )
        sparse_scores = np.bincount(
            self._docs[postings], self._weights[postings], self._n_docs
        )
        return sparse_scores + self._rows[self._rows_of[query_doc]].sum(axis=0)

    def _by_document(self, values: np.ndarray, docs: np.ndarray) -> list[np.ndarray]:
        return np.split(
            values, lengths_to_offsets(np.bincount(docs, minlength=self._n_docs))[1:-1]
        )
