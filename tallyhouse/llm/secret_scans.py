"""Detect and redact credentials using only native Spark expressions.

Three regexes match well-known secret formats. In addition, every long run of key characters is
scored by two character-level Markov models, one for random strings and one for ordinary
identifiers, and is flagged if it is far more likely under the first. Neither detection nor
redaction requires a shuffle.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    exists,
    explode,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.arrays import let, array_scan
from tallyhouse.llm.corpus import select_texts, sanitized_text

# Span kinds in tie-breaking order. The last is detected by the Markov models.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}+"
_HEX_PATTERN = "[0-9a-f]{24,}+"
_MIN_ASSIGNED_VALUE_LENGTH = 6

# Characters that can appear in a key, grouped by character class.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_KEY_CHAR = "[A-Za-z0-9+/_=-]"
_ASCII_SIZE = 128
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

_SPAN_FIELDS = ("kind", "start", "end", "value_start")
_SPANS = (
    "array<struct<start: int, priority: int, end: int, value_start: int, kind: string>>"
)


@dataclass(frozen=True)
class RandomnessModel:
    """Likelihood-ratio classifier that separates random strings from ordinary identifiers.

    `log_ratios[128 * a + b]` is the log-likelihood ratio, in nats, of `b` following `a` in a random
    string versus an identifier. A run of at least `min_length` key characters containing a letter
    is a secret if its ratios sum to at least `min_total` and to at least `min_mean` per character.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 16
    min_total: float = 10.0
    min_mean: float = 0.4

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII string of two or more characters."""
        # Spark constant-folds this into a single array literal.
        lookup_table = split(lit(" ".join(map(repr, self.log_ratios))), " ").cast(
            "array<double>"
        )

        def sum_log_ratios(data: Column) -> Column:
            return aggregate(
                _transition_positions(data),
                lit(0.0),
                lambda acc, pos: acc + lookup_table[_transition_index(data, pos)],
            )

        return let(token.cast("binary"), sum_log_ratios)

    def is_random(self, token: Column) -> Column:
        """Return whether a run of key characters is classified as a secret."""
        threshold = greatest(lit(self.min_total), length(token) * self.min_mean)
        return token.rlike("[A-Za-z]") & (self.log_ratio(token) >= threshold)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models from the transition counts of all `(sample, is_random)` rows.

    Rows with nulls and characters outside the key alphabet are skipped. With no samples, the models
    are identical and detect nothing. Only the transition counts (at most 2 x 67 x 67) are collected.
    """
    runs = explode(regexp_extract_all("sample", lit(f"{_KEY_CHAR}{{2,}}+"), 0))
    transition_counts = (
        samples.filter(col("is_random").isNotNull())
        .select("is_random", runs.alias("run"))
        .withColumn("run", col("run").cast("binary"))
        .withColumn("at", explode(_transition_positions(col("run"))))
        .groupBy("is_random", _transition_index(col("run"), col("at")))
        .count()
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in transition_counts.collect():
        counts[is_random][
            chr(transition // _ASCII_SIZE), chr(transition % _ASCII_SIZE)
        ] = count

    random_probs = _estimate_transition_probabilities(counts[True])
    ordinary_probs = _estimate_transition_probabilities(counts[False])
    log_ratios = [0.0] * _ASCII_SIZE**2
    for (a, b), prob in random_probs.items():
        log_ratios[ord(a) * _ASCII_SIZE + ord(b)] = round(
            math.log(prob / ordinary_probs[a, b]), 4
        )
    return RandomnessModel(tuple(log_ratios))


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 2000, max_word_pairs: int = 5000
) -> DataFrame:
    """Generate synthetic `(sample, is_random)` training rows from an unlabelled corpus.

    Up to `max_word_pairs` pairs of adjacent words are sampled from about `max_docs` documents.
    Negative samples are the pairs formatted in common identifier styles. Positive samples are
    their digests, encoded in common key alphabets.
    """
    sample_fraction = max_docs / max(docs.count(), 1)
    sampled_docs = select_texts(docs).filter(
        F.abs(xxhash64("doc_id") / 2.0**63) <= sample_fraction
    )
    pair = explode(
        regexp_extract_all("text", lit(r"\b[A-Za-z]{2,30} [A-Za-z]{2,30}\b"), 0)
    )
    pairs = (
        sampled_docs.select(pair.alias("words"))
        .select(lower("words").alias("words"))
        .distinct()
    )
    pairs = pairs.orderBy(xxhash64("words"), "words").limit(max_word_pairs)

    words = col("words")
    digest = sha2("words", 256)
    number = pmod(xxhash64(words), lit(2100)).cast("string")
    base64 = F.base64(unhex(digest))
    identifier_samples = [
        translate(words, " ", "_"),
        translate(initcap(words), " ", ""),
        translate(upper(words), " ", "_"),
        concat_ws("-", translate(words, " ", "/"), number, translate(words, " ", "-")),
    ]
    url_safe = translate(base64, "+/=", "-_")
    uppercase = upper(translate(base64, "+/=", ""))
    random_samples = [digest, base64, url_safe, uppercase]
    labelled = [
        struct(sample.alias("sample"), lit(is_random).alias("is_random"))
        for is_random, samples in ((False, identifier_samples), (True, random_samples))
        for sample in samples
    ]
    return pairs.select(inline(array(*labelled)))


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return `(doc_id, spans)` for every row, including duplicates and rows with a null id.

    Each span is `(kind, start, end, value_start)`, with code point offsets and an exclusive end. An
    `assign` span covers both name and value, and `value_start` is where the secret itself begins.
    Spans are sorted by start, then in `SECRET_KINDS` order. Spans from the three regexes may
    overlap; a `random` span is included unless one of them covers it. Null and empty texts have no
    spans.
    """

    def select_output_fields(span: Column) -> Column:
        return struct(*[span[field].alias(field) for field in _SPAN_FIELDS])

    spans = transform(_find_secret_spans(col("text"), model), select_output_fields)
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, preserving all rows and columns.

    Overlapping secrets share one mask, and only the value of an assignment is masked. Null texts
    and texts without secrets are unchanged.
    """

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(sanitized_text(), spans, mask))

    return docs.withColumn(
        "text",
        coalesce(let(_find_secret_spans(sanitized_text(), model), redact), "text"),
    )


def _transition_positions(data: Column) -> Column:
    return sequence(lit(1), length(data) - 1)


def _transition_index(data: Column, pos: Column) -> Column:
    """Return the lookup index of two adjacent ASCII bytes. Unlike strings, binary slices in O(1)."""
    first, second = (
        F.ascii(substring(data, byte_pos, 1).cast("string"))
        for byte_pos in (pos, pos + 1)
    )
    return first * _ASCII_SIZE + second


def _estimate_transition_probabilities(
    counts: Counter, backoff: float = 0.3
) -> dict[tuple[str, str], float]:
    """Estimate character transition probabilities, interpolated with a character-class model.

    This smoothing keeps words with unseen bigrams, e.g. from another language, from looking random.
    """
    char_totals = Counter()
    class_totals = Counter()
    class_pair_counts = Counter()
    for (a, b), count in counts.items():
        char_totals[a] += count
        class_totals[_CHAR_TO_CLASS[a]] += count
        class_pair_counts[_CHAR_TO_CLASS[a], _CHAR_TO_CLASS[b]] += count

    def estimate_probability(a: str, b: str) -> float:
        class_a = _CHAR_TO_CLASS[a]
        class_b = _CHAR_TO_CLASS[b]
        class_prob = (class_pair_counts[class_a, class_b] + 1) / (
            class_totals[class_a] + len(_CHAR_CLASSES)
        )
        backoff_prob = class_prob / len(class_b)
        return backoff * backoff_prob + (1 - backoff) * (
            counts[a, b] + backoff_prob
        ) / (char_totals[a] + 1)

    return {
        (a, b): estimate_probability(a, b)
        for a in _CHAR_TO_CLASS
        for b in _CHAR_TO_CLASS
    }


def _find_secret_spans(text: Column, model: RandomnessModel) -> Column:
    def extract_assigned_value(match: Column) -> Column:
        return regexp_extract(match, _ASSIGNMENT_PATTERN, 2)

    def is_long_enough(value: Column) -> Column:
        return length(value) >= _MIN_ASSIGNED_VALUE_LENGTH

    def find_all_spans(text: Column) -> Column:
        # Allow "=" only as trailing padding. Anywhere else it separates a name from its value.
        candidate_pattern = f"[A-Za-z0-9+/_-]{{{model.min_length},}}+=*+"
        return concat(
            _find_match_spans(
                text,
                "assign",
                _ASSIGNMENT_PATTERN,
                is_long_enough,
                extract_assigned_value,
            ),
            _find_match_spans(text, "access", _ACCESS_KEY_PATTERN),
            _find_match_spans(text, "hex", _HEX_PATTERN),
            _find_match_spans(text, "random", candidate_pattern, model.is_random),
        )

    def drop_covered_random_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["kind"] != "random")
                | (span["end"] > max_ends[i]),
            )

        return let(_max_preceding_ends(spans), filter_spans)

    return let(sort_array(let(text, find_all_spans)), drop_covered_random_spans)


def _find_match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda value: lit(True),
    extract_value: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Return spans for the leftmost, non-overlapping matches whose value satisfies `predicate`.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap
    lengths. This is only evaluated for texts with at least one qualifying match.
    """

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - length(match)).alias("start"),
            lit(SECRET_KINDS.index(kind)).alias("priority"),
            end.alias("end"),
            (end - length(extract_value(match))).alias("value_start"),
            lit(kind).alias("kind"),
        )
        return when(predicate(extract_value(match)), span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = array_compact(
            zip_with(matches, array_scan(segment_lengths, operator.add), build_span)
        )
        has_valid_match = exists(matches, lambda match: predicate(extract_value(match)))
        return when(has_valid_match, spans).otherwise(array().cast(_SPANS))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans before each span, followed by the overall maximum."""
    return array_scan(array_prepend(spans["end"], 0), greatest)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace span values with `mask`, slicing the text as UTF-32 for O(1) code point indexing."""

    def build_masked_text(
        utf32: Column, value_ranges: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def build_masked_segment(value_range: Column, i: Column) -> Column:
            start = value_range["value_start"]
            return when(
                start >= max_ends[i], concat(slice_text(max_ends[i], start), lit(mask))
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(value_ranges, build_masked_segment), ""), suffix
        )

    def mask_sorted_ranges(value_ranges: Column) -> Column:
        bindings = encode(text, "UTF-32").alias("wide"), _max_preceding_ends(
            value_ranges
        ).alias("reach")
        return let(
            struct(*bindings),
            lambda bound: build_masked_text(
                bound["wide"], value_ranges, bound["reach"]
            ),
        )

    def to_value_range(span: Column) -> Column:
        return struct(
            span["value_start"].alias("value_start"), span["end"].alias("end")
        )

    return let(sort_array(transform(spans, to_value_range)), mask_sorted_ranges)
