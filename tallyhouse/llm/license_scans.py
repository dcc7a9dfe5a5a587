"""Sentence-level licence detection using Spark expressions, without a shuffle.

Each text is split into sentences. Those with a legal word or key phrase are normalised and mapped
to the ids of known licence sentences. Ordered rules then match sequences of these ids, following
German, Manabe and Inoue, "A sentence-matching method for automatic license identification" (2010).
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.functions.arrays import let
from tallyhouse.llm import license_rules
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.license_rules import CATEGORIES, NORMALIZATIONS, PREAMBLE, Rule

UNKNOWN = "unknown"

# Notices are hard-wrapped, so a line break ends a sentence only if the next line has no words.
_SENTENCE_END = r"""[.!?]["')]?\s|\n[ \t\r#*/;-]*+\n"""
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = license_rules.SENTENCE_PATTERNS,
    rules: Sequence[Rule] = license_rules.RULES,
    legal_words: Sequence[str] = license_rules.LEGAL_WORDS,
    key_phrases: Sequence[str] = license_rules.KEY_PHRASES,
) -> DataFrame:
    """Detect the licences in every row, including rows with duplicate or null ids.

    Returns `(doc_id, sentence_ids, licenses, category)`. `sentence_ids` is in text order, with
    `unknown` for unrecognised legal sentences. `licenses` lists the distinct licences in rule
    order, and `category` is their most restrictive category. If no licence matches, it is `unknown`
    when there are legal sentences and `none` otherwise, including for null and empty texts.

    Each of `sentence_patterns` must contain one of the `legal_words` or match one of the
    `key_phrases`, in which a space matches any word separator. A sentence with a key phrase but no
    legal word is ignored unless it matches a known pattern.
    """
    key_phrase_regex = "|".join(key_phrases).replace(" ", _WORD_SEPARATOR)

    def has_legal_word(text: Column) -> Column:
        return let(
            F.lower(text), lambda lower: reduce(or_, map(lower.contains, legal_words))
        )

    def is_candidate(text: Column) -> Column:
        return has_legal_word(text) | F.lower(text).rlike(key_phrase_regex)

    def identify_sentence(sentence: Column) -> Column:
        matched_ids = _match_sentence_ids(normalized(sentence), sentence_patterns)
        return F.filter(
            matched_ids,
            lambda sentence_id: (sentence_id != UNKNOWN) | has_legal_word(sentence),
        )

    # Most texts contain no legal word or key phrase, so skip splitting them.
    text = when(is_candidate(col("text")), col("text")).otherwise("")
    sentence_ids = flatten(
        transform(F.filter(split(text, _SENTENCE_END), is_candidate), identify_sentence)
    )
    matched = (
        select_texts(docs)
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("rules", _match_rules(col("sentence_ids"), rules))
    )
    strictest_category = get(
        array_intersect(lit(list(CATEGORIES)), "rules.category"), 0
    )
    fallback_category = when(size("sentence_ids") > 0, UNKNOWN).otherwise("none")
    return matched.select(
        "doc_id",
        "sentence_ids",
        array_distinct("rules.license").alias("licenses"),
        coalesce(strictest_category, fallback_category).alias("category"),
    )


def normalized(sentence: Column) -> Column:
    """Normalise a sentence to lower-case, single-spaced words with canonical spellings."""
    text = replace(F.lower(sentence), lit("©"), lit(" copyright "))
    text = trim(regexp_replace(text, _WORD_SEPARATOR, " "))
    for pattern, replacement in NORMALIZATIONS.items():
        text = regexp_replace(text, pattern, replacement)
    return text


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the matching pattern ids, or `[UNKNOWN]`. Missing full stops can yield several ids."""

    def lookup_id(match: Column) -> Column:
        return coalesce(
            *[when(match.rlike(f"^(?:{patterns[name]})$"), name) for name in patterns]
        )

    def map_to_ids(matches: Column) -> Column:
        return when(size(matches) > 0, transform(matches, lookup_id)).otherwise(
            lit([UNKNOWN])
        )

    combined_regex = rf"\b(?:{'|'.join(patterns.values())})\b"
    return let(regexp_extract_all(sentence, lit(combined_regex), 0), map_to_ids)


def _match_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Return the `(license, category)` of each rule matching ids not consumed by earlier rules."""
    rule_structs = array(
        *[
            _struct_literal(**rule._asdict(), pattern=_rule_to_regex(rule))
            for rule in rules
        ]
    )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining = regexp_replace(state["left"], rule["pattern"], "<>")
        next_state = make_state(remaining, array_append(state["matched"], rule))
        return when(regexp_like(state["left"], rule["pattern"]), next_state).otherwise(
            state
        )

    encoded_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    no_matches = F.slice(rule_structs, 1, 0)
    matched = aggregate(rule_structs, make_state(encoded_ids, no_matches), apply_rule)[
        "matched"
    ]
    return when(
        exists(sentence_ids, lambda sentence_id: sentence_id != UNKNOWN), matched
    ).otherwise(no_matches)


def _struct_literal(**fields: str) -> Column:
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def _rule_to_regex(rule: Rule) -> str:
    """Convert a rule to a regex over sentence ids wrapped in angle brackets."""

    def ids_to_regex(sentence_ids: str) -> str:
        return re.sub(
            r" ?([^ ?]+)", lambda match: f"(?:<{re.escape(match[1])}>)", sentence_ids
        )

    return f"(?:{ids_to_regex(PREAMBLE)})?{ids_to_regex(rule.sentences)}"
