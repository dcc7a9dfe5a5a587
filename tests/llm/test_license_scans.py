"""Test license detection using abridged notices with fictional copyright holders."""

import re

from tallyhouse.llm import queries
from tallyhouse.llm.license_rules import SENTENCE_PATTERNS, Rule
from tallyhouse.llm.license_scans import scan_licenses
from tests.compare import assert_rows

BSD_LICENSE_PARTS = [
    "Copyright (c) 2019 Example Works. All rights reserved.\n",
    "Redistribution and use in source and binary forms, with or without\n"
    "modification, are permitted provided that the following conditions are met:\n",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n   copyright notice.",
    "3. Neither the name of Example Works nor the names of its contributors may be used to\n"
    "   endorse or promote products derived from this software.",
]
MIT = """/*
 * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this software, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be
 * included in all copies.
 */"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 2 of the License, or
# (at your option) any later version."""

ONE_LINE_NOTICES = {
    "Released under the MIT License.": ("MIT", "permissive"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
    "licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "noncommercial"),
    "All rights reserved.": ("All-Rights-Reserved", "proprietary"),
}


def test_classifies_license_notices(documents):
    cases = {
        **{
            text: ([name], category)
            for text, (name, category) in ONE_LINE_NOTICES.items()
        },
        "\n".join(BSD_LICENSE_PARTS): (["BSD-3-Clause"], "permissive"),
        "\n".join(BSD_LICENSE_PARTS[:4]): (["BSD-2-Clause"], "permissive"),
        "\n".join(BSD_LICENSE_PARTS[:0:-1]): ([], "unknown"),
        "\n".join(
            [*BSD_LICENSE_PARTS[1:3], "A licence fee is due.", BSD_LICENSE_PARTS[3]]
        ): ([], "unknown"),
        MIT: (["MIT"], "permissive"),
        GPL: (["GPL-2.0-or-later"], "copyleft"),
        f"{GPL} {MIT} {MIT}": (["MIT", "GPL-2.0-or-later"], "copyleft"),
        "// SPDX-License-Identifier: LGPL-2.1-only": (["LGPL-2.1"], "copyleft"),
        "DISTRIBUTED UNDER THE GPLv3": (["GPL-3.0"], "copyleft"),
        "Available under a Creative Commons Attribution-ShareAlike 4.0 licence": (
            ["CC-BY-SA-4.0"],
            "copyleft",
        ),
        "This is not licensed under the MIT License.": ([], "unknown"),
        "We met at MIT. Under the bridge.": ([], "none"),
        "Plain words. " * 100_000
        + "Released under the MIT License": (["MIT"], "permissive"),
    }
    result_df = scan_licenses(documents(list(cases))).drop("sentence_ids")
    assert_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def expand_required_variants(pattern):
    """Expand a sentence pattern into all its alternatives, omitting optional parts."""
    if match := re.search(r"\(\?:([^()]*)\)(\?)?", pattern):
        prefix = pattern[: match.start()]
        suffix = pattern[match.end() :]
        choices = [""] if match[2] else match[1].split("|")
        return {
            variant
            for choice in choices
            for variant in expand_required_variants(prefix + choice + suffix)
        }
    return {re.sub(r"(\[\w+\]|\w)\?", "", pattern).replace(r"\d{4}", "2020")}


def test_matches_minimal_variants_of_every_sentence_pattern(documents):
    cases = [
        (text, name)
        for name, pattern in SENTENCE_PATTERNS.items()
        for text in expand_required_variants(pattern)
    ]
    result_df = scan_licenses(documents([text for text, _ in cases])).select(
        "doc_id", "sentence_ids"
    )
    mismatches = [
        cases[doc_id]
        for doc_id, ids in result_df.collect()
        if ids != [cases[doc_id][1]]
    ]
    assert not mismatches, f"{len(mismatches)} of {len(cases)}"


def test_detects_grants_without_license_keywords(documents):
    cases = {
        "Released under MIT.": (["MIT"], "permissive"),
        "Distributed under Apache 2.0": (["Apache-2.0"], "permissive"),
        "Available under BSD 3-Clause": (["BSD-3-Clause"], "permissive"),
        " * RELEASED\r\n * under MPL 2.0": (["MPL-2.0"], "copyleft"),
        "Times are subject to change. Seats are available under the roof.": (
            [],
            "none",
        ),
    }
    result_df = scan_licenses(documents(list(cases))).drop("sentence_ids")
    assert_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_preserves_sentence_order_without_terminal_punctuation(documents):
    text = "© 2020 Example Works\nReleased under the MIT license\n\nHello. Ask for permission."
    row = scan_licenses(documents([text])).first()
    assert row.sentence_ids == ["copyright", "grant:MIT", "unknown"]


def test_supports_custom_patterns_and_rules(documents):
    patterns = {"share": "share the recipe", "thank": "thank the cook for the recipe"}
    rules = [
        Rule("Kitchen", "permissive", "share thank"),
        Rule("Rude", "copyleft", "share"),
    ]
    texts = ["Share the recipe! Thank the cook for the recipe.", "SHARE  the recipe"]
    result_df = scan_licenses(documents(texts), patterns, rules, ["recipe"])
    assert_rows(
        result_df.select("doc_id", "licenses"), [(0, ["Kitchen"]), (1, ["Rude"])]
    )


def test_handles_nulls_duplicates_and_empty_input(documents):
    rows = [(1, None), (None, ""), (2, " "), (2, " ")]
    assert_rows(
        scan_licenses(documents(rows)), [(doc_id, [], [], "none") for doc_id, _ in rows]
    )
    assert scan_licenses(documents([])).isEmpty()


def test_detects_all_license_notices_in_sample_data(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            sorted(
                name for line, (name, _) in ONE_LINE_NOTICES.items() if line in text
            ),
        )
        for doc_id, text in sample_texts.items()
    ]
    report_df = queries.license_report(spark, sample_dir)
    assert any(names for _, names in expected)
    assert_rows(report_df.selectExpr("doc_id", "sort_array(licenses)"), expected)
