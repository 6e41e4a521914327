"""Tests for detecting license notices and texts as formatted in documents and source files."""

import textwrap

import pytest

from tests.llm.corpora import make_documents_df
from threadmood.llm.license_rules import PREFILTER_KEYWORDS, RULES, SENTENCE_PATTERNS
from threadmood.llm.licenses import find_licenses

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = """1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer."""
BSD_BINARY_CLAUSE = """2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
BSD_ENDORSEMENT_CLAUSE = """3. Neither the name of Example, Inc. nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the “Software”), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of
the GNU General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version."""


def format_as_block_comment(*paragraphs):
    wrapped = "\n\n".join(textwrap.fill(paragraph, 40) for paragraph in paragraphs)
    return textwrap.indent(wrapped, " * ").replace("\n", "\r\n")


CASES = {
    "junk |\nRELEASED under the MIT license\nmore": (["MIT"], "permissive"),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (["LGPL-2.1"], "copyleft"),
    "Hello. Licensed under the Apache License, Version 2.0. Bye.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Text is available under CC BY-SA 4.0.": (["CC-BY-SA-4.0"], "copyleft"),
    "Licensed under CC BY-NC 4.0.\nLicense: MIT": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    "© 2020 Example, all rights reserved": (["All-Rights-Reserved"], "reserved"),
    MIT: (["MIT"], "permissive"),
    format_as_block_comment(GPL): (["GPL-2.0"], "copyleft"),
    format_as_block_comment(BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    format_as_block_comment(
        "All rights reserved.",
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
    ): (
        ["All-Rights-Reserved", "BSD-3-Clause"],
        "permissive",
    ),
    format_as_block_comment(BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE): (
        [],
        None,
    ),
    format_as_block_comment(
        BSD_GRANT, BSD_SOURCE_CLAUSE, "Something else. " * 5, BSD_BINARY_CLAUSE
    ): ([], None),
    "I like the MIT License. This is not licensed under the MIT License.": ([], None),
    "Filler. " * 50_000 + "Released under GPLv3.": (["GPL-3.0"], "copyleft"),
}


@pytest.fixture(scope="module")
def found(spark):
    return (
        find_licenses(make_documents_df(spark, list(CASES))).orderBy("doc_id").collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(found, number):
    assert (found[number].licenses, found[number].category) == list(CASES.values())[
        number
    ]


def test_match_lists_matched_sentence_names(found):
    (match,) = found[list(CASES).index(MIT)].matches
    assert match.sentences == ["mit_grant", "mit_keep_notice"]


def test_every_rule_uses_known_patterns_and_requires_prefilter_keyword():
    for rule in RULES:
        assert {
            name.rstrip("?") for name in rule.sentences.split()
        } <= SENTENCE_PATTERNS.keys()
        required_patterns = [
            SENTENCE_PATTERNS[name]
            for name in rule.sentences.split()
            if name in SENTENCE_PATTERNS
        ]
        assert any(
            keyword in pattern
            for keyword in PREFILTER_KEYWORDS
            for pattern in required_patterns
        )


def test_plan_has_no_python_udfs_joins_or_hash_shuffles(spark):
    plan = (
        find_licenses(make_documents_df(spark, [MIT]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        name in plan for name in ("Python", "Pandas", "Arrow", "Join", "hashpartition")
    )
