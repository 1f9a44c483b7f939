"""License detection tests. All notices are synthetic or generated from the signatures."""

import random
import re
from re import _parser as regex_parser

import pytest

from forecourt.llm.licenses import (
    CONTEXT_WORDS,
    Signature,
    drop_restricted,
    read_signatures,
    scan_licenses,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    to_multiset,
    documents,
    lower,
    make_edge_case_rows,
)

SIGNATURES = read_signatures()

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    " * Licensed under the Apache License,\n * Version 2.0 (the 'License');": [
        "apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License v2.1 for details.": ["lgpl-2.1"],
    "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": ["agpl-3.0"],
    "the GNU Library General Public License, version 2": ["lgpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "available under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0": [
        "cc-by-nc-sa"
    ],
    "<a href='https://creativecommons.org/licenses/by-sa/3.0/'>": ["cc-by-sa"],
    "Use either the 3-clause BSD license or GPLv2.": ["bsd-3-clause", "gpl-2.0"],
    "© Exemple. Tous droits réservés.": ["all-rights-reserved"],
    "This file is not licensed under the MIT License.": [],
    "This text is not in the public domain.": [],
    "She studied at MIT, flew an Apache, lost her permit license and took artistic license.": [],
    "MİT license, MIT\u00a0license, mit licenses": [],
}


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def generate_pattern_example(pattern, rng=None):
    """Generate text that matches `pattern`, with the keyword in angle brackets.

    Alternatives are chosen at random if `rng` is given; otherwise they maximize the word count.
    """

    def choose(options):
        return (
            rng.choice(options)
            if rng
            else max(options, key=lambda option: option.count(" "))
        )

    def render_sequence(nodes):
        return "".join(render_node(str(opcode), value) for opcode, value in nodes)

    def render_node(opcode, value):
        match opcode:
            case "LITERAL":
                return chr(value)
            case "RANGE":
                return chr(value[0])
            case "NOT_LITERAL":
                return "x"
            case "IN":
                return choose([render_sequence([node]) for node in value])
            case "BRANCH":
                return choose([render_sequence(branch) for branch in value[1]])
            case "MAX_REPEAT":
                return choose(
                    [
                        render_sequence(value[2]) * n_repeats
                        for n_repeats in (value[0], min(value[1], 50))
                    ]
                )
        assert opcode == "ASSERT_NOT"
        return ""

    return render_sequence(regex_parser.parse(pattern))


def brute_force_detections(text, signatures=SIGNATURES):
    """Try every signature at every word and return the detections as (start, end, is_suppressed, pattern)."""
    words, matches = tokenize_license_text(text), []
    for i, word in enumerate(words):
        marked_text = " ".join([*words[:i], f"<{word}>", *words[i + 1 :]])
        for rank, signature in enumerate(signatures):
            if word in signature.pattern and (
                match := re.search(signature.regex, marked_text)
            ):
                start = marked_text.count(" ", 0, match.start())
                matches.append((start, start + len(match[0].split(" ")), rank))

    def subsumes(outer, inner):
        return (
            outer[0] <= inner[0]
            and inner[1] <= outer[1]
            and (outer[:2] != inner[:2] or outer[2] < inner[2])
        )

    outermost = [
        match
        for match in matches
        if not any(subsumes(other, match) for other in matches)
    ]
    unsuppressed = [
        (start, end, rank)
        for start, end, rank in outermost
        if not any(
            other[0] < end and start < other[1] and other[2] < rank
            for other in outermost
        )
    ]
    matches.sort(key=lambda match: (match[0], -match[1], match[2]))
    return tuple(
        (*match[:2], match not in unsuppressed, signatures[match[2]].pattern)
        for match in matches
    )


def extract_detections(row):
    return tuple(
        (*detection[:3], detection.signature.pattern) for detection in row.detections
    )


def test_hundreds_of_unique_signatures_all_fit_context_window():
    assert len({signature.pattern for signature in SIGNATURES}) == len(SIGNATURES) > 300
    for signature in SIGNATURES:
        before, keyword, after = re.split(
            "[<>]", generate_pattern_example(signature.regex)
        )
        assert keyword in signature.keywords
        assert max(before.count(" "), after.count(" ")) <= CONTEXT_WORDS


def test_detections_match_brute_force(spark):
    rng = random.Random(12)
    examples = [
        generate_pattern_example(signature.regex, rng) for signature in SIGNATURES
    ]
    fragments = [*examples, *["MIT", "license,", "the", "GNU", "2.0"] * 60]
    random_texts = [" ".join(rng.choices(fragments, k=8)) for _ in range(150)]
    rows = [
        *enumerate([*examples, *random_texts]),
        *(row for row in make_edge_case_rows() if len(row[1] or "") < 1_000),
    ]
    results = scan_licenses(documents(spark, rows)).collect()

    actual = [
        (row.doc_id, row.text, row.n_words, extract_detections(row)) for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        (*row, len(tokenize_license_text(row[1])), brute_force_detections(row[1]))
        for row in rows
    )
    assert {detection[3] for row in actual for detection in row[3]} == {
        signature.pattern for signature in SIGNATURES
    }
    assert {row[name] for row in results for name in CLASHING_NAMES} == {"extra"}


def test_notices_get_most_specific_label(spark):
    results = scan_licenses(documents(spark, list(enumerate(NOTICES)))).collect()
    assert {row.text: row.licenses for row in results} == NOTICES
    assert all(
        0 < row.license_score <= 1 if row.licenses else row.license_score == 0
        for row in results
    )


def test_overlaps_are_resolved_by_containment_then_priority(spark):
    patterns = {
        "inner": "<b>",
        "first": "<c> d",
        "crossing": "a <b> c",
        "twin": "c <d>",
        "last": "<e>",
    }
    signatures = [
        Signature(label, "open", "name", 0.5, pattern)
        for label, pattern in patterns.items()
    ]
    results = scan_licenses(
        documents(spark, [(1, "a b c d e"), (2, "a b c"), (3, "b c d")]), signatures
    ).collect()
    assert {row.doc_id: row.licenses for row in results} == {
        1: ["first", "last"],
        2: ["crossing"],
        3: ["first", "inner"],
    }


def test_long_text_with_many_notices_is_fully_scanned(spark):
    text = "MIT License; and so on. " * 20_000 + "filler " * 200_000 + "GPLv3"
    (row,) = (
        scan_licenses(documents(spark, [(1, text)]))
        .selectExpr("licenses", "detections.start")
        .collect()
    )
    assert (row.licenses, row.start) == (
        ["gpl-3.0", "mit"],
        [*range(0, 100_000, 5), 300_000],
    )


def test_drops_only_restricted_documents_without_python_udfs_or_joins(spark, capsys):
    rows = [
        (1, "All rights reserved"),
        (2, "CC BY-ND 4.0"),
        (3, "MIT License"),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    filtered_df = drop_restricted(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(row[:2] for row in filtered_df.collect()) == to_multiset(
        rows[2:]
    )
    filtered_df.explain()
    assert not re.search("EvalPython|InArrow|InPandas|Join", capsys.readouterr().out)


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_signature_without_keyword_is_rejected(spark):
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(
            documents(spark, []), [Signature("mit", "open", "name", 0.5, "mit license")]
        )
