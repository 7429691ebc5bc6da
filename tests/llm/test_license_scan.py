"""Tests for licence scanning. Documents and copyright holders are fictional."""

import random
from itertools import pairwise

import pyarrow as pa

from claimloom.llm import queries
from claimloom.llm.license_scan import LicenseMatcher, find_licenses
from claimloom.llm.license_templates import TEMPLATES
from tests.llm.corpus import documents, generate_text
from tests.support import read_table_rows, values

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
MATCHER = LicenseMatcher(TEMPLATES, 0.85)


def scan_licenses(text: str) -> list[tuple]:
    return MATCHER.matches(pa.array([text]))[0]


def test_identifies_each_template_embedded_in_document():
    uppercase_templates = (" ".join(text.upper().split()) for _, text in TEMPLATES)
    texts = [
        f"{generate_text(1, 40)}\n{text} {generate_text(2, 40)}"
        for text in uppercase_templates
    ]
    assert MATCHER.matches(pa.array(texts)) == [
        [(name, 1, 1, 1)] for name, _ in TEMPLATES
    ]


def test_matches_license_in_code_comment_with_substituted_names():
    text = next(text for name, text in TEMPLATES if name == "BSD-3-Clause")
    text = text.replace("the copyright holder", "Made Up Widgets Ltd").replace(
        "\n", "\n * "
    )
    [(name, dice_score, first_line, last_line), notice] = scan_licenses(
        f"/* (c) Nobody. All rights reserved.\n * {text}"
    )
    assert (name, first_line, last_line) == ("BSD-3-Clause", 1, 1 + text.count("\n"))
    assert 0.95 < dice_score < 1
    assert notice == ("LicenseRef-All-Rights-Reserved", 1, 0, 0)


def test_matches_notices_on_adjacent_lines_and_british_spelling():
    matches = scan_licenses("\n".join(NOTICES).replace("License,", "Licence,"))
    assert sorted((line, name) for name, _, line, _ in matches) == list(
        enumerate(NOTICES.values())
    )


def test_ignores_text_that_only_mentions_licenses():
    assert (
        scan_licenses(
            "The licence of the software is not all that is reserved under the law."
        )
        == []
    )
    assert MATCHER.matches(pa.array(["All rights", "reserved"])) == [[], []]


def test_size_bounds_never_prune_best_template():
    rng = random.Random(5)
    template_words = [
        [f"w{n}" for n in range(rng.randint(0, 9), rng.randint(12, 60))]
        for _ in range(40)
    ]
    templates = [
        (f"T{index:02}", " ".join(words)) for index, words in enumerate(template_words)
    ]
    matcher = LicenseMatcher(
        [*templates, ("whole", " ".join(f"w{n}" for n in range(900)))], 0.8
    )

    def find_best_match(passage_bigrams: list[tuple]) -> tuple[float, int]:
        bigram_sets = [set(pairwise(words)) for words in template_words]
        dice_scores = [
            2
            * len(bigrams.intersection(passage_bigrams))
            / (len(bigrams) + len(passage_bigrams))
            for bigrams in bigram_sets
        ]
        return max(dice_scores), dice_scores.index(max(dice_scores))

    for end in range(7, 100):
        words = [f"w{n}" for n in range(5, end)]
        untrimmed_score, index = find_best_match(list(pairwise(words)))
        dice_score, index = find_best_match(
            list(pairwise(word for word in words if word in template_words[index]))
        )
        expected = (
            [(f"T{index:02}", dice_score, 0, 0)] if untrimmed_score >= 0.8 else []
        )
        assert matcher.matches(pa.array([" ".join(words)])) == [expected]


def test_query_finds_only_expected_notices(spark, sample):
    def get_expected_licenses(text: str) -> str:
        return ",".join(
            sorted(NOTICES[line] for line in NOTICES if line in " ".join(text.split()))
        )

    expected = [
        (row["doc_id"], get_expected_licenses(row["text"]))
        for row in read_table_rows(sample, "documents")
    ]
    assert any(names for _, names in expected)
    assert values(queries.license_scan(spark, sample), "doc_id", "licenses") == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text('long', 200_000)}\nSPDX-License-Identifier: ISC"
    records = [
        (None, None),
        (1, ""),
        (2, long_text),
        *[(3, "released under the mit licence")] * 2,
    ]
    actual = values(
        find_licenses(documents(spark, records)), "doc_id", "matches.license"
    )
    assert actual == [(None, []), (1, []), (2, ["ISC"]), (3, ["MIT"]), (3, ["MIT"])]
    assert find_licenses(documents(spark, [])).collect() == []
