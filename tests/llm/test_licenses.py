"""Tests for patience alignment and the detection of license texts and notices."""

import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    add_conflicting_columns,
    replace_random_words,
    create_df,
    generate_text,
)
from wardlight.llm.license_templates import (
    APACHE_HEADER,
    BSD_2,
    BSD_3,
    LONG_LICENSE_TEXTS,
    MIT,
    TEMPLATES,
    LicenseTemplate,
)
from wardlight.llm.licenses import (
    LicenseScanner,
    longest_increasing_subsequence,
    patience_align,
    scan_licenses,
)

scan = LicenseScanner(TEMPLATES, min_coverage=0.8, min_density=0.5)
letter_lists = st.lists(st.sampled_from("abcdefg"), max_size=14)


def rises(pairs) -> bool:
    return all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force_length(values):
    pairs = list(enumerate(values))
    subsequence = longest_increasing_subsequence(pairs)
    assert rises(subsequence) and set(subsequence) <= set(pairs)
    assert not any(map(rises, combinations(pairs, len(subsequence) + 1)))


@given(letter_lists, letter_lists)
def test_alignment_is_common_subsequence_and_covers_identical_text(text, template):
    pairs = patience_align(text, template)
    assert rises(pairs) and all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in pairs
    )
    assert len(patience_align(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    pairs = patience_align(
        "x one y the z two the three".split(), "one the two the three".split()
    )
    assert pairs == [(1, 0), (3, 1), (5, 2), (6, 3), (7, 4)]


def test_detects_every_template_embedded_in_other_text():
    for template in TEMPLATES:
        (match,) = scan(
            f"{generate_text(30, 1)}\n{template.text}\n{generate_text(30, 2)}"
        )
        assert (match.license, match.coverage) == (template.license, 1)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This work is LICENCED under the terms of the\nMIT licence.", ["MIT"]),
        ("Licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        (
            "Released under the GNU Lesser General Public License, version 3.",
            ["LGPL-3.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.",
            ["CC-BY-NC-4.0", "CC-BY-4.0"],
        ),
        ("All rights reserved. " * 3, ["All-Rights-Reserved"] * 3),
        (
            f"{BSD_2}\n{BSD_3}\n{APACHE_HEADER}",
            ["BSD-2-Clause", "BSD-3-Clause", "Apache-2.0"],
        ),
        (MIT + MIT, ["MIT", "MIT"]),
        (
            "Licensed under the terms of the GNU General Public License v3.0.",
            ["GPL-3.0"],
        ),
        (
            "Licensed under the LGPL-2.1 license. Other parts are released under MIT.",
            ["LGPL-2.1", "MIT"],
        ),
        (
            "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License.",
            ["CC-BY-NC-ND-3.0"],
        ),
        (
            "Text is available under the Creative Commons Attribution-ShareAlike License 4.0",
            ["CC-BY-SA-4.0"],
        ),
        ("Released under the Acme License. Mit freundlichen Grüßen", []),
        ("Released under the Acme License.", []),
        (
            "She studied at MIT under the man who released a fishing license. All seats are reserved.",
            [],
        ),
        (MIT[: len(MIT) // 2], []),
        (" ".join(sorted(MIT.split())), []),
    ],
    ids=range(16),
)
def test_handles_similar_licenses_repeats_and_incidental_mentions(text, expected):
    assert [match.license for match in scan(text)] == expected


def test_locates_edited_license_at_end_of_long_text():
    prefix = generate_text(100_000, 0)
    (match,) = scan(f"{prefix} {replace_random_words(MIT, 12, 3)}")
    assert (
        match.license == "MIT"
        and 0.85 < match.coverage < 1
        and match.start > len(prefix)
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é All rights reserved"),
        (3, "é All rights reserved"),
        (None, "do as you please"),
    ]
    documents_df = add_conflicting_columns(create_df(spark, rows))
    actual = [
        (row.doc_id, row.license, row.start, row.end)
        for row in scan_licenses(documents_df).collect()
    ]
    assert actual == [
        (1, *[None] * 3),
        (2, *[None] * 3),
        *[(3, "All-Rights-Reserved", 2, 21)] * 2,
        (None,) * 4,
    ]
    custom_templates = [LicenseTemplate("Free", "permissive", "Do as you please")]
    assert (
        scan_licenses(documents_df, templates=custom_templates)
        .filter("license = 'Free'")
        .count()
        == 1
    )
    assert scan_licenses(create_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        LicenseScanner(
            [LicenseTemplate("Odd", "", "some words", key="others")], 0.8, 0.5
        )


@pytest.mark.parametrize("license", LONG_LICENSE_TEXTS)
def test_detects_edited_long_license_without_appendix(license):
    prefix = generate_text(200, 0)
    terms = replace_random_words(LONG_LICENSE_TEXTS[license], 20, 1)
    (match,) = scan(f"{prefix}\n# {terms}\n{generate_text(200, 1)}")
    assert match.license == license and 0.97 < match.coverage < 1
    assert match.start > len(prefix) and match.end - match.start > 0.99 * len(terms)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("MIT AND GPL-3.0", [("MIT", "permissive"), ("GPL-3.0", "copyleft")]),
        ("MIT-0 */", [("MIT-0", "permissive")]),
        (
            "(gpl-2.0+ WITH Linux-syscall-note) OR (ISC)",
            [("GPL-2.0", "copyleft"), ("ISC", "permissive")],
        ),
        (
            "AGPL-3.0-or-later or LicenseRef-Own.",
            [("AGPL-3.0", "copyleft"), ("LicenseRef-Own", "unknown")],
        ),
        ("MIT\nand more text", [("MIT", "permissive")]),
        ("\nMIT", []),
    ],
)
def test_reports_every_license_in_spdx_expression(expression, expected):
    assert [
        match[:2] for match in scan(f"/* SPDX-License-Identifier: {expression}")
    ] == expected


def test_scan_matches_brute_force_alignment_of_all_templates():
    rng = random.Random(0)
    template_words = [
        [f"w{i}x{j}" for j in range(length)] for i, length in enumerate((5, 12, 40))
    ]
    scanner = LicenseScanner(
        [LicenseTemplate(words[0], "", " ".join(words)) for words in template_words],
        0.8,
        0.5,
    )
    outcomes = set()
    for _ in range(300):
        text = generate_text(rng.randrange(30), rng.random()).split()
        for word in rng.choice(template_words):
            text += rng.choices([[word], [], [word, "noise"]], [7, 1.5, 1.5])[0]
        alignments = [(words, patience_align(text, words)) for words in template_words]
        expected = [
            (words[0], len(pairs))
            for words, pairs in alignments
            if len(pairs) / len(words) >= 0.8
            and 2 * len(pairs) > pairs[-1][0] - pairs[0][0]
        ]
        assert [
            (match.license, match.matched_words) for match in scanner(" ".join(text))
        ] == expected
        outcomes.add(bool(expected))
    assert outcomes == {True, False}


def test_breaks_ties_between_identical_templates_by_license_name():
    duplicate_templates = [
        LicenseTemplate(name, "", "do as you please") for name in ("B", "A", "C")
    ]
    assert [
        match.license
        for match in LicenseScanner(duplicate_templates, 0.8, 0.5)("Do as you please.")
    ] == ["A"]
