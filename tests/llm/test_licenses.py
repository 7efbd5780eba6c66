"""The corrupted license notices in these tests are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from wearline.llm.licenses import LicenseTemplate, VotingRule, scan_licenses

NOTICE = random_words(40, "notice")


def collect_matches(spark, texts, **kwargs):
    rows = (
        scan_licenses(make_texts_df(spark, texts), **kwargs).orderBy("doc_id").collect()
    )
    return [
        [(m.start, m.stop, m.label, m.similarity, m.exact) for m in row.matches]
        for row in rows
    ]


def test_finds_all_exact_matches_including_adjacent_ones(spark):
    texts = [
        "CC BY-NC cc_by_nc",
        "x Released UNDER the MIT\nlicense under the mit",
        "under the apache license version 3",
        "GNU General Public License, version 2",
        " ".join([*random_words(100_094, 0), "Apache License, Version 2.0"]),
    ]
    assert collect_matches(spark, texts) == [
        [(0, 3, "cc-by-nc", 1.0, True), (3, 6, "cc-by-nc", 1.0, True)],
        [(2, 6, "mit", 1.0, True)],
        [],
        [(0, 6, "gpl-2", 1.0, True)],
        [(100_094, 100_098, "apache-2", 1.0, True)],
    ]


@pytest.mark.parametrize("max_broadcast_grams", [0, 1_000])
def test_merges_nearby_diagonals_and_verifies_spans(spark, max_broadcast_grams):
    variants = {
        "inserted": (
            [*NOTICE[:20], "x", "y", *NOTICE[20:]],
            [(0, 42, "own", 40 / 42, False)],
        ),
        "missing": (
            ["x", *NOTICE[:20], *NOTICE[23:]],
            [(1, 38, "own", 37 / 40, False)],
        ),
        "replaced": (
            [*NOTICE[:20], "x", *NOTICE[21:]],
            [(0, 40, "own", 39 / 40, False)],
        ),
        "torn apart": ([*NOTICE[:20], *"abcdefg", *NOTICE[20:]], []),
        "halves swapped": ([*NOTICE[20:], *NOTICE[:20]], []),
        "out of order": (
            [
                word
                for i in range(0, 40, 6)
                for word in NOTICE[i + 3 : i + 6] + NOTICE[i : i + 3]
            ],
            [],
        ),
    }
    texts, expected = zip(*variants.values())
    rule = VotingRule(max_broadcast_grams=max_broadcast_grams)
    templates = [LicenseTemplate("own", " ".join(NOTICE))]
    assert collect_matches(
        spark, list(map(" ".join, texts)), templates=templates, rule=rule
    ) == list(expected)


def brute_force_matches(text, template):
    """Yield the matches for one template by comparing every text trigram with every template trigram."""
    diagonals = defaultdict(list)
    for text_pos in range(len(text) - 2):
        for template_pos in range(len(template) - 2):
            if (
                text[text_pos : text_pos + 3]
                == template[template_pos : template_pos + 3]
            ):
                diagonals[text_pos - template_pos].append((text_pos, template_pos))
    exact = [
        diagonals.pop(d)
        for d in sorted(diagonals)
        if len(diagonals[d]) == len(template) - 2
    ]
    bands = []
    for diagonal in sorted(diagonals):
        if not any(diagonal - drift in diagonals for drift in range(1, 7)):
            bands.append([])
        bands[-1] += diagonals[diagonal]
    for votes in exact + bands:
        (span_start, template_pos), *remaining_votes = sorted(votes)
        text_pos, n_matched = span_start, 3
        for vote in remaining_votes:
            if (gain := min(3, vote[0] - text_pos, vote[1] - template_pos)) > 0:
                (text_pos, template_pos), n_matched = vote, n_matched + gain
        if (
            similarity := n_matched / max(len(template), text_pos + 3 - span_start)
        ) >= 0.85:
            yield span_start, text_pos + 3, "own", similarity, votes in exact


def test_randomly_edited_notices_match_brute_force(spark):
    rng, texts = random.Random(6), []
    for i in range(300):
        text = list(NOTICE)
        for _ in range(i % 6):
            pos = rng.randrange(len(text))
            text[pos : pos + rng.randrange(3)] = rng.choices(
                [*NOTICE[:3], "x"], k=rng.randrange(4)
            )
        texts.append([*random_words(i % 4, i), *text])
    expected = [sorted(brute_force_matches(text, NOTICE)) for text in texts]
    assert 100 < sum(map(bool, expected)) < 290
    assert (
        collect_matches(
            spark,
            list(map(" ".join, texts)),
            templates=[LicenseTemplate("own", " ".join(NOTICE))],
        )
        == expected
    )


def test_distinguishes_similar_licenses(spark):
    notice = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} General "
        "Public License as published by the Free Software Foundation; either version 3 of the License, or later."
    )
    expected = {
        notice.format("program", ""): ["gpl"],
        notice.format("library", "Lesser"): ["lgpl"],
        notice.format("program", "Lesser").replace("you can", "you may"): ["lgpl"],
        notice.format("program", "Affero"): ["agpl"],
        notice.format("program", "") + notice.format("part", "Lesser"): ["gpl", "lgpl"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": [
            "cc-by"
        ],
    }
    assert (
        dict(
            scan_licenses(make_texts_df(spark, list(expected)))
            .select("text", "labels")
            .collect()
        )
        == expected
    )


def test_rows_with_duplicate_or_null_ids_are_scanned_independently(spark):
    two_notices = "All rights reserved. CC BY-NC."
    docs = with_conflicting_columns(
        make_texts_df(
            spark,
            [
                (1, two_notices),
                (1, two_notices),
                (None, two_notices),
                (1, ""),
                (None, None),
            ],
        )
    )
    rows = scan_licenses(docs.selectExpr("*", "'old' AS score")).collect()
    assert sorted(
        (row.n_words, len(row.matches), row.labels, row.score) for row in rows
    ) == [
        *[(0, 0, [], 0.0)] * 2,
        *[(6, 2, ["all-rights-reserved", "cc-by-nc"], 1.0)] * 3,
    ]
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_inputs_and_rejects_short_template(spark):
    assert collect_matches(spark, []) == [] and collect_matches(
        spark, ["cc by nc"], templates=[]
    ) == [[]]
    with pytest.raises(ValueError, match="at least 3 words"):
        collect_matches(spark, [], templates=[LicenseTemplate("mit", "MIT license")])
