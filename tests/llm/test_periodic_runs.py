import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from wearline.llm.kernels import runs as kernel
from wearline.llm.periodic_runs import RunRule, collapse_runs, summarise_runs


def make_repetitive_texts(count):
    """Generate texts over a small vocabulary with adjacent, overlapping and nested periodic runs."""
    rng = random.Random(5)

    def generate_words(depth):
        if depth == 0:
            return rng.choices(
                ["a", "b", "A", "ü", f"rare{rng.random()}"],
                [4, 4, 1, 1, 1],
                k=rng.randint(1, 5),
            )
        return [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_words(depth - 1) * rng.randint(1, 5)
        ]

    return [
        "".join(
            word + rng.choice([" ", " ", "\n", "\t \r"])
            for word in generate_words(n % 4)
        )
        for n in range(count)
    ]


def found_runs(row):
    return [tuple(run) for run in row.runs]


@pytest.mark.parametrize(
    "rule",
    [RunRule(), RunRule(min_words=1), RunRule(min_words=7, min_repeats=3)],
    ids=str,
)
def test_runs_and_collapsed_text_match_brute_force(spark, rule):
    texts = make_repetitive_texts(200)
    rows = collapse_runs(make_texts_df(spark, texts), rule).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = brute_force.find_periodic_runs(
            text.split(), rule.min_words, rule.min_repeats
        )
        assert found_runs(row) == expected
        assert row.text.split() == brute_force.collapse_repeated_words(
            text.split(), expected
        )
    assert sum(len(row.runs) > 1 for row in rows) > 30


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aab ", max_size=90), min_size=1, max_size=4),
    st.integers(1, 12),
    st.integers(2, 3),
)
def test_runs_never_cross_text_boundaries(texts, min_words, min_repeats):
    rows = kernel.collapse_batch(
        pa.array([text.encode() for text in texts]), min_words, min_repeats
    ).to_pylist()
    expected = [
        brute_force.find_periodic_runs(text.split(), min_words, min_repeats)
        for text in texts
    ]
    assert [[tuple(run.values()) for run in row["runs"]] for row in rows] == expected


def test_summary_matches_brute_force_and_breaks_ties_by_first_run(spark):
    texts = [*make_repetitive_texts(40), "x " + "a b " * 7 + "y " + "c " * 14, None, ""]
    rows = (
        summarise_runs(collapse_runs(make_texts_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row[1:]) for row in rows] == [
        brute_force.summarise_periodic_runs((text or "").split()) for text in texts
    ]
    assert tuple(rows[40][1:6]) == (2, 1, 14, 2, 7000)


def test_splitting_recurses_until_only_the_periodic_run_remains():
    ids = np.array(
        [
            50,
            51,
            52,
            90,
            52,
            51,
            50,
            *range(10, 20),
            50,
            *range(10, 20),
            *[1, 2, 3] * 5,
            51,
        ]
    )
    positions, segments = kernel.split_at_rare_words(
        ids, np.zeros(len(ids), int), 12, 2
    )
    assert positions.tolist() == list(range(5, len(ids))) and set(segments) == {0}
    ids[17] = 52
    ids[4] = 91
    positions, _ = kernel.split_at_rare_words(ids, np.zeros(len(ids), int), 12, 2)
    assert ids[positions].tolist() == [1, 2, 3] * 5


def test_results_are_exact_on_worst_case_inputs_for_hashing_and_splitting(monkeypatch):
    monkeypatch.setattr(kernel, "_PROBES_AT_ONCE", 500)
    thue_morse = [str(i.bit_count() % 2) for i in range(1100)]
    cascading_splits = [word for i in range(400) for word in (f"w{i + 1}", f"w{i}")]
    for words in (
        thue_morse,
        cascading_splits[:400] + ["loop"] * 15 + cascading_splits[400:],
    ):
        (result,) = kernel.collapse_batch(
            pa.array([" ".join(words).encode()]), 12, 2
        ).to_pylist()
        assert (
            [tuple(run.values()) for run in result["runs"]]
            == brute_force.find_periodic_runs(words)
            != []
        )


def test_very_long_texts_are_searched_without_truncation(spark):
    period = [f"w{i}" for i in range(70_000)]
    texts = [
        " ".join(["start", *period * 3, "end"]),
        "ha " * 300_000,
        " ".join(random_words(200_000, 1)) + " no" * 12,
    ]
    rows = collapse_runs(make_texts_df(spark, texts)).orderBy("doc_id").collect()
    assert list(map(found_runs, rows)) == [
        [(1, 210_000, 70_000)],
        [(0, 300_000, 1)],
        [(200_000, 12, 1)],
    ]
    assert rows[0].text == " ".join(["start", *period, "end"]) and rows[1].text == "ha "


def test_preserves_edge_case_rows_and_whitespace(spark):
    repetitive_text = "Intro\tline\n" + "go on\n" * 8 + "\nThe  end "
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, repetitive_text),
        (None, repetitive_text),
        (4, random_text(5, 0)),
        (5, "go " * 11),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, texts)).selectExpr(
        "*", "0 AS runs"
    )
    rows = collapse_runs(docs).collect()
    assert_conflicting_columns_preserved(rows)
    expected = [
        (doc_id, "Intro\tline\ngo on\n\nThe  end " if text == repetitive_text else text)
        for doc_id, text in texts
    ]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert all(found_runs(row) == ([] if row.doc_id else [(2, 16, 2)]) for row in rows)
    assert summarise_runs(collapse_runs(docs.limit(0))).count() == 0


def test_plan_evaluates_udf_once_without_shuffle(spark):
    plan = (
        summarise_runs(collapse_runs(make_texts_df(spark, ["a"])))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rule_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
