import random
import re

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import TINY_SKEW_LIMITS, collect_by_key, column
from wearline.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    measure_contamination,
)
from wearline.session import overridden

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = " ".join(random_words(13, "item"))


def brute_force_contamination(text, items, width):
    words = text.split()
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(str.split, items)):
        for ngram in (
            item_words[i : i + width]
            for i in range(max(len(item_words) - width + 1, 1))
            if item_words
        ):
            for start in (
                i for i in range(len(words)) if words[i : i + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids.add(str(item_id))
    return sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize("max_broadcast_windows", [0, 1_000])
def test_hits_match_brute_force_with_and_without_broadcast(
    spark, max_broadcast_windows
):
    rng = random.Random(1)
    items = [
        " ".join(rng.choices("abcde", k=size))
        for size in [0, 2, 3, 3, 4, 5, 6, 9, 9, 12, 12, 20]
    ]
    texts = [
        " ".join(rng.choices("abcde", k=size))
        for size in [*range(30), 255, 256, 257, 260, 700]
    ]
    rule = ContaminationRule(width=4, max_broadcast_windows=max_broadcast_windows)
    actual = measure_contamination(
        make_texts_df(spark, texts), make_texts_df(spark, items, BENCHMARK_SCHEMA), rule
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        hit_positions, item_ids = brute_force_contamination(row.text, items, 4)
        assert [pos for span in row.hit_spans for pos in range(*span)] == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(row.text.split()),
            len(hit_positions),
            item_ids,
        )


@pytest.mark.parametrize("max_broadcast_windows", [0, 1_000])
def test_handles_all_item_lengths_and_skewed_word_frequency(
    spark, max_broadcast_windows
):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("aaabcdefg", k=size))
        for size in [1, 2, 12, 13, 14, *range(250, 272), 900]
    ]
    items = ["a", *(" ".join(texts[-size].split()[-size:]) for size in range(2, 15))]
    rule = ContaminationRule(max_broadcast_windows=max_broadcast_windows)
    with overridden(
        spark, {**TINY_SKEW_LIMITS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual = measure_contamination(
            make_texts_df(spark, texts),
            make_texts_df(spark, items, BENCHMARK_SCHEMA),
            rule,
        ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        hit_positions = [pos for span in row.hit_spans for pos in range(*span)]
        assert (hit_positions, row.item_ids) == brute_force_contamination(
            row.text, items, 13
        )


def test_five_percent_threshold_is_inclusive_and_long_texts_are_fully_scanned(spark):
    texts = [
        " ".join([*random_words(size, size), PASSAGE]) for size in (247, 248, 200_000)
    ]
    docs = make_texts_df(spark, texts)
    benchmark = make_texts_df(spark, [PASSAGE], BENCHMARK_SCHEMA)
    actual = (
        measure_contamination(docs, benchmark)
        .orderBy("doc_id")
        .select("n_hit", "contaminated")
        .collect()
    )
    assert actual == [(13, True), (13, False), (13, False)]
    assert column(drop_contaminated(docs, benchmark), "text", "doc_id") == texts[1:]


def test_matching_ignores_punctuation_and_case_folds_only_ascii(spark):
    obfuscated = re.sub(" ", ",\n_", PASSAGE.upper())
    docs = make_texts_df(
        spark,
        [
            f" (Keep) this: {obfuscated}! And this.",
            "Été chaud",
            "été CHAUD, été chaud",
            None,
            "",
        ],
    )
    cleaned_df = remove_benchmark_spans(
        docs, make_texts_df(spark, [PASSAGE, "été chaud"], BENCHMARK_SCHEMA)
    )
    assert column(cleaned_df, "text", "doc_id") == [
        " (Keep) this: And this.",
        "Été chaud",
        "",
        None,
        "",
    ]


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (1, "clean"),
        (None, PASSAGE),
        (None, None),
        (2, "..."),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows)).selectExpr(
        "*", "'old' AS n_hit"
    )
    items = [(7, PASSAGE), (7, PASSAGE), (None, PASSAGE), (8, None)]
    benchmark = with_conflicting_columns(make_texts_df(spark, items, BENCHMARK_SCHEMA))
    actual = measure_contamination(docs, benchmark).collect()
    assert sorted((row.n_hit, row.item_ids, row.contaminated) for row in actual) == [
        *[(0, [], False)] * 3,
        *[(13, ["7"], True)] * 3,
    ]
    assert_conflicting_columns_preserved(actual)
    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns and set(
        collect_by_key(decontaminated_df, "text")
    ) == {"clean", None, "..."}
    assert set(collect_by_key(remove_benchmark_spans(docs, benchmark), "text")) == {
        "",
        "clean",
        None,
        "...",
    }


def test_handles_empty_tables(spark):
    assert (
        not measure_contamination(
            make_texts_df(spark, [PASSAGE]), make_texts_df(spark, [], BENCHMARK_SCHEMA)
        )
        .first()
        .contaminated
    )
    assert measure_contamination(
        make_texts_df(spark, []), make_texts_df(spark, [PASSAGE], BENCHMARK_SCHEMA)
    ).isEmpty()
