import random
import re
import sys
from collections import Counter
from functools import partial

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    table,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import column
from wearline.llm.kernels.profiles import closeness
from wearline.llm.language_id import (
    identify_language,
    filter_recognised_texts,
    fit_language_profiles,
    get_rejected_texts,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, random_text(5, seed, lang)) for lang in ("xa", "yo") for seed in range(20)
]


def top_ngrams(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        table(
            spark,
            [*TRAINING_ROWS, (None, "unlabelled"), ("zz", None), ("zz", "123")],
            LABELLED_SCHEMA,
        )
    )


def test_scores_match_brute_force_out_of_place_distance(spark):
    ngrams_by_lang = {
        lang: top_ngrams(
            " ".join(text for label, text in TRAINING_ROWS if label == lang), 60
        )
        for lang in ("xa", "yo")
    }
    texts = [
        random_text(1, "a"),
        random_text(3, "b", "yo").upper(),
        "K",
        "ka9ki_bre",
        random_text(4_000, "c") + random_text(5_000, "d", "yo"),
    ]
    predictions_df = identify_language(
        make_texts_df(spark, texts),
        fit_language_profiles(table(spark, TRAINING_ROWS, LABELLED_SCHEMA), 60),
        top=25,
    )
    for row in predictions_df.collect():
        ngrams = top_ngrams(row.text, 25)
        distances = {
            lang: sum(
                abs(profile.index(ngram) - rank) if ngram in profile else 60
                for rank, ngram in enumerate(ngrams)
            )
            for lang, profile in ngrams_by_lang.items()
        }
        assert row.lang_pred == min(distances, key=distances.get)
        assert row.score == pytest.approx(
            1 - min(distances.values()) / (60 * len(ngrams))
        )


def test_scores_are_independent_of_batching(profiles):
    rng = random.Random(5)
    is_letter = np.array(
        [chr(code_point).isalpha() for code_point in range(sys.maxunicode + 1)]
    )
    cjk_text = "".join(chr(0x20000 + rng.randrange(9_000)) for _ in range(9_000))
    edge_cases = [
        "",
        "...",
        "İİ ka",
        "ΟΔΟΣ",
        "\0ka\0",
        cjk_text,
        random_text(3_000, "long"),
        "ka",
    ]
    texts = (
        edge_cases
        + [
            random_text(rng.randrange(1, 9), seed, rng.choice(["xa", "yo"]))
            for seed in range(300)
        ]
        + edge_cases
    )
    score_batch = partial(
        closeness,
        in_word=is_letter,
        known=profiles.grams,
        ranks=profiles.ranks,
        top=40,
        size=profiles.size,
    )
    scores, n_letters = score_batch(texts)
    assert np.array_equal(
        scores, np.concatenate([score_batch([text])[0] for text in texts])
    )
    assert n_letters.tolist() == [sum(map(str.isalpha, text.lower())) for text in texts]
    assert not score_batch(["", "1"])[0].any() and score_batch([])[0].shape == (0, 2)


def test_classifies_short_unseen_texts(spark, profiles):
    unseen_rows = [
        (lang, " ".join(random_words(3, seed, lang)))
        for lang in ("xa", "yo")
        for seed in range(100)
    ]
    assert (
        identify_language(table(spark, unseen_rows, LABELLED_SCHEMA), profiles)
        .where("lang != lang_pred")
        .isEmpty()
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_rejected(
    spark, profiles
):
    docs = with_conflicting_columns(
        make_texts_df(
            spark,
            [None, "", "12 ½ — 🙂 \u0301", "Привет мир", *[random_text(3, "x")] * 2],
        )
    )
    actual = (
        identify_language(docs.selectExpr("*", "'old' AS score"), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in actual[:4]] == [("und", 0.0)] * 3 + [
        ("xa", 0.0)
    ]
    assert_conflicting_columns_preserved(actual)
    recognised_df = filter_recognised_texts(docs, profiles)
    assert recognised_df.columns == docs.columns and column(
        recognised_df, "doc_id", "doc_id"
    ) == [4, 5]


def test_keeps_cjk_texts_of_any_length_and_rejects_unknown_languages(spark):
    rng = random.Random(3)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(3_000)]
    weights = [1 / rank**0.8 for rank in range(1, 3_001)]
    sizes = [12, 30, 100, 400, 3_000] * 60
    known_rows = [
        ("zh", "".join(rng.choices(cjk_chars, weights, k=size))) for size in sizes
    ] + TRAINING_ROWS
    unknown_rows = [
        (None, "Pójdźże, kiń tę chmurność w głąb flaszy. " * 12),
        ("xa", "Совсем другой язык"),
        (None, None),
    ]
    docs = table(spark, known_rows + unknown_rows, LABELLED_SCHEMA)
    profiles = fit_language_profiles(docs.where("text NOT LIKE 'Со%'"))
    recognised = filter_recognised_texts(docs, profiles).collect()
    rejected = get_rejected_texts(docs, profiles).collect()
    assert (
        identify_language(docs, profiles)
        .where("lang_pred = 'zh' AND score < 0.5")
        .count()
        > 100
    )
    assert len(recognised) >= 0.99 * len(known_rows) and len(recognised) + len(
        rejected
    ) == len(known_rows + unknown_rows)
    assert {row[:2] for row in rejected} >= set(unknown_rows) and all(
        row.score <= row.floor for row in rejected
    )
    assert any(row.score > 0 for row in rejected)


def test_language_ties_are_broken_alphabetically(spark):
    identical_profiles = fit_language_profiles(
        table(spark, [(lang, random_text(3, 0)) for lang in "bac"], LABELLED_SCHEMA),
        with_floors=False,
    )
    assert (
        identify_language(make_texts_df(spark, [random_text(1, 1)]), identical_profiles)
        .first()
        .lang_pred
        == "a"
    )


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    empty_profiles = fit_language_profiles(table(spark, [], LABELLED_SCHEMA))
    docs = make_texts_df(spark, ["words", "123"])
    assert column(identify_language(docs, empty_profiles), "lang_pred", "doc_id") == [
        "und",
        "und",
    ]
    assert filter_recognised_texts(docs, empty_profiles).collect() == [(0, "words")]
    assert identify_language(make_texts_df(spark, []), profiles).isEmpty()
