import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import random_text, make_texts_df, with_conflicting_columns
from wearline.llm.lattice_scoring import PieceModel, score_documents

MODEL = PieceModel.from_scores(
    {
        b" ": -2.0,
        b"a": -1.5,
        b"b": -2.5,
        b"ab": -2.0,
        b" a": -2.2,
        b" ab": -3.0,
        b"bab": -4.0,
        "é".encode(): -5.0,
    }
)
TEXTS = ["ab", "ABab\tbab  é", "abababab a", "zÉ", "", None]


def segmentations(remaining, probabilities):
    if not remaining:
        yield []
    for piece in (piece for piece in probabilities if remaining.startswith(piece)):
        yield from (
            [piece, *tail]
            for tail in segmentations(remaining[len(piece) :], probabilities)
        )


def weighted_paths(text, probabilities):
    normalized = b"".join(
        b" " + token for token in [*(text or "").encode().lower().split(), b"\n"]
    )
    return [
        (path, math.prod(map(probabilities.get, path)))
        for path in segmentations(normalized, probabilities)
    ]


def log_marginal(text, probabilities):
    return math.log10(sum(weight for _, weight in weighted_paths(text, probabilities)))


def scores(spark, texts, held_out_expr, model=MODEL, **kwargs):
    docs = with_conflicting_columns(make_texts_df(spark, texts))
    return (
        score_documents(docs, model, F.expr(held_out_expr), **kwargs)
        .orderBy("doc_id", "n_tokens")
        .collect()
    )


@pytest.mark.parametrize("max_broadcast_words", [1, 6, 1_000])
def test_scores_sum_over_all_segmentations_for_any_broadcast_limit(
    spark, max_broadcast_words
):
    probabilities = dict(zip(MODEL.pieces, np.exp(MODEL.log_probs)))
    assert sum(probabilities.values()) == pytest.approx(1)
    rows = scores(
        spark, TEXTS, "false", adapt_steps=0, max_broadcast_words=max_broadcast_words
    )
    assert [row.score for row in rows] == pytest.approx(
        [log_marginal(text, probabilities) for text in TEXTS]
    )


def test_adaptation_uses_expected_counts_from_training_texts_only(spark):
    prior = dict(zip(MODEL.pieces, np.exp(MODEL.log_probs)))
    piece_counts = Counter(
        {piece: 1000 * probability for piece, probability in prior.items()}
    )
    for text in TEXTS[:2] * 200:
        paths = weighted_paths(text, prior)
        total = sum(weight for _, weight in paths)
        for path, weight in paths:
            piece_counts.update(
                {piece: path.count(piece) * weight / total for piece in path}
            )
    adapted = {
        piece: count / piece_counts.total() for piece, count in piece_counts.items()
    }
    rows = scores(spark, TEXTS + TEXTS[:2] * 200, f"doc_id < {len(TEXTS)}")[
        : len(TEXTS)
    ]
    assert [row.score for row in rows] == pytest.approx(
        [log_marginal(text, adapted) for text in TEXTS]
    )


def test_baseline_matches_hand_computed_scores_with_duplicates_and_nulls(spark):
    rows = scores(
        spark, [(1, "a A b"), (1, "a A b"), (2, "a c"), (None, None)], "doc_id > 1"
    )
    a, b, end, unseen = (
        math.log10((count + 0.1) / (8 + 0.1 * 4)) for count in (4, 2, 2, 0)
    )
    assert [tuple(row)[:5] for row in rows] == [
        (None, True, 1, 1, 8),
        *[(1, False, 4, 4, 8)] * 2,
        (2, True, 3, 2, 8),
    ]
    assert [row.base_score for row in rows] == pytest.approx(
        [end, *[2 * a + b + end] * 2, a + unseen + end]
    )


def test_very_long_texts_and_words_do_not_underflow_without_training_rows(spark):
    log10_probs = dict(zip(MODEL.pieces, MODEL.log_probs / math.log(10)))
    space, b, end = (log10_probs[piece] for piece in (b" ", b"b", b" \n"))
    rows = scores(spark, ["b " * 300_000, "b" * 70_000], "true")
    assert [row.score for row in rows] == pytest.approx(
        [300_000 * (space + b) + end, space + 70_000 * b + end]
    )
    assert [(row.n_known, row.train_tokens, row.base_score) for row in rows] == [
        (0, 0, 0.0)
    ] * 2


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="needs a SentencePiece file in TOKENIZER_DIR",
)
def test_real_vocabulary_adapts_to_training_language(spark):
    texts = [
        random_text(30, "unseen", "xa"),
        random_text(30, "unseen", "yo"),
        *(random_text(30, seed, "xa") for seed in range(10)),
    ]
    before, after = (
        scores(spark, texts, "doc_id < 2", PieceModel.load(), adapt_steps=steps)
        for steps in (0, 2)
    )
    assert after[0].score > 0.7 * before[0].score and after[1].score < before[1].score
