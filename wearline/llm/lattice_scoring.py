"""Score documents by their marginal probability under a unigram model of subword pieces (Kudo, 2018).

The pieces and their scores come from an existing SentencePiece file. The probability of a segmentation is the
product of its piece probabilities, and the forward algorithm sums over all segmentations in log space. No piece
crosses a word boundary, so the sum factorises by word: the algorithm runs once per distinct word in the corpus, and
Spark aggregates the results by document. The same join yields a smoothed word-count score as a baseline.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-text token.

Edge cases: a null or empty text has only the end-of-text token. Every input row produces one output row regardless
of its id, and every duplicate row is counted. A null `held_out` is treated as true. With no training rows, the pieces
keep the scores from the file. Very long texts and words are not truncated. Other columns are ignored regardless of
name, and empty input gives empty output.
"""

import os
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.errors import MissingInputError
from wearline.functions.sql import literal
from wearline.llm.frames import Stage, scratch_tables, materialize
from wearline.llm.kernels.lattice import PieceTrie, expected_uses, marginals
from wearline.llm.kernels.tokens import END_TOKEN, sum_frequent_tokens, token_counts
from wearline.operators.reduce import sum_over_partitions

_DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_END_PROBABILITY = 1e-3
# Prior strength: the pretrained scores carry as much weight as this many pieces observed in training.
_PRIOR_PIECES = 1000
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class PieceModel:
    """UTF-8 subword pieces and their natural-log probabilities. A leading space marks the start of a word."""

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> "PieceModel":
        """Build a model by normalising log scores.

        The end-of-text token and any missing single bytes are added so that every text has a segmentation.
        """
        valid_scores = {
            piece: score
            for piece, score in scores.items()
            if _is_single_word_piece(piece)
        }
        fallback_score = min(valid_scores.values(), default=0.0) - 10
        byte_scores = {
            piece: fallback_score
            for code in range(256)
            if _is_single_word_piece(piece := bytes([code]))
        }
        piece_scores = byte_scores | valid_scores
        log_probs = np.array(list(piece_scores.values()))
        log_probs += np.log1p(-_END_PROBABILITY) - np.logaddexp.reduce(log_probs)
        return cls(
            (*piece_scores, f" {END_TOKEN}".encode()),
            np.append(log_probs, np.log(_END_PROBABILITY)),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a SentencePiece model, by default from the TOKENIZER_DIR directory.

        Unigram scores are log probabilities. BPE scores are integer ranks, which are converted using Zipf's law.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise MissingInputError(
                "Name a SentencePiece model file, or set TOKENIZER_DIR"
            )
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL_FILE)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log1p(np.sort(-scores).searchsorted(-scores))
        pieces = (
            model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
        )
        return cls.from_scores(dict(zip(pieces, scores)))

    @cached_property
    def trie(self) -> PieceTrie:
        return PieceTrie(self.pieces)


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    adapt_steps: int = 1,
    smoothing: float = 0.1,
    max_broadcast_words: int = 2**20,
) -> DataFrame:
    """Score each document under the subword model and a word-count baseline.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score. Both scores are in log10.

    The piece vocabulary is fixed, but its probabilities are adapted to the documents that are not held out with
    `adapt_steps` iterations of expectation maximisation; 0 uses the pretrained probabilities. The baseline uses
    additive smoothing: a token seen c times among N training tokens with vocabulary size V has probability
    (c + smoothing) / (N + smoothing * (V + 1)).
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        "text",
    )
    with scratch_tables() as stage:
        partial_counts = texts.drop("doc_id").mapInArrow(
            token_counts, "word string, n_train long, n_all long"
        )
        counts = stage(
            partial_counts.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in ("n_train", "n_all"))
            )
        )
        totals = counts.selectExpr(
            "sum(n_train)", "count_if(n_train > 0)", "sum(n_all)"
        ).first()
        n_train, vocab_size, n_all = (total or 0 for total in totals)
        for _ in range(adapt_steps):
            model = _adapt_model(model, counts)
        word_scores = counts.mapInArrow(
            partial(marginals, trie=model.trie, log_probs=model.log_probs),
            "word string, n_train long, n_all long, score double",
        )
        baseline_sql = f"log10((n_train + {literal(smoothing)}) / {literal(n_train + smoothing * (vocab_size + 1))}) AS base_score"
        lexicon = stage(word_scores).selectExpr(
            "word", "n_all", "bigint(n_train > 0) AS n_known", baseline_sql, "score"
        )
        doc_scores = _sum_by_document(
            texts, lexicon, n_all / max_broadcast_words, stage
        )
        columns = (
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            f"{n_train}L AS train_tokens",
            "base_score",
            "score",
        )
        return materialize(doc_scores.selectExpr(*columns))


def _is_single_word_piece(piece: bytes) -> bool:
    """Return whether the piece contains no whitespace other than an optional leading space."""
    return piece == b" " or piece.split() == [piece.removeprefix(b" ")]


def _adapt_model(model: PieceModel, counts: DataFrame) -> PieceModel:
    kernel = partial(expected_uses, trie=model.trie, log_probs=model.log_probs)
    expected_counts = sum_over_partitions(
        counts.where("n_train > 0"), kernel, model.log_probs.shape
    )
    weights = expected_counts + _PRIOR_PIECES * np.exp(model.log_probs)
    return PieceModel(model.pieces, np.log(weights / weights.sum()))


def _sum_by_document(
    texts: DataFrame, lexicon: DataFrame, min_count: float, stage: Stage
) -> DataFrame:
    """Return each document with n_tokens and the lexicon's values summed over its tokens.

    Short words that occur at least `min_count` times are broadcast, which bounds the lookup table at total tokens /
    `min_count` rows. Only the remaining words go through a shuffle join, so common words do not cause key skew.
    """
    frequent_words = lexicon.where(
        (F.col("n_all") >= min_count) & (F.octet_length("word") <= 64)
    )
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        frequent_words.select("word", *_SUM_COLUMNS).toArrow()
    )
    partial_sums = texts.mapInArrow(
        partial(sum_frequent_tokens, frequent=frequent_bc),
        "doc_id long, held_out boolean, n_tokens long, rare array<string>, "
        "n_known long, base_score double, score double",
    )
    try:
        # Row ids are only read back from the staged table, so a task retry cannot change them.
        staged_df = stage(
            partial_sums.withColumn("row", F.monotonically_increasing_id())
        )
    finally:
        frequent_bc.destroy()
    rare_words = staged_df.selectExpr("row", "explode(rare) AS word").join(
        lexicon, "word"
    )
    rare_sums = rare_words.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    return staged_df.join(rare_sums, "row", "left").withColumns(
        {name: F.expr(f"{name} + coalesce(rare_{name}, 0)") for name in _SUM_COLUMNS}
    )
