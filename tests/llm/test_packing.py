import os
import zlib
from collections import Counter
from itertools import chain, combinations_with_replacement
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    make_texts_df,
    with_conflicting_columns,
)
from wearline.errors import DataQualityError, MissingInputError
from wearline.llm import jobs
from wearline.llm.kernels.token_ids import TextEncoder
from wearline.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from wearline.llm.packing_plan import best_fit_decreasing, fit_patterns, plan_packing

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\xa0\x85\u2003\u3000.,!'7é語😀",
    "  ",
    " the",
    "an",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the tokenizer files in TOKENIZER_DIR")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def plain_ids(tokenizer_dir):
    return make_reference_encoder(tokenizer_dir / DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return TextEncoder((tokenizer_dir / DEFAULT_TOKENIZER).read_text())


def make_reference_encoder(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def count_best_fit_sequences(lengths, capacity):
    """Return the number of sequences produced by best-fit-decreasing bin packing."""
    free_slots = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((free for free in free_slots if free >= length), default=None)
        if best_fit is not None:
            free_slots.remove(best_fit)
        free_slots.append((best_fit or capacity) - length)
    return len(free_slots)


def assert_contiguous_packing(packed, capacity):
    """Assert that offsets and sequence IDs are contiguous and no sequence overflows; return the sequence count."""
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed.length == packed.offset
    ).all() and end_offsets.max() <= capacity
    assert packed.sequence_id.unique().tolist() == list(
        range(packed.sequence_id.nunique())
    )
    return packed.sequence_id.nunique()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_chunk_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    ids, end_offsets = encoder.encode(pa.array(["left out", *texts]).slice(1))
    assert [part.tolist() for part in np.split(ids, end_offsets[:-1])] == list(
        map(plain_ids, texts)
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_plan_has_exactly_one_slot_per_piece(case):
    capacity, lengths = case
    histogram = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    plan = plan_packing(histogram)
    slot_counts = Counter()
    for pattern, repeats in chain(plan.fitted.items(), plan.residual.items()):
        assert (
            sum(length * count for length, count in pattern) <= capacity and repeats > 0
        )
        for length, count in pattern:
            slot_counts[length] += count * repeats
    assert slot_counts == Counter(lengths)
    assert best_fit_decreasing(histogram).total() == count_best_fit_sequences(
        lengths, capacity
    )


def test_repeat_counts_are_optimal_over_all_patterns():
    histogram = np.append(0, np.random.default_rng(1).integers(1, 500, 48))
    patterns, repeats = fit_patterns(histogram)
    weighted_residual = np.linspace(0, 1, 49) * (
        histogram - np.bincount(patterns.ravel(), np.repeat(repeats, 3), 49)
    )
    all_patterns = [
        lengths
        for lengths in combinations_with_replacement(range(49), 3)
        if sum(lengths) == 48
    ]
    assert (repeats > 0).all() and (patterns.sum(axis=1) == 48).all()
    assert weighted_residual[np.array(all_patterns)].sum(axis=1).max() < 0.01
    assert np.abs(weighted_residual[patterns].sum(axis=1)).max() < 0.01


def test_fitted_patterns_beat_best_fit_on_adversarial_lengths():
    histogram = np.bincount(
        np.repeat([51, 27, 26, 23], [6_000, 6_000, 6_000, 12_000]), minlength=101
    )
    plan = plan_packing(histogram)
    assert plan.fitted == {((51, 1), (26, 1), (23, 1)): 6_000}
    assert (plan.n_sequences, best_fit_decreasing(histogram).total()) == (9_500, 11_000)


def test_plan_for_a_trillion_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(2).lognormal(6.5, 1, 300_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049) * 3_333_333
    plan = plan_packing(histogram)
    assert plan.n_sequences < 1.001 * (histogram @ np.arange(2049)) / 2048
    assert (
        len(plan.fitted) + len(plan.residual) < 20_000
        and plan.fitted.total() > plan.n_sequences / 4
    )


@pytest.mark.parametrize("file", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(spark, tokenizer_dir, file):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        random_text(4_000, "long"),
        *(random_text(n % 9, n, "yo") for n in range(200)),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(make_texts_df(spark, texts)),
        str(tokenizer_dir / file),
        256,
        end_id=7,
    )
    pieces_by_doc = [{} for _ in texts]
    for sequence in assemble_sequences(pack_pieces(pieces, 256)).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.n_tokens <= 256
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = (
                piece.start,
                ids[piece.offset : piece.offset + piece.length],
            )
    for doc_pieces, ids in zip(
        pieces_by_doc, map(make_reference_encoder(tokenizer_dir / file), texts)
    ):
        end_offsets = range(len(ids) % 256 + 1, len(ids) + 2, 256)
        assert doc_pieces == {
            n: (max(end - 256, 0), [*ids, 7][max(end - 256, 0) : end])
            for n, end in enumerate(end_offsets)
        }


def test_documents_pack_into_minimum_number_of_sequences(spark, medium_dir, plain_ids):
    placements = jobs.piece_placements(spark, medium_dir).toPandas()
    documents = pd.read_parquet(f"{medium_dir}/documents.parquet")
    ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4")
        for doc_id, text in zip(documents.doc_id, documents.text)
    }
    assert placements.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert all(
        zlib.crc32(ids[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in placements.itertuples()
    )
    assert assert_contiguous_packing(placements, 2048) == -(
        -placements.length.sum() // 2048
    )


def test_packs_duplicate_rows_null_ids_and_invalid_utf8(spark, plain_ids):
    # The last text is deliberately invalid UTF-8.
    docs = make_texts_df(spark, [(None, "Same text.")] * 40).union(
        spark.sql("SELECT 1L, string(X'61FF62')")
    )
    placements = pack_pieces(tokenize_into_pieces(docs, capacity=8), 8).toPandas()
    assert len(placements) == 41 and assert_contiguous_packing(placements, 8) == 21
    assert np.frombuffer(
        placements[placements.doc_id == 1].ids.item(), "<u4"
    ).tolist() == [*plain_ids("a�b"), 0]


def test_skewed_length_is_numbered_across_tasks_and_extra_columns_are_preserved(spark):
    pieces = spark.range(30_000).selectExpr(
        "if(id % 3 < 2, 5, id % 64 + 1) AS length", "0 AS offset", "0 AS part"
    )
    packed = pack_pieces(with_conflicting_columns(pieces), 64)
    assert_conflicting_columns_preserved(packed.take(5))
    placements = packed.select("length", "sequence_id", "offset").toPandas()
    assert (
        len(placements) == 30_000
        and assert_contiguous_packing(placements, 64)
        < 1.02 * placements.length.sum() / 64
    )
    assert "windowspecdefinition(length" in (
        plan := packed._jdf.queryExecution().executedPlan().toString()
    )
    assert all("part#" in line for line in plan.splitlines() if "row_number()" in line)


def test_empty_input_produces_no_sequences(spark, tokenizer_dir):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(make_texts_df(spark, [])))
        ).count()
        == 0
    )


def test_invalid_lengths_and_missing_tokenizer_raise_descriptive_errors(
    spark, tmp_path
):
    with pytest.raises(DataQualityError, match="3 pieces"):
        pack_pieces(spark.sql("SELECT explode(array(0, 4, 9, NULL)) AS length"), 8)
    with pytest.raises(MissingInputError, match="no tokenizer"):
        tokenize_into_pieces(make_texts_df(spark, []), str(tmp_path / "absent.json"))
