import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import INF, NAN
from wearline.llm.kernels.segments import Vectors, prune_candidates
from wearline.llm.vector_search import METRICS, top_k


def brute_force_top_k(vectors, queries, k, metric):
    for query in queries:
        is_inner_product = metric == "inner_product"
        scores = (
            vectors @ vectors[query]
            if is_inner_product
            else ((vectors - vectors[query]) ** 2).sum(axis=1)
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(
                -scores if is_inner_product else scores, kind="stable"
            )
            if vec_id != query
        ]
        yield from (
            (query, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        )


@pytest.mark.parametrize("metric", METRICS)
@pytest.mark.parametrize("block_values, scale", [(2**20, 1), (6_000, 2**25 + 1)])
def test_results_match_brute_force_with_many_ties_and_beyond_double_precision(
    spark, metric, block_values, scale
):
    vectors = np.random.default_rng(0).integers(-3, 4, (900, 21)) * scale
    vectors[::3] = vectors[0]
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    result_df = top_k(
        vectors_df.where("vec_id % 2 = 0"),
        vectors_df,
        7,
        metric,
        block_values=block_values,
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors, range(0, 900, 2), 7, metric)
    )


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [NAN, 1.0]),
        (13, [-INF, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 1.0, *[0.0] * 5_000]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>")
    )
    assert sorted(
        top_k(vectors_df.where("vec_id NOT IN (3, 4)"), vectors_df, 20).collect()
    ) == [
        *[(1, 1, 4, 1.0), (1, 2, 2, 0.5), (1, 3, 3, 0.0)],
        *[(2, 1, 1, 0.5), (2, 2, 1, 0.5), (2, 3, 3, 0.0), (2, 4, 4, -0.5)],
    ]
    assert (
        top_k(vectors_df.limit(0), vectors_df, 1).isEmpty()
        and top_k(vectors_df, vectors_df.limit(0), 1).isEmpty()
    )


def test_score_overflow_raises_instead_of_wrapping(spark):
    vectors_df = table(
        spark,
        [(1, [2**40]), (2, [3]), (3, [2**40])],
        "vec_id long, embedding array<long>",
    )
    assert top_k(
        vectors_df.where("vec_id = 1"), vectors_df.where("vec_id < 3"), 1
    ).collect() == [(1, 1, 2, 3 * 2**40)]
    with pytest.raises(PythonException, match="too long for a 64-bit score"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_searches_large_norm_vectors_when_scores_fit_in_int64(spark):
    vectors = np.array([[2**33, 0], [0, 2**33], [64, 64]])
    vectors_df = table(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<long>"
    )
    assert sorted(top_k(vectors_df, vectors_df, 2).collect()) == list(
        brute_force_top_k(vectors, range(3), 2, "inner_product")
    )


@pytest.mark.parametrize("by_distance", [False, True])
def test_finer_segments_prune_more_without_false_negatives(by_distance):
    random_walks = np.random.default_rng(1).normal(size=(400, 64)).cumsum(axis=1)
    similarities = (
        -((random_walks[:, None] - random_walks) ** 2).sum(axis=2)
        if by_distance
        else random_walks @ random_walks.T
    )
    np.fill_diagonal(similarities, -np.inf)
    thresholds = np.sort(similarities)[:, -5]
    arrow_table = pa.table({"vec_id": range(400), "vector": list(random_walks)})
    candidates = []
    for segment_lengths in [(32,), (32, 8), (32, 8, 2)]:
        vectors = Vectors.of(arrow_table, 64, segment_lengths)
        candidates.append(
            set(zip(*prune_candidates(vectors, vectors, thresholds, by_distance)))
        )
    assert (
        candidates[0]
        > candidates[1]
        > candidates[2]
        >= set(zip(*np.nonzero(similarities >= thresholds[:, None])))
    )
    assert len(candidates[2]) < 0.02 * similarities.size
