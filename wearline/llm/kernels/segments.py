"""Exact top-k search over a stream of candidates for one batch of queries, pruned using segment statistics.

When two vectors are split into segments of length n, their squared distance is at least the sum over the segments of
n * ((mean - mean')^2 + (std - std')^2) (Hwang et al., 2012). The means and standard deviations, scaled by sqrt(n),
therefore form a shorter summary vector with the same norm. The distance between two summaries is a lower bound on the
true distance, and their inner product is an upper bound on the true inner product.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

_QUERY_TILE = 256
_CANDIDATE_TILE = 2048
_GATHERED_VALUES = 2**17
# Tolerance for the pruning bounds, relative to the product of the norms. It is far larger than any rounding error.
_BOUND_TOLERANCE = 1e-9


def search_candidates(
    batches: Iterable[pa.RecordBatch],
    queries: Broadcast,
    k: int,
    by_distance: bool,
    lengths: tuple[int, ...],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k (vec_id, copies, score) with its query_id and query_hash. Ties go to the smaller id."""
    tiles = [
        queries.value.slice(start, _QUERY_TILE)
        for start in range(0, len(queries.value), _QUERY_TILE)
    ]
    top_k_buffers = [_TopKBuffer(tile, k, by_distance) for tile in tiles]
    for candidates in map(pa.table, batches):
        max_dim = max(
            pc.max(pc.list_value_length(side["vector"])).as_py() or 0
            for side in (queries.value, candidates)
        )
        candidate_vectors = Vectors.of(candidates, max_dim, lengths)
        for tile, top_k in zip(tiles, top_k_buffers):
            top_k.challenge(
                Vectors.of(tile, max_dim, lengths),
                candidate_vectors,
                candidates["copies"].to_numpy(),
            )
    for tile, top_k in zip(tiles, top_k_buffers):
        rows, ids, copies, gains = top_k.entries
        query_columns = [
            tile[name].to_numpy()[rows] for name in ("vec_id", "query_hash")
        ]
        output_columns = [*query_columns, ids, copies, -gains if by_distance else gains]
        yield pa.record_batch(
            output_columns, ["query_id", "query_hash", "vec_id", "copies", "score"]
        )


class Vectors:
    """A batch of vectors: their ids, values, squared norms and segment summaries, ordered from coarse to fine."""

    def __init__(
        self,
        ids: np.ndarray,
        values: np.ndarray,
        norms: np.ndarray,
        *summaries: np.ndarray
    ) -> None:
        self.ids = ids
        self.values = values
        self.norms = norms
        self.summaries = summaries

    def __getitem__(self, rows: slice) -> "Vectors":
        return Vectors(
            *(
                array[rows]
                for array in (self.ids, self.values, self.norms, *self.summaries)
            )
        )

    @staticmethod
    def of(table: pa.Table, width: int, lengths: tuple[int, ...]) -> "Vectors":
        vectors = table["vector"].combine_chunks()
        components = vectors.flatten().to_numpy()
        alignment = np.lcm.reduce(lengths)
        values = np.zeros(
            (len(vectors), max(-(-width // alignment), 1) * alignment), components.dtype
        )
        values[
            np.arange(values.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = components
        norms = np.einsum("ij,ij->i", values, values, dtype=np.float64)
        return Vectors(
            table["vec_id"].to_numpy(),
            values,
            norms,
            *(summary(values, length) for length in lengths)
        )


def summary(values: np.ndarray, segment_length: int) -> np.ndarray:
    segments = values.reshape(
        len(values), values.shape[1] // segment_length, segment_length
    )
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(
        segment_length
    )


class _TopKBuffer:
    """The running top k pairs for each query in a tile, ranked by gain: inner product or negated squared distance.

    `entries` holds the pairs' query rows, candidate ids, copy counts and gains.
    """

    def __init__(self, queries: pa.Table, k: int, by_distance: bool) -> None:
        dtype = np.dtype(queries["vector"].type.value_type.to_pandas_dtype())
        self._k = k
        self._by_distance = by_distance
        self._n_seen = 0
        self._gain_to_beat = np.full(
            len(queries), np.iinfo(dtype).min if dtype.kind == "i" else -np.inf, dtype
        )
        self._id_to_beat = np.full(len(queries), np.iinfo(np.int64).max)
        self.entries = (*np.empty((3, 0), np.int64), np.empty(0, dtype))

    def challenge(
        self, queries: Vectors, candidates: Vectors, copies: np.ndarray
    ) -> None:
        start = 0
        while start < len(candidates.ids):
            # Start with small tiles to establish a pruning threshold early.
            tile = candidates[
                start : start + min(max(self._n_seen, 2 * self._k), _CANDIDATE_TILE)
            ]
            rows, columns = prune_candidates(
                queries, tile, self._gain_to_beat, self._by_distance
            )
            if queries.values.dtype.kind == "i":
                _check_overflow(queries, tile, rows, columns, self._by_distance)
            gains = _pair_gains(
                queries.values, tile.values, rows, columns, self._by_distance
            )
            self._admit(rows, tile.ids[columns], copies[start + columns], gains)
            start, self._n_seen = start + len(tile.ids), self._n_seen + len(tile.ids)

    def _admit(self, *pairs: np.ndarray) -> None:
        rows, ids, _, gains = pairs
        threshold = self._gain_to_beat[rows]
        is_better = (gains > threshold) | (gains == threshold) & (
            ids <= self._id_to_beat[rows]
        )
        rows, ids, _, gains = merged = [
            np.append(old, new[is_better]) for old, new in zip(self.entries, pairs)
        ]
        order = np.lexsort((ids, -gains, rows))
        ranks = np.arange(len(order)) - rows[order].searchsorted(rows[order])
        kth_best = order[ranks == self._k - 1]
        self._gain_to_beat[rows[kth_best]], self._id_to_beat[rows[kth_best]] = (
            gains[kth_best],
            ids[kth_best],
        )
        self.entries = tuple(array[order[ranks < self._k]] for array in merged)


def prune_candidates(
    queries: Vectors, tile: Vectors, thresholds: np.ndarray, by_distance: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs with different ids whose upper bound meets the query's gain threshold at every resolution."""
    min_dot = thresholds[:, None] - _BOUND_TOLERANCE * np.sqrt(queries.norms)[
        :, None
    ] * np.sqrt(tile.norms.max())
    if by_distance:
        min_dot = (
            thresholds[:, None]
            + (1 - _BOUND_TOLERANCE) * np.add.outer(queries.norms, tile.norms)
        ) / 2
    is_candidate = queries.ids[:, None] != tile.ids
    min_dot = np.broadcast_to(min_dot, is_candidate.shape)
    for query_summary, tile_summary in zip(queries.summaries, tile.summaries):
        if np.count_nonzero(is_candidate) > is_candidate.size // 32:
            is_candidate &= query_summary @ tile_summary.T >= min_dot
        else:
            pairs = np.nonzero(is_candidate)
            is_candidate[pairs] = (
                _pair_gains(query_summary, tile_summary, *pairs, by_distance=False)
                >= min_dot[pairs]
            )
    return np.nonzero(is_candidate)


def _check_overflow(
    a: Vectors, b: Vectors, rows: np.ndarray, columns: np.ndarray, by_distance: bool
) -> None:
    """Raise if a score overflows int64. Only pairs with large enough norms are checked, using arbitrary precision."""
    l2_norms_a = np.sqrt(a.norms)[rows]
    l2_norms_b = np.sqrt(b.norms)[columns]
    may_overflow = (
        (l2_norms_a + l2_norms_b) ** 2 if by_distance else l2_norms_a * l2_norms_b
    ) >= 2.0**62
    if may_overflow.any():
        bigint_values = (side.values.astype(object) for side in (a, b))
        if (
            abs(
                _pair_gains(
                    *bigint_values,
                    rows[may_overflow],
                    columns[may_overflow],
                    by_distance
                )
            ).max()
            >= 2**63
        ):
            raise OverflowError(
                "Two vectors are too long for a 64-bit score; give them as doubles"
            )


def _pair_gains(
    a: np.ndarray,
    b: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    by_distance: bool,
) -> np.ndarray:
    gains = np.empty(len(rows), a.dtype)
    step = max(_GATHERED_VALUES // a.shape[1], 1)
    for start in range(0, len(rows), step):
        left = a.take(rows[start : start + step], axis=0)
        right = b.take(columns[start : start + step], axis=0)
        if by_distance:
            left, right = left - right, right - left
        gains[start : start + step] = np.einsum("ij,ij->i", left, right)
    return gains
