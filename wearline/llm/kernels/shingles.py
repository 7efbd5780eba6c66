"""Word shingle hashing and overlap computation for sorted shingle sets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wearline.llm.kernels.words import (
    split_on_whitespace,
    slice_batches_by_bytes,
    hash_words,
)

_SUFFIX_FILTER_DEPTH = 2


def shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int, share: float = 1.0
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``shingles``: its distinct shingle hashes in the lowest `share` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in slice_batches_by_bytes(batches):
        hashes, rows = _shingle_hashes(batch["text"], width)
        in_sample = hashes <= max_hash
        hashes, offsets = hashes[in_sample].view(np.int64), np.searchsorted(
            rows[in_sample], np.arange(len(batch) + 1)
        )
        hash_sets = [
            _deduplicate_sorted(hashes[start:stop]) for start, stop in pairwise(offsets)
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(hash_sets, pa.list_(pa.int64()))
        )


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row of every shingle of `width` words. A shorter text with any words yields one shingle."""
    words, rows = split_on_whitespace(texts)
    # Zero padding between texts prevents shingles from spanning two texts and pads short texts to the full width.
    positions = np.arange(len(words)) + rows * width
    padded = np.zeros(len(words) + len(texts) * width + width, np.uint64)
    padded[positions] = hash_words(words)
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    word_counts = np.bincount(rows, minlength=len(texts))
    last_start = np.cumsum(word_counts) - np.minimum(word_counts, width)
    is_shingle_start = np.arange(len(words)) <= last_start[rows]
    return hashes[positions[is_shingle_start]], rows[is_shingle_start]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the two sorted suffixes and ``needed`` with their ``overlap``, or null if it is below ``needed``."""
    for batch in batches:
        suffixes = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("suffix_a", "suffix_b")
        )
        overlap_sizes = pa.array(
            map(_overlap_if_at_least, *suffixes, batch["needed"].to_pylist()),
            pa.int64(),
        )
        yield batch.drop_columns(["suffix_a", "suffix_b", "needed"]).append_column(
            "overlap", overlap_sizes
        )


def _overlap_if_at_least(a: np.ndarray, b: np.ndarray, needed: int) -> int | None:
    if hamming_lower_bound(a, b, _SUFFIX_FILTER_DEPTH) > len(a) + len(b) - 2 * needed:
        return None
    overlap = len(np.intersect1d(a, b, assume_unique=True))
    return overlap if overlap >= needed else None


def hamming_lower_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Return the suffix filter's lower bound on the size of the symmetric difference of two sorted sets.

    Both sets are partitioned around the middle element of `b`. The Hamming distance between corresponding partitions
    is at least the difference in their sizes.
    """
    if not depth or not len(a) or not len(b):
        return abs(len(a) - len(b))
    middle = len(b) // 2
    split = int(a.searchsorted(b[middle]))
    pivot_in_a = int(split < len(a) and a[split] == b[middle])
    left_bound = hamming_lower_bound(a[:split], b[:middle], depth - 1)
    return (
        left_bound
        + (1 - pivot_in_a)
        + hamming_lower_bound(a[split + pivot_in_a :], b[middle + 1 :], depth - 1)
    )
