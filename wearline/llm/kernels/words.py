"""Helpers for splitting Arrow batches of text into words."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `n_bytes` of text each, exceeded by at most one row, to bound kernel memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.unique((np.cumsum(sizes) - sizes) // n_bytes, return_index=True)[1]
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning all words and the row index of each."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        word_lists.value_parent_indices().filter(is_non_empty).to_numpy(),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes. Each distinct word is hashed only once."""
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]


def group_by_row(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
