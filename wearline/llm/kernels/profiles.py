"""Character n-gram counting and the out-of-place distance between ranked n-gram profiles.

Each n-gram of one to three characters is packed into a single integer, using 21 bits per code point.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wearline.llm.kernels.words import slice_batches_by_bytes

_SPACE_CODE_POINT = ord(" ")
_CHUNK_CHARS = 2**18

# Texts are ranked in batches limited by text count and approximate character count, so that a text index and three
# character indices fit in one integer for any alphabet.
_MAX_BATCH_TEXTS = 128
_MAX_BATCH_CHARS = 2**16


def count_ngrams(text: str, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a text's lowercased, space-padded words, and their counts."""
    padded = f" {text.lower()} "
    chunks = (
        padded[start : start + _CHUNK_CHARS + 2]
        for start in range(0, len(padded) - 1, _CHUNK_CHARS)
    )
    ngrams, counts = _count_chunk_ngrams(next(chunks), in_word)
    for chunk in chunks:
        chunk_ngrams, chunk_counts = _count_chunk_ngrams(chunk, in_word)
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, chunk_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_chunk_ngrams(
    chunk: str, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams around each character except the first and last, which belong to the adjacent chunks."""
    codes = _code_points(chunk).astype(np.int64)
    codes[~in_word[codes]] = _SPACE_CODE_POINT
    return np.unique(
        _encode_ngrams(codes, _SPACE_CODE_POINT, 21, np.zeros_like(codes)),
        return_counts=True,
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _encode_ngrams(
    codes: np.ndarray, space_code: int, bits: int, tags: np.ndarray
) -> np.ndarray:
    """Pack the n-grams around each interior non-space character, at `bits` per character, with that character's tag."""
    mask = codes[1:-1] != space_code
    prev_char = codes[:-2][mask]
    char = codes[1:-1][mask]
    next_char = codes[2:][mask]
    tag = tags[1:-1][mask]
    bigrams = prev_char << bits | char
    word_end_bigrams = (char << bits | space_code | tag)[next_char == space_code]
    return np.concatenate(
        [char | tag, bigrams | tag, word_end_bigrams, bigrams << bits | next_char | tag]
    )


def count_by_language(
    batches: Iterable[pa.RecordBatch], in_word: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate (lang, text) rows into partial n-gram counts (lang, gram, n)."""
    for batch in slice_batches_by_bytes(batches):
        for lang, texts in batch.to_pandas().groupby("lang")["text"]:
            ngrams, counts = count_ngrams(" ".join(texts), in_word)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def closeness(
    texts: Sequence[str],
    in_word: np.ndarray,
    known: np.ndarray,
    ranks: np.ndarray,
    top: int,
    size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's similarity score per language and its number of word characters.

    The score is 1 minus the out-of-place distance of the text's `top` n-grams, normalized by the maximum possible
    distance, or 0 if the text has no n-grams. `ranks` has one row per n-gram in the sorted `known` array, with -1
    where the n-gram is missing from a language's profile of `size` n-grams.
    """
    scores = np.zeros((len(texts), ranks.shape[1]))
    n_letters = np.zeros(len(texts), np.int64)
    for start, stop in _batch_ranges(texts):
        rows, ngrams, counts = _count_ngrams_by_text(texts[start:stop], in_word)
        is_unigram = ngrams < 1 << 21
        n_letters[start:stop] = np.bincount(
            rows[is_unigram], counts[is_unigram], stop - start
        )
        top_indices, text_ranks = _top_k_per_row(rows, counts, top)
        rows = rows[top_indices]
        ngrams = ngrams[top_indices]
        vocab_indices = np.minimum(known.searchsorted(ngrams), len(known) - 1)
        profile_ranks = ranks[vocab_indices]
        in_profile = (known[vocab_indices] == ngrams)[:, None] & (profile_ranks >= 0)
        out_of_place = np.where(
            in_profile,
            np.abs(profile_ranks - text_ranks.astype(np.int32)[:, None]),
            size,
        )
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        distances = np.add.reduceat(out_of_place, row_starts, dtype=np.int64)
        scores[start + rows[row_starts]] = (
            1 - distances / np.diff(row_starts, append=len(rows))[:, None] / size
        )
    return scores, n_letters


def _batch_ranges(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Split the texts into consecutive (start, stop) ranges. A text long enough to fill a batch gets its own range."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    blocks = (np.cumsum(lengths) - lengths) // _MAX_BATCH_CHARS
    is_start = (
        (np.diff(blocks, prepend=-1) > 0)
        | (lengths >= _MAX_BATCH_CHARS)
        | (np.arange(len(texts)) % _MAX_BATCH_TEXTS == 0)
    )
    return pairwise([*np.flatnonzero(is_start), len(texts)])


def _count_ngrams_by_text(
    texts: Sequence[str], in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, n-gram, count) arrays equivalent to calling `count_ngrams` on each text, using a single sort."""
    if len(texts) == 1:
        ngrams, counts = count_ngrams(texts[0], in_word)
        return np.zeros_like(ngrams), ngrams, counts
    lowered = list(map(str.lower, texts))
    codes = _code_points(f" {' '.join(lowered)} ")
    # Assign character ids from 1 in code point order, which preserves the sort order of the n-grams.
    distinct_codes = np.flatnonzero(np.bincount(codes))
    alphabet = np.concatenate(
        [[0, _SPACE_CODE_POINT], distinct_codes[in_word[distinct_codes]]]
    )
    bits = (len(alphabet) - 1).bit_length()
    dtype = np.promote_types(np.min_scalar_type(len(texts) << 3 * bits), np.uint32)
    char_ids = np.ones(distinct_codes[-1] + 1, dtype)
    char_ids[alphabet[2:]] = np.arange(2, len(alphabet))
    padded_lengths = np.fromiter(map(len, lowered), np.int64) + 1
    padded_lengths[0] += 1
    tags = np.repeat(np.arange(len(texts), dtype=dtype) << 3 * bits, padded_lengths)
    keys, counts = np.unique(
        _encode_ngrams(char_ids.take(codes), 1, bits, tags), return_counts=True
    )
    keys = keys.astype(np.int64)
    first, second, third = (
        alphabet[keys >> position * bits & (1 << bits) - 1] for position in (2, 1, 0)
    )
    return keys >> 3 * bits, first << 42 | second << 21 | third, counts


def _top_k_per_row(
    rows: np.ndarray, counts: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each row's `top` counts. Input must be sorted by row; ties keep input order."""
    indices = np.arange(len(rows))
    count_bound = counts.max(initial=0) + 1
    bits = len(rows).bit_length()
    order = (
        np.sort((rows * count_bound + count_bound - counts) << bits | indices)
        & (1 << bits) - 1
    )
    row_sizes = np.bincount(rows)
    ranks = np.empty_like(indices)
    ranks[order] = indices - np.repeat(np.cumsum(row_sizes) - row_sizes, row_sizes)
    top_indices = np.flatnonzero(ranks < top)
    return top_indices, ranks[top_indices]
