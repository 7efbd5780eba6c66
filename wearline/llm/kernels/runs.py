"""Periodic run detection for a batch of texts: split at rare words, then scan the remaining segments at each lag."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wearline.llm.kernels.words import group_by_row, slice_batches_by_bytes

# Splitting only reduces the lag scan's work, so cap it for adversarial texts that lose one word per iteration.
_MAX_SPLIT_DEPTH = 64
_PROBES_AT_ONCE = 2**20


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order: each word's dictionary id, source row and end offset."""

    ids: np.ndarray
    rows: np.ndarray
    ends: np.ndarray


def collapse_batch(texts: pa.Array, min_words: int, min_repeats: int) -> pa.StructArray:
    """Return the ``runs`` in each binary text and the ``collapsed`` text, which is null if there are no runs."""
    batches = slice_batches_by_bytes([pa.record_batch({"text": texts.fill_null(b"")})])
    return pa.concat_arrays(
        [_collapse_batch(batch["text"], min_words, min_repeats) for batch in batches]
    )


def split_at_rare_words(
    ids: np.ndarray, segments: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the words that could belong to a run, and their ascending segment ids.

    Every word in a run occurs at least `min_repeats` times in it, so a segment can be split at any less frequent
    word. Splitting can make other words rare in the new segments, so it is repeated until nothing changes.
    """
    positions = np.arange(len(ids))
    for _ in range(_MAX_SPLIT_DEPTH):
        keys = _encode_pairs(segments, ids[positions])
        is_frequent = np.bincount(keys)[keys] >= min_repeats
        candidates = positions[is_frequent]
        segments = segments[is_frequent]
        segments = (
            np.cumsum(
                (np.diff(candidates, prepend=-2) > 1)
                | (np.diff(segments, prepend=-1) > 0)
            )
            - 1
        )
        is_long_enough = np.bincount(segments)[segments] >= min_words
        converged = is_long_enough.sum() == len(positions)
        positions = candidates[is_long_enough]
        segments = segments[is_long_enough]
        if converged:
            break
    return positions, segments


def find_runs_by_lag(
    ids: np.ndarray, segments: np.ndarray, min_words: int, min_repeats: int
) -> np.ndarray:
    """Return every run within a segment as a (start, length, period) row, sorted by start and then period.

    At each feasible lag, a run requires some minimum number n of consecutive words to equal the word one lag later,
    so probing every n-th word is enough to find it. A segment of m words therefore takes about m log m probes.
    """
    keys = _encode_pairs(segments, ids)
    ids_by_level = _prefix_doubling_ids(keys)
    sizes = np.bincount(segments)
    lag_segments, lags = _expand_counts(sizes // min_repeats)
    lags += 1
    min_matches = np.maximum(min_words, min_repeats * lags) - lags
    n_probes = (sizes[lag_segments] - lags) // min_matches
    segment_starts = (sizes.cumsum() - sizes)[lag_segments]

    run_chunks = [np.empty((0, 3), np.int64)]
    for chunk in np.split(
        np.arange(len(lags)),
        np.flatnonzero(np.diff(n_probes.cumsum() // _PROBES_AT_ONCE)) + 1,
    ):
        lag_index, probe_index = _expand_counts(n_probes[chunk])
        lag, stride = lags[chunk][lag_index], min_matches[chunk][lag_index]
        probe = segment_starts[chunk][lag_index] + (probe_index + 1) * stride - 1
        lag, stride, probe = (
            values[keys[probe] == keys[probe + lag]] for values in (lag, stride, probe)
        )
        n_left, n_right = (
            _longest_common_extension(ids_by_level, probe, lag, backwards)
            for backwards in (True, False)
        )
        is_first_probe_of_run = (n_left < stride) & (n_left + n_right >= stride)
        run_chunks.append(
            np.column_stack([probe - n_left, n_left + n_right + lag, lag])[
                is_first_probe_of_run
            ]
        )
    # A run is also detected at multiples of its period, over the same span (Fine and Wilf, 1965). Lags are ascending,
    # so deduplicating on (start, length) keeps the smallest period.
    runs = np.concatenate(run_chunks)
    runs = runs[
        np.unique(runs[:, 0] * (len(ids) + 1) + runs[:, 1], return_index=True)[1]
    ]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_batch(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    raw_texts = texts.to_pylist()
    data = np.frombuffer(b" ".join([*raw_texts, b""]), np.uint8)
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in raw_texts)])
    words = _tokenize(data, text_offsets)
    positions, segments = split_at_rare_words(
        words.ids, words.rows, min_words, min_repeats
    )
    start, length, period = find_runs_by_lag(
        words.ids[positions], segments, min_words, min_repeats
    ).T
    start = positions[start]
    rows = words.rows[start]

    # Remove each repeated word together with the whitespace before it.
    drop_deltas = np.zeros(len(data), np.int32)
    np.add.at(drop_deltas, words.ends[start + period - 1], 1)
    np.add.at(drop_deltas, words.ends[start + length - 1], -1)
    collapsed = [None] * len(texts)
    for row in np.unique(rows):
        text_slice = slice(text_offsets[row], text_offsets[row + 1] - 1)
        collapsed[row] = data[text_slice][
            drop_deltas[text_slice].cumsum(dtype=np.int32) == 0
        ].tobytes()
    start_in_text = start - words.rows.searchsorted(rows)
    runs = pa.StructArray.from_arrays(
        [start_in_text, length, period], ["start", "length", "period"]
    )
    return pa.StructArray.from_arrays(
        [group_by_row(runs, rows, len(texts)), pa.array(collapsed, pa.binary())],
        ["runs", "collapsed"],
    )


def _tokenize(data: np.ndarray, text_offsets: np.ndarray) -> TokenizedTexts:
    """Split concatenated texts into words on ASCII whitespace. Each text must end with a space."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(np.append(0, ends - starts).cumsum()),
        pa.py_buffer(data[in_word]),
    ]
    words = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)
    return TokenizedTexts(
        words.dictionary_encode().indices.to_numpy(),
        text_offsets.searchsorted(ends) - 1,
        ends,
    )


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode (first, second) pairs, so two pairs share an id if and only if they are equal."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _prefix_doubling_ids(ids: np.ndarray) -> list[np.ndarray]:
    """Assign ids to all windows of 1, 2, 4, ... words until none repeats (Karp, Miller and Rosenberg, 1972)."""
    ids_by_level = []
    while ids.max(initial=-1) + 1 < len(ids):
        width = 1 << len(ids_by_level)
        ids_by_level.append(ids)
        ids = _encode_pairs(ids[:-width], ids[width:])
    return ids_by_level


def _longest_common_extension(
    ids_by_level: list[np.ndarray], probe: np.ndarray, lag: np.ndarray, backwards: bool
) -> np.ndarray:
    """Count the consecutive words from each probe (or before it, if `backwards`) that equal the word one lag later."""
    n_matched = np.zeros_like(probe)
    for level, ids in reversed(list(enumerate(ids_by_level))):
        start = probe - n_matched - (1 << level) if backwards else probe + n_matched
        is_match = ids.take(start, mode="clip") == ids.take(start + lag, mode="clip")
        n_matched += (is_match & (start >= 0) & (start + lag < len(ids))) * (1 << level)
    return n_matched


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index i repeated counts[i] times, and the zero-based position of each repeat within its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (counts.cumsum() - counts)[indices]
