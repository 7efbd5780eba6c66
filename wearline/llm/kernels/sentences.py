"""Sentence splitting and hashing of runs of consecutive sentences."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wearline.llm.kernels.words import group_by_row, slice_batches_by_bytes, hash_words

# A sentence ends at a newline, at terminal punctuation followed by whitespace, or at full-width terminal punctuation.
_SENTENCE_END_PATTERN = re.compile(
    r"""\n\s*|[.!?]["')\]]*+\s+|(?:。|！|？)+\s*""".encode()
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
# The two-byte UTF-8 prefixes of the first kana, U+3040, and the last Han character, U+9FFF.
_FIRST_UNSPACED, _LAST_UNSPACED = 0xE381, 0xE9BF
# The base is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# Intermediate arrays use about 20 times as much memory as the input text.
_SLICE_BYTES = 2**19


def sentence_spans(
    batches: Iterable[pa.RecordBatch],
    sentences: int,
    min_words: int,
    long_words: int,
    passage_words: int,
) -> Iterator[pa.RecordBatch]:
    """Replace the binary ``text`` column with ``spans``, each holding a two-part 96-bit hash and a byte range.

    The hash ignores ASCII case and differences in whitespace.
    """
    for batch in slice_batches_by_bytes(batches, n_bytes=_SLICE_BYTES):
        words = _TokenizedTexts(batch["text"].to_pylist())
        runs = words.within_texts(
            words.borders[
                shortest_runs(words.borders, sentences, min_words, long_words)
            ]
        )
        passages = _find_uncovered_passages(words, runs, passage_words)
        runs = _deduplicate_runs(
            runs,
            _winnow_passages(
                words, passages, passage_words, min(long_words, passage_words)
            ),
        )
        spans = group_by_row(words.spans(runs), words.rows[runs[0]], len(batch))
        yield batch.drop_columns("text").append_column("spans", spans)


class _TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. A run of words is a (start, stop) column of a 2 x n array.

    Each word has a source row and a hash. `borders` holds the index of each sentence's first word, followed by the
    end of the last sentence.
    """

    def __init__(self, texts: list[bytes]) -> None:
        # Surround each text with newlines to force a sentence boundary at both ends.
        joined = b"\n".join([b"", *texts, b""]).lower()
        data = np.frombuffer(joined, np.uint8)
        is_space = _IS_SPACE[data]
        sentence_starts = np.fromiter(
            map(re.Match.end, _SENTENCE_END_PATTERN.finditer(joined)), np.int64
        )
        is_word_start = np.concatenate([[False], is_space[:-1] & ~is_space[1:], [True]])
        is_word_start[sentence_starts] = True
        is_word_start[_cjk_character_offsets(data)] = True
        self._starts = np.flatnonzero(is_word_start)
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        buffers = pa.py_buffer(self._starts), pa.py_buffer(joined)
        words = pa.LargeStringArray.from_buffers(len(self._starts) - 1, *buffers)
        self.hashes = hash_words(pc.ascii_rtrim_whitespace(words))
        self.first_of_row = self._starts.searchsorted(self._text_starts)
        self.rows = np.repeat(np.arange(len(texts)), np.diff(self.first_of_row))
        self.borders = self._starts.searchsorted(sentence_starts)

    def within_texts(self, runs: np.ndarray) -> np.ndarray:
        return runs[:, self.rows[runs[0]] == self.rows[runs[1] - 1]]

    def spans(self, runs: np.ndarray) -> pa.StructArray:
        """Return each run's hash and its byte range within its text, including trailing whitespace."""
        hashes, (starts, stops) = memoryview(self.hashes), runs
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(hashes[start:stop])
                for start, stop in zip(*runs.tolist())
            ]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        text_start = self._text_starts[self.rows[starts]]
        text_stop = self._text_starts[self.rows[starts] + 1] - 1
        byte_start = (self._starts[starts] - text_start).astype(np.int32)
        byte_stop = (np.minimum(self._starts[stops], text_stop) - text_start).astype(
            np.int32
        )
        return pa.StructArray.from_arrays(
            [high, low.astype(np.int32), byte_start, byte_stop],
            ["high", "low", "start", "stop"],
        )


def _cjk_character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of Chinese and Japanese characters, each of which counts as one word."""
    lead_offsets = np.flatnonzero(data[:-1] >= _FIRST_UNSPACED >> 8)
    prefixes = data[lead_offsets].astype(np.uint16) << 8 | data[lead_offsets + 1]
    return lead_offsets[(prefixes >= _FIRST_UNSPACED) & (prefixes <= _LAST_UNSPACED)]


def shortest_runs(
    offsets: np.ndarray, sentences: int, min_words: int, long_words: int
) -> np.ndarray:
    """Return the (start, stop) sentence indices of the shortest qualifying runs that start or end at each boundary.

    `offsets` holds the number of words before each sentence boundary. A run qualifies if it has at least `sentences`
    sentences and `min_words` words, or at least `long_words` words.
    """
    boundaries = np.arange(len(offsets))
    min_stops = np.maximum(
        boundaries + sentences, offsets.searchsorted(offsets + min_words)
    )
    stops = np.minimum(min_stops, offsets.searchsorted(offsets + long_words))
    max_starts = np.minimum(
        boundaries - sentences, offsets.searchsorted(offsets - min_words, "right") - 1
    )
    starts = np.maximum(
        max_starts, offsets.searchsorted(offsets - long_words, "right") - 1
    )
    has_forward = stops < len(offsets)
    has_backward = (starts >= 0) & (stops[starts] != boundaries)
    return np.hstack(
        [
            [boundaries[has_forward], stops[has_forward]],
            [starts[has_backward], boundaries[has_backward]],
        ]
    )


def _deduplicate_runs(*run_arrays: np.ndarray) -> np.ndarray:
    """Return the distinct runs, sorted by start and then stop."""
    runs = np.hstack(run_arrays)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs, prepend=-1).any(axis=0)]


def _find_uncovered_passages(
    words: _TokenizedTexts, runs: np.ndarray, length: int
) -> np.ndarray:
    """Return the start index of each passage of `length` words that has no run strictly inside it.

    Runs that touch the passage's edge are ignored, since a duplicate may not have a sentence boundary there.
    """
    starts, stops = runs[:, runs[1] - runs[0] <= length - 2]
    n_words = len(words.rows)
    coverage_increments = np.bincount(
        np.maximum(stops - length + 1, 0), minlength=n_words
    )
    uncovered = np.flatnonzero(
        np.cumsum(coverage_increments - np.bincount(starts, minlength=n_words)) == 0
    )
    uncovered = uncovered[uncovered + length <= n_words]
    return words.within_texts(np.array([uncovered, uncovered + length]))[0]


def _winnow_passages(
    words: _TokenizedTexts, passage_starts: np.ndarray, length: int, width: int
) -> np.ndarray:
    """Select each passage's run of `width` words with the smallest rolling hash (winnowing: Schleimer et al., 2003).

    Identical passages select identical runs, and overlapping passages usually select the same one. Identical runs
    within a passage are interchangeable; ties are broken by a hash of the position so that overlapping passages agree.
    """
    n_words = len(words.rows)
    powers, inverses = (
        np.full(n_words, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    prefix_sums = np.insert((words.hashes * powers).cumsum(), 0, 0)
    rolling_hashes = (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : max(n_words - width + 1, 0)
    ]
    positions = (np.arange(n_words) - words.first_of_row[words.rows])[
        : len(rolling_hashes)
    ].astype(np.uint64)
    sort_keys = (rolling_hashes & ~np.uint64(0xFFFF)) | (
        positions * np.uint64(_HASH_BASE) >> np.uint64(48)
    )
    selected = passage_starts
    for offset in range(1, length - width + 1):
        candidates = passage_starts + offset
        selected = np.where(
            sort_keys[candidates] < sort_keys[selected], candidates, selected
        )
    selected = selected[np.diff(selected, prepend=-1) != 0]
    return np.array([selected, selected + width])
