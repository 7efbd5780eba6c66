"""Arrow kernels that encode text as token ids and split the ids into pieces of bounded length."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer, pre_tokenizers

from wearline.llm.kernels.words import slice_batches_by_bytes

_SLICE_BYTES = 2**22
_MAX_CACHE_BYTES = 2**23
_CHUNKS_PER_CALL = 256

# Lookup tables that classify a character by its first UTF-8 byte. Non-ASCII whitespace starts with one of the four
# bytes excluded from _IS_NON_SPACE.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_NON_SPACE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?;:"))


def cut_into_pieces(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize ``text`` and emit one row per piece of at most `capacity` ids.

    The ``text`` column is replaced by piece, start, length and ids (packed as binary).

    `shared` holds the tokenizer's ``definition``. Workers reuse that dictionary across tasks, so the encoder is cached
    in it: a tokenizer never frees its per-thread caches, and creating one per task would leak memory.
    """
    if "encoder" not in shared.value:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        shared.value["encoder"] = TextEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    for batch in slice_batches_by_bytes(batches, n_bytes=_SLICE_BYTES):
        ids, end_offsets = encoder.encode(batch["text"].fill_null(""))
        ids = np.insert(ids, end_offsets, end_id).astype("<u4", copy=False)
        n_tokens = np.diff(end_offsets, prepend=0) + 1
        n_pieces = (n_tokens + capacity - 1) // capacity
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = (
            np.arange(len(row_indices)) - (n_pieces.cumsum() - n_pieces)[row_indices]
        )
        stop = (
            n_tokens[row_indices] - (n_pieces[row_indices] - 1 - piece_index) * capacity
        )
        length = np.minimum(stop, capacity)
        passthrough = batch.drop_columns("text").take(row_indices)
        piece_columns = {
            "piece": piece_index.astype(np.int32),
            "start": stop - length,
            "length": length,
        }
        piece_columns["ids"] = _from_byte_buffers(
            np.append(0, length.cumsum()) * 4, ids, pa.binary()
        )
        yield pa.record_batch(
            dict(zip(passthrough.column_names, passthrough.columns)) | piece_columns
        )


class TextEncoder:
    """Tokenizer wrapper that encodes special-token strings as ordinary text.

    Byte-level tokenizers never merge across the start of a word, so texts are split there into chunks and each
    distinct chunk is encoded only once. This gives the same ids several times faster. Other tokenizers encode each
    text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenizer.encode_special_tokens = True
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = _to_byte_buffers(texts)
        boundaries = _chunk_boundaries(data, offsets)
        chunks = _from_byte_buffers(boundaries, data, pa.string()).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            boundaries.searchsorted(offsets[1:])
        ].astype(np.int64)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        indices = pc.index_in(chunks, value_set=self._chunks).fill_null(-1).to_numpy()
        cache_misses = chunks.filter(indices < 0)
        indices = np.where(
            indices < 0, len(self._chunks) + np.cumsum(indices < 0) - 1, indices
        )
        ids = pa.concat_arrays([self._ids, self._encode_chunks(cache_misses)])
        if self._chunks.nbytes < _MAX_CACHE_BYTES:
            self._chunks, self._ids = (
                pa.concat_arrays([self._chunks, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk.

        A chunk that starts with the space before a word can be appended to any other without changing the ids, so most
        chunks are concatenated into long strings before encoding.
        """
        data, byte_offsets = _to_byte_buffers(chunks)
        starts = byte_offsets[:-1]
        stops = byte_offsets[1:]
        can_append = (data[starts] == ord(" ")) & _IS_NON_SPACE[
            data[np.minimum(starts + 1, stops - 1)]
        ]
        can_append[::_CHUNKS_PER_CALL] = False
        ids, _ = self._encode_whole(
            _from_byte_buffers(
                np.append(starts[~can_append], len(data)), data, pa.string()
            )
        )
        token_offsets = (
            self._token_bytes[ids].cumsum().searchsorted(byte_offsets, side="right")
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = []
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch = texts.slice(start, _CHUNKS_PER_CALL).to_pylist()
            encoded += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        return (
            np.fromiter(chain.from_iterable(encoded), np.uint32),
            np.fromiter(map(len, encoded), np.int64).cumsum(),
        )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if this is not a plain byte-level tokenizer."""
    splitter = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    if (
        not (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        or tokenizer.normalizer is not None
        or any(
            getattr(tokenizer.model, attr, None)
            for attr in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        or not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        or not vocabulary.keys() >= set(splitter.alphabet())
    ):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenization.

    No token or regex lookahead crosses these: around the whitespace before a word, and before trailing punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_last_space = _IS_SPACE[data[:-1]] & _IS_NON_SPACE[data[1:]]
    is_last_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_boundary[:-2] = is_last_space
    is_boundary[1:-1] |= (
        is_last_space & (data[:-1] != ord(" "))
        | _IS_ALPHANUMERIC[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_byte_buffers(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
