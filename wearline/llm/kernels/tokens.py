"""Arrow kernels for token counts and lookups. A text's tokens are its words followed by an end-of-text token."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from wearline.llm.kernels.words import (
    group_by_row,
    split_on_whitespace,
    slice_batches_by_bytes,
)

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = "\n"


def token_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts (word, n_train, n_all) from batches of (held_out, text)."""
    for batch in slice_batches_by_bytes(batches):
        tokens, row_indices = _tokenize(batch["text"])
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        vocab_size = len(encoded.dictionary)
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[row_indices]
        counts = {
            "n_train": np.bincount(token_ids[is_train], minlength=vocab_size),
            "n_all": np.bincount(token_ids),
        }
        yield pa.record_batch({"word": encoded.dictionary, **counts})


def sum_frequent_tokens(
    batches: Iterable[pa.RecordBatch], frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum each value column of the `frequent` lookup table over the tokens of each row.

    The ``text`` column is replaced by n_tokens, ``rare`` (the tokens missing from the table) and the sums.
    """
    words = frequent.value["word"].combine_chunks()
    values = frequent.value.drop_columns("word").combine_chunks()
    for batch in slice_batches_by_bytes(batches):
        tokens, row_indices = _tokenize(batch["text"])
        word_indices = pc.index_in(tokens, value_set=words).fill_null(-1).to_numpy()
        is_frequent = word_indices >= 0
        rare_indices = np.flatnonzero(word_indices < 0)
        rare_indices = rare_indices[
            np.argsort(row_indices[rare_indices], kind="stable")
        ]
        result = batch.drop_columns("text").append_column(
            "n_tokens", pa.array(np.bincount(row_indices))
        )
        result = result.append_column(
            "rare",
            group_by_row(
                tokens.take(rare_indices), row_indices[rare_indices], len(batch)
            ),
        )
        for name in values.column_names:
            sums = np.bincount(
                row_indices[is_frequent],
                values[name].to_numpy()[word_indices[is_frequent]],
                len(batch),
            )
            result = result.append_column(name, pa.array(sums).cast(values[name].type))
        yield result


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, row_indices = split_on_whitespace(texts)
    end_tokens = pa.repeat(pa.scalar(END_TOKEN, words.type), len(texts))
    return pa.concat_arrays([words, end_tokens]), np.concatenate(
        [row_indices, np.arange(len(texts))]
    )
