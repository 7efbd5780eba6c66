"""Vectorized forward-backward algorithm over all segmentations of a batch of words into subword pieces."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from wearline.llm.kernels.words import slice_batches_by_bytes


class PieceTrie:
    """A trie that finds all occurrences of the subword pieces in a byte string."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        transitions: dict[int, int] = {}
        terminal_states = []
        for piece in pieces:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1)
        self._piece_at[terminal_states] = np.arange(len(pieces))

    def occurrences(
        self, text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start, length and piece id. The last byte is a sentinel and must not extend any piece."""
        starts = np.arange(len(text) - 1)
        states = np.zeros(len(text) - 1, np.int64)
        matches = []
        for length in count(1):
            states = (
                self._steps.get_indexer(states << 8 | text[starts + length - 1]) + 1
            )
            starts = starts[states > 0]
            states = states[states > 0]
            piece_ids = self._piece_at[states]
            is_match = piece_ids >= 0
            matches.append(
                (starts[is_match], np.full(is_match.sum(), length), piece_ids[is_match])
            )
            if not len(starts):
                return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """A segmentation lattice with a node at each byte boundary of each space-prefixed word and an edge per piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probs: np.ndarray) -> None:
        text = np.frombuffer(
            b" ".join([b"", *words.cast(pa.large_binary()).to_pylist(), b""]), np.uint8
        )
        word_offsets = np.flatnonzero(text == ord(" "))
        starts, lengths, piece_ids = trie.occurrences(text)
        word_indices = (np.cumsum(text == ord(" ")) - 1)[starts]
        depths = starts - word_offsets[word_indices]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self.owners = word_indices[order]
        self.pieces = piece_ids[order]
        self.weights = log_probs[piece_ids[order]]
        self.tails = starts[order] + self.owners
        self.heads = self.tails + lengths[order]
        self.entries = word_offsets[:-1] + np.arange(len(words))
        self.exits = word_offsets[1:] + np.arange(len(words))
        # Edges that start at the same offset within their words are processed together in one forward or backward step.
        self._steps = np.concatenate([[0], np.cumsum(np.bincount(depths))])

    def forward(self) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths from the start of its word to it."""
        alpha = self._certain_at(self.entries)
        for start, stop in pairwise(self._steps):
            heads = self.heads[start:stop]
            alpha[heads] = np.logaddexp(
                alpha[heads], alpha[self.tails[start:stop]] + self.weights[start:stop]
            )
        return alpha

    def backward(self) -> np.ndarray:
        """Return, for each node, the log of the total probability of all paths from it to the end of its word."""
        beta = self._certain_at(self.exits)
        for stop, start in pairwise(self._steps[::-1]):
            np.logaddexp.at(
                beta,
                self.tails[start:stop],
                beta[self.heads[start:stop]] + self.weights[start:stop],
            )
        return beta

    def _certain_at(self, nodes: np.ndarray) -> np.ndarray:
        log_probs = np.full(self.exits[-1] + 1, -np.inf)
        log_probs[nodes] = 0
        return log_probs


def marginals(
    batches: Iterable[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add ``score``: the log10 probability of each ``word``, marginalized over its segmentations."""
    for batch in slice_batches_by_bytes(batches, "word"):
        lattice = Lattice(batch["word"], trie, log_probs)
        yield batch.append_column(
            "score", pa.array(lattice.forward()[lattice.exits] / np.log(10))
        )


def expected_uses(
    batches: Iterable[pa.RecordBatch], trie: PieceTrie, log_probs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the expected count of each piece as (slot, value), weighting each word by its ``n_train`` frequency."""
    counts = np.zeros(len(log_probs))
    for batch in slice_batches_by_bytes(batches, "word"):
        lattice = Lattice(batch["word"], trie, log_probs)
        alpha = lattice.forward()
        beta = lattice.backward()
        edge_log_probs = alpha[lattice.tails] + lattice.weights + beta[lattice.heads]
        posteriors = np.exp(edge_log_probs - alpha[lattice.exits][lattice.owners])
        counts += np.bincount(
            lattice.pieces,
            posteriors * batch["n_train"].to_numpy()[lattice.owners],
            len(counts),
        )
    used_piece_ids = np.flatnonzero(counts)
    yield pa.record_batch({"slot": used_piece_ids, "value": counts[used_piece_ids]})
