"""Log-space forward-backward algorithm over the subword segmentation lattice of a word.

As in SentencePiece, each word has a leading space, and a piece can only contain a space as its
first byte. A text's lattice therefore factorizes at word boundaries, and its probability is the
product of the word probabilities.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tastegrid.llm.texts import flatten_bytes

# End-of-text sentinel, scored as a separate word. It cannot collide, as real words are never empty.
END_OF_TEXT = b""

_END_PIECE = 0
_NO_PIECE = -1
_NO_BYTE = 256
_SYMBOLS = 257

# Number of byte positions matched against the trie at a time, regardless of word length.
_STRIP_SIZE = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary stored as a trie, with a natural-log probability for each piece.

    Attributes:
        log_probs: Log probabilities indexed by piece id. Index 0 is the end-of-text piece.
        steps: Trie edges encoded as `node * 257 + byte`. Edge `i` leads to node `i + 1`.
        piece_at: The id of the piece that ends at each node, or -1 if there is none.
    """

    log_probs: np.ndarray
    steps: np.ndarray
    piece_at: np.ndarray
    longest: int

    @classmethod
    def of(cls, scores: Mapping[bytes, float]) -> "Vocabulary":
        """Build a vocabulary by normalizing the log scores of its pieces.

        Missing single-byte pieces and the end-of-text piece default to the minimum score.
        """
        base_pieces = [END_OF_TEXT, *(bytes([byte]) for byte in range(256))]
        pieces = dict.fromkeys(base_pieces, min(scores.values(), default=0.0))
        pieces.update(
            (piece, score) for piece, score in scores.items() if b" " not in piece[1:]
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(
                    node * _SYMBOLS + byte, len(transitions) + 1
                )
            terminal_nodes.append(node)
        piece_at = np.full(len(transitions) + 1, _NO_PIECE, np.int32)
        piece_at[terminal_nodes] = np.arange(len(pieces))
        weights = np.array(list(pieces.values()), np.float64)
        log_probs = weights - np.logaddexp.reduce(weights)
        return cls(
            log_probs, np.array(list(transitions)), piece_at, max(map(len, pieces))
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load the pieces and scores of a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        is_special = model.is_control, model.is_unknown, model.is_byte, model.is_unused
        ids = [
            i
            for i in range(model.get_piece_size())
            if not any(fn(i) for fn in is_special)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if (scores % 1 == 0).all():
            scores = -np.log(1 + np.argsort(np.argsort(-scores, kind="stable")))
        pieces = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, scores.tolist())))

    def log_likelihoods(self, words: pa.Array, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of each word, marginalized over all segmentations.

        Args:
            log_probs: Array of shape (pieces, models). The result has shape (words, models).
        """
        result = np.tile(log_probs[_END_PIECE], (len(words), 1))
        for rows, lengths, symbols in _bucket_by_length(words):
            forward = self._forward(symbols, _append_no_piece_row(log_probs))
            result[rows] = forward[lengths, np.arange(len(rows))]
        return result

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_probs: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by word count."""
        weights = _append_no_piece_row(log_probs)
        piece_counts = np.zeros(len(weights))
        piece_counts[_END_PIECE] = counts.sum()
        for rows, lengths, symbols in _bucket_by_length(words):
            piece_counts[_END_PIECE] -= counts[rows].sum()
            word_ends = lengths, np.arange(len(rows))
            forward = self._forward(symbols, weights)
            backward = np.full_like(forward, -np.inf)
            backward[word_ends] = np.log(counts[rows]) - forward[word_ends]
            for end, pieces in self._pieces_by_end(symbols, direction=-1):
                starts = slice(end - len(pieces), end)
                suffix = weights[pieces] + backward[end]
                np.add.at(
                    piece_counts,
                    pieces.ravel(),
                    np.exp(forward[starts] + suffix).ravel(),
                )
                backward[starts] = np.logaddexp(backward[starts], suffix)
        return piece_counts[:_NO_PIECE]

    def _forward(self, symbols: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Run the forward pass. Row `n` is the log probability of each word's first `n` bytes."""
        forward = np.full(symbols.shape + weights.shape[1:], -np.inf)
        forward[0] = 0
        for end, pieces in self._pieces_by_end(symbols, direction=1):
            forward[end] = np.logaddexp.reduce(
                forward[end - len(pieces) : end] + weights[pieces]
            )
        return forward

    def _pieces_by_end(
        self, symbols: np.ndarray, direction: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each position with the pieces that end there in each word, longest first."""
        n_positions = len(symbols) - 1
        n_words = symbols.shape[1]
        window_size = max(4 * self.longest, _STRIP_SIZE // n_words)
        for start in range(0, n_positions, window_size)[::direction]:
            offset = max(0, start - self.longest)
            stop = min(start + window_size, n_positions)
            pieces = self._match(symbols[offset:stop])
            for end in range(start + 1, stop + 1)[::direction]:
                yield end, pieces[-end:, end - 1 - offset]

    def _match(self, symbols: np.ndarray) -> np.ndarray:
        """Traverse the trie from all positions at once.

        Returns piece ids indexed by length (descending), position of the last byte, and word.
        """
        flat = symbols.ravel()
        positions = np.flatnonzero(flat != _NO_BYTE)
        nodes = np.zeros(len(positions), np.int64)
        layers = []
        while True:
            nodes = self._step_index.get_indexer(nodes * _SYMBOLS + flat[positions]) + 1
            positions = positions[nodes > 0]
            nodes = nodes[nodes > 0]
            if layers and not positions.size:
                return np.stack(layers[::-1])
            layers.append(np.full(symbols.shape, _NO_PIECE, np.int32))
            layers[-1].ravel()[positions] = self.piece_at[nodes]
            positions = positions + symbols.shape[1]
            positions, nodes = (
                positions[positions < flat.size],
                nodes[positions < flat.size],
            )

    @cached_property
    def _step_index(self) -> pd.Index:
        return pd.Index(self.steps)


def _append_no_piece_row(log_probs: np.ndarray) -> np.ndarray:
    """Append a sentinel row of -inf for the `_NO_PIECE` index."""
    return np.concatenate([log_probs, np.full_like(log_probs[:1], -np.inf)])


def _bucket_by_length(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket non-empty words by length, within a factor of 1.5, and pad each bucket to a matrix.

    Yields row indices, lengths including the leading space, and bytes indexed by position and word.
    """
    data, offsets = flatten_bytes(words)
    data = np.frombuffer(data, np.uint8)
    sizes = np.diff(offsets)
    buckets = np.ceil(np.log1p(sizes) / np.log(1.5))
    for bucket in np.unique(buckets[sizes > 0]):
        rows = np.flatnonzero(buckets == bucket)
        positions = np.arange(-1, sizes[rows].max() + 1)[:, None]
        symbols = data.take(offsets[rows] + positions, mode="clip").astype(np.int16)
        symbols[positions >= sizes[rows]] = _NO_BYTE
        symbols[0] = ord(" ")
        yield rows, sizes[rows] + 1, symbols
