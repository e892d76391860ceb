"""Packing of tokenized documents into training sequences using the minimum bin slack heuristic.

Each task tokenizes its partition and buffers documents in a bounded pool. It fills one sequence at
a time with the subset whose total length is closest to the capacity. No shuffle is needed, and
documents that fit in a sequence are rarely split.
"""

from bisect import insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tastegrid.llm.texts import chunk_batches, select_id_and_text
from tastegrid.llm.tokenizer import BroadcastTokenizer
from tastegrid.scaling.limits import (
    estimate_input_bytes,
    is_small,
    count_required_parts,
)
from tastegrid.scaling.scratch import arrow_schema

SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, tokens BINARY, pieces ARRAY<STRUCT<"
    "doc_id: BIGINT, start: BIGINT, length: BIGINT, doc_tokens: BIGINT, offset: BIGINT>>"
)
_TOKEN_DTYPE = np.dtype("<u4")

_CHUNK_BYTES = 2 << 20
_TOKENS_PER_OUTPUT_BATCH = 1 << 20

# Minimum input per task. Only a task's last sequence can be badly underfilled, so fewer, larger
# tasks waste less capacity.
_MIN_TASK_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for the sequence format and packing density.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        end_id: Token id appended to every document.
        max_slack: If the best subset leaves more unused capacity than this, another document is
            split to fill the gap. Set it to `capacity` to never split a document that fits.
        pool_sequences: Size of each task's candidate pool, in multiples of `capacity`.
    """

    capacity: int = 4096
    end_id: int = 2
    max_slack: int = 16
    pool_sequences: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.pool_sequences) < 1
            or min(self.end_id, self.max_slack) < 0
        ):
            raise ValueError(f"out of range: {self}")


DEFAULT_PACKING_CONFIG = PackingConfig()


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer: BroadcastTokenizer,
    packing: PackingConfig = DEFAULT_PACKING_CONFIG,
) -> DataFrame:
    """Pack documents and return one row per sequence: `sequence_id, n_tokens, tokens, pieces`.

    `tokens` holds the token ids as little-endian 32-bit integers, without padding, and `pieces`
    maps them to their source documents. Every row of `docs` is packed, including duplicates and
    rows with a null id. Null or empty text yields only the end id. A long document fills whole
    sequences first, and its remainder is added to the pool. Other columns are ignored. Sequence
    ids are unique but not consecutive. Which documents share a sequence depends on the input
    partitioning, but not on the row order within a partition.
    """
    texts = select_id_and_text(docs)
    if is_small(texts):
        texts = texts.coalesce(
            count_required_parts(estimate_input_bytes(texts), _MIN_TASK_BYTES)
        )
    pack_fn = partial(
        _pack_partition, tokenizer, packing, arrow_schema(SEQUENCE_SCHEMA)
    )
    return texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_fn, SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its `tokens` and `ids_crc32` checksum."""
    itemsize = _TOKEN_DTYPE.itemsize
    slice_expr = f"substring(tokens, int({itemsize} * piece.offset + 1), int({itemsize} * piece.length))"
    explode_expr = f"inline(transform(pieces, piece -> struct(piece AS piece, {slice_expr} AS tokens)))"
    return sequences.selectExpr("sequence_id", explode_expr).selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(tokens) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "tokens",
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each length to use to maximize the total without exceeding `capacity`.

    Uses bitset dynamic programming: bit `n` is set if a total of `n` is reachable, so one shift
    adds a length to every total. The search stops at the first exact fit, so earlier lengths are
    preferred.

    Args:
        length_counts: (length, available count) pairs.
    """
    reachable, mask = 1, (2 << capacity) - 1
    history = []
    for length, available in length_counts:
        history.append((length, reachable))
        for _ in range(min(available, capacity // length)):
            reachable |= reachable << length & mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + 1
            total -= length
    return selected


def fill_sequences(
    documents: Iterable[Piece], packing: PackingConfig
) -> Iterator[list[Piece]]:
    """Pack a stream of whole documents, yielding the list of pieces for each sequence."""
    pool = _PiecePool(packing)
    for piece in documents:
        while len(piece.ids) > packing.capacity:
            full_piece, piece = piece.cut(packing.capacity)
            yield [full_piece]
        pool.add(piece)
        while pool.n_tokens > packing.pool_sequences * packing.capacity:
            yield pool.take_sequence()
    while pool.n_tokens:
        yield pool.take_sequence()


class _PiecePool:
    """A buffer of pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, packing: PackingConfig) -> None:
        self.n_tokens = 0
        self._packing = packing
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            insort(self._lengths, length)
        # Copy the ids, since a buffered view would keep its entire batch in memory.
        self._pieces.setdefault(length, []).append(piece._replace(ids=piece.ids.copy()))
        self.n_tokens += length

    def take_sequence(self) -> list[Piece]:
        # Try the longest pieces first, saving short ones for gaps that are hard to fill.
        length_counts = (
            (length, len(self._pieces[length])) for length in reversed(self._lengths)
        )
        selected = solve_subset_sum(length_counts, self._packing.capacity)
        pieces = [
            self._take(length) for length, n in selected.items() for _ in range(n)
        ]
        slack = self._packing.capacity - sum(
            length * n for length, n in selected.items()
        )
        if slack > self._packing.max_slack and self._lengths:
            filler, remainder = self._take(self._lengths[-1]).cut(slack)
            pieces.append(filler)
            self.add(remainder)
        return pieces

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del self._pieces[length]
            self._lengths.remove(length)
        self.n_tokens -= length
        return piece


def _pack_partition(
    tokenizer: BroadcastTokenizer,
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequences = fill_sequences(
        _tokenize_documents(tokenizer, packing.end_id, batches), packing
    )
    rows = map(
        _build_sequence_row, count(TaskContext.get().partitionId() << 32), sequences
    )
    for batch_rows in batched(
        rows, max(1, _TOKENS_PER_OUTPUT_BATCH // packing.capacity)
    ):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _tokenize_documents(
    tokenizer: BroadcastTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Piece]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        ids, offsets = tokenizer.encode_all(chunk["text"])
        terminated_ids = np.insert(ids.astype(_TOKEN_DTYPE), offsets[1:], end_id)
        ids_per_doc = np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(chunk)))
        for doc_id, token_ids in zip(chunk["doc_id"].to_pylist(), ids_per_doc):
            yield Piece(doc_id, len(token_ids), 0, token_ids)


def _build_sequence_row(sequence_id: int, pieces: list[Piece]) -> dict:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "tokens": b"".join(piece.ids.tobytes() for piece in pieces),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(pieces, offsets)
        ],
    }
