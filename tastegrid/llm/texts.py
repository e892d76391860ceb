"""Helpers for processing Arrow text batches as flat arrays of bytes and words within a task."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WHITESPACE = b" \t\n\v\f\r"
LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def select_id_and_text(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select only `doc_id`, `text` (null as empty) and `extra_exprs`, avoiding name collisions."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text", *extra_exprs
    )


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split texts into slices of about `max_bytes`, to bound the size of derived arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `max_bytes` of `text` each."""
    return (
        batch[span]
        for batch in batches
        for span in slices_by_size(batch["text"], max_bytes)
    )


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 value offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[int(offsets[0]) : int(offsets[-1])].to_pybytes(), offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. The zero-copy inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order.

    Attributes:
        values: Each word's bytes.
        starts: Each word's byte offset in the `flatten_bytes` output for the texts.
        bounds: Word offsets per text. Text `i` has the words `values[bounds[i]:bounds[i + 1]]`.
    """

    values: pa.LargeBinaryArray
    starts: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on ASCII separators. Only A-Z are lowercased, so results are locale-independent."""
    data, text_offsets = flatten_bytes(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = data.translate(LOWERCASE_TABLE if lower else None, separators)
    values = to_binary_array(word_bytes, sizes_to_offsets(ends - starts))
    return Words(values, starts, np.searchsorted(starts, text_offsets))
