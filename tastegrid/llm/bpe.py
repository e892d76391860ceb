"""Distributed BPE encoding by tree merge, and decoding.

Long texts are halved into short leaves, ignoring word boundaries, and the leaves are encoded in
separate tasks. Sibling encodings are then merged bottom-up. Each merge re-encodes a window around
the boundary, doubling the window until its tokens match both siblings.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.texts import chunk_batches, select_id_and_text, build_list_array
from tastegrid.llm.tokenizer import BroadcastTokenizer
from tastegrid.scaling.limits import repartition_if_needed

_CHUNK_BYTES = 8 << 20
_INITIAL_WINDOW_CHARS = 256

# One matching token is enough for the BPE merges. The larger margin also covers the context that
# the pre-tokenizer regex and added tokens can match around a position.
_MIN_MATCHING_TOKENS = 32


class EncodedSpan(NamedTuple):
    """A text span and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame, tokenizer: BroadcastTokenizer, leaf_chars: int = 32_768
) -> DataFrame:
    """Encode each row to `doc_id, ids`, matching the tokenizer library's output for the full text.

    Null or empty texts produce no token ids. All rows are preserved, including duplicates and rows
    with a null `doc_id`. Other columns are ignored.

    Args:
        leaf_chars: Maximum length of a text that is encoded in one piece, without a shuffle.
    """
    texts = select_id_and_text(docs)
    is_long = F.expr(
        f"octet_length(text) > {leaf_chars} AND length(text) > {leaf_chars}"
    )
    short_texts = repartition_if_needed(texts.filter(~is_long), "doc_id")
    short_encoded = short_texts.mapInArrow(
        partial(_encode_batches, tokenizer, ["doc_id"]), "doc_id LONG, ids ARRAY<INT>"
    )
    return short_encoded.union(
        _encode_with_tree_merge(texts.filter(is_long), tokenizer, leaf_chars)
    )


def decode(ids: Column, tokenizer: BroadcastTokenizer) -> Column:
    """Decode a column of token ids, matching the tokenizer library with special tokens kept.

    Null input returns null. Null or unknown ids are skipped.
    """
    library = tokenizer.library
    vocabulary = library.get_vocab()
    if library.decoder is None and not any(" " in token for token in vocabulary):
        # Without a decoder, tokens are just joined with spaces, so no Python UDF is needed.
        tokens = (
            library.id_to_token(i) or "" for i in range(max(vocabulary.values()) + 1)
        )
        token_lookup = F.split(F.lit(" ".join(tokens)), " ")
        return F.array_join(
            F.array_remove(F.transform(ids, lambda i: F.get(token_lookup, i)), ""), " "
        )

    @F.arrow_udf("string")
    def decode_rows(rows: pa.Array) -> pa.Array:
        decode_ids = partial(tokenizer.library.decode, skip_special_tokens=False)
        return pa.array(
            (decode_ids(row.as_py()) if row.is_valid else None for row in rows),
            "string",
        )

    return decode_rows(F.filter(ids, lambda i: i >= 0))


def merge_encodings(
    leaves: Sequence[EncodedSpan], encode: Callable[[str], np.ndarray]
) -> EncodedSpan:
    """Merge separately encoded consecutive spans into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_encodings(leaves[:middle], encode)
    right = merge_encodings(leaves[middle:], encode)
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _merge_at_boundary(left, right, window_chars, encode)) is None:
        window_chars *= 2
    return EncodedSpan(left.text + right.text, ids)


def _merge_at_boundary(
    left: EncodedSpan,
    right: EncodedSpan,
    window_chars: int,
    encode: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Merge two encodings by re-encoding `window_chars` characters on each side of the boundary.

    Each half of the window is also encoded separately, to find how many of a sibling's tokens the
    merge changes and whether enough adjacent tokens match between the sibling and the window.
    Returns None if the window is too narrow.
    """
    tail = left.text[-window_chars:]
    head = right.text[:window_chars]
    window_ids = encode(tail + head)
    prefix_ids = suffix_ids = window_ids[:0]
    start, end = 0, len(window_ids)
    if len(tail) < len(left.text):
        half_ids = encode(tail)
        start = _common_prefix_length(half_ids, window_ids)
        n_changed = len(half_ids) - start
        if not _is_stable_boundary(
            tail, _common_prefix_length(half_ids[::-1], left.ids[::-1]) - n_changed
        ):
            return None
        prefix_ids = left.ids[: len(left.ids) - n_changed]
    if len(head) < len(right.text):
        half_ids = encode(head)
        n_unchanged = _common_prefix_length(half_ids[::-1], window_ids[::-1])
        end = end - n_unchanged
        n_changed = len(half_ids) - n_unchanged
        if not _is_stable_boundary(
            head, _common_prefix_length(half_ids, right.ids) - n_changed
        ):
            return None
        suffix_ids = right.ids[n_changed:]
    return (
        np.concatenate([prefix_ids, window_ids[start:end], suffix_ids])
        if start <= end
        else None
    )


def _is_stable_boundary(text: str, n_matching: int) -> bool:
    """Check that enough tokens match and that the text is not made up only of combining marks.

    Unicode normalization can reorder a run of marks of any length, so it must end in the window.
    """
    return n_matching >= _MIN_MATCHING_TOKENS and any(
        unicodedata.category(c)[0] != "M" for c in text
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if mismatches.size else length


def _encode_batches(
    tokenizer: BroadcastTokenizer, carried: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        ids = build_list_array(*tokenizer.encode_all(chunk["text"]))
        yield chunk.select(carried).append_column("ids", ids)


def _encode_with_tree_merge(
    texts: DataFrame, tokenizer: BroadcastTokenizer, leaf_chars: int
) -> DataFrame:
    n_leaves = f"pow(2, ceil(log2(length(text) / {leaf_chars})))"
    # A regex extracts all leaves in one pass; substring would rescan from the start for each leaf.
    pattern = f"concat('(?s).{{1,', ceil(length(text) / {n_leaves}), '}}+')"
    hashed_texts = texts.selectExpr("*", "xxhash64(text) AS content")
    split_expr = f"posexplode(regexp_extract_all(text, {pattern}, 0)) AS (leaf, text)"
    leaves = hashed_texts.selectExpr("doc_id", "content", split_expr)
    leaves = leaves.groupBy(*leaves.columns).agg(F.expr("count(*) AS n_rows"))
    schema = f"{leaves.schema.toNullable().toDDL()}, ids ARRAY<INT>"
    encoded = leaves.mapInArrow(
        partial(_encode_batches, tokenizer, leaves.columns), schema
    )

    def merge_leaves(group: pa.Table) -> pa.Table:
        group = group.sort_by("leaf")
        text_ids_pairs = zip(
            group["text"].to_pylist(), (ids.values.to_numpy() for ids in group["ids"])
        )
        ids = merge_encodings(
            [EncodedSpan(*leaf) for leaf in text_ids_pairs], tokenizer.encode
        ).ids
        return group.select(["doc_id", "n_rows"])[:1].append_column(
            "ids", build_list_array(ids, [0, len(ids)])
        )

    leaves_by_doc = encoded.groupBy("doc_id", "content")
    merged = leaves_by_doc.applyInArrow(
        merge_leaves, "doc_id BIGINT, n_rows BIGINT, ids ARRAY<INT>"
    )
    return merged.selectExpr("*", "explode(sequence(1, n_rows))").select(
        "doc_id", "ids"
    )
