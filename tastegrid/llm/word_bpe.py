"""Vectorized word encoding for BPE tokenizers whose tokens never span whitespace.

The `tokenizers` library spends most of its time computing offsets, one word at a time. This module
applies the same pre-tokenization and merges to all distinct words in a batch at once. Unsupported
words fall back to the library.
"""

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from tastegrid.llm.texts import to_binary_array, sizes_to_offsets, flatten_bytes

# The supported preprocessing pipeline: apply NFC normalization, collapse whitespace, lowercase,
# split with this pattern (dropping whitespace), and byte-level encode each pre-token.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Characters that are already NFC-normalized, lowercase one-to-one and have the same category in
# every Unicode version: Latin except the apostrophe, Cyrillic, dashes, quotes, kana, Han and Hangul.
PLAIN_CHARACTERS = "!-&(-~¡-įı-ɏЀ-џ‐-‧ぁ-んァ-ヶ一-龥가-힣"
_PLAIN_WORD_PATTERN = f"^[{PLAIN_CHARACTERS}]+$"
_MAX_PLAIN_BYTES = 64

_NO_MERGE = np.iinfo(np.uint32).max


def supports_word_encoding(definition: dict) -> bool:
    """Return whether `WordEncoder` can reproduce the given tokenizer definition."""
    model = definition["model"]
    return (
        (definition["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and bool(suffix := model.get("end_of_word_suffix"))
        and not any(
            map(model.get, ["dropout", "continuing_subword_prefix", "ignore_merges"])
        )
        and all(
            char in model["vocab"] and char + suffix in model["vocab"]
            for char in _byte_level_alphabet()
        )
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )


class WordEncoder:
    """Encodes words as token ids, packed as 32-bit integers.

    Args:
        fallback_encoder: The library's encoder, used for words that are too long or contain
            added tokens or characters outside `PLAIN_CHARACTERS`.
    """

    def __init__(
        self, definition: dict, fallback_encoder: Callable[[str], np.ndarray]
    ) -> None:
        model = definition["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._encode_one = fallback_encoder
        self._added = [token["content"] for token in definition["added_tokens"]]
        self._byte_ids = np.array(
            [vocabulary[char] for char in _byte_level_alphabet()], np.int32
        )
        self._last_byte_ids = np.array(
            [vocabulary[char + suffix] for char in _byte_level_alphabet()]
        )
        merges = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merge_ids = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        left, right, merged = np.array(merge_ids, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last_occurrence]
        self._merged = merged[is_last_occurrence]

    def __call__(self, words: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        texts = words.view(pa.large_string())
        is_short = pc.less_equal(pc.binary_length(words), _MAX_PLAIN_BYTES)
        is_plain = pc.and_(
            is_short, pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN)
        )
        for added_token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(texts, added_token))

        pre_tokens, word_offsets = _pre_tokenize(pc.utf8_lower(texts.filter(is_plain)))
        dict_encoded = pre_tokens.dictionary_encode()
        data, pre_token_offsets = flatten_bytes(
            self._merge(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        fallback_words = words.filter(pc.invert(is_plain)).to_pylist()
        fallback_ids = [
            self._encode_one(word.decode(errors="replace")).tobytes()
            for word in fallback_words
        ]
        encoded_arrays = [
            pa.array(fallback_ids, pa.large_binary()),
            to_binary_array(data, pre_token_offsets[word_offsets]),
        ]
        return pa.concat_arrays(encoded_arrays).take(pc.rank(is_plain).to_numpy() - 1)

    def _merge(self, pre_tokens: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Apply BPE merges to pre-tokens batched by length, longest first.

        Each pre-token applies its highest-priority merge, then moves to the next shorter batch.
        """
        data, offsets = flatten_bytes(pre_tokens)
        data = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        result = np.full_like(symbols, -1)
        max_length = sizes.max(initial=0)
        starts = np.zeros(0, np.int64)
        ids, ranks = np.zeros((0, max_length), np.int32), np.zeros(
            (0, max_length), np.uint32
        )
        for length in range(max_length, 0, -1):
            columns = np.arange(length)
            new_starts = offsets[:-1][sizes == length]
            new_ids = symbols[new_starts[:, None] + columns]
            starts, ids = np.concatenate([starts, new_starts]), np.concatenate(
                [ids, new_ids]
            )
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids, np.roll(new_ids, -1, axis=1))]
            )
            ranks[:, -1] = _NO_MERGE

            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = best_ranks == _NO_MERGE
            result[starts[done, None] + columns] = ids[done]
            keep_mask = (columns != merge_pos[:, None] + 1) & ~done[:, None]
            starts, merge_pos, merged = (
                starts[~done],
                merge_pos[~done],
                self._merged[best_ranks[~done]],
            )
            ids, ranks = (
                array[keep_mask].reshape(len(merge_pos), length - 1)
                for array in (ids, ranks)
            )
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._ranks(ids[rows, merge_pos - 1], merged)
            ranks[rows, merge_pos] = self._ranks(
                merged, ids[rows, np.minimum(merge_pos + 1, length - 2)]
            )
        return to_binary_array(
            result[result >= 0],
            result.itemsize * sizes_to_offsets(result >= 0)[offsets],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )


def _pre_tokenize(words: pa.LargeStringArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split plain words like `_SPLIT_PATTERN`: letter runs, single digits and other-character runs."""
    data, word_offsets = flatten_bytes(words)
    characters = np.frombuffer(data.decode().encode("utf-32-le"), "<U1")
    is_letter = np.strings.isalpha(characters)
    is_digit = np.strings.isnumeric(characters) & ~is_letter
    char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        char_offsets[1:][
            (is_letter[1:] != is_letter[:-1]) | is_digit[1:] | is_digit[:-1]
        ]
    ] = True
    is_boundary[word_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, word_offsets)


def _byte_level_alphabet() -> list[str]:
    """Return the character for each byte: itself if printable, else assigned in order from U+0100."""
    alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    replacements = iter(sorted(char for char in alphabet if ord(char) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    ]
