"""A broadcast tokenizer that tasks load once and use to encode batches of texts."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import SparkSession

from tastegrid.llm.texts import sizes_to_offsets, flatten_bytes, split_words
from tastegrid.llm.word_bpe import WordEncoder, supports_word_encoding


class BroadcastTokenizer:
    """Broadcasts a Hugging Face `tokenizers` file, so executors need no access to its path.

    Encoding adds no special tokens, and truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self.library.encode(text, add_special_tokens=False).ids, np.int32
        )

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of one or more texts, and the per-text offsets.

        If tokenization never depends on context across whitespace, each distinct word is encoded
        only once.
        """
        if self._word_encoder is None:
            ids_per_text = [self.encode(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), sizes_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = split_words(texts, lower=False)
        distinct_words, indices = words.distinct()
        data, byte_offsets = flatten_bytes(
            self._word_encoder(distinct_words).take(indices)
        )
        ids = np.frombuffer(data, np.int32)
        return ids, byte_offsets[words.bounds] // ids.itemsize

    @cached_property
    def _word_encoder(self) -> WordEncoder | None:
        definition = json.loads(self._definition.value)
        return (
            WordEncoder(definition, self.encode)
            if supports_word_encoding(definition)
            else None
        )
