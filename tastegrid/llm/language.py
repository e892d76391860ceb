"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, counted on all labelled
documents. Texts are split into short spans, whose n-gram likelihoods determine the language mix.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.mixtures import Evidence, select_mixtures
from tastegrid.llm.texts import (
    sizes_to_offsets,
    chunk_batches,
    build_list_array,
    slices_by_size,
)
from tastegrid.scaling.limits import repartition_if_needed

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, confidence DOUBLE, "
    "languages ARRAY<STRING>, proportions ARRAY<DOUBLE>"
)

_NGRAM_ORDERS = (1, 3, 5)
_SPAN_BYTES = 32
_CHUNK_BYTES = 1 << 19

# The bucket count shrinks as the number of languages grows, capping the model at 32 MiB.
_MAX_BUCKETS = 1 << 18
_MAX_MODEL_SIZE = 1 << 23

# Interpolation weight of the background distribution, averaged over all languages.
_SMOOTHING = 0.02

# Lowercases A-Z and replaces non-letter ASCII characters with spaces.
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_TWO_SPACES = int.from_bytes(b"  ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and the log probability of each n-gram bucket per language."""

    languages: list[str]
    log_probs: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the n-gram counts of each `text` with a `lang` label, pre-aggregated per task."""
    labelled = docs.select("lang", "text").dropna()
    language_rows = (
        labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(name for (name,) in language_rows)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((2, 1), np.float32))

    n_buckets = min(
        _MAX_BUCKETS, 1 << (_MAX_MODEL_SIZE // len(languages)).bit_length() - 1
    )
    count_partition = partial(_count_ngrams, languages, n_buckets)
    partial_counts = repartition_if_needed(labelled, "text").mapInArrow(
        count_partition, "cell BIGINT, n BIGINT"
    )
    flat_indices, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.zeros((n_buckets, len(languages)))
    counts.ravel()[flat_indices.to_numpy()] = totals.to_numpy()
    language_probs = counts / np.maximum(counts.sum(axis=0), 1)
    background_probs = (language_probs.mean(axis=1, keepdims=True) + 1 / n_buckets) / 2
    log_probs = np.log(
        (1 - _SMOOTHING) * language_probs + _SMOOTHING * background_probs
    )
    return LanguageModel(languages, log_probs.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 15.0
) -> DataFrame:
    """Return `doc_id, lang_pred, score, confidence, languages, proportions` for each row.

    `languages` lists the detected languages by descending proportion, with ties broken by name,
    and `lang_pred` is the first. `confidence` is its posterior against the unselected languages,
    and `score` is the confidence times its proportion. Predictions depend only on the full text,
    so duplicate rows get identical results. Null texts and texts without letters return `und` with
    zeros and empty lists, as do all texts if the model had no training data. Other columns are
    ignored.

    Args:
        penalty: Minimum log-likelihood gain required to add another language.
    """
    prediction = _prediction_column(docs.sparkSession, model, penalty).alias("verdict")
    texts = repartition_if_needed(docs.select("doc_id", "text"), "doc_id")
    return texts.select("doc_id", prediction).select("doc_id", "verdict.*")


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    penalty: float = 15.0,
) -> DataFrame:
    """Keep rows whose top-language confidence exceeds `min_confidence`, with all their columns."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model, penalty).confidence
        > min_confidence
    )


def _prediction_column(
    spark: SparkSession, model: LanguageModel, penalty: float
) -> Column:
    languages = model.languages
    log_probs = spark.sparkContext.broadcast(model.log_probs)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def identify(texts: pa.Array) -> pa.Array:
        predict = partial(
            _predict_languages, LanguageModel(languages, log_probs.value), penalty
        )
        return pa.concat_arrays(
            [predict(texts[chunk]) for chunk in slices_by_size(texts, _CHUNK_BYTES)]
        )

    # Mark the UDF nondeterministic so the optimizer can't copy it into a filter and run it twice.
    return identify.asNondeterministic()("text")


class _TextSpans:
    """Texts split into fixed-size spans, space-padded so that no n-gram crosses between texts."""

    def __init__(self, texts: pa.Array) -> None:
        text_bytes = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.counts = np.array(
            [(len(text) + max(_NGRAM_ORDERS)) // _SPAN_BYTES + 1 for text in text_bytes]
        )
        padded = (
            (b" " + text).ljust(n * _SPAN_BYTES)
            for text, n in zip(text_bytes, self.counts)
        )
        self._data = b"".join([*padded, b" " * 8]).translate(_LETTERS_ONLY_TABLE)

    def ngrams(self, n_buckets: int) -> Iterator[np.ndarray]:
        """Yield every span's hash bucket per offset and n-gram order; blanks map to `n_buckets`."""
        shift = 65 - n_buckets.bit_length()
        for offset in range(_SPAN_BYTES):
            windows = np.ndarray(
                self.counts.sum(), "<u8", self._data, offset, _SPAN_BYTES
            ).copy()
            blank_indices = np.flatnonzero(windows & 0xFFFF == _TWO_SPACES)
            for order in _NGRAM_ORDERS:
                buckets = (windows & (1 << 8 * order) - 1) * _GOLDEN_RATIO >> shift
                buckets[blank_indices] = n_buckets
                yield buckets.view(np.int64)

    def text_shares(self) -> np.ndarray:
        """Return the fraction of letter (non-space) bytes in each span."""
        spans = np.frombuffer(self._data[:-8], np.uint8).reshape(-1, _SPAN_BYTES)
        return np.count_nonzero(spans != ord(" "), axis=1) / _SPAN_BYTES


def _count_ngrams(
    languages: list[str], n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((n_buckets + 1) * len(languages), np.int64)
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        spans = _TextSpans(chunk["text"])
        language_indices = np.repeat(
            pc.index_in(chunk["lang"], pa.array(languages)), spans.counts
        )
        for buckets in spans.ngrams(n_buckets):
            np.add.at(counts, buckets * len(languages) + language_indices, 1)
    flat_indices = np.flatnonzero(counts[: -len(languages)])
    yield pa.record_batch({"cell": flat_indices, "n": counts[flat_indices]})


def _predict_languages(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    spans = _TextSpans(texts)
    n_buckets, n_languages = model.log_probs.shape
    padded_log_probs = np.pad(model.log_probs, [(0, 1), (0, 0)])
    totals = np.zeros((spans.counts.sum(), n_languages), np.float32)
    for buckets in spans.ngrams(n_buckets):
        totals += padded_log_probs.take(buckets, axis=0)
    # Each byte appears in sum(_NGRAM_ORDERS) n-grams, so divide to avoid overcounting it.
    log_likelihoods = np.ascontiguousarray(totals.T, np.float64) / sum(_NGRAM_ORDERS)
    evidence = Evidence.of(log_likelihoods, spans.text_shares(), spans.counts)
    proportions, confidence = select_mixtures(evidence, penalty)

    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_identifiable = has_letter.to_numpy(zero_copy_only=False) & (
        model.languages != [UNDETERMINED]
    )
    order = np.argsort(-proportions.T, axis=1, kind="stable")
    sorted_proportions = (
        np.take_along_axis(proportions.T, order, axis=1) * is_identifiable[:, None]
    )
    names = pa.array(model.languages)
    offsets = sizes_to_offsets(np.count_nonzero(sorted_proportions, axis=1))
    predictions = {
        "lang_pred": pc.if_else(is_identifiable, names.take(order[:, 0]), UNDETERMINED),
        "score": sorted_proportions[:, 0] * confidence,
        "confidence": is_identifiable * confidence,
        "languages": build_list_array(
            names.take(order[sorted_proportions > 0]), offsets
        ),
        "proportions": build_list_array(
            sorted_proportions[sorted_proportions > 0], offsets
        ),
    }
    return pa.record_batch(predictions).to_struct_array()
