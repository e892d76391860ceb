"""Document scoring by marginal likelihood under a unigram subword language model.

Each distinct word in the corpus is scored once and stored in a lookup table. The most frequent
words are broadcast, so nearly all tokens are scored map-side. Only each document's rare words are
shuffled, which prevents frequent words from skewing the join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.lattice import END_OF_TEXT, Vocabulary
from tastegrid.llm.texts import (
    sizes_to_offsets,
    chunk_batches,
    select_id_and_text,
    build_list_array,
    offsets_to_segment_ids,
    split_words,
)
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import repartition_if_needed
from tastegrid.scaling.scratch import materialize

# Per-token metrics that are summed for each document.
_METRICS = ("n_known", "base_score", "score", "vocabulary_score")
_METRICS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in _METRICS)

_CHUNK_BYTES = 6 << 20
_MAX_FREQUENT_WORD_BYTES = 64

# Prior strength: the total pseudo-count, in pieces, given to the vocabulary's original scores.
_PRIOR_PIECES = 1_000


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: str = "false",
    passes: int = 1,
    frequent_words: int = 250_000,
) -> DataFrame:
    """Return `doc_id, held_out, n_tokens, n_known, train_tokens` and three log10 scores per row.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.

    - `vocabulary_score` marginalizes over all segmentations using the vocabulary's original scores.
    - `score` does the same using weights adapted to the training documents.
    - `base_score` is a baseline: whole-token training frequencies with add-0.5 smoothing.
      `n_known` counts the document's tokens seen in training, and `train_tokens` is the total
      number of training tokens.

    Null, empty or blank text yields only the end-of-text token. Rows are treated independently in
    training and scoring, regardless of id, and texts and words are never truncated. If there are
    no training documents, `score` equals `vocabulary_score`. Other columns are ignored.

    Args:
        held_out: SQL predicate for documents to exclude from training. Null is treated as false.
        passes: Number of EM iterations used to adapt the weights. The set of pieces is fixed.
        frequent_words: Maximum number of words to broadcast. Does not affect the result.
    """
    texts = repartition_if_needed(
        select_id_and_text(docs, f"({held_out}) IS TRUE AS held_out"), "doc_id"
    )
    partial_counts = texts.drop("doc_id").mapInArrow(
        _count_words, "word BINARY, n_train BIGINT, n_all BIGINT"
    )
    agg_exprs = F.expr("sum(n_train) AS n_train"), F.expr("sum(n_all) AS n_all")
    counts = materialize(partial_counts.groupBy("word").agg(*agg_exprs))
    train_counts = counts.filter("n_train > 0").select("word", "n_train")
    n_tokens, n_distinct = train_counts.selectExpr(
        "coalesce(sum(n_train), 0)", "count(*)"
    ).first()

    weights = np.column_stack(
        [_adapt_log_probs(vocabulary, train_counts, passes), vocabulary.log_probs]
    )
    schema = f"{counts.schema.toDDL()}, score DOUBLE, vocabulary_score DOUBLE"
    word_scores = counts.mapInArrow(
        partial(_score_words, vocabulary, weights), schema
    ).selectExpr(
        "* EXCEPT (n_train)",
        "double(n_train > 0) AS n_known",
        f"log10((n_train + 0.5D) / {n_tokens + 0.5 * (n_distinct + 1)}D) AS base_score",
    )
    frequent, rare = _split_by_frequency(materialize(word_scores), frequent_words)

    sc = docs.sparkSession.sparkContext
    score_fn = partial(
        _score_frequent_words, sc.broadcast(frequent.toArrow().combine_chunks())
    )
    schema = f"doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, {_METRICS_SCHEMA}"
    partial_scores = texts.mapInArrow(score_fn, f"{schema}, rare ARRAY<BINARY>")
    # Materialize so that both sides of the join see the same row ids, even if a task is retried.
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_scores = lookup_join(
        partial_scores.selectExpr("row", "explode(rare) AS word"), rare, "word", "inner"
    )
    rare_totals = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in _METRICS)
    )
    n_known_expr, *score_exprs = (
        f"{name} + coalesce(rare_{name}, 0)" for name in _METRICS
    )
    return partial_scores.join(rare_totals, "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        f"bigint({n_known_expr}) AS n_known",
        f"{n_tokens}L AS train_tokens",
        *(f"{expr} AS {name}" for expr, name in zip(score_exprs, _METRICS[1:])),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and each token's text index."""
    words = split_words(texts)
    distinct, token_ids = words.distinct()
    token_ids = np.insert(token_ids, words.bounds[1:], len(distinct))
    distinct = pa.concat_arrays([distinct.cast(pa.binary()), pa.array([END_OF_TEXT])])
    return (
        distinct,
        token_ids,
        offsets_to_segment_ids(words.bounds + np.arange(len(words.bounds))),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        distinct, token_ids, text_ids = _tokenize(chunk["text"])
        is_train = ~chunk["held_out"].to_numpy(zero_copy_only=False)
        n_train = np.bincount(token_ids[is_train[text_ids]], minlength=len(distinct))
        yield pa.record_batch(
            {"word": distinct, "n_train": n_train, "n_all": np.bincount(token_ids)}
        )


def _adapt_log_probs(
    vocabulary: Vocabulary, word_counts: DataFrame, passes: int
) -> np.ndarray:
    """Re-estimate piece log probabilities from word counts by EM, starting from the prior."""
    log_probs = prior = vocabulary.log_probs
    for _ in range(passes):
        e_step = partial(_expected_piece_counts, vocabulary, log_probs)
        partial_counts = word_counts.mapInArrow(e_step, "piece BIGINT, uses DOUBLE")
        piece_ids, piece_counts = (
            partial_counts.groupBy("piece").sum("uses").toArrow().columns
        )
        smoothed_counts = _PRIOR_PIECES * np.exp(prior)
        smoothed_counts[piece_ids.to_numpy()] += piece_counts.to_numpy()
        log_probs = np.log(smoothed_counts / smoothed_counts.sum())
    return log_probs


def _expected_piece_counts(
    vocabulary: Vocabulary, log_probs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(len(log_probs))
    for batch in batches:
        counts = batch["n_train"].to_numpy()
        totals += vocabulary.expected_uses(batch["word"], counts, log_probs)
    yield pa.record_batch(
        {"piece": np.flatnonzero(totals), "uses": totals[totals != 0]}
    )


def _score_words(
    vocabulary: Vocabulary, weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        adapted, original = vocabulary.log_likelihoods(
            batch["word"], weights
        ).T / math.log(10)
        scored = batch.append_column("score", pa.array(adapted))
        yield scored.append_column("vocabulary_score", pa.array(original))


def _split_by_frequency(
    words: DataFrame, max_frequent: int
) -> tuple[DataFrame, DataFrame]:
    """Split words into the most frequent short ones, at most `max_frequent`, and the rest.

    The cutoff comes from a log-scale histogram of the counts, which avoids a global sort.
    """
    bucket_expr = (
        f"if(length(word) <= {_MAX_FREQUENT_WORD_BYTES}, int(4 * log2(n_all)), -1)"
    )
    cutoff, running_total = -1, 0
    for bucket, n_words in sorted(
        words.groupBy(F.expr(bucket_expr)).count().collect(), reverse=True
    ):
        running_total += n_words
        if running_total > max_frequent:
            cutoff = bucket
            break
    frequent = words.filter(f"{bucket_expr} > {cutoff}")
    return frequent.drop("n_all"), words.filter(f"{bucket_expr} <= {cutoff}").drop(
        "n_all"
    )


def _score_frequent_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    table = frequent.value
    # Words missing from the table get index -1, which selects the zero appended here.
    metrics = {name: np.append(table[name].to_numpy(), 0.0) for name in _METRICS}
    for chunk in chunk_batches(batches, _CHUNK_BYTES):
        distinct, token_ids, text_ids = _tokenize(chunk["text"])
        table_rows = pc.index_in(distinct, table["word"]).fill_null(-1).to_numpy()
        is_rare = (table_rows < 0)[token_ids]
        n_rare = np.bincount(text_ids[is_rare], minlength=len(chunk))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.bincount(text_ids),
                **{
                    name: np.bincount(text_ids, values[table_rows][token_ids])
                    for name, values in metrics.items()
                },
                "rare": build_list_array(
                    distinct.take(token_ids[is_rare]), sizes_to_offsets(n_rare)
                ),
            }
        )
