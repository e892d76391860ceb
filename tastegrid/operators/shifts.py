"""Change point detection: find the batch at which each user's taste changed most.

A user's ratings are split at every batch boundary, and one vector is fitted to each side. A split's
*gain* is the relative loss reduction from fitting two vectors instead of one. A fit needs only sums
over ratings, so a hot user's sums are aggregated across multiple tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.arrow import (
    find_indices,
    column_to_numpy,
    to_list_array,
    to_matrix,
    to_vectors,
)
from tastegrid.operators.least_squares import DEFAULT_PENALTY, RidgePenalty
from tastegrid.operators.recommend import SIMILARITY_DECIMALS
from tastegrid.scaling.aggregates import deduplicate_by_key
from tastegrid.scaling.cells import (
    map_batches,
    assign_groups_to_cells,
    apply_per_cell,
    replicate_referenced_vectors,
)
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.scratch import materialize
from tastegrid.schemas import PAIR_KEY

SHIFTS_SCHEMA = (
    "user_id BIGINT, shift_batch INT, n_before BIGINT, n_after BIGINT, gain DOUBLE"
)
_BATCH_SUMS_SCHEMA = "user_id BIGINT, batch_no INT, n BIGINT, gram ARRAY<DOUBLE>"


def find_taste_shifts(
    ratings: DataFrame,
    items: DataFrame,
    min_ratings: int = 10,
    penalty: RidgePenalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Return each user's highest-gain split as `SHIFTS_SCHEMA`, choosing the earliest on ties.

    Args:
        ratings: One row per pair, with the `batch_no` in which it was rated.
        items: Fixed item vectors as `id, features`. Ratings of other items are ignored.
        min_ratings: Minimum ratings on each side of a split. Users with no valid split are omitted.
    """
    items = items.select("id", "features")
    rows = ratings.select(*PAIR_KEY, "batch_no", "rating")
    matched_ratings = materialize(
        lookup_join(rows, items.selectExpr("id AS item_id"), "item_id", "inner")
    )
    assignment = assign_groups_to_cells(matched_ratings, "user_id", "item_id")

    def apply_kernel(kernel, schema: str, cell_ratings: DataFrame) -> DataFrame:
        vectors = replicate_referenced_vectors(cell_ratings, "item_id", items)
        return apply_per_cell(
            kernel, schema, assignment.n_cells, ratings=cell_ratings, items=vectors
        )

    find_splits = partial(
        _find_best_user_splits, min_ratings=min_ratings, penalty=penalty
    )
    candidates = apply_kernel(
        find_splits, SHIFTS_SCHEMA, assignment.rows.filter("NOT is_split")
    )
    if assignment.any_split:
        split_sums = _compute_split_sums(
            apply_kernel(
                _compute_batch_sums,
                _BATCH_SUMS_SCHEMA,
                assignment.rows.filter("is_split"),
            )
        )
        split_sums = split_sums.filter(
            f"n_before >= {min_ratings} AND n_after >= {min_ratings}"
        )
        candidates = candidates.union(
            map_batches(
                split_sums, partial(_score_splits, penalty=penalty), SHIFTS_SCHEMA
            )
        )
    sort_keys = (
        f"rint(gain * 1e{SIMILARITY_DECIMALS}) AS compared",
        "~shift_batch AS earliness",
    )
    best = deduplicate_by_key(
        candidates.selectExpr("*", *sort_keys), ["user_id"], ["compared", "earliness"]
    )
    return best.drop("compared", "earliness")


def _iter_user_histories(
    ratings: pa.Table, items: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each user's id, sorted batch numbers and matching `[*item_vector, rating]` rows."""
    item_ids, item_matrix = to_vectors(items)
    ratings = ratings.sort_by(
        [(name, "ascending") for name in ("user_id", "batch_no", "item_id")]
    )
    batch_nos = column_to_numpy(ratings, "batch_no")
    values = column_to_numpy(ratings, "rating")
    item_indices = find_indices(item_ids, column_to_numpy(ratings, "item_id"))
    user_ids, offsets = np.unique(
        column_to_numpy(ratings, "user_id"), return_index=True
    )
    for user_id, (start, end) in zip(user_ids, pairwise([*offsets, len(item_indices)])):
        user_slice = slice(start, end)
        yield user_id, batch_nos[user_slice], np.column_stack(
            [item_matrix[item_indices[user_slice]], values[user_slice]]
        )


def _find_best_user_splits(
    ratings: pa.Table, items: pa.Table, min_ratings: int, penalty: RidgePenalty
) -> Iterator[tuple]:
    candidates = []
    for user_id, batch_nos, samples in _iter_user_histories(ratings, items):
        n = len(samples)
        splits = np.flatnonzero(batch_nos[1:] != batch_nos[:-1]) + 1
        splits = splits[(splits >= min_ratings) & (n - splits >= min_ratings)]
        if len(splits):
            *losses_before, baseline_loss = _compute_prefix_losses(
                samples, [*splits, n], penalty
            )
            losses_after = list(
                _compute_prefix_losses(samples[::-1], n - splits[::-1], penalty)
            )[::-1]
            gains = _compute_split_gains(
                np.array(losses_before), np.array(losses_after), baseline_loss
            )
            candidates.append(
                (
                    np.full(len(splits), user_id),
                    batch_nos[splits],
                    splits,
                    n - splits,
                    gains,
                )
            )
    if candidates:
        yield tuple(map(np.concatenate, zip(*candidates)))


def _compute_prefix_losses(
    samples: np.ndarray, prefix_lengths, penalty: RidgePenalty
) -> Iterator[float]:
    """Yield the minimum ridge loss of each prefix of the samples. Lengths must be ascending."""
    gram, n_summed = 0, 0
    for n in prefix_lengths:
        if n < samples.shape[1]:
            # The dual form has one unknown per rating instead of one per factor.
            x = samples[:n, :-1]
            y = samples[:n, -1]
            reg_weight = penalty.weight(n)
            yield reg_weight * y @ np.linalg.solve(x @ x.T + reg_weight * np.eye(n), y)
        else:
            gram = gram + samples[n_summed:n].T @ samples[n_summed:n]
            n_summed = n
            yield _compute_ridge_loss(gram, penalty.weight(n))


def _compute_ridge_loss(gram: np.ndarray, reg_weight: float) -> float:
    """Compute the minimum ridge loss from the Gram matrix of `[*item_vector, rating]` rows."""
    moments = gram[:-1, -1]
    coefficients = np.linalg.solve(
        gram[:-1, :-1] + reg_weight * np.eye(len(moments)), moments
    )
    return gram[-1, -1] - moments @ coefficients


def _compute_split_gains(
    losses_before: np.ndarray,
    losses_after: np.ndarray,
    baseline_loss: float | np.ndarray,
) -> np.ndarray:
    return np.clip(1 - (losses_before + losses_after) / baseline_loss, 0, 1)


def _compute_batch_sums(ratings: pa.Table, items: pa.Table) -> Iterator[tuple]:
    for user_id, batch_nos, samples in _iter_user_histories(ratings, items):
        unique_batch_nos, offsets = np.unique(batch_nos, return_index=True)
        for batch_no, batch in zip(unique_batch_nos, np.split(samples, offsets[1:])):
            yield [user_id], [batch_no], [len(batch)], to_list_array(
                (batch.T @ batch).reshape(1, -1)
            )


def _compute_split_sums(batch_sums: DataFrame) -> DataFrame:
    """Per user and batch, sum the counts and Gram matrices before that batch and from it onward."""
    elements = batch_sums.selectExpr(
        "user_id", "batch_no", "n", "posexplode(gram) AS (place, value)"
    )
    agg_exprs = F.expr("sum(n) AS n"), F.expr("sum(value) AS value")
    element_window = Window.partitionBy("user_id", "place")
    before_window = element_window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = element_window.orderBy(F.desc("batch_no"))
    running_totals = {
        "n_before": F.sum("n").over(before_window),
        "before": F.sum("value").over(before_window),
        "n_after": F.sum("n").over(after_window),
        "after": F.sum("value").over(after_window),
    }
    return (
        elements.groupBy("user_id", "batch_no", "place")
        .agg(*agg_exprs)
        .withColumns(running_totals)
        .groupBy("user_id", "batch_no", "n_before", "n_after")
        .agg(F.expr("sort_array(collect_list(struct(place, before, after))) AS grams"))
        .selectExpr("* EXCEPT (grams)", "grams.before", "grams.after")
    )


def _score_splits(cuts: pa.RecordBatch, penalty: RidgePenalty) -> Iterator[tuple]:
    def compute_losses(flat_grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        grams = flat_grams.reshape(
            len(flat_grams), int(np.sqrt(flat_grams.shape[1])), -1
        )
        return np.array(
            [
                _compute_ridge_loss(gram, penalty.weight(n))
                for gram, n in zip(grams, counts)
            ]
        )

    grams_before = to_matrix(cuts, "before")
    grams_after = to_matrix(cuts, "after")
    n_before = column_to_numpy(cuts, "n_before")
    n_after = column_to_numpy(cuts, "n_after")
    baseline_losses = compute_losses(grams_before + grams_after, n_before + n_after)
    gains = _compute_split_gains(
        compute_losses(grams_before, n_before),
        compute_losses(grams_after, n_after),
        baseline_losses,
    )
    yield cuts["user_id"], cuts["batch_no"], n_before, n_after, gains
