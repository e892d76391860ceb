"""Assign one item to each user in descending score order, subject to a per-item quota.

Greedily accepting pairs in score order cannot be parallelized. However, its result is the unique
stable matching when both sides rank by that score, so deferred acceptance (Gale and Shapley, 1962)
finds it too: all unmatched users propose at once, and each item keeps its best proposals so far.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrow import chunk_slices, column_to_numpy, to_vectors
from tastegrid.model import Model
from tastegrid.operators.matching import (
    CELL_MATCHES,
    locate_pairs,
    merge_matches,
    pair_scores,
    ranked_matches,
    relevant_pairs,
)
from tastegrid.scaling.aggregates import count_rows
from tastegrid.scaling.cells import Grid, apply_per_cell
from tastegrid.scaling.joins import broadcast_keys_if_small
from tastegrid.scaling.limits import is_skew_safe, is_small, count_required_parts
from tastegrid.scaling.ordering import add_group_row_number
from tastegrid.scaling.scratch import materialize, create_small_dataframe

# Well above the floating-point error of a matrix product, relative to the two vector norms.
_ROUNDING_TOLERANCE = 1e-12


def allocate_items(
    model: Model, rated_pairs: DataFrame, headroom: int = 2
) -> DataFrame:
    """Assign each user in the model an unrated `item_id` and its `score`, or nulls if unmatched.

    Equivalent to accepting pairs by descending score, breaking ties by smaller user id and then
    item id, whenever the user is unmatched and the item is below its quota. Each iteration rescores
    only the users who were just rejected. Similar user preferences require more iterations.

    Args:
        headroom: Multiplier applied to the average number of users per item to get the quota.
    """
    users, items = (
        materialize(df.select("id", "features")) for df in (model.users, model.items)
    )
    n_users, n_items = count_rows(users, items)
    quota = count_required_parts(headroom * n_users, max(n_items, 1))
    excluded = materialize(
        rated_pairs.selectExpr("user_id AS id", "item_id AS match_id")
    )
    if not is_small(excluded):
        excluded = materialize(relevant_pairs(excluded, users, items))
    accepted = create_small_dataframe(rated_pairs.sparkSession, [], CELL_MATCHES).drop(
        "compared"
    )
    unmatched_users = users
    active_exclusions = excluded
    while True:
        cutoffs = accepted.filter(f"place = {quota}").selectExpr(
            "match_id id", "score bar", "id bar_id"
        )
        proposals = _best_available_items(
            unmatched_users, items.join(cutoffs, "id", "left"), active_exclusions
        )
        ranked = materialize(_rank_proposals(accepted, proposals, n_items))
        accepted = ranked.filter(f"place <= {quota}")
        rejected = ranked.filter(f"place > {quota}")
        n_rejected = rejected.count()
        if not n_rejected:
            allocations = users.join(accepted, "id", "left")
            return allocations.selectExpr(
                "id AS user_id", "match_id AS item_id", "score"
            )
        rejected_ids = broadcast_keys_if_small(rejected.select("id"), n_rejected)
        unmatched_users, active_exclusions = (
            df.join(rejected_ids, "id", "left_semi") for df in (users, excluded)
        )


def _rank_proposals(
    accepted: DataFrame, proposals: DataFrame, n_items: int
) -> DataFrame:
    """Rank accepted and new proposals per item. Items with no new proposals keep their ranking."""

    def rank_per_item(df: DataFrame) -> DataFrame:
        return add_group_row_number(
            df.drop("place"), ["match_id"], [F.desc("score"), "id"]
        )

    if is_skew_safe(all_proposals := accepted.unionByName(proposals)):
        return rank_per_item(all_proposals)
    proposals = materialize(proposals)
    proposed_items = broadcast_keys_if_small(
        proposals.select("match_id").distinct(), n_items
    )
    to_rerank = accepted.join(proposed_items, "match_id", "left_semi").unionByName(
        proposals
    )
    return accepted.join(proposed_items, "match_id", "left_anti").unionByName(
        rank_per_item(materialize(to_rerank))
    )


def _best_available_items(
    users: DataFrame, items: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Find each user's best item that is below quota or whose worst match the user outranks."""
    grid = Grid.covering(users, items)
    matches = apply_per_cell(
        _propose_in_cell,
        CELL_MATCHES,
        grid.n_cells,
        users=grid.place_left(users),
        items=grid.place_right(items.fillna({"bar": -np.inf, "bar_id": 0})),
        excluded=grid.place_pairs(excluded, "id", "match_id"),
    )
    return merge_matches(matches, 1) if grid.n_right > 1 else matches.drop("compared")


def _propose_in_cell(
    users: pa.Table, items: pa.Table, excluded: pa.Table
) -> Iterator[tuple]:
    if not len(users) or not len(items):
        return
    items = items.sort_by("id")
    left, right = to_vectors(users), to_vectors(items)
    cutoff_scores = column_to_numpy(items, "bar")
    cutoff_user_ids = column_to_numpy(items, "bar_id")
    excluded_rows, excluded_columns = locate_pairs(left, right, excluded)
    max_item_norm = np.linalg.norm(right.matrix, axis=1).max()
    for chunk in chunk_slices(len(left.ids), len(right.ids)):
        scores = left.matrix[chunk] @ right.matrix.T
        tolerance = (
            _ROUNDING_TOLERANCE
            * max_item_norm
            * np.linalg.norm(left.matrix[chunk], axis=1, keepdims=True)
        )
        # Recompute near-ties pair by pair, the same way the cutoff scores were computed.
        rows, columns = np.nonzero(np.abs(scores - cutoff_scores) <= tolerance)
        scores[rows, columns] = pair_scores(left, right, (rows + chunk.start, columns))
        is_available = (scores > cutoff_scores) | (scores == cutoff_scores) & (
            left.ids[chunk, None] < cutoff_user_ids
        )
        in_chunk = (excluded_rows >= chunk.start) & (excluded_rows < chunk.stop)
        is_available[
            excluded_rows[in_chunk] - chunk.start, excluded_columns[in_chunk]
        ] = False
        best_scores = scores.max(
            axis=1, keepdims=True, where=is_available, initial=-np.inf
        )
        rows, columns = np.nonzero(is_available & (scores >= best_scores - tolerance))
        yield ranked_matches(left, right, (rows + chunk.start, columns), k=1)
