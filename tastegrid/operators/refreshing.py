"""Top-k recommendations from user vectors refitted on their ratings, with item vectors fixed."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model import Model, union_sides
from tastegrid.operators.least_squares import (
    RidgePenalty,
    build_layout,
    solve,
    solve_local,
)
from tastegrid.operators.matching import match_cell
from tastegrid.operators.recommend import SIMILARITY_DECIMALS, top_items
from tastegrid.scaling.aggregates import count_rows
from tastegrid.scaling.bundles import bundle_rows
from tastegrid.scaling.cells import (
    choose_cell_count,
    replicate_to_cells,
    primary_cell_sql,
    apply_per_cell,
)
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import (
    BLOCK_VECTORS,
    is_auto_broadcast,
    limit,
    count_required_parts,
)
from tastegrid.scaling.scratch import materialize

NESTED_RECOMMENDATIONS_SCHEMA = (
    "user_id BIGINT, entries ARRAY<STRUCT<place: INT, item_id: BIGINT, score: DOUBLE>>"
)


def refit_and_recommend(
    users: DataFrame, ratings: DataFrame, model: Model, k: int, penalty: RidgePenalty
) -> DataFrame:
    """Refit the given users by least squares and return their top `k` unrated items.

    The result follows `NESTED_RECOMMENDATIONS_SCHEMA`. If the items fit in one block, fitting and
    ranking run in the same cell, so user vectors are never shuffled. A larger catalog is ranked
    block by block.

    Args:
        users: Distinct `user_id` values. Users who rated none of the model's items are omitted.
        ratings: Observed ratings, which may include those of other users. Read multiple times.
    """
    items = model.items.selectExpr("id", "features")
    if is_auto_broadcast(users):
        ratings = ratings.join(users, "user_id", "left_semi")
    n_users, n_ratings, n_items = count_rows(users, ratings, items)
    block_size = limit(users.sparkSession, BLOCK_VECTORS)
    if n_items > block_size:
        return _recommend_across_blocks(
            lookup_join(ratings, users, "user_id", "inner"), model, k, penalty
        )

    n_cells = max(
        choose_cell_count(ratings, n_ratings), count_required_parts(n_users, block_size)
    )
    key_exprs = (
        "bigint(user_id) AS id",
        f"{primary_cell_sql('bigint(user_id)', n_cells)} AS cell",
    )
    # After this semi join a user has at most `block_size` ratings, so no user needs to be split.
    matched_ratings = ratings.join(
        F.broadcast(items.selectExpr("id AS item_id")), "item_id", "left_semi"
    )
    return apply_per_cell(
        partial(_refresh_cell, k=k, penalty=penalty),
        NESTED_RECOMMENDATIONS_SCHEMA,
        n_cells,
        users=users.selectExpr(*key_exprs),
        ratings=bundle_rows(
            matched_ratings.selectExpr(*key_exprs, "item_id AS other_id", "rating")
        ),
        items=replicate_to_cells(items, f"sequence(0, {n_cells - 1})", n_cells),
    )


def _recommend_across_blocks(
    ratings: DataFrame, model: Model, k: int, penalty: RidgePenalty
) -> DataFrame:
    ratings = materialize(ratings.select("user_id", "item_id", "rating"))
    items = model.items.selectExpr("id", "features")
    users = materialize(solve(build_layout(ratings, "user_id"), items, penalty))
    refitted_model = model.with_factors(union_sides(users.drop("n_ratings"), items))
    entries = F.expr(
        "sort_array(collect_list(struct(place, item_id, score))) AS entries"
    )
    return (
        top_items(refitted_model, ratings, k, SIMILARITY_DECIMALS)
        .groupBy("user_id")
        .agg(entries)
    )


def _refresh_cell(
    users: pa.Table, ratings: pa.Table, items: pa.Table, k: int, penalty: RidgePenalty
) -> Iterator[tuple]:
    ratings = ratings.filter(pc.is_in(ratings["id"], users["id"].combine_chunks()))
    if not len(ratings):
        return
    user_vectors = solve_local(ratings, items, penalty)
    excluded = ratings.rename_columns({"other_id": "match_id"})
    for ids, *columns, _ in match_cell(
        user_vectors, items, excluded, k, SIMILARITY_DECIMALS
    ):
        user_ids, offsets = np.unique(ids, return_index=True)
        entries = pa.StructArray.from_arrays(columns, ["place", "item_id", "score"])
        yield user_ids, pa.ListArray.from_arrays(np.append(offsets, len(ids)), entries)
