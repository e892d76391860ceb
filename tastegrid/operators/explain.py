"""Item-based explanations ("because you liked ...") for requested items."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrow import flatten_list_column, find_indices, to_vectors
from tastegrid.model import Model
from tastegrid.operators.factors import normalize_vectors
from tastegrid.operators.recommend import SIMILARITY_DECIMALS
from tastegrid.scaling.aggregates import deduplicate_by_key
from tastegrid.scaling.cells import (
    choose_cell_count,
    apply_per_cell,
    replicate_referenced_vectors,
)
from tastegrid.scaling.joins import lookup_join, join_key_parts
from tastegrid.scaling.ordering import add_group_row_number
from tastegrid.scaling.scratch import materialize
from tastegrid.schemas import PAIR_KEY
from tastegrid.settings import LIKED_RATING

_EXPLANATION_SCHEMA = "user_id BIGINT, item_id BIGINT, because_item_id BIGINT, similarity DOUBLE, compared DOUBLE"


def explain_requests(
    requests: DataFrame, model: Model, ratings: DataFrame, bundle_size: int = 1024
) -> DataFrame:
    """Add the user's most similar liked item as `because_item_id`, with its cosine `similarity`.

    Both are null if the user liked no other item that has a vector. Each user's requested and liked
    items are split into bundles of at most `bundle_size`. Each pair of bundles takes one small
    matrix multiplication, which distributes the work for very active users across many tasks.
    """
    items = normalize_vectors(model.items.selectExpr("id", "features"))

    def bundle_items(pairs: DataFrame, output_column: str) -> DataFrame:
        known_pairs = lookup_join(
            pairs, items.selectExpr("id AS item_id"), "item_id", "inner"
        )
        numbered = add_group_row_number(known_pairs, ["user_id"], ["item_id"])
        grouped = numbered.groupBy(
            "user_id", F.expr(f"(place - 1) DIV {bundle_size} + 1 AS part")
        )
        return grouped.agg(
            F.expr(f"sort_array(collect_list(item_id)) AS {output_column}")
        )

    requested = bundle_items(
        requests.selectExpr(*PAIR_KEY).dropna().distinct(), "asked"
    )
    liked_pairs = ratings.filter(f"rating >= {LIKED_RATING}").selectExpr(*PAIR_KEY)
    liked = materialize(bundle_items(liked_pairs, "liked"))
    liked_bundle_counts = liked.groupBy("user_id").agg(F.expr("max(part) AS n_parts"))
    requested = requested.drop("part").join(liked_bundle_counts, "user_id")
    bundle_pairs = materialize(join_key_parts(requested, liked, "user_id"))
    n_ids = bundle_pairs.selectExpr(
        "coalesce(sum(size(asked) + size(liked)), 0)"
    ).first()[0]
    n_cells = choose_cell_count(bundle_pairs, n_ids)
    cell_expr = f"int(pmod(xxhash64(user_id, asked[0], liked[0]), {n_cells})) AS cell"
    bundle_pairs = bundle_pairs.selectExpr("*", cell_expr)
    referenced_items = bundle_pairs.selectExpr(
        "cell", "explode(concat(asked, liked)) AS item_id"
    )

    vectors = replicate_referenced_vectors(referenced_items, "item_id", items)
    candidates = apply_per_cell(
        _explain_cell,
        _EXPLANATION_SCHEMA,
        n_cells,
        meetings=bundle_pairs,
        items=vectors,
    )
    with_tiebreaker = candidates.selectExpr("*", "~because_item_id AS smaller_id")
    best = deduplicate_by_key(with_tiebreaker, PAIR_KEY, ["compared", "smaller_id"])
    return lookup_join(requests, best.drop("compared", "smaller_id"), PAIR_KEY)


def _explain_cell(meetings: pa.Table, items: pa.Table) -> Iterator[tuple]:
    if not len(meetings):
        return
    ids, matrix = to_vectors(items)
    requested_ids, n_requested = flatten_list_column(meetings, "asked")
    liked_ids, n_liked = flatten_list_column(meetings, "liked")
    requested_bundles = np.split(
        find_indices(ids, requested_ids), np.cumsum(n_requested)[:-1]
    )
    liked_bundles = np.split(find_indices(ids, liked_ids), np.cumsum(n_liked)[:-1])

    nearest_indices, similarities = [], []
    for requested, liked in zip(requested_bundles, liked_bundles):
        cosines = matrix[requested] @ matrix[liked].T
        cosines[requested[:, None] == liked] = -np.inf
        # Bundles are sorted by id, so argmax breaks ties in favor of the smallest id.
        best = cosines.round(SIMILARITY_DECIMALS).argmax(axis=1)
        nearest_indices.append(liked[best])
        similarities.append(cosines[np.arange(len(requested)), best])

    similarity = np.concatenate(similarities)
    user_ids = np.repeat(meetings["user_id"].to_numpy(), n_requested)
    columns = user_ids, requested_ids, ids[np.concatenate(nearest_indices)], similarity
    has_match = similarity > -np.inf
    yield *(column[has_match] for column in columns), similarity[has_match].round(
        SIMILARITY_DECIMALS
    )
