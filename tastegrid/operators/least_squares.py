"""Alternating least squares (ALS): solve exactly for one side's vectors with the other side fixed.

Unlike SGD, this does not depend on row order, so it parallelizes across any number of tasks.
The normal equations of an id are sums over its ratings, so a hot id can be split across cells.
Item equations can also be aggregated in their users' cells, which avoids replicating user vectors.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.arrow import (
    chunk_slices,
    find_indices,
    column_to_numpy,
    to_list_array,
    to_matrix,
)
from tastegrid.model import Model, union_sides
from tastegrid.scaling.aggregates import sum_vectors
from tastegrid.scaling.bundles import bundle_rows
from tastegrid.scaling.cells import (
    CellAssignment,
    apply_per_task,
    round_up_to_cores,
    get_group_size_stats,
    primary_cell_sql,
    map_batches,
    assign_groups_to_cells,
    apply_per_cell,
    get_referenced_ids,
)
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import CELL_ROWS, limit, count_required_parts
from tastegrid.scaling.scratch import materialize, materialize_if_large
from tastegrid.scaling.threads import run_concurrently
from tastegrid.schemas import PAIR_KEY
from tastegrid.session import batches_by_rows

FITTED = "id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>"

# Limits for a task that sums normal equations: the maximum number of cells it processes, and the
# maximum number of values it holds in memory per row of cell capacity.
_CELLS_PER_SUM = 32
_NUMBERS_PER_ROW = 100

# Merging the per-task partial sums takes about this many times their size in memory.
_MERGE_COPIES = 8


@dataclass(frozen=True)
class RidgePenalty:
    """The regularization weight on `|x|^2` for an id with n ratings: `fixed + per_rating * n`."""

    per_rating: float = 0.0
    fixed: float = 0.0

    def __post_init__(self) -> None:
        if min(self.per_rating, self.fixed) < 0 or not self.per_rating + self.fixed > 0:
            raise ValueError("a penalty must be positive")

    def weight(self, n_ratings: int | np.ndarray) -> float | np.ndarray:
        return self.fixed + self.per_rating * n_ratings


DEFAULT_PENALTY = RidgePenalty(per_rating=0.1)


@dataclass(frozen=True)
class Layout:
    """Ratings partitioned into cells by the id to fit, and the fixed-side ids each cell needs."""

    packing: CellAssignment
    wanted: DataFrame


@dataclass(frozen=True)
class CrossLayout:
    """Ratings partitioned by the fixed side's id. Each task sums normal equations over its cells.

    Attributes:
        away: `cell, id` for the non-primary cells of each split id.
        n_merges: The number of cells in which the per-task partial sums are merged and solved.
    """

    packing: CellAssignment
    away: DataFrame | None
    n_tasks: int
    n_merges: int


def build_layout(ratings: DataFrame, key: str) -> Layout:
    """Partition materialized ratings for fitting the ids in `key` ("user_id" or "item_id")."""
    (other_key,) = set(PAIR_KEY) - {key}
    rows = ratings.selectExpr(
        f"bigint({key}) AS id", f"{other_key} AS other_id", "rating"
    )
    assignment = assign_groups_to_cells(rows, "id", "other_id")
    return Layout(assignment, get_referenced_ids(assignment.rows, "other_id"))


def build_user_item_layouts(
    ratings: DataFrame, rank: int
) -> tuple[Layout, Layout | CrossLayout]:
    """Build the user and item layouts, materialized for reuse across ALS iterations."""
    spark = ratings.sparkSession

    def materialize_layout(layout: Layout) -> Layout:
        # Every iteration shuffles these bundles, which are smallest when cells are whole and sorted.
        cells = layout.packing.rows.repartitionById(layout.packing.n_cells, "cell")
        dfs = bundle_rows(cells.sortWithinPartitions("id", "other_id")), layout.wanted
        with batches_by_rows(spark):
            rows, referenced_ids = run_concurrently(
                spark, *(partial(materialize, df) for df in dfs)
            )
        return Layout(replace(layout.packing, rows=rows), referenced_ids)

    unbundled = build_layout(ratings, "user_id")
    by_user = materialize_layout(unbundled)
    by_item = _across(by_user, unbundled.packing.rows, rank) or materialize_layout(
        build_layout(ratings, "item_id")
    )
    return by_user, by_item


def _across(layout: Layout, rows: DataFrame, rank: int) -> CrossLayout | None:
    """Build a `CrossLayout` that reuses the materialized layout of `rows` to fit the other side.

    Return None if the partial sums would exceed a task's capacity, or would be no smaller than
    replicating one vector per rating.
    """
    assignment = layout.packing
    spark = layout.wanted.sparkSession
    min_tasks = count_required_parts(assignment.n_cells, _CELLS_PER_SUM)
    n_tasks = min(assignment.n_cells, round_up_to_cores(spark, min_tasks))
    sum_keys = layout.wanted.selectExpr(f"cell % {n_tasks} AS task", "id").distinct()
    n_sums, max_sums_per_task = get_group_size_stats(sum_keys, "task")
    sum_size = rank * (rank + 3) // 2
    capacity = limit(spark, CELL_ROWS) * _NUMBERS_PER_ROW
    if (
        max_sums_per_task * sum_size > capacity
        or n_sums * sum_size >= rows.count() * rank
    ):
        return None
    secondary_cells = None
    if assignment.any_split:
        split_cells = rows.filter("is_split").select("cell", "id")
        secondary_cells = materialize(
            split_cells.filter(
                f"cell != {primary_cell_sql('id', assignment.n_cells)}"
            ).distinct()
        )
    return CrossLayout(
        assignment,
        secondary_cells,
        n_tasks,
        count_required_parts(_MERGE_COPIES * n_sums * sum_size, capacity),
    )


def solve(
    layout: Layout | CrossLayout,
    fixed: DataFrame,
    penalty: RidgePenalty = DEFAULT_PENALTY,
) -> DataFrame:
    """For each id, find the x that minimizes `sum((rating - dot(x, w))^2) + penalty * |x|^2`.

    Args:
        fixed: The other side's vectors w as `id, features`. An optional `offset` column is
            subtracted from each rating first. Ratings with no matching vector are dropped.

    Returns:
        The `FITTED` columns for each id with at least one remaining rating.
    """
    assignment = layout.packing
    offset = "offset" if "offset" in fixed.columns else "0D AS offset"
    fixed = fixed.selectExpr("id", "features", offset)
    if isinstance(layout, CrossLayout):
        return _solve_cross_layout(layout, fixed, penalty)
    results = apply_per_cell(
        partial(_solve_cell, penalty=penalty),
        f"{FITTED}, is_split BOOLEAN",
        assignment.n_cells,
        ratings=assignment.rows,
        fixed=fixed.join(layout.wanted, "id"),
    )
    if not assignment.any_split:
        return results.drop("is_split")
    results = materialize(results)
    equations = sum_vectors(results.filter("is_split"), ["id"], "features", "n_ratings")
    split_solutions = map_batches(
        equations, partial(_solve_summed, penalty=penalty), FITTED
    )
    return results.filter("NOT is_split").drop("is_split").union(split_solutions)


def _solve_cross_layout(
    layout: CrossLayout, fixed: DataFrame, penalty: RidgePenalty
) -> DataFrame:
    cell_vectors = fixed.selectExpr(
        "*", f"{primary_cell_sql('id', layout.packing.n_cells)} AS cell"
    )
    if layout.away is not None:
        cell_vectors = cell_vectors.unionByName(
            fixed.join(F.broadcast(layout.away), "id")
        )
    sum_kernel = partial(_sum_normal_equations, penalty=penalty)
    sums = apply_per_task(
        sum_kernel,
        FITTED,
        layout.n_tasks,
        ratings=layout.packing.rows,
        fixed=cell_vectors,
    )
    key_exprs = (
        "spark_partition_id() AS task",
        f"{primary_cell_sql('id', layout.n_merges)} AS cell",
    )
    merge_kernel = partial(_solve_merged, penalty=penalty)
    return apply_per_cell(
        merge_kernel, FITTED, layout.n_merges, sums=sums.selectExpr("*", *key_exprs)
    )


def _sum_normal_equations(
    cells: Iterable[dict[str, pa.Table]], penalty: RidgePenalty
) -> Iterator[tuple]:
    """Sum the upper triangle of each `other_id`'s normal equations over the given cells."""
    totals, n_ratings = {}, Counter()
    for cell in cells:
        ratings = cell["ratings"].select(["other_id", "id", "rating"])
        swapped = ratings.rename_columns(["id", "other_id", "rating"])
        swapped = swapped.append_column("is_split", pa.repeat(True, len(swapped)))
        for ids, counts, features, _ in _solve_cell(swapped, cell["fixed"], penalty):
            flat = features.flatten().to_numpy().reshape(len(ids), -1)
            partial_sums = flat.take(
                _upper_triangle_indices(math.isqrt(flat.shape[1])), axis=1
            )
            for key, count, partial_sum in zip(
                ids.tolist(), counts.tolist(), partial_sums
            ):
                totals[key] = totals.get(key, 0) + partial_sum
                n_ratings[key] += count
    ids = list(totals)
    for chunk in chunk_slices(len(ids), max(map(len, totals.values()), default=0)):
        chunk_ids = ids[chunk]
        yield chunk_ids, [n_ratings[key] for key in chunk_ids], to_list_array(
            np.stack([*map(totals.pop, chunk_ids)])
        )


def _upper_triangle_indices(rank: int) -> np.ndarray:
    """Return flat indices of the normal equations' upper triangle. The rest follows by symmetry."""
    return np.flatnonzero(np.triu(np.ones((rank, rank + 1))))


def _solve_merged(sums: pa.Table, penalty: RidgePenalty) -> Iterator[tuple]:
    sums = sums.sort_by([("id", "ascending"), ("task", "ascending")])
    ids, starts = np.unique(column_to_numpy(sums, "id"), return_index=True)
    counts = np.add.reduceat(column_to_numpy(sums, "n_ratings"), starts)
    totals = np.add.reduceat(to_matrix(sums), starts)
    rank = (math.isqrt(9 + 8 * totals.shape[1]) - 3) // 2
    flat = np.zeros((len(ids), rank * (rank + 1)))
    flat[:, _upper_triangle_indices(rank)] = totals
    equations = flat.reshape(-1, rank, rank + 1)
    equations[..., :-1] += np.triu(equations[..., :-1], 1).mT
    yield ids, counts, to_list_array(
        _solve_equations(equations, penalty.weight(counts))[..., 0]
    )


def solve_local(ratings: pa.Table, fixed: pa.Table, penalty: RidgePenalty) -> pa.Table:
    """Solve the same problem as `solve` within a single task.

    `ratings` (`id, other_id, rating`) must be non-empty and contain every rating of its ids.
    """
    ratings = ratings.append_column("is_split", pa.repeat(False, len(ratings)))
    fixed = fixed.append_column("offset", pa.repeat(0.0, len(fixed)))
    ids, _, features, _ = zip(*_solve_cell(ratings, fixed, penalty))
    return pa.table({"id": np.concatenate(ids), "features": pa.concat_arrays(features)})


def _solve_cell(
    ratings: pa.Table, fixed: pa.Table, penalty: RidgePenalty
) -> Iterator[tuple]:
    """Yield solutions for a cell's unsplit ids and partial normal equations for its split ids."""
    fixed = fixed.sort_by("id")
    ratings = ratings.sort_by([("id", "ascending"), ("other_id", "ascending")])
    positions = find_indices(
        column_to_numpy(fixed, "id"), column_to_numpy(ratings, "other_id")
    )
    ratings = ratings.filter(positions >= 0)
    positions = positions[positions >= 0]
    matrix = to_matrix(fixed)
    targets = (
        column_to_numpy(ratings, "rating") - column_to_numpy(fixed, "offset")[positions]
    )
    ids, starts, counts = np.unique(
        column_to_numpy(ratings, "id"), return_index=True, return_counts=True
    )
    is_split = column_to_numpy(ratings, "is_split")[starts]

    # Ids with the same rating count have systems of the same shape, so solve them as a batch.
    for n, split in sorted(set(zip(counts.tolist(), is_split.tolist()))):
        group_indices = np.flatnonzero((counts == n) & (is_split == split))
        for chunk in chunk_slices(len(group_indices), n * matrix.shape[1]):
            indices = group_indices[chunk]
            rows = starts[indices, None] + np.arange(n)
            w = matrix[positions[rows]]
            y = targets[rows][..., None]
            result = (
                _normal_equations(w, y)
                if split
                else _solve_ridge(w, y, penalty.weight(n))
            )
            features = to_list_array(result.reshape(len(indices), -1))
            yield ids[indices], counts[indices], features, is_split[indices]


def _normal_equations(w: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the stacked augmented matrices `[W'W | W'y]`."""
    return w.mT @ np.concatenate([w, y], axis=2)


def _solve_equations(
    equations: np.ndarray, reg_weight: float | np.ndarray
) -> np.ndarray:
    ridge = np.multiply.outer(reg_weight, np.eye(equations.shape[1]))
    return np.linalg.solve(equations[..., :-1] + ridge, equations[..., -1:])


def _solve_ridge(w: np.ndarray, y: np.ndarray, reg_weight: float) -> np.ndarray:
    _, n, rank = w.shape
    if n >= rank:
        return _solve_equations(_normal_equations(w, y), reg_weight)
    # The dual form has one unknown per rating, and most ids have far fewer ratings than factors.
    return w.mT @ np.linalg.solve(w @ w.mT + reg_weight * np.eye(n), y)


def _solve_summed(batch: pa.RecordBatch, penalty: RidgePenalty) -> Iterator[tuple]:
    flat = to_matrix(batch)
    rank = int(np.sqrt(flat.shape[1]))
    reg_weights = penalty.weight(column_to_numpy(batch, "n_ratings"))
    solutions = _solve_equations(flat.reshape(-1, rank, rank + 1), reg_weights)
    yield batch["id"], batch["n_ratings"], to_list_array(solutions[..., 0])


def fold_in(
    model: Model, ratings: DataFrame, penalty: RidgePenalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit vectors for new users and items from ratings whose other id is already in the model.

    Returns:
        `side` and the `FITTED` columns. New vectors are never used to fit each other, so the
        result does not depend on order.
    """
    rows = ratings.selectExpr(*PAIR_KEY, "rating")
    rows = lookup_join(
        rows, model.users.selectExpr("id AS user_id", "true AS user_known"), "user_id"
    )
    rows = lookup_join(
        rows, model.items.selectExpr("id AS item_id", "true AS item_known"), "item_id"
    )
    one_side_known = materialize(rows.filter("user_known IS DISTINCT FROM item_known"))
    users = solve(
        build_layout(one_side_known.filter("item_known"), "user_id"),
        model.items,
        penalty,
    )
    items = solve(
        build_layout(one_side_known.filter("user_known"), "item_id"),
        model.users,
        penalty,
    )
    return union_sides(users, items)


def alternating_refit(
    items: DataFrame,
    ratings: DataFrame,
    sweeps: int = 3,
    penalty: RidgePenalty = DEFAULT_PENALTY,
) -> DataFrame:
    """Run `sweeps` ALS iterations (users, then items), starting from the given item vectors.

    Returns:
        `side` and the `FITTED` columns. Only ratings of items with an initial vector are used.
    """
    matched_ratings = lookup_join(
        ratings, items.selectExpr("id AS item_id"), "item_id", "inner"
    )
    return run_als(
        materialize_if_large(matched_ratings),
        items,
        partial(solve, penalty=penalty),
        sweeps,
    )


def run_als(
    ratings: DataFrame,
    items: DataFrame,
    solver: Callable[[Layout | CrossLayout, DataFrame], DataFrame],
    sweeps: int,
) -> DataFrame:
    """Alternately fit users from items and items from users for `sweeps` iterations."""
    if sweeps < 1:
        raise ValueError(f"sweeps must be positive, not {sweeps}")
    rank = items.selectExpr("coalesce(max(size(features)), 0)").first()[0]
    by_user, by_item = build_user_item_layouts(ratings, rank)
    for _ in range(sweeps - 1):
        items = materialize_if_large(solver(by_item, solver(by_user, items)))
    users = materialize(solver(by_user, items))
    return union_sides(users, solver(by_item, users))
