"""Task-local stochastic gradient descent (SGD), where each step depends on earlier updates."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise, repeat

import numpy as np
import pyarrow as pa

from tastegrid.functions.arrow import (
    ArrowData,
    find_indices,
    column_to_numpy,
    to_list_array,
    to_matrix,
)
from tastegrid.settings import Settings

# Dependency levels with fewer steps than this run faster sequentially than vectorized.
_MIN_LEVEL_STEPS = 4


@dataclass
class LiveVectors:
    """Mutable vectors being trained, with an update count for each."""

    id_column: str
    ids: np.ndarray
    matrix: np.ndarray
    n_visits: np.ndarray

    @classmethod
    def of(cls, rows: ArrowData, id_column: str, rank: int) -> "LiveVectors":
        matrix = to_matrix(rows).reshape(-1, rank).copy()
        return cls(
            id_column,
            column_to_numpy(rows, id_column),
            matrix,
            column_to_numpy(rows, "n_visits").copy(),
        )

    def __getitem__(self, index: slice | np.ndarray) -> "LiveVectors":
        return LiveVectors(
            self.id_column, self.ids[index], self.matrix[index], self.n_visits[index]
        )

    def followed_by(self, other: "LiveVectors") -> "LiveVectors":
        pairs = (
            (self.ids, other.ids),
            (self.matrix, other.matrix),
            (self.n_visits, other.n_visits),
        )
        return LiveVectors(self.id_column, *map(np.concatenate, pairs))

    def packed_rows(self, side: str) -> Iterator[tuple]:
        """Return `side, id, n_visits, features` tuples, with the features serialized as bytes."""
        features = map(np.ndarray.tobytes, self.matrix)
        return zip(repeat(side), self.ids.tolist(), self.n_visits.tolist(), features)

    def to_batch(self, schema: pa.Schema) -> pa.RecordBatch:
        """Convert the vectors to a record batch with `schema`, leaving the rating columns null."""
        columns = {field.name: pa.nulls(len(self.ids), field.type) for field in schema}
        columns[self.id_column] = self.ids
        columns.update(n_visits=self.n_visits, features=to_list_array(self.matrix))
        return pa.record_batch(columns, schema=schema)


def run_sgd(
    users: LiveVectors, items: LiveVectors, ratings: ArrowData, settings: Settings
) -> None:
    """Apply one in-place SGD step for each rating that has both vectors, in row order.

    With `e = dot(u, v) - rating` and `s = 2 * step_size * weight`, each step updates both vectors
    simultaneously:

        u -= s * (e * v + reg_user * u)
        v -= s * (e * u + reg_item * v)
    """
    user_rows = find_indices(users.ids, column_to_numpy(ratings, "user_id"))
    item_rows = find_indices(items.ids, column_to_numpy(ratings, "item_id"))
    has_vectors = (user_rows >= 0) & (item_rows >= 0)
    rating_values = column_to_numpy(ratings, "rating")[has_vectors]
    step_sizes = (
        2 * settings.step_size * column_to_numpy(ratings, "weight")[has_vectors]
    )

    # Stack only the referenced user and item vectors into one matrix, so that items absent from
    # the batch add no cost.
    active_users, user_rows, user_counts = _unique_with_counts(user_rows[has_vectors])
    active_items, item_rows, item_counts = _unique_with_counts(item_rows[has_vectors])
    n_users = len(active_users)
    matrix = np.concatenate([users.matrix[active_users], items.matrix[active_items]])
    pairs = np.column_stack([user_rows, item_rows + n_users])
    levels = _dependency_levels(pairs, len(matrix))
    order = np.argsort(levels, kind="stable")
    sorted_columns = pairs[order], rating_values[order], step_sizes[order]
    spans = pairwise(np.cumsum(np.bincount(levels)).tolist())
    reg_params = settings.reg_user, settings.reg_item
    with np.errstate(over="ignore", invalid="ignore"):
        for vectorize, span_group in groupby(
            spans, lambda span: span[1] - span[0] >= _MIN_LEVEL_STEPS
        ):
            starts, ends = zip(*span_group)
            group_columns = (column[starts[0] : ends[-1]] for column in sorted_columns)
            if vectorize:
                _step_by_level(
                    matrix,
                    *group_columns,
                    reg_params,
                    [end - starts[0] for end in ends]
                )
            else:
                _step_sequentially(matrix, *group_columns, reg_params)

    users.matrix[active_users], items.matrix[active_items] = (
        matrix[:n_users],
        matrix[n_users:],
    )
    users.n_visits[active_users] += user_counts
    items.n_visits[active_items] += item_counts


def _dependency_levels(pairs: np.ndarray, n_vectors: int) -> np.ndarray:
    """Assign each step a level one higher than any earlier step on either of its vectors.

    Steps in the same level share no vectors and depend only on lower levels.
    """
    last_level, levels = [0] * n_vectors, []
    for u, v in zip(*pairs.T.tolist()):
        user_level = last_level[u]
        item_level = last_level[v]
        last_level[u] = last_level[v] = level = (
            user_level if user_level > item_level else item_level
        ) + 1
        levels.append(level)
    return np.array(levels, np.int64)


def _step_by_level(
    matrix: np.ndarray,
    pairs: np.ndarray,
    ratings: np.ndarray,
    step_sizes: np.ndarray,
    reg_params: tuple[float, float],
    level_ends: list[int],
) -> None:
    """Apply the SGD steps of each dependency level as one batched matrix multiplication.

    Each step multiplies its user and item vectors by a 2 x 2 update matrix.
    """
    update_matrices = np.empty((len(pairs), 2, 2))
    update_matrices[:, [0, 1], [0, 1]] = 1 - np.outer(step_sizes, reg_params)
    off_diagonals = update_matrices.reshape(-1, 4)[:, 1:3].T
    for start, end in pairwise([0, *level_ends]):
        rows = pairs[start:end]
        vector_pairs = matrix.take(rows, axis=0)
        residuals = ratings[start:end] - np.vecdot(
            vector_pairs[:, 0], vector_pairs[:, 1]
        )
        off_diagonals[:, start:end] = step_sizes[start:end] * residuals
        matrix[rows] = update_matrices[start:end] @ vector_pairs


def _step_sequentially(
    matrix: np.ndarray,
    pairs: np.ndarray,
    ratings: np.ndarray,
    step_sizes: np.ndarray,
    reg_params: tuple[float, float],
) -> None:
    """Apply SGD steps one at a time, for dependency chains such as those of a hot item.

    A strided slice gives a view of rows (u, v), so the pair is updated in place.
    """
    update_matrix = np.empty((2, 2))
    entries = memoryview(update_matrix.reshape(4))
    for u, v, rating, step_size in zip(
        *pairs.T.tolist(), ratings.tolist(), step_sizes.tolist()
    ):
        entries[0] = 1 - step_size * reg_params[0]
        entries[1] = entries[2] = step_size * (rating - float(matrix[u].dot(matrix[v])))
        entries[3] = 1 - step_size * reg_params[1]
        vector_pair = matrix[u : v + 1 : v - u]
        vector_pair[...] = update_matrix.dot(vector_pair)


def _unique_with_counts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.unique(rows, return_inverse=True, return_counts=True)


def train_sorted(
    batches: Iterator[pa.RecordBatch], settings: Settings, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Train on a sorted stream of rows and yield every vector in it, whether updated or not.

    The stream starts with the item vectors (null `user_id`). Then, for each user, it contains the
    user's vector (null `item_id`) followed by that user's ratings. Only the item vectors and one
    batch are held in memory.
    """
    item_batches = []
    for batch in batches:
        n_items = batch["user_id"].null_count
        item_batches.append(batch[:n_items])
        if n_items < len(batch):
            batches = chain([batch[n_items:]], batches)
            break
    if not item_batches:
        return

    items = LiveVectors.of(
        pa.Table.from_batches(item_batches), "item_id", settings.rank
    )
    pending_user = LiveVectors.of(schema.empty_table(), "user_id", settings.rank)
    for batch in batches:
        batch_users = LiveVectors.of(
            batch.filter(batch["item_id"].is_null()), "user_id", settings.rank
        )
        users = pending_user.followed_by(batch_users)
        run_sgd(users, items, batch.filter(batch["item_id"].is_valid()), settings)
        # Carry over the last user, whose ratings may continue in the next batch.
        yield users[:-1].to_batch(schema)
        pending_user = users[-1:]
    yield pending_user.to_batch(schema)
    yield items.to_batch(schema)
