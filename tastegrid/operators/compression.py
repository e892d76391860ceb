"""Model compression: reduce the rank of the factors with minimal change to the scores."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.functions.arrow import to_list_array, to_matrix
from tastegrid.model import Model, union_sides
from tastegrid.scaling.aggregates import sum_vectors
from tastegrid.scaling.cells import map_batches

# Singular values below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-12


def compress(model: Model, rank: int) -> Model:
    """Return the model of the given rank that best approximates the scores of all user-item pairs.

    This is the truncated SVD of the score matrix U V'. That matrix is never materialized: it has
    the same singular values as the small matrix A B, where A and B are the square roots of the
    Gram matrices U'U and V'V.
    """
    old_rank = model.settings.rank
    if not 0 < rank <= old_rank:
        raise ValueError(f"rank must be between 1 and {old_rank}, not {rank}")
    grams = _gram_matrices(model)
    user_sqrt, item_sqrt = (
        _matrix_sqrt(grams.get(side, np.eye(old_rank))) for side in "uv"
    )
    left, singular_values, right = np.linalg.svd(user_sqrt @ item_sqrt)
    scale = np.zeros(rank)
    significant = singular_values[:rank] > _EPSILON * singular_values[0]
    scale[significant] = singular_values[:rank][significant] ** -0.5
    users = _project(model.users, item_sqrt @ right[:rank].T * scale)
    items = _project(model.items, user_sqrt @ left[:, :rank] * scale)
    return Model(
        union_sides(users, items), replace(model.settings, rank=rank), model.ratings
    )


def _gram_matrices(model: Model) -> dict[str, np.ndarray]:
    def compute_partial_grams(vectors: DataFrame) -> DataFrame:
        return map_batches(
            vectors.select("features"),
            _partial_gram_matrix,
            "n BIGINT, gram ARRAY<DOUBLE>",
        )

    partial_sums = union_sides(
        compute_partial_grams(model.users), compute_partial_grams(model.items)
    )
    gram_rows = sum_vectors(partial_sums, ["side"], "gram", "n").collect()
    return {
        row.side: np.reshape(row.gram, (model.settings.rank, -1)) for row in gram_rows
    }


def _partial_gram_matrix(batch: pa.RecordBatch) -> Iterator[tuple]:
    matrix = to_matrix(batch)
    yield [len(matrix)], to_list_array((matrix.T @ matrix).reshape(1, -1))


def _matrix_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    return eigenvectors * np.sqrt(eigenvalues.clip(min=0)) @ eigenvectors.T


def _project(vectors: DataFrame, projection: np.ndarray) -> DataFrame:
    kernel = partial(_project_batch, projection=projection)
    return map_batches(vectors, kernel, "id BIGINT, features ARRAY<DOUBLE>")


def _project_batch(batch: pa.RecordBatch, projection: np.ndarray) -> Iterator[tuple]:
    yield batch["id"], to_list_array(to_matrix(batch) @ projection)
