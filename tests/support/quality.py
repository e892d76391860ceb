"""Invariant checks for jobs whose exact output is unspecified.

Each check is named after its job, takes `InputTables` and the job's rows, and asserts invariants
that hold for any input. Where achievable quality depends on the data, it returns a quality metric.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.brute_force import InputTables, is_finite, is_observed, score


def _to_matrix(vectors: dict, side: str) -> tuple[list[int], np.ndarray]:
    ids = sorted(key for vector_side, key in vectors if vector_side == side)
    return ids, np.array([vectors[side, key] for key in ids])


def _normalize_user_vectors(data: InputTables) -> dict:
    user_vectors = {
        key: v for key, v in data.saved().items() if key[0] == "u" and v.any()
    }
    return {
        key: vector / np.linalg.norm(vector) for key, vector in user_vectors.items()
    }


def _group_ranked_lists(rows) -> dict[int, list[tuple]]:
    rankings = defaultdict(list)
    for user, rank, candidate, value, *_ in sorted(rows):
        assert rank == len(rankings[user]) + 1
        assert not rankings[user] or (-rankings[user][-1][1], rankings[user][-1][0]) < (
            -value,
            candidate,
        )
        rankings[user].append((candidate, value))
    return rankings


def _compute_recall(rows, true_scores) -> float:
    """Return recall@10: the fraction of rows that reach their user's true tenth-best score."""
    rankings = _group_ranked_lists(rows)
    n_hits = 0
    n_rows = 0
    for user, scores in true_scores:
        retrieved = dict(rankings[user])
        assert len(retrieved) == len(rankings[user]) == min(10, len(scores))
        assert retrieved == pytest.approx(
            {candidate: scores[candidate] for candidate in retrieved}, abs=1e-9
        )
        threshold = min(sorted(scores.values())[-10:], default=0) - 1e-9
        n_hits += sum(value >= threshold for value in retrieved.values())
        n_rows += len(retrieved)
    assert n_rows == len(rows)
    return n_hits / n_rows if n_rows else 1.0


def approx_top_items(data: InputTables, rows) -> float:
    factors, ratings = data.saved(), data.observed()
    items, matrix = _to_matrix(factors, "v")

    def score_candidates(user):
        scores = zip(items, (matrix.reshape(-1, 100) @ factors["u", user]).tolist())
        return {item: value for item, value in scores if (user, item) not in ratings}

    recall = _compute_recall(
        rows, ((user, score_candidates(user)) for user in _to_matrix(factors, "u")[0])
    )
    assert recall >= 0.9
    return recall


def approx_similar_users(data: InputTables, rows) -> float:
    users, matrix = _to_matrix(_normalize_user_vectors(data), "u")

    def score_candidates(index):
        similarities = dict(zip(users, (matrix @ matrix[index]).tolist()))
        del similarities[users[index]]
        return similarities

    recall = _compute_recall(
        rows, ((user, score_candidates(index)) for index, user in enumerate(users))
    )
    assert recall >= 0.8
    return recall


def approx_error_quantiles(data: InputTables, rows) -> None:
    factors, errors = data.saved(), defaultdict(list)
    for batch_no, _, user, item, rating in data.log:
        if (
            is_observed(rating)
            and (prediction := score(factors, user, item)) is not None
        ):
            errors[batch_no].append(abs(rating - prediction))
    assert {row[0]: row[1] for row in rows} == {
        n: len(batch_errors) for n, batch_errors in errors.items()
    }
    for batch_no, n, *estimates in rows:
        sorted_errors = sorted(errors[batch_no])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            low = sorted_errors[max(math.floor((quantile - 0.005) * n), 1) - 1]
            high = sorted_errors[min(math.ceil((quantile + 0.005) * n) + 1, n) - 1]
            assert low - 1e-9 <= estimate <= high + 1e-9


def approx_matrix_growth(data: InputTables, rows) -> None:
    assert sorted(row[0] for row in rows) == data.batch_nos
    for batch_no, n_rows, *estimates in rows:
        pairs = [row[2:4] for row in data.log if row[0] <= batch_no]
        exact_counts = [
            len({p[0] for p in pairs}),
            len({p[1] for p in pairs}),
            len(set(pairs)),
        ]
        assert n_rows == len(pairs)
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def compress_model(data: InputTables, rows) -> None:
    factors = data.saved()
    compressed = {(side, key): features for side, key, features in rows}
    assert len(rows) == len(factors) and compressed.keys() == factors.keys()
    assert all(
        len(vector) == 10 and np.isfinite(vector).all()
        for vector in compressed.values()
    )
    if len({side for side, _ in factors}) == 2:
        before, after = (
            _to_matrix(v, "u")[1] @ _to_matrix(v, "v")[1].T
            for v in (factors, compressed)
        )
        optimal_error = np.linalg.norm(np.linalg.svd(before, compute_uv=False)[10:])
        assert np.linalg.norm(after - before) <= optimal_error + 1e-6 * math.sqrt(
            before.size
        )


def export_factors(data: InputTables, rows) -> None:
    factors = data.saved()
    assert sorted(row[:3] for row in rows) == [
        (*k, n) for n, k in enumerate(sorted(factors), 1)
    ]
    for side, key, _, text, features in rows:
        label, values = text.split(":     ")
        assert label == str(key)
        assert (
            features
            == list(map(float, values.split(",")))
            == factors[side, key].tolist()
        )


def segment_users(data: InputTables, rows) -> float | None:
    """Return the within-cluster sum of squares as a fraction of the total sum of squares."""
    users, matrix = _to_matrix(_normalize_user_vectors(data), "u")
    assert sorted(row[0] for row in rows) == users
    if not users:
        return None
    labels, distances = (np.array(column) for column in list(zip(*sorted(rows)))[1:])
    n_distinct = len(np.unique(matrix, axis=0))
    assert set(labels) == set(range(min(8, n_distinct)))
    assert len(np.unique(np.column_stack([matrix, labels]), axis=0)) == n_distinct
    centroids = np.array(
        [matrix[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(users)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.min(axis=1) >= distances - 1e-9) >= 0.95
    return (distances**2).sum() / max(
        ((matrix - matrix.mean(axis=0)) ** 2).sum(), 1e-300
    )


def fit_and_predict_heldout(data: InputTables, rows) -> float | None:
    """Return the RMSE relative to a baseline that predicts the mean rating."""
    held_out = [
        r for r in data.rows("eval_ratings") if None not in r[:2] and min(r[:2]) >= 0
    ]
    assert sorted(row[:2] for row in rows) == sorted({row[:2] for row in held_out})
    assert all(1 <= row[2] <= 5 for row in rows)
    predictions = {row[:2]: row[2] for row in rows}
    ratings = list(data.observed().values())
    scored = np.array(
        [(row[2], predictions[row[:2]]) for row in held_out if is_finite(row[2])]
    )
    if not len(scored) or not ratings:
        return None
    actual, predicted = scored.T
    return np.linalg.norm(actual - predicted) / np.linalg.norm(
        actual - np.mean(ratings)
    )


def cross_validate_model(data: InputTables, rows) -> float | None:
    """Return the RMSE normalized by the standard deviation of the ratings."""
    expected = [
        (u, i, (u + i) % 3, rating) for (u, i), rating in data.observed().items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(1 <= row[4] <= 5 for row in rows)
    if not rows:
        return None
    actual, predicted = np.array([row[3:] for row in rows]).T
    return math.sqrt(np.mean((actual - predicted) ** 2)) / actual.std()


def learn_item_ranking(data: InputTables, rows) -> float:
    """Return the lift in hits over a popularity baseline that recommends the most liked items."""
    ratings = data.observed()
    rankings = _group_ranked_lists(rows)
    liked = {
        row[:2]
        for row in data.rows("eval_ratings")
        if is_finite(row[2]) and row[2] >= 4
    }
    like_counts = Counter(item for (_, item), rating in ratings.items() if rating >= 4)
    popular = sorted(
        {item for _, item in ratings}, key=lambda item: (-like_counts[item], item)
    )
    n_rated = Counter(user for user, _ in ratings)
    catalog = set(popular)
    baseline_hits = 0
    assert rankings.keys() <= n_rated.keys()
    for user, count in n_rated.items():
        recommended = {item for item, _ in rankings[user]}
        assert len(recommended) == len(rankings[user]) == min(10, len(catalog) - count)
        assert recommended <= catalog and not any(
            (user, item) in ratings for item in recommended
        )
        baseline = [
            item for item in popular[: count + 10] if (user, item) not in ratings
        ][:10]
        baseline_hits += sum((user, item) in liked for item in baseline)
    assert all(
        math.isfinite(row[3]) and row[4] == ((row[0], row[2]) in liked) for row in rows
    )
    return sum(row[4] for row in rows) / max(baseline_hits, 1)


def check_sharded_epoch_rmse(data: InputTables, rows) -> None:
    (actual,), (expected,) = rows, brute_force.sgd_epoch_rmse(data)
    assert actual[:4] == pytest.approx(expected[:4])
    assert actual[4] is None if expected[4] is None else actual[4] <= 1.1 * expected[4]


def check_serve_while_training(data: InputTables, rows) -> None:
    models = brute_force.versions(data, {})
    assert sorted(row[:4] for row in rows) == sorted(
        row[:4] for row in data.rows("query_log")
    )
    for _, batch_no, user, item, version, model_batch, prediction in rows:
        min_model_batch = max((n for n in models if n <= batch_no), default=None)
        assert min_model_batch is None or model_batch >= min_model_batch
        assert model_batch == (None if version is None else data.batch_nos[version])
        assert prediction == pytest.approx(
            score(models.get(model_batch, {}), user, item)
        )
