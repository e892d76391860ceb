"""Reference implementations of the iterative jobs, computed one rating at a time without Spark.

Each one is named after its job, takes `InputTables` and returns the job's expected rows.
"""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache, cached_property
from itertools import product

import numpy as np
import pyarrow.parquet as pq

from tests.support.spark import arrow_to_rows

Ratings = dict[tuple[int, int], float]
Vectors = dict[tuple[str, int], np.ndarray]


class InputTables:
    """Reads the Parquet input tables in a directory as lists of tuples."""

    def __init__(self, folder: str, log_name: str = "rating_log") -> None:
        self.folder = folder
        self.log_name = log_name

    def rows(self, table_name: str) -> list[tuple]:
        return arrow_to_rows(pq.read_table(f"{self.folder}/{table_name}.parquet"))

    @cached_property
    def batch_nos(self) -> list[int]:
        return sorted({row[1] for row in self.rows(self.log_name)})

    @cached_property
    def log(self) -> list[tuple]:
        """Valid `(batch_no, seq, user, item, rating)` rows in arrival order."""
        valid_rows = [
            (batch_no, seq, user, item, rating)
            for seq, batch_no, user, item, rating, *_ in self.rows(self.log_name)
            if None not in (user, item, rating) and min(user, item) >= 0
        ]
        return sorted(
            valid_rows, key=lambda row: (*row[:2], math.isnan(row[4]), row[4])
        )

    def observed(self, first: float = -math.inf, last: float = math.inf) -> Ratings:
        latest = {
            (u, i): r for batch_no, _, u, i, r in self.log if first <= batch_no <= last
        }
        return {pair: rating for pair, rating in latest.items() if is_observed(rating)}

    def saved(self) -> Vectors:
        return {
            (side, key): np.array(features)
            for side, table in (("u", "user_factors"), ("v", "item_factors"))
            for key, features in self.rows(table)
            if len(features or []) == 100 and all(map(is_finite, features))
        }


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_observed(rating: float) -> bool:
    return is_finite(rating) and abs(rating) >= 1


@cache
def seeded(side: str, key: int, rank: int = 100) -> np.ndarray:
    digests = (
        hashlib.md5(f"42:{side}:{key}:{k}".encode()).hexdigest() for k in range(rank)
    )
    return np.array([int(digest[:8], 16) / 2**32 for digest in digests])


def init_missing_vectors(vectors: Vectors, pairs, rank: int = 100) -> Vectors:
    for pair in pairs:
        for key in zip("uv", pair):
            vectors.setdefault(key, seeded(*key, rank))
    return vectors


def run_pass(
    vectors: Vectors,
    ratings: Ratings,
    step=0.02,
    regs=(1e-4, 1e-4),
    blocks=10,
    weights=None,
) -> Counter:
    update_counts = Counter()
    for user, item in sorted(
        ratings, key=lambda p: ((p[1] // 10 - p[0] // 10) % blocks, p)
    ):
        if ("u", user) in vectors and ("v", item) in vectors:
            u, v = vectors["u", user], vectors["v", item]
            error = u @ v - ratings[user, item]
            step_size = step * (weights[user, item] if weights else 1)
            vectors["u", user] = u - step_size * (error * v + regs[0] * u)
            vectors["v", item] = v - step_size * (error * u + regs[1] * v)
            update_counts.update([("u", user), ("v", item)])
    return update_counts


def score(vectors: Vectors, user, item) -> float | None:
    has_vectors = ("u", user) in vectors and ("v", item) in vectors
    return float(vectors["u", user] @ vectors["v", item]) if has_vectors else None


def rmse(vectors: Vectors, triples) -> tuple[int, float | None]:
    scored = [(r, score(vectors, u, i)) for u, i, r in triples if is_finite(r)]
    errors = [
        rating - prediction for rating, prediction in scored if prediction is not None
    ]
    return len(errors), math.sqrt(np.mean(np.square(errors))) if errors else None


def to_triples(ratings: Ratings) -> list[tuple]:
    return [(*pair, rating) for pair, rating in ratings.items()]


def to_vector_rows(vectors: Vectors) -> list[tuple]:
    return [(*key, vector) for key, vector in vectors.items()]


def versions(tables: InputTables, start: Vectors) -> dict[int, Vectors]:
    """Return a model snapshot after each batch of online training, keyed by batch number."""
    vectors, snapshots = dict(start), {}
    for batch_no in tables.batch_nos:
        ratings = tables.observed(last=batch_no)
        run_pass(init_missing_vectors(vectors, ratings), ratings)
        snapshots[batch_no] = dict(vectors)
    return snapshots


def _train_from_saved_model(
    tables: InputTables, ratings: Ratings, passes: int = 1
) -> list[tuple]:
    vectors = tables.saved()
    update_counts = sum((run_pass(vectors, ratings) for _ in range(passes)), Counter())
    return [(*key, update_counts[key], vector) for key, vector in vectors.items()]


def sgd_stratum(tables: InputTables):
    ratings = {
        (u, i): r
        for (u, i), r in tables.observed().items()
        if (i // 10 - u // 10) % 10 == 0
    }
    return _train_from_saved_model(tables, ratings)


def refine_model(tables: InputTables):
    return _train_from_saved_model(tables, tables.observed(), passes=2)


def retrain_selected_tiles(tables: InputTables):
    selected_tiles = set(tables.rows("tile_picks"))
    ratings = {
        (u, i): r
        for (u, i), r in tables.observed().items()
        if (u // 10, i // 10) in selected_tiles
    }
    return _train_from_saved_model(tables, ratings)


def _count_users_and_items(vectors: Vectors) -> tuple[int, int]:
    side_counts = Counter(side for side, _ in vectors)
    return side_counts["u"], side_counts["v"]


def sgd_epoch_rmse(tables: InputTables):
    ratings = tables.observed()
    vectors = init_missing_vectors({}, ratings)
    n_scored, initial_rmse = rmse(vectors, to_triples(ratings))
    run_pass(vectors, ratings)
    return [
        (
            n_scored,
            *_count_users_and_items(vectors),
            initial_rmse,
            rmse(vectors, to_triples(ratings))[1],
        )
    ]


def partial_fit(tables: InputTables):
    ratings = tables.observed()
    saved_vectors = tables.saved()
    vectors = init_missing_vectors(dict(saved_vectors), ratings)
    run_pass(vectors, ratings)
    return [(*key, key not in saved_vectors, vector) for key, vector in vectors.items()]


def train_with_early_stopping(tables: InputTables):
    vectors = tables.saved()
    ratings = tables.observed()
    eval_ratings = tables.rows("eval_ratings")
    curve = [rmse(vectors, eval_ratings)]
    while len(curve) <= 20:
        run_pass(vectors, ratings)
        curve.append(rmse(vectors, eval_ratings))
        if curve[-1][1] is None or not curve[-1][1] < 0.99 * curve[-2][1]:
            break
    best_epoch = curve.index(min(curve))
    return [
        (epoch, *metrics, epoch == best_epoch) for epoch, metrics in enumerate(curve)
    ]


def tune_rank_and_step(tables: InputTables):
    ratings, results = tables.observed(), []
    for rank, step_milli in product([10, 100], [5, 10]):
        vectors = init_missing_vectors({}, ratings, rank)
        for _ in range(2):
            run_pass(vectors, ratings, step=2 * step_milli / 1000)
        results.append((rank, step_milli, *rmse(vectors, tables.rows("eval_ratings"))))
    best_result = min(results, key=lambda result: result[3] or 0)
    return [(*result, result == best_result) for result in results]


def train_on_stream(tables: InputTables):
    return to_vector_rows([{}, *versions(tables, {}).values()][-1])


def resume_training(tables: InputTables):
    return [
        (
            batch_no,
            *_count_users_and_items(vectors),
            *rmse(vectors, to_triples(tables.observed(last=batch_no))),
        )
        for batch_no, vectors in versions(tables, tables.saved()).items()
    ]


def learning_curve(tables: InputTables):
    eval_ratings = tables.rows("eval_ratings")
    return [
        (n, *rmse(vectors, eval_ratings))
        for n, vectors in versions(tables, {}).items()
        if n > 3
    ]


def stream_test_then_train(tables: InputTables):
    rows = []
    for batch_no, previous_model in zip(
        tables.batch_nos, [{}, *versions(tables, {}).values()]
    ):
        batch_ratings = [
            row[2:] for row in tables.log if row[0] == batch_no and is_observed(row[4])
        ]
        rows.append(
            (batch_no, len(batch_ratings), *rmse(previous_model, batch_ratings))
        )
    return rows


def stream_train_new_only(tables: InputTables):
    vectors = tables.saved()
    for batch_no in tables.batch_nos:
        ratings = tables.observed(batch_no, batch_no)
        run_pass(init_missing_vectors(vectors, ratings), ratings)
    return to_vector_rows(vectors)


def stream_train_with_forgetting(
    tables: InputTables, decay: float = 0.7, unit: str = "batches"
):
    vectors, arrival_time, arrival_batch, current_time, rows = {}, {}, {}, 0, []
    for batch_no in tables.batch_nos:
        pairs = [row[2:4] for row in tables.log if row[0] == batch_no]
        current_time += 1 if unit == "batches" else len(pairs)
        arrival_time.update(dict.fromkeys(pairs, current_time))
        arrival_batch.update(dict.fromkeys(pairs, batch_no))
        ratings = tables.observed(last=batch_no)
        weights = {
            pair: decay ** (current_time - arrival_time[pair]) for pair in ratings
        }
        run_pass(init_missing_vectors(vectors, ratings), ratings, weights=weights)

        total_weight = float(sum(weights.values()))
        weighted_sse = sum(
            weights[p] * (r - score(vectors, *p)) ** 2 for p, r in ratings.items()
        )
        batch_ratings = [
            row for row in to_triples(ratings) if arrival_batch[row[:2]] == batch_no
        ]
        older_ratings = [
            row for row in to_triples(ratings) if arrival_batch[row[:2]] < batch_no
        ]
        weighted_rmse = math.sqrt(weighted_sse / total_weight) if total_weight else None
        errors = (
            weighted_rmse,
            rmse(vectors, batch_ratings)[1],
            rmse(vectors, older_ratings)[1],
        )
        rows.append((batch_no, len(ratings), total_weight, *errors))
    return rows


def train_and_predict_streams(tables: InputTables):
    models, rows = versions(tables, {}), []
    for query_id, batch_no, user, item, _ in tables.rows("query_log"):
        model_batch = max((n for n in models if n <= batch_no), default=None)
        rows.append(
            (query_id, model_batch, score(models.get(model_batch, {}), user, item))
        )
    return rows


def parse_rating(line: str) -> tuple | None:
    fields = line.removeprefix("\ufeff").removesuffix("\r").rstrip("\t").split("\t")
    if len(fields) < 3 or not all(
        re.fullmatch(r"[+-]?[0-9]{1,18}", field) for field in fields
    ):
        return None
    user, item, rating = map(int, fields[:3])
    return (user - 1, item - 1, float(rating)) if min(user, item) >= 1 else None


def train_from_rating_files(tables: InputTables):
    lines = sorted(
        tables.rows("rating_lines"), key=lambda row: (row[0].encode(), row[1])
    )
    parsed = [
        (8 * index // len(lines), parse_rating(row[2]))
        for index, row in enumerate(lines)
    ]
    valid_ratings = [triple for _, triple in parsed if triple]
    vectors = init_missing_vectors({}, [triple[:2] for triple in valid_ratings])
    latest_ratings = {}
    rows = []
    for batch_no in range(8):
        latest_ratings.update(
            {triple[:2]: triple[2] for n, triple in parsed if triple and n == batch_no}
        )
        run_pass(
            vectors, {pair: rating for pair, rating in latest_ratings.items() if rating}
        )
        rows.append((batch_no, *rmse(vectors, valid_ratings)))
    return rows[4:]


def stream_adapt_users(tables: InputTables):
    vectors, step_counts = tables.saved(), Counter()
    valid_rows = [
        row for row in tables.log if is_observed(row[4]) and ("v", row[3]) in vectors
    ]
    for _, _, user, item, rating in sorted(valid_rows):
        u = vectors.get(("u", user), seeded("u", user))
        v = vectors["v", item]
        vectors["u", user] = u - 0.02 * ((u @ v - rating) * v + 1e-4 * u)
        step_counts[user] += 1
    return [
        (user, n_steps, vectors["u", user]) for user, n_steps in step_counts.items()
    ]


def solve_ridge(ratings: Ratings, side: str, fixed: Vectors) -> dict[tuple, tuple]:
    """Fit a ridge regression for each id on `side`, holding the other side's vectors fixed.

    Return `{(side, id): (n_ratings, vector)}`, omitting ids with no rating against a fixed vector.
    """
    samples_by_key = defaultdict(list)
    for pair, rating in ratings.items():
        target_key, other_key = sorted(zip("uv", pair), key=lambda key: key[0] != side)
        if other_key in fixed:
            samples_by_key[target_key].append((fixed[other_key], rating))
    fitted = {}
    for key, rows in samples_by_key.items():
        w, y = map(np.array, zip(*rows))
        fitted[key] = len(y), np.linalg.solve(
            w.T @ w + 0.1 * len(y) * np.eye(100), w.T @ y
        )
    return fitted


def fold_in_new_ids(tables: InputTables):
    saved_vectors = tables.saved()
    ratings = tables.observed()
    fitted = solve_ridge(ratings, "u", saved_vectors) | solve_ridge(
        ratings, "v", saved_vectors
    )
    return [(*key, *fit) for key, fit in fitted.items() if key not in saved_vectors]


def alternating_refit(tables: InputTables):
    vectors = tables.saved()
    ratings = {
        pair: r for pair, r in tables.observed().items() if ("v", pair[1]) in vectors
    }
    fitted = {}
    for side in "uv" * 3:
        fitted |= solve_ridge(ratings, side, vectors)
        vectors |= {key: vector for key, (_, vector) in fitted.items()}
    return [(*key, *fit) for key, fit in fitted.items()]


def stream_refresh_recommendations(tables: InputTables):
    saved_vectors = tables.saved()
    ratings = tables.observed()
    rows = []
    items = [key for side, key in saved_vectors if side == "v"]
    item_factors = np.array([saved_vectors["v", item] for item in items])
    for (_, user), (_, vector) in solve_ridge(ratings, "u", saved_vectors).items():
        scores = dict(zip(items, (item_factors @ vector).tolist()))
        unrated_items = (item for item in items if (user, item) not in ratings)
        top_items = sorted(
            unrated_items, key=lambda item: (-round(scores[item], 9), item)
        )[:10]
        rows += [
            (user, position, item, scores[item])
            for position, item in enumerate(top_items, 1)
        ]
    return rows


def fit_bias_baseline(tables: InputTables):
    ratings = tables.observed()
    mean = float(np.mean(list(ratings.values()))) if ratings else None
    ratings_by_key = defaultdict(list)
    bias = defaultdict(float)
    for (user, item), rating in ratings.items():
        ratings_by_key["u", user].append((("v", item), rating))
        ratings_by_key["v", item].append((("u", user), rating))
    for side in "vu" * 10:
        for key, key_ratings in ratings_by_key.items():
            if key[0] == side:
                bias[key] = sum(
                    r - mean - bias[other_key] for other_key, r in key_ratings
                ) / (len(key_ratings) + 5)
    return [
        (*key, len(key_ratings), bias[key], mean)
        for key, key_ratings in ratings_by_key.items()
    ]


def detect_taste_shifts(tables: InputTables) -> list[tuple]:
    def ridge_loss(history) -> float:
        w, y = (np.array([row[column] for row in history]) for column in (1, 2))
        x = np.linalg.solve(w.T @ w + 0.1 * len(y) * np.eye(100), w.T @ y)
        return np.sum((y - w @ x) ** 2) + 0.1 * len(y) * x @ x

    saved_vectors = tables.saved()
    histories = defaultdict(list)
    change_points = []
    latest = {
        (u, i): (batch_no, r)
        for batch_no, _, u, i, r in InputTables(tables.folder, "drift_log").log
    }
    for (user, item), (batch_no, rating) in latest.items():
        if is_observed(rating) and ("v", item) in saved_vectors:
            histories[user].append((batch_no, saved_vectors["v", item], rating))
    for user, history in histories.items():
        candidate_splits = []
        for split_batch in sorted({row[0] for row in history}):
            before = [row for row in history if row[0] < split_batch]
            after = [row for row in history if row[0] >= split_batch]
            if min(len(before), len(after)) >= 10:
                gain = 1 - (ridge_loss(before) + ridge_loss(after)) / ridge_loss(
                    history
                )
                candidate_splits.append(
                    (user, split_batch, len(before), len(after), gain)
                )
        change_points += sorted(candidate_splits, key=lambda row: -round(row[4], 9))[:1]
    return change_points


def allocate_featured_items(tables: InputTables) -> list[tuple]:
    saved_vectors = tables.saved()
    ratings = tables.observed()
    users, items = (
        [key for side, key in saved_vectors if side == target_side]
        for target_side in "uv"
    )
    unrated_pairs = (pair for pair in product(users, items) if pair not in ratings)
    assignments, users_per_item = {}, Counter()
    for neg_score, user, item in sorted(
        (-score(saved_vectors, *pair), *pair) for pair in unrated_pairs
    ):
        if user not in assignments and users_per_item[item] < math.ceil(
            2 * len(users) / len(items)
        ):
            assignments[user] = item, -neg_score
            users_per_item[item] += 1
    return [(user, *assignments.get(user, (None, None))) for user in users]
