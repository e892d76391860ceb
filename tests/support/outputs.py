"""Checks for job side outputs. Each check is named after the job it validates."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastegrid.sources.models import SKIPPED_RATINGS, load_model
from tastegrid.sources.output import Output
from tests.support import brute_force
from tests.support.brute_force import InputTables
from tests.support.compare import assert_rows_equal
from tests.support.spark import collect_rows


def _read_table(output: Output, name: str):
    return output.spark.read.parquet(output.path(name))


def _assert_invalid_ratings_quarantined(data: InputTables, quarantined_df) -> None:
    invalid = [
        row[:4]
        for row in data.rows("rating_log")
        if None in row[2:5] or min(row[2:4]) < 0
    ]
    assert_rows_equal(
        quarantined_df.select("seq", "batch_no", "user_id", "item_id"), invalid
    )


def _assert_best_model_saved(data: InputTables, output: Output, rows) -> None:
    ((*_, n_scored, rmse, _),) = [row for row in rows if row[-1]]
    factor_rows = collect_rows(load_model(output.store("model").current()).factors)
    vectors = {(side, key): np.array(features) for side, key, features in factor_rows}
    assert brute_force.rmse(vectors, data.rows("eval_ratings")) == pytest.approx(
        (n_scored, rmse)
    )


def rating_log_audit(data: InputTables, output: Output, rows) -> None:
    _assert_invalid_ratings_quarantined(data, _read_table(output, "invalid"))


def train_on_stream(data: InputTables, output: Output, rows) -> None:
    _assert_invalid_ratings_quarantined(
        data, output.store("model").read_log(SKIPPED_RATINGS)
    )


def train_with_early_stopping(data: InputTables, output: Output, rows) -> None:
    _assert_best_model_saved(data, output, rows)


def tune_rank_and_step(data: InputTables, output: Output, rows) -> None:
    _assert_best_model_saved(data, output, rows)


def export_factors(data: InputTables, output: Output, rows) -> None:
    tables = {"u": "user_factors", "v": "item_factors"}
    keys = {(side, key) for side, name in tables.items() for key, _ in data.rows(name)}
    assert_rows_equal(
        _read_table(output, "damaged").select("side", "id"), keys - data.saved().keys()
    )


def cross_validate_model(data: InputTables, output: Output, rows) -> None:
    squared_errors = defaultdict(list)
    for row in _read_table(output, "predictions").collect():
        squared_errors[row.fold].append((row.rating - row.prediction) ** 2)
    expected = [
        (fold, len(errors), math.sqrt(np.mean(errors)))
        for fold, errors in squared_errors.items()
    ]
    assert sum(map(len, squared_errors.values())) == len(rows)
    assert_rows_equal(_read_table(output, "fold_errors"), expected)


def segment_users(data: InputTables, output: Output, rows) -> None:
    factors = data.saved()
    sizes = Counter()
    vector_sums = Counter()
    for user, segment, _ in rows:
        sizes[segment] += 1
        vector_sums[segment] += factors["u", user] / np.linalg.norm(factors["u", user])
    expected = [
        (segment, size, vector_sums[segment] / size) for segment, size in sizes.items()
    ]
    assert_rows_equal(_read_table(output, "segments"), expected)
