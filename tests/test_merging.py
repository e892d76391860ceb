"""Tests for upserting a batch into stored ratings and returning the previous values."""

import math

import numpy as np
import pytest

from tastegrid.scaling.aggregates import deduplicate_by_key
from tastegrid.scaling.merging import merge_with_previous
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.schemas import ARRIVAL_ORDER, PAIR_KEY
from tastegrid.sources.models import merge_ratings
from tastegrid.sources.store import Store
from tastegrid.streaming.matrix import ItemRatingTracker
from tests.support.compare import assert_rows_equal
from tests.support.spark import create_rating_log, collect_rows, measure_shuffle_bytes


def test_merge_shuffles_few_bytes_per_stored_rating(spark, tmp_path):
    n_stored = 200_000
    store = Store(spark, str(tmp_path))
    columns = (
        "id DIV 100 user_id",
        "id % 100 item_id",
        "id seq",
        "double(id % 5 + 1) rating",
    )
    merge_ratings(store, spark.range(n_stored).selectExpr(*columns, "0 batch_no"))
    batch_df = spark.range(100).selectExpr(*columns, "1 batch_no")
    assert (
        measure_shuffle_bytes(
            spark, lambda: ItemRatingTracker(store).apply(batch_df, 1)
        )
        < 6 * n_stored
    )


@pytest.mark.usefixtures("tight_limits")
def test_merge_selects_latest_row_using_spark_ordering(spark):
    rng = np.random.default_rng(0)
    users = [None, 2**60, 2**60 + 1, *range(30)]
    ratings = [None, math.nan, math.inf, -1.0, 2.0]
    choices = users, [None, 1, 2, 3], [None, 0], [None, -1], ratings
    rows = [
        [values[rng.integers(len(values))] for values in choices] for _ in range(600)
    ]
    stored_df = deduplicate_by_key(
        create_rating_log(spark, *rows[:200]), PAIR_KEY, ARRIVAL_ORDER
    )
    incoming_df = create_rating_log(spark, *rows[200:])
    previous = {row[:2]: row[4] for row in collect_rows(stored_df)}
    incoming_keys = {tuple(r[:2]) for r in rows[200:]}
    expected = [
        (
            (*row, 1, previous.get(row[:2]))
            if row[:2] in incoming_keys
            else (*row, 0, None)
        )
        for row in collect_rows(
            deduplicate_by_key(create_rating_log(spark, *rows), PAIR_KEY, ARRIVAL_ORDER)
        )
    ]
    partition_expr = "pmod(hash(item_id), 2)"
    merged_df = merge_with_previous(
        stored_df, incoming_df, PAIR_KEY, ARRIVAL_ORDER, "rating", partition_expr
    )
    assert sorted(map(repr, collect_rows(merged_df))) == sorted(map(repr, expected))


def test_merge_prefers_incoming_row_without_ordering_columns(spark):
    stored_df, incoming_df = (
        create_small_dataframe(spark, [(1, n)], "key INT, n INT") for n in (9, 2)
    )
    assert_rows_equal(
        merge_with_previous(stored_df, incoming_df, ["key"], [], "n", "0"),
        [(1, 2, 1, 9)],
    )
