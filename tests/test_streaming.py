"""Tests that failures, restarts and replayed batches do not change streaming results."""

from itertools import count
from unittest.mock import Mock

import numpy as np
import pytest
from tastegrid.operators.evaluation import rmse
from tastegrid.sources.models import FACTORS
from tastegrid.sources.store import Store
from tastegrid.sources.streams import read_query_stream, read_rating_stream
from tastegrid.sources.tables import TableReader
from tastegrid.streaming.backfill import Feed
from tastegrid.streaming.feedback import (
    FEEDBACK,
    RECENT_RATINGS,
    PENDING_REQUESTS,
    FeedbackJoin,
)
from tests.support.compare import assert_rows_equal
from tests.support.jobs import check_result, load
from tests.support.spark import create_rating_log, create_model, collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def tables(spark, awkward_dir):
    return TableReader(spark, awkward_dir)


@pytest.mark.parametrize("leading", ["query_log", "rating_log"])
def test_feedback_join_is_independent_of_stream_arrival_order(
    spark, awkward_dir, tmp_path, tables, store, leading
):
    table_names = "query_log", "rating_log"
    feeds = {
        name: Feed.of_batches(tables[name], str(tmp_path / name))
        for name in table_names
    }
    requests_df = read_query_stream(spark, feeds["query_log"].inbox)
    ratings_df = read_rating_stream(spark, feeds["rating_log"].inbox)
    job = FeedbackJoin(store, tables.saved_model())
    for name in sorted(table_names, key=lambda name: name != leading):
        feeds[name].deliver(through=99)
        job.start_on(requests_df, ratings_df, availableNow=True).awaitTermination()

    assert set(
        collect_rows(store.current().read(PENDING_REQUESTS).select("batch_no"))
    ) == {(6,), (9,)}
    assert store.current().read(RECENT_RATINGS).isEmpty()
    job.close()
    check_result("stream_feedback_join", store.read_log(FEEDBACK), awkward_dir)


def test_feedback_join_replicates_ratings_per_batch_only_for_requested_pairs(
    spark, store
):
    job = FeedbackJoin(store, create_model(spark, {("u", 1): [1.0], ("v", 2): [3.0]}))
    job._first_ratings = Mock(wraps=job._first_ratings)
    ratings_df = create_rating_log(
        spark, *((user, 2, 0, user, 4.0) for user in range(50))
    )
    request_df = create_rating_log(spark, (1, 2, 0, None, None)).selectExpr(
        "*", "true is_request", "8L query_id"
    )
    job.apply(request_df.union(ratings_df.selectExpr("*", "false", "NULL")), 0)
    assert job._first_ratings.call_args.args[0].count() == 1
    assert store.current().read(RECENT_RATINGS).count() == 50
    job.close()
    assert_rows_equal(store.read_log(FEEDBACK), [(8, 3.0, 0, 4.0, 1.0)])
