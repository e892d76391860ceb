import math
import re

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tastegrid.operators.sgd import sgd_stratum
from tastegrid.scaling import limits
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.sources.models import (
    FACTORS,
    RATINGS,
    load_model,
    merge_ratings,
    save_model,
    read_stratified_ratings,
)
from tastegrid.sources.store import Store, Table
from tests.support.compare import assert_rows_equal
from tests.support.jobs import load
from tests.support.spark import (
    get_final_plan,
    create_rating_log,
    create_model,
    collect_rows,
    session_settings,
)

COUNTS_TABLE = Table("counts", "key INT, n INT", key=["key"])
EVENTS_TABLE = Table("events", "key INT, n INT")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "model"))


def counts(spark, *rows):
    return create_small_dataframe(spark, rows, COUNTS_TABLE.schema).coalesce(1)


def test_new_store_is_empty(store):
    assert store.current().number == -1
    assert (
        store.current().read(COUNTS_TABLE).isEmpty()
        and store.read_log(EVENTS_TABLE).isEmpty()
    )


def test_draft_is_visible_only_after_commit(spark, store):
    uncommitted_draft = store.begin()
    uncommitted_draft.replace(COUNTS_TABLE, counts(spark, (1, 1)))
    uncommitted_draft.append(EVENTS_TABLE, counts(spark, (1, 1)))
    assert store.count() == 0

    draft = store.begin()
    draft.meanwhile(draft.append, EVENTS_TABLE, counts(spark, (2, 2)))
    assert draft.commit().read(COUNTS_TABLE).isEmpty()
    assert_rows_equal(store.read_log(EVENTS_TABLE), [(2, 2)])


def test_failed_background_write_aborts_commit(spark, store):
    draft = store.begin()
    failing_df = spark.range(1).selectExpr(
        "1 AS key", "int(raise_error('no space')) AS n"
    )
    draft.meanwhile(draft.append, EVENTS_TABLE, failing_df)
    with pytest.raises(PySparkException, match="no space"):
        draft.commit()
    assert store.count() == 0


def test_second_concurrent_commit_fails(store):
    first_draft = store.begin()
    second_draft = store.begin()
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()


def test_upsert_keeps_latest_row_and_old_versions_remain_readable(spark, store):
    for n in range(5):
        draft = store.begin()
        draft.upsert(COUNTS_TABLE, counts(spark, (n % 3, -n)))
        draft.commit(batch_no=2 * n)
    assert_rows_equal(store.current().read(COUNTS_TABLE), [(0, -3), (1, -4), (2, -2)])
    assert_rows_equal(
        store.current(as_of_batch=7).read(COUNTS_TABLE), [(0, -3), (1, -1), (2, -2)]
    )
    assert Store(spark, store.folder.root).count() == 5


def test_read_log_opens_one_manifest_per_page(spark, store, monkeypatch):
    monkeypatch.setattr("tastegrid.sources.store.LOG_PAGE", 4)
    for n in range(10):
        draft = store.begin()
        draft.append(EVENTS_TABLE, counts(spark, (n, n)))
        draft.commit()
    opened_paths = []
    read_text = store.folder.read_text
    monkeypatch.setattr(
        store.folder,
        "read_text",
        lambda path: opened_paths.append(path) or read_text(path),
    )
    assert_rows_equal(store.read_log(EVENTS_TABLE), [(n, n) for n in range(10)])
    assert len(opened_paths) == 3


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    """Return a store version whose ratings table spans multiple buckets."""
    store = Store(spark, str(tmp_path_factory.mktemp("bucketed")))
    key_exprs = "id DIV 100 AS user_id", "id % 100 AS item_id"
    merge_ratings(
        store,
        spark.range(4000).selectExpr(*key_exprs, "0 batch_no", "id seq", "3D rating"),
    )
    with session_settings(spark, {limits.SMALL_INPUT_BYTES: 0}):
        ratings_bytes = limits.estimate_input_bytes(store.current().read(RATINGS))
        with session_settings(spark, {limits.PARTITION_BYTES: ratings_bytes // 3}):
            return merge_ratings(store, create_rating_log(spark))


def test_single_row_batch_rewrites_one_partition(spark, bucketed):
    with session_settings(spark, {limits.SMALL_INPUT_BYTES: 0}):
        merged_version = merge_ratings(
            bucketed.store, create_rating_log(spark, (7, 42, 1, 0, 5.0))
        )
    before, after = (
        {*version.tables[RATINGS.name]["partitions"].values()}
        for version in (bucketed, merged_version)
    )
    assert (len(before), len(after), len(after - before)) == (40, 40, 1)
    assert_rows_equal(
        merged_version.read(RATINGS).groupBy("rating").count(), [(3.0, 3999), (5.0, 1)]
    )


def test_read_by_key_scans_only_matching_buckets(spark, bucketed):
    ratings_df = bucketed.read(
        RATINGS, keys=create_small_dataframe(spark, [(7,)], "user_id INT")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*\(bucket#\d+ = \d\)", get_final_plan(ratings_df)
    )
    assert_rows_equal(
        ratings_df.select("user_id", "item_id"), [(7, item) for item in range(100)]
    )


def test_sgd_stratum_prunes_partitions_of_other_strata(spark, bucketed):
    model = create_model(spark, {("u", 7): [1.0], ("v", 42): [1.0]})
    trained_df = sgd_stratum(
        read_stratified_ratings(bucketed, model.settings), model, 4
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*\(stripe#\d+ = 4\)", get_final_plan(trained_df)
    )
    assert_rows_equal(trained_df.select("n_visits"), [(1,), (1,)])


def test_model_round_trip_preserves_settings_and_factors(spark, store):
    model = create_model(
        spark, {("u", 1): [0.1, 0.2], ("v", 1): [0.3, 0.4]}, num_blocks=7
    )
    save_model(store, model)
    loaded_model = load_model(Store(spark, store.folder.root).current())
    assert loaded_model.settings == model.settings
    assert_rows_equal(loaded_model.factors, collect_rows(model.factors))


def test_non_finite_vector_is_not_committed(spark, store):
    with pytest.raises(PySparkException, match="vector v:3"):
        save_model(store, create_model(spark, {("u", 1): [0.1], ("v", 3): [math.inf]}))
    assert store.count() == 0


@pytest.mark.usefixtures("tight_limits")
def test_upsert_tracking_returns_previous_values_without_extra_shuffle(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    merge_ratings(
        store, create_rating_log(spark, *((user, 1, 1, 0, 3.0) for user in range(4)))
    )
    late_row = (0, 1, 0, 0, 1.0)
    updated_row = (1, 1, 2, 1, 5.0)
    inserted_row = (9, 1, 2, 0, 2.0)
    draft = store.begin()
    batch_df = create_rating_log(
        spark, late_row, (1, 1, 2, 0, 4.0), updated_row, inserted_row, inserted_row
    )
    upserted_df = draft.upsert_tracking(RATINGS, batch_df, "rating")
    assert_rows_equal(
        upserted_df,
        [(0, 1, 1, 0, 3.0, 3.0), (*updated_row, 3.0), (*inserted_row, None)],
    )
    assert "Exchange" not in get_final_plan(upserted_df)

    retracted_df = draft.upsert_tracking(
        RATINGS, create_rating_log(spark, (9, 1, 3, 0, 0.0)), "rating"
    )
    assert_rows_equal(retracted_df, [(9, 1, 3, 0, 0.0, 2.0)])
    stored_df = draft.commit().read(RATINGS).select("user_id", "rating")
    assert_rows_equal(stored_df, [(0, 3.0), (1, 5.0), (2, 3.0), (3, 3.0), (9, 0.0)])
