"""Tests for refitting users and ranking their items in a single step."""

import numpy as np

from tastegrid.scaling import limits
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.sources.store import Store, Table
from tests.support.compare import assert_rows_equal
from tests.support.spark import session_settings


def test_replace_keys_preserves_other_keys_and_buckets(spark, tmp_path):
    table = Table("counts", "id BIGINT, n INT", key=["id"])
    draft = Store(spark, str(tmp_path)).begin()
    stored_df = draft.replace(
        table, spark.range(20_000).selectExpr("id", "0 AS n").coalesce(1)
    )
    four_bucket_conf = {
        limits.PARTITION_BYTES: limits.estimate_input_bytes(stored_df) // 3
    }
    with session_settings(spark, {limits.SMALL_INPUT_BYTES: 0, **four_bucket_conf}):
        draft.replace_keys(
            table, spark.range(2), create_small_dataframe(spark, [(1, 7)], table.schema)
        )
        folders_before = draft.pending.folders()
        draft.replace_keys(
            table,
            spark.range(3, 4),
            create_small_dataframe(spark, [(3, 8)], table.schema),
        )
    assert (len(folders_before), len(draft.pending.folders() - folders_before)) == (
        4,
        1,
    )
    assert_rows_equal(
        draft.read(table), [(1, 7), (2, 0), (3, 8), *((n, 0) for n in range(4, 20_000))]
    )
