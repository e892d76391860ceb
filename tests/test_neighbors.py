from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastegrid.operators.co_rating import co_rated_items, build_strip_pairs
from tastegrid.scaling import limits
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.schemas import EVAL_RATINGS_SCHEMA
from tests.support.compare import assert_rows_equal
from tests.support.spark import collect_rows, session_settings


def create_vectors_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id BIGINT, features ARRAY<DOUBLE>"
    )


@pytest.mark.parametrize("cell_rows", [1, 1000])
def test_correlation_is_stable_for_nearly_equal_and_large_ratings(spark, cell_rows):
    """Item 0 has ratings 1 to 5. Each other item has an outlier from a user who did not rate item 0."""
    offsets = np.array([0, 1, 2, 4, 3])
    item_ratings = [
        np.arange(1.0, 6),
        4 + 2.0**-30 * offsets,
        1e9 + offsets,
        np.full(5, 3.7),
    ]
    rows = [
        (user, item, float(r))
        for (item, user), r in np.ndenumerate(np.array(item_ratings))
    ]
    rows += [(10 + item, item, -1e6) for item in (1, 2, 3)]
    small_batch_conf = {
        limits.CELL_ROWS: cell_rows,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
    }
    with session_settings(spark, small_batch_conf):
        neighbors_df = co_rated_items(
            create_small_dataframe(spark, rows, EVAL_RATINGS_SCHEMA)
        )
        assert_rows_equal(
            neighbors_df.filter("item_id IN (0, 3)"),
            [(0, 1, 1, 5, 0.9), (0, 2, 2, 5, 0.9)],
        )


@pytest.mark.usefixtures("tight_limits")
def test_single_user_strip_pairs_are_distributed_across_partitions(spark):
    ratings_df = spark.range(120).selectExpr(
        "7L AS user_id", "id AS slot", "3D AS rating"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        pairs_df = build_strip_pairs(ratings_df, group_size=2)
        pairs = collect_rows(
            pairs_df.select("group_a", "group_b", F.spark_partition_id())
        )
    assert sorted(pair[:2] for pair in pairs) == [
        (a, b) for a in range(60) for b in range(a, 60)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in pairs).values())
        < len(pairs) / 4
    )
