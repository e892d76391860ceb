"""Incrementally update the rating matrix and its aggregates as ratings arrive.

Each batch reads and rewrites only the matrix partitions that contain its users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.ratings import get_rating_changes, valid_ratings
from tastegrid.scaling.scratch import materialize
from tastegrid.schemas import PAIR_KEY
from tastegrid.settings import LIKED_RATING
from tastegrid.sources.models import RATINGS
from tastegrid.sources.store import Draft, Table
from tastegrid.sources.text import (
    LINE_ORDER,
    MALFORMED_LINES,
    malformed_lines,
    number_lines,
    parse_ratings,
    valid_lines,
)
from tastegrid.streaming.job import NumberedBatchJob, StreamJob

FILE_RATINGS = Table(
    "file_ratings",
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, file_name STRING, line_no BIGINT",
    key=PAIR_KEY,
    order_by=LINE_ORDER,
)
CHANGE_COUNTS = Table(
    "change_counts",
    "batch_no INT, n_added BIGINT, n_changed BIGINT, n_retracted BIGINT, n_observed BIGINT",
)
ITEM_HISTOGRAM = Table(
    "item_histogram",
    "item_id BIGINT, rating DOUBLE, n BIGINT",
    key=["item_id", "rating"],
)
ITEM_RATINGS = Table(
    "item_ratings",
    "item_id BIGINT, n_ratings BIGINT, n_liked BIGINT, mean_rating DOUBLE",
    key=["item_id"],
)


def merge_batch(draft: Draft, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch into `RATINGS`. Return the stored rows for its keys and the rating changes."""
    upserted = draft.upsert_tracking(RATINGS, valid_ratings(batch_df), "rating")
    return upserted, get_rating_changes(upserted)


class RatingFileUpserter(StreamJob):
    """Upsert text files into `FILE_RATINGS`, keeping the latest row by file name and line number."""

    def step(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        parsed = parse_ratings(number_lines(batch_df))
        draft.meanwhile(draft.append, MALFORMED_LINES, malformed_lines(parsed))
        draft.upsert(FILE_RATINGS, valid_lines(parsed))


class ChangeCounter(NumberedBatchJob):
    """Append per-batch counts of added, changed and retracted ratings to `CHANGE_COUNTS`."""

    def step(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        _, changes = merge_batch(draft, batch_df)
        counts = changes.selectExpr(
            "count_if(old_rating IS NULL) AS n_added",
            "count_if(old_rating != new_rating) AS n_changed",
            "count_if(new_rating IS NULL) AS n_retracted",
        )
        prev_total = (
            draft.base.read_appended(CHANGE_COUNTS).select("n_observed").scalar()
        )
        total_expr = "coalesce(before, 0) + n_added - n_retracted AS n_observed"
        summary = counts.withColumn("before", prev_total).selectExpr(
            "*", total_expr, f"{batch_no} AS batch_no"
        )
        draft.append(CHANGE_COUNTS, summary)


class ItemRatingTracker(StreamJob):
    """Maintain the count and mean of each item's observed ratings in `ITEM_RATINGS`.

    Aggregates are derived from a histogram of rating values so that retractions are exact.
    A running sum would accumulate rounding errors from every rating ever added.
    """

    def step(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        upserted, changes = merge_batch(draft, batch_df)
        items = materialize(upserted.select("item_id").distinct())
        delta_expr = "stack(2, old_rating, -1L, new_rating, 1L) AS (rating, n)"
        deltas = changes.selectExpr("item_id", delta_expr).filter("rating IS NOT NULL")
        counts = draft.read(ITEM_HISTOGRAM, keys=items).union(deltas)
        histogram = materialize(
            counts.groupBy("item_id", "rating").agg(F.expr("sum(n) AS n"))
        )
        draft.meanwhile(draft.upsert, ITEM_HISTOGRAM, histogram)
        item_stats = (
            items.join(histogram, "item_id", "left")
            .groupBy("item_id")
            .agg(
                F.expr("coalesce(sum(n), 0) AS n_ratings"),
                F.expr(
                    f"coalesce(sum(n) FILTER (WHERE rating >= {LIKED_RATING}), 0) AS n_liked"
                ),
                F.expr("try_divide(sum(n * rating), sum(n)) AS mean_rating"),
            )
        )
        draft.upsert(ITEM_RATINGS, item_stats)
