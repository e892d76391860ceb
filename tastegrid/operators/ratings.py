"""Build the rating matrix from a log of rating events.

A log row is *valid* if it has a rating and two non-negative ids. A pair's last valid row is its
*latest* rating, which is *observed* unless it is a retraction or not finite. That filter runs after
deduplication, so a retraction deletes the pair instead of restoring an older rating.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.ratings import is_observed
from tastegrid.scaling.aggregates import deduplicate_by_key
from tastegrid.scaling.limits import repartition_if_needed
from tastegrid.schemas import ARRIVAL_ORDER, PAIR_KEY

VALID_RATING_SQL = "(rating IS NOT NULL AND user_id >= 0 AND item_id >= 0)"

_INVALID_REASON_SQL = """CASE
    WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id'
    WHEN user_id < 0 OR item_id < 0 THEN 'negative_id'
    ELSE 'null_rating' END AS reason"""


def valid_ratings(events: DataFrame) -> DataFrame:
    """Return the events that pass validation and can be stored."""
    return events.filter(VALID_RATING_SQL)


def invalid_ratings(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, with a `reason` column."""
    return events.filter(f"{VALID_RATING_SQL} IS NOT TRUE").selectExpr(
        "*", _INVALID_REASON_SQL
    )


def observed_ratings(ratings: DataFrame, min_abs: float = 1.0) -> DataFrame:
    """Return the ratings used for training, excluding retractions and non-finite values."""
    return ratings.filter(is_observed("rating", min_abs))


def usable_ratings(events: DataFrame, min_abs: float = 1.0) -> DataFrame:
    """Return all valid events with an observed rating, including superseded ones."""
    return observed_ratings(valid_ratings(events), min_abs)


def latest_ratings(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each user-item pair, including retractions."""
    return upsert_ratings(None, events)


def current_ratings(events: DataFrame, min_abs: float = 1.0) -> DataFrame:
    """Return the observed ratings in effect after applying all events."""
    return observed_ratings(latest_ratings(events), min_abs)


def upsert_ratings(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of events into existing ratings. Last write wins, so this is idempotent."""
    rows = valid_ratings(batch)
    if existing is None:
        rows = rows.selectExpr(*PAIR_KEY, *ARRIVAL_ORDER)
    else:
        rows = existing.union(rows.selectExpr(*existing.columns))
    return deduplicate_by_key(
        repartition_if_needed(rows, *PAIR_KEY), PAIR_KEY, ARRIVAL_ORDER
    )


def classify_upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each pair in an upsert result as 'inserted', 'updated' or 'kept'."""
    outcome_sql = """CASE
        WHEN previous_rating IS NULL THEN 'inserted'
        WHEN previous_rating = rating THEN 'kept'
        ELSE 'updated' END AS outcome"""
    previous = before.selectExpr(*PAIR_KEY, "rating AS previous_rating")
    joined = after.join(previous, PAIR_KEY, "left")
    return joined.selectExpr(*PAIR_KEY, "rating", "previous_rating", outcome_sql)


def get_rating_changes(merged: DataFrame) -> DataFrame:
    """Return `old_rating, new_rating` for the pairs whose observed rating changed in a merge.

    The input has `rating` and `previous` columns for each pair. Unobserved values become null.
    """
    observed_cols = [
        F.when(is_observed(column), F.col(column)).alias(alias)
        for column, alias in (("previous", "old_rating"), ("rating", "new_rating"))
    ]
    return merged.select(*PAIR_KEY, *observed_cols).filter(
        "old_rating IS DISTINCT FROM new_rating"
    )


def build_rating_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each pair's observed rating.

    A row is valid from `from_batch` (inclusive) to `to_batch` (exclusive, null if still current).
    """
    rows = valid_ratings(events).selectExpr(*PAIR_KEY, *ARRIVAL_ORDER)
    per_batch = deduplicate_by_key(
        repartition_if_needed(rows, *PAIR_KEY),
        [*PAIR_KEY, "batch_no"],
        ["seq", "rating"],
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("batch_no")
    return (
        per_batch.withColumn("rating", F.when(is_observed("rating"), F.col("rating")))
        .withColumn("previous", F.lag("rating").over(pair_window))
        .filter("rating IS DISTINCT FROM previous")
        .withColumn("to_batch", F.lead("batch_no").over(pair_window))
        .filter("rating IS NOT NULL")
        .selectExpr(*PAIR_KEY, "batch_no AS from_batch", "to_batch", "rating")
    )


def ratings_as_of(history: DataFrame, batch_no: int) -> DataFrame:
    """Return a snapshot of the observed ratings as of the end of the given batch."""
    as_of_filter = (
        f"from_batch <= {batch_no} AND (to_batch IS NULL OR to_batch > {batch_no})"
    )
    return history.filter(as_of_filter).selectExpr(*PAIR_KEY, "rating")


def explode_by_side(pairs: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each pair into a user row and an item row, with `side, id` and the given columns."""
    return pairs.selectExpr(
        "stack(2, 'u', user_id, 'v', item_id) AS (side, id)", *columns
    )


def count_ratings_per_id(ratings: DataFrame) -> DataFrame:
    """Return `side, id, n_ratings` for every user and item that has ratings."""
    return (
        explode_by_side(ratings)
        .groupBy("side", "id")
        .agg(F.expr("count(*) AS n_ratings"))
    )


def compute_mean_ratings(ratings: DataFrame, key: str, output_col: str) -> DataFrame:
    """Compute the mean rating per user or per item, depending on `key`."""
    return ratings.groupBy(key).agg(F.expr(f"avg(rating) AS {output_col}"))
