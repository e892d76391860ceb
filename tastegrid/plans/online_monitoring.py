"""Streaming jobs that maintain metrics for the rating stream and the serving model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans.sql import with_shared_ctes
from tastegrid.sources.output import Output
from tastegrid.sources.streams import read_query_stream, read_rating_stream
from tastegrid.sources.tables import TableReader
from tastegrid.streaming.backfill import (
    Feed,
    backfill,
    backfill_ratings,
    replay_ratings,
)
from tastegrid.streaming.feedback import FEEDBACK, FeedbackJoin
from tastegrid.streaming.matrix import (
    CHANGE_COUNTS,
    ITEM_RATINGS,
    ChangeCounter,
    ItemRatingTracker,
)
from tastegrid.streaming.monitoring import (
    GROWTH,
    HOURLY_ERRORS,
    GrowthMonitor,
    HourlyErrorMonitor,
)


def stream_change_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many ratings each micro-batch added, changed and retracted."""
    output = Output(spark, output_dir, "stream_change_counts")
    job = ChangeCounter(output.store("matrix"))
    replay_ratings(
        job, TableReader(spark, data_dir)["rating_log"], output.path("rating_feed")
    )
    return job.store.read_log(CHANGE_COUNTS)


STREAM_CHANGE_COUNTS_SQL = with_shared_ctes("""
    SELECT *, sum(n_added - n_retracted) OVER (ORDER BY batch_no)::BIGINT AS n_observed
    FROM (
        SELECT batch_no, count(*) FILTER (previous IS NULL AND rating IS NOT NULL) AS n_added,
            count(*) FILTER (previous != rating) AS n_changed,
            count(*) FILTER (previous IS NOT NULL AND rating IS NULL) AS n_retracted
        FROM (SELECT DISTINCT batch_no FROM rating_log) LEFT JOIN after_each_batch USING (batch_no)
        GROUP BY batch_no)""")


def stream_item_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each item's rating count and mean across inserts, updates and retractions."""
    tables = TableReader(spark, data_dir)
    output = Output(spark, output_dir, "stream_item_ratings")
    job = ItemRatingTracker(output.store("items"))
    backfill_ratings(job, tables["rating_log"], output.path("rating_feed"))
    return job.store.current().read(ITEM_RATINGS)


STREAM_ITEM_RATINGS_SQL = with_shared_ctes("""
    SELECT item_id, count(rating) AS n_ratings, count(*) FILTER (rating >= 4) AS n_liked,
        avg(rating) AS mean_rating
    FROM (SELECT DISTINCT item_id FROM valid) LEFT JOIN observed USING (item_id)
    GROUP BY item_id""")


def approx_matrix_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track approximate distinct counts of users, items and pairs using fixed-size state."""
    output = Output(spark, output_dir, "approx_matrix_growth")
    job = GrowthMonitor(output.store("growth"))
    replay_ratings(
        job, TableReader(spark, data_dir)["rating_log"], output.path("rating_feed")
    )
    return job.store.read_log(GROWTH).drop("users", "items", "pairs")


def stream_hourly_rmse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the saved model's RMSE per event-time hour, handling late and duplicate rows."""
    tables = TableReader(spark, data_dir)
    output = Output(spark, output_dir, "stream_hourly_rmse")
    job = HourlyErrorMonitor(output.store("hours"), tables.saved_model())
    backfill_ratings(job, tables["rating_log"], output.path("rating_feed"))
    return job.store.current().read(HOURLY_ERRORS).drop("squared_error")


STREAM_HOURLY_RMSE_SQL = with_shared_ctes("""
    SELECT date_trunc('hour', rated_at) AS hour_start, count(*) AS n_ratings,
        count(err) AS n_scored, sqrt(avg(err * err)) AS rmse
    FROM (
        SELECT rated_at, rating - list_dot_product(u, v) AS err
        FROM (SELECT DISTINCT * EXCLUDE (batch_no) FROM usable WHERE rated_at IS NOT NULL)
        LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id))
    GROUP BY ALL""")


def stream_feedback_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each served prediction to its subsequent rating to measure online error."""
    tables = TableReader(spark, data_dir)
    output = Output(spark, output_dir, "stream_feedback_join")
    request_feed = Feed.of_batches(tables["query_log"], output.path("request_feed"))
    rating_feed = Feed.of_batches(tables["rating_log"], output.path("rating_feed"))
    job = FeedbackJoin(output.store("feedback"), tables.saved_model())
    streams = read_query_stream(spark, request_feed.inbox), read_rating_stream(
        spark, rating_feed.inbox
    )
    backfill(lambda: job.start_on(*streams), request_feed, rating_feed)
    job.close()
    return job.store.read_log(FEEDBACK)


STREAM_FEEDBACK_JOIN_SQL = with_shared_ctes(
    """
    SELECT query_id, prediction, r.batch_no AS feedback_batch, rating, rating - prediction AS err
    FROM answered q LEFT JOIN usable r ON r.user_id = q.user_id AND r.item_id = q.item_id
        AND r.batch_no BETWEEN q.batch_no AND q.batch_no::BIGINT + 2
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY r.batch_no, seq, rating) = 1"""
)
