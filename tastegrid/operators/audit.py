"""Profiling and data quality checks for rating data before training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.lines import LINE_PROBLEMS
from tastegrid.functions.ratings import is_finite, is_observed
from tastegrid.operators.ratings import (
    VALID_RATING_SQL,
    count_ratings_per_id,
    valid_ratings,
)
from tastegrid.scaling.aggregates import combine_summaries, union_by_name
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.scratch import materialize
from tastegrid.schemas import PAIR_KEY


class MalformedFileError(ValueError):
    """Raised when an input file contains a line that a strict load would reject."""


def build_file_report(parsed_lines: DataFrame) -> DataFrame:
    """Report each file's line counts by category, first bad line, and if a strict load would pass."""
    return parsed_lines.groupBy("file_name").agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(problem IS NULL) AS n_valid"),
        *(
            F.expr(f"count_if(problem = '{problem}') AS n_{problem}")
            for problem in LINE_PROBLEMS
        ),
        F.expr("min(line_no) FILTER (WHERE problem IS NOT NULL) AS first_bad_line"),
        F.expr("every(problem IS NULL) AS loadable"),
    )


def require_loadable(report: DataFrame) -> None:
    """Raise `MalformedFileError` for the first file in the report that has a malformed line."""
    bad_file = report.filter("NOT loadable").orderBy("file_name").first()
    if bad_file:
        raise MalformedFileError(
            f"{bad_file.file_name} line {bad_file.first_bad_line} is malformed"
        )


def audit_rating_log(log: DataFrame) -> DataFrame:
    """Count total rows, invalid rows and anomalies among the valid rows for each batch.

    A *repeat* duplicates the `seq`, ids and rating of another row in the same or an earlier batch.
    A row is *late* if an earlier batch already contained a greater `seq`.
    """
    # This unpartitioned window sorts only one row per batch, not the full log.
    preceding_batches = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_stats = materialize(
        log.groupBy("batch_no")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if({VALID_RATING_SQL}) AS n_valid"),
            F.expr(f"max(seq) FILTER (WHERE {VALID_RATING_SQL}) AS last_seq"),
        )
        .withColumn("seen_seq", F.max("last_seq").over(preceding_batches))
    )
    valid_rows = valid_ratings(log)
    is_out_of_range = is_finite("rating") & F.expr("rating <= -1 OR rating > 5")
    anomaly_counts = (
        lookup_join(
            valid_rows, batch_stats.selectExpr("batch_no", "seen_seq"), "batch_no"
        )
        .groupBy("batch_no")
        .agg(
            F.expr("count_if(seq < seen_seq) AS n_late"),
            F.count_if(~is_observed("rating")).alias("n_untrainable"),
            F.count_if(is_out_of_range).alias("n_off_scale"),
        )
    )
    first_occurrences = valid_rows.groupBy("seq", *PAIR_KEY, "rating").agg(
        F.expr("min(batch_no) AS batch_no")
    )
    deduplicated_counts = first_occurrences.groupBy("batch_no").agg(
        F.expr("count(*) AS n_originals")
    )
    counts = union_by_name(batch_stats, anomaly_counts, deduplicated_counts).fillna(0)
    return counts.groupBy("batch_no").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(n_rows - n_valid) AS n_invalid"),
        F.expr("sum(n_valid - n_originals) AS n_repeats"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in ("n_late", "n_untrainable", "n_off_scale")
        ),
    )


def profile_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Summarize a rating matrix in one row: size, density, rating statistics and ratings per id.

    The medians are exact. They are computed from a histogram of the per-id counts, which stays
    small because n ratings produce at most sqrt(2n) distinct counts.
    """
    histogram = (
        count_ratings_per_id(ratings)
        .groupBy("side", "n_ratings")
        .agg(F.expr("count(*) AS n_ids"))
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(n_ids) OVER (PARTITION BY side ORDER BY n_ratings) AS through",
        "sum(n_ids) OVER (PARTITION BY side) AS total",
    )
    per_id_exprs = []
    for side, entity in ("u", "user"), ("v", "item"):
        lower_median = (
            f"min(n_ratings) FILTER (WHERE side = '{side}' AND 2 * through >= total)"
        )
        upper_median = (
            f"min(n_ratings) FILTER (WHERE side = '{side}' AND 2 * through > total)"
        )
        per_id_exprs += [
            f"coalesce(sum(n_ids) FILTER (WHERE side = '{side}'), 0) AS n_{entity}s",
            f"({lower_median} + {upper_median}) / 2 AS median_per_{entity}",
            f"max(n_ratings) FILTER (WHERE side = '{side}') AS max_per_{entity}",
        ]
    rating_stats = ratings.selectExpr(
        "count(*) AS n_ratings",
        "avg(rating) AS mean_rating",
        "stddev_pop(rating) AS stddev_rating",
    )
    return combine_summaries(
        rating_stats, cumulative.selectExpr(*per_id_exprs)
    ).selectExpr(
        "n_ratings",
        "n_users",
        "n_items",
        "try_divide(n_ratings, double(n_users) * n_items) AS density",
        "mean_rating",
        "stddev_rating",
        "median_per_user",
        "max_per_user",
        "median_per_item",
        "max_per_item",
    )
