"""Jobs that build, partition and profile the rating matrix."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import audit, ratings, tiles
from tastegrid.plans.sql import with_shared_ctes
from tastegrid.schemas import PAIR_KEY
from tastegrid.sources.models import RATINGS, merge_ratings
from tastegrid.sources.output import Output
from tastegrid.sources.tables import TableReader


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store all earlier batches, upsert the latest, and report the outcome per user-item pair."""
    rating_log = TableReader(spark, data_dir)["rating_log"]
    store = Output(spark, output_dir, "upsert_ratings").store("ratings")
    latest_batch_no = rating_log.selectExpr("coalesce(max(batch_no), 0)").first()[0]
    before = merge_ratings(store, rating_log.filter(f"batch_no < {latest_batch_no}"))
    after = merge_ratings(store, rating_log.filter(f"batch_no = {latest_batch_no}"))
    return ratings.classify_upsert_outcomes(before.read(RATINGS), after.read(RATINGS))


UPSERT_RATINGS_SQL = with_shared_ctes("""
    WITH stored AS (
        SELECT user_id, item_id, rating AS previous_rating FROM valid
        WHERE batch_no < (SELECT max(batch_no) FROM rating_log)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, item_id ORDER BY batch_no DESC, seq DESC, rating DESC) = 1)
    SELECT user_id, item_id, rating, previous_rating, CASE
        WHEN previous_rating IS NULL THEN 'inserted'
        WHEN previous_rating != rating THEN 'updated' ELSE 'kept' END AS outcome
    FROM latest LEFT JOIN stored USING (user_id, item_id)""")


def stratify_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every trainable rating with its tile, block and stratum."""
    observed = (
        TableReader(spark, data_dir).observed_ratings().selectExpr(*PAIR_KEY, "rating")
    )
    return tiles.assign_strata(tiles.assign_tiles(observed))


STRATIFY_RATINGS_SQL = with_shared_ctes("""
    SELECT user_id, item_id, rating, user_id // 10 AS tile_row, item_id // 10 AS tile_col,
        (user_id % 10)::INT AS row_offset, (item_id % 10)::INT AS col_offset,
        (tile_row % 10)::INT AS block_no,
        (((tile_col - tile_row) % 10 + 10) % 10)::INT AS stratum
    FROM observed""")


def select_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ratings to the tiles listed in `tile_picks`."""
    tables = TableReader(spark, data_dir)
    selected_ratings = tiles.select_tiles(
        tables.observed_ratings(), tables["tile_picks"]
    )
    return tiles.assign_tiles(selected_ratings).selectExpr(
        *PAIR_KEY, "rating", *tiles.TILE_KEY
    )


SELECT_TILES_SQL = with_shared_ctes("""
    FROM (
        SELECT user_id, item_id, rating, user_id // 10 AS tile_row, item_id // 10 AS tile_col
        FROM observed)
    SEMI JOIN tile_picks USING (tile_row, tile_col)""")


def tile_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid log rows and distinct pairs for each non-empty tile, tile row and tile column."""
    return tiles.compute_tile_occupancy(
        ratings.valid_ratings(TableReader(spark, data_dir)["rating_log"])
    )


TILE_OCCUPANCY_SQL = with_shared_ctes("""
    SELECT grain, if(grain = 'col', -1, user_id // 10) AS tile_row,
        if(grain = 'row', -1, item_id // 10) AS tile_col,
        count(*) AS n_rows, count(DISTINCT (user_id, item_id)) AS n_pairs
    FROM valid, (VALUES ('tile'), ('row'), ('col')) grains(grain) GROUP BY ALL""")


def block_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training load skew with 10, 30 and 100 blocks."""
    return tiles.compute_block_load(
        TableReader(spark, data_dir).observed_ratings(), [10, 30, 100]
    )


BLOCK_LOAD_REPORT_SQL = with_shared_ctes("""
    SELECT num_blocks, stratum, sum(n)::BIGINT AS n_ratings, count(*) AS n_blocks,
        max(n) AS max_block_ratings, max(n_vectors) AS max_block_vectors
    FROM (
        SELECT b AS num_blocks, (((item_id // 10 - user_id // 10) % b + b) % b)::INT AS stratum,
            user_id // 10 % b AS block_no, count(*) AS n,
            count(DISTINCT user_id) + count(DISTINCT item_id) AS n_vectors
        FROM observed, (VALUES (10), (30), (100)) counts(b) GROUP BY ALL)
    GROUP BY ALL""")


def rating_log_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each batch's invalid, duplicate, late, untrainable and out-of-range rows."""
    rating_log = TableReader(spark, data_dir)["rating_log"]
    Output(spark, output_dir, "rating_log_audit").publish(
        "invalid", ratings.invalid_ratings(rating_log)
    )
    return audit.audit_rating_log(rating_log)


RATING_LOG_AUDIT_SQL = with_shared_ctes("""
    WITH marked AS (
        SELECT *, coalesce(rating IS NOT NULL AND user_id >= 0 AND item_id >= 0, false) AS ok,
            row_number() OVER (PARTITION BY seq, user_id, item_id, rating ORDER BY batch_no) AS nth,
            (SELECT max(seq) FROM valid WHERE valid.batch_no < log.batch_no) AS seen_seq
        FROM rating_log log)
    SELECT batch_no, count(*) AS n_rows, count(*) FILTER (NOT ok) AS n_invalid,
        count(*) FILTER (ok AND nth > 1) AS n_repeats,
        count(*) FILTER (ok AND seq < seen_seq) AS n_late,
        count(*) FILTER (ok AND (NOT isfinite(rating) OR abs(rating) < 1)) AS n_untrainable,
        count(*) FILTER (ok AND isfinite(rating) AND (rating <= -1 OR rating > 5)) AS n_off_scale
    FROM marked GROUP BY batch_no""")


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current matrix: size, density, rating distribution, and counts per user and item."""
    return audit.profile_rating_matrix(TableReader(spark, data_dir).observed_ratings())


RATING_MATRIX_PROFILE_SQL = with_shared_ctes("""
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
        count(DISTINCT item_id) AS n_items,
        count(*) / nullif(n_users * n_items, 0) AS density,
        avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
        (SELECT median(r.n_ratings) FROM rated_ids r WHERE side = 'u') AS median_per_user,
        (SELECT max(r.n_ratings) FROM rated_ids r WHERE side = 'u') AS max_per_user,
        (SELECT median(r.n_ratings) FROM rated_ids r WHERE side = 'v') AS median_per_item,
        (SELECT max(r.n_ratings) FROM rated_ids r WHERE side = 'v') AS max_per_item
    FROM observed""")


def rating_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history with the batch range in which each rating was effective."""
    history = ratings.build_rating_history(TableReader(spark, data_dir)["rating_log"])
    return Output(spark, output_dir, "rating_history").publish("history", history)


RATING_HISTORY_SQL = with_shared_ctes(
    """
    SELECT user_id, item_id, batch_no AS from_batch,
        lead(batch_no) OVER (PARTITION BY user_id, item_id ORDER BY batch_no) AS to_batch, rating
    FROM after_each_batch WHERE rating IS DISTINCT FROM previous QUALIFY rating IS NOT NULL"""
)
