"""Batch jobs that score logged requests with the saved model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import scoring
from tastegrid.operators.explain import explain_requests
from tastegrid.plans.sql import initial_vector_sql, with_shared_ctes
from tastegrid.sources.exports import write_predictions
from tastegrid.sources.output import Output
from tastegrid.sources.tables import TableReader


def predict_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every request, and write the predictions as a table and as text."""
    tables = TableReader(spark, data_dir)
    output = Output(spark, output_dir, "predict_batch")
    predictions = output.publish(
        "table", scoring.predict(tables["query_log"], tables.saved_model())
    )
    write_predictions(predictions, output.path("text"))
    return predictions


PREDICT_BATCH_SQL = with_shared_ctes("FROM answered")


def predict_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions clamped to the rating scale, with nulls for unknown ids."""
    tables = TableReader(spark, data_dir)
    predictions = scoring.predict_clamped(tables["query_log"], tables.saved_model())
    return predictions.selectExpr("query_id", "prediction", "clamped")


PREDICT_CLAMPED_SQL = with_shared_ctes("""
    SELECT query_id, CASE WHEN score < 1 THEN 1 WHEN score > 5 THEN 5 ELSE score END AS prediction,
        CASE WHEN score < 1 THEN 'low' WHEN score > 5 THEN 'high'
            WHEN score IS NOT NULL THEN 'none' END AS clamped
    FROM (SELECT query_id, prediction AS score FROM answered)""")


def predict_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request, using initial vectors for cold-start ids."""
    tables = TableReader(spark, data_dir)
    predictions = scoring.predict(
        tables["query_log"], tables.saved_model(), cold_start="init"
    )
    return predictions.selectExpr(
        "query_id", "int(user_is_new) + int(item_is_new) n_new", "prediction"
    )


PREDICT_COLD_START_SQL = with_shared_ctes(f"""
    WITH vectors AS (
        SELECT side, id, (features IS NULL)::INT AS is_new,
            coalesce(features, {initial_vector_sql("side", "id")}) AS features
        FROM (SELECT 'u' AS side, user_id AS id FROM query_log
              UNION SELECT 'v', item_id FROM query_log)
        LEFT JOIN saved USING (side, id) WHERE id >= 0)
    SELECT query_id, a.is_new + b.is_new AS n_new,
        list_dot_product(a.features, b.features) AS prediction
    FROM query_log
    LEFT JOIN vectors a ON a.side = 'u' AND a.id = user_id
    LEFT JOIN vectors b ON b.side = 'v' AND b.id = item_id""")


def predict_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request, falling back to mean ratings when the model has no prediction."""
    tables = TableReader(spark, data_dir)
    predictions = scoring.predict_with_fallback(
        tables["query_log"], tables.saved_model(), tables.reusable_ratings()
    )
    return predictions.selectExpr("query_id", "basis", "prediction")


PREDICT_WITH_FALLBACK_SQL = with_shared_ctes(
    """
    SELECT query_id, CASE
        WHEN a.prediction IS NOT NULL THEN 'model' WHEN item_mean IS NOT NULL THEN 'item_mean'
        WHEN user_mean IS NOT NULL THEN 'user_mean' ELSE 'global_mean' END AS basis,
        coalesce(a.prediction, item_mean, user_mean, (SELECT avg(rating) FROM observed))
            AS prediction
    FROM answered a LEFT JOIN item_means USING (item_id) LEFT JOIN user_means USING (user_id)"""
)


def rank_requested_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the requested items by predicted rating within each batch and user."""
    tables = TableReader(spark, data_dir)
    return scoring.rank_requests(tables["query_log"], tables.saved_model())


RANK_REQUESTED_ITEMS_SQL = with_shared_ctes(
    """
    SELECT *, row_number() OVER (
        PARTITION BY batch_no, user_id ORDER BY score DESC NULLS LAST, item_id)::INT AS place
    FROM (
        SELECT batch_no, user_id, item_id, count(*) AS n_requests, max(prediction) AS score
        FROM answered WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)"""
)


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's requests by status: known, invalid, or cold-start user, item or both."""
    tables = TableReader(spark, data_dir)
    return scoring.compute_request_coverage(tables["query_log"], tables.saved_model())


COLD_START_REPORT_SQL = with_shared_ctes("""
    SELECT *, n_queries / sum(n_queries) OVER (PARTITION BY batch_no) AS share
    FROM (
        SELECT batch_no, CASE
            WHEN coalesce(user_id, -1) < 0 OR coalesce(item_id, -1) < 0 THEN 'invalid'
            WHEN u IS NULL AND v IS NULL THEN 'cold_both' WHEN u IS NULL THEN 'cold_user'
            WHEN v IS NULL THEN 'cold_item' ELSE 'known' END AS status,
            count(*) AS n_queries, count(DISTINCT user_id) AS n_users,
            count(DISTINCT item_id) AS n_items
        FROM query_log LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
        GROUP BY ALL)""")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, find the user's highly rated item most similar to the requested item."""
    tables = TableReader(spark, data_dir)
    explanations = explain_requests(
        tables["query_log"], tables.saved_items(), tables.reusable_ratings()
    )
    return explanations.selectExpr("query_id", "because_item_id", "similarity")


EXPLAIN_PREDICTIONS_SQL = with_shared_ctes("""
    WITH directed AS (FROM items WHERE len([x FOR x IN v IF x != 0]) > 0)
    SELECT query_id, because_item_id, similarity
    FROM query_log LEFT JOIN (
        SELECT query_id, o.item_id AS because_item_id,
            list_cosine_similarity(a.v, b.v) AS similarity
        FROM query_log q
        JOIN observed o ON o.user_id = q.user_id AND o.item_id != q.item_id AND o.rating >= 4
        JOIN directed a ON a.item_id = q.item_id JOIN directed b ON b.item_id = o.item_id
        QUALIFY row_number() OVER (
            PARTITION BY query_id ORDER BY round(similarity, 9) DESC, because_item_id) = 1
    ) USING (query_id)""")
