"""Batch jobs that evaluate the saved model."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import evaluation
from tastegrid.operators.ratings import usable_ratings
from tastegrid.plans.sql import with_shared_ctes
from tastegrid.sources.tables import TableReader


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error on the evaluation ratings."""
    tables = TableReader(spark, data_dir)
    return evaluation.rmse(tables["eval_ratings"], tables.saved_model())


MODEL_RMSE_SQL = with_shared_ctes("""
    SELECT (SELECT count(*) FROM eval_ratings) AS n_rows, count(*) AS n_scored,
        sqrt(avg(err * err)) AS rmse
    FROM scored""")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored evaluation rating with its prediction and residual."""
    tables = TableReader(spark, data_dir)
    return evaluation.residuals(tables["eval_ratings"], tables.saved_model())


RESIDUALS_SQL = with_shared_ctes("FROM scored")


def training_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regularized training loss over the stored ratings."""
    tables = TableReader(spark, data_dir)
    return evaluation.training_loss(tables.reusable_ratings(), tables.saved_model())


TRAINING_LOSS_SQL = with_shared_ctes(
    """
    SELECT count(err) AS n_scored, count(*) - count(err) AS n_unscored,
        coalesce(sum(err * err), 0) AS squared_error, coalesce(sum(0.0001 * squares), 0) AS penalty,
        squared_error + penalty AS loss, sqrt(avg(err * err)) AS rmse
    FROM (
        SELECT rating - list_dot_product(u, v) AS err,
            list_dot_product(u, u) + list_dot_product(v, v) AS squares
        FROM observed LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id))"""
)


def error_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate evaluation error by item to find overpredicted and underpredicted items."""
    tables = TableReader(spark, data_dir)
    return evaluation.error_by_item(tables["eval_ratings"], tables.saved_model())


ERROR_BY_ITEM_SQL = with_shared_ctes("""
    SELECT item_id, count(*) AS n_scored, avg(err) AS mean_err, avg(abs(err)) AS mae,
        sqrt(avg(err * err)) AS rmse,
        sum(err * err) / nullif(sum(sum(err * err)) OVER (), 0) AS error_share
    FROM scored GROUP BY item_id""")


def error_by_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate evaluation error over users bucketed by rating count."""
    tables = TableReader(spark, data_dir)
    return evaluation.error_by_activity(
        tables["eval_ratings"], tables.saved_model(), tables.observed_ratings()
    )


ERROR_BY_USER_ACTIVITY_SQL = with_shared_ctes("""
    SELECT coalesce(pow(2, floor(log2(n_ratings)))::BIGINT, 0) AS min_ratings,
        count(DISTINCT user_id) AS n_users, count(*) AS n_scored, avg(err) AS mean_err,
        sqrt(avg(err * err)) AS rmse
    FROM scored LEFT JOIN rated_ids ON side = 'u' AND id = user_id GROUP BY ALL""")


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predicted and actual star ratings to check model calibration."""
    tables = TableReader(spark, data_dir)
    return evaluation.calibration(tables["eval_ratings"], tables.saved_model())


PREDICTION_CALIBRATION_SQL = with_shared_ctes("""
    SELECT predicted_star, actual_star, n_scored,
        n_scored / sum(n_scored) OVER (PARTITION BY predicted_star) AS share, mean_prediction
    FROM (
        SELECT least(5, greatest(1, floor(prediction + 0.5)))::INT AS predicted_star,
            least(5, greatest(1, floor(rating + 0.5)))::INT AS actual_star,
            count(*) AS n_scored, avg(prediction) AS mean_prediction
        FROM scored GROUP BY ALL)""")


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error against mean-rating baselines on the same evaluation rows."""
    tables = TableReader(spark, data_dir)
    return evaluation.compare_with_baselines(
        tables["eval_ratings"], tables.saved_model(), tables.reusable_ratings()
    )


BASELINE_COMPARISON_SQL = with_shared_ctes("""
    SELECT predictor, count(rating) AS n_scored, sqrt(avg(pow(rating - guess, 2))) AS rmse,
        avg(abs(rating - guess)) AS mae
    FROM (
        SELECT predictor, rating, CASE predictor
            WHEN 'model' THEN prediction
            WHEN 'model_clamped' THEN least(5, greatest(1, prediction))
            WHEN 'global_mean' THEN global_mean
            WHEN 'user_mean' THEN coalesce(user_mean, global_mean)
            ELSE coalesce(item_mean, global_mean) END AS guess
        FROM (
            SELECT unnest(['model', 'model_clamped', 'global_mean', 'user_mean', 'item_mean'])
                AS predictor, (SELECT avg(rating) FROM observed) AS global_mean)
        LEFT JOIN scored ON true
        LEFT JOIN user_means USING (user_id) LEFT JOIN item_means USING (item_id))
    GROUP BY predictor""")


def pairwise_order_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise ranking accuracy over each user's rated items."""
    tables = TableReader(spark, data_dir)
    return evaluation.pairwise_ranking_accuracy(
        tables["eval_ratings"], tables.saved_model()
    )


PAIRWISE_ORDER_ACCURACY_SQL = with_shared_ctes("""
    SELECT a.user_id, count(*) FILTER (a.prediction > b.prediction) AS n_concordant,
        count(*) FILTER (a.prediction < b.prediction) AS n_discordant,
        count(*) FILTER (a.prediction = b.prediction) AS n_tied,
        (n_concordant + n_tied / 2) / count(*) AS accuracy
    FROM scored a JOIN scored b ON a.user_id = b.user_id AND a.rating > b.rating
    GROUP BY a.user_id""")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of absolute error for each batch of incoming ratings."""
    tables = TableReader(spark, data_dir)
    incoming_ratings = usable_ratings(tables["rating_log"])
    return evaluation.error_quantiles(
        incoming_ratings, tables.saved_model(), "batch_no"
    )
