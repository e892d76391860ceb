"""Initialization, validation, merging and pruning of factor tables (`side, id, features`)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import (
    distance,
    is_all_zero,
    is_valid_vector,
    norm,
    seeded_random_vector,
    l2_normalize,
)
from tastegrid.model import Model, union_sides
from tastegrid.operators.ratings import (
    observed_ratings,
    explode_by_side,
    count_ratings_per_id,
)
from tastegrid.scaling.aggregates import deduplicate_by_key
from tastegrid.scaling.limits import repartition_if_needed, get_stage_parallelism
from tastegrid.settings import Settings

VECTOR_KEY = ["side", "id"]


def valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Return the rows whose `features` contain exactly `rank` values, all finite."""
    return vectors.filter(is_valid_vector("features", rank))


def invalid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Return the rows that `valid_vectors` rejects."""
    return vectors.filter(~is_valid_vector("features", rank))


def normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize valid vectors so that their dot products are cosine similarities.

    All-zero vectors cannot be normalized and are dropped.
    """
    nonzero = repartition_if_needed(vectors.filter(~is_all_zero("features")), "id")
    return nonzero.withColumn("features", l2_normalize("features"))


def vector_counts(factors: DataFrame) -> DataFrame:
    """Return one row with `n_users` and `n_items`."""
    return factors.selectExpr(
        "count_if(side = 'u') AS n_users", "count_if(side = 'v') AS n_items"
    )


def with_initial_vectors(ids: DataFrame, settings: Settings) -> DataFrame:
    """Add a seeded random initial vector for each `side, id` as `features`."""
    initial_vector = seeded_random_vector("side", "id", settings.rank, settings.seed)
    # Repartition explicitly: by size the ids would fit in a few tasks, but each needs `rank` hashes.
    return ids.repartition(get_stage_parallelism(ids), "id").withColumn(
        "features", initial_vector
    )


def init_factors(pairs: DataFrame, model: Model) -> DataFrame:
    """Initialize vectors for the users and items in `pairs` that are missing from the model."""
    ids = explode_by_side(pairs).filter("id >= 0").distinct()
    missing = ids.join(model.factors.selectExpr(*VECTOR_KEY), VECTOR_KEY, "left_anti")
    return with_initial_vectors(missing, model.settings)


def explode_vector_updates(updates: DataFrame) -> DataFrame:
    """Split each log row into a user and an item update: `side, id, batch_no, other_id, features`."""
    return union_sides(
        updates.selectExpr(
            "user_id id", "batch_no", "item_id other_id", "user_features features"
        ),
        updates.selectExpr(
            "item_id id", "batch_no", "user_id other_id", "item_features features"
        ),
    )


def latest_factors(updates: DataFrame, rank: int) -> DataFrame:
    """Return the latest valid update per id. Within a batch, updates ran in user, then item order."""
    valid_updates = valid_vectors(explode_vector_updates(updates), rank)
    return deduplicate_by_key(valid_updates, VECTOR_KEY, ["batch_no", "other_id"])


def count_vector_updates(updates: DataFrame, rank: int) -> DataFrame:
    """Count the valid updates per id as `n_offers`, counting duplicate rows once."""
    valid_updates = valid_vectors(explode_vector_updates(updates), rank)
    return valid_updates.groupBy(*VECTOR_KEY).agg(
        F.expr("count(DISTINCT batch_no, other_id) n_offers")
    )


def upsert_factors(factors: DataFrame, new_factors: DataFrame) -> DataFrame:
    """Upsert `new_factors` into `factors`. `origin` marks each row as kept, added or replaced."""
    old = factors.selectExpr(*VECTOR_KEY, "features AS old")
    return old.join(
        new_factors.selectExpr(*VECTOR_KEY, "features new"), VECTOR_KEY, "full"
    ).selectExpr(
        *VECTOR_KEY,
        "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'added'"
        " ELSE 'replaced' END AS origin",
        "coalesce(new, old) AS features",
    )


def factor_drift(factors: DataFrame, new_factors: DataFrame) -> DataFrame:
    """Compute the old and new norms, distance and cosine similarity for ids in both tables."""
    old = factors.selectExpr(*VECTOR_KEY, "features AS old")
    joined = old.join(
        new_factors.selectExpr(*VECTOR_KEY, "features AS new"), VECTOR_KEY
    )
    metrics = {
        "old_norm": norm("old"),
        "new_norm": norm("new"),
        "distance": distance("old", "new"),
    }
    products = "zip_with(old, new, (a, b) -> try_divide(a, old_norm) * try_divide(b, new_norm))"
    cosine = f"aggregate({products}, 0D, (total, x) -> total + x) AS cosine"
    return joined.withColumns(metrics).selectExpr(*VECTOR_KEY, *metrics, cosine)


def find_vector_problems(
    raw_factors: DataFrame, ratings: DataFrame, rank: int
) -> DataFrame:
    """Report invalid or all-zero vectors and rated ids with no vector, with their rating counts."""
    problem = (
        F.when(F.isnull("features"), "null_vector")
        .when(F.size("features") != rank, "wrong_length")
        .when(~is_valid_vector("features", rank), "not_finite")
        .when(is_all_zero("features"), "all_zero")
        .otherwise("none")
    )
    classified = raw_factors.select(
        *VECTOR_KEY,
        problem.alias("problem"),
        F.array_size("features").alias("n_elements"),
    )
    report = classified.join(
        count_ratings_per_id(ratings), VECTOR_KEY, "full"
    ).selectExpr(
        *VECTOR_KEY,
        "coalesce(problem, 'missing') AS problem",
        "n_elements",
        "coalesce(n_ratings, 0) AS n_ratings",
    )
    return report.filter("problem != 'none'")


def prune_model(model: Model) -> Model:
    """Keep only observed ratings and the vectors they reference, adding `n_ratings, last_batch`."""
    ratings = observed_ratings(model.ratings, model.settings.min_abs_rating)
    grouped = explode_by_side(ratings, "batch_no").groupBy(*VECTOR_KEY)
    stats = grouped.agg(
        F.expr("count(*) AS n_ratings"), F.expr("max(batch_no) AS last_batch")
    )
    retained_factors = model.factors.selectExpr(*VECTOR_KEY, "features").join(
        stats, VECTOR_KEY
    )
    return Model(retained_factors, model.settings, ratings)
