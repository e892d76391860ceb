"""Stochastic gradient descent on the squared error of `dot(user, item) - rating`.

An epoch processes ratings in ascending `(stratum, user_id, item_id)` order and produces the same
vectors as sequential SGD. It runs as a sequence of waves, each one Spark stage whose tasks update
disjoint vectors (Gemulla et al., "Large-Scale Matrix Factorization with Distributed Stochastic
Gradient Descent", KDD 2011).

Updates to the most rated id must run sequentially, a lower bound on any exact schedule's runtime.
`Settings.shard_ratings` removes that bound by training shards independently and averaging them.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import dot, apply_gradient_step
from tastegrid.model import Model
from tastegrid.operators import tiles
from tastegrid.operators.circulation import train_with_item_rotation
from tastegrid.operators.descent import train_sorted
from tastegrid.operators.factors import VECTOR_KEY
from tastegrid.operators.ratings import explode_by_side
from tastegrid.operators.scoring import join_factors
from tastegrid.operators.shards import train_in_shards
from tastegrid.operators.waves import Waves
from tastegrid.scaling.cells import union_for_arrow
from tastegrid.scaling.limits import (
    MOVING_MODEL_BYTES,
    estimate_input_bytes,
    is_small,
    limit,
)
from tastegrid.scaling.scratch import Writer, arrow_schema, materialize
from tastegrid.schemas import PAIR_KEY
from tastegrid.session import batches_by_rows

# Vectors are materialized between chunks, so losing an executor reruns at most this many stages.
_WAVES_PER_CHUNK = 12
_WAVES_PER_CHUNK_IN_PLACE = 24

# At this many ratings per vector, a chunk updates too many vectors for pruning to pay off.
_DENSE_RATINGS_PER_VECTOR = 2

_WAVE_ROW_SCHEMA = (
    "user_id BIGINT, item_id BIGINT, rating DOUBLE, weight DOUBLE, n_visits BIGINT, "
    "features ARRAY<DOUBLE>"
)


def sgd_step(ratings: DataFrame, model: Model) -> DataFrame:
    """For each rating that has both vectors, return them after one independent SGD step."""
    settings = model.settings
    user_col = "user_features"
    item_col = "item_features"
    pairs = join_factors(ratings.selectExpr(*PAIR_KEY, "rating"), model, "inner")
    return pairs.withColumn(
        "excess", dot(user_col, item_col, settings.rank) - F.col("rating")
    ).select(
        *PAIR_KEY,
        apply_gradient_step(
            user_col, item_col, "excess", settings.step_size, settings.reg_user
        ).alias(user_col),
        apply_gradient_step(
            item_col, user_col, "excess", settings.step_size, settings.reg_item
        ).alias(item_col),
    )


def sgd_stratum(ratings: DataFrame, model: Model, stratum: int) -> DataFrame:
    """Train on one stratum and return `side, id, n_visits, features` for every model vector."""
    ratings = _prepare_ratings(ratings, model).filter(f"stratum = {stratum}")
    schedule = replace(Waves.sized_for(ratings, model), blocks_per_group=1)
    return train_in_waves(ratings, model, schedule, schedule.of_stratum(stratum))


def sgd_epoch(
    ratings: DataFrame, model: Model, epochs: int = 1, writer: Writer | None = None
) -> DataFrame:
    """Run one SGD step per epoch on every rating that has both vectors.

    Args:
        ratings: One row per pair, with an optional `weight` that scales its step. It is read
            multiple times, so it should be a stored or materialized table. If it has the model's
            `stratum` as a partition column, each wave reads only its own partitions.
        writer: Writes the result directly, avoiding a copy of a large model in scratch space.

    Returns:
        `side, id, n_visits, features` for every vector of the model.
    """
    if model.settings.shard_ratings:
        trained = train_in_shards(_prepare_ratings(ratings, model), model, epochs)
    else:
        schedule = Waves.sized_for(ratings, model)
        wave_ids = list(schedule.of_pass()) * epochs
        if wave_ids and should_train_in_place(model):
            return train_in_place(
                ratings, model, schedule, wave_ids, writer or materialize
            )
        trained = train_in_waves(ratings, model, schedule, wave_ids)
    return writer(trained) if writer else trained


def should_train_in_place(model: Model) -> bool:
    """Return whether the model is too large to shuffle in every wave of exact (unsharded) SGD."""
    max_shuffle_bytes = limit(model.factors.sparkSession, MOVING_MODEL_BYTES)
    can_shuffle = (
        is_small(model.factors)
        and estimate_input_bytes(model.factors) <= max_shuffle_bytes
    )
    return not can_shuffle and not model.settings.shard_ratings


def train_in_place(
    ratings: DataFrame,
    model: Model,
    schedule: Waves,
    wave_ids: Sequence[int],
    writer: Writer = materialize,
) -> DataFrame:
    """Like `train_in_waves`, but shuffle only items between waves and write out the result."""
    ratings = _prepare_ratings(ratings, model).selectExpr(
        "*", f"{schedule.wave_of_rating()} AS wave"
    )
    vectors = model.factors.selectExpr(*VECTOR_KEY, "0L AS n_visits", "features")
    chunks = list(batched(wave_ids, _WAVES_PER_CHUNK_IN_PLACE))
    for chunk_no, chunk in enumerate(chunks, start=1):
        chunk_ratings = ratings.filter(F.col("wave").isin(*chunk)).drop("stratum")
        item_waves = chunk_ratings.select("item_id", "wave").dropna().distinct()
        cells = _partition_by_cell(
            union_for_arrow(_to_wave_rows(vectors), chunk_ratings, item_waves),
            schedule,
            chunk[0],
        )
        with batches_by_rows(cells.sparkSession):
            vectors = train_with_item_rotation(
                cells,
                schedule,
                chunk,
                writer if chunk_no == len(chunks) else materialize,
            )
    return vectors


def train_in_waves(
    ratings: DataFrame, model: Model, schedule: Waves, wave_ids: Sequence[int]
) -> DataFrame:
    """Run the given waves in order and return all vectors in the same format as `sgd_epoch`."""
    ratings = _prepare_ratings(ratings, model).selectExpr(
        "*", f"{schedule.wave_of_rating()} AS wave"
    )
    if len(schedule.of_pass()) > _WAVES_PER_CHUNK:
        # With many waves, partition by wave so that each one scans only its own ratings.
        ratings = materialize(ratings.hint("rebalance", "wave"), partition_by=["wave"])

    vectors = model.factors.selectExpr(*VECTOR_KEY, "0L AS n_visits", "features")
    chunk_fraction = min(1, _WAVES_PER_CHUNK / len(schedule.of_pass()))
    for chunk_no, chunk in enumerate(batched(wave_ids, _WAVES_PER_CHUNK)):
        if schedule.ratings_per_vector * chunk_fraction >= _DENSE_RATINGS_PER_VECTOR:
            vectors = _run_wave_chunk(
                ratings, materialize(vectors) if chunk_no else vectors, schedule, chunk
            )
            continue
        # Prune the vectors this chunk doesn't update to avoid shuffling them in every wave.
        active_keys = explode_by_side(
            _filter_ratings_by_wave(ratings, schedule, chunk)
        ).distinct()
        flagged = vectors.join(
            active_keys.selectExpr("*", "1 AS in_leg"), VECTOR_KEY, "left"
        )
        flagged = materialize(flagged.fillna({"in_leg": 0}), partition_by=["in_leg"])
        trained = _run_wave_chunk(
            ratings, flagged.filter("in_leg = 1"), schedule, chunk
        )
        vectors = trained.union(flagged.filter("in_leg = 0").drop("in_leg"))
    return vectors


def _run_wave_chunk(
    ratings: DataFrame, vectors: DataFrame, schedule: Waves, leg: Sequence[int]
) -> DataFrame:
    ratings = ratings.selectExpr("*", "0L AS n_visits", "array() AS features")
    vectors = _to_wave_rows(vectors)
    train = partial(
        train_sorted, settings=schedule.settings, schema=arrow_schema(_WAVE_ROW_SCHEMA)
    )
    for wave in leg:
        rows = vectors.union(_filter_ratings_by_wave(ratings, schedule, [wave]))
        vectors = _partition_by_cell(rows, schedule, wave).mapInArrow(
            train, _WAVE_ROW_SCHEMA
        )
    return vectors.selectExpr(
        "if(user_id IS NULL, 'v', 'u') AS side",
        "coalesce(user_id, item_id) AS id",
        "n_visits",
        "features",
    )


def _to_wave_rows(vectors: DataFrame) -> DataFrame:
    # Ratings and vectors share one schema, in which a vector row has only one of the two ids set.
    return vectors.selectExpr(
        "if(side = 'u', id, NULL) AS user_id",
        "if(side = 'v', id, NULL) AS item_id",
        "double(NULL) AS rating",
        "double(NULL) AS weight",
        "n_visits",
        "features",
    )


def _partition_by_cell(df: DataFrame, schedule: Waves, wave: int) -> DataFrame:
    partitioned = df.repartitionById(schedule.n_groups, F.expr(schedule.cell_in(wave)))
    return partitioned.sortWithinPartitions(*schedule.order_in_cell())


def _filter_ratings_by_wave(
    ratings: DataFrame, schedule: Waves, wave_ids: Sequence[int]
) -> DataFrame:
    strata = sorted(
        {stratum for wave in wave_ids for stratum in schedule.strata_in(wave)}
    )
    filtered = ratings.filter(
        F.col("stratum").isin(strata) & F.col("wave").isin(*wave_ids)
    )
    return filtered.drop("stratum", "wave")


def _prepare_ratings(ratings: DataFrame, model: Model) -> DataFrame:
    weight_sql = "double(weight)" if "weight" in ratings.columns else "1D"
    stratum_sql = (
        "stratum" if "stratum" in ratings.columns else tiles.stratum(model.settings)
    )
    return ratings.selectExpr(
        *PAIR_KEY, "rating", f"{weight_sql} AS weight", f"{stratum_sql} AS stratum"
    )
