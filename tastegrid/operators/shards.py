"""SGD on independent shards, with parameter averaging after each stratum.

A shard holds a subset of one block's users, all their ratings, and a replica of each item they
rated; a hot user is split across shards and replicated like an item. Within a stratum, blocks share
no items, so replicas are only averaged across the shards of one block. An epoch takes one stage per
stratum, each with arbitrary parallelism. The trade-off is that the result differs from sequential
SGD once blocks have multiple shards (McDonald et al., "Distributed Training Strategies for the
Structured Perceptron", NAACL 2010).

Users stay in their cached shard for an epoch, and only the shared vectors are shuffled: once to
each task that trains them in a stratum, and back as one partial sum per task. This uses pair RDDs
because a DataFrame loses its partitioning after a Python function and would be shuffled again.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.model import Model
from tastegrid.operators import tiles
from tastegrid.operators.circulation import unpack_vector_rows
from tastegrid.operators.descent import LiveVectors, run_sgd
from tastegrid.operators.factors import VECTOR_KEY
from tastegrid.operators.ratings import explode_by_side
from tastegrid.scaling.cells import (
    round_up_to_cores,
    primary_cell_sql,
    assign_groups_to_cells,
    apply_per_cell,
)
from tastegrid.scaling.limits import CELL_ROWS, limit, count_required_parts
from tastegrid.scaling.scratch import materialize
from tastegrid.schemas import PAIR_KEY
from tastegrid.session import batches_by_rows
from tastegrid.settings import Settings

# A replica with no updates (its ratings all lacked the other vector) affects the average only if
# no other replica was updated either.
_IDLE_WEIGHT = 2.0**-100


class _Shard(NamedTuple):
    """The user vectors local to one shard, and the shard's ratings by stratum."""

    users: LiveVectors
    ratings: dict[int, pa.Table]


class _SharedVector(NamedTuple):
    """An item or split-user vector, with the `(stratum, task)` pairs in which it is trained."""

    vector: np.ndarray
    n_visits: int
    stops: list[tuple[int, int]]


class _Sum(NamedTuple):
    """A partial sum of a shared vector's trained replicas, weighted by step count."""

    vector: np.ndarray
    weight: float
    n_steps: int

    def plus(self, other: "_Sum") -> "_Sum":
        return _Sum(*(left + right for left, right in zip(self, other)))


def train_in_shards(ratings: DataFrame, model: Model, epochs: int) -> DataFrame:
    """Train eagerly on ratings with `weight` and `stratum`. Return vectors as `sgd_epoch` does."""
    spark = ratings.sparkSession
    settings = model.settings
    n_blocks = model.settings.num_blocks
    ratings = ratings.withColumn("user_id", F.expr("bigint(user_id)"))
    assignment = assign_groups_to_cells(
        ratings, "user_id", "item_id", n_blocks * settings.shard_ratings
    )
    shard_id = F.expr(f"int(cell * {n_blocks} + {tiles.user_block_sql(settings)})")
    ratings = materialize(assignment.rows.withColumn("cell", shard_id))
    n_shards = n_blocks * assignment.n_cells
    strata = sorted(
        stratum for (stratum,) in ratings.select("stratum").distinct().collect()
    )

    min_tasks = count_required_parts(
        assignment.n_cells * settings.shard_ratings, limit(spark, CELL_ROWS)
    )
    # Use a multiple of the block count so that a task's shards all train the same items per stratum.
    n_tasks = min(
        n_shards,
        n_blocks * count_required_parts(round_up_to_cores(spark, min_tasks), n_blocks),
    )
    vector_refs = explode_by_side(
        ratings, "is_split", "stratum", f"cell % {n_tasks} AS task"
    )
    routes = (
        vector_refs.filter("side = 'v' OR is_split")
        .drop("is_split")
        .distinct()
        .groupBy(*VECTOR_KEY)
    )
    routes = materialize(
        routes.agg(F.expr("collect_list(struct(stratum, task)) AS stops"))
    )
    split_users = materialize(
        routes.filter("side = 'u'").selectExpr(*VECTOR_KEY, "true AS is_split")
    )

    vectors = model.factors.selectExpr(*VECTOR_KEY, "0L AS n_visits", "features")
    for _ in range(epochs):
        flagged = vectors.join(F.broadcast(split_users), VECTOR_KEY, "left")
        shared = flagged.filter("side = 'v' OR is_split").join(
            routes, VECTOR_KEY, "left"
        )
        users = flagged.filter("side = 'u' AND is_split IS NULL").selectExpr(
            "bigint(id) AS user_id",
            "n_visits",
            "features",
            f"{primary_cell_sql('bigint(id)', assignment.n_cells)} AS cell",
        )
        inputs = {"ratings": ratings, "users": users.withColumn("cell", shard_id)}
        inputs = {
            name: df.selectExpr("*", "cell AS shard") for name, df in inputs.items()
        }
        serialize = partial(_serialize_shard, rank=settings.rank)
        serialized = apply_per_cell(
            serialize, "shard INT, content BINARY", n_tasks, **inputs
        )
        with batches_by_rows(spark):
            shards = (
                serialized.rdd.map(tuple)
                .partitionBy(n_tasks, int)
                .mapValues(cloudpickle.loads)
            )
            vectors = _run_pass(shards, shared, strata, settings)
    return vectors


def _run_pass(
    shards: RDD, vectors: DataFrame, strata: Sequence[int], settings: Settings
) -> DataFrame:
    """Train the shards and shared vectors for one epoch, and return all vectors materialized."""
    n_tasks = shards.getNumPartitions()
    shared = vectors.rdd.map(_to_shared_vector_entry).partitionBy(n_tasks)
    cached_rdds = []
    try:
        for stratum in strata:
            replicas = shared.flatMap(
                partial(_replicate_to_tasks, stratum=stratum)
            ).partitionBy(n_tasks, int)
            train = partial(_train_task, stratum=stratum, settings=settings)
            shards = replicas.union(shards).mapPartitions(
                train, preservesPartitioning=True
            )
            cached_rdds.append(shards.persist(StorageLevel.MEMORY_AND_DISK))
            sums = shards.values().flatMap(_get_partial_sums).partitionBy(n_tasks)
            shared = sums.union(shared).mapPartitions(
                _average_shared_vectors, preservesPartitioning=True
            )
            cached_rdds.append(shared.persist(StorageLevel.MEMORY_AND_DISK))
            shared.count()
            while len(cached_rdds) > 2:
                cached_rdds.pop(0).unpersist(blocking=True)
        rows = (
            shards.values()
            .flatMap(_to_user_rows)
            .union(shared.map(_to_shared_vector_row))
        )
        return materialize(unpack_vector_rows(vectors.sparkSession, rows))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _serialize_shard(ratings: pa.Table, users: pa.Table, rank: int) -> Iterator[tuple]:
    shard_id = (ratings if len(ratings) else users)["shard"][0].as_py()
    ratings = ratings.sort_by([(key, "ascending") for key in PAIR_KEY])
    rows = ratings.drop_columns(["shard", "stratum"])
    strata = ratings["stratum"]
    by_stratum = {
        n: rows.filter(pc.equal(strata, n)) for n in strata.unique().to_pylist()
    }
    yield [shard_id], [
        cloudpickle.dumps(_Shard(LiveVectors.of(users, "user_id", rank), by_stratum))
    ]


def _to_shared_vector_entry(row) -> tuple:
    routes = [tuple(route) for route in row.stops or ()]
    return (row.side, row.id), _SharedVector(
        np.array(row.features, float), row.n_visits, routes
    )


def _replicate_to_tasks(entry: tuple, stratum: int) -> Iterator[tuple]:
    key, shared = entry
    return (
        (task, {key: shared.vector})
        for route_stratum, task in shared.stops
        if route_stratum == stratum
    )


def _train_task(
    parts: Iterable[tuple], stratum: int, settings: Settings
) -> Iterator[tuple]:
    """Train each of a task's shards from the same shared vectors, which must precede the shards."""
    initial_vectors, sums = {}, {}
    for task, part in parts:
        if isinstance(part, dict):
            initial_vectors.update(part)
        elif isinstance(part, _Shard):
            if stratum in part.ratings:
                for key, replica in _train_shard(
                    part, stratum, initial_vectors, settings
                ):
                    sums[key] = sums[key].plus(replica) if key in sums else replica
            yield task, part
    if sums:
        yield task, list(sums.items())


def _train_shard(
    shard: _Shard, stratum: int, initial_vectors: dict, settings: Settings
) -> list[tuple]:
    """Update a shard's local users in place and return its weighted shared-vector replicas."""

    def copy_shared_vectors(side: str, referenced_ids: pa.ChunkedArray) -> LiveVectors:
        ids = [
            key
            for key in referenced_ids.unique().to_pylist()
            if (side, key) in initial_vectors
        ]
        matrix = np.array([initial_vectors[side, key] for key in ids]).reshape(
            -1, settings.rank
        )
        return LiveVectors(
            "id", np.array(ids, np.int64), matrix, np.zeros(len(ids), np.int64)
        )

    local_users = shard.users
    ratings = shard.ratings.pop(stratum)
    users = local_users.followed_by(
        copy_shared_vectors("u", ratings.filter(ratings["is_split"])["user_id"])
    )
    items = copy_shared_vectors("v", ratings["item_id"])
    n_local = len(local_users.ids)
    run_sgd(users, items, ratings, settings)
    local_users.matrix, local_users.n_visits = (
        users.matrix[:n_local],
        users.n_visits[:n_local],
    )
    replicas = []
    for side, vectors in ("u", users[n_local:]), ("v", items):
        weights = np.maximum(vectors.n_visits, _IDLE_WEIGHT)
        sums = map(
            _Sum,
            vectors.matrix * weights[:, None],
            weights.tolist(),
            vectors.n_visits.tolist(),
        )
        replicas += zip(zip(repeat(side), vectors.ids.tolist()), sums)
    return replicas


def _get_partial_sums(part: _Shard | list) -> list[tuple]:
    return [] if isinstance(part, _Shard) else part


def _average_shared_vectors(parts: Iterable[tuple]) -> Iterator[tuple]:
    """Set each shared vector to the weighted mean of its replicas, whose sums must precede it."""
    sums = {}
    for key, part in parts:
        if isinstance(part, _Sum):
            sums[key] = sums[key].plus(part) if key in sums else part
        elif total := sums.pop(key, None):
            mean = total.vector / total.weight
            yield key, _SharedVector(mean, part.n_visits + total.n_steps, part.stops)
        else:
            yield key, part


def _to_user_rows(part: _Shard | list) -> Iterable[tuple]:
    return part.users.packed_rows("u") if isinstance(part, _Shard) else ()


def _to_shared_vector_row(entry: tuple) -> tuple:
    key, shared = entry
    return *key, shared.n_visits, shared.vector.tobytes()
