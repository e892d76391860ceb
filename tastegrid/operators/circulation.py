"""SGD training waves that keep user vectors in their partition and shuffle only item vectors.

A user stays in the same cell for all waves, so users and their ratings are partitioned once and
each wave is computed from the previous wave's cached partitions. This uses pair RDDs because a
DataFrame loses its partitioning after a Python function and would be shuffled again.

Each item is routed directly to the next cell that has a rating for it and stays there until that
wave runs. Rarely rated items are therefore rarely shuffled, regardless of the number of waves.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.arrow import find_indices, column_to_numpy, to_list_array
from tastegrid.operators.descent import LiveVectors, run_sgd
from tastegrid.operators.waves import Waves
from tastegrid.scaling.bundles import serialize_compressed
from tastegrid.scaling.cells import map_batches
from tastegrid.scaling.limits import CELL_ROWS, limit
from tastegrid.scaling.scratch import Writer
from tastegrid.schemas import PAIR_KEY
from tastegrid.settings import Settings

_BYTES_PER_ROW = 48


class _UserBlock(NamedTuple):
    """A block of consecutive users in a cell, with their ratings keyed by wave."""

    users: LiveVectors
    ratings: dict[int, pa.Table]


class _ItemBlock(NamedTuple):
    """A block of items in a cell that are scheduled for the same wave.

    Attributes:
        turn: The index of that wave in `leg`, the sequence of waves being run.
        stops: Mask of whether each item has a rating in each turn. The last column is a sentinel
            that marks the end of the sequence.
    """

    turn: int
    items: LiveVectors
    stops: np.ndarray


class _OutgoingItems(NamedTuple):
    """Items that a cell has just trained and that must be shuffled to their next cell."""

    visit: _ItemBlock


def train_with_item_rotation(
    cells: DataFrame, waves: Waves, leg: Sequence[int], write: Writer
) -> DataFrame:
    """Eagerly run the waves in `leg` and pass `side, id, n_visits, features` to `write`.

    Args:
        cells: One partition per cell of the first wave, sorted as `train_sorted` expects, but
            containing the ratings for all waves, each labeled with its `wave`. Alongside the item
            vectors, rows with only `item_id, wave` list the waves in which each item has a rating.
    """
    spark = cells.sparkSession
    settings = waves.settings
    run_bytes = limit(spark, CELL_ROWS) * _BYTES_PER_ROW
    batches = map_batches(
        cells, _serialize_batch, "batch BINARY"
    ).rdd.mapPartitionsWithIndex(_key_by_cell)
    incoming = batches.partitionBy(waves.n_groups, int)
    unpack_cell = partial(
        _unpack_cell, leg=leg, rank=settings.rank, run_bytes=run_bytes
    )
    cached_rdds: list[RDD] = []

    def train_wave(parts: RDD, turn: int) -> None:
        train_cell = partial(_train_cell, turn=turn, leg=leg, settings=settings)
        trained = parts.mapPartitions(train_cell, preservesPartitioning=True)
        cached_rdds.append(trained.persist(StorageLevel.MEMORY_AND_DISK))

    try:
        train_wave(
            incoming.mapPartitionsWithIndex(unpack_cell, preservesPartitioning=True), 0
        )
        for turn in range(1, len(leg)):
            route_items = partial(
                _route_outgoing_items,
                wave=leg[turn - 1],
                leg=leg,
                n_cells=waves.n_groups,
            )
            outgoing = (
                cached_rdds[-1]
                .mapPartitions(route_items)
                .partitionBy(waves.n_groups, int)
            )
            outgoing.count()
            # Shuffle cleanup follows the lineage until it reaches a cached RDD, so unpersist after it.
            incoming.cleanShuffleDependencies(blocking=True)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist(blocking=True)
            incoming = outgoing
            train_wave(incoming.union(cached_rdds[-1]), turn)

        vectors = write(
            unpack_vector_rows(spark, cached_rdds[-1].values().flatMap(_to_vector_rows))
        )
        incoming.cleanShuffleDependencies(blocking=True)
        return vectors
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def unpack_vector_rows(spark: SparkSession, rows: RDD) -> DataFrame:
    """Convert an RDD of `packed_rows` output to a DataFrame of `side, id, n_visits, features`."""
    schema_prefix = "side STRING, id BIGINT, n_visits BIGINT, features"
    packed = spark.createDataFrame(rows, f"{schema_prefix} BINARY", verifySchema=False)
    return map_batches(packed, _unpack_features, f"{schema_prefix} ARRAY<DOUBLE>")


def _serialize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    yield ([serialize_compressed(batch)],)


def _key_by_cell(cell: int, rows: Iterable[Sequence]) -> Iterator[tuple]:
    return ((cell, batch) for (batch,) in rows)


def _unpack_cell(
    cell: int, parts: Iterable[tuple], leg: Sequence[int], rank: int, run_bytes: int
) -> Iterator[tuple]:
    """Deserialize a cell's sorted rows into its initial item block, followed by its user blocks."""
    tables = (pa.ipc.open_stream(batch).read_all() for _, batch in parts)
    splits = (
        (t[: t["user_id"].null_count], t[t["user_id"].null_count :]) for t in tables
    )
    chunks = filter(len, chain.from_iterable(splits))
    for is_item_group, group in groupby(
        chunks, lambda chunk: chunk["user_id"].null_count > 0
    ):
        if is_item_group:
            yield cell, _build_initial_item_block(pa.concat_tables(group), leg, rank)
        else:
            yield from (
                (cell, _build_user_block(rows, rank))
                for rows in _rebatch_by_user(group, run_bytes)
            )


def _build_initial_item_block(
    rows: pa.Table, leg: Sequence[int], rank: int
) -> _ItemBlock:
    items = LiveVectors.of(rows.filter(rows["wave"].is_null()), "item_id", rank)
    item_waves = rows.select(["item_id", "wave"]).filter(rows["wave"].is_valid())
    positions = find_indices(items.ids, column_to_numpy(item_waves, "item_id"))
    wave_ids = column_to_numpy(item_waves, "wave")
    schedule = np.zeros((len(items.ids), len(leg) + 1), bool)
    schedule[:, -1] = True
    for turn, wave in enumerate(leg):
        schedule[positions[(wave_ids == wave) & (positions >= 0)], turn] = True
    return _ItemBlock(0, items, schedule)


def _rebatch_by_user(tables: Iterable[pa.Table], run_bytes: int) -> Iterator[pa.Table]:
    """Rebatch sorted rows into tables of about `run_bytes` without splitting a user's rows."""
    buffer, buffered_bytes = [], 0
    for table in tables:
        buffered_bytes += table.nbytes
        last_user_start = pc.index(table["user_id"], table["user_id"][-1]).as_py()
        if buffered_bytes >= run_bytes and last_user_start:
            yield pa.concat_tables([*buffer, table[:last_user_start]])
            buffer = []
            buffered_bytes = 0
            table = table[last_user_start:]
        buffer.append(table)
    yield pa.concat_tables(buffer)


def _build_user_block(rows: pa.Table, rank: int) -> _UserBlock:
    users = LiveVectors.of(rows.filter(rows["item_id"].is_null()), "user_id", rank)
    rating_rows = rows.select([*PAIR_KEY, "rating", "weight", "wave"]).filter(
        rows["item_id"].is_valid()
    )
    rating_rows = rating_rows.combine_chunks()
    ratings = rating_rows.drop_columns("wave")
    wave_ids = rating_rows["wave"]
    distinct_waves = wave_ids.unique().to_pylist()
    return _UserBlock(
        users,
        {wave: ratings.filter(pc.equal(wave_ids, wave)) for wave in distinct_waves},
    )


def _train_cell(
    parts: Iterable[tuple], turn: int, leg: Sequence[int], settings: Settings
) -> Iterator[tuple]:
    """Train one wave in a cell. The wave's item blocks must precede the user blocks.

    Only those items and one user block are held in memory at a time.
    """
    wave, *remaining_waves = leg[turn:]
    pending_blocks, active_block = [], None
    for cell, part in parts:
        if isinstance(part, _UserBlock):
            if pending_blocks:
                pending_blocks, active_block = [], _concat_item_blocks(pending_blocks)
            if active_block and wave in part.ratings:
                run_sgd(part.users, active_block.items, part.ratings[wave], settings)
            yield cell, _UserBlock(
                part.users,
                {w: r for w, r in part.ratings.items() if w in remaining_waves},
            )
        elif isinstance(part, _ItemBlock) and part.turn == turn:
            pending_blocks.append(part)
        elif isinstance(part, _ItemBlock):
            yield cell, part
    if active_block or pending_blocks:
        for next_block in _split_by_next_turn(
            active_block or _concat_item_blocks(pending_blocks)
        ):
            yield cell, (
                _OutgoingItems(next_block) if next_block.turn < len(leg) else next_block
            )


def _concat_item_blocks(blocks: Sequence[_ItemBlock]) -> _ItemBlock:
    block_arrays = (
        (b.items.ids, b.items.matrix, b.items.n_visits, b.stops) for b in blocks
    )
    *columns, schedule = map(np.concatenate, zip(*block_arrays))
    return _ItemBlock(blocks[0].turn, LiveVectors("item_id", *columns), schedule)


def _split_by_next_turn(block: _ItemBlock) -> Iterator[_ItemBlock]:
    next_turns = block.turn + 1 + block.stops[:, block.turn + 1 :].argmax(axis=1)
    for turn in np.unique(next_turns).tolist():
        yield _ItemBlock(
            turn, block.items[next_turns == turn], block.stops[next_turns == turn]
        )


def _route_outgoing_items(
    parts: Iterable[tuple], wave: int, leg: Sequence[int], n_cells: int
) -> Iterator[tuple]:
    for cell, part in parts:
        if isinstance(part, _OutgoingItems):
            yield (cell + wave - leg[part.visit.turn]) % n_cells, part.visit


def _to_vector_rows(part: _UserBlock | _ItemBlock) -> Iterator[tuple]:
    side, vectors = (
        ("u", part.users) if isinstance(part, _UserBlock) else ("v", part.items)
    )
    return vectors.packed_rows(side)


def _unpack_features(batch: pa.RecordBatch) -> Iterator[tuple]:
    matrix = np.frombuffer(b"".join(batch["features"].to_pylist())).reshape(
        len(batch), -1
    )
    yield batch["side"], batch["id"], batch["n_visits"], to_list_array(matrix)
