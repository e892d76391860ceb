"""Pairwise comparison of rows within a group, partitioned into tiles of bounded size.

A tile is the unit of data that a task holds in memory at a time. Each row has a `side`, and two
rows are compared if their sides sum to zero: a block compared with itself has side 0, and two
different blocks have sides -1 and 1. Pairs are generated only within the task.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import get_stage_parallelism
from tastegrid.scaling.scratch import materialize


def assign_tiles(
    df: DataFrame,
    group_weights: DataFrame,
    active_condition: str,
    id_col: str,
    block_weight: int,
    self_join_condition: str = "true",
) -> DataFrame:
    """Add `tile` and `side`, replicating rows so each pair to compare is in exactly one tile.

    Active rows are compared with all rows in their `group`, passive rows only with active ones.

    Args:
        group_weights: The groups to tile, with `active_weight` (positive) and `passive_weight`.
        active_condition: SQL predicate over both DataFrames that identifies active rows.
        id_col: The column that uniquely identifies a row within its group.
        block_weight: Approximate weight of each of a tile's two blocks.
        self_join_condition: SQL predicate for the groups whose active rows are also compared with
            each other.
    """
    block_counts = (
        f"ceil({kind}_weight / {block_weight}) AS n_{kind}"
        for kind in ("active", "passive")
    )
    id_hash = f"xxhash64({id_col})"
    block = f"if({active_condition}, pmod({id_hash}, n_active), n_active + pmod({id_hash}, n_passive)) AS block"
    first_block = f"if({active_condition} AND NOT ({self_join_condition}), n_active, 0)"
    last_block = f"n_active + if({active_condition}, n_passive, 0) - 1"
    other_block = f"explode(if({first_block} <= {last_block}, sequence({first_block}, {last_block}), array())) AS other"
    tile = "xxhash64(group, least(block, other), greatest(block, other)) AS tile"
    return (
        lookup_join(
            df,
            materialize(group_weights.selectExpr("*", *block_counts)),
            "group",
            "inner",
        )
        .selectExpr("*", block, other_block)
        .selectExpr(*df.columns, tile, "int(sign(block - other)) AS side")
    )


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to batches of complete tiles, passing each batch and its tile offsets."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tile_ids = batch["tile"].to_numpy()
            starts = np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1
            yield from func(batch, np.concatenate([[0], starts, [len(tile_ids)]]))

    partitioned_df = df.repartition(
        get_stage_parallelism(df), "tile"
    ).sortWithinPartitions("tile", "side")
    return partitioned_df.mapInArrow(process_partition, schema)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (buffer and buffer[0]["tile"][0].as_py() != tile_ids[-1]):
            yield pa.concat_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.concat_batches(buffer)
