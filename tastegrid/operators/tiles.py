"""Partition the rating matrix into tiles, blocks and strata.

A *tile* is a rectangle of consecutive user and item ids. Tile rows are assigned round-robin to
`num_blocks` *blocks*, and each wrapped diagonal of tiles is a *stratum*. Within a stratum, blocks
have disjoint users and items, so they can be trained in parallel.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.limits import get_stage_parallelism
from tastegrid.schemas import PAIR_KEY
from tastegrid.settings import DEFAULT_SETTINGS, Settings

TILE_KEY = ["tile_row", "tile_col"]


def tile_row_sql(settings: Settings) -> str:
    """Return SQL for the tile row of `user_id`."""
    return f"user_id DIV {settings.tile_height}"


def tile_col_sql(settings: Settings) -> str:
    """Return SQL for the tile column of `item_id`."""
    return f"item_id DIV {settings.tile_width}"


def user_block_sql(settings: Settings) -> str:
    """Return SQL for the block of `user_id`, which also holds the user's ratings."""
    return f"int(pmod({tile_row_sql(settings)}, {settings.num_blocks}))"


def item_block_sql(settings: Settings) -> str:
    """Return SQL for the block that `item_id` is assigned to in stratum 0."""
    return f"int(pmod({tile_col_sql(settings)}, {settings.num_blocks}))"


def stratum(settings: Settings) -> str:
    """Return SQL for the stratum of a rating."""
    return f"int(pmod({tile_col_sql(settings)} - {tile_row_sql(settings)}, {settings.num_blocks}))"


def assign_tiles(
    ratings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each rating's `tile_row, tile_col` and its `row_offset, col_offset` within the tile."""
    return ratings.selectExpr(
        "*",
        f"{tile_row_sql(settings)} AS tile_row",
        f"{tile_col_sql(settings)} AS tile_col",
        f"int(user_id % {settings.tile_height}) AS row_offset",
        f"int(item_id % {settings.tile_width}) AS col_offset",
    )


def assign_strata(
    ratings: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each rating's `block_no` and `stratum`."""
    exprs = f"{user_block_sql(settings)} AS block_no", f"{stratum(settings)} AS stratum"
    return ratings.selectExpr("*", *exprs)


def select_tiles(
    ratings: DataFrame, tile_keys: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter ratings to the given `tile_row, tile_col` keys, ignoring duplicate keys."""
    tiles = tile_keys.selectExpr(
        "tile_row AS picked_row", "tile_col AS picked_col"
    ).distinct()
    join_condition = f"{tile_row_sql(settings)} = picked_row AND {tile_col_sql(settings)} = picked_col"
    return ratings.join(tiles, F.expr(join_condition), "left_semi")


def compute_tile_occupancy(
    df: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows and distinct pairs per non-empty tile, tile row and tile column.

    `grain` identifies each row's aggregation level; a rolled-up coordinate is -1.
    """
    pair_counts = assign_tiles(df.groupBy(*PAIR_KEY).count(), settings)
    tile_counts = pair_counts.groupBy(*TILE_KEY).agg(
        F.expr("sum(count) n_rows"), F.expr("count(*) n_pairs")
    )
    totals = tile_counts.groupingSets(
        [TILE_KEY, ["tile_row"], ["tile_col"]], *TILE_KEY
    ).agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_pairs) AS n_pairs"))
    return totals.selectExpr(
        "CASE WHEN tile_col IS NULL THEN 'row' WHEN tile_row IS NULL THEN 'col'"
        " ELSE 'tile' END AS grain",
        "coalesce(tile_row, -1) AS tile_row",
        "coalesce(tile_col, -1) AS tile_col",
        "n_rows",
        "n_pairs",
    )


def compute_block_load(
    ratings: DataFrame,
    block_counts: Sequence[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the total and maximum block load for each candidate `num_blocks` and stratum."""
    candidates = (replace(settings, num_blocks=count) for count in block_counts)
    assignments_sql = ", ".join(
        f"({s.num_blocks}, {stratum(s)}, {user_block_sql(s)})" for s in candidates
    )
    block_key = ["num_blocks", "stratum", "block_no"]
    # Partition by user so that a user's aggregation state is not duplicated across tasks.
    pairs = ratings.select(*PAIR_KEY).repartition(
        get_stage_parallelism(ratings), "user_id"
    )
    assignments = pairs.selectExpr(
        *PAIR_KEY, f"inline(array({assignments_sql})) AS ({', '.join(block_key)})"
    )
    loads = union_by_name(
        assignments.selectExpr(*block_key, "1 AS n_ratings"),
        _get_block_vectors(assignments),
    )
    block_totals = loads.groupBy(*block_key).agg(
        F.expr("sum(n_ratings) AS n_ratings"), F.expr("sum(n_vectors) AS n_vectors")
    )
    return block_totals.groupBy("num_blocks", "stratum").agg(
        F.expr("sum(n_ratings) AS n_ratings"),
        F.expr("count(*) AS n_blocks"),
        F.expr("max(n_ratings) AS max_block_ratings"),
        F.expr("max(n_vectors) AS max_block_vectors"),
    )


def _get_block_vectors(assignments: DataFrame) -> DataFrame:
    """Return one row per vector in each block, deduplicating its strata with 64-bit bitmaps."""
    stack_args = (
        "'u', user_id, block_no, 'v', item_id, pmod(block_no + stratum, num_blocks)"
    )
    vector_refs = assignments.selectExpr(
        "num_blocks",
        "stratum",
        f"stack(2, {stack_args}) AS (side, id, home)",
        "stratum >> 6 AS word",
    )
    bitmaps = vector_refs.groupBy("num_blocks", "side", "id", "home", "word").agg(
        F.expr("bit_or(shiftleft(1L, stratum % 64)) AS bits")
    )
    strata_sql = (
        "explode(sequence(64 * word, least(64 * word + 63, num_blocks - 1))) AS stratum"
    )
    vector_strata = bitmaps.selectExpr("*", strata_sql).filter(
        "getbit(bits, stratum % 64) = 1"
    )
    block_no_sql = "if(side = 'u', home, pmod(home - stratum, num_blocks)) AS block_no"
    return vector_strata.selectExpr(
        "num_blocks", "stratum", block_no_sql, "1 AS n_vectors"
    )
