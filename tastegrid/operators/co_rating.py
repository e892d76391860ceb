"""Item neighbors from the ratings alone: the Pearson correlation over common raters.

The correlations need six sums per pair of items, which are sparse matrix products. Items are cut
into groups by popularity, a user's ratings within one group form a *strip*, and a task multiplies
the strips of two groups and adds them up over many users before anything becomes a row.

The sums are of the ratings' excess over the least common rating of each item. So they are zero
exactly if all those ratings are equal, and lose no digits however close or large the ratings are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.arrow import flatten_list_column
from tastegrid.operators.recommend import SIMILARITY_DECIMALS
from tastegrid.scaling.joins import lookup_join, join_key_parts
from tastegrid.scaling.limits import (
    CELL_ROWS,
    limit,
    count_required_parts,
    get_stage_parallelism,
)
from tastegrid.scaling.ordering import add_global_row_number, add_group_row_number
from tastegrid.scaling.scratch import arrow_schema, materialize
from tastegrid.schemas import PAIR_KEY

_PARTIAL_SUMS_SCHEMA = (
    "a BIGINT, b BIGINT, least_x DOUBLE, least_y DOUBLE, "
    "n DOUBLE, x DOUBLE, y DOUBLE, xx DOUBLE, yy DOUBLE, xy DOUBLE"
)

# Strips are streamed and carry no vectors, so a shard can be several times the size of a cell.
_CELLS_PER_SHARD = 5

_TERMS_PER_CHUNK = 1 << 18

# Inside a task, the slots a and b are the one number a * _SLOTS + b.
_MAX_SLOTS = 1 << 31


@dataclass(frozen=True)
class _ShardLayout:
    """Nearly every user has strips in the first groups, so their products are sharded by user."""

    group_size: int
    busy_groups: int
    n_shards: int


class _Sums(NamedTuple):
    """A count and the sums of two variables and their products, as arrays or as columns."""

    n: np.ndarray | Column
    x: np.ndarray | Column
    y: np.ndarray | Column
    xx: np.ndarray | Column
    yy: np.ndarray | Column
    xy: np.ndarray | Column

    def shifted(self, dx: np.ndarray | Column, dy: np.ndarray | Column) -> "_Sums":
        """The sums after adding `dx` to every x and `dy` to every y."""
        x, y = self.x + self.n * dx, self.y + self.n * dy
        xx = self.xx + dx * (self.x + x)
        yy = self.yy + dy * (self.y + y)
        return _Sums(self.n, x, y, xx, yy, self.xy + dx * y + dy * self.x)


def co_rated_items(
    ratings: DataFrame, k: int = 10, min_common: int = 5, group_size: int = 256
) -> DataFrame:
    """Each item's `k` most positively correlated items with at least `min_common` common raters.

    Returns:
        `item_id, place, other_item_id, n_common, similarity`. Ties go to more common raters and
        then to the smaller id.
    """
    ratings = materialize(ratings.selectExpr(*PAIR_KEY, "rating"))
    # An item with fewer raters than `min_common` cannot have a neighbor.
    raters = ratings.groupBy("item_id").count().filter(f"count >= {min_common}")
    slots = add_global_row_number(raters, [F.desc("count"), "item_id"], "slot")
    shard_ratings = _CELLS_PER_SHARD * limit(ratings.sparkSession, CELL_ROWS)
    n_ratings, n_busy = slots.selectExpr(
        "coalesce(sum(count), 0)", f"count_if(count * {group_size} > {shard_ratings})"
    ).first()
    n_shards = count_required_parts(n_ratings, shard_ratings)
    busy_groups = count_required_parts(n_busy, group_size) if n_shards > 1 else 0

    slots = slots.drop("count")
    layout = _ShardLayout(group_size, busy_groups, n_shards)
    sums = _compute_pair_sums(
        lookup_join(ratings, slots, "item_id", "inner"), layout, min_common
    )
    correlated = (
        sums.filter(f"n >= {min_common} AND x > 0 AND y > 0")
        .selectExpr("*", "n * xx - x * x AS spread_x", "n * yy - y * y AS spread_y")
        .selectExpr(
            "*", "try_divide(n * xy - x * y, sqrt(spread_x * spread_y)) AS similarity"
        )
        .selectExpr("*", f"rint(similarity * 1e{SIMILARITY_DECIMALS}) AS compared")
        .filter("compared > 0")
        .join(slots.toDF("item_a", "a"), "a")
        .join(slots.toDF("item_b", "b"), "b")
    )
    neighbors = correlated.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item_id, other_item_id)",
        "bigint(n) AS n_common",
        "similarity",
        "compared",
    )
    best_first = Window.partitionBy("item_id").orderBy(
        F.desc("compared"), F.desc("n_common"), "other_item_id"
    )
    return (
        neighbors.withColumn("place", F.row_number().over(best_first))
        .filter(f"place <= {k}")
        .selectExpr("item_id", "place", "other_item_id", "n_common", "similarity")
    )


def build_strip_pairs(slotted: DataFrame, group_size: int) -> DataFrame:
    """Every two strips of each user, with `group_a <= group_b`. A busy user spans many tasks."""
    strips = (
        slotted.groupBy("user_id", F.expr(f"slot DIV {group_size} AS group"))
        .agg(F.expr("collect_list(struct(slot, rating)) AS strip"))
        .selectExpr("user_id", "group", "strip.slot", "strip.rating")
    )
    strips = materialize(add_group_row_number(strips, ["user_id"], ["group"]))
    later = strips.toDF("user_id", "group_b", "slots_b", "ratings_b", "n_parts")
    earlier = strips.toDF("user_id", "group_a", "slots_a", "ratings_a", "part")
    return join_key_parts(later, earlier, "user_id")


def _compute_pair_sums(
    slotted: DataFrame, layout: _ShardLayout, min_common: int
) -> DataFrame:
    """The six sums for at least those slots `a < b` that have `min_common` common raters."""
    meetings = build_strip_pairs(slotted, layout.group_size)
    n_shards = f"if(group_b < {layout.busy_groups}, {layout.n_shards}, 1)"
    shard = F.expr(f"pmod(xxhash64(user_id), {n_shards})")
    schema = arrow_schema(_PARTIAL_SUMS_SCHEMA)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs, table in _accumulate_pair_sums(batches, layout.group_size):
            a, b = np.divmod(pairs, _MAX_SLOTS)
            is_partial = b < layout.busy_groups * layout.group_size
            wanted = is_partial | (_Sums(*table[2:]).n >= min_common)
            yield pa.record_batch([a, b, *table], schema=schema).filter(wanted)

    partial_sums = (
        meetings.repartition(
            get_stage_parallelism(slotted), "group_a", "group_b", shard
        )
        .sortWithinPartitions("group_a", "group_b")
        .mapInArrow(add_up, _PARTIAL_SUMS_SCHEMA)
    )
    if not layout.busy_groups:
        return partial_sums
    pair = Window.partitionBy("a", "b")
    shifts = {
        f"d{v}": F.col(f"least_{v}") - F.min(f"least_{v}").over(pair) for v in "xy"
    }
    shifted = _Sums(*map(F.col, _Sums._fields)).shifted(F.col("dx"), F.col("dy"))
    totals = (F.sum(column).alias(name) for name, column in shifted._asdict().items())
    return partial_sums.withColumns(shifts).groupBy("a", "b").agg(*totals)


def _accumulate_pair_sums(
    batches: Iterator[pa.RecordBatch], group_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum the products of strips that are sorted by their groups, holding only the open groups.

    Gives pairs of slots, and a table with a row for each other column of `_PARTIAL_SUMS`.
    """
    pairs, table = np.zeros(0, np.int64), np.zeros((2 + len(_Sums._fields), 0))
    for term_pairs, x, y in chain.from_iterable(map(_outer_products, batches)):
        encoded = pa.array(np.concatenate([pairs, term_pairs])).dictionary_encode()
        n_held, pairs = len(pairs), encoded.dictionary.to_numpy()
        places = encoded.indices.to_numpy()[n_held:]
        least = np.full((2, len(pairs)), np.inf)
        least[:, :n_held] = table[:2]
        np.minimum.at(least[0], places, x)
        np.minimum.at(least[1], places, y)
        x, y = x - least[0, places], y - least[1, places]
        terms = np.ones(len(x)), x, y, x * x, y * y, x * y
        sums = np.array([np.bincount(places, term, len(pairs)) for term in terms])
        sums[:, :n_held] += _Sums(*table[2:]).shifted(*(table[:2] - least[:, :n_held]))
        table = np.concatenate([least, sums])

        groups = np.array(np.divmod(pairs, _MAX_SLOTS)) // group_size
        is_open = (groups == groups[:, places[-1:]]).all(axis=0)
        yield pairs[~is_open], table.compress(~is_open, axis=1)
        pairs, table = pairs[is_open], table.compress(is_open, axis=1)
    yield pairs, table


def _outer_products(
    strips: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The outer product of each row's two strips, as slots and ratings, a part at a time."""
    slots_a, lengths_a = flatten_list_column(strips, "slots_a")
    slots_b, lengths_b = flatten_list_column(strips, "slots_b")
    ratings_a = flatten_list_column(strips, "ratings_a")[0]
    ratings_b = flatten_list_column(strips, "ratings_b")[0]
    n_partners = np.repeat(lengths_b, lengths_a)
    first_partner = np.repeat(np.cumsum(lengths_b) - lengths_b, lengths_a)
    borders = np.flatnonzero(np.diff(np.cumsum(n_partners) // _TERMS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(slots_a)), borders):
        repeats = n_partners[chunk]
        shift = first_partner[chunk] - (np.cumsum(repeats) - repeats)
        left = np.repeat(chunk, repeats)
        right = np.arange(len(left)) + np.repeat(shift, repeats)
        ordered = slots_a[left] < slots_b[right]
        left, right = left[ordered], right[ordered]
        if len(left):
            yield slots_a[left] * _MAX_SLOTS + slots_b[right], ratings_a[
                left
            ], ratings_b[right]
