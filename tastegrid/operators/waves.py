"""Scheduling of an SGD epoch into parallel tasks without changing its result.

An epoch processes ratings in ascending `(stratum, user_id, item_id)` order, but only the relative
order within each user and within each item matters. A user's ratings are processed by ascending
item block and an item's by descending user block, starting at its own block number and wrapping
around. If users and items are partitioned into the same number of contiguous *groups*, each
diagonal of the resulting grid is therefore a *wave* whose cells share no vectors and depend only
on earlier waves.

With one group per block, a wave is a stratum. Merging blocks into larger groups reduces the stage
count for small workloads, and splitting blocks into id ranges bounds task size for large ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.model import Model
from tastegrid.operators import tiles
from tastegrid.scaling.aggregates import count_rows
from tastegrid.scaling.cells import get_group_size_stats
from tastegrid.scaling.limits import (
    CELL_ROWS,
    TRAINING_TASK_RATINGS,
    get_core_count,
    estimate_input_bytes,
    is_small,
    limit,
    count_required_parts,
)
from tastegrid.settings import Settings

# The overhead of one stage is roughly the time it takes one task to train on this many ratings.
_RATINGS_PER_STAGE = 125_000

_STORED_BYTES_PER_RATING = 8
_QUANTILE_RELATIVE_ERROR = 1e-3


@dataclass(frozen=True)
class Waves:
    """A partitioning of users and items into groups. Builds SQL over `user_id` and `item_id`.

    Attributes:
        blocks_per_group: Number of blocks merged per group. Exceeds 1 only if no blocks are split.
        user_cuts: Inclusive upper bounds of the user id ranges in a block, omitting the last range.
        item_cuts: Item id range boundaries, the same length as `user_cuts`.
        ratings_per_vector: Ratio of ratings to factor vectors in an epoch, if counted.
    """

    settings: Settings
    blocks_per_group: int = 1
    user_cuts: Sequence[int] = ()
    item_cuts: Sequence[int] = ()
    ratings_per_vector: float = math.inf

    @classmethod
    def sized_for(cls, ratings: DataFrame, model: Model) -> "Waves":
        """Choose the group count that minimizes epoch time, raising it to meet task size limits."""
        spark = ratings.sparkSession
        n_blocks = model.settings.num_blocks
        if is_small(ratings) and is_small(model.factors):
            n_ratings = estimate_input_bytes(ratings) // _STORED_BYTES_PER_RATING
            parallelism = choose_wave_parallelism(n_ratings, 1, get_core_count(spark))
            return cls(model.settings, count_required_parts(n_blocks, parallelism))

        n_ratings, max_ratings_per_item = get_group_size_stats(ratings, "item_id")
        n_users, n_items = count_rows(model.users, model.items)
        base_waves = cls(
            model.settings, ratings_per_vector=n_ratings / max(n_users + n_items, 1)
        )
        parallelism = choose_wave_parallelism(
            n_ratings, max_ratings_per_item, get_core_count(spark)
        )
        if parallelism > n_blocks:
            # Round down: all blocks are split the same way, and more tasks than cores only adds waves.
            parallelism -= parallelism % n_blocks
        n_cells = count_required_parts(n_ratings, limit(spark, TRAINING_TASK_RATINGS))
        groups_for_load = math.ceil(math.sqrt(n_cells))
        groups_for_memory = count_required_parts(n_items, limit(spark, CELL_ROWS))
        if (
            max(parallelism, groups_for_load, groups_for_memory) <= n_blocks
            or not n_ratings
        ):
            max_blocks_per_group = max(
                1, n_blocks // max(groups_for_load, groups_for_memory)
            )
            return replace(
                base_waves,
                blocks_per_group=min(
                    max_blocks_per_group, count_required_parts(n_blocks, parallelism)
                ),
            )

        load_boundaries = _compute_range_boundaries(
            ratings,
            "item_id",
            count_required_parts(max(parallelism, groups_for_load), n_blocks),
        )
        memory_boundaries = _compute_range_boundaries(
            model.items, "id", count_required_parts(groups_for_memory, n_blocks)
        )
        item_boundaries = sorted(load_boundaries + memory_boundaries)
        user_boundaries = _compute_range_boundaries(
            ratings, "user_id", len(item_boundaries) + 1
        )
        return replace(base_waves, user_cuts=user_boundaries, item_cuts=item_boundaries)

    @property
    def ranges_per_block(self) -> int:
        return len(self.user_cuts) + 1

    @property
    def n_groups(self) -> int:
        return count_required_parts(
            self.settings.num_blocks * self.ranges_per_block, self.blocks_per_group
        )

    def of_pass(self) -> range:
        """Return an epoch's waves. Merged blocks need an extra wave to finish the first diagonal."""
        return range(
            1 - self.ranges_per_block, self.n_groups + (self.blocks_per_group > 1)
        )

    def of_stratum(self, stratum: int) -> range:
        """Return the waves that cover a stratum, assuming no blocks are merged."""
        n_ranges = self.ranges_per_block
        return range((stratum - 1) * n_ranges + 1, (stratum + 1) * n_ranges)

    def strata_in(self, wave: int) -> list[int]:
        """Return the strata that can have ratings in a wave."""
        n_blocks = self.settings.num_blocks
        blocks_per_group = self.blocks_per_group
        if blocks_per_group == 1:
            return [
                stratum
                for stratum in range(n_blocks)
                if wave in self.of_stratum(stratum)
            ]
        strata = {
            (item_block - user_block) % n_blocks
            for user_block, item_block in product(range(n_blocks), repeat=2)
            if item_block // blocks_per_group
            - user_block // blocks_per_group
            + self.n_groups * (item_block < user_block)
            == wave
        }
        return sorted(strata)

    def wave_of_rating(self) -> str:
        wraps_around = f"{tiles.item_block_sql(self.settings)} < {tiles.user_block_sql(self.settings)}"
        return f"{self._item_group()} - {self._user_group()} + if({wraps_around}, {self.n_groups}, 0)"

    def cell_in(self, wave: int) -> str:
        """Return SQL for a row's cell: its user group or, for item rows, the paired user group."""
        paired_user_group = f"pmod({self._item_group()} - ({wave}), {self.n_groups})"
        return f"if(user_id IS NULL, {paired_user_group}, {self._user_group()})"

    def order_in_cell(self) -> list[Column | str]:
        """Return sort keys that preserve user and item update order and keep a user's rows contiguous."""
        user_block = tiles.user_block_sql(self.settings)
        item_block = tiles.item_block_sql(self.settings)
        if self.blocks_per_group == 1:
            return ["user_id", "item_id"]
        return [F.expr(f"-{user_block}"), "user_id", F.expr(item_block), "item_id"]

    def _user_group(self) -> str:
        later_ranges = _count_boundaries_sql(self.user_cuts, "cut >= user_id")
        return self._group(tiles.user_block_sql(self.settings), later_ranges)

    def _item_group(self) -> str:
        earlier_ranges = _count_boundaries_sql(self.item_cuts, "cut < item_id")
        return self._group(tiles.item_block_sql(self.settings), earlier_ranges)

    def _group(self, block: str, offset: str) -> str:
        return f"int(({block} * {self.ranges_per_block} + {offset}) DIV {self.blocks_per_group})"


def choose_wave_parallelism(
    n_ratings: int, max_ratings_per_item: int, n_cores: int
) -> int:
    """Return the number of tasks per wave (roughly also the wave count) that minimizes epoch time.

    Doubling it halves the work per task but doubles the stage count, so the optimum is a square
    root. There is no gain beyond the core count, or once a task is limited by the sequential
    updates of the most rated item.
    """
    optimal_parallelism = round(math.sqrt(n_ratings / _RATINGS_PER_STAGE))
    return min(
        n_cores,
        max(
            2,
            min(
                optimal_parallelism,
                count_required_parts(n_ratings, max(max_ratings_per_item, 1)),
            ),
        ),
    )


def _compute_range_boundaries(df: DataFrame, key: str, n_ranges: int) -> list[int]:
    probabilities = [index / n_ranges for index in range(1, n_ranges)]
    return (
        [
            int(boundary)
            for boundary in df.approxQuantile(
                key, probabilities, _QUANTILE_RELATIVE_ERROR
            )
        ]
        if probabilities
        else []
    )


def _count_boundaries_sql(boundaries: Sequence[int], condition: str) -> str:
    return (
        f"size(filter(array({', '.join(map(str, boundaries))}), cut -> {condition}))"
        if boundaries
        else "0"
    )
