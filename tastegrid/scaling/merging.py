"""Upsert incoming rows into a large stored table, shuffling rows as compressed bundles."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastegrid.functions.arrow import column_to_numpy
from tastegrid.scaling.bundles import bundle_rows
from tastegrid.scaling.cells import apply_per_cell
from tastegrid.scaling.limits import CELL_ROWS, limit, count_required_parts

# Multiplier on the per-cell row limit for narrow rows, which carry no vector.
_NARROW_ROWS_FACTOR = 2


def merge_with_previous(
    stored: DataFrame,
    arrived: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    column: str,
    partition_sql: str,
) -> DataFrame:
    """Merge two tables with the same flat schema, deduplicating as `deduplicate_by_key` does.

    For keys present in `arrived`, `_age` is 1 and `_previous` holds the stored value of `column`.

    Args:
        stored: Existing rows, one per key.
        order_by: Columns that determine the latest row. If empty, incoming rows take precedence.
        partition_sql: SQL that maps the key to a small INT. A cell never spans partitions.
    """
    column_names = stored.columns
    partitions = stored.union(arrived).selectExpr(f"{partition_sql} AS _partition")
    partition_sizes = partitions.groupBy("_partition").count()
    n_partitions, max_rows = partition_sizes.selectExpr(
        "count(*)", "coalesce(max(count), 0)"
    ).first()
    n_buckets = count_required_parts(
        max_rows, _NARROW_ROWS_FACTOR * limit(stored.sparkSession, CELL_ROWS)
    )
    cell_sql = f"int(({partition_sql}) * {n_buckets} + pmod(hash({', '.join(key)}), {n_buckets})) AS cell"
    order = list(dict.fromkeys([*key, *(order_by or ["_age"]), *column_names]))
    schema = stored.schema.toNullable()
    return apply_per_cell(
        partial(_merge_cell, key=key, order=order, column=column),
        f"{schema.toDDL()}, _age INT, _previous {schema[column].dataType.simpleString()}",
        max(n_partitions, 1) * n_buckets,
        stored=bundle_rows(stored.selectExpr("*", "0 AS _age", cell_sql)),
        arrived=bundle_rows(
            arrived.selectExpr("*", "1 AS _age", cell_sql),
            partial(_get_latest_per_key, key=key, order=order),
        ),
    )


def _merge_cell(
    stored: pa.Table,
    arrived: pa.Table,
    key: Sequence[str],
    order: Sequence[str],
    column: str,
) -> Iterator[list]:
    rows, last_indices = _sort_and_group(
        pa.concat_tables([stored, arrived]).combine_chunks(), key, order
    )
    group_starts = np.append(0, last_indices[:-1] + 1)
    ages = column_to_numpy(rows, "_age")
    max_ages = np.maximum.reduceat(ages, group_starts)
    stored_indices = np.maximum.reduceat(
        np.where(ages == 0, np.arange(len(rows)), -1), group_starts
    )
    previous = rows[column].take(
        pa.array(stored_indices, mask=(stored_indices < 0) | (max_ages == 0))
    )
    latest = rows.drop_columns("_age").take(last_indices)
    yield [
        *(col.combine_chunks() for col in latest.columns),
        max_ages,
        previous.combine_chunks(),
    ]


def _get_latest_per_key(
    rows: pa.Table, key: Sequence[str], order: Sequence[str]
) -> pa.Table:
    rows, last_indices = _sort_and_group(rows, key, order)
    return rows.take(last_indices)


def _sort_and_group(
    rows: pa.Table, key: Sequence[str], order: Sequence[str]
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows in Spark's sort order (nulls first, NaN last) and each key's last index."""
    sort_keys = {}
    for name in order:
        if rows[name].null_count:
            sort_keys[f"{name} is set"] = rows[name].is_valid()
        sort_keys[name] = rows[name]
    rows = rows.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )
    key_changes = np.zeros(len(rows) - 1, bool)
    for name in key:
        current = rows[name][:-1]
        following = rows[name][1:]
        null_mismatch = pc.xor(current.is_null(), following.is_null())
        key_changes |= pc.coalesce(
            pc.not_equal(current, following), null_mismatch
        ).to_numpy()
    return rows, np.flatnonzero(np.append(key_changes, True))
