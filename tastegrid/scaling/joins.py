"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.scaling.aggregates import union_by_name
from tastegrid.scaling.limits import (
    BROADCAST_BYTES,
    CELL_ROWS,
    is_auto_broadcast,
    is_skew_safe,
    limit,
    get_stage_parallelism,
)
from tastegrid.scaling.scratch import materialize

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key that fills exactly one task.
_SAMPLE_ROWS_PER_TASK = 1_000

_ROW_OVERHEAD_BYTES = 48


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df`, which has one row per key, appending its columns to those of `df`.

    The lookup table is broadcast if it is within Spark's auto-broadcast threshold. Otherwise both
    sides are shuffled, with hot keys salted. Sampling only detects hot keys; every row is joined.

    Args:
        how: "left" keeps unmatched rows, "inner" drops them.
    """
    key = [key] if isinstance(key, str) else list(key)
    if df.isStreaming or is_auto_broadcast(lookup_df) or is_skew_safe(df):
        joined = df.join(lookup_df, key, how)
    else:
        joined = _salted_join(df, lookup_df, key, how)
    return joined.selectExpr(
        *_quote_columns(df), *_quote_columns(lookup_df, without=key)
    )


def join_key_parts(df: DataFrame, parts: DataFrame, key: str) -> DataFrame:
    """Join each row to the first `n_parts` of its key's `parts`, where `part` is 1-based.

    Joining on the key alone would build all pairs for a hot key in one task. Instead, rows are
    repartitioned, exploded into one copy per part, and joined on both the key and `part`.
    """
    partitioned = df.repartition(get_stage_parallelism(df), *df.columns)
    exploded = partitioned.selectExpr(
        "* EXCEPT (n_parts)", "explode(sequence(1, n_parts)) AS part"
    )
    return exploded.join(parts, [key, "part"]).drop("part")


def lookup_join_two(
    df: DataFrame, lookups: dict[str, DataFrame], how: str, row_bytes: int
) -> DataFrame:
    """Join two wide lookup tables, given by join key, while shuffling few wide rows.

    The first table is joined while the rows are still narrow, then the second is broadcast. If it
    is too large, only its hot keys are broadcast, and the cold keys are joined beforehand.
    """
    (first_key, first_df), (key, second_df) = lookups.items()
    columns = [*_quote_columns(df), *_quote_columns(first_df, without=[first_key])]
    value_columns = _quote_columns(second_df, without=[key])
    max_rows = _max_broadcast_rows(second_df, row_bytes)
    use_default_join = df.isStreaming or is_auto_broadcast(second_df)
    if use_default_join or second_df.count() <= max_rows:
        full_lookup = second_df if use_default_join else F.broadcast(second_df)
        joined = lookup_join(df, first_df, first_key, how).join(full_lookup, key, how)
        return joined.selectExpr(*columns, *value_columns)

    hot_keys = _find_hot_keys(df, [key], max_rows).select(key)
    second_df = second_df.selectExpr(
        key, f"struct({', '.join(value_columns)}) AS _rare"
    )
    hot_lookup = second_df.join(F.broadcast(hot_keys), key).toDF(key, "_popular")
    cold_rows = lookup_join(
        df.join(F.broadcast(hot_keys), key, "left_anti"), second_df, key
    )
    all_rows = union_by_name(
        df.join(F.broadcast(hot_keys), key, "left_semi"), cold_rows
    )
    joined = lookup_join(all_rows, first_df, first_key, how).join(
        F.broadcast(hot_lookup), key, "left"
    )
    joined = joined.selectExpr(*columns, "coalesce(_popular, _rare) AS _found")
    matched = joined.filter("_found IS NOT NULL") if how == "inner" else joined
    return matched.selectExpr(*columns, "_found.*")


def can_broadcast_keys(keys: DataFrame, n_keys: int) -> bool:
    """Return whether a table of up to `n_keys` numeric keys is small enough to broadcast."""
    return n_keys <= _max_broadcast_rows(keys, row_bytes=8)


def broadcast_keys_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Broadcast up to `n_keys` numeric keys if they fit, so a filtering join avoids a shuffle."""
    return F.broadcast(keys) if can_broadcast_keys(keys, n_keys) else keys


def _quote_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    return [f"`{name}`" for name in df.columns if name not in without]


def _max_broadcast_rows(df: DataFrame, row_bytes: int) -> int:
    return limit(df.sparkSession, BROADCAST_BYTES) // (row_bytes + _ROW_OVERHEAD_BYTES)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: list[str], how: str
) -> DataFrame:
    hot_keys = _find_hot_keys(df, key, _MAX_HOT_KEYS, min_tasks=1)
    if hot_keys.isEmpty():
        return df.join(lookup_df, key, how)
    salt_count_sql = f"int(least(ceil(_tasks), {get_stage_parallelism(df)})) AS _salts"
    hot_keys = hot_keys.selectExpr(f"struct({', '.join(key)}) AS _hot", salt_count_sql)

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        join_condition = F.expr(" AND ".join(f"{name} <=> _hot.{name}" for name in key))
        flagged = side_df.join(F.broadcast(hot_keys), join_condition, "left")
        return flagged.selectExpr("*", f"{salt_sql} AS _salt").drop("_hot", "_salts")

    # Salting by input partition also spreads exact duplicates and is stable across task retries.
    left = add_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    right = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return left.join(right, [*key, "_salt"], how)


def _find_hot_keys(
    df: DataFrame, key: list[str], max_keys: int, min_tasks: int = 0
) -> DataFrame:
    """Return up to `max_keys` most frequent keys, with the estimated `_tasks` each would fill."""
    rows_per_task = limit(df.sparkSession, CELL_ROWS)
    fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task)
    sampled = df.select(*key).sample(fraction, seed=0)
    estimates = sampled.groupBy(*key).agg(
        F.expr(f"count(*) / {fraction * rows_per_task}D AS _tasks")
    )
    # Materialize so that every downstream join sees the same sample.
    return materialize(
        estimates.filter(f"_tasks > {min_tasks}").sort(F.desc("_tasks")).limit(max_keys)
    )
