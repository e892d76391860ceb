"""Row numbers and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.scaling.limits import is_skew_safe
from tastegrid.scaling.scratch import materialize, create_small_dataframe


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "row_index",
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at `start`.

    Each range partition is numbered independently, then offset by the number of preceding rows.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Materialize because range boundaries are sampled and could change on recomputation.
    partitioned = materialize(
        partitioned.selectExpr(
            "*", "spark_partition_id() _range", "monotonically_increasing_id() _at"
        )
    )
    partition_stats = partitioned.groupBy("_range").agg(F.min("_at"), F.count("*"))
    offsets = []
    for partition_id, min_id, n_rows in sorted(partition_stats.collect()):
        offsets.append((partition_id, start - min_id))
        start += n_rows
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "_range INT, _shift BIGINT"
    )
    joined = partitioned.join(F.broadcast(offsets_df), "_range")
    return joined.selectExpr(*df.columns, f"_at + _shift AS {output_col}")


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    value_sql: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of `value_sql` within each group, including the current row.

    Large inputs are range-partitioned evenly across group boundaries, so a hot group spans many
    tasks. Each partition's first group is then offset by its total from the preceding partitions.
    """

    def running_sum_by(*keys: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return F.sum(F.expr(value_sql)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    if is_skew_safe(df):
        return df.withColumn(output_col, running_sum_by(*group_by))

    partitioned = df.repartitionByRange(*group_by, *order_by)
    partitioned = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    join_key = F.struct("_range", *group_by)
    offset_window = Window.partitionBy(*group_by).orderBy("_range")
    offset = F.sum("_amount").over(
        offset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned.groupBy("_range", *group_by)
        .agg(F.expr(f"sum({value_sql}) AS _amount"))
        .select(join_key.alias("_part"), offset.alias("_carry"))
        .filter("_carry IS NOT NULL")
    )
    return (
        partitioned.withColumns(
            {"_total": running_sum_by("_range", *group_by), "_part": join_key}
        )
        .join(F.broadcast(offsets_df), "_part", "left")
        .selectExpr(*df.columns, f"_total + coalesce(_carry, 0) AS {output_col}")
    )


def add_group_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group."""
    return add_running_total(df, group_by, order_by, "1", "place")
