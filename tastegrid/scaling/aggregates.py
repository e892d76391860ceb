"""Aggregations with map-side partial aggregation, so a hot key shuffles one row per task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_by` per key. Other columns break ties; NaN is highest."""
    tiebreakers = [name for name in df.columns if name not in (*key, *order_by)]
    latest = F.expr(f"max(struct({', '.join([*order_by, *tiebreakers])})) AS _last")
    columns = [name if name in key else f"_last.{name}" for name in df.columns]
    return df.groupBy(*key).agg(latest).selectExpr(*columns)


def sum_vectors(
    df: DataFrame, key: Sequence[str], vector_col: str, count_col: str
) -> DataFrame:
    """Sum equal-length vectors element-wise per key, along with their count column."""
    elements = df.selectExpr(
        *key, count_col, f"posexplode({vector_col}) AS (_position, _value)"
    )
    sums = elements.groupBy(*key, "_position").agg(
        F.expr(f"sum({count_col}) AS {count_col}"), F.expr("sum(_value) AS _value")
    )
    return sums.groupBy(*key).agg(
        F.expr(f"max({count_col}) AS {count_col}"),
        F.expr(
            f"sort_array(collect_list(struct(_position, _value)))._value AS {vector_col}"
        ),
    )


def count_rows(*dfs: DataFrame) -> list[int]:
    """Count the rows of several DataFrames in a single job."""
    tagged = (df.selectExpr(f"{index} AS frame") for index, df in enumerate(dfs))
    counts = (f"count_if(frame = {index})" for index in range(len(dfs)))
    return list(reduce(DataFrame.union, tagged).selectExpr(*counts).first())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_by_name(*summaries)
    return unioned.selectExpr(*(f"max({name}) AS {name}" for name in unioned.columns))
