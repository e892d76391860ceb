"""Per-task size limits. They are set in the session config and never affect results."""

from pyspark.sql import DataFrame, SparkSession

# Inputs up to this size are not counted or materialized for planning purposes.
SMALL_INPUT_BYTES = "spark.tastegrid.smallInputBytes"

# Inputs up to this size cannot overload a task, regardless of skew.
SKEW_SAFE_BYTES = "spark.tastegrid.skewSafeBytes"

# Rows that one task holds in memory at a time, each with at most one vector.
CELL_ROWS = "spark.tastegrid.cellRows"

# Vectors on each side of one matrix product.
BLOCK_VECTORS = "spark.tastegrid.blockVectors"

# Ratings that one training task streams through.
TRAINING_TASK_RATINGS = "spark.tastegrid.trainingTaskRatings"

# Models up to this size are shuffled in full in each training wave, which takes fewer jobs.
MOVING_MODEL_BYTES = "spark.tastegrid.movingModelBytes"

# Maximum broadcast size for a table that has been counted or truncated to fit.
BROADCAST_BYTES = "spark.tastegrid.broadcastBytes"

# On-disk bytes per bucket of a keyed table. An upsert rewrites whole buckets.
PARTITION_BYTES = "spark.tastegrid.partitionBytes"

# Number of most recent versions a store retains when its job expires old ones.
RETAINED_VERSIONS = "spark.tastegrid.keptVersions"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 64 << 20,
    SKEW_SAFE_BYTES: 8 << 20,
    CELL_ROWS: 200_000,
    BLOCK_VECTORS: 16_384,
    TRAINING_TASK_RATINGS: 20_000_000,
    MOVING_MODEL_BYTES: 32 << 20,
    BROADCAST_BYTES: 128 << 20,
    PARTITION_BYTES: 256 << 20,
    RETAINED_VERSIONS: 2,
}

# Spark's minimum scan split size, and the smaller size that already justifies a separate task.
_MIN_SCAN_BYTES = 4 << 20
_MIN_TASK_BYTES = 256 << 10


def limit(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for one of the limits above, or its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def count_required_parts(total: int, part_size: int) -> int:
    """Return `total / part_size` rounded up, with a minimum of one."""
    return max(1, -(-total // part_size))


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_stage_parallelism(df: DataFrame) -> int:
    """Return the task count for a stage over `df` that should use the whole cluster."""
    spark = df.sparkSession
    shuffle_partitions = (
        1 if is_small(df) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(get_core_count(spark), shuffle_partitions)


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of the sources of `df` (very large if unknown). Runs no job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the sources of `df` are known to be small."""
    return estimate_input_bytes(df) <= limit(df.sparkSession, SMALL_INPUT_BYTES)


def is_skew_safe(df: DataFrame) -> bool:
    """Return whether `df` is small enough to skip skew handling."""
    return estimate_input_bytes(df) <= limit(df.sparkSession, SKEW_SAFE_BYTES)


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within Spark's auto-broadcast join threshold. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def repartition_if_needed(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition `df` by `columns` if it has too few input splits to keep all cores busy."""
    n_cores = get_core_count(df.sparkSession)
    input_bytes = estimate_input_bytes(df)
    if (
        not _MIN_TASK_BYTES < input_bytes < n_cores * _MIN_SCAN_BYTES / 2
        or not is_small(df)
    ):
        return df
    return df.repartition(
        min(n_cores, count_required_parts(input_bytes, _MIN_TASK_BYTES)), *columns
    )
