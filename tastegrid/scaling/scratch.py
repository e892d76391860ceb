"""Manage intermediate tables in the cluster's shared checkpoint directory."""

import gc
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.scaling.limits import SMALL_INPUT_BYTES, is_small, limit
from tastegrid.sources.folder import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# A function that writes a DataFrame to storage and reads it back, such as `materialize`.
Writer = Callable[[DataFrame], DataFrame]

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tastegrid-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    return f"{_scope.get() or _get_scratch_root(spark.sparkContext, get_shared_root(spark))}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in the block on exit, so streaming jobs don't accumulate them.

    If the tables were large, also clean up unused shuffle files.
    """
    context = spark.sparkContext
    with Folder(
        context, _get_scratch_root(context, get_shared_root(spark))
    ).temporary() as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)
        if Folder(context, path).size() > limit(spark, SMALL_INPUT_BYTES):
            trigger_shuffle_cleanup(spark)


def trigger_shuffle_cleanup(spark: SparkSession) -> None:
    """Force garbage collection on the driver so that Spark deletes unused shuffle files.

    Spark only deletes a shuffle's files once the driver has garbage-collected it. On an idle
    driver, that can take the full `spark.cleaner.periodicGC.interval` (30 minutes).
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@cache
def _get_scratch_root(context: SparkContext, root: str) -> str:
    return Folder(context, root).make_until_exit("tastegrid-scratch")


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates its lineage, survives executor loss and gives the planner an accurate size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    write_parquet(frame, path, partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_if_large(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is small enough that recomputing it is cheaper."""
    return frame if is_small(frame) else materialize(frame)


def write_parquet(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write Parquet to a new directory. Features never repeat, so they skip dictionary encoding."""
    writer = frame.write.option(
        "parquet.enable.dictionary#features.list.element", False
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)


@cache
def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, readable without a Python worker."""
    table_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(table_schema.names, row)) for row in rows], table_schema
    )
    return spark.createDataFrame(table, schema)
