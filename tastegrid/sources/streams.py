"""Streaming Parquet sources with explicit schemas.

Producers must deliver complete files in `batch_no` order, for example by renaming them into the
inbox directory. `options`, such as `maxFilesPerTrigger`, are passed to Spark's file source.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegrid import schemas


def read_rating_stream(
    spark: SparkSession, inbox: str, **options: str | int
) -> DataFrame:
    """Stream ratings from `inbox` and its subdirectories."""
    return _read_parquet_stream(spark, inbox, schemas.RATING_LOG_SCHEMA, options)


def read_query_stream(
    spark: SparkSession, inbox: str, **options: str | int
) -> DataFrame:
    """Stream prediction requests from `inbox` and its subdirectories."""
    return _read_parquet_stream(spark, inbox, schemas.QUERY_LOG_SCHEMA, options)


def read_update_stream(
    spark: SparkSession, inbox: str, **options: str | int
) -> DataFrame:
    """Stream factor updates from `inbox` and its subdirectories."""
    return _read_parquet_stream(spark, inbox, schemas.FACTOR_UPDATES_SCHEMA, options)


def _read_parquet_stream(
    spark: SparkSession, inbox: str, schema: str, options: dict
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(inbox)
