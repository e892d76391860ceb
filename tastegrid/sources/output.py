"""Output directory handling for jobs."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tastegrid.scaling.scratch import get_shared_root
from tastegrid.sources.store import Store


class Output:
    """A job's output directory. Defaults to a unique directory under the shared root."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> None:
        self.spark = spark
        self.folder = (
            output_dir
            or f"{get_shared_root(spark)}/tastegrid-output/{job_name}-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, name: str) -> Store:
        return Store(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write an unversioned Parquet table and read it back. Fails if it already exists."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))
