"""Build a SparkSession tuned for these jobs. Any other session works too."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One training micro-batch compiles more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Limit Arrow batches by row count only. To enforce a byte limit, Spark measures the batch after
    # every row, which makes transferring narrow rows to Python over 20x slower.
    _ARROW_BATCH_BYTES_KEY: str(2**31 - 1),
}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    conf = SparkConf().setAll(list({**SESSION_SETTINGS, **(overrides or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("tastegrid").config(conf=conf).getOrCreate()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[str]:
    """Use the RocksDB state store for streams started in the block, unless a provider is set."""
    return _set_conf_if_unset(spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)


@contextmanager
def batches_by_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only within the block, unless a byte limit is set."""
    context = spark.sparkContext
    previous = context.getLocalProperty(_ARROW_BATCH_BYTES_KEY)
    with _set_conf_if_unset(
        spark, _ARROW_BATCH_BYTES_KEY, SESSION_SETTINGS[_ARROW_BATCH_BYTES_KEY]
    ) as max_bytes:
        # Inside a micro-batch, the tasks of an RDD job read their config from thread-local properties.
        context.setLocalProperty(_ARROW_BATCH_BYTES_KEY, max_bytes)
        try:
            yield
        finally:
            context.setLocalProperty(_ARROW_BATCH_BYTES_KEY, previous)


@contextmanager
def _set_conf_if_unset(spark: SparkSession, name: str, value: str) -> Iterator[str]:
    if (existing := spark.conf.get(name, None)) is not None:
        yield existing
        return
    spark.conf.set(name, value)
    try:
        yield value
    finally:
        spark.conf.unset(name)
