"""Base classes for streaming jobs that write to a store with exactly-once semantics."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.scaling.limits import RETAINED_VERSIONS, is_small, limit
from tastegrid.scaling.scratch import materialize, scratch_scope
from tastegrid.session import use_rocksdb_state_store
from tastegrid.sources.store import Draft, Store, Table, Version

logger = logging.getLogger(__name__)

_QUERY_ID_KEY = "sql.streaming.queryId"


class StreamJob(ABC):
    """A streaming job that persists its state, output and checkpoint in a store.

    Spark replays the last micro-batch after a failure. To detect replays, each micro-batch's writes
    are committed atomically with the query ID and trigger number.
    Instances are stateless: a new instance on the same store resumes from the last commit.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self._readers: Sequence[Callable[[], int]] | None = None

    def expire_old_versions(self, *reader_callbacks: Callable[[], int]) -> None:
        """Enable cleanup of this run's superseded table versions after each commit.

        Args:
            reader_callbacks: Each returns the oldest version number a reader may still need.
        """
        self._readers = reader_callbacks

    @abstractmethod
    def step(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        """Write a batch's changes to the next version."""

    def after_commit(self) -> None:
        """Run post-commit actions. Also called after a replay, so it must be idempotent."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job, for example with `processingTime="3 seconds"` or `availableNow=True`."""
        writer = stream.writeStream.foreachBatch(self.on_trigger)
        writer = writer.option(
            "checkpointLocation", self.store.folder.path("checkpoint")
        )
        # A query clones the session at startup, so the config only needs to be set until then.
        with use_rocksdb_state_store(stream.sparkSession):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def on_trigger(self, batch_df: DataFrame, trigger_no: int) -> None:
        """Process one micro-batch, by default as the store's next batch."""
        progress_key = _get_progress_key(batch_df)
        current = self.store.current()
        if current.info.get(progress_key, {}).get("trigger_no", -1) >= trigger_no:
            self.after_commit()
        else:
            self.apply(
                batch_df,
                current.next_batch_no,
                {progress_key: {"trigger_no": trigger_no}},
            )

    def apply(
        self,
        batch_df: DataFrame,
        batch_no: int,
        metadata: dict | None = None,
        base: Version | None = None,
    ) -> None:
        """Commit a batch on top of `base` (default: current version), which must not contain it."""
        draft = self.store.begin(base)
        if draft.base.covers(batch_no):
            raise ValueError(
                f"{self.store.folder.root} is past batch {batch_no} already"
            )
        draft.info.update(metadata or {})
        with scratch_scope(self.store.spark):
            self.write_batch(draft, batch_df, batch_no)
            draft.commit(batch_no)
        if self._readers is not None:
            retention_cutoff = (
                draft.number + 1 - limit(self.store.spark, RETAINED_VERSIONS)
            )
            # Retain the base version so the batch can be reprocessed if more of its rows arrive.
            self.store.expire(
                min(
                    retention_cutoff,
                    draft.base.number,
                    *(callback() for callback in self._readers),
                )
            )
        self.after_commit()

    def write_batch(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        """Run `step`. Subclasses can override this to persist additional batch state."""
        self.step(draft, batch_df, batch_no)


@dataclass(frozen=True)
class _Progress:
    """Progress of a stream of numbered batches, stored with each version it commits.

    Attributes:
        trigger_no: The last trigger. All of its rows up to batch `newest` are committed.
        shift: Offset from stream batch numbers to store batch numbers, which other writers share.
        version: The version containing the latest batch. `base` is its parent version.
        digests: Checksums (sums of row hashes) of the latest batch, keyed by stream batch number.
    """

    trigger_no: int
    newest: int
    shift: int
    version: int
    base: int
    digests: dict[str, int]

    @classmethod
    def of(cls, version: Version, progress_key: str) -> "_Progress | None":
        return (
            cls(**version.info[progress_key]) if progress_key in version.info else None
        )


class NumberedBatchJob(StreamJob):
    """A job that batches rows by `batch_no` because its result depends on batch boundaries.

    Triggers need not align with batches. A backlog is applied batch by batch. The latest batch
    stays open: if more of its rows arrive, it is reprocessed in full from its base version.
    Late rows and rows with a null `batch_no` go to the open batch. Only an exact duplicate of an
    entire committed batch is skipped. Without a `batch_no` column, each trigger is one batch.
    """

    # Enable for jobs that depend on row order but not on batch boundaries.
    takes_backlog_at_once = False

    def on_trigger(self, batch_df: DataFrame, trigger_no: int) -> None:
        if "batch_no" not in batch_df.columns:
            super().on_trigger(batch_df, trigger_no)
            return
        progress = _Progress.of(self.store.current(), _get_progress_key(batch_df))
        batch_df, checksums = _fill_and_checksum_batches(
            batch_df, progress.newest if progress else 0
        )
        if progress and progress.trigger_no >= trigger_no:
            checksums = {
                n: checksum for n, checksum in checksums.items() if n > progress.newest
            }
        checksums = {
            n: c
            for n, c in checksums.items()
            if not self._repeats(_get_progress_key(batch_df), n, c)
        }

        new_batches = sorted(
            n for n in checksums if not progress or n > progress.newest
        )
        batch_groups = (
            [new_batches] if self.takes_backlog_at_once else [[n] for n in new_batches]
        )
        batch_groups = [
            group
            for group in (sorted(checksums.keys() - set(new_batches)), *batch_groups)
            if group
        ]
        with scratch_scope(self.store.spark):
            if len(batch_groups) > 1 and not is_small(batch_df):
                batch_df = materialize(batch_df, partition_by=["batch_no"])
            for group in batch_groups:
                group_df = batch_df.filter(F.col("batch_no").isin(group))
                self._take(group_df, {n: checksums[n] for n in group}, trigger_no)
        if not batch_groups:
            self.after_commit()

    def write_batch(self, draft: Draft, batch_df: DataFrame, batch_no: int) -> None:
        if draft.info.get("open_version") == draft.number:
            draft.meanwhile(draft.replace, _open_batch_table(batch_df), batch_df)
        self.step(draft, batch_df, batch_no)

    def _repeats(self, progress_key: str, batch_no: int, checksum: int) -> bool:
        """Return whether a batch with this number and checksum has already been committed."""
        progress = _Progress.of(self.store.current(), progress_key)
        while progress and batch_no <= progress.newest:
            if progress.digests.get(str(batch_no)) == checksum:
                logger.warning(
                    "batch %d reached %s again", batch_no, self.store.folder.root
                )
                return True
            progress = _Progress.of(self.store.version(progress.base), progress_key)
        return False

    def _take(
        self, batch_df: DataFrame, checksums: dict[int, int], trigger_no: int
    ) -> None:
        """Commit rows as a new batch, or extend the open batch if no other writer has closed it."""
        progress_key = _get_progress_key(batch_df)
        base = self.store.current()
        version_no = self.store.count()
        previous = _Progress.of(base, progress_key)
        latest_batch = max(checksums)
        offset = previous.shift if previous else 0
        existing_df = None
        merged_checksums = {str(n): checksum for n, checksum in checksums.items()}
        if previous and latest_batch <= previous.newest:
            latest_batch = previous.newest
            if previous.version == base.number:
                existing_df = base.read(_open_batch_table(batch_df))
                base = self.store.version(previous.base)
                merged_checksums.update(
                    {
                        n: merged_checksums.get(n, 0) + c
                        for n, c in previous.digests.items()
                    }
                )
        if base.covers(latest_batch + offset):
            offset = base.next_batch_no - latest_batch
        if offset:
            batch_df = batch_df.withColumn("batch_no", F.col("batch_no") + offset)
        if existing_df is not None:
            batch_df = batch_df.unionByName(existing_df)
        progress = _Progress(
            trigger_no, latest_batch, offset, version_no, base.number, merged_checksums
        )
        self.apply(
            batch_df,
            latest_batch + offset,
            {progress_key: asdict(progress), "open_version": version_no},
            base,
        )


def _get_progress_key(df: DataFrame) -> str:
    """Return the version metadata key that stores the running query's progress."""
    return f"stream {df.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY)}"


def _open_batch_table(df: DataFrame) -> Table:
    return Table("open_batch", df.schema.toNullable().toDDL())


def _fill_and_checksum_batches(
    df: DataFrame, latest_batch: int
) -> tuple[DataFrame, dict[int, int]]:
    """Fill null `batch_no` values with the latest batch number and sum the row hashes per batch."""
    hash_inputs = (
        f"to_json(`{name}`)" if "map<" in dtype else f"`{name}`"
        for name, dtype in df.dtypes
    )
    checksum_expr = F.expr(
        f"sum(CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28)))"
    )
    checksums = {
        n: int(total)
        for n, total in df.groupBy("batch_no").agg(checksum_expr).collect()
    }
    if None not in checksums:
        return df, checksums
    latest_batch = max(
        latest_batch, *(latest_batch if n is None else n for n in checksums)
    )
    return _fill_and_checksum_batches(
        df.fillna({"batch_no": latest_batch}), latest_batch
    )
