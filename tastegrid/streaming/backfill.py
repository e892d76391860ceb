"""Backfill utilities for replaying historical data through a streaming job.

The input is staged as numbered directories. Jobs that split a backlog by `batch_no` read them in
place. When trigger boundaries matter, or the stream must stop partway, the directories are moved
into the job's inbox in order. All state is kept in files, so an interrupted backfill can safely be
rerun.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.scaling.limits import count_required_parts
from tastegrid.sources.folder import Folder
from tastegrid.sources.streams import read_rating_stream
from tastegrid.streaming.job import NumberedBatchJob, StreamJob

_SEGMENT_LINES = 100_000


@dataclass(frozen=True)
class Feed:
    """Staged input, split into numbered directories (deliveries) to move into a stream's inbox."""

    folder: Folder
    deliveries: dict[int, str]

    @classmethod
    def of_batches(cls, df: DataFrame, path: str) -> "Feed":
        """Create a feed with one Parquet delivery per batch, numbered by `batch_no`."""
        writer = df.selectExpr("*", "batch_no AS batch").write.partitionBy("batch")
        folder, names = _stage_feed(df, writer.format("parquet"), path)
        return cls(folder, {int(name.partition("=")[2]): name for name in names})

    @classmethod
    def of_files(
        cls, lines: DataFrame, path: str, lines_per_segment: int = _SEGMENT_LINES
    ) -> "Feed":
        """Create a feed with one delivery per text file in `lines`, in `watch_segments` layout."""
        segments = lines.selectExpr(
            "url_encode(file_name) AS file",
            f"line_no - pmod(line_no - 1, {lines_per_segment}) AS first_line",
            "line_no",
            "line_text",
        )
        segment_window = Window.partitionBy("file", "first_line").orderBy("line_no")
        # Fill gaps with blank lines to preserve the original line numbers.
        padding = "repeat('\\n', int(line_no - coalesce(previous + 1, first_line)))"
        text_df = (
            segments.withColumn("previous", F.lag("line_no").over(segment_window))
            .sortWithinPartitions("file", "first_line", "line_no")
            .selectExpr(
                "file",
                "first_line",
                f"concat({padding}, replace(line_text, '\\n', ' '))",
            )
        )
        writer = text_df.write.partitionBy("file", "first_line").format("text")
        folder, names = _stage_feed(lines, writer, path)
        return cls(folder, dict(enumerate(names)))

    @property
    def inbox(self) -> str:
        """The input directory for the stream to monitor."""
        return self.folder.path("inbox")

    @property
    def backlog(self) -> str:
        """A glob pattern matching all deliveries, including those not yet in the inbox."""
        return self.folder.path("{staged,gathered,inbox}")

    def deliver(self, through: int) -> None:
        """Atomically move all deliveries up to and including `through` into the inbox.

        They are collected in one directory that is then renamed, so no trigger sees a partial set.
        """
        pending = set(self.folder.subfolders("staged"))
        self.folder.make("gathered")
        for number, name in sorted(self.deliveries.items()):
            if number <= through and name in pending:
                self.folder.move(f"staged/{name}", f"gathered/{name}")
        if self.folder.subfolders("gathered"):
            self.folder.move(
                "gathered", f"inbox/lot={len(self.folder.subfolders('inbox'))}"
            )


def _stage_feed(
    df: DataFrame, writer: DataFrameWriter, path: str
) -> tuple[Folder, list[str]]:
    folder = Folder(df.sparkSession.sparkContext, path)
    if not folder.exists("staged"):
        temp_dir = f"staging-{uuid.uuid4().hex}"
        writer.save(folder.path(temp_dir))
        folder.move(temp_dir, "staged")
    folder.make("gathered")
    folder.make("inbox")
    parent_dirs = (
        "staged",
        "gathered",
        *(f"inbox/{name}" for name in folder.subfolders("inbox")),
    )
    return folder, sorted(
        name for parent in parent_dirs for name in folder.subfolders(parent)
    )


def get_delivery_numbers(feeds: Sequence[Feed]) -> list[int]:
    """Return the sorted, distinct delivery numbers across all feeds."""
    return sorted({number for feed in feeds for number in feed.deliveries})


@contextmanager
def running(
    started: StreamingQuery | Sequence[StreamingQuery],
) -> Iterator[list[StreamingQuery]]:
    """Yield the running queries, then process all available data and stop them on exit."""
    queries = [started] if isinstance(started, StreamingQuery) else list(started)
    try:
        yield queries
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def backfill(
    start_queries: Callable[[], StreamingQuery | Sequence[StreamingQuery]],
    *feeds: Feed,
    micro_batches: int | None = None,
    through: float = math.inf,
) -> None:
    """Start the streaming queries and deliver the feeds until all data is processed.

    Args:
        micro_batches: Group the deliveries into this many batches instead of sending them one at
            a time. Each batch waits until the first query has processed the previous one.
        through: The last delivery number to process. A later backfill resumes from there.
    """
    numbers = [number for number in get_delivery_numbers(feeds) if number <= through]
    if not numbers:
        return
    batches = batched(
        numbers, count_required_parts(len(numbers), micro_batches or len(numbers))
    )
    first_cutoff, *remaining_cutoffs = (batch[-1] for batch in batches)
    for feed in feeds:
        feed.deliver(first_cutoff)
    with running(start_queries()) as queries:
        for cutoff in remaining_cutoffs:
            queries[0].processAllAvailable()
            for feed in feeds:
                feed.deliver(cutoff)


def replay_ratings(job: NumberedBatchJob, log: DataFrame, path: str) -> None:
    """Replay a full rating log as a single backlog, which the job splits by `batch_no`."""
    stream = read_rating_stream(log.sparkSession, Feed.of_batches(log, path).backlog)
    with running(job.start(stream, availableNow=True)) as (query,):
        query.awaitTermination()


def backfill_ratings(
    job: StreamJob, log: DataFrame, path: str, through: float = math.inf
) -> None:
    """Stage a rating log as a feed and stream it through a job, one micro-batch per `batch_no`."""
    feed = Feed.of_batches(log, path)
    stream = read_rating_stream(log.sparkSession, feed.inbox)
    backfill(lambda: job.start(stream), feed, through=through)
