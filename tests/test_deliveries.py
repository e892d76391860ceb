"""Streamed rows are stored, served or quarantined exactly once, regardless of trigger boundaries."""

import os
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tastegrid import schemas
from tastegrid.scaling.scratch import arrow_schema
from tastegrid.sources.store import Store
from tastegrid.sources.streams import read_query_stream, read_rating_stream
from tastegrid.streaming.feedback import FEEDBACK, LATE_ARRIVALS, FeedbackJoin
from tests.support.compare import assert_rows_equal
from tests.support.spark import create_model, collect_rows


class FileStreamSource:
    """A streaming file source that reads one file per trigger, in write order."""

    def __init__(self, spark, source_dir, schema: str, read_stream) -> None:
        source_dir.mkdir()
        self._folder = source_dir
        self._schema = arrow_schema(schema)
        self._clock = count(1)
        self.stream = read_stream(spark, str(source_dir), maxFilesPerTrigger=1)

    def deliver(self, *rows: tuple) -> None:
        mtime = next(self._clock)
        path = self._folder / f"{mtime}.parquet"
        records = [dict(zip(self._schema.names, row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, self._schema), path)
        os.utime(path, (mtime, mtime))


@pytest.fixture
def ratings(spark, tmp_path):
    """Stream source for `(seq, batch_no, user_id, item_id, rating)` rows."""
    return FileStreamSource(
        spark, tmp_path / "ratings", schemas.RATING_LOG_SCHEMA, read_rating_stream
    )


@pytest.fixture
def requests(spark, tmp_path):
    """Stream source for `(query_id, batch_no, user_id, item_id)` rows."""
    return FileStreamSource(
        spark, tmp_path / "requests", schemas.QUERY_LOG_SCHEMA, read_query_stream
    )


def remove_last_checkpoint_commit(tmp_path) -> None:
    """Simulate a crash between the store commit and the checkpoint commit."""
    commits_dir = tmp_path / "model" / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in f"{last_batch_id}", f".{last_batch_id}.crc":
        (commits_dir / name).unlink()


def test_feedback_join_waits_for_complete_batch(spark, tmp_path, ratings, requests):
    for row in (0, 0, 7, 1), (1, 0, 7, 1), (2, 4, 7, 1), (3, 2, 7, 1):
        requests.deliver(row)
    for row in (
        (9, 0, 7, 1, 1.0),
        (3, 0, 7, 1, 4.0),
        (5, 7, 7, 1, 5.0),
        (6, 1, 7, 1, 2.0),
    ):
        ratings.deliver(row)
    model = create_model(spark, {("u", 7): [1.0], ("v", 1): [2.0]})
    job = FeedbackJoin(Store(spark, str(tmp_path / "feedback")), model)
    job.start_on(requests.stream, ratings.stream, availableNow=True).awaitTermination()
    job.close()
    feedback_df = job.store.read_log(FEEDBACK).select("query_id", "rating")
    assert_rows_equal(feedback_df, [(0, 4.0), (1, 4.0), (2, None), (3, None)])
    late_rows = collect_rows(
        job.store.read_log(LATE_ARRIVALS).select("reason", "query_id", "seq")
    )
    assert sorted(late_rows) == [("late_rating", None, 6), ("late_request", 3, None)]
