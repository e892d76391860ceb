"""Version expiry bounds a long-running stream's disk usage without deleting files still in use."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tastegrid.sources.store import Store, Table
from tastegrid.streaming.job import StreamJob

LATEST = Table("latest", "id BIGINT", key=["id"])
SEEN = Table("seen", "id BIGINT")
BATCHES = range(4, 8)


class RecordingLearner(StreamJob):
    def step(self, draft, batch_df, batch_no):
        draft.replace(LATEST, batch_df)
        draft.append(SEEN, batch_df)


def get_readable_versions(store: Store) -> list[int]:
    return [
        v.number for v in store.versions() if all(Path(f).exists() for f in v.folders())
    ]


def test_expiry_retains_in_use_versions_logs_and_earlier_runs(spark, tmp_path):
    RecordingLearner(Store(spark, str(tmp_path))).apply(spark.range(1), 0)
    job = RecordingLearner(Store(spark, str(tmp_path)))
    reader_versions = [1]
    job.expire_old_versions(lambda: reader_versions[-1])
    for batch_no in 1, 2, 3:
        job.apply(spark.range(1), batch_no)
    assert get_readable_versions(job.store) == [0, 1, 2, 3]
    reader_versions.append(4)
    job.apply(spark.range(1), 4)
    assert get_readable_versions(job.store) == [0, 3, 4]
    assert job.store.read_log(SEEN).count() == 5
    with pytest.raises(KeyError):
        job.store.folder.discard("versions")
