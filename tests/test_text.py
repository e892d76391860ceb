"""Tests for reading and writing real text files. The malformed lines are synthetic."""

import gzip

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tastegrid import schemas
from tastegrid.scaling.scratch import create_small_dataframe
from tastegrid.sources.ingest import ingest_files
from tastegrid.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.jobs import load

FIELD_STRATEGY = st.sampled_from(
    ["1", "23", "+4", "007", "0", "-5", "", " 6", "9" * 18, "9" * 19, "1e3"]
)
PADDING_STRATEGY = st.text("\ufeff\r\n\t", max_size=2)
LINE_STRATEGY = st.builds(
    lambda prefix, fields, suffix: prefix + "\t".join(fields) + suffix,
    PADDING_STRATEGY,
    st.lists(FIELD_STRATEGY),
    PADDING_STRATEGY,
)


def create_single_line_files_df(spark, n_files: int):
    rows = [(f"f{n:02d}", 1, f"{n + 1}\t1\t5") for n in range(n_files)]
    return create_small_dataframe(spark, rows, schemas.LINES_SCHEMA)


def test_ingest_accepts_duplicate_file_name_and_rejects_modified_file(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for day, text in {"d1": "1\t1\t5\n", "d2": "1\t1\t5\n2\t1\t3\n"}.items():
        (tmp_path / day).mkdir()
        (tmp_path / day / "ratings.txt").write_text(text)
        ratings_df = ingest_files(store, str(tmp_path / day))
    second_file_uri = f"file:{tmp_path}/d2/ratings.txt"
    expected_rows = [
        ("ratings.txt", 1, 0),
        (second_file_uri, 1, 1),
        (second_file_uri, 2, 2),
    ]
    assert_rows_equal(ratings_df.select("file_name", "line_no", "seq"), expected_rows)

    (tmp_path / "d1" / "ratings.txt").write_text("1\t1\t4\n")
    with pytest.raises(ValueError, match="d1/ratings.txt was loaded with other lines"):
        ingest_files(store, str(tmp_path / "d*"))
