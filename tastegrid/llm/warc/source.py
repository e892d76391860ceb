"""The `warc` Spark data source for uncompressed and gzip-compressed archives.

Tasks open files through PyArrow, so any filesystem it supports can be used, such as a shared
directory, `hdfs://` or `s3://`.
"""

import base64
import io
import operator
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.warc.records import (
    Record,
    compress_record,
    format_header,
    read_records,
)
from tastegrid.scaling.limits import get_core_count

RECORD_SCHEMA = (
    "file STRING, record_offset BIGINT, record_type STRING, record_id STRING, target_uri STRING, "
    "date STRING, content_type STRING, content_length BIGINT, payload_digest STRING, "
    "refers_to STRING, headers MAP<STRING, STRING>, http_status INT, http_content_type STRING, "
    "payload BINARY"
)

# Maps column names to WARC header fields.
_HEADER_FIELD_BY_COLUMN = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_COLUMNS = {*_HEADER_FIELD_BY_COLUMN, "file", "record_offset", "content_length"}
_HTTP_COLUMNS = {"http_status", "http_content_type"}

_COMPARISONS: dict[type, Callable[[object, object], bool]] = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}
_NULL_AWARE_FILTERS = (
    datasource.In,
    datasource.IsNull,
    datasource.IsNotNull,
    datasource.EqualNullSafe,
)

_PUSHDOWN_CONF_KEY = "spark.sql.python.filterPushdown.enabled"
_MAX_PARTITION_BYTES = 256 << 20
_MIN_PARTITION_BYTES = 4 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_BUFFER_BYTES = 1 << 20


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int = _MAX_PARTITION_BYTES,
) -> DataFrame:
    """Read an archive, or all archives under a directory, into a DataFrame with `RECORD_SCHEMA`.

    Filters on header columns are evaluated before reading a record's block, and filters on HTTP
    columns before reading its payload. Missing fields are null, an empty file or directory yields
    no rows, and a corrupt record fails the read with its file and offset. Files and directories
    whose names start with `_` or `.` are skipped.

    Enables `spark.sql.python.filterPushdown.enabled` unless it is already set in the session.

    Args:
        where: Predicate to push down to the source. Filters on the result are not pushed down,
            because Spark 4.1 would keep applying them to every other query on the same DataFrame.
        payloads: Whether to include the `payload` column. If false, payloads are not decompressed.
        partition_bytes: Maximum on-disk bytes read per task, for splittable files.
    """
    spark.dataSource.register(WarcSource)
    spark.conf.set(_PUSHDOWN_CONF_KEY, spark.conf.get(_PUSHDOWN_CONF_KEY, "true"))
    schema = [
        column
        for column in StructType.fromDDL(RECORD_SCHEMA)
        if payloads or column.name != "payload"
    ]
    options = {
        "partitionBytes": partition_bytes,
        "minPartitions": get_core_count(spark),
    }
    reader = spark.read.format("warc").schema(StructType(schema))
    records = reader.load(path, pushdown=spark.conf.get(_PUSHDOWN_CONF_KEY), **options)
    # The nondeterministic filter prevents later filters from being pushed down.
    return records.where(where).where(F.monotonically_increasing_id() >= 0)


def write_warc(records: DataFrame, path: str, level: int = 1) -> None:
    """Append compressed archives to a directory. They become visible only after all tasks succeed.

    Args:
        records: Rows with any subset of the `RECORD_SCHEMA` columns. If `http_status` is set, the
            payload is written as an HTTP response body. Hexadecimal SHA-1 digests are converted to
            the conventional Base32.
        level: The gzip compression level, from 1 to 9.
    """
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path, level=level)


class WarcSource(datasource.DataSource):
    """Data source for WARC files.

    Read options are `partitionBytes`, `minPartitions` and `pushdown`. The write option is `level`.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return (FilteringWarcReader if pushdown else WarcReader)(
            _to_absolute_uri(self.options["path"]),
            to_arrow_schema(schema),
            int(self.options.get("partitionBytes", _MAX_PARTITION_BYTES)),
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only ever added to; use the mode 'append'")
        return WarcWriter(
            _to_absolute_uri(self.options["path"]), int(self.options.get("level", 1))
        )


@dataclass
class FileRangePartition(datasource.InputPartition):
    """The `(path, start, end)` byte ranges for one task, which reads records starting in them."""

    value: list[tuple[str, int, int]]


@dataclass
class WarcReader(datasource.DataSourceReader):
    path: str
    schema: pa.Schema
    partition_bytes: int = _MAX_PARTITION_BYTES
    min_partitions: int = 1
    header_filters: list[datasource.Filter] = field(default_factory=list)
    http_filters: list[datasource.Filter] = field(default_factory=list)

    def partitions(self) -> list[FileRangePartition]:
        """Split large files into byte ranges and pack small files into shared partitions."""
        archives = _list_archives(self.path)
        bytes_per_core = (
            sum(archive.size for archive in archives) // self.min_partitions
        )
        target_bytes = min(
            self.partition_bytes, max(bytes_per_core, _MIN_PARTITION_BYTES)
        )
        partitions = [FileRangePartition([])]
        remaining_bytes = target_bytes
        for archive in archives:
            for start in range(0, archive.size, target_bytes):
                end = min(start + target_bytes, archive.size)
                if end - start > remaining_bytes:
                    partitions.append(FileRangePartition([]))
                    remaining_bytes = target_bytes
                partitions[-1].value.append((archive.path, start, end))
                remaining_bytes -= end - start
        return partitions

    def read(self, partition: FileRangePartition) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in chain.from_iterable(
            self._rows(*file_range) for file_range in partition.value
        ):
            rows.append(row)
            size += _ROW_BYTES + len(row.get("payload", b""))
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, file_path: str, start: int, end: int) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.path)
        with io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        ) as file:
            try:
                rows = (
                    self._row(file_path, record)
                    for record in read_records(file, start, end)
                )
                yield from filter(None, rows)
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{file_path}: {error}") from error

    def _row(self, file_path: str, record: Record) -> dict | None:
        row = {
            column: record.fields.get(header.lower())
            for column, header in _HEADER_FIELD_BY_COLUMN.items()
        }
        row.update(
            file=file_path, record_offset=record.offset, content_length=record.length
        )
        if not all(
            _evaluate_filter(condition, row) for condition in self.header_filters
        ):
            return None
        status, http_fields = record.http_header()
        row.update(
            http_status=status, http_content_type=http_fields.get("content-type")
        )
        if not all(_evaluate_filter(condition, row) for condition in self.http_filters):
            return None
        if "payload" in self.schema.names:
            row["payload"] = record.payload()
        return {**row, "headers": record.fields}


class FilteringWarcReader(WarcReader):
    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Push down supported filters on header and HTTP columns, and return the rest to Spark."""
        for condition in filters:
            base_filter = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            is_supported = isinstance(
                base_filter, (*_COMPARISONS, *_NULL_AWARE_FILTERS)
            )
            if is_supported and base_filter.attribute[0] in _HEADER_COLUMNS:
                self.header_filters.append(condition)
            elif is_supported and base_filter.attribute[0] in _HTTP_COLUMNS:
                self.http_filters.append(condition)
            else:
                yield condition


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    match condition:
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == condition.value
        case _ if value is None or condition.value is None:
            return None
        case datasource.In():
            return value in condition.value or (
                None if None in condition.value else False
            )
    return _COMPARISONS[type(condition)](value, condition.value)


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(datasource.DataSourceArrowWriter):
    """Writer that stages each task attempt's output in hidden files and renames them on commit."""

    path: str
    level: int = 1
    file_bytes: int = _MAX_PARTITION_BYTES

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        slices = (
            batch[start : start + 256]
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (
            _row_to_gzip_member(row, self.level)
            for rows in slices
            for row in rows.to_pylist()
        )
        names = []
        for first_member in members:
            names.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/_{names[-1]}", None, _BUFFER_BYTES
            ) as file:
                size = file.write(first_member)
                while size < self.file_bytes and (member := next(members, None)):
                    size += file.write(member)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")


def _row_to_gzip_member(row: dict, level: int) -> bytes:
    fields = {name: row.get(column) for column, name in _HEADER_FIELD_BY_COLUMN.items()}
    algorithm, _, digest = (row.get("payload_digest") or "").partition(":")
    if algorithm == "sha1" and len(digest) == 40:
        fields["WARC-Payload-Digest"] = (
            f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"
        )
    block = row.get("payload") or b""
    if row.get("http_status") is not None:
        fields["Content-Type"] = "application/http; msgtype=response"
        http_fields = {"Content-Type": row.get("http_content_type")}
        block = format_header(f"HTTP/1.1 {row['http_status']} ", http_fields) + block
    reserved = {
        "content-length",
        *(name.lower() for name, v in fields.items() if v is not None),
    }
    fields.update(
        header
        for header in row.get("headers") or ()
        if header[0].lower() not in reserved
    )
    return compress_record(fields, block, level)


def _to_absolute_uri(path: str) -> str:
    return path if ":" in path.partition("/")[0] else Path(path).absolute().as_uri()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI, mapping Hadoop's `s3a://` to `s3://`."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _list_archives(uri: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(uri)
    if (info := filesystem.get_file_info(root)).is_file:
        return [info]

    def is_visible_file(entry: fs.FileInfo) -> bool:
        path_parts = entry.path.removeprefix(root).split("/")
        return entry.is_file and not any(
            part.startswith(("_", ".")) for part in path_parts
        )

    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(filter(is_visible_file, entries), key=lambda entry: entry.path)
