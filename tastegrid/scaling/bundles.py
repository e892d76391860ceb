"""Pack narrow rows into bundles: compressed Arrow batches that reduce shuffle size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tastegrid.functions.arrow import ArrowData
from tastegrid.scaling.scratch import arrow_schema

_BUNDLE_SCHEMA = "cell INT, _bundle BINARY"

# Bytes a task buffers before bundling, so that each bundle has enough rows to compress well.
_BUFFER_BYTES = 16 << 20


def bundle_rows(
    rows: DataFrame, combiner: Callable[[pa.Table], pa.Table] | None = None
) -> DataFrame:
    """Bundle rows by `cell` within each partition, without a shuffle.

    `apply_per_cell` unpacks bundled inputs before passing them to its kernel.

    Args:
        combiner: Partial aggregation applied to each buffer of rows before it is bundled.
    """
    payload_ddl = rows.drop("cell").schema.toNullable().toDDL()
    payload_schema = arrow_schema(payload_ddl)
    bundle_schema = arrow_schema(_BUNDLE_SCHEMA)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            for cell_table in cut_at_cells(
                (combiner(table) if combiner else table).sort_by("cell")
            ):
                payload = serialize_compressed(
                    cell_table.drop_columns("cell").cast(payload_schema)
                )
                yield pa.record_batch(
                    [cell_table["cell"][:1].to_pylist(), [payload]],
                    schema=bundle_schema,
                )

    return rows.mapInArrow(bundle_partition, _BUNDLE_SCHEMA).withMetadata(
        "_bundle", {"content": payload_ddl}
    )


def get_bundled_schema(rows: DataFrame) -> pa.Schema | None:
    """Return the payload schema of a bundled DataFrame, or None if it is not bundled."""
    if "_bundle" not in rows.columns:
        return None
    return arrow_schema(rows.schema["_bundle"].metadata["content"])


def unbundle_rows(bundles: pa.Table, payload_schema: pa.Schema) -> pa.Table:
    """Deserialize bundles into a single Arrow table."""
    tables = [
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in bundles["_bundle"]
    ]
    return (
        pa.concat_tables(tables).combine_chunks()
        if tables
        else payload_schema.empty_table()
    )


def serialize_compressed(rows: ArrowData) -> bytes:
    """Serialize rows to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def cut_at_cells(rows: ArrowData) -> Iterator[ArrowData]:
    """Yield slices of consecutive rows with the same `cell`."""
    ends = run_ends(rows, "cell")
    return (rows[start:end] for start, end in pairwise([0, *ends]))


def run_ends(rows: ArrowData, column: str) -> list[int]:
    """Return the exclusive end index of each run of equal values in a column."""
    values = rows[column]
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return pc.run_end_encode(values).run_ends.to_pylist()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
