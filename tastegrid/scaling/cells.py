"""Run NumPy kernels on cells: size-bounded groups of rows cogrouped from several tables.

Rows are assigned to cells by an INT column, `cell`. A vector is shuffled once to each cell that
needs it, whereas a join would duplicate it for every rating.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tastegrid.scaling.aggregates import count_rows, union_by_name
from tastegrid.scaling.bundles import (
    get_bundled_schema,
    cut_at_cells,
    run_ends,
    unbundle_rows,
)
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import (
    BLOCK_VECTORS,
    CELL_ROWS,
    get_core_count,
    limit,
    count_required_parts,
    get_stage_parallelism,
)
from tastegrid.scaling.scratch import arrow_schema, materialize_if_large

# Groups are split into chunks much smaller than a cell, so that hashing fills cells evenly.
CHUNKS_PER_CELL = 8

_TASKS_PER_SLOT = 4
_MAX_COPIES_WITHOUT_SHUFFLE = 16

# Maps each input name to its column names and, if it is bundled, its payload schema.
_InputColumns = dict[str, tuple[list[str], pa.Schema | None]]


def apply_per_cell(
    kernel: Callable[..., Iterable[Sequence]],
    schema: str,
    n_cells: int,
    **inputs: DataFrame,
) -> DataFrame:
    """Call `kernel` once per cell, passing that cell's rows from each input as an Arrow table.

    The kernel takes keyword arguments named after `inputs` and yields columns in `schema` order.
    """
    tagged, columns = _union_tagged_inputs(inputs)
    output_schema = arrow_schema(schema)

    def process_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in kernel(**_split_tagged_inputs(batches, columns)):
            yield pa.record_batch(list(result), schema=output_schema)

    n_tasks = min(n_cells, _TASKS_PER_SLOT * get_stage_parallelism(tagged))
    return (
        tagged.repartitionById(n_tasks, "cell")
        .groupBy("cell")
        .applyInArrow(process_cell, schema)
    )


def apply_per_task(
    kernel: Callable[..., Iterable[Sequence]],
    schema: str,
    n_tasks: int,
    **inputs: DataFrame,
) -> DataFrame:
    """Like `apply_per_cell`, but call `kernel` once per task, partitioning by `cell % n_tasks`.

    The kernel takes an iterator that yields one dict of input tables per cell.
    """
    tagged, columns = _union_tagged_inputs(inputs)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in kernel(
            _split_tagged_inputs(cell, columns)
            for cell in _group_batches_by_cell(batches)
        ):
            yield pa.record_batch(list(result), schema=output_schema)

    partitioned = tagged.repartitionById(n_tasks, "cell")
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        process_partition, schema
    )


def apply_per_cell_chunked(
    kernel: Callable[..., Iterable[Sequence]],
    schema: str,
    n_cells: int,
    buffered_input: str,
    **inputs: DataFrame,
) -> DataFrame:
    """Like `apply_per_cell`, but load only `buffered_input` fully into memory for each cell.

    The other inputs stream through `kernel` in chunks that keep all rows of an `id` together.
    """
    tagged, columns = _union_tagged_inputs(
        {buffered_input: inputs[buffered_input]} | inputs
    )
    output_schema = arrow_schema(schema)
    chunk_rows = count_required_parts(
        limit(tagged.sparkSession, CELL_ROWS), CHUNKS_PER_CELL
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell in _group_batches_by_cell(batches):
            buffered, streamed = _split_off_first_input(cell)
            buffered_tables = _split_tagged_inputs(
                buffered, {buffered_input: columns[buffered_input]}
            )
            for chunk in _chunk_on_id_boundaries(streamed, chunk_rows):
                for result in kernel(
                    **_split_tagged_inputs(chunk, columns) | buffered_tables
                ):
                    yield pa.record_batch(list(result), schema=output_schema)

    partitioned = tagged.repartitionById(
        min(n_cells, _TASKS_PER_SLOT * get_stage_parallelism(tagged)), "cell"
    )
    return partitioned.sortWithinPartitions(
        "cell", F.expr("_input > 0"), "id"
    ).mapInArrow(process_partition, schema)


def _group_batches_by_cell(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    slices = chain.from_iterable(map(cut_at_cells, batches))
    return (
        group for _, group in groupby(slices, lambda batch: batch["cell"][0].as_py())
    )


def _split_off_first_input(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    first_input = []
    for batch in batches:
        split_index = pc.equal(batch["_input"], 0).true_count
        first_input.append(batch[:split_index])
        if split_index < len(batch):
            return first_input, chain([batch[split_index:]], batches)
    return first_input, batches


def _chunk_on_id_boundaries(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Regroup rows sorted by `id` into chunks of about `chunk_rows`, never splitting an id."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffered_rows += len(batch)
        if buffered_rows >= chunk_rows:
            last_id_start = [0, *run_ends(batch, "id")][-2]
            if last_id_start or (buffer and buffer[-1]["id"][-1] != batch["id"][0]):
                yield [*buffer, batch[:last_id_start]]
                buffer = []
                buffered_rows = len(batch) - last_id_start
                batch = batch[last_id_start:]
        buffer.append(batch)
    if buffer:
        yield buffer


def _union_tagged_inputs(
    inputs: dict[str, DataFrame],
) -> tuple[DataFrame, _InputColumns]:
    columns = {
        name: ([c for c in df.columns if c != "cell"], get_bundled_schema(df))
        for name, df in inputs.items()
    }
    tagged = (df.selectExpr("*", f"{i} _input") for i, df in enumerate(inputs.values()))
    return union_for_arrow(*tagged), columns


def _split_tagged_inputs(
    batches: Iterable[pa.RecordBatch], columns: _InputColumns
) -> dict[str, pa.Table]:
    tagged = pa.Table.from_batches(batches)
    tables = {}
    for index, (name, (column_names, payload_schema)) in enumerate(columns.items()):
        table = tagged.select(column_names).filter(pc.equal(tagged["_input"], index))
        tables[name] = (
            table if payload_schema is None else unbundle_rows(table, payload_schema)
        )
    return tables


def union_for_arrow(*dfs: DataFrame) -> DataFrame:
    """Like `union_by_name`, but fill missing array columns with empty arrays instead of null.

    Spark recomputes an Arrow batch's size after every row, scanning all trailing null arrays each
    time, so a run of null arrays takes quadratic time.
    """
    fields = (field for df in dfs for field in df.schema)
    array_types = {
        field.name: field.dataType
        for field in fields
        if isinstance(field.dataType, ArrayType)
    }

    def add_missing_arrays(df: DataFrame) -> DataFrame:
        missing = (name for name in array_types if name not in df.columns)
        return df.select(
            "*", *(F.array().cast(array_types[name]).alias(name) for name in missing)
        )

    return union_by_name(*map(add_missing_arrays, dfs))


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Call `kernel` on each Arrow batch without a shuffle. It yields columns in `schema` order."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for result in kernel(batch):
                yield pa.record_batch(list(result), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def choose_cell_count(df: DataFrame, n_rows: int) -> int:
    """Return the cell count needed for `n_rows` rows, increased up to 2x to use idle cores."""
    min_cells = count_required_parts(n_rows, limit(df.sparkSession, CELL_ROWS))
    return min(2 * min_cells, round_up_to_cores(df.sparkSession, min_cells))


def round_up_to_cores(spark: SparkSession, n_cells: int) -> int:
    """Round `n_cells` up to a multiple of the core count."""
    return count_required_parts(n_cells, get_core_count(spark)) * get_core_count(spark)


def replicate_to_cells(
    vectors: DataFrame, cells_sql: str, max_copies: int
) -> DataFrame:
    """Replicate each vector to the cells in the SQL array `cells_sql` (at most `max_copies`)."""
    if max_copies > _MAX_COPIES_WITHOUT_SHUFFLE:
        # A small table is read by a single task, which would otherwise write all the copies.
        vectors = vectors.repartition(get_stage_parallelism(vectors), "id")
    return vectors.selectExpr("*", f"explode({cells_sql}) AS cell")


def get_referenced_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct `(cell, id)` pairs for the ids referenced in `column`."""
    return df.selectExpr("cell", f"{column} AS id").distinct()


def replicate_referenced_vectors(
    df: DataFrame, column: str, vectors: DataFrame
) -> DataFrame:
    """Replicate each vector to every cell whose rows reference it in `column`."""
    return vectors.join(get_referenced_ids(df, column), "id")


def get_group_size_stats(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the total row count and the size of the largest group."""
    sizes = df.groupBy(key).count()
    return tuple(
        sizes.selectExpr("coalesce(sum(count), 0)", "coalesce(max(count), 0)").first()
    )


@dataclass(frozen=True)
class CellAssignment:
    """Rows with their assigned `cell` and an `is_split` flag for groups that span cells."""

    rows: DataFrame
    n_cells: int
    any_split: bool


def primary_cell_sql(key: str, n_cells: int) -> str:
    """Return SQL for a key's cell in `assign_groups_to_cells`, or its first cell if it is split."""
    return _hash_bucket_sql(key, n_cells)


def assign_groups_to_cells(
    df: DataFrame, key: str, salt_col: str, cell_rows: int | None = None
) -> CellAssignment:
    """Assign each key's rows to one cell, splitting hot keys across cells by `salt_col`.

    If `cell_rows` is set, the assignment depends only on the data, not on the session or cluster.
    """
    n_rows, max_group_size = get_group_size_stats(df, key)
    n_cells = (
        count_required_parts(n_rows, cell_rows)
        if cell_rows
        else choose_cell_count(df, n_rows)
    )
    chunk_rows = count_required_parts(
        cell_rows or limit(df.sparkSession, CELL_ROWS), CHUNKS_PER_CELL
    )
    primary_cell = primary_cell_sql(key, n_cells)
    if max_group_size <= chunk_rows:
        unsplit = df.selectExpr("*", f"{primary_cell} AS cell", "false AS is_split")
        return CellAssignment(unsplit, n_cells, any_split=False)

    hot_keys = df.groupBy(key).count().filter(f"count > {chunk_rows}")
    chunk_counts = hot_keys.selectExpr(key, f"ceil(count / {chunk_rows}) AS _pieces")
    salt_sql = f"pmod(xxhash64({salt_col}), coalesce(_pieces, 1))"
    assigned = lookup_join(df, materialize_if_large(chunk_counts), key).selectExpr(
        *df.columns,
        f"int(pmod({primary_cell} + {salt_sql}, {n_cells})) AS cell",
        "_pieces IS NOT NULL AS is_split",
    )
    return CellAssignment(assigned, n_cells, any_split=True)


@dataclass(frozen=True)
class Grid:
    """Layout of a block matrix product: each cell pairs a left and a right block of vectors."""

    n_left: int
    n_right: int

    @classmethod
    def covering(cls, left: DataFrame, right: DataFrame) -> "Grid":
        """Build the coarsest grid that respects the block size limit and keeps all cores busy."""
        spark = left.sparkSession
        counts = count_rows(left, right)
        n_left, n_right = (
            count_required_parts(count, limit(spark, BLOCK_VECTORS)) for count in counts
        )
        n_cells = round_up_to_cores(spark, n_left * n_right)
        if counts[0] >= counts[1]:
            return cls(n_cells // n_right, n_right)
        return cls(n_left, n_cells // n_left)

    @property
    def n_cells(self) -> int:
        return self.n_left * self.n_right

    def place_left(self, vectors: DataFrame) -> DataFrame:
        """Replicate each left vector to one cell per right block."""
        first_cell = f"{_hash_bucket_sql('id', self.n_left)} * {self.n_right}"
        cells_sql = f"sequence({first_cell}, {first_cell} + {self.n_right - 1})"
        return replicate_to_cells(vectors, cells_sql, self.n_right)

    def place_right(
        self, vectors: DataFrame, block_sql: str | None = None
    ) -> DataFrame:
        """Replicate each right vector to one cell per left block. `block_sql` overrides the id hash."""
        first_cell = block_sql or _hash_bucket_sql("id", self.n_right)
        cells_sql = f"sequence({first_cell}, {self.n_cells - 1}, {self.n_right})"
        return replicate_to_cells(vectors, cells_sql, self.n_left)

    def place_pairs(self, pairs: DataFrame, left_id: str, right_id: str) -> DataFrame:
        """Assign each id pair to the cell that contains both of its vectors."""
        cell_sql = f"{_hash_bucket_sql(left_id, self.n_left)} * {self.n_right} + {_hash_bucket_sql(right_id, self.n_right)}"
        return pairs.selectExpr("*", f"{cell_sql} AS cell")


def _hash_bucket_sql(key: str, n_buckets: int) -> str:
    return f"int(pmod(xxhash64({key}), {n_buckets}))"
