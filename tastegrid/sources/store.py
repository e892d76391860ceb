"""Versioned, partitioned Parquet tables with atomic multi-table commits.

Every write goes to a new directory under `data/`. A version is committed when its manifest, which
lists every partition directory, appears under `versions/`. Upserts are copy-on-write: affected
partitions are rewritten and the rest are shared with earlier versions. Nothing is overwritten, so
failed writes are invisible to readers, and nothing is deleted unless the writer expires its own
old versions. A store supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.scaling.aggregates import deduplicate_by_key
from tastegrid.scaling.joins import can_broadcast_keys, lookup_join
from tastegrid.scaling.limits import (
    PARTITION_BYTES,
    estimate_input_bytes,
    is_small,
    limit,
    count_required_parts,
    repartition_if_needed,
)
from tastegrid.scaling.merging import merge_with_previous
from tastegrid.scaling.scratch import (
    arrow_schema,
    create_small_dataframe,
    write_parquet,
)
from tastegrid.scaling.threads import BackgroundExecutor
from tastegrid.session import batches_by_rows
from tastegrid.sources.folder import Folder

# Directories per log in a manifest page. Each page links to the version with the previous page.
LOG_PAGE = 512

# Number of splits per partition in an upsert. The splits become the partition's output files.
_SPLITS_PER_BUCKET = 16
_SPLITS_PER_STRIPE = 3

# Minimum stored bytes per incoming row at which broadcasting the keys is cheaper than a shuffle.
_BYTES_PER_SPARSE_KEY = 512


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        key: Primary key columns for upserts. The table is hash-bucketed on the first one, and the
            number of buckets increases as the table grows.
        order_by: Deduplication order. The row with the highest values is kept for each key. If
            empty, the most recently written row is kept.
        divide_by: A low-cardinality string partition column. Each value gets a separate scan.
        stripe: A SQL expression over the key that yields a small INT as an extra partition column.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    order_by: Sequence[str] = ()
    divide_by: str | None = None
    stripe: str | None = None

    @property
    def columns(self) -> list[str]:
        return arrow_schema(self.schema).names

    def layout(self, n_buckets: int = 1) -> dict[str, str]:
        """Return a mapping from each partition column to its SQL expression."""
        bucket_expr = (
            f"int(pmod(xxhash64({self.key[0]}), {n_buckets}))"
            if n_buckets > 1
            else None
        )
        columns = {
            self.divide_by: self.divide_by,
            "stripe": self.stripe,
            "bucket": bucket_expr,
        }
        return {name: expression for name, expression in columns.items() if expression}

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table columns present in `rows`, reordered and cast to match the schema."""
        fields = [
            column
            for column in StructType.fromDDL(self.schema)
            if column.name in rows.columns
        ]
        return rows.to(StructType(fields))


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a store. Version -1 is the empty state before the first commit.

    Attributes:
        batch_no: The last streaming batch included in this version.
        published: False for a version that is retained but never becomes current.
        info: Lightweight metadata, such as model settings.
        tables: Each table's `layout`, `n_buckets` and the directories of its `partitions`.
        logs: Each log's latest `folders`, and the `earlier` version with the previous page.
        appended: The directories that this version added to each log.
    """

    store: "Store"
    number: int = -1
    batch_no: int | None = None
    published: bool = True
    info: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict] = field(default_factory=dict)
    logs: dict[str, dict] = field(default_factory=dict)
    appended: dict[str, list[str]] = field(default_factory=dict)

    @property
    def next_batch_no(self) -> int:
        return 0 if self.batch_no is None else self.batch_no + 1

    def covers(self, batch_no: int) -> bool:
        """Return whether the stream had reached `batch_no` as of this version."""
        return self.batch_no is not None and batch_no <= self.batch_no

    def folders(self) -> set[str]:
        """Return the full paths of this version's partitions and log appends."""
        partitions = (
            metadata["partitions"].values() for metadata in self.tables.values()
        )
        return set(
            map(self.store.folder.path, chain(*partitions, *self.appended.values()))
        )

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered to the rows matching `keys`, which must be distinct.

        Only the matching buckets are scanned, so `keys` must include the first key column.
        """
        if keys is None:
            return self.scan(table).selectExpr(*table.columns)
        return lookup_join(self.read_buckets(table, keys), keys, keys.columns, "inner")

    def read_buckets(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that `keys` hash to."""
        df = self.scan(table)
        if "bucket" in df.columns:
            bucket_expr = self.tables[table.name]["layout"]["bucket"]
            buckets = table.conform(keys).selectExpr(bucket_expr).distinct().collect()
            df = df.filter(
                F.col("bucket").isin([bucket_id for (bucket_id,) in buckets])
            )
        return df.selectExpr(*table.columns)

    def read_striped(self, table: Table, alias: str) -> DataFrame:
        """Read a table with its stripe exposed as column `alias`, to allow partition pruning."""
        stored_expr = self.tables.get(table.name, {"layout": {}})["layout"].get(
            "stripe"
        )
        stripe_expr = "stripe" if stored_expr == table.stripe else table.stripe
        return self.scan(table).selectExpr(*table.columns, f"{stripe_expr} AS {alias}")

    def read_appended(self, log: Table) -> DataFrame:
        """Read the rows that this version appended to a log."""
        return self.store.scan(log, self.appended.get(log.name, []))

    def scan(self, table: Table) -> DataFrame:
        """Read a table with its partition columns."""
        metadata = self.tables.get(table.name, {"layout": {}, "partitions": {}})
        return self.store.scan(
            table, metadata["partitions"].values(), metadata["layout"]
        )


class Store:
    """A versioned table store rooted at a directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark.sparkContext, root)
        self._known_versions = 0
        self._table_writes: dict[str, int] = {}

    def count(self) -> int:
        """Count committed versions, using exponential search to avoid listing every manifest."""
        n_versions, stride = self._known_versions, 1
        while stride:
            if self.folder.exists(_manifest_path(n_versions + stride - 1)):
                n_versions = n_versions + stride
                stride = stride * 2
            else:
                stride //= 2
        self._known_versions = n_versions
        return n_versions

    def version(self, version_no: int) -> Version:
        if version_no < 0:
            return Version(self)
        return Version(
            self,
            version_no,
            **json.loads(self.folder.read_text(_manifest_path(version_no))),
        )

    def versions(self, start: int = 0) -> Iterator[Version]:
        """Iterate over committed versions, beginning at version `start`."""
        return map(self.version, range(start, self.count()))

    def current(self, as_of_batch: int | None = None) -> Version:
        """Return the latest published version, optionally with no batch after `as_of_batch`."""
        for version in map(self.version, reversed(range(self.count()))):
            if version.published and (
                as_of_batch is None or not version.covers(as_of_batch + 1)
            ):
                return version
        return Version(self)

    def begin(self, base: Version | None = None) -> "Draft":
        """Start a draft from the current version, or from an earlier `base` for reprocessing."""
        version_no = self.count()
        return Draft(base or self.current(), version_no)

    def new_folder(self, table: Table, version_no: int, expires: bool) -> str:
        """Generate a unique directory name for a write."""
        write_dir = self.folder.new_name(f"data/{table.name}/write=v{version_no:06d}")
        if expires:
            self._table_writes[write_dir] = version_no
        return write_dir

    def expire(self, min_version: int) -> None:
        """Delete this instance's table writes that only versions below `min_version` reference.

        The current version, all manifests, all logs and data from other writers are retained.
        """
        min_version = min(min_version, self.current().number)
        candidates = [
            path
            for path, version_no in self._table_writes.items()
            if version_no < min_version
        ]
        if not candidates:
            return
        live_paths = {
            path for version in self.versions(min_version) for path in version.folders()
        }
        for write_dir in candidates:
            if not any(
                path.startswith(self.folder.path(write_dir)) for path in live_paths
            ):
                self.folder.discard(write_dir)
                del self._table_writes[write_dir]

    def read_log(self, log: Table) -> DataFrame:
        """Read all rows appended to a log by the current version and its ancestors."""
        version, directories = self.current(), []
        while page := version.logs.get(log.name):
            directories += page["folders"]
            version = self.version(page["earlier"])
        return self.scan(log, directories)

    def scan(
        self, table: Table, directories: Iterable[str], layout: Iterable[str] = ()
    ) -> DataFrame:
        """Read the given directories of a table, including their partition columns."""
        derived_cols = [name for name in layout if name != table.divide_by]
        schema = ", ".join([table.schema, *(f"{name} INT" for name in derived_cols)])
        # Scan each `divide_by` value separately so the planner can tell small ones from large ones.
        paths_by_value = defaultdict(list)
        for path in directories:
            paths_by_value[table.divide_by and path.split("/")[3]].append(
                self.folder.path(path)
            )
        if not paths_by_value:
            return create_small_dataframe(self.spark, [], schema)
        base_path = self.folder.path(f"data/{table.name}")
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        scans = (reader.parquet(*paths) for paths in paths_by_value.values())
        return reduce(DataFrame.union, scans).selectExpr(*table.columns, *derived_cols)


@dataclass(frozen=True)
class _RewritePlan:
    """The existing rows that a write must rewrite, and the partitions it leaves unchanged.

    Attributes:
        n_arrived: The incoming row count, or 0 for a full rewrite, which skips the count.
    """

    stored: DataFrame
    layout: dict[str, str]
    n_buckets: int
    untouched: dict[str, str] = field(default_factory=dict)
    n_arrived: int = 0


class Draft:
    """An uncommitted version. Data is written immediately but is visible only after `commit`."""

    def __init__(self, base: Version, version_no: int) -> None:
        self.base = base
        self.number = version_no
        self.info = dict(base.info)
        self._store = base.store
        self._tables = dict(base.tables)
        self._appended: dict[str, list[str]] = {}
        self._background = BackgroundExecutor(self._store.spark)

    @property
    def pending(self) -> Version:
        """A snapshot of the tables, including this draft's uncommitted changes."""
        return Version(
            self._store, self.number, info=self.info, tables=dict(self._tables)
        )

    def read(self, table: Table, keys: DataFrame | None = None) -> DataFrame:
        """Read a table, including this draft's uncommitted changes."""
        return self.pending.read(table, keys)

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and read it back."""
        layout = table.layout()
        rows = _with_partition_columns(table, rows, layout)
        if _needs_repartition(table, rows, layout):
            rows = rows.hint("rebalance", *layout)
        partition_dirs = self._write(table, rows, layout)
        self._tables[table.name] = {
            "layout": layout,
            "n_buckets": 1,
            "partitions": partition_dirs,
        }
        return self.read(table)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows, rewriting only the affected partitions.

        `rows` may be evaluated more than once and must be unique by key unless the table has an
        `order_by`. The table is fully rewritten while it is small and whenever it doubles in size.
        """
        plan = self._rewrite_for(table, rows)
        existing, layout = plan.stored, plan.layout
        incoming = _with_partition_columns(table, rows, layout)
        unmatched = None
        is_sparse = (
            0 < plan.n_arrived * _BYTES_PER_SPARSE_KEY <= estimate_input_bytes(existing)
        )
        if is_sparse and can_broadcast_keys(incoming, plan.n_arrived):
            existing, unmatched = _split_by_keys(existing, incoming, table.key)

        existing = _with_partition_columns(table, existing, layout)
        if not table.order_by:
            existing = existing.selectExpr("*", "0 _age")
            incoming = incoming.selectExpr("*", "1 _age")
        combined = repartition_if_needed(
            existing.union(incoming), *(["stripe"] if table.stripe else table.key)
        )
        key_cols = list(dict.fromkeys([*table.key, *layout]))
        if _needs_repartition(table, combined, layout):
            # A single shuffle co-locates rows both by key and by output file.
            n_splits = _SPLITS_PER_STRIPE if table.stripe else _SPLITS_PER_BUCKET
            split_expr = f"pmod(hash({', '.join(table.key)}), {n_splits}) AS _share"
            combined = combined.selectExpr("*", split_expr).repartition(
                *layout, "_share"
            )
            key_cols.append("_share")
        merged = deduplicate_by_key(
            combined, key_cols, table.order_by or ["_age"]
        ).drop("_age", "_share")
        if unmatched is not None:
            merged = merged.unionByName(unmatched)
        self._finish(table, plan, merged)

    def upsert_tracking(self, table: Table, rows: DataFrame, column: str) -> DataFrame:
        """Upsert and return each incoming key's stored row with the `previous` value of `column`.

        The previous value is written with the row, so detecting changes needs no join against the
        table. Nested columns are not supported.
        """
        plan = self._rewrite_for(table, rows)
        layout = plan.layout
        partition_expr = f"({layout.get('stripe', 0)}) * {plan.n_buckets} + {layout.get('bucket', 0)}"
        existing = _with_partition_columns(table, plan.stored, {})
        incoming = _with_partition_columns(table, rows, {})
        merged = merge_with_previous(
            existing, incoming, table.key, table.order_by, column, partition_expr
        )
        with batches_by_rows(merged.sparkSession):
            partition_dirs = self._finish(
                table,
                plan,
                merged.selectExpr("*", *_partition_column_exprs(table, layout)),
            )
        tracked_table = replace(table, schema=merged.schema.toDDL())
        written = self._store.scan(tracked_table, partition_dirs.values(), layout)
        return written.filter("_age = 1").selectExpr(
            *table.columns, "_previous AS previous"
        )

    def replace_keys(self, table: Table, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the existing rows that match `keys` and insert `rows`.

        `keys` must be non-null and include every key in `rows`. Unlike `upsert`, this evaluates
        `rows` once and writes them without a shuffle.
        """
        plan = self._rewrite_for(table, keys)
        unmatched = plan.stored.join(keys, list(table.key), "left_anti")
        retained, incoming = (
            _with_partition_columns(table, df, plan.layout) for df in (unmatched, rows)
        )
        self._finish(table, plan, retained.union(incoming))

    def _rewrite_for(self, table: Table, keys: DataFrame) -> _RewritePlan:
        """Plan which partitions to rewrite. `keys` only needs the table's key columns."""
        existing = self.pending.scan(table)
        metadata = self._tables.get(table.name, {"n_buckets": 1})
        min_buckets = count_required_parts(
            estimate_input_bytes(existing), limit(self._store.spark, PARTITION_BYTES)
        )
        n_buckets = max(metadata["n_buckets"], 1 << (min_buckets - 1).bit_length())
        layout = table.layout(n_buckets)
        if not layout or layout != metadata.get("layout") or is_small(existing):
            return _RewritePlan(existing, layout, n_buckets)
        untouched = dict(metadata["partitions"])
        incoming = table.conform(keys).selectExpr(
            "*", *_partition_column_exprs(table, layout)
        )
        row_counts = incoming.groupBy(F.struct(*layout)).count().collect()
        affected = (_partition_path(values) for values, _ in row_counts)
        affected_dirs = [untouched.pop(name) for name in affected if name in untouched]
        existing = self._store.scan(table, affected_dirs, layout)
        return _RewritePlan(
            existing, layout, n_buckets, untouched, sum(n for _, n in row_counts)
        )

    def _finish(
        self, table: Table, plan: _RewritePlan, rows: DataFrame
    ) -> dict[str, str]:
        """Write `rows`, update the table metadata and return the new partition directories.

        `rows` must already include the partition columns.
        """
        partition_dirs = self._write(table, rows, plan.layout)
        self._tables[table.name] = {
            "layout": plan.layout,
            "n_buckets": plan.n_buckets,
            "partitions": plan.untouched | partition_dirs,
        }
        return partition_dirs

    def append(self, log: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` to a log and read them back. Use `Store.read_log` for the full log."""
        (write_dir,) = self._write(
            log, _with_partition_columns(log, rows, {}), {}, expires=False
        ).values()
        self._appended.setdefault(log.name, []).append(write_dir)
        return self._store.scan(log, [write_dir])

    def meanwhile(self, write_fn: Callable, table: Table, rows: DataFrame) -> None:
        """Run a write method in the background while the caller works on other tables."""
        self._background.start(partial(write_fn, table, rows))

    def commit(self, batch_no: int | None = None, published: bool = True) -> Version:
        """Commit the draft. Raises FileExistsError if another writer used its version number."""
        self._background.finish()
        manifest = {
            "batch_no": self.base.batch_no if batch_no is None else batch_no,
            "published": published,
            "info": self.info,
            "tables": self._tables,
            "logs": self.base.logs
            | {name: self._log_page(name) for name in self._appended},
            "appended": self._appended,
        }
        self._store.folder.publish_text(
            _manifest_path(self.number), json.dumps(manifest, indent=1)
        )
        return Version(self._store, self.number, **manifest)

    def _log_page(self, name: str) -> dict:
        page = self.base.logs.get(name, {"folders": [], "earlier": -1})
        if len(page["folders"]) >= LOG_PAGE:
            page = {"folders": [], "earlier": self.base.number}
        return {**page, "folders": page["folders"] + self._appended[name]}

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        layout: dict[str, str],
        expires: bool = True,
    ) -> dict[str, str]:
        """Write rows that include their partition columns and return each partition's directory."""
        folder = self._store.folder
        write_dir = self._store.new_folder(table, self.number, expires)
        write_parquet(rows, folder.path(write_dir), list(layout))
        paths = [""]
        for _ in layout:
            paths = [
                f"{path}/{subdir}"
                for path in paths
                for subdir in folder.subfolders(write_dir + path)
            ]
        return {path: write_dir + path for path in paths}


def _manifest_path(version_no: int) -> str:
    return f"versions/{version_no:06d}.json"


def _partition_column_exprs(table: Table, layout: dict[str, str]) -> list[str]:
    return [
        f"{sql} AS {name}" for name, sql in layout.items() if name != table.divide_by
    ]


def _with_partition_columns(
    table: Table, rows: DataFrame, layout: dict[str, str]
) -> DataFrame:
    return table.conform(rows.selectExpr(*table.columns)).selectExpr(
        "*", *_partition_column_exprs(table, layout)
    )


def _needs_repartition(table: Table, rows: DataFrame, layout: dict[str, str]) -> bool:
    """Return whether to repartition to avoid writing a small file per task in every partition."""
    return bool(layout.keys() - {table.divide_by}) and not is_small(rows)


def _split_by_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Split existing rows into those whose key hash matches an incoming row, and the rest.

    The incoming key hashes are broadcast to avoid a shuffle, so there should be few of them.
    """
    key_hash = F.xxhash64(*key)
    hashed = existing.withColumn("_key", key_hash)
    keys = incoming.select(key_hash.alias("_key"))
    splits = (
        hashed.join(F.broadcast(keys), "_key", how)
        for how in ("left_semi", "left_anti")
    )
    return [df.drop("_key") for df in splits]


def _partition_path(values) -> str:
    return "".join(f"/{name}={value}" for name, value in values.asDict().items())
