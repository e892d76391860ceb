"""Incremental, idempotent ingestion of rating files into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.limits import repartition_if_needed
from tastegrid.scaling.ordering import add_global_row_number
from tastegrid.scaling.scratch import materialize
from tastegrid.sources.store import Store, Table
from tastegrid.sources.text import (
    LINE_ORDER,
    MALFORMED_LINES,
    malformed_lines,
    parse_ratings,
    read_lines,
    valid_lines,
)

INGESTED_RATINGS = Table(
    "ingested_ratings",
    "file_name STRING, line_no BIGINT, seq BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE",
)
INGESTED_FILES = Table(
    "ingested_files", "path STRING, file_name STRING, digest BIGINT", key=["path"]
)


def ingest_files(store: Store, source: str | DataFrame) -> DataFrame:
    """Ingest new files into a store and return all ratings ingested so far.

    Files are identified by full path. `file_name` is the base name, or the path if another file
    has the same base name. If a previously ingested file has changed, a ValueError reports its
    path and nothing is loaded.

    `seq` continues from the previous load without gaps, ordered by file name and line. Malformed
    lines are quarantined in the same commit, so every line lands in exactly one of the two tables.

    Args:
        source: A path to text files, or a DataFrame of lines whose file names are used as paths.
    """
    draft = store.begin()
    if isinstance(source, DataFrame):
        lines, basename_expr = source, "path"
    else:
        lines = read_lines(store.spark, source, full_names=True)
        basename_expr = "substring_index(path, '/', -1)"
    lines = lines.withColumnRenamed("file_name", "path")
    new_files = _find_new_files(lines, basename_expr, draft.read(INGESTED_FILES))
    if not new_files.isEmpty():
        draft.meanwhile(draft.upsert, INGESTED_FILES, new_files)
        lines = lookup_join(lines, new_files.drop("digest"), "path", "inner").drop(
            "path"
        )
        parsed = materialize(parse_ratings(repartition_if_needed(lines, *LINE_ORDER)))
        draft.meanwhile(draft.append, MALFORMED_LINES, malformed_lines(parsed))
        next_seq = draft.info.get("next_seq", 0)
        ratings = add_global_row_number(
            valid_lines(parsed), LINE_ORDER, "seq", next_seq
        )
        draft.info["next_seq"] = (
            next_seq + draft.append(INGESTED_RATINGS, ratings).count()
        )
        draft.commit()
    return store.read_log(INGESTED_RATINGS)


def _find_new_files(
    lines: DataFrame, basename_expr: str, ingested: DataFrame
) -> DataFrame:
    digest = F.expr("bit_xor(xxhash64(line_no, line_text)) AS digest")
    files = (
        lines.groupBy("path")
        .agg(digest)
        .join(ingested, ["path", "digest"], "left_anti")
    )
    files = materialize(files.selectExpr("*", f"{basename_expr} AS file_name"))
    if changed := files.join(ingested, "path", "left_semi").first():
        raise ValueError(
            f"{changed.path} was loaded with other lines; put new ones in a new file"
        )
    if basename_expr == "path":
        return files
    name_counts = (
        files.select("file_name")
        .union(ingested.select("file_name"))
        .groupBy("file_name")
        .count()
    )
    name_expr = "if(count > 1, path, file_name) AS file_name"
    return materialize(
        files.join(name_counts, "file_name").selectExpr("path", name_expr, "digest")
    )
