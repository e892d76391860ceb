"""Archive web pages with payload deduplication, and verify the resulting archives."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.warc.source import read_warc, write_warc
from tastegrid.scaling.joins import lookup_join
from tastegrid.scaling.scratch import materialize

_PAGE_ID_HEADER = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_dedup_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per `page_id, url, html` row, with the UTF-8 HTML as its payload.

    Among pages with identical payloads, the one with the largest id is written as a `response`, and
    the rest as `revisit` records that reference it and have no payload. Null HTML becomes an empty
    payload, a null URL becomes `about:blank`, and a null id ranks lowest. Duplicate rows produce
    duplicate records. Other columns are ignored. Payloads are shuffled only if the lookup table of
    duplicates is too large to broadcast.

    Args:
        min_dedup_bytes: Smaller payloads are always stored, since a revisit would save little.
        captured_at: Capture timestamp of the records. Defaults to the current time.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # Deduplicate on SHA-256: SHA-1 is the WARC convention but is vulnerable to collision attacks.
    payloads = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    by_digest = payloads.filter(F.length("payload") >= min_dedup_bytes).groupBy(
        "content"
    )
    duplicates = by_digest.agg(
        F.expr("max(page_id) AS original"), F.expr("count(*) AS n_pages")
    )
    duplicates = materialize(duplicates.filter("n_pages > 1").drop("n_pages"))

    is_revisit = "original IS NOT NULL AND NOT page_id <=> original"
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = lookup_join(payloads, duplicates, "content").selectExpr(
        f"if({is_revisit}, 'revisit', 'response') AS record_type",
        f"{_record_id_sql('page_id')} AS record_id",
        f"'{date:%Y-%m-%dT%H:%M:%SZ}' AS date",
        "coalesce(url, 'about:blank') AS target_uri",
        f"if({is_revisit}, {_record_id_sql('original')}, NULL) AS refers_to",
        "concat('sha1:', sha1(payload)) AS payload_digest",
        f"""map('{_PAGE_ID_HEADER}', string(page_id),
            'WARC-Profile', if({is_revisit}, '{_REVISIT_PROFILE}', NULL)) AS headers""",
        "200 AS http_status",
        "'text/html; charset=utf-8' AS http_content_type",
        f"if({is_revisit}, NULL, payload) AS payload",
    )
    write_warc(records, path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `archive_pages` and compute each stored payload's size and digest.

    Returns `page_id, payload_bytes, payload_digest, record_type, refers_to, url`, with the digest
    as hexadecimal SHA-1. A revisit takes its size and digest from the referenced response, whose
    page id is in `refers_to`. All three are null if the response is missing.
    """
    page_columns = (
        f"bigint(headers['{_PAGE_ID_HEADER.lower()}']) AS page_id",
        "record_type",
        "target_uri AS url",
    )
    payload_stats = (
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    raw_responses = read_warc(spark, path, "record_type = 'response'")
    responses = materialize(
        raw_responses.selectExpr(*page_columns, *payload_stats, "record_id")
    )
    originals = responses.selectExpr(
        "* EXCEPT (page_id, record_type, url)", "page_id AS refers_to"
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = materialize(revisits.selectExpr(*page_columns, "refers_to AS record_id"))
    resolved = lookup_join(revisits, materialize(originals.distinct()), "record_id")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id_sql(page_id: str) -> str:
    """Return SQL for a name-based UUID, so revisits can reference records from other tasks."""
    digest = f"md5(concat(content, binary(coalesce(string({page_id}), ''))))"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return f"regexp_replace({digest}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
