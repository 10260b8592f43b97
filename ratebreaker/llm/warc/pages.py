"""Archive a table of web pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebreaker.llm.text import text_or_empty
from ratebreaker.llm.warc.source import register_warc
from ratebreaker.operators.lookup import lookup
from ratebreaker.session import get_task_slots
from ratebreaker.storage.files import Location
from ratebreaker.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Append one record per page (`page_id`, `url`, `html`) to the archives in a shared directory.

    Among pages with an identical payload of at least `min_revisit_bytes`, the lowest id is written
    as a response and the rest as revisits of it. Only hashes are shuffled to find duplicates.

    Null html becomes an empty payload, and a null url becomes `about:blank`. Rows tied for the
    lowest id (such as duplicate rows) and rows with a null id are all written as responses. Other
    columns are ignored.
    """
    register_warc(pages.sparkSession)
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    original_id = F.col("original")
    page_id = F.col("page_id")
    is_revisit = original_id.isNotNull()
    headers = {
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": page_id.cast("string"),
        "Refers-To-Page-ID": original_id.cast("string"),
    }
    revisits = _find_revisits(pages, min_revisit_bytes)
    records = pages.join(revisits, ["page_id", "content"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id, captured_at).alias("record_id"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        F.when(is_revisit, _record_id(original_id, captured_at)).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(_HTTP_HEADER_PREFIX), F.length("payload")).alias("http_headers"),
        "payload",
    )
    records.write.format("warc").mode("append").save(
        Location(pages.sparkSession, path).uri
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by `archive_pages`.

    Returns `page_id`, `url`, `record_type`, the `payload_bytes` and unprefixed `payload_digest` of
    the full payload, and either `html` (responses) or the original page id `refers_to` (revisits).
    """
    register_warc(spark)
    folder = Location(spark, path)
    partition_bytes = min(
        128 << 20, max(1 << 20, folder.size() // get_task_slots(spark))
    )
    records = spark.read.format("warc").load(
        folder.uri, partition_bytes=partition_bytes
    )
    is_response = F.col("record_type") == "response"
    content_length = F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    return records.filter(F.col("record_type").isin("response", "revisit")).select(
        F.col("headers")["page-id"].cast("bigint").alias("page_id"),
        F.col("target_uri").alias("url"),
        "record_type",
        F.when(is_response, F.length("payload"))
        .otherwise(content_length)
        .alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
        F.col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Materialize the `page_id`, `content` hash and `original` page id of each duplicate page."""
    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    hashes = materialize(eligible.select("page_id", "content"), "hashes")
    groups = hashes.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    groups = materialize(groups.filter("copies > 1"), "groups")
    duplicates = lookup(hashes, groups, ["content"], "copies")
    return materialize(
        duplicates.filter("page_id > original").drop("copies").distinct(), "revisits"
    )


def _record_id(page_id: Column, captured_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's id without a lookup."""
    name = F.concat_ws(" ", F.lit(captured_at.isoformat()), page_id, F.hex("content"))
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(F.sha1(name), uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")
