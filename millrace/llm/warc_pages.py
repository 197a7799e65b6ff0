"""Archive a table of pages as WARC with deduplicated payloads, and restore the table from the archives."""

from __future__ import annotations

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.corpus import to_utf8
from millrace.llm.warc_source import read_warc, register_warc_source
from millrace.operators.joins import lookup
from millrace.storage.location import Location
from millrace.storage.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_HEADER = "Page-ID"


def sha1_base32(payload: Column | str) -> Column:
    """Return the payload's SHA-1 digest in web archive format: 32 uppercase RFC 4648 Base32 characters."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32hex = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(
        base32hex, (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    )


def _record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID, so a revisit can compute its response's record id without a join."""
    name = F.to_json(F.struct(page.alias("page"), "digest", F.lit(date)))
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Append one WARC record per (`page_id`, `url`, `html`) row to the archives in `directory`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id becomes a `response`, and the
    others become `revisit` records that refer to it and have no payload. The record `date` defaults to now.

    Null HTML becomes an empty payload, a null URL or id omits that header, and null ids sort last. Ties on id are
    broken by URL, and duplicate rows produce identical records. Other columns are ignored.
    """
    spark = pages.sparkSession
    warc_date = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    page_key = F.struct(F.isnull("page_id").alias("is_last"), "page_id", "url")
    df = pages.select(
        page_key.alias("page"), to_utf8("html").alias("payload")
    ).withColumn("digest", sha1_base32("payload"))
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        by_digest.agg(F.min("page").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = lookup(
        df, materialize(duplicates, "repeated_payloads"), ["digest"], spread_by=["page"]
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(F.col("page"), warc_date).alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.col("page.url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(is_revisit, _record_id(F.col("first"), warc_date)).alias("refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(
            F.lit(_PAGE_ID_HEADER), F.col("page.page_id").cast("string")
        ).alias("headers"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    register_warc_source(spark)
    records.write.format("warc").mode("append").save(Location(spark, directory).uri)


def restore_pages(
    spark: SparkSession, directory: str, **derived_columns: Column
) -> DataFrame:
    """Return one row per archived page: `page_id`, `url`, `record_type` and `refers_to` (a revisit's original page id).

    These are followed by `derived_columns`, expressions over `payload` that default to `html`. They are computed once
    per response and joined to its revisits, so callers that only need payload metrics never shuffle the payloads. They
    are null for a revisit whose response is not in `directory`.
    """
    derived_columns = derived_columns or {"html": F.col("payload").cast("string")}

    def read_by_type(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"record_type string, target_uri string, headers map<string, string>, {extra_fields}"
        df = read_warc(spark, directory, F.col("record_type") == record_type, schema)
        return df.withColumn(
            "page_id", F.col("headers")[_PAGE_ID_HEADER.lower()].cast("long")
        ).drop("headers")

    responses = read_by_type("response", "record_id string, payload binary").withColumn(
        "derived",
        F.struct(*(column.alias(name) for name, column in derived_columns.items())),
    )
    responses = materialize(responses.drop("payload"), "responses")
    revisits = read_by_type("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits = materialize(revisits, "revisits")
    originals = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    originals = originals.selectExpr(
        "record_id", "page_id AS refers_to", "derived"
    ).distinct()
    resolved_revisits = lookup(
        revisits, originals, ["record_id"], spread_by=["page_id"], fits=False
    )
    return responses.unionByName(
        resolved_revisits, allowMissingColumns=True
    ).selectExpr(
        "page_id", "target_uri AS url", "record_type", "refers_to", "derived.*"
    )
