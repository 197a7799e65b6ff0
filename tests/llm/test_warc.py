from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from itertools import product

import pytest
from pyspark.sql.datasource import EqualTo
from pyspark.sql.types import StructType
from millrace.llm.warc_pages import archive_pages, restore_pages
from millrace.llm.warc_records import encode_record, gzip_member, read_records
from millrace.llm.warc_source import SCHEMA, WarcReader, read_warc, register_warc_source
from tests.llm.support import sort_nulls_first, make_prose, with_clashing_columns
from tests.support import create_df, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic records that mimic the output of a third-party WARC writer.
EXTERNAL_WARC_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n line\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 31\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n",
]


def read_directly(path, filters=(), schema=SCHEMA) -> list[dict]:
    reader = WarcReader(
        {"path": str(path), "pushFilters": "true"}, StructType.fromDDL(schema)
    )
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


def test_round_trips_edge_case_pages_and_deduplicates_payloads(
    spark, tmp_path, either_join
):
    long_page = make_prose(200_000, 1)
    nested_warc = b"".join(EXTERNAL_WARC_RECORDS).decode()
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "é", nested_warc),
        (3, "é", nested_warc),
        (None, "v", nested_warc),
    ]
    rows += [(10 + i, f"http://a.example/{i}", long_page) for i in range(5)]
    archive_pages(
        with_clashing_columns(create_df(spark, rows, PAGES_SCHEMA)), str(tmp_path)
    )
    refers_to = [None, 1, None, None, 3, None, 10, 10, 10, 10]
    expected = [
        (
            page_id,
            url,
            html or "",
            "response" if original_id is None else "revisit",
            original_id,
        )
        for (page_id, url, html), original_id in zip(rows, refers_to)
    ]
    restored_df = restore_pages(spark, str(tmp_path))
    assert rows_of(
        restored_df, "page_id", "url", "html", "record_type", "refers_to"
    ) == sort_nulls_first(expected)
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
        ).count(long_page.encode())
        == 1
    )


def test_skips_revisits_for_small_payloads_and_prevents_header_injection(
    spark, tmp_path
):
    rows = [
        (1, "a\r\nWARC-Type: x", "ab"),
        (2, "b", "ab"),
        (3, "c", "abc"),
        (4, "d", "abc"),
    ]
    archive_pages(
        create_df(spark, rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    actual = sorted(
        (row["target_uri"], row["record_type"]) for row in read_directly(tmp_path)
    )
    assert actual == [
        ("a%0D%0AWARC-Type: x", "response"),
        ("b", "response"),
        ("c", "response"),
        ("d", "revisit"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    archive_pages(create_df(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert rows_of(restore_pages(spark, str(tmp_path / "new"))) == []


@pytest.mark.parametrize(
    "data",
    [
        b"".join(EXTERNAL_WARC_RECORDS),
        gzip.compress(b"".join(EXTERNAL_WARC_RECORDS)),
        gzip_member(EXTERNAL_WARC_RECORDS[0], 1)
        + gzip.compress(EXTERNAL_WARC_RECORDS[1]),
    ],
    ids=["plain", "one member", "mixed members"],
)
def test_reads_third_party_archives(data):
    actual = [
        (record.headers.get("x-note"), record.read_payload())
        for record in read_records(io.BytesIO(data))
    ]
    assert actual == [("folded line", b"info"), (None, b"\r\n\r\nWARC/1.0")]
    assert [
        record.headers["warc-type"] for record in read_records(io.BytesIO(data))
    ] == ["warcinfo", "response"]


def test_predicate_pushdown_matches_spark_filtering(spark, tmp_path):
    register_warc_source(spark)
    rows = list(product(["resource", "metadata"], [None, "ab", "bc"], [b"", bytes(9)]))
    records_df = create_df(
        spark, rows, "record_type string, target_uri string, block binary"
    )
    records_df.coalesce(1).write.save(
        str(tmp_path), "warc", "append", fileBytes=200, compressionLevel=0
    )
    assert len(list(tmp_path.glob("*.warc"))) > 2
    columns = "record_type", "target_uri", "content_length"
    reference_df = records_df.selectExpr("*", "length(block) AS content_length")
    archive_df = (
        spark.read.format("warc").option("partitionBytes", 1).load(str(tmp_path))
    )
    for condition in (
        "record_type = 'resource' AND content_length > 0 AND target_uri LIKE 'a%'",
        "target_uri NOT IN ('ab', 'zz')",
        "NOT target_uri <=> 'ab' AND content_length <= 0",
        "target_uri IS NULL OR record_type = 'metadata'",
    ):
        filtered_df = read_warc(spark, str(tmp_path), condition)
        post_scan_filters = "".join(
            re.findall(
                "Filter (.*)",
                filtered_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        assert ("target_uri" in post_scan_filters) == ("OR" in condition)
        assert (
            filtered_df.filter("record_type = 'none'").count()
            == archive_df.filter("record_type = 'none'").count()
            == 0
        )
        assert rows_of(filtered_df, *columns) == rows_of(
            reference_df.filter(condition), *columns
        )
    assert archive_df.count() == len(rows)


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(
            encode_record({"WARC-Type": "resource"}, make_prose(20_000, 1).encode()), 1
        )
    )
    # Deliberately corrupt the payload so that decompressing it fails.
    corrupt_member[-500:-400] = bytes(100)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(encode_record({"WARC-Type": "metadata"}, b"ok"), 1)
    )
    assert [
        row["payload"]
        for row in read_directly(tmp_path, [EqualTo(("record_type",), "metadata")])
    ] == [b"ok"]
    assert len(read_directly(tmp_path, schema="record_type string")) == 2
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_directly(tmp_path)


@pytest.mark.parametrize(
    "data",
    [
        EXTERNAL_WARC_RECORDS[1][:-10],
        EXTERNAL_WARC_RECORDS[1][:40],
        gzip_member(EXTERNAL_WARC_RECORDS[1], 1)[:-3],
    ],
    ids=range(3),
)
def test_truncated_archive_raises_even_when_payload_is_skipped(spark, tmp_path, data):
    (tmp_path / "a.warc").write_bytes(data)
    with pytest.raises(ValueError, match="cut off"):
        read_directly(tmp_path, schema="record_type string")


def test_partitions_files_by_size_and_ignores_draft_files(spark, tmp_path):
    for name, size in {
        "a.warc": 250,
        "b.warc.gz": 60,
        "c.warc": 40,
        "d.warc": 30,
        "e.draft": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "partitionBytes": "100"}, StructType.fromDDL(SCHEMA)
    )
    file_groups = [
        [path.rpartition("/")[2][0] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert file_groups == [["a"], ["b", "c"], ["d"]]
