"""Tests for transports, the REST data source, downloads and response tables. No test opens a socket."""

from __future__ import annotations

import io
import json
from pathlib import Path

import pytest
import requests

from millrace.operators import responses
from millrace.operators.downloads import download_files
from millrace.operators.fetch import (
    distinct_urls,
    enrich_with_responses,
    fetch_response_bodies,
)
from millrace.operators.json_leaves import flatten_json
from millrace.sources.rest import register_api_source, create_requests_df
from millrace.sources.transport import (
    Response,
    CallFailed,
    HttpTransport,
    RecordedTransport,
    Request,
    RetryPolicy,
    Transport,
    TransportError,
)
from millrace.storage.location import Location
from millrace.streaming.response_tables import (
    EnrichedRequests,
    PagedResults,
    ProductDetails,
    ResponseCache,
)
from millrace.streaming.sinks import await_queries
from tests.support import (
    delete_last_commit,
    create_df,
    max_partition_fraction,
    make_logging_transport,
    rows_of,
)

REQUESTS_SCHEMA = "request_id bigint, url string"
NO_BACKOFF = RetryPolicy(first_pause_seconds=0)


def make_mock_http_transport(*steps) -> tuple[HttpTransport, list]:
    """Return a mock HTTP transport and its request log. Each step, in order, is a status to return or error to raise."""
    sent_requests = []

    class MockAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout, **kwargs):
            step = steps[len(sent_requests)]
            sent_requests.append((request.method, timeout))
            if isinstance(step, Exception):
                raise step
            response = requests.Response()
            response.status_code, response.raw = step, io.BytesIO("é".encode())
            return response

    def create_session():
        session = requests.Session()
        session.mount("https://", MockAdapter())
        return session

    return HttpTransport(new_session=create_session), sent_requests


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        ([200], ("ok", 1, 200, "é")),
        ([503, requests.ReadTimeout(), 200], ("ok", 3, 200, "é")),
        ([500, 404], ("http_error", 2, 404, None)),
        ([503, 503, 503], ("http_error", 3, 503, None)),
        ([503, 503, requests.ConnectTimeout()], ("timeout", 3, None, None)),
        ([requests.ConnectionError()] * 3, ("network_error", 3, None, None)),
    ],
)
def test_retries_only_transient_failures(steps, expected):
    transport, sent_requests = make_mock_http_transport(*steps)
    assert transport.call(Request("https://a.example/"), NO_BACKOFF) == expected
    assert sent_requests == [("GET", 30)] * len(steps)


def test_strict_mode_error_omits_query_string():
    # The API key is a dummy value for this test.
    with pytest.raises(CallFailed, match=r"^https://a.example/x: http_error"):
        make_mock_http_transport(403)[0].call(
            Request("https://a.example/x?key=abc"), RetryPolicy(strict=True)
        )


def test_http_transport_does_not_read_local_files():
    assert (
        HttpTransport().call(Request(Path(__file__).as_uri()), NO_BACKOFF).value is None
    )


def test_enrichment_fetches_each_url_once_and_preserves_all_rows(
    spark, tmp_path, either_join
):
    urls = [" a ", "b", None, " ", *["a"] * 300]
    transport = make_logging_transport({"a": " <b>é\r\n"}, tmp_path / "calls")
    enriched_df = enrich_with_responses(
        create_requests_df(spark, ({"url": url} for url in urls)).drop("file_name"),
        ["request_id"],
        transport,
    )
    assert rows_of(enriched_df)[:4] == [
        (0, " a ", "ok", 1, 200, " <b>é\r\n"),
        (1, "b", "http_error", 1, 404, None),
        (2, None, "no_url", 0, None, None),
        (3, " ", "no_url", 0, None, None),
    ]
    assert enriched_df.filter("outcome = 'ok'").count() == 301
    assert sorted((tmp_path / "calls").read_text().split()) == ["a", "b"]


def test_requests_are_distributed_across_partitions(spark, tmp_path, either_join):
    urls_df = spark.range(20_000).selectExpr("string(id) AS url")
    recording_df = urls_df.selectExpr(
        "url", "0 AS busy_calls", "200 AS status_code", "url AS body"
    )
    for transport in (
        RecordedTransport(recording_df),
        make_logging_transport({}, tmp_path / "calls"),
    ):
        assert (
            max_partition_fraction(
                fetch_response_bodies(distinct_urls(urls_df), transport)
            )
            < 0.35
        )


def test_strict_mode_fails_the_job(spark):
    transport = RecordedTransport(
        create_df(
            spark,
            [("a", 3, 200, "x")],
            "url string, busy_calls int, status_code int, body string",
        )
    )
    with pytest.raises(Exception, match="status 503"):
        enrich_with_responses(
            create_df(spark, [(1, "a")], REQUESTS_SCHEMA),
            ["request_id"],
            transport,
            RetryPolicy(strict=True),
        )


def test_api_source_accepts_comma_separated_and_json_url_lists(spark, tmp_path):
    register_api_source(
        spark, make_logging_transport({"a": "A", "b,c": "B"}, tmp_path / "calls")
    )

    def read_api(**options):
        return spark.read.format("api").options(**options).load()

    assert rows_of(read_api(urls=" a, gone,,a ")) == [
        ("a", "A", "0"),
        ("a", "A", "2"),
        ("gone", None, "1"),
    ]
    assert rows_of(read_api(urls='["b,c", null, " a"]', maxPartitions=1)) == [
        ("a", "A", "1"),
        ("b,c", "B", "0"),
    ]
    assert read_api(urls="").isEmpty()


def test_downloads_are_atomic_and_prevent_path_traversal(spark, tmp_path):
    class FlakyTransport(Transport):
        def send(self, request, attempt, timeout_seconds):
            def iter_chunks():
                yield b"\xff\r\n"
                if request.url == "breaks":
                    raise TransportError

            return Response(200, iter_chunks())

    file_names = [
        "a.csv",
        "a.csv.gz",
        "../up.csv",
        "/etc/x",
        "..",
        "_hidden",
        "%5Fhidden",
        "",
        "é" * 300,
    ]
    rows = [
        (0, "breaks", "a.csv"),
        (1, "breaks", "cut.csv"),
        (2, "ok", None),
        *((9, "ok", name) for name in file_names),
    ]
    landing_dir = tmp_path / "the landing"
    manifest = download_files(
        create_df(spark, rows, f"{REQUESTS_SCHEMA}, file_name string"),
        Location(spark, str(landing_dir)),
        FlakyTransport(),
        NO_BACKOFF,
    )
    for _ in range(2):
        paths = {
            row.file_name: Path(row.path) for row in manifest.collect() if row.landed
        }
        assert sorted(paths) == sorted(file_names)
        assert sorted(tmp_path.rglob("*")) == sorted([landing_dir, *paths.values()])
    assert {path.read_bytes() for path in landing_dir.iterdir()} == {b"\xff\r\n"}
    assert spark.read.format("binaryFile").load(str(landing_dir)).count() == len(
        file_names
    )


def test_stream_restart_does_not_repeat_requests(spark, warehouse, tmp_path):
    transport = make_logging_transport({"a": "null", "b": "{"}, tmp_path / "calls")
    table = EnrichedRequests(warehouse, "enriched")
    input_dir = str(tmp_path / "requests")

    def run_stream():
        stream = spark.readStream.schema(REQUESTS_SCHEMA).parquet(input_dir)
        await_queries(
            table.follow(
                stream, ["request_id"], transport, derive=responses.with_product_names
            )
        )

    for request in ((1, "a"), (2, "b")):
        create_df(spark, [request], REQUESTS_SCHEMA).write.mode("append").parquet(
            input_dir
        )
        run_stream()
    delete_last_commit(table.progress())
    run_stream()
    assert rows_of(table.read(), "request_id", "response", "is_json") == [
        (1, "null", True),
        (2, "{", False),
    ]
    assert (tmp_path / "calls").read_text().split() == ["a", "b"]


def test_later_runs_fetch_only_failed_or_new_urls(spark, warehouse, tmp_path):
    initial_cache = ResponseCache(
        warehouse, "cache", make_logging_transport({"a": "old"}, tmp_path / "first")
    )
    initial_cache.fetch_new(
        create_df(spark, [(1, "a"), (2, "b")], REQUESTS_SCHEMA), run_no=1
    )
    reopened_cache = ResponseCache(
        warehouse,
        "cache",
        make_logging_transport(dict.fromkeys("abc", "new"), tmp_path / "later"),
    )
    reopened_cache.fetch_failed(run_no=2)
    reopened_cache.fetch_new(
        create_df(spark, [(3, "a"), (4, "c")], REQUESTS_SCHEMA), run_no=3
    )
    assert rows_of(
        reopened_cache.read(), "url", "n_runs", "fetched_in_run", "response"
    ) == [
        ("a", 1, 1, "old"),
        ("b", 2, 2, "new"),
        ("c", 1, 3, "new"),
    ]
    assert (tmp_path / "later").read_text().split() == ["b", "c"]


def test_pages_are_fetched_once_across_overlapping_chains_and_repeated_crawls(
    spark, warehouse, tmp_path
):
    next_links = {"a": "c", "b": "c", "c": "d", "d": "c", "e": "gone", "f": 5}
    bodies = {
        url: json.dumps({"results": [1, 1], "next": link})
        for url, link in next_links.items()
    } | {"g": '{"next": "h"}'}
    start_urls_df = create_df(spark, [(url,) for url in "abefg"], "url string")
    pages = PagedResults(warehouse, "pages")
    for _ in range(2):
        pages.crawl(start_urls_df, make_logging_transport(bodies, tmp_path / "calls"))
    assert rows_of(pages.chains(start_urls_df)) == [
        ("a", 3, 6, "d", "loop"),
        ("b", 3, 6, "d", "loop"),
        ("e", 1, 2, "e", "failed"),
        ("f", 1, 2, "f", "end"),
    ]
    assert sorted((tmp_path / "calls").read_text().split()) == [*"abcdefg", "gone"]


def test_resumed_crawl_fetches_only_new_start_urls_and_pending_links(
    spark, warehouse, tmp_path
):
    next_links = {"a": "b", "b": "c", "c": None, "new": "more", "more": "b"}
    bodies = {
        url: json.dumps({"results": [], "next": link})
        for url, link in next_links.items()
    }
    pages = PagedResults(warehouse, "pages")
    initial_urls_df = create_df(spark, [("a",)], "url string")
    with pytest.raises(Exception, match="CallFailed"):
        pages.crawl(
            initial_urls_df,
            make_logging_transport({"a": bodies["a"]}, tmp_path / "first"),
            RetryPolicy(strict=True),
        )
    start_urls_df = create_df(spark, [("a",), ("new",), ("new",)], "url string")
    pages.crawl(start_urls_df, make_logging_transport(bodies, tmp_path / "second"))
    assert sorted((tmp_path / "second").read_text().split()) == [
        "b",
        "c",
        "more",
        "new",
    ]
    assert rows_of(pages.chains(start_urls_df), "start_url", "n_pages") == [
        ("a", 3),
        ("new", 4),
    ]


def test_product_lookup_tries_fallback_urls_and_skips_resolved_codes(
    spark, warehouse, tmp_path
):
    product_json = json.dumps({"code": "other", "product": {"title": "T"}})
    transport = make_logging_transport(
        {"new/01": product_json, "new/2": "{}", "old/2": product_json},
        tmp_path / "calls",
    )
    details = ProductDetails(warehouse, "details")
    for codes in (["01", "2", "2"], ["2", "3"]):
        details.look_up(
            create_df(spark, [(code,) for code in codes], "code string"),
            ["new/CODE", "old/CODE"],
            transport,
        )
    actual = rows_of(details.outcomes(), "code", "n_asked", "url", "title")
    assert actual == [
        ("01", 1, "new/01", "T"),
        ("2", 2, "old/2", "T"),
        ("3", 2, None, None),
    ]
    assert sorted((tmp_path / "calls").read_text().split()) == [
        "new/01",
        "new/2",
        "new/3",
        "old/2",
        "old/3",
    ]


def create_responses_df(spark, *bodies):
    return create_df(
        spark,
        [(str(i), body) for i, body in enumerate(bodies)],
        "url string, body string",
    )


def test_flatten_json_handles_edge_cases(spark):
    edge_case_json = (
        '{"a/b": {"~": [1e2, "2", {}, [], null, false]}, "": 1, "": "last\\ud800"}'
    )
    assert rows_of(
        flatten_json(
            create_responses_df(spark, edge_case_json, "0", None, "[NaN]", "1 2")
        )
    ) == [
        ("0", "/", "/", "string", "last?", None),
        ("0", "/a~1b/~0/0", "/a~1b/~0/*", "number", None, 100.0),
        ("0", "/a~1b/~0/1", "/a~1b/~0/*", "string", "2", None),
        ("0", "/a~1b/~0/2", "/a~1b/~0/*", "object", None, None),
        ("0", "/a~1b/~0/3", "/a~1b/~0/*", "array", None, None),
        ("0", "/a~1b/~0/4", "/a~1b/~0/*", "null", None, None),
        ("0", "/a~1b/~0/5", "/a~1b/~0/*", "boolean", "false", None),
        ("1", "", "", "number", None, 0.0),
        *((url, "", "", "invalid", None, None) for url in "234"),
    ]


def test_flatten_json_falls_back_to_python_only_beyond_parser_depth_limit(
    spark, monkeypatch
):
    over_limit_json = '{"a":' * 1500 + "[1e999, true]" + "}" * 1500
    assert rows_of(
        flatten_json(create_responses_df(spark, over_limit_json, "[" * 1500)),
        "path",
        "kind",
        "number_value",
    ) == [
        ("", "invalid", None),
        ("/a" * 1500 + "/0", "number", float("inf")),
        ("/a" * 1500 + "/1", "boolean", None),
    ]
    within_limit_df = create_responses_df(
        spark, "[" * 300 + "]" * 300, "[" + '{"a": "[["},' * 2000
    )
    monkeypatch.setattr(type(within_limit_df), "mapInArrow", None)
    assert rows_of(flatten_json(within_limit_df), "path", "kind") == [
        ("", "invalid"),
        ("/0" * 299, "array"),
    ]


def test_explode_listings_handles_duplicate_keys_and_unexpected_types(spark):
    listing = (
        '{"families": {"a.é": ["x"], "a.é": ["y", 1, null, "y"], "B": [], "b": "[1]"}}'
    )
    assert rows_of(
        responses.explode_listings(
            create_responses_df(spark, listing, '{"families": []}', listing + "]")
        ).drop("url")
    ) == [
        ("B", 0, None),
        *(
            ("a.é", position, variant)
            for position, variant in enumerate(["y", None, None, "y"], 1)
        ),
        ("b", 0, None),
    ]


def test_product_fields_with_unexpected_types_are_null(spark):
    def make_product_json(code, energy=None, **fields):
        return json.dumps(
            {"code": code, "product": {"nutrients": {"energy": energy}, **fields}}
        )

    bodies = [
        make_product_json("007", "1.5", modified=5, title=" é ", ingredients=[1, None]),
        make_product_json(
            "8", "1 kJ", modified=5.0, title=3, brand=["x"], ingredients={}
        ),
        make_product_json(9),
        '{"code": "10", "product": null}',
    ]
    assert rows_of(responses.extract_products(create_responses_df(spark, *bodies))) == [
        ("007", "0", 5, " é ", None, 1.5, 2),
        ("8", "1", None, None, None, None, None),
    ]
