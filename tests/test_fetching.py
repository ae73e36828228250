"""Tests for HTTP fetching and document landing, using stub sessions with no network access."""

import json
from contextlib import nullcontext
from types import SimpleNamespace

import pytest

from civiclake.plans.ingestion.apis import DEPUTY_LANDING, LiveApiClient
from civiclake.session import create_small_dataframe
from civiclake.sources.http import HttpTransport, RequestOptions, fetch_json
from tests.builders import make_stub_transport
from tests.comparing import assert_rows_equal


def _make_echo_transport():
    def request(method, url, **options):
        body = json.dumps({"method": method, "url": url, **options})
        return SimpleNamespace(status_code=200, content=body.encode())

    return HttpTransport(1, lambda: nullcontext(SimpleNamespace(request=request)))


def test_fetch_json_requests_each_key_once_and_records_outcome(spark, tmp_path):
    transport = make_stub_transport(
        {
            "/1": (203, '{"é": 1}'),
            "/2": (404, '{"a": 1}'),
            "/3": (200, "{"),
            "/4": (200, "[1]"),
        }
    )
    keys_df = create_small_dataframe(
        spark, zip([1, 1, 2, 3, 4, 2**62 + 1, None]), "id bigint"
    )
    responses_df = fetch_json(keys_df, "id", "/{}", transport, str(tmp_path))
    assert_rows_equal(
        responses_df.select("id", "http_status", "outcome", "payload"),
        [
            (1, 203, "ok", '{"é": 1}'),
            (2, 404, "http_error", '{"a": 1}'),
            (3, 200, "bad_json", "{"),
            (4, 200, "empty", "[1]"),
            (2**62 + 1, None, "no_answer", None),
        ],
    )
    # A second action must not resend the requests, which would change their timestamps.
    assert_rows_equal(responses_df, responses_df.collect())


def test_default_session_reports_failure_without_raising(spark, tmp_path):
    pytest.importorskip("requests")
    responses_df = fetch_json(
        spark.range(2), "id", "unknown://{}", HttpTransport(), str(tmp_path)
    )
    assert_rows_equal(
        responses_df.select("id", "outcome"), [(0, "no_answer"), (1, "no_answer")]
    )


def test_request_defaults_and_options(spark, tmp_path):
    def capture_request(options):
        keys_df = create_small_dataframe(spark, [("a b/c",)], "name string")
        responses_df = fetch_json(
            keys_df, "name", "/{}?v=2", _make_echo_transport(), str(tmp_path), options
        )
        return json.loads(responses_df.first().payload)

    assert capture_request(None) == {
        "method": "GET",
        "url": "/a%20b%2Fc?v=2",
        "headers": {"Accept": "application/json"},
        "params": None,
        "data": None,
        "json": None,
        "timeout": 10,
    }
    custom = capture_request(
        RequestOptions("POST", {"Accept": "*/*"}, {"q": "1"}, json_body={"a": 1})
    )
    assert (custom["method"], custom["headers"]) == ("POST", {"Accept": "*/*"})
    assert (custom["params"], custom["json"]) == ({"q": "1"}, {"a": 1})


def test_landing_upserts_only_successful_responses(spark, lake):
    def fetch_and_land(ids, responses):
        client = LiveApiClient(
            lake, deputy_url="/{}", transport=make_stub_transport(responses)
        )
        documents_df = client.deputy_details(
            create_small_dataframe(spark, zip(ids), "id bigint")
        )
        return DEPUTY_LANDING.land(lake, documents_df)

    fetch_and_land([1, 2, 3], dict.fromkeys(["/1", "/2", "/3"], (200, '{"v": "old"}')))
    landed_df = fetch_and_land(
        [1, 2, 4], {"/1": (200, '{"v": "new"}'), "/2": (500, '{"v": "error"}')}
    )
    assert_rows_equal(
        landed_df.select("file_name", "payload"),
        [
            ("1_deputado.json", '{"v": "new"}'),
            ("2_deputado.json", '{"v": "old"}'),
            ("3_deputado.json", '{"v": "old"}'),
        ],
    )


def test_exceptions_are_isolated_per_request(spark, tmp_path):
    def request(method, url, **options):
        return SimpleNamespace(
            status_code=200, content=b'{"share": %d}' % (1 // int(url))
        )

    transport = HttpTransport(1, lambda: nullcontext(SimpleNamespace(request=request)))
    responses_df = fetch_json(spark.range(2), "id", "{}", transport, str(tmp_path))
    failed, succeeded = responses_df.sort("id").take(2)
    assert (failed.outcome, succeeded.outcome, succeeded.error) == (
        "no_answer",
        "ok",
        None,
    )
    assert failed.error.startswith("ZeroDivisionError")


def _make_paginated_responses(**extra_links):
    def make_page(page_number):
        links = extra_links | (
            {"next": f"/?p={page_number + 1}"} if page_number < 3 else {}
        )
        return 200, {
            "dados": [],
            "links": [{"rel": rel, "href": href} for rel, href in links.items()],
        }

    return {f"/?p={page_number}": make_page(page_number) for page_number in (1, 2, 3)}


@pytest.mark.parametrize(
    ("url", "links"), [("/?p={}", {}), ("/?p={}", {"last": "/?p=3"}), ("/?p=1", {})]
)
def test_pagination_fetches_all_pages(lake, url, links):
    pages_df = LiveApiClient(
        lake, url, transport=make_stub_transport(_make_paginated_responses(**links))
    ).roster_pages()
    assert_rows_equal(pages_df.select("pagina"), [(1,), (2,), (3,)])


def test_incomplete_pagination_raises(lake):
    with pytest.raises(RuntimeError, match="do not end with page 2"):
        LiveApiClient(
            lake,
            "/?p={}",
            n_roster_pages=2,
            transport=make_stub_transport(_make_paginated_responses()),
        ).roster_pages()
    failing_transport = make_stub_transport(
        _make_paginated_responses() | {"/?p=2": (500, "")}
    )
    with pytest.raises(RuntimeError, match="Page 2"):
        LiveApiClient(lake, "/?p={}", transport=failing_transport).roster_pages()
