"""Test the feed client with fake transports. All endpoints and credentials are fictitious."""

import io
import json
import sys
import urllib.error
import urllib.request
import urllib.response
from collections import Counter
from email.message import Message
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from claimloom.functions.xml_claims import parse_claim_elements
from claimloom.operators.registry import plan_fetches
from claimloom.sources.credentials import (
    ApiKey,
    AuthenticationError,
    BasicAuth,
    OAuthClient,
    make_credentials_loader,
)
from claimloom.sources.endpoints import FeedClient, FetchLimits, fetch_feeds
from claimloom.sources.transport import (
    Response,
    Request,
    decode_body,
    http_transport,
    with_retries,
)
from tests.support import at, make_df, source_row, values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCES = [
    source_row("HOUSE", "provider"),
    source_row("WARD", "hospital", "v2"),
    source_row("OLD", "hospital", "v1"),
]
CREDENTIALS = {
    "HOUSE": ApiKey("X-Key", "made-up-key"),
    "WARD": OAuthClient(
        "https://login.example", "ward", "made-up-secret", ["read", "list"]
    ),
    "OLD": BasicAuth("user", "made-up"),
}


class FakeEndpoints:
    """Fake transport that serves two full pages, sets `hasMore` to false from page 2, and echoes requests."""

    def __init__(self, token_uses: int = 100, down: str = "none"):
        self.token_uses, self.down = token_uses, down
        self.tokens = self.uses_left = 0

    def __call__(self, request: Request) -> Response:
        if self.down in request.url:
            return Response(503, error="HTTP 503")
        if request.form:
            self.tokens, self.uses_left = self.tokens + 1, self.token_uses
            return Response(200, json.dumps({"access_token": f"token-{self.tokens}"}))
        if "ward" in request.url:
            self.uses_left -= 1
            if self.uses_left < 0:
                return Response(401)
        query = dict(parse_qsl(urlsplit(request.url).query))
        page = int(query.get("page", 1))
        echo = {"query": query, "headers": request.headers, "timeout": request.timeout}
        claims = [{}] * (500 if page < 3 else 1)
        return Response(
            200, json.dumps({"claims": claims, "hasMore": page < 2, **echo})
        )


@pytest.fixture
def pull(spark, tmp_path):
    def run_fetches(transport, since=None, **limits):
        sources_df = make_df(spark, "feed_sources", SOURCES)
        fetches_df = plan_fetches(sources_df, F.lit(at(2)))
        if since:
            fetches_df = fetches_df.withColumn("since", F.lit(since))
        client = FeedClient(
            CREDENTIALS.get, transport, FetchLimits(first_wait=0, **limits)
        )
        return fetch_feeds(sources_df, fetches_df, client, str(tmp_path), "run").join(
            fetches_df, "fetch_id"
        )

    return run_fetches


def parse_echoed_requests(responses_df) -> dict:
    pages = values(responses_df, "source_name", "page_no", "body_text")
    return {(name, page_no): json.loads(text) for name, page_no, text in pages}


def test_request_format_and_pagination_per_protocol(pull):
    requests = parse_echoed_requests(pull(FakeEndpoints()))
    assert Counter(name for name, _ in requests) == {"HOUSE": 2, "OLD": 1, "WARD": 3}
    house_request = requests["HOUSE", 2]
    ward_request = requests["WARD", 3]
    old_request = requests["OLD", 1]
    assert house_request["query"] == {
        "submittedAfter": "2025-10-02T22:00:00Z",
        "page": "2",
        "pageSize": "500",
        "status": "SUBMITTED",
    }
    assert ward_request["query"] == {
        "submittedAfter": "2025-10-02T22:00:00",
        "page": "3",
        "size": "500",
    }
    assert old_request["query"] == {"from_date": "2025-10-02", "format": "xml"}
    assert house_request["headers"]["X-Key"] == "made-up-key"
    assert ward_request["headers"]["Authorization"] == "Bearer token-1"
    assert old_request["headers"]["Authorization"] == "Basic dXNlcjptYWRlLXVw"
    assert (house_request["timeout"], old_request["timeout"]) == (60, 120)


def test_since_extends_lookback_window(pull):
    requests = parse_echoed_requests(pull(FakeEndpoints(), since=at(-48)))
    assert requests["WARD", 1]["query"]["submittedAfter"] == "2025-10-01T00:00:00"


def test_expired_token_is_refreshed(pull):
    requests = parse_echoed_requests(pull(FakeEndpoints(token_uses=2)))
    assert requests["WARD", 3]["headers"]["Authorization"] == "Bearer token-2"


def test_failure_is_recorded_and_completed_run_is_not_refetched(pull):
    expected_statuses = [
        ("HOUSE", 200),
        ("HOUSE", 200),
        ("OLD", 200),
        ("WARD", 200),
        ("WARD", 503),
    ]
    for transport in (FakeEndpoints(down="page=2&size"), FakeEndpoints()):
        assert (
            values(pull(transport), "source_name", "http_status") == expected_statuses
        )


def test_authentication_failure_does_not_affect_other_sources(pull):
    errors = dict(
        values(pull(FakeEndpoints(down="login")), "source_name", "error_text")
    )
    assert errors == {
        "HOUSE": None,
        "OLD": None,
        "WARD": "token request failed: HTTP 503",
    }


def test_fetch_fails_on_timeout(pull):
    assert values(pull(FakeEndpoints(), fetch_timeout=0), "http_status") == [None] * 3


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([None, 429, 200], 200), ([500, 500, 503, 200], 503), ([404, 200], 404)],
)
def test_only_transient_failures_are_retried(statuses, final):
    responses = map(Response, statuses)
    assert with_retries(lambda _: next(responses), 2, 0)(Request("", 1)).status == final


def test_token_request_sends_client_credentials_and_hides_secrets_in_repr():
    def respond_without_token(request: Request) -> Response:
        assert dict(parse_qsl(request.form)) == {
            "grant_type": "client_credentials",
            "client_id": "ward",
            "client_secret": "made-up-secret",
            "scope": "read list",
        }
        assert "made-up" not in repr([request, CREDENTIALS])
        return Response(200, "<html>")

    with pytest.raises(AuthenticationError, match="no token"):
        CREDENTIALS["WARD"].headers(respond_without_token)


def test_loads_credentials_from_mounted_secrets(tmp_path):
    (tmp_path / "HOUSE.json").write_text(
        '{"scheme": "api_key", "header": "X", "key": "made-up"}'
    )
    load_credentials = make_credentials_loader(str(tmp_path))
    assert load_credentials("HOUSE") == ApiKey("X", "made-up")
    with pytest.raises(AuthenticationError):
        load_credentials("WARD")


def test_network_failures_return_error_responses(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.headers, request.unredirected_hdrs, timeout) == (
            {},
            {"Key": "k"},
            9,
        )
        if "slow" in request.full_url:
            raise TimeoutError("timed out")
        if "gone" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 410, "Gone", Message(), None)
        return urllib.response.addinfourl(io.BytesIO("é".encode()), Message(), "", 200)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    urls = (f"https://{host}.example" for host in ("up", "slow", "gone"))
    assert [http_transport(Request(url, 9, {"Key": "k"})) for url in urls] == [
        Response(200, "é"),
        Response(None, error="TimeoutError: timed out"),
        Response(410, error="HTTP 410 Gone"),
    ]


@pytest.mark.parametrize(
    ("declared", "written_in", "charset"),
    [
        ("ISO-8859-1", "iso-8859-1", None),
        ("windows-1252", "cp1252", None),
        ("UTF-8", "iso-8859-1", "iso-8859-1"),
        ("UTF-8", "utf-8-sig", "iso-8859-1"),
        ("UTF-16", "utf-16", None),
        ("UTF-16", "utf-16-be", None),
        ("UTF-16", "utf-8", None),
        ("no-such-encoding", "utf-8", "nor-this"),
    ],
)
def test_xml_response_encoding_is_detected(
    spark, monkeypatch, declared, written_in, charset
):
    text = f'<?xml version="1.0" encoding="{declared}"?><C><Claim><ClaimID>é</ClaimID></Claim></C>'
    headers = Message()
    headers.add_header(
        "Content-Type", "text/xml", **({"charset": charset} if charset else {})
    )
    response = urllib.response.addinfourl(
        io.BytesIO(text.encode(written_in)), headers, "", 200
    )
    monkeypatch.setattr(urllib.request, "urlopen", lambda request, timeout: response)
    assert http_transport(Request("https://old.example", 9)) == Response(200, text)
    assert (
        spark.range(1).select(parse_claim_elements(F.lit(text))[0][0]).first()[0] == "é"
    )


def test_undecodable_body_returns_none():
    assert (
        decode_body('<?xml version="1.0" encoding="UTF-8"?><é/>'.encode("iso-8859-1"))
        is None
    )


def test_null_access_token_raises_authentication_error():
    with pytest.raises(AuthenticationError, match="no token"):
        CREDENTIALS["WARD"].headers(
            lambda request: Response(200, '{"access_token": null}')
        )
