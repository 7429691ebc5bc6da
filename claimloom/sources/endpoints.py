"""Fetch claims from source endpoints.

Fetches are distributed across Spark tasks. Pages within a fetch must be requested sequentially,
and each is yielded as soon as it arrives. Failures are recorded as rows so they never stop
other fetches; the ingest job interprets the recorded responses later.
"""

import itertools
import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from typing import Any
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from claimloom.operators.registry import (
    CLEARINGHOUSE,
    HOSPITAL_XML,
    build_request_windows,
)
from claimloom.sources.credentials import AuthenticationError, Credentials
from claimloom.sources.table import LoadId, Table
from claimloom.sources.transport import (
    Response,
    Request,
    Transport,
    http_transport,
    with_retries,
)

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "page_no": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body_text": pa.string(),
        "error_text": pa.string(),
    }
)


@dataclass(frozen=True)
class FetchLimits:
    """Request and fetch timeouts in seconds, and the retry policy for transient failures."""

    json_timeout: float = 60
    xml_timeout: float = 120
    fetch_timeout: float = 7200
    retries: int = 2
    first_wait: float = 5


@dataclass(frozen=True)
class FeedClient:
    """Client configuration for feed endpoints. Both callables run on the executors."""

    credentials_for: Callable[[str], Credentials]
    transport: Transport = http_transport
    limits: FetchLimits = FetchLimits()


def fetch_feeds(
    sources_df: DataFrame,
    fetches_df: DataFrame,
    client: FeedClient,
    responses_folder: str,
    run_id: str,
) -> DataFrame:
    """Run the fetches for registered sources and return their recorded responses.

    Responses are persisted before they are read, so reusing the result does not call the
    endpoints again, and retrying a completed ``run_id`` makes no requests.
    """
    # Rows are tiny and the work is I/O-bound, so partition by core count rather than data size.
    num_partitions = fetches_df.sparkSession.sparkContext.defaultParallelism
    requests_df = build_request_windows(fetches_df, sources_df).repartitionByRange(
        num_partitions, "fetch_id"
    )
    return record_responses(requests_df, lambda fetch: client, responses_folder, run_id)


def record_responses(
    requests_df: DataFrame,
    get_client: Callable[[dict[str, Any]], FeedClient],
    responses_folder: str,
    run_id: str,
) -> DataFrame:
    """Like ``fetch_feeds``, but take ``build_request_windows`` rows and select a client per row."""

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fetches = (fetch for batch in batches for fetch in batch.to_pylist())
        for client, client_fetches in itertools.groupby(fetches, get_client):
            reader = _PageReader(client)
            for response in itertools.chain.from_iterable(
                map(reader.responses, client_fetches)
            ):
                yield pa.RecordBatch.from_pylist([response], _RESPONSE_SCHEMA)

    responses_table = Table(requests_df.sparkSession, responses_folder)
    responses_table.append(
        requests_df.mapInArrow(fetch_partition, from_arrow_schema(_RESPONSE_SCHEMA)),
        LoadId(run_id),
    )
    return responses_table.read_load(run_id)


class _PageReader:
    """Paginated endpoint reader for a single task. Caches authentication headers per source."""

    def __init__(self, client: FeedClient) -> None:
        self._client = client
        self._send = with_retries(
            client.transport, client.limits.retries, client.limits.first_wait
        )
        self._signed_in: dict[str, dict[str, str]] = {}

    def responses(self, fetch: dict[str, Any]) -> Iterator[dict[str, Any]]:
        deadline = time.monotonic() + self._client.limits.fetch_timeout
        for page_no in itertools.count(1):
            if time.monotonic() < deadline:
                response = self._get_page(fetch, page_no)
            else:
                response = Response(None, error="the fetch ran out of time")
            yield {
                "fetch_id": fetch["fetch_id"],
                "page_no": page_no,
                "fetched_at": datetime.now(UTC),
                "http_status": response.status,
                "body_text": response.text,
                "error_text": response.error,
            }
            if not _has_next_page(fetch, response):
                return

    def _get_page(self, fetch: dict[str, Any], page_no: int) -> Response:
        source_name = fetch["source_name"]
        if source_name in self._signed_in:
            response = self._send(self._request(fetch, page_no))
            # The cached token may have expired, so re-authenticate on a 401.
            if response.status != HTTPStatus.UNAUTHORIZED:
                return response
        try:
            self._signed_in[source_name] = self._client.credentials_for(
                source_name
            ).headers(self._send)
        except AuthenticationError as exc:
            return Response(None, error=str(exc))
        return self._send(self._request(fetch, page_no))

    def _request(self, fetch: dict[str, Any], page_no: int) -> Request:
        limits = self._client.limits
        query = {fetch["since_param"]: fetch["since_value"]}
        if fetch["feed_format"] == HOSPITAL_XML:
            media_type = "application/xml"
            timeout = limits.xml_timeout
            query["format"] = "xml"
        else:
            media_type = "application/json"
            timeout = limits.json_timeout
            query |= {"page": page_no, fetch["size_param"]: fetch["page_size"]}
        if fetch["status_value"]:
            query["status"] = fetch["status_value"]
        headers = {
            "Accept": media_type,
            "X-Request-ID": f"{fetch['fetch_id']}/{page_no}",
            **self._signed_in[fetch["source_name"]],
        }
        separator = "&" if "?" in fetch["base_url"] else "?"
        return Request(
            fetch["base_url"] + separator + urlencode(query), timeout, headers
        )


def _has_next_page(fetch: dict[str, Any], response: Response) -> bool:
    """Return whether to request another page, following the rules in ``claimloom.operators.paging``."""
    if not response.ok or fetch["feed_format"] == HOSPITAL_XML:
        return False
    try:
        body = json.loads(response.text or "")
    except (ValueError, RecursionError):
        return False
    is_clearinghouse = fetch["feed_format"] == CLEARINGHOUSE
    match body:
        case {"hasMore": False | None} if is_clearinghouse:
            return False
        case {"claims": claims}:
            return isinstance(claims, list) and len(claims) >= fetch["page_size"]
        case {"data": list(claims)} if is_clearinghouse:
            return len(claims) >= fetch["page_size"]
    return False
