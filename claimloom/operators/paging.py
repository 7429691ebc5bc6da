"""Apply the pagination rules to all recorded responses at once.

A client starts at page 1 and continues until a page fails, is short or reports no more results.
Instead of iterating over each fetch, every page is classified independently, and the fetch stops
at its first terminal page. This needs only joins and aggregations over a few small columns:
response bodies are parsed without a shuffle, and no fetch is collected into a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.json_text import extract_array_text
from claimloom.functions.xml_claims import parse_claim_elements, claim_record
from claimloom.operators.json_objects import get_body_member, with_json_body
from claimloom.operators.registry import (
    HOSPITAL,
    HOSPITAL_XML,
    PAGE_SIZE,
    SOURCE_KINDS,
    switch_on_feed_format,
    route_fetches,
)
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise, materialise_with_size_check

PAGE_KEY = ("fetch_id", "page_no")
FIRST_ERROR_STATUS = 400

SUCCESS = "success"
FAILED = "failed"

_NO_RESPONSE_ERROR = "no response recorded"


@dataclass(frozen=True)
class Feeds:
    """The source registry, its fetches and the recorded response to each page request.

    Responses with the same fetch and page are duplicates and are counted once.
    """

    sources: DataFrame
    fetches: DataFrame
    responses: DataFrame


@dataclass(frozen=True)
class PagingResult:
    """Routed fetches, their classified pages with ``stop_page``, and the parsed response bodies."""

    fetches: DataFrame
    pages: DataFrame
    contents: DataFrame

    def landed(self) -> DataFrame:
        """Return the pages with claims, up to and including the stop page."""
        return self.pages.filter(is_landed())

    def unread(self) -> DataFrame:
        """Return the pages with claims after a paginated fetch's stop, with its ``stop_reason``."""
        is_paginated = F.col("feed_format") != HOSPITAL_XML
        is_not_landed = ~is_landed()
        return self.pages.filter(
            is_paginated & is_not_landed & (F.col("record_count") > 0)
        )

    def outcomes(self) -> DataFrame:
        """Summarise each fetch. A failed one keeps its landed counts but has no ``claim_count``."""
        totals = self.pages.groupBy(
            "fetch_id", "stop_page", "stop_reason", "stop_error"
        ).agg(
            F.count_if(is_landed()).alias("pages_landed"),
            F.sum(F.when(is_landed(), F.col("record_count"))).alias("claims_landed"),
        )
        no_response_defaults = {
            "stop_page": 1,
            "stop_reason": FAILED,
            "stop_error": _NO_RESPONSE_ERROR,
        }
        succeeded = F.col("stop_reason") != FAILED
        error = F.format_string("page %d: %s", "stop_page", "stop_error")
        return (
            self.fetches.join(totals, "fetch_id", "left")
            .fillna({**no_response_defaults, "pages_landed": 0, "claims_landed": 0})
            .select(
                "fetch_id",
                "source_name",
                "started_at",
                F.when(succeeded, SUCCESS).otherwise(FAILED).alias("status"),
                F.when(succeeded, F.col("api_version")).alias("api_version"),
                "pages_landed",
                "claims_landed",
                F.when(succeeded, F.col("claims_landed")).alias("claim_count"),
                F.when(~succeeded, error).alias("error_text"),
            )
        )


def paginate_feeds(
    feeds: Feeds, source_kinds: Sequence[str] = SOURCE_KINDS, keep_claims: bool = False
) -> PagingResult:
    """Apply the pagination rules to sources of the given kinds, parsing each body once.

    Other sources' responses are filtered out before parsing if the fetches are small enough to
    broadcast, so bodies are never shuffled.
    """
    fetches, can_broadcast = materialise_with_size_check(
        route_fetches(feeds.fetches, feeds.sources, source_kinds)
    )
    responses = feeds.responses
    if can_broadcast:
        responses = responses.join(F.broadcast(fetches), "fetch_id", "left_semi")
    contents = materialise(
        parse_response_bodies(responses, HOSPITAL in source_kinds, keep_claims)
    )
    return PagingResult(
        fetches,
        with_stop_page(materialise(classify_pages(fetches, contents))),
        contents,
    )


def parse_response_bodies(
    responses: DataFrame, read_xml: bool, keep_claims: bool
) -> DataFrame:
    """Parse each response in every feed format, since its format is only known after a join.

    ``response_no`` is non-deterministic, so the result must be materialised before use. With
    ``keep_claims``, ``claims_text`` holds the JSON array to land. Bodies of failed requests are
    not parsed. Disable ``read_xml`` to skip XML parsing when no fetch needs it.
    """
    text = F.col("body_text")
    elements = F.col("elements")

    def count_records(key: str) -> Column:
        claims = get_body_member(key, "array<struct<>>")
        return F.when(
            F.col("body").isNotNull(), F.coalesce(F.array_size(claims), F.lit(0))
        )

    page_responses = responses.filter(F.col("page_no") >= 1).withColumn(
        "body_text", F.when(F.col("http_status") < FIRST_ERROR_STATUS, text)
    )
    xml_elements = (
        parse_claim_elements(F.when(F.col("page_no") == 1, text))
        if read_xml
        else F.lit(None)
    )
    has_claims_key = (F.col("claims") > 0) | get_body_member("claims").isNotNull()
    xml_as_json = F.to_json(
        F.transform(elements, claim_record), {"ignoreNullFields": "false"}
    )
    claims_text = (
        F.when(F.col("claims") > 0, extract_array_text(text, "claims"))
        .when(F.col("data") > 0, extract_array_text(text, "data"))
        .when(F.array_size(elements) > 0, xml_as_json)
    )
    return (
        with_json_body(
            page_responses.withColumn(
                "elements", xml_elements.cast("array<array<string>>")
            )
        )
        .withColumns({"claims": count_records("claims"), "data": count_records("data")})
        .select(
            *PAGE_KEY,
            "fetched_at",
            "http_status",
            "error_text",
            "claims",
            "data",
            has_claims_key.alias("has_claims_key"),
            F.to_json(get_body_member("hasMore"))
            .isin("false", "null")
            .alias("says_no_more"),
            F.array_size(elements).alias("xml_claims"),
            F.monotonically_increasing_id().alias("response_no"),
            *([claims_text.alias("claims_text")] if keep_claims else []),
        )
    )


def classify_pages(fetches: DataFrame, contents: DataFrame) -> DataFrame:
    """Classify each recorded page of the routed ``fetches`` from ``parse_response_bodies`` output.

    ``record_count`` is null for a failed page. ``ending`` is the reason pagination would stop at
    the page, or null if it would continue. ``response_no`` identifies one of the page's duplicate
    responses.
    """
    deduplicated = contents.groupBy(
        contents.drop("response_no", "claims_text").columns
    ).agg(F.min("response_no").alias("response_no"))
    routed_pages = join_per_key(
        deduplicated,
        fetches.select("fetch_id", "source_name", "feed_format"),
        ["fetch_id"],
    )
    status = F.col("http_status")
    record_count = F.col("record_count")
    # Clearinghouses may send ``data`` instead of ``claims``. It is ignored if the ``claims`` key
    # is present, even when null or empty.
    use_data_key = switch_on_feed_format(~F.col("has_claims_key"), False, False)
    json_claim_count = F.when(use_data_key, F.col("data")).otherwise(F.col("claims"))
    claim_count = switch_on_feed_format(
        json_claim_count, json_claim_count, F.col("xml_claims")
    )
    stop_reason = (
        F.when(record_count.isNull(), FAILED)
        .when(record_count == 0, "empty")
        .when(record_count < PAGE_SIZE, "short")
        .when(switch_on_feed_format(F.col("says_no_more"), False, True), "no_more")
    )
    error = (
        F.when(record_count.isNotNull(), None)
        .when(status < FIRST_ERROR_STATUS, "malformed body")
        .when(F.trim("error_text") != "", F.col("error_text"))
        .when(status.isNull(), "no answer")
        .otherwise(F.format_string("HTTP %d", status))
    )
    return routed_pages.withColumn(
        "record_count", F.when(status < FIRST_ERROR_STATUS, claim_count)
    ).select(
        *PAGE_KEY,
        "source_name",
        "feed_format",
        "fetched_at",
        "response_no",
        record_count.cast("long").alias("record_count"),
        stop_reason.alias("ending"),
        error.alias("error"),
    )


def with_stop_page(pages: DataFrame) -> DataFrame:
    """Add the fetch's ``stop_page``, ``stop_reason`` and ``stop_error`` to each page.

    A client requests page 1 and the page after each non-terminal page. The stop page is the first
    one that either has an ``ending``, or is requested but has no response.
    """
    page_no = F.col("page_no").cast("long")
    stop_reason = F.col("ending")
    # A page's response sorts after its requests, so it takes precedence in the max aggregation.
    request_outcome = _build_page_outcome(
        F.lit(False), F.lit(FAILED), F.lit(_NO_RESPONSE_ERROR)
    )
    response_outcome = _build_page_outcome(F.lit(True), stop_reason, F.col("error"))
    candidates = F.array(
        F.struct(F.lit(1).cast("long").alias("stop_page"), request_outcome),
        F.struct(
            F.when(stop_reason.isNull(), page_no + 1).alias("stop_page"),
            request_outcome,
        ),
        F.struct(page_no.alias("stop_page"), response_outcome),
    )
    stop_struct = F.struct("stop_page", "verdict.stop_reason", "verdict.stop_error")
    stop_pages = (
        pages.select("fetch_id", F.inline(candidates))
        .filter(F.col("verdict.answered") | F.col("stop_page").isNotNull())
        .groupBy("fetch_id", "stop_page")
        .agg(F.max("verdict").alias("verdict"))
        .filter(F.col("verdict.stop_reason").isNotNull())
        .groupBy("fetch_id")
        .agg(F.min(stop_struct).alias("stop"))
    )
    return join_per_key(
        pages, stop_pages.select("fetch_id", "stop.*"), ["fetch_id"], "left"
    )


def is_landed() -> Column:
    """Check whether a ``with_stop_page`` row has claims and is at or before the stop page."""
    return (F.col("page_no") <= F.col("stop_page")) & (F.zeroifnull("record_count") > 0)


def is_pending() -> Column:
    """Check whether a ``with_stop_page`` row has claims but awaits an earlier page's response."""
    return (
        ~is_landed()
        & (F.col("record_count") > 0)
        & (F.col("stop_error") == _NO_RESPONSE_ERROR)
    )


def _build_page_outcome(has_response: Column, reason: Column, error: Column) -> Column:
    fields = (
        has_response.alias("answered"),
        reason.alias("stop_reason"),
        error.alias("stop_error"),
    )
    return F.struct(*fields).alias("verdict")
