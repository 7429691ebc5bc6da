"""Build raw-zone envelopes from fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.json_text import append_json_member
from claimloom.functions.times import to_utc_ntz, utc_date, utc_text
from claimloom.functions.xml_claims import parse_claim_elements, claim_record
from claimloom.operators.paging import FIRST_ERROR_STATUS, PAGE_KEY, Feeds
from claimloom.operators.registry import (
    HOSPITAL,
    HOSPITAL_XML,
    switch_on_feed_format,
    route_fetches,
)
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_with_size_check


def object_key() -> Column:
    """Build the object key of a landed page. A hospital's pages from one day can share a key."""
    source_name = F.col("source_name")
    page_no = F.col("page_no")
    date_path = F.date_format(to_utc_ntz("fetched_at"), "yyyy/MM/dd")
    time_suffix = F.date_format(to_utc_ntz("fetched_at"), "HHmmss")
    return switch_on_feed_format(
        F.format_string(
            "provider/%s/%s/%s_claims_page%d_%s.json",
            source_name,
            date_path,
            source_name,
            page_no,
            time_suffix,
        ),
        F.format_string(
            "hospital/%s/%s/claims_page%d.json", source_name, date_path, page_no
        ),
        F.format_string("hospital/%s/%s/claims_v1.json", source_name, date_path),
    )


def build_manifest(pages: DataFrame) -> DataFrame:
    """Return one row per landed page with its key, fetch time and claim count."""
    return pages.select(
        *PAGE_KEY,
        "source_name",
        utc_date("fetched_at").alias("source_date"),
        object_key().alias("object_key"),
        utc_text("fetched_at").alias("fetched_at_text"),
        "record_count",
    )


def build_envelopes(pages: DataFrame, contents: DataFrame) -> DataFrame:
    """Build one raw-zone file per landed page, with the page's key and ``source_name``.

    JSON claims are copied into the envelope verbatim and shuffled only once. If the pages are
    small enough to broadcast, that shuffle rebalances the envelopes by date and source to produce
    fewer, evenly sized files; otherwise the join itself is the only shuffle.
    """
    source_name = F.col("source_name")
    header = F.struct(
        switch_on_feed_format(source_name, None, None).alias("provider"),
        switch_on_feed_format(None, source_name, source_name).alias("hospital"),
        switch_on_feed_format(None, "v2", "v1").alias("api_version"),
        utc_text("fetched_at").alias("fetched_at"),
        switch_on_feed_format(F.col("page_no"), None, None).alias("page"),
        switch_on_feed_format(F.col("record_count"), None, None).alias("record_count"),
    )
    header_json = F.to_json(header, {"ignoreNullFields": "true"})
    envelope = append_json_member(header_json, "claims", F.col("claims_text"))
    metadata_cols = (
        "source_name",
        "feed_format",
        "fetched_at",
        "record_count",
        "response_no",
    )
    pages, can_broadcast = materialise_with_size_check(
        pages.select(*PAGE_KEY, *metadata_cols)
    )
    claims = contents.select("response_no", "claims_text").filter(
        F.col("claims_text").isNotNull()
    )
    envelopes = claims.join(
        F.broadcast(pages) if can_broadcast else pages, "response_no"
    ).select(
        F.xxhash64(*PAGE_KEY).alias("file_id"),
        object_key().alias("object_key"),
        utc_date("fetched_at").alias("source_date"),
        F.col("fetched_at").alias("stored_at"),
        envelope.alias("body_text"),
        *PAGE_KEY,
        "source_name",
    )
    return (
        envelopes.hint("rebalance", "source_date", "source_name")
        if can_broadcast
        else envelopes
    )


def explode_xml_claims(feeds: Feeds) -> DataFrame:
    """Return one row per ``Claim`` element in hospital XML, as ``claim_pos`` and ``element``."""
    fetches = route_fetches(feeds.fetches, feeds.sources, [HOSPITAL]).filter(
        F.col("feed_format") == HOSPITAL_XML
    )
    documents = (
        feeds.responses.filter(
            (F.col("page_no") == 1) & (F.col("http_status") < FIRST_ERROR_STATUS)
        )
        .select("fetch_id", parse_claim_elements(F.col("body_text")).alias("elements"))
        .filter(F.array_size("elements") > 0)
        .dropDuplicates(["fetch_id"])
    )
    return join_per_key(documents, fetches, ["fetch_id"]).select(
        "fetch_id",
        "source_name",
        F.posexplode("elements").alias("claim_pos", "element"),
    )


def convert_xml_claims(feeds: Feeds) -> DataFrame:
    """Map hospital XML claims to the JSON feeds' field names. No claims are dropped."""
    return (
        explode_xml_claims(feeds)
        .withColumn("claim", claim_record(F.col("element")))
        .select("fetch_id", "claim_pos", "source_name", "claim.*")
    )
