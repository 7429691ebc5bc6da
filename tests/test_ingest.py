"""Tests for pagination, landing and ingestion reports against a sequential reference reader."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise

import pytest

from claimloom.operators.paging import PAGE_KEY, Feeds
from claimloom.plans.ingest import ingest
from claimloom.queries import feed_steps, feeds
from claimloom.queries.intake import intake_end_to_end
from claimloom.schemas import AMOUNT, CLAIM_COLUMNS, CLAIM_ID
from claimloom.sources.datasets import Dataset
from claimloom.sources.raw_zone import RawZone
from tests import naive
from tests.support import (
    append_rows,
    assert_same_rows,
    fetch_row,
    make_df,
    group_by,
    make_nested_claims_json,
    response_row,
    rows,
    source_row,
    read_table_rows,
    values,
)


@pytest.fixture(scope="module")
def fetches(data_dir):
    return naive.read_fetches(data_dir)


@pytest.fixture(scope="module")
def pages(fetches):
    return [
        (fetch, response, claims)
        for fetch in fetches
        for response, claims in fetch.landed
    ]


def make_single_page_feeds(spark, *bodies: str) -> Feeds:
    return Feeds(
        make_df(spark, "feed_sources", [source_row("HOUSE", "provider")]),
        make_df(
            spark, "feed_fetches", [fetch_row(n, "HOUSE") for n in range(len(bodies))]
        ),
        make_df(
            spark,
            "feed_responses",
            [response_row(n, 1, body) for n, body in enumerate(bodies)],
        ),
    )


def build_expected_envelopes(pages) -> dict:
    envelopes = {}
    for fetch, response, claims in pages:
        name = fetch.row["source_name"]
        page_no = response["page_no"]
        if fetch.is_clearinghouse:
            header = {"provider": name, "page": page_no, "record_count": len(claims)}
        else:
            header = {"hospital": name, "api_version": "v1" if fetch.is_xml else "v2"}
        fetched_at = response["fetched_at"].replace(tzinfo=None).isoformat()
        envelopes[response["fetch_id"], page_no] = header | {
            "fetched_at": fetched_at,
            "claims": claims,
        }
    return envelopes


def test_raw_zone_contains_one_json_envelope_per_landed_page(
    spark, data_dir, pages, tmp_path
):
    ingest(Dataset(spark, data_dir).feeds(), str(tmp_path))
    landed = []
    for path in tmp_path.glob("run=*/source_date=*/source_name=*/part-*"):
        for line in path.read_text().splitlines():
            envelope = json.loads(line, parse_float=Decimal)
            metadata = envelope.pop("_landing")
            assert (
                path.parent.parent.name == f"source_date={envelope['fetched_at'][:10]}"
            )
            landed.append(((metadata["fetch_id"], metadata["page_no"]), envelope))
    assert len(landed) == len(pages)
    assert dict(landed) == build_expected_envelopes(pages)


def test_serialised_envelopes(spark, data_dir, pages):
    actual = {
        (row["fetch_id"], row["page_no"]): json.loads(
            row["body_text"], parse_float=Decimal
        )
        for row in rows(feed_steps.serialise_envelopes(spark, data_dir))
    }
    assert actual == build_expected_envelopes(pages)


def test_landing_preserves_raw_claims_json(spark, tmp_path):
    claims = r'[{"z": 1.50, "a": "\"]}\\", "claims": [1e400]}, null]'
    body = f'{{"note": "\\"claims\\": [0]", "x": {{"claims": [0]}}, "claims" : {claims}, "y": []}}'
    ingest(make_single_page_feeds(spark, body), str(tmp_path))
    [text] = values(RawZone(spark, str(tmp_path)).read(), "body_text")
    assert text.endswith(f'"claims":{claims}}}')


def test_landing_preserves_raw_claims_json_at_any_nesting_depth(spark, tmp_path):
    payloads = [make_nested_claims_json(depth) for depth in (1, 11, 12, 200)]
    templates = (
        '{{"claims": {}}}',
        '{{"x": {0}, "data":{0}}}',
        r'{{"claims": [1], "cl\u0061ims": {}}}',
    )
    feeds = make_single_page_feeds(
        spark,
        *(template.format(claims) for template in templates for claims in payloads),
    )
    ingest(feeds, str(tmp_path))
    landed = values(RawZone(spark, str(tmp_path)).read(), "fetch_id", "body_text")
    assert [
        text.partition(',"claims":')[2][:-1] for _, text in landed
    ] == payloads * len(templates)


def test_page_with_unmatched_closing_brackets_fails(spark, tmp_path):
    bodies = (
        '{"claims":[{"ClaimID":"X"}]},0]} junk',
        '{"claims":[{"ClaimID":"Y"}]},0],"k":[0',
    )
    assert (
        values(ingest(make_single_page_feeds(spark, *bodies), str(tmp_path)), "status")
        == ["failed"] * 2
    )


def test_extracts_complete_claims(spark, data_dir, pages):
    extracted_df = feed_steps.extract_payload(spark, data_dir)
    actual = values(extracted_df, *PAGE_KEY, "claim_pos", "claim_text")
    assert [
        (*key, json.loads(text, parse_float=Decimal)) for *key, text in actual
    ] == sorted(
        (response["fetch_id"], response["page_no"], position, claim)
        for fetch, response, claims in pages
        for position, claim in enumerate(claims)
        if not fetch.is_xml
    )


def test_extraction_preserves_raw_claim_text(spark, tmp_path):
    raw_claims = [
        '{"a": [1.50, {"b": "],"}]}',
        "null",
        "-0",
        '"x,y"',
        "[]",
        make_nested_claims_json(50),
    ]
    append_rows(tmp_path, "feed_sources", [source_row("HOUSE", "provider")])
    append_rows(tmp_path, "feed_fetches", [fetch_row(1, "HOUSE")])
    body = '{"data": [ ' + " ,\n".join(raw_claims) + "]}"
    append_rows(tmp_path, "feed_responses", [response_row(1, 1, body)])
    extracted_df = feed_steps.extract_payload(spark, str(tmp_path))
    assert values(extracted_df, "claim_pos", "claim_text") == list(
        enumerate(raw_claims)
    )


def test_run_is_not_visible_until_committed(spark, tmp_path, crash_before_commit):
    bodies = ['{"claims": [{}]}'] * 3
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    crash_before_commit("raw")
    with pytest.raises(ConnectionError):
        ingest(
            make_single_page_feeds(spark, *bodies[:2]),
            f"{tmp_path}/raw",
            ["provider"],
            "run",
        )
    assert (
        raw_zone.has_run("run"),
        raw_zone.read().count(),
        raw_zone.source_dates(),
    ) == (False, 0, [])
    ingest(
        make_single_page_feeds(spark, *bodies), f"{tmp_path}/raw", ["provider"], "run"
    )
    assert values(raw_zone.read(), "fetch_id") == [0, 1, 2]


def test_ingest_is_idempotent_per_run_id(spark, tmp_path):
    single_page_feeds = make_single_page_feeds(spark, '{"claims": [{}]}')
    for run_id in ("first", "second", "first"):
        ingest(single_page_feeds, str(tmp_path), ["provider"], run_id)
    assert RawZone(spark, str(tmp_path)).read().count() == 2


def test_hospital_fetch_outcomes(spark, data_dir, fetches):
    outcomes_df = feeds.hospital_ingest(spark, data_dir)
    expected = [
        {
            "fetch_id": fetch.row["fetch_id"],
            "source_name": fetch.row["source_name"],
            "status": "failed" if fetch.failed else "success",
            "api_version": None if fetch.failed else fetch.row["api_version"],
            "pages_landed": len(fetch.landed),
            "claim_count": None if fetch.failed else fetch.claims_landed,
            "error_text": fetch.failed or None,
        }
        for fetch in fetches
        if not fetch.is_clearinghouse
    ]
    assert_same_rows(
        outcomes_df.withColumn("error_text", outcomes_df.error_text != ""), expected
    )


def test_parses_and_converts_xml_claims(spark, data_dir, pages):
    expected_converted = []
    expected_raw = []
    expected_amounts = []
    for fetch, response, claims in (page for page in pages if page[0].is_xml):
        for position, raw_fields in enumerate(
            naive.extract_xml_fields(response["body_text"])
        ):
            key = {"fetch_id": response["fetch_id"], "claim_pos": position}
            expected_converted.append(
                key | claims[position] | {"source_name": fetch.row["source_name"]}
            )
            expected_raw.append(key | raw_fields)
            amount = claims[position][AMOUNT]
            expected_amounts.append(
                key | {"sent": raw_fields["BilledAmount"], AMOUNT: amount}
            )
    assert_same_rows(feeds.xml_claims_convert(spark, data_dir), expected_converted)
    assert_same_rows(feed_steps.hospital_xml_scan(spark, data_dir), expected_raw)
    assert_same_rows(feed_steps.xml_amount_default(spark, data_dir), expected_amounts)


def test_xml_lands_with_api_version_v1(spark, data_dir, pages):
    landed_df = feed_steps.land_xml_as_json(spark, data_dir)
    assert values(landed_df, "fetch_id", "api_version", "claims") == sorted(
        (response["fetch_id"], "v1", len(claims))
        for fetch, response, claims in pages
        if fetch.is_xml
    )


def test_manifest_keys_and_counts(spark, data_dir, pages):
    def build_manifest_entry(fetch, response, claims):
        name = fetch.row["source_name"]
        page_no = response["page_no"]
        fetched_at = response["fetched_at"]
        if fetch.is_clearinghouse:
            file_name = f"{name}_claims_page{page_no}_{fetched_at:%H%M%S}"
        else:
            file_name = "claims_v1" if fetch.is_xml else f"claims_page{page_no}"
        return {
            "fetch_id": response["fetch_id"],
            "page_no": page_no,
            "source_name": name,
            "source_date": fetched_at.date(),
            "object_key": f"{fetch.row['source_kind']}/{name}/{fetched_at:%Y/%m/%d}/{file_name}.json",
            "fetched_at_text": fetched_at.replace(tzinfo=None).isoformat(),
            "record_count": len(claims),
        }

    manifest = [build_manifest_entry(*page) for page in pages]
    assert_same_rows(feeds.landing_manifest(spark, data_dir), manifest)
    key_counts = Counter(row["object_key"] for row in manifest)
    assert dict(feed_steps.landing_keys(spark, data_dir).collect()) == key_counts
    claim_counts = Counter(
        fetch.row["source_name"] for fetch, _, claims in pages for _ in claims
    )
    assert (
        dict(feed_steps.source_claim_counts(spark, data_dir).collect()) == claim_counts
    )


def test_run_report_has_one_outcome_per_source(spark, data_dir, fetches):
    fetches_by_source = group_by(fetches, lambda fetch: fetch.row["source_name"])
    report = rows(feeds.ingest_run_report(spark, data_dir))
    assert len(report) == len(read_table_rows(data_dir, "feed_sources"))
    for row in report:
        source_fetches = fetches_by_source[row["source_name"]]
        if any(fetch.failed for fetch in source_fetches):
            expected = ("failed", None, True)
        else:
            expected = (
                "success",
                sum(fetch.claims_landed for fetch in source_fetches),
                False,
            )
        assert (row["status"], row["claim_count"], bool(row["error_text"])) == expected


def test_run_health(spark, data_dir, fetches):
    def get_run_time(row):
        start = row["started_at"]
        return start.replace(
            hour=start.hour // 4 * 4, minute=0, second=0, microsecond=0
        )

    groups = group_by(
        fetches, lambda fetch: (fetch.row["source_name"], get_run_time(fetch.row))
    )
    statuses = {
        (): "not_polled",
        (False,): "success",
        (True,): "failed",
        (False, True): "partial",
    }
    expected = [
        {
            "source_name": name,
            "run_at": run_at,
            "fetches": len(groups[name, run_at]),
            "failed_fetches": sum(fetch.failed for fetch in groups[name, run_at]),
            "claim_count": sum(
                f.claims_landed for f in groups[name, run_at] if not f.failed
            ),
            "run_status": statuses[
                tuple(sorted({fetch.failed for fetch in groups[name, run_at]}))
            ],
        }
        for name in (
            source["source_name"]
            for source in read_table_rows(data_dir, "feed_sources")
        )
        for run_at in set(map(get_run_time, read_table_rows(data_dir, "feed_fetches")))
    ]
    assert_same_rows(feeds.source_run_health(spark, data_dir), expected)


def test_refetch_windows(spark, data_dir, fetches):
    lookback, expected = timedelta(hours=4), []
    for name, source_fetches in group_by(
        fetches, lambda fetch: fetch.row["source_name"]
    ).items():
        windows = [
            (f.row["started_at"] - lookback, f.row["started_at"], f.failed)
            for f in source_fetches
        ]
        gaps = []
        for start, end in pairwise(
            sorted({bound for window in windows for bound in window[:2]})
        ):
            if {failed for lower, upper, failed in windows if lower < end <= upper} == {
                True
            }:
                is_contiguous = gaps and gaps[-1][1] == start
                gaps.append((gaps.pop()[0] if is_contiguous else start, end))
        expected += [
            {"source_name": name, "lost_from": a, "lost_to": b} for a, b in gaps
        ]
    assert expected
    assert_same_rows(feeds.refetch_windows(spark, data_dir), expected)


def test_end_to_end(spark, data_dir, pages):
    def get_arrival_sort_key(page):
        return page[1]["fetched_at"], page[1]["fetch_id"], page[1]["page_no"]

    latest_by_id = naive.get_latest_by_id(read_table_rows(data_dir, "staged_claims"))
    for fetch, response, claims in sorted(pages, key=get_arrival_sort_key):
        for claim in claims:
            if row := naive.normalise(
                claim, fetch.row["source_name"], response["fetched_at"]
            ):
                latest_by_id[row[CLAIM_ID]] = row
    expected = [
        {name: row[name] for name in CLAIM_COLUMNS} | {"rn": 1}
        for row in latest_by_id.values()
    ]
    assert_same_rows(intake_end_to_end(spark, data_dir), expected)
