"""Row-by-row reference implementation of ingestion and normalisation, used to verify the Spark jobs."""

import json
import re
from dataclasses import dataclass, field
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from claimloom.functions.xml_claims import XML_ELEMENTS
from claimloom.schemas import AMOUNT, CLAIM_COLUMNS, CLAIM_ID, LEGACY_KEYS, RAW_FIELDS
from tests.support import group_by, read_table_rows


@dataclass
class Fetch:
    """A fetch joined with its registry entry, plus its failure flag and landed pages."""

    row: dict
    failed: bool = False
    landed: list[tuple[dict, list]] = field(default_factory=list)

    @property
    def is_clearinghouse(self) -> bool:
        return self.row["source_kind"] == "provider"

    @property
    def is_xml(self) -> bool:
        return not self.is_clearinghouse and self.row["api_version"] != "v2"

    @property
    def claims_landed(self) -> int:
        return sum(len(claims) for _, claims in self.landed)


def read_fetches(data_dir: str) -> list[Fetch]:
    registry = {
        source["source_name"]: source
        for source in read_table_rows(data_dir, "feed_sources")
        if source["source_kind"] in ("provider", "hospital")
    }
    responses = {
        (r["fetch_id"], r["page_no"]): r
        for r in read_table_rows(data_dir, "feed_responses")
    }
    return [
        _read_fetch(Fetch(row | registry[row["source_name"]]), responses)
        for row in read_table_rows(data_dir, "feed_fetches")
        if row["source_name"] in registry
    ]


def _read_fetch(fetch: Fetch, responses: dict) -> Fetch:
    for page_no in count(1):
        response = responses.get((fetch.row["fetch_id"], page_no))
        try:
            claims, has_next_page = _read_page(fetch, response)
        except (ValueError, TypeError, AttributeError, ExpatError):
            fetch.failed = True
            break
        if claims:
            fetch.landed.append((response, claims))
        if not has_next_page:
            break
    return fetch


def _read_page(fetch: Fetch, response: dict) -> tuple[list, bool]:
    if response["http_status"] >= 400:
        raise ValueError
    if fetch.is_xml:
        return [
            _convert_xml_claim(xml_fields)
            for xml_fields in extract_xml_fields(response["body_text"])
        ], False
    body = json.loads(response["body_text"], parse_float=Decimal)
    claims = body.get(
        "data" if fetch.is_clearinghouse and "claims" not in body else "claims"
    )
    claims = claims if isinstance(claims, list) else []
    has_more = json.dumps(body.get("hasMore", True)) not in ("false", "null")
    return claims, len(claims) >= 500 and (has_more or not fetch.is_clearinghouse)


def extract_xml_fields(document: str) -> list[dict]:
    def get_child_text(claim, tag):
        children = [node for node in claim.childNodes if node.nodeName == tag]
        return (
            "".join(part.data for part in children[0].childNodes) if children else None
        )

    claims = minidom.parseString(document).documentElement.getElementsByTagName("Claim")
    return [
        {tag: get_child_text(claim, tag) for tag in XML_ELEMENTS.values()}
        for claim in claims
    ]


def _convert_xml_claim(xml_fields: dict) -> dict:
    defaults = {AMOUNT: "0", "network_status": "UNKNOWN"}
    defaults |= {"diagnosis_codes": "", "procedure_codes": ""}
    claim = {
        key: first_non_null(xml_fields[tag], defaults.get(key))
        for key, tag in XML_ELEMENTS.items()
    }
    return claim | {AMOUNT: amount(claim[AMOUNT]), "_source_format": "xml_v1"}


def first_non_null(*candidates):
    return next((candidate for candidate in candidates if candidate is not None), None)


def amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", (text or "").strip(), re.ASCII
    ):
        return None
    value = Decimal(text)
    overflows = abs(value) >= Decimal("9999999999.995")
    return None if overflows else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse_service_date(text: str | None) -> date | None:
    pattern = r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[T ].*)?)?)?"
    match = re.fullmatch(pattern, (text or "").strip(), re.ASCII)
    try:
        return match and date(*map(int, match.groups("1")))
    except ValueError:
        return None


def normalise(claim, source: str, ingested_at) -> dict | None:
    if not isinstance(claim, dict):
        return None
    raw_values = {
        f: first_non_null(claim.get(f), claim.get(LEGACY_KEYS.get(f)))
        for f in RAW_FIELDS
    }
    row = {
        name: None if value is None else str(value)
        for name, value in raw_values.items()
    }
    claim_type = (row["claim_type"] or "").upper()
    row |= {
        "claim_type": (
            claim_type
            if claim_type in ("MEDICAL", "DENTAL", "VISION", "PHARMACY")
            else "UNKNOWN"
        ),
        "date_of_service": parse_service_date(row["date_of_service"]),
        AMOUNT: amount(row[AMOUNT]),
        "network_status": first_non_null(row["network_status"], "unknown").upper(),
        "source_system": source,
        "date_submitted": ingested_at,
        "_ingested_at": ingested_at,
    }
    return None if row[CLAIM_ID] is None else row


def get_latest_by_id(staged_rows: list[dict]) -> dict[str, dict]:
    def sort_key(row):
        sort_columns = ("_ingested_at", "_fetched_at", *CLAIM_COLUMNS)
        return [(row[name] is not None, row[name]) for name in sort_columns]

    versions_by_id = group_by(staged_rows, lambda row: row[CLAIM_ID])
    return {
        claim_id: max(versions, key=sort_key)
        for claim_id, versions in versions_by_id.items()
    }
