"""Synthetic edge-case rows, many of them deliberately malformed.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
The data is skewed: one hot claim id accounts for about a third of the rows.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from claimloom.schemas import AMOUNT, LEGACY_KEYS
from tests.support import (
    append_rows,
    at,
    day,
    fetch_row,
    file_row,
    make_claims,
    response_row,
    source_row,
    read_table_rows,
)

SOURCES = [
    source_row("HOUSE", "provider"),
    source_row("HOUSE/Ü 50%", "provider", "v2"),
    source_row("WARD", "hospital", "v2"),
    source_row("OLD", "hospital", "V2"),
    source_row("OLDER", "hospital"),
    source_row("LAB", "laboratory", "v1"),
]
_SOURCE_NAMES = [source["source_name"] for source in SOURCES] + ["house"]

_CLAIM_IDS = ["HOT"] * 25 + [
    "",
    " ",
    "PENDING",
    " pending",
    "A",
    "A ",
    "a",
    "～",
    "\U0001f600",
]
_CLAIM_IDS += [f"K{number}" for number in range(40)]
_TEXT_VALUES = {
    "provider_npi": [None, "", "007", "007", "007", " 007", "7"],
    "member_id": [None, "", " ", "M1", "m1 ", "M2", "M3", "P1"],
    "policy_number": [None, None, "", "P1", " p1", "P2"],
    "diagnosis_codes": [None, "", "|", "A1| |a10.1", "A10.1|A10.1", "é1é"],
    "procedure_codes": [None, "", "111|222", "222| 111||111", "111", " "],
    "place_of_service_code": [None, "02"],
}
_DATES = [None, "", "2025", "2025-2", " 2025-2-3 ", "2025-02-30", "2025-1-1T9", "1/2"]
_RAW_TEXT_VALUES = {
    **_TEXT_VALUES,
    "claim_submission_id": [*_CLAIM_IDS, *[None] * 15],
    "claim_type": [None, "", "Dental", " medical", "vision", "vısıon", "unknown"],
    "date_of_service": _DATES,
    AMOUNT: [None, "", "1.005", "-1.005", " 1e3 ", "9999999999.995", "NaN", ".5"],
    "network_status": [None, "", "in_network", "In_Network ", "réseau", "unknown"],
}
_HOUR_OFFSETS = [0, 2, 4, 4, 10, 22, 24, 28, 40, 42, 44, 48, 120]

_XML_BODIES = [
    "<Claims/>",
    "<Claim><ClaimID>root</ClaimID></Claim>",
    "<a><Claim/><!-- <Claim/> --><b><Claim x='1'><ClaimID> X&amp;1 </ClaimID></Claim></b></a>",
    "<a><Claim><ClaimID>HOT</ClaimID><ClaimID>2</ClaimID><Claim><ClaimID/></Claim></Claim></a>",
    "<?xml version='1.0' encoding='ISO-8859-1'?><a><Claim><ClaimID><![CDATA[<é>]]></ClaimID>"
    "<BilledAmount> 1.005e1 </BilledAmount><NetworkStatus/></Claim></a>",
    "<a><Claim><ClaimID>K1</ClaimID><BilledAmount>tbd</BilledAmount></Claim></a>",
    "<a>" + "<Claim><ClaimID>K2</ClaimID></Claim>" * 500 + "</a>",
    "<a><Claim><ClaimID>cut",
]
_MALFORMED_BODIES = [
    "",
    "null",
    '[{"claims": [{"ClaimID": "X"}]}]',
    '{"claims": [{"ClaimID": "X"}',
]
_MALFORMED_BODIES += [
    '{"claims": [{"ClaimID": "X"}]} x',
    "{}{}",
    "{},{}",
    "{'claims': []}",
]
_MALFORMED_BODIES += [
    '"claims": [{"ClaimID": "X"}]}',
    '{"claims": [{"ClaimID": "line\nbreak"}]}',
]
_BODIES_WITHOUT_CLAIMS_ARRAY = [
    "{}",
    '{"claims": null}',
    '{"claims": "none"}',
    '{"claims": {"ClaimID": "X"}}',
]
_BODIES_WITHOUT_CLAIMS_ARRAY += [
    '\r\n {"claims": [1, null, [], "x", {"ClaimID": 12, "claimid": "no"}]}\n'
]
_BODIES_WITHOUT_CLAIMS_ARRAY += [
    '{"Claims": [{"ClaimID": "X"}], "provider": "HOUSE", "hospital": "WARD"}'
]


def write_edge_case_dataset(sample_dir: Path, output_dir: Path) -> None:
    """Write each table with its sample rows plus the generated edge-case rows."""
    for table, records in generate_edge_case_tables().items():
        append_rows(output_dir, table, read_table_rows(sample_dir, table))
        append_rows(output_dir, table, records)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    fetches = [
        fetch_row(-n, rng.choice(_SOURCE_NAMES), rng.choice(_HOUR_OFFSETS))
        for n in range(1, 130)
    ]
    return {
        "feed_sources": SOURCES,
        "feed_fetches": fetches,
        "feed_responses": _add_duplicates(
            rng, [page for f in fetches for page in _generate_pages(rng, f)]
        ),
        "landed_files": _files(rng),
        "claim_deliveries": _generate_deliveries(rng),
        "staged_claims": _add_duplicates(
            rng,
            [
                _generate_staged_row(rng, _CLAIM_IDS, _HOUR_OFFSETS[:-2])
                for _ in range(300)
            ],
        ),
        "processed_claims": _add_duplicates(
            rng,
            [
                _generate_staged_row(rng, [*_CLAIM_IDS, *"NEWIDS"], _HOUR_OFFSETS)
                for _ in range(120)
            ],
        ),
    }


def _sample_fields(rng: random.Random, choices: dict) -> dict:
    return {name: rng.choice(options) for name, options in choices.items()}


def _add_duplicates(rng: random.Random, records: list) -> list:
    with_duplicates = records + rng.choices(records, k=len(records) // 4)
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_raw_claim(rng: random.Random) -> dict:
    legacy_fields = {
        key: rng.choice([None, rng.choice(_RAW_TEXT_VALUES[f])])
        for f, key in LEGACY_KEYS.items()
    }
    return _sample_fields(rng, _RAW_TEXT_VALUES) | legacy_fields


def _generate_pages(rng: random.Random, fetch: dict) -> list[dict]:
    full_page = make_claims(500, "F")
    partial_page = [_generate_raw_claim(rng), None, _generate_raw_claim(rng)]
    non_final_bodies = [
        {"claims": full_page},
        {"claims": full_page, "hasMore": 0},
        {"data": full_page, "hasMore": True},
    ]
    final_bodies = [
        {"claims": full_page, "hasMore": has_more} for has_more in (False, None)
    ]
    final_bodies += [
        {"claims": partial_page, "data": full_page},
        {"data": partial_page},
        {"claims": None, "data": partial_page},
    ]
    pages = []
    for page_no in (0, 1, 2, 3):
        body_groups = [
            non_final_bodies,
            non_final_bodies,
            final_bodies,
            final_bodies,
            _MALFORMED_BODIES + _BODIES_WITHOUT_CLAIMS_ARRAY + [None],
        ]
        body = rng.choice(
            _XML_BODIES if "OLD" in fetch["source_name"] else rng.choice(body_groups)
        )
        response_fields = {
            "fetched_at": fetch["started_at"]
            + timedelta(microseconds=rng.choice([0, 120])),
            "http_status": rng.choice([200] * 12 + [399, 400, None]),
            "error_text": rng.choice([None, "", "reset"]),
        }
        if rng.random() < (0.9 if page_no else 0.2):
            pages.append(
                response_row(fetch["fetch_id"], page_no, body, **response_fields)
            )
    return pages


def _files(rng: random.Random) -> list[dict]:
    header_choices = {
        "provider": [None, "HOUSE"],
        "hospital": [None, "WARD"],
        "record_count": [None, 2],
    }

    def generate_envelope() -> str:
        claims = [_generate_raw_claim(rng) for _ in range(rng.randrange(6))]
        return json.dumps(
            _sample_fields(rng, header_choices) | {"claims": claims},
            indent=rng.choice([None, 1]),
        )

    bodies = _add_duplicates(
        rng,
        [generate_envelope() for _ in range(50)]
        + _MALFORMED_BODIES
        + _BODIES_WITHOUT_CLAIMS_ARRAY,
    )
    location_choices = {
        "object_key": [f'a/"}}{n}' for n in range(20)],
        "source_date": [day(), day(1)],
    }
    return [
        file_row(
            -number,
            body,
            rng.choice([-200, *_HOUR_OFFSETS[:7]]),
            **_sample_fields(rng, location_choices),
        )
        for number, body in enumerate(bodies, 1)
    ]


def _generate_deliveries(rng: random.Random) -> list[dict]:
    def generate_delivery(number: int, claim: dict) -> dict:
        fetched_at = at(rng.choice(_HOUR_OFFSETS), rng.choice([0, 0, -1, 1]))
        lag = timedelta(
            hours=rng.choice([0, 2, 4, 6, 24]), seconds=rng.choice([-1e-6, 0, 1e-6, 1])
        )
        return {
            "delivery_id": -number,
            "source_name": rng.choice(_SOURCE_NAMES),
            "fetched_at": fetched_at,
            "submitted_at": rng.choice([None, *[fetched_at - lag] * 8]),
            "submission_status": rng.choice(
                [None, "submitted", "SUBMITTED", "SUBMITTED"]
            ),
            **{key.lower(): value for key, value in claim.items()},
        }

    claims = [_generate_raw_claim(rng) for _ in range(200)]
    return [
        generate_delivery(n, claim)
        for n, claim in enumerate(claims + claims[:4] * 60, 1)
    ]


def _generate_staged_row(
    rng: random.Random, claim_ids: list[str], hour_offsets: list[int]
) -> dict:
    typed_values = {
        "claim_submission_id": claim_ids,
        "claim_type": ["MEDICAL"] * 4 + ["UNKNOWN", ""],
        "date_of_service": [None, day(), day(), day(-40)],
        "date_submitted": [at(0), at(1)],
        AMOUNT: [None, *map(Decimal, "0 -5 1 1 1 1.01 20 9999999999.99".split())],
        "network_status": ["", "OUT_OF_NETWORK"],
        "source_system": [None, *_SOURCE_NAMES[:3]],
        "_ingested_at": [at(hour) for hour in [-72, *hour_offsets]],
        "_fetched_at": [None, at(0), at(0, 1)],
        "source_date": [day(), day(1), day(2)],
    }
    return _sample_fields(rng, _TEXT_VALUES | typed_values)
