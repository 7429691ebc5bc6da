"""Ingestion of recorded responses into the raw zone."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from claimloom.operators.landing import build_envelopes
from claimloom.operators.paging import Feeds, paginate_feeds
from claimloom.operators.registry import SOURCE_KINDS
from claimloom.scratch import materialise
from claimloom.sources.raw_zone import RawZone


def new_run_id() -> str:
    """Generate a unique run id from the current UTC time and a random suffix."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def ingest(
    feeds: Feeds,
    raw_folder: str,
    source_kinds: Sequence[str] = SOURCE_KINDS,
    run_id: str | None = None,
) -> DataFrame:
    """Write one envelope per non-empty page read to the raw zone and return each fetch's outcome.

    A failed fetch keeps the pages read before the failure and does not affect other fetches. Pass
    the same ``run_id`` when retrying to keep the write idempotent.
    """
    raw_zone = RawZone(feeds.responses.sparkSession, raw_folder)
    pagination = paginate_feeds(feeds, source_kinds, keep_claims=True)
    pagination = replace(pagination, pages=materialise(pagination.pages))
    raw_zone.land(
        build_envelopes(pagination.landed(), pagination.contents),
        run_id or new_run_id(),
    )
    return pagination.outcomes()
