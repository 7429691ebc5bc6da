"""The command line: one command per job, for a scheduler or an operator to call.

Each command prints what it did as one line of JSON.
"""

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from claimloom.operators.paging import Feeds
from claimloom.operators.registry import plan_fetches
from claimloom.plans import current, intake, processing, staging
from claimloom.queries import find_queries
from claimloom.session import build_session
from claimloom.sources.credentials import make_credentials_loader
from claimloom.sources.datasets import Dataset
from claimloom.sources.endpoints import FeedClient, fetch_feeds
from claimloom.sources.raw_zone import RawZone, read_documents
from claimloom.sources.warehouse import Warehouse, upsert_into_warehouse
from claimloom.sources.zones import Zones, processed_zone, get_staging_table
from claimloom.streaming.intake import normalise_stream

# Read from the environment because the URL may hold a password, which an argument would expose.
WAREHOUSE_URL_VARIABLE = "CLAIMLOOM_WAREHOUSE_URL"

type Summary = dict[str, Any]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments`` name."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("claimloom").setLevel(logging.INFO)
    print(json.dumps(options.job(build_session(), options), default=str))


def _poll(spark: SparkSession, options: Namespace) -> Summary:
    """Pull all registered sources and take their claims through to the current claims."""
    zones = options.zones
    run_id = f"{options.run_time:%Y%m%dT%H%M%S}"
    sources = spark.read.parquet(options.registry)
    fetches = plan_fetches(sources, F.lit(options.run_time))
    if options.only:
        fetches = fetches.filter(F.col("source_name").isin(options.only))
    if options.since:
        fetches = fetches.withColumn("since", F.lit(options.since))
    client = FeedClient(make_credentials_loader(options.secrets))
    responses = fetch_feeds(sources, fetches, client, zones.responses, run_id)
    return asdict(
        intake.run_scheduled(Feeds(sources, fetches, responses), zones, run_id)
    )


def _run(spark: SparkSession, options: Namespace) -> Summary:
    """Take recorded responses through to the current claims."""
    feeds = Dataset(spark, options.data).feeds()
    return asdict(intake.run_scheduled(feeds, options.zones, options.run_id))


def _pack(spark: SparkSession, options: Namespace) -> Summary:
    """Bring envelopes that are stored one per file into the raw zone."""
    if options.documents.rstrip("/") == options.zones.raw:
        raise SystemExit(
            "These envelopes are in the raw zone already; packing would double them."
        )
    raw = RawZone(spark, options.zones.raw)
    raw.restore(read_documents(spark, options.documents, options.dates), options.run_id)
    return {"source_dates": raw.source_dates()}


def _reprocess(spark: SparkSession, options: Namespace) -> Summary:
    """Take the whole raw zone through to the current claims."""
    return asdict(intake.reprocess_raw_zone(spark, options.zones))


def _stage(spark: SparkSession, options: Namespace) -> Summary:
    """Take source dates of the raw zone to staging, and their rejects to quarantine."""
    return asdict(
        intake.stage_dates(spark, options.zones, options.dates, options.stamp)
    )


def _normalise(spark: SparkSession, options: Namespace) -> Summary:
    """Replace source dates in the processed zone from the raw zone."""
    folders = options.zones.raw, options.zones.processed
    rows = processing.normalise_dates(spark, *folders, options.dates, options.stamp)
    return {"rows_normalised": rows}


def _follow(spark: SparkSession, options: Namespace) -> Summary:
    """Add the raw files that are new since the last call to the processed zone."""
    files = RawZone(spark, options.zones.raw).stream()
    normalise_stream(files, options.zones.processed, options.checkpoint).run_available()
    return {"source_dates": processed_zone(spark, options.zones.processed).dates()}


def _quarantine(spark: SparkSession, options: Namespace) -> Summary:
    """Keep the unreadable files and the claims without an id."""
    files = RawZone(spark, options.zones.raw).read(options.dates)
    return {"rows_quarantined": processing.quarantine(files, options.zones.quarantine)}


def _load(spark: SparkSession, options: Namespace) -> Summary:
    """Upsert source dates into staging as one batch."""
    folders = options.zones.processed, options.zones.staging
    return {"rows_loaded": staging.upsert_dates(spark, *folders, options.dates)}


def _append(spark: SparkSession, options: Namespace) -> Summary:
    """Add the whole processed zone to staging without replacing anything."""
    folders = options.zones.processed, options.zones.staging
    return {"rows_loaded": staging.append_processed(spark, *folders, options.run_id)}


def _backfill(spark: SparkSession, options: Namespace) -> Summary:
    """Upsert a range of source dates into staging, oldest first."""
    folders = options.zones.processed, options.zones.staging
    loaded = staging.backfill(spark, *folders, options.first, options.last)
    return {"rows_loaded": {str(day): rows for day, rows in loaded.items()}}


def _compact(spark: SparkSession, options: Namespace) -> Summary:
    """Rewrite staging without identical copies."""
    staging.compact(spark, options.zones.staging)
    return {"rows_kept": get_staging_table(spark, options.zones.staging).read().count()}


def _refresh(spark: SparkSession, options: Namespace) -> Summary:
    """Bring the current claims up to date with staging."""
    update = current.rebuild_current if options.full else current.refresh_current
    staged = get_staging_table(spark, options.zones.staging).read()
    return {"current_claims": update(staged, options.zones.current).count()}


def _export(spark: SparkSession, options: Namespace) -> Summary:
    """Upsert source dates into the warehouse at $CLAIMLOOM_WAREHOUSE_URL."""
    if WAREHOUSE_URL_VARIABLE not in os.environ:
        raise SystemExit(f"Set {WAREHOUSE_URL_VARIABLE} to the warehouse's JDBC URL.")
    warehouse = Warehouse(
        os.environ[WAREHOUSE_URL_VARIABLE], text_type=options.text_type
    )
    batch = processed_zone(spark, options.zones.processed).read(options.dates)
    return {"rows_loaded": upsert_into_warehouse(batch, warehouse, options.table)}


def _query(spark: SparkSession, options: Namespace) -> Summary:
    """Run a ready-made query over recorded tables."""
    result = find_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return {"query": options.name, "output": options.output}


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    def required(purpose: str, **details: Any) -> dict[str, Any]:
        return {"required": True, "help": purpose, **details}

    day = date.fromisoformat
    arguments = {
        "name": {
            "choices": sorted(find_queries()),
            "metavar": "NAME",
            "help": "%(choices)s",
        },
        "--zones": required("folder that holds all stages", type=Zones.under),
        "--data": required("folder with the recorded tables"),
        "--registry": required("Parquet table of the sources"),
        "--secrets": required(
            "folder on every executor with one JSON secret per source"
        ),
        "--documents": required("folder with KIND/NAME/yyyy/MM/dd/*.json"),
        "--checkpoint": required("folder in which the stream keeps its progress"),
        "--run-id": required("name of the run; give the same one to retry it"),
        "--run-time": required(
            "scheduled start in UTC; give the same one to retry", type=_instant
        ),
        "--table": required("name of the warehouse table"),
        "--only": {
            "nargs": "+",
            "metavar": "SOURCE",
            "help": "poll only these sources",
        },
        "--since": {
            "type": _instant,
            "help": "look back to this time instead of four hours",
        },
        "--dates": {"nargs": "+", "type": day, "help": "source dates; all by default"},
        "--stamp": {
            "type": _instant,
            "help": "ingestion time; each file's own by default",
        },
        "--first": {"type": day, "help": "first source date"},
        "--last": {"type": day, "help": "last source date"},
        "--full": {
            "action": "store_true",
            "help": "rebuild instead of merging newer rows",
        },
        "--text-type": {
            "default": Warehouse.text_type,
            "help": "SQL type for long text",
        },
        "--output": {
            "help": "new folder for the result; without it, the first rows are shown"
        },
    }
    commands: dict[Callable[[SparkSession, Namespace], Summary], str] = {
        _poll: "--zones --registry --secrets --run-time --only --since",
        _run: "--zones --data --run-id",
        _pack: "--zones --documents --run-id --dates",
        _reprocess: "--zones",
        _stage: "--zones --dates --stamp",
        _normalise: "--zones --dates --stamp",
        _follow: "--zones --checkpoint",
        _quarantine: "--zones --dates",
        _load: "--zones --dates",
        _append: "--zones --run-id",
        _backfill: "--zones --first --last",
        _compact: "--zones",
        _refresh: "--zones --full",
        _export: "--zones --table --dates --text-type",
        _query: "name --data --output",
    }
    parser = ArgumentParser(
        prog="claimloom", description="Fetch, load and audit claims."
    )
    choices = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, names in commands.items():
        command = choices.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in names.split():
            command.add_argument(name, **arguments[name])
    return parser
