"""Schemas and readers for the Parquet tables that record each stage of claims ingestion."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.paging import Feeds
from claimloom.schemas import PROCESSED_SCHEMA, RAW_COLUMNS, STAGED_SCHEMA
from claimloom.session import configure_session

TABLE_SCHEMAS = {
    "feed_sources": "source_name string, source_kind string, api_version string, base_url string",
    "feed_fetches": "fetch_id bigint, source_name string, started_at timestamp",
    "feed_responses": (
        "fetch_id bigint, page_no int, fetched_at timestamp, http_status int, "
        "body_text string, error_text string"
    ),
    "landed_files": (
        "file_id bigint, object_key string, source_date date, stored_at timestamp, "
        "body_text string"
    ),
    "claim_deliveries": (
        "delivery_id bigint, source_name string, fetched_at timestamp, submitted_at timestamp, "
        + ", ".join(f"{name} string" for name in ("submission_status", *RAW_COLUMNS))
    ),
    "processed_claims": PROCESSED_SCHEMA,
    "staged_claims": STAGED_SCHEMA,
    "rebilled_claims": STAGED_SCHEMA,
}

STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, so a failure repeats at most one batch.
    "maxBytesPerTrigger": str(256 * 1024**3),
    # By default, Spark silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


class Dataset:
    """A folder that stores each table as a file or subfolder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and new files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **STREAM_OPTIONS
        )
        # The file source requires a folder or a glob; a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{name}[.]parquet")

    def sources(self) -> DataFrame:
        """Read the source registry of clearinghouses and hospitals."""
        return self.read("feed_sources")

    def fetches(self) -> DataFrame:
        """Read the fetches, one row per poll of a source."""
        return self.read("feed_fetches")

    def feeds(self) -> Feeds:
        """Read the source registry, the fetches and their recorded responses."""
        return Feeds(self.sources(), self.fetches(), self.read("feed_responses"))

    def files(self) -> DataFrame:
        """Read the raw zone files and their contents, one row per stored version."""
        return self.read("landed_files")

    def deliveries(self) -> DataFrame:
        """Read the raw claim fields, one row for each time a source delivered a claim to a run."""
        return self.read("claim_deliveries")

    def processed(self) -> DataFrame:
        """Read the normalised rows pending load, with their ``source_date``."""
        return self.read("processed_claims")

    def staged(self) -> DataFrame:
        """Read the staging table. Claim ids are not unique."""
        return self.read("staged_claims")
