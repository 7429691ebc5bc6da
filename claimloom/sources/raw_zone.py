"""The raw zone, which stores every fetched page in the JSON envelope it was landed in.

One file per page would mean billions of small files, so envelopes are packed as JSON Lines::

    <raw>/run=<run id>/source_date=2025-10-02/source_name=<name>/part-...

The first member of each envelope, ``_landing``, holds its file metadata: an id, a name and a
timestamp. A ``_LANDED`` marker file in a run's folder marks the run as complete. Runs never modify
each other's files, and a retry appends only the envelopes that are still missing.

The same folder may also hold envelopes stored one per file, at ``KIND/NAME/yyyy/MM/dd/*.json``.

All readers return *file records*: ``file_id``, ``object_key``, ``source_date``, ``stored_at`` and
the envelope's ``body_text``, which ``claimloom.operators.envelopes`` parses.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.times import parse_utc, utc_text
from claimloom.operators.skew import join_per_key
from claimloom.schemas import RUN_ID
from claimloom.scratch import create_scratch_folder
from claimloom.session import clone_session, configure_session
from claimloom.sources.datasets import STREAM_OPTIONS
from claimloom.sources.locations import Location, listed_files
from claimloom.sources.parquet import create_empty_df

_PARTITIONS = ("source_date", "source_name")
_LINES = "value string, run string, source_date date, source_name string"

_LANDING = (
    "file_id bigint, object_key string, stored_at string, fetch_id bigint, page_no int"
)
_LANDING_PREFIX = '{"_landing":'
_LANDING_OBJECT = r'^\{"_landing":(\{(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\})'

_MARKER = "_LANDED"

_DOCUMENT_FOLDERS = "{provider,hospital}/*"
_ANY_DAY = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_SCANNED = (
    "object_key string, is_listing boolean, modificationTime timestamp, content binary"
)

# The driver holds a scan's whole file listing while planning, so limit scans to about this size.
FILES_PER_SCAN = 40_000
# Run scans concurrently so that executors read one while the next ones are being planned.
_SCANS_AT_ONCE = 3

_SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MB per file would give each task only a few envelopes.
    "spark.sql.files.openCostInBytes": "4k",
    "spark.sql.files.maxPartitionBytes": "128m",
    # List folders on the executors, even when there are only a few.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
    # File listings are never reused, so disable the cache.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
}


class RawZone:
    """Reader and writer for the raw zone rooted at ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure_session(spark)
        self._location = Location(spark, folder)

    def has_run(self, run_id: str) -> bool:
        """Return whether the run has been fully landed."""
        return (self._run_folder(run_id) / _MARKER).exists()

    def source_dates(self, run_id: str | None = None) -> list[date]:
        """Return the dates that have envelopes, for one run or the whole zone, oldest first."""
        days = {folder.rpartition("=")[2] for folder in self._landed_folders(run_id)}
        if run_id is None:
            days |= _list_document_dates(self._location)
        return sorted(map(date.fromisoformat, days))

    def file_names(self, run_id: str) -> list[str]:
        """Return the sorted paths of a run's data files, relative to the run folder."""
        return self._run_folder(run_id).names("source_date=*/source_name=*/*")

    def land(self, envelopes_df: DataFrame, run_id: str) -> None:
        """Write the output of ``build_envelopes`` as one run, unless it is already complete."""
        self._store(envelopes_df, run_id, ["fetch_id", "page_no"])

    def restore(self, files: DataFrame, run_id: str) -> None:
        """Write archived files as one run, including malformed ones.

        All sources share one partition per date, which produces large files without a shuffle.
        """
        self._store(files.withColumn("source_name", F.lit("mixed")), run_id, [])

    def read(
        self, source_dates: Sequence[date] | None = None, run_id: str | None = None
    ) -> DataFrame:
        """Read file records, optionally filtered by date or run. Incomplete runs are skipped."""
        folders = self._landed_folders(run_id)
        if source_dates is not None:
            date_suffixes = tuple(f"={day}" for day in source_dates)
            folders = [folder for folder in folders if folder.endswith(date_suffixes)]
        packed_df = self._read_lines(folders)
        if run_id is not None or not self._location.names(_DOCUMENT_FOLDERS):
            return packed_df
        documents_df = read_documents(self.spark, self._location.path, source_dates)
        return packed_df.unionByName(documents_df, allowMissingColumns=True)

    def stream(self) -> DataFrame:
        """Return a stream of the file records of all existing and future runs."""
        return _parse_landing_lines(
            self.spark.readStream.schema(_LINES)
            .options(**STREAM_OPTIONS, basePath=self._location.path)
            .text(f"{self._location.path}/run=*")
        )

    def _run_folder(self, run_id: str) -> Location:
        if not re.fullmatch(r"[A-Za-z0-9._-]+", run_id):
            raise ValueError(
                f"Run id {run_id!r} may only have letters, digits, '.', '_' and '-'."
            )
        return self._location / f"run={run_id}"

    def _landed_folders(self, run_id: str | None) -> list[str]:
        """The folders ``run=.../source_date=...`` of complete runs."""
        if not self._location.exists():
            raise FileNotFoundError(f"There is no raw zone at {self._location.path}.")
        run_glob = (
            "run=*"
            if run_id is None
            else self._run_folder(run_id).path.rpartition("/")[2]
        )
        completed_runs = {
            name.partition("/")[0]
            for name in self._location.names(f"{run_glob}/{_MARKER}")
        }
        folders = self._location.names(f"{run_glob}/source_date=*")
        return [
            folder for folder in folders if folder.partition("/")[0] in completed_runs
        ]

    def _read_lines(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return _parse_landing_lines(
                create_empty_df(self.spark, StructType.fromDDL(_LINES))
            )
        reader = self.spark.read.schema(_LINES).option("basePath", self._location.path)
        return _parse_landing_lines(
            reader.text([f"{self._location.path}/{folder}" for folder in folders])
        )

    def _store(
        self, files: DataFrame, run_id: str, lineage_columns: Sequence[str]
    ) -> None:
        if self.has_run(run_id):
            return
        if existing_folders := self._location.names(f"run={run_id}/source_date=*"):
            join_key = ["file_id", "object_key"]
            files = join_per_key(
                files,
                self._read_lines(existing_folders).select(join_key),
                join_key,
                "left_anti",
            )
        folder = self._run_folder(run_id)
        lines_df = files.select(_encode_landing_line(lineage_columns), *_PARTITIONS)
        lines_df.write.mode("append").partitionBy(*_PARTITIONS).text(folder.path)
        (folder / _MARKER).publish_text("")


def read_documents(
    spark: SparkSession, folder: str, source_dates: Iterable[date] | None = None
) -> DataFrame:
    """Read a raw zone that stores one envelope per file, at ``KIND/NAME/yyyy/MM/dd/*.json``.

    A numeric file name is used as the file id. Each file is read once, eagerly, and its text is
    materialised in the checkpoint folder for every later use of the result.
    ``RawZone.restore`` can compact the result so that later jobs avoid listing so many files.
    """
    day_globs = (
        {_ANY_DAY}
        if source_dates is None
        else {f"{day:%Y/%m/%d}" for day in source_dates}
    )
    root = Location(configure_session(spark), folder)
    folder_names = (
        name
        for day_glob in sorted(day_globs)
        for name in root.names(f"{_DOCUMENT_FOLDERS}/{day_glob}")
    )
    scanned_df = _scan_folders(spark, (root / name for name in folder_names))
    object_key = F.col("object_key")
    numeric_id = F.regexp_extract(object_key, r"/(-?\d+)\.json$", 1).try_cast("long")
    iso_date = F.array_join(F.slice(F.split(object_key, "/"), 3, 3), "-")
    return scanned_df.select(
        F.coalesce(numeric_id, F.xxhash64(object_key, "modificationTime")).alias(
            "file_id"
        ),
        object_key,
        iso_date.cast("date").alias("source_date"),
        F.col("modificationTime").alias("stored_at"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("body_text"),
    )


def _scan_folders(spark: SparkSession, folders: Iterable[Location]) -> DataFrame:
    """Materialise one row per JSON file in ``folders``. Empty files have only an ``object_key``."""
    scan_session = clone_session(spark, _SMALL_FILE_SETTINGS)
    scratch_path = create_scratch_folder(spark, "envelopes")

    def scan_group(group: Sequence[Location], group_index: int) -> str:
        reader = scan_session.read.format("binaryFile").option(
            "pathGlobFilter", "*.json"
        )
        documents_df = reader.load([folder.as_pattern() for folder in group])
        content_df = documents_df.select(
            _extract_object_key("_metadata.file_path"), "modificationTime", "content"
        )
        content_df = content_df.withColumn("is_listing", F.lit(False))
        listing_df = listed_files(documents_df).select(_extract_object_key("value"))
        listing_df = listing_df.withColumn("is_listing", F.lit(True))
        content_df.unionByName(listing_df, allowMissingColumns=True).write.parquet(
            f"{scratch_path}/{group_index}"
        )
        return f"{scratch_path}/{group_index}"

    with ThreadPoolExecutor(_SCANS_AT_ONCE) as pool:
        part_paths = list(
            pool.map(
                inheritable_thread_target(scan_session)(scan_group),
                _group_folders_for_scan(folders),
                count(),
            )
        )

    # Spark lists empty files but returns no rows for them. Add them so that they reach quarantine.
    scratch_reader = spark.read.schema(_SCANNED)
    file_status_df = (
        scratch_reader.parquet(*part_paths)
        .groupBy("object_key")
        .agg(F.every("is_listing").alias("is_empty"))
    )
    empty_files_df = file_status_df.filter("is_empty").select(
        "object_key", F.lit(False).alias("is_listing")
    )
    empty_files_df.write.parquet(f"{scratch_path}/empty")
    return scratch_reader.parquet(*part_paths, f"{scratch_path}/empty").filter(
        ~F.col("is_listing")
    )


def _extract_object_key(url_column: str) -> Column:
    """Extract a document's path relative to the raw zone from its URL."""
    encoded_path = F.replace(
        F.substring_index(url_column, "/", -6), F.lit("+"), F.lit("%2B")
    )
    return F.url_decode(encoded_path).alias("object_key")


def _group_folders_for_scan(folders: Iterable[Location]) -> Iterator[list[Location]]:
    """Yield groups of up to ``FILES_PER_SCAN`` files. A larger folder gets its own group."""
    group, group_file_count = [], 0
    for folder in folders:
        folder_file_count = folder.entry_count()
        if group and group_file_count + folder_file_count > FILES_PER_SCAN:
            yield group
            group, group_file_count = [], 0
        group.append(folder)
        group_file_count += folder_file_count
    if group:
        yield group


def _list_document_dates(root: Location) -> set[str]:
    """Return the ISO dates that have at least one envelope stored as an individual file."""
    days = set()
    for folder in root.names(f"{_DOCUMENT_FOLDERS}/{_ANY_DAY}"):
        day = "-".join(folder.split("/")[2:])
        if day not in days and (root / folder).names("*.json"):
            days.add(day)
    return days


def _encode_landing_line(lineage_columns: Sequence[str]) -> Column:
    """Serialise a file's landing header and body as a single line.

    Line breaks become tabs, which JSON treats the same: valid between values, invalid in strings.
    A body that does not start like a JSON object cannot take a member, so it follows the header.
    """
    header = F.struct(
        "file_id",
        "object_key",
        utc_text("stored_at").alias("stored_at"),
        *lineage_columns,
    )
    body = F.col("body_text")
    as_members = F.overlay(body, F.lit(","), 1)
    as_suffix = F.concat(F.lit("}"), body)
    encoded_body = F.when(body.rlike(r'^\{\s*"'), as_members).otherwise(as_suffix)
    line = F.concat(F.lit(_LANDING_PREFIX), F.to_json(header), encoded_body)
    for line_break in "\r\n":
        line = F.replace(line, F.lit(line_break), F.lit("\t"))
    return line


def _parse_landing_lines(lines_df: DataFrame) -> DataFrame:
    """Split each line into its landing header fields and the envelope body."""
    line, landing = F.col("value"), F.col("landing")
    separator_pos = F.length("header") + len(_LANDING_PREFIX) + 1
    opening_brace = F.when(
        F.substr(line, separator_pos, F.lit(1)) == ",", "{"
    ).otherwise("")
    return (
        lines_df.withColumn("header", F.regexp_extract(line, _LANDING_OBJECT, 1))
        .withColumn("landing", F.from_json("header", _LANDING))
        .select(
            "landing.file_id",
            "landing.object_key",
            "source_date",
            parse_utc(landing["stored_at"]).alias("stored_at"),
            F.concat(opening_brace, F.substr(line, separator_pos + 1)).alias(
                "body_text"
            ),
            "landing.fetch_id",
            "landing.page_no",
            F.col("run").alias(RUN_ID),
        )
    )
