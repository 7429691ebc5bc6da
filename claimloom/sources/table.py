"""Parquet tables with atomic commits.

Plain Parquet folders have no transactions: an overwrite deletes the old data first, and an append
exposes partial loads. Here every change writes new files and then publishes a small commit file
that lists the active ones::

    <table>/_write=0000000002-5f1c09ab/...parquet
    <table>/_commits/0000000002.json

Readers only scan the files of the latest commit, so an interrupted job leaves the table unchanged.
Files are never deleted or modified in place. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise
from claimloom.session import configure_session
from claimloom.sources.locations import Location
from claimloom.sources.parquet import create_empty_df, append_and_count

_WRITE_COLUMN = "_write"

_log = logging.getLogger(__name__)


class LoadId(NamedTuple):
    """Idempotency key that ensures a write is applied only once, even if it is retried.

    A writer with a series of writes, such as a stream, numbers them with an increasing ``step``.
    """

    name: str
    step: int = 0


@dataclass(frozen=True)
class _DataFolder:
    """The output of one write. ``files`` lists the files still active after a partial rewrite."""

    name: str
    load: str | None
    files: Sequence[str] | None = None


@dataclass(frozen=True)
class _Commit:
    schema: StructType
    key: Sequence[str]
    version: int = 0
    folders: Sequence[_DataFolder] = ()
    loads: dict[str, dict[str, int]] = field(default_factory=dict)

    def has_applied(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None
            and self.loads.get(load_id.name, {}).get("step", -1) >= load_id.step
        )

    def to_json(self) -> str:
        folders = [asdict(folder) for folder in self.folders]
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue(), "folders": folders}
        )

    @classmethod
    def from_json(cls, text: str) -> "_Commit":
        record = json.loads(text)
        folders = [_DataFolder(**folder) for folder in record["folders"]]
        return cls(
            **record
            | {"schema": StructType.fromJson(record["schema"]), "folders": folders}
        )


class Table:
    """A versioned Parquet table. Write methods return the input row count.

    ``key`` and ``schema`` only apply to a new table; an existing table loads them from its latest
    commit. Upserts match on the key, which need not be unique. Input columns are aligned to the
    table schema by name and type, and a write may add new columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | None = None,
    ) -> None:
        self.spark = configure_session(spark)
        self._location = Location(spark, path)
        self._known = _Commit(schema or StructType(), key)

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if the table does not exist yet."""
        return self._head().version

    def has_applied(self, load_id: LoadId) -> bool:
        """Return whether this step of the load, or a later one, has been committed."""
        return self._head().has_applied(load_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        head = self._head()
        return self._scan(head, head.folders)

    def read_matching(self, df: DataFrame) -> DataFrame:
        """Read the rows whose key is in ``df``. Only keys are read from non-matching files."""
        head = self._head()
        matched_folders, matched_keys_df = self._holding(
            head, df.select(*head.key).distinct()
        )
        return join_per_key(
            self._scan(head, matched_folders), matched_keys_df, head.key, "left_semi"
        )

    def read_load(self, load_name: str) -> DataFrame:
        """Read the rows added by the named load. Only valid for append-only tables."""
        head = self._head()
        return self._scan(
            head, [folder for folder in head.folders if folder.load == load_name]
        )

    def overwrite(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Replace all rows. ``df`` may be derived from this table."""
        return self._commit(df, load_id, lambda head, new_folders: [])

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> int:
        """Append ``df``, leaving existing rows untouched."""
        return self._commit(df, load_id, lambda head, new_folders: head.folders)

    def upsert(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        replacing: DataFrame | None = None,
    ) -> int:
        """Insert ``df`` and delete existing rows whose key is in ``replacing`` (default: ``df``).

        A scan of the key columns finds the files with matching rows, and only those are rewritten.
        """
        if not self._head().key:
            raise ValueError(f"{self._location.path} has no key to upsert on.")

        def delete_matching_rows(
            head: _Commit, new_folders: Sequence[_DataFolder]
        ) -> list[_DataFolder]:
            key_source_df = (
                self._scan(head, new_folders) if replacing is None else replacing
            )
            return self._without(head, key_source_df.select(*head.key).distinct())

        return self._commit(df, load_id, delete_matching_rows)

    def obsolete_paths(self) -> list[str]:
        """List replaced files and folders and uncommitted writes, for retention rules to expire."""
        head, obsolete = self._head(), []
        active_files = {folder.name: folder.files for folder in head.folders}
        for name in self._location.names(f"{_WRITE_COLUMN}=*"):
            if active_files.get(name):
                replaced_files = set(self._files(_DataFolder(name, None))) - set(
                    active_files[name]
                )
                obsolete += [f"{name}/{file}" for file in sorted(replaced_files)]
            # A write with a higher version than the latest commit may still be in progress.
            elif (
                name not in active_files
                and name < f"{_WRITE_COLUMN}={head.version + 1:010d}"
            ):
                obsolete.append(name)
        return [f"{self._location.path}/{name}" for name in obsolete]

    def _commit_file(self, version: int) -> Location:
        return self._location / f"_commits/{version:010d}.json"

    def _head(self) -> _Commit:
        """Find the latest commit by exponential search, which relies on versions having no gaps."""

        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        cached_version, offset = self._known.version, 1
        while not is_missing(cached_version + offset):
            offset *= 2
        if offset > 1:
            search_range = range(
                cached_version + offset // 2 + 1, cached_version + offset
            )
            latest_version = (
                cached_version
                + offset // 2
                + bisect_left(search_range, True, key=is_missing)
            )
            self._known = _Commit.from_json(
                self._commit_file(latest_version).read_text()
            )
        return self._known

    def _files(self, folder: _DataFolder) -> Sequence[str]:
        return folder.files or (self._location / folder.name).names("*.parquet")

    def _scan(self, head: _Commit, folders: Iterable[_DataFolder]) -> DataFrame:
        if not head.schema:
            raise FileNotFoundError(f"There is no table at {self._location.path}.")
        paths = [
            f"{self._location.path}/{folder.name}/{file}"
            for folder in folders
            for file in folder.files or [""]
        ]
        if not paths:
            return create_empty_df(self.spark, head.schema)
        return self.spark.read.schema(head.schema).parquet(*paths)

    def _holding(
        self, head: _Commit, keys_df: DataFrame
    ) -> tuple[list[_DataFolder], DataFrame]:
        """Return the files containing any key in ``keys_df``, by folder, and the matched keys.

        Filtering the files by the matched keys avoids recomputing ``keys_df``, and there are far
        fewer of them when a batch is mostly new.
        """
        if not head.folders:
            return [], keys_df.limit(0)
        stored_keys_df = self._scan(head, head.folders).select(
            *head.key, "_metadata.file_path"
        )
        # Rebalance by file, otherwise every task would report nearly all file paths.
        matches_df = join_per_key(stored_keys_df, keys_df, head.key, "left_semi").hint(
            "rebalance", "file_path"
        )
        observation = Observation()
        matches_df = matches_df.observe(
            observation, F.collect_set("file_path").alias("paths")
        )
        matched_keys_df = materialise(matches_df.select(*head.key)).distinct()
        files_by_folder: dict[str, list[str]] = {}
        for path in observation.get["paths"]:
            *_, folder, file = unquote(path).split("/")
            files_by_folder.setdefault(folder, []).append(file)
        return [
            _DataFolder(folder, None, names)
            for folder, names in files_by_folder.items()
        ], matched_keys_df

    def _without(self, head: _Commit, keys_df: DataFrame) -> list[_DataFolder]:
        """Rewrite affected files without the keys in ``keys_df`` and return the active folders."""
        matched_folders, matched_keys_df = self._holding(head, keys_df)
        if not matched_folders:
            return list(head.folders)
        retained_df = join_per_key(
            self._scan(head, matched_folders), matched_keys_df, head.key, "left_anti"
        )
        active_folders, _ = self._write(head, retained_df, None)
        rewritten_files = {folder.name: set(folder.files) for folder in matched_folders}
        for folder in head.folders:
            if folder.name not in rewritten_files:
                active_folders.append(folder)
            elif unchanged_files := sorted(
                set(self._files(folder)) - rewritten_files[folder.name]
            ):
                active_folders.append(replace(folder, files=unchanged_files))
        return active_folders

    def _write(
        self, head: _Commit, df: DataFrame, load_name: str | None
    ) -> tuple[list[_DataFolder], int]:
        folder_name = f"{_WRITE_COLUMN}={head.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        row_count = append_and_count(df, f"{self._location.path}/{folder_name}")
        return [_DataFolder(folder_name, load_name)] if row_count else [], row_count

    def _commit(
        self,
        df: DataFrame,
        load_id: LoadId | None,
        get_retained_folders: Callable[
            [_Commit, Sequence[_DataFolder]], Sequence[_DataFolder]
        ],
    ) -> int:
        head = self._head()
        if head.has_applied(load_id):
            _log.info("%s already holds %s", self._location.path, load_id)
            return head.loads[load_id.name]["rows"]
        df, schema = _align_to_schema(df, head.schema)
        head = replace(head, schema=schema)
        new_folders, row_count = self._write(head, df, load_id and load_id.name)
        commit = replace(
            head,
            version=head.version + 1,
            folders=[*get_retained_folders(head, new_folders), *new_folders],
            loads=head.loads
            | (
                {load_id.name: {"step": load_id.step, "rows": row_count}}
                if load_id
                else {}
            ),
        )
        self._commit_file(commit.version).publish_text(commit.to_json())
        _log.info(
            "%s took %d rows as version %d",
            self._location.path,
            row_count,
            commit.version,
        )
        return row_count


def _align_to_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, StructType]:
    """Return ``df`` cast to the table's types, and the table schema with new columns appended.

    Parquet columns are resolved by name, so order does not matter and missing ones read as null.
    """
    table_types = {column.name: column.dataType for column in schema}
    input_schema = df.schema.toNullable()
    new_columns = [column for column in input_schema if column.name not in table_types]
    casts = {
        column.name: F.col(column.name).cast(table_types[column.name])
        for column in input_schema
        if table_types.get(column.name, column.dataType) != column.dataType
    }
    return df.withColumns(casts), StructType([*schema, *new_columns])
