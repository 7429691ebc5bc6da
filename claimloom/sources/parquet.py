"""Date-partitioned plain Parquet tables that any Parquet reader can load directly."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise
from claimloom.session import configure_session
from claimloom.sources.locations import Location, TemporaryFolder


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so joins with it are optimised away."""
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def append_and_count(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to ``path`` and return its row count, without evaluating it twice."""
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    observed_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return observation.get["rows"]


class DatePartitionedTable:
    """A Parquet table partitioned as ``<date column>=<date>/...``, storing each row exactly once.

    ``partition_by`` starts with the date column, and ``key`` identifies a row within its date.
    Write methods return the input row count. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        key: Sequence[str],
    ) -> None:
        self.spark = configure_session(spark)
        self._location = Location(spark, path)
        self.path = self._location.path
        # Keep history in a sibling folder so that even a recursive read finds no stale data.
        self._history = Location(spark, f"{self.path}_history")
        self._schema = schema
        self._partition_by = partition_by
        self._key = key
        self._date = partition_by[0]

    def dates(self) -> list[date]:
        """Return the dates of the existing partitions, oldest first."""
        names = self._location.names(f"{self._date}=*")
        return [date.fromisoformat(name.partition("=")[2]) for name in names]

    def file_names(self, dates: Iterable[date]) -> list[str]:
        """Return the sorted file paths for the given dates, relative to the table root."""
        days = ",".join(map(str, dates))
        subfolders = "*/" * (len(self._partition_by) - 1)
        return self._location.names(f"{self._date}={{{days}}}/{subfolders}*.parquet")

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the given dates (all by default), without listing files in other partitions."""
        existing_dates = set(self.dates())
        selected_dates = sorted(
            existing_dates if dates is None else existing_dates.intersection(dates)
        )
        if not selected_dates:
            return create_empty_df(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema).option("basePath", self.path)
        partition_paths = (f"{self.path}/{self._date}={day}" for day in selected_dates)
        return reader.parquet(*partition_paths).select(self._schema.names)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` with its current partitioning, without a shuffle."""
        return append_and_count(df, self.path, self._partition_by)

    def append_clustered(self, df: DataFrame) -> int:
        """Rebalance by the partition columns and append, so frequent loads create few files."""
        return self.append(df.hint("rebalance", *self._partition_by))

    def append_missing(self, df: DataFrame) -> int:
        """Append only the rows whose key is not stored yet, to complete an interrupted write."""
        if not self.dates():
            return self.append_clustered(df)
        df = materialise(df)
        counts_by_date = dict(df.groupBy(self._date).count().collect())
        key = [self._date, *self._key]
        self.append_clustered(
            join_per_key(df, self.read(counts_by_date).select(key), key, "left_anti")
        )
        return sum(counts_by_date.values())

    def replace_dates(self, df: DataFrame, dates: Iterable[date]) -> int:
        """Overwrite the partitions for ``dates`` with ``df``, leaving other partitions untouched.

        All rows are written before the first partition is swapped. The previous version of each
        partition is moved to ``<path>_history``, from where it can be restored.
        """
        temp_folder = TemporaryFolder(self.spark, self._history.path, "_draft")
        row_count = append_and_count(df, temp_folder.path, self._partition_by)
        change_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        for day in sorted(set(dates)):
            live_partition, new_partition = (
                parent / f"{self._date}={day}"
                for parent in (self._location, temp_folder)
            )
            if live_partition.exists():
                live_partition.publish_as(
                    self._history / f"{change_id}/{self._date}={day}"
                )
            if new_partition.exists():
                new_partition.publish_as(live_partition)
        temp_folder.discard()
        return row_count

    def obsolete_paths(self) -> list[str]:
        """Return the history folders of overwritten partitions, one per change, oldest first."""
        return [f"{self._history.path}/{name}" for name in self._history.names("[!_]*")]
