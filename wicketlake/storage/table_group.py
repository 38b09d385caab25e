"""Atomic commits across multiple Parquet tables."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wicketlake.storage.folder import Folder


class ConcurrentChangeError(RuntimeError):
    """Another job committed first. Reopen the tables and retry."""


class TableGroup:
    """A versioned snapshot of a group of tables, each made up of immutable Parquet folders.

    A job writes new folders first and then adds a numbered commit record that lists them. Readers
    use the latest record, so uncommitted writes from an interrupted job stay invisible, and a
    restarted job needs only ``root`` to recover.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = Folder(spark, f"{root}/commits")
        latest_commit = self._commits.last(".json")
        self._record = (
            self._commits.read(latest_commit)
            if latest_commit
            else {"version": 0, "tables": {}}
        )

    @property
    def version(self) -> int:
        """The snapshot version, equal to the number of commits so far."""
        return self._record["version"]

    def locations(self, table: str) -> list[str]:
        """Return the table's committed folders, oldest first."""
        return self._record["tables"].get(table, [])

    def new_location(self, table: str) -> str:
        """Return a unique output path. Readers ignore it until it is committed."""
        return f"{self.root}/{table}/{self.version + 1:08d}-{uuid4().hex}"

    def read(self, table: str, schema: str) -> DataFrame:
        locations = self.locations(table)
        if not locations:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*locations)

    def commit(self, table_locations: Mapping[str, Sequence[str]]) -> None:
        """Atomically replace the folder lists of the given tables."""
        record = {
            "version": self.version + 1,
            "tables": {**self._record["tables"], **table_locations},
        }
        try:
            self._commits.create(f"{record['version']:08d}.json", record)
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.root} changed while this job ran"
            ) from error
        self._record = record
