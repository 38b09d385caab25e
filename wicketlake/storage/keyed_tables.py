"""Merge-on-read tables whose upsert cost scales with the size of the change, not the table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from wicketlake.storage.folder import Folder
from wicketlake.storage.table_group import TableGroup

_VERSION = "_version"
_BUCKET = "_bucket"
_BUCKETS = 4096


@dataclass(frozen=True)
class KeyedTableSpec:
    """Defines a table in which new rows replace all existing rows with the same keys.

    ``owner`` names a parent table. Upserting a key into the parent removes this table's existing
    rows for that key, even if no new rows replace them. This lets a correction delete child rows.
    """

    keys: tuple[str, ...]
    owner: str | None = None


class KeyedTables:
    """Keyed tables that commit together. Each consists of a base plus subsequent deltas.

    Reads exclude superseded rows with an anti join on the changed keys. Once there are more than
    ``max_changes`` deltas, the recent ones are compacted; ``compact`` merges all into the base.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, KeyedTableSpec],
        max_changes: int = 16,
    ):
        self.root = root
        self._spark = spark
        self._group = TableGroup(spark, root)
        self._tables = tables
        self._max_changes = max_changes
        self._staged: dict[str, str] = {}
        self._schemas: dict[str, StructType] = {}

    @property
    def exist(self) -> bool:
        return self._group.version > 0

    def read(self, table: str) -> DataFrame:
        return self._live_rows(table).drop(_VERSION, _BUCKET)

    def lookup(
        self, table: str, lookup_df: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return stored rows that match ``lookup_df`` on all keys, or on the key prefix ``on``.

        ``lookup_df`` must have the table's schema. Files are sorted by a hash bucket of the first
        key, so Parquet statistics let a small lookup skip most of a large table.
        """
        if not self.exist:
            return lookup_df.limit(0)
        on = on or self._tables[table].keys
        buckets = lookup_df.agg(collect_set(self._bucket(table))).first()[0] or ["NULL"]
        stored_df = self._live_rows(table).filter(
            f"{_BUCKET} IN ({', '.join(map(str, buckets))})"
        )
        keys_df = lookup_df.select(*on).distinct().alias("keys")
        matched_df = stored_df.alias("stored").join(
            keys_df, _key_join_conditions(on), "left_semi"
        )
        return matched_df.drop(_VERSION, _BUCKET)

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Stage ``df`` for the next commit and return it as read back from storage."""
        versioned_df = df.withColumns(
            {_VERSION: lit(self._group.version + 1), _BUCKET: self._bucket(table)}
        )
        self._staged[table] = self._write(table, versioned_df)
        return self._spark.read.schema(df.schema).parquet(self._staged[table])

    def commit(self) -> None:
        """Atomically commit the staged rows of all tables."""
        self._group.commit(
            {
                table: [*self._group.locations(table), self._staged[table]]
                for table in self._tables
            }
        )
        self._staged = {}
        commits = list(zip(*map(self._group.locations, self._tables)))
        if len(commits) - 1 > self._max_changes:
            # To limit write amplification, compact from the oldest commit that is no larger than
            # all later commits combined, falling back to the last two.
            sizes = [
                sum(Folder(self._spark, path).size() for path in paths)
                for paths in commits
            ]
            candidates = (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            )
            self._fold(first=next(candidates, len(sizes) - 2))

    def compact(self) -> None:
        """Rewrite each table as one folder without superseded rows, so that reads need no join."""
        self._fold(first=0)

    def _fold(self, first: int) -> None:
        compacted_paths = {
            table: self._write(table, self._live_rows(table, first))
            for table in self._tables
        }
        self._group.commit(
            {
                table: [*self._group.locations(table)[:first], compacted_paths[table]]
                for table in compacted_paths
            }
        )

    def _live_rows(self, table: str, first: int = 0) -> DataFrame:
        if not self.exist:
            raise LookupError(f"Nothing has been committed to {self.root}")
        spec = self._tables[table]
        df = self._read(table, first)
        if len(self._group.locations(table)) == 1:
            return df
        changes_by_key = self._read(spec.owner or table, first=1).groupBy(*spec.keys)
        latest_versions_df = changes_by_key.agg(F.max(_VERSION).alias("newest"))
        is_superseded = [
            *_key_join_conditions(spec.keys),
            col(_VERSION) < col("newest"),
        ]
        return df.alias("stored").join(
            latest_versions_df.alias("keys"), is_superseded, "left_anti"
        )

    def _read(self, table: str, first: int) -> DataFrame:
        reader = self._spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(*self._group.locations(table)[first:])

    def _write(self, table: str, df: DataFrame) -> str:
        self._schemas[table] = df.schema
        location = self._group.new_location(table)
        serves_lookups = self._tables[table].owner is None
        output_df = df.sortWithinPartitions(_BUCKET) if serves_lookups else df
        output_df.write.parquet(location, compression="zstd")
        return location

    def _bucket(self, table: str) -> Column:
        return pmod(F.hash(self._tables[table].keys[0]), lit(_BUCKETS))


def _key_join_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(f"stored.{key}").eqNullSafe(col(f"keys.{key}")) for key in keys]
