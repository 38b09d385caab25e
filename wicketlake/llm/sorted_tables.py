"""Parquet tables bucketed and sorted by a hash key, so they can be joined without a shuffle."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wicketlake.functions.literals import sql_literal
from wicketlake.storage.folder import Folder

_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class SortedTable:
    spark: SparkSession
    location: str
    schema: str
    key: str
    buckets: int

    def read(self) -> DataFrame:
        """Read the table's current rows with a sort-merge join hint."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name).hint("merge")

    def append(self, df: DataFrame) -> None:
        """Append ``df``, writing one sorted file to each bucket that receives rows."""
        with self._in_catalog() as table_name:
            columns = self.spark.table(table_name).columns
            df.select(columns).repartition(self.buckets, self.key).write.insertInto(
                table_name
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the location as an external table and yield its name.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps the files.
        """
        table_name = f"sorted_{uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.buckets} BUCKETS "
            f"LOCATION {sql_literal(Folder(self.spark, self.location).path)}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def get_or_create_index_settings(
    spark: SparkSession, root: str, buckets: int | None, **extra_settings: int
) -> dict[str, int]:
    """Return the stored settings of the index at ``root``, saving the given ones if it is new.

    ``buckets`` defaults to the session's ``spark.sql.shuffle.partitions``.
    """
    folder = Folder(spark, root)
    if folder.read(_SETTINGS_FILE) is None:
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder.create(_SETTINGS_FILE, {"buckets": buckets, **extra_settings})
    return folder.read(_SETTINGS_FILE)
