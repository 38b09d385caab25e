"""A layered warehouse of Parquet tables registered in the Spark catalog."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from functools import cached_property
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wicketlake.functions.literals import sql_literal
from wicketlake.storage.editions import current_edition_path, replace_edition
from wicketlake.storage.folder import Folder
from wicketlake.storage.scratch import scratch_folder

_DESCRIPTION = "_description.json"


class Layer(StrEnum):
    RAW = "raw"
    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    ANALYTICS = "analytics"
    AUDIT = "audit"


@dataclass(frozen=True)
class Warehouse:
    """Each layer is a folder under ``root`` and a catalog database called ``<name>_<layer>``."""

    spark: SparkSession
    root: str
    name: str = "cricket"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space to isolate trial runs from real data."""
        return cls(
            spark, scratch_folder(spark, "warehouse"), f"trial_{uuid4().hex[:12]}"
        )

    def folder(self, layer: Layer) -> str:
        """Return the layer's absolute path, as the catalog resolves relative paths differently."""
        return f"{self._absolute_root}/{layer}"

    def qualified(self, layer: Layer, table: str) -> str:
        return f"{self.name}_{layer}.{table}"

    def replace(
        self,
        layer: Layer,
        table: str,
        df: DataFrame,
        description: str = "",
        column_descriptions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table.

        A failed write leaves the existing table intact. The catalog entry is recreated only if the
        schema or descriptions change.
        """
        commented_df = _with_comments(df, column_descriptions or {})
        replace_edition(
            commented_df, f"{self.folder(layer)}/{table}", "parquet", compression="zstd"
        )
        # Column comments are stored in the Parquet footers; the table comment needs a sidecar file.
        Folder(self.spark, self._location(layer, table)).create(
            _DESCRIPTION, description
        )
        return self._enter(layer, table, commented_df.schema, description)

    def open(self, layer: Layer, table: str) -> DataFrame:
        """Read a stored table, registering it in the catalog if needed."""
        description = Folder(self.spark, self._location(layer, table)).read(
            _DESCRIPTION
        )
        return self._enter(
            layer, table, self.read(layer, table).schema, description or ""
        )

    def expose(
        self,
        layer: Layer,
        view: str,
        query: str,
        description: str,
        column_descriptions: Mapping[str, str],
    ) -> DataFrame:
        """Create or replace a view of ``query``, with comments, in the layer's database."""
        name = self.qualified(layer, view)
        columns_ddl = ", ".join(
            f"{column} COMMENT {sql_literal(column_descriptions[column])}"
            for column in self.spark.sql(query).columns
        )
        self._create_database(layer)
        comment = sql_literal(description)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) COMMENT {comment} AS {query}"
        )
        return self.spark.table(name)

    def read(self, layer: Layer, table: str) -> DataFrame:
        """Read a table by path, whether or not it is registered in the session's catalog."""
        return self.spark.read.parquet(self._location(layer, table))

    @cached_property
    def _absolute_root(self) -> str:
        return Folder(self.spark, self.root).path

    def _location(self, layer: Layer, table: str) -> str:
        return current_edition_path(f"{self.folder(layer)}/{table}")

    def _create_database(self, layer: Layer) -> None:
        location = sql_literal(self.folder(layer))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION {location}"
        )

    def _enter(
        self, layer: Layer, table: str, schema: StructType, description: str
    ) -> DataFrame:
        name = self.qualified(layer, table)
        catalog = self.spark.catalog
        location = self._location(layer, table)
        definition_hash = sha256(
            f"{location} {schema.json()} {description}".encode()
        ).hexdigest()
        self._create_database(layer)
        if catalog.tableExists(name):
            if (
                definition_hash
                in self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
            ):
                catalog.refreshTable(name)
                return self.spark.table(name)
            self.spark.sql(f"DROP TABLE {name}")
        return catalog.createTable(
            name, location, "parquet", schema, description, definition=definition_hash
        )


def _with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    return df.select(
        *(
            (
                col(name).alias(name, metadata={"comment": comments[name]})
                if name in comments
                else name
            )
            for name in df.columns
        )
    )
