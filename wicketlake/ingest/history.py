"""A lossless archive of the raw match history, with payloads deduplicated per match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    min_by,
    octet_length,
    sha2,
    struct,
)

from wicketlake.functions.payload import with_payload_fields
from wicketlake.models import documents
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.operators.preference import newest_first
from wicketlake.storage.table_group import TableGroup

_PAYLOAD_KEY = ["record_id", "payload_hash"]


class MatchArchive:
    """Stores distinct payloads in ``texts`` and one lineage row per loaded record in ``copies``."""

    def __init__(self, spark: SparkSession, root: str):
        self._tables = TableGroup(spark, root)

    def replace(self, raw_matches: DataFrame) -> None:
        """Replace the archive with ``raw_matches``, committing only if every row can be restored.

        Duplicate payloads are dropped during the scan to avoid shuffling them.
        """
        locations = {
            name: self._tables.new_location(name) for name in ("copies", "texts")
        }

        def write_and_reload(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(locations[name], compression="zstd")
            return df.sparkSession.read.schema(df.schema).parquet(locations[name])

        lineage = write_and_reload("copies", _select_lineage(raw_matches))
        latest_files = lineage.groupBy(*_PAYLOAD_KEY).agg(_latest_file_hash())
        distinct_payloads = documents.texts(
            raw_matches, latest_files.select(documents.match_id(), "file_hash")
        )
        record_id = col("match_id").alias("record_id")
        payloads = write_and_reload(
            "texts", distinct_payloads.select(record_id, _payload_hash(), "raw_payload")
        )

        restorable = lineage.join(
            payloads.select("record_id", _payload_hash()), _PAYLOAD_KEY
        )
        if not _has_same_rows(restorable, _select_lineage(raw_matches)):
            raise ValueError(
                f"The new archive in {self._tables.root} does not restore every row"
            )
        self._tables.commit({name: [location] for name, location in locations.items()})

    def restored(self) -> DataFrame:
        """Return all archived rows, including duplicates, in the schema the models expect."""
        df = left_join_lookup(self._read("copies"), self._read("texts"), _PAYLOAD_KEY)
        return df.select(
            "record_id", "source_file", "file_hash", "raw_payload", "loaded_at"
        )

    def versions(self) -> DataFrame:
        """Return each payload version with its size, load statistics and ``is_current`` flag."""
        payloads = with_payload_fields(
            self._read("texts"), "struct<meta: struct<revision: bigint>>"
        )
        payload_metadata = payloads.select(
            *_PAYLOAD_KEY,
            octet_length("raw_payload").cast("bigint").alias("payload_bytes"),
            col("meta.revision").alias("source_revision"),
        )
        load_stats = self._read("copies").groupBy(*_PAYLOAD_KEY)
        load_stats = load_stats.agg(
            count("*").alias("copies"),
            count_distinct("file_hash").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("loaded_at"),
            _latest_file_hash(),
        )
        versions = payload_metadata.join(load_stats, _PAYLOAD_KEY).withColumnRenamed(
            "record_id", "match_id"
        )
        current_hash = min_by("payload_hash", documents.copy_rank()).alias("current")
        return (
            left_join_lookup(
                versions, versions.groupBy("match_id").agg(current_hash), ["match_id"]
            )
            .withColumn("is_current", col("payload_hash") == col("current"))
            .withColumnRenamed("loaded_at", "last_loaded_at")
            .drop("source_revision", "file_hash", "current")
        )

    def _read(self, name: str) -> DataFrame:
        return self._tables.spark.read.parquet(*self._tables.locations(name))


def _payload_hash() -> Column:
    return sha2("raw_payload", 256).alias("payload_hash")


def _select_lineage(raw_matches: DataFrame) -> DataFrame:
    return raw_matches.select("record_id", _payload_hash(), *documents.LINEAGE)


def _latest_file_hash() -> Column:
    sort_key = struct(newest_first("loaded_at"), "file_hash")
    return min_by("file_hash", sort_key).alias("file_hash")


def _has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    signed_df = left_df.withColumn("sign", lit(1)).unionByName(
        right_df.withColumn("sign", lit(-1))
    )
    return (
        signed_df.groupBy(left_df.columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
        .isEmpty()
    )
