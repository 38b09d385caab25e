"""Parse match documents and deduplicate them to the current copy of each match."""

from functools import cache
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    map_keys,
    pmod,
    struct,
)

from wicketlake.functions.payload import with_payload_fields
from wicketlake.functions.reuse import Columns, built_once
from wicketlake.operators.preference import (
    highest_first,
    newest_first,
    deduplicate_by_rank,
)
from wicketlake.storage.scratch import materialize

LINEAGE = ("source_file", "file_hash", "loaded_at")

_RESULT_FIELDS = """
    season: string,
    dates: array<string>,
    venue: string,
    teams: array<string>,
    event: struct<stage: string>,
    toss: struct<winner: string, decision: string>,
    outcome: struct<
        winner: string, eliminator: string, result: string, method: string,
        by: struct<runs: bigint, wickets: bigint>
    >
"""
RESULT_SHAPE = f"struct<{_RESULT_FIELDS}>"
INFO_SHAPE = f"struct<{_RESULT_FIELDS}, players: map<string, array<string>>>"

# Selected copies and their source files are each hashed into at most this many buckets.
_SLOTS = 2**22

TEXTS_PER_TASK = 2_000
_MOST_TEXTS_PER_TASK = 12_000
# A shuffle with more partitions than this buffers rows in memory before writing them.
_STREAMED_PARTITIONS = 200

# A header is small when compressed, but its rosters explode into about 20 rows to sort or group.
HEADERS_PER_TASK = 10_000


def match_copies(
    raw_matches: DataFrame,
    info_shape: str = INFO_SHAPE,
    innings_shape: str | None = None,
) -> DataFrame:
    """Parse the revision and ``info`` of every loaded copy, plus ``innings`` if given a schema."""
    innings_field = {"innings": innings_shape} if innings_shape else {}
    fields = {"meta": "struct<revision: bigint>", "info": info_shape} | innings_field
    schema = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
    return with_payload_fields(raw_matches, schema).select(
        *_match_copy_columns(), *innings_field
    )


def match_id() -> Column:
    """Return the record id as a non-nullable ``match_id`` column.

    With a nullable join key, each join would push its own null filter down to the raw table scan,
    and the branches of a query could no longer reuse that scan.
    """
    return coalesce("record_id", lit("")).alias("match_id")


@cache
def copy_rank() -> Column:
    """Rank by highest revision, then latest load, with file hash as a deterministic tiebreaker."""
    return struct(
        highest_first("source_revision").alias("revision"),
        newest_first("loaded_at").alias("age"),
        "file_hash",
    )


def current(copies: DataFrame) -> DataFrame:
    """Return each match's current copy. Downloads are cumulative, so most copies are superseded."""
    return deduplicate_by_rank(copies, ["match_id"], copy_rank())


def headers(copies: DataFrame) -> DataFrame:
    """Drop the raw payload, which accounts for nearly all of a copy's size."""
    return copies.drop("raw_payload")


def texts(raw_matches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the raw row for each of the ``chosen`` headers without parsing any payload.

    A bounded broadcast set of hash buckets prunes superseded payloads during the scan. With more
    matches than buckets, the file buckets still prune outdated downloads. An exact semi join then
    removes false positives.
    """
    join_keys = ["match_id", "file_hash"]
    buckets = [
        pmod(F.hash(*join_keys), lit(_SLOTS)),
        -1 - pmod(F.hash("file_hash"), lit(_SLOTS)),
    ]
    bucket_df = broadcast(
        chosen.select(explode(array(*buckets)).alias("slot")).distinct()
    )
    candidates = raw_matches.select(match_id(), *LINEAGE, "raw_payload")
    for bucket in buckets:
        candidates = candidates.join(bucket_df, bucket == col("slot"), "left_semi")
    candidates = repartition_documents(candidates, raw_matches.count(), *join_keys)
    return candidates.dropDuplicates(join_keys).join(chosen, join_keys, "left_semi")


def repartition_documents(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition up to ``count`` documents by ``keys`` to keep each task's sort small.

    Spark sizes tasks by compressed bytes, about 1/15 of the payload size. Grouping directly after
    a scan would therefore sort gigabytes in one task.
    """
    if count <= TEXTS_PER_TASK:
        return rows.repartition(*keys)
    num_partitions = max(
        min(ceil(count / TEXTS_PER_TASK), _STREAMED_PARTITIONS),
        ceil(count / _MOST_TEXTS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def current_lineups(raw_matches: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rosters in the ``chosen`` headers, bounding the matches per partition."""
    lineups = _select_lineups(chosen)
    num_partitions = _header_partition_count(raw_matches)
    return (
        lineups.repartition(num_partitions, "match_id")
        if num_partitions > 1
        else lineups
    )


def loaded_lineups(raw_matches: DataFrame, all_headers: DataFrame) -> DataFrame:
    """Return the rosters of every loaded copy, bounding the copies per partition.

    Range partitioning co-locates a team's matches, so each task emits few distinct players, while
    still splitting skewed teams. The rows are materialized first because sampling the range
    boundaries requires an extra pass.
    """
    lineups = _select_lineups(all_headers)
    num_partitions = _header_partition_count(raw_matches)
    if num_partitions == 1:
        return lineups
    team = get(map_keys("info.players"), 0)
    return materialize(lineups, "lineups").repartitionByRange(
        num_partitions, team, "match_id", "file_hash"
    )


def select_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming copies that outrank the existing copy or are for a new match (``is_new``)."""
    existing_ranks = existing.select("match_id", copy_rank().alias("stored_rank"))
    return (
        incoming.join(existing_ranks, "match_id", "left")
        .withColumn("is_new", isnull("stored_rank"))
        .filter(col("is_new") | (copy_rank() < col("stored_rank")))
        .drop("stored_rank")
    )


def _select_lineups(rows: DataFrame) -> DataFrame:
    return rows.select("match_id", *LINEAGE, struct("info.players").alias("info"))


def _header_partition_count(raw_matches: DataFrame) -> int:
    min_partitions = ceil(raw_matches.count() / HEADERS_PER_TASK)
    parallelism = raw_matches.sparkSession.sparkContext.defaultParallelism
    return max(min_partitions, parallelism) if min_partitions > 1 else 1


@built_once
def _match_copy_columns() -> Columns:
    revision = col("meta.revision").alias("source_revision")
    return (match_id(), revision, *LINEAGE, "raw_payload", "info")
