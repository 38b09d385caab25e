"""Change detection and revision history for match payloads across loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    isnotnull,
    isnull,
    sha2,
    struct,
    unhex,
)

from wicketlake.functions.versions import payload_version
from wicketlake.models import balls, documents, intermediate, staging
from wicketlake.models.registry import Models
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.operators.preference import deduplicate_by_rank
from wicketlake.operators.sequences import Fold, aggregate_preceding_rows
from wicketlake.storage.scratch import materialize

_COPY = ["match_id", "file_hash"]
_TEXT = ["match_id", "text_hash"]


def silent_revisions(models: Models, by_headers: bool = False) -> DataFrame:
    """Return matches loaded with differing content, whether or not the revision number changed.

    ``by_headers`` returns the same rows but parses fewer payloads if the headers are materialized.
    """
    raw_matches = models["raw_matches"]
    differing_payloads = _find_differing_payloads(_hash_payloads(raw_matches))
    if by_headers:
        versions = _add_versions_within_revisions(
            raw_matches, differing_payloads, models["stg_match_headers"]
        )
    else:
        versions = _add_versions(raw_matches, differing_payloads)
    return (
        versions.groupBy("match_id")
        .agg(
            count_distinct("version").alias("distinct_payload_versions"),
            F.min("source_revision").alias("earliest_revision"),
            F.max("source_revision").alias("latest_revision"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("latest_loaded_at").alias("latest_loaded_at"),
        )
        .filter(col("distinct_payload_versions") > 1)
    )


def build_revision_history(models: Models) -> DataFrame:
    """Build the SCD Type 2 history of when each match version was current in the warehouse.

    A load starts a new period if its record outranks all earlier records and differs in content
    from the top-ranked one. Unchanged reloads and stale revisions therefore never start a period.
    """
    payload_hashes = materialize(
        _hash_payloads(models["raw_matches"]).distinct(), "fingerprints"
    )
    payloads = _add_versions(
        models["raw_matches"], _find_differing_payloads(payload_hashes)
    )
    versions = left_join_lookup(
        payload_hashes, payloads.select(*_TEXT, "version"), _TEXT
    ).select(*_COPY, "version")
    match_records = staging.matches(
        models["stg_match_headers"], models["team_renames"]
    ).select(
        "match_id",
        "loaded_at",
        "file_hash",
        "source_revision",
        "venue",
        intermediate.match_winner().alias("match_winner"),
    )
    rank = documents.copy_rank()
    loads = deduplicate_by_rank(match_records, ["match_id", "loaded_at"], rank).join(
        versions, _COPY, "left"
    )

    window_args = {"keys": ["match_id"], "order": ["loaded_at"]}
    top_ranked = Fold.least(struct(rank.alias("rank"), "version"))
    supersedes = (rank < col("shown.rank")) & (col("version") != col("shown.version"))
    period_starts = aggregate_preceding_rows(
        loads, **window_args, shown=top_ranked
    ).filter(isnull("shown") | supersedes)
    periods = aggregate_preceding_rows(
        period_starts.select(match_records.columns), **window_args, earlier=Fold.count()
    )

    period_ends = periods.select(
        "match_id",
        col("earlier").alias("period_number"),
        col("loaded_at").alias("valid_to"),
    )
    return (
        periods.withColumn("period_number", col("earlier") + 1)
        .join(
            period_ends.filter(col("period_number") > 0),
            ["match_id", "period_number"],
            "left",
        )
        .select(
            "match_id",
            col("period_number").cast("int"),
            col("loaded_at").alias("valid_from"),
            "valid_to",
            "file_hash",
            "source_revision",
            "venue",
            "match_winner",
        )
    )


def find_restatements(models: Models) -> DataFrame:
    """Return the changes in winner, runs, wickets and balls between consecutive match versions.

    ``is_unannounced`` is true if the revision number did not change. Deliveries are parsed only
    for the records that were current before or after a change.
    """
    was_changed = (col("period_number") > 1) | isnotnull("valid_to")
    periods = materialize(build_revision_history(models).filter(was_changed), "periods")
    payloads = documents.texts(models["raw_matches"], periods)
    metrics = {
        "runs": F.sum("total_runs"),
        "wickets": F.sum("team_wickets"),
        "balls": count("*"),
    }
    totals = (
        intermediate.regular_balls(balls.deliveries(payloads, models["team_renames"]))
        .groupBy(_COPY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    period_totals = materialize(
        periods.join(totals, _COPY, "left").fillna(0, list(metrics)), "restated"
    )
    is_next_period = [
        col("new.match_id") == col("old.match_id"),
        col("new.period_number") == col("old.period_number") + 1,
    ]
    return (
        period_totals.alias("new")
        .join(period_totals.alias("old"), is_next_period)
        .select(
            "new.match_id",
            col("new.valid_from").alias("restated_at"),
            equal_null("new.source_revision", "old.source_revision").alias(
                "is_unannounced"
            ),
            col("old.match_winner").alias("former_winner"),
            "new.match_winner",
            *(
                (col(f"new.{name}") - col(f"old.{name}")).alias(f"{name}_added")
                for name in metrics
            ),
        )
    )


def _hash_payloads(raw_matches: DataFrame) -> DataFrame:
    text_hash = unhex(sha2("raw_payload", 256)).alias("text_hash")
    return raw_matches.select(documents.match_id(), "file_hash", "loaded_at", text_hash)


def _find_differing_payloads(payload_hashes: DataFrame) -> DataFrame:
    """Return one record per distinct raw payload, for matches that have more than one.

    Hashing the raw text is much cheaper than comparing JSON values. It filters out most matches
    and deduplicates the rest, so each distinct payload is parsed once however often it was loaded.
    """
    payloads = payload_hashes.groupBy(_TEXT).agg(
        F.min("file_hash").alias("file_hash"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
    )
    payloads = materialize(payloads, "texts")
    with_counts = left_join_lookup(
        payloads, payloads.groupBy("match_id").count(), ["match_id"]
    )
    return materialize(
        with_counts.filter(col("count") > 1).drop("count"), "differing-texts"
    )


def _add_versions(raw_matches: DataFrame, differing_payloads: DataFrame) -> DataFrame:
    """Add each payload's ``version`` and ``source_revision``."""
    versions = documents.match_copies(
        documents.texts(raw_matches, differing_payloads).withColumnRenamed(
            "match_id", "record_id"
        )
    ).select(*_COPY, "source_revision", payload_version("raw_payload").alias("version"))
    return differing_payloads.join(versions, _COPY)


def _add_versions_within_revisions(
    raw_matches: DataFrame, differing_payloads: DataFrame, headers: DataFrame
) -> DataFrame:
    """Add versions, parsing only payloads that share a revision, as others cannot be duplicates."""
    payloads = differing_payloads.join(
        headers.select(*_COPY, "source_revision").distinct(), _COPY
    )
    revision_keys = ["match_id", "source_revision"]
    payloads = materialize(
        left_join_lookup(
            payloads, payloads.groupBy(revision_keys).count(), revision_keys
        ),
        "revised-texts",
    )
    content_versions = documents.texts(
        raw_matches, payloads.filter(col("count") > 1)
    ).select(*_COPY, payload_version("raw_payload").alias("content"))
    version = struct("source_revision", "content")
    return payloads.join(content_versions, _COPY, "left").withColumn("version", version)
