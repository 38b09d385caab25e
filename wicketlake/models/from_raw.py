"""Build models directly from a directory of input tables, without a prebuilt warehouse.

All functions produce the same rows. They differ in how they avoid redundant scans and parsing of
the match documents for a given type of query.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketlake.models import balls, documents
from wicketlake.models.intermediate import SCORING_COLUMNS
from wicketlake.models.registry import Models
from wicketlake.sources.tables import read_table
from wicketlake.storage.scratch import materialize


def match_models(spark: SparkSession, data_dir: str) -> Models:
    """Build models for queries that need no ball data. Scans once and shuffles only headers."""
    return Models(cache(partial(read_table, spark, data_dir)))


def result_models(spark: SparkSession, data_dir: str) -> Models:
    """Build models for queries that need neither ball data nor rosters (the bulk of a header)."""
    models = match_models(spark, data_dir)
    copies = documents.match_copies(models["raw_matches"], documents.RESULT_SHAPE)
    return models.using(match_copies=copies)


def total_models(spark: SparkSession, data_dir: str) -> Models:
    """Build models for queries over results and match totals, without rosters.

    Every copy is aggregated during a single scan, so no payloads or balls are sorted or shuffled.
    """
    models = match_models(spark, data_dir)
    schemas = (documents.RESULT_SHAPE, balls.TOTALS_SCHEMA)
    copies = documents.headers(documents.match_copies(models["raw_matches"], *schemas))
    current = documents.current(copies.withColumn("innings", balls.document_totals()))
    totals = current.select("match_id", "innings.*").filter("deliveries > 0")
    return models.using(current_headers=current.drop("innings"), match_totals=totals)


def ball_models(spark: SparkSession, data_dir: str) -> Models:
    """Build models for queries over all balls. Headers and balls share one scan and one shuffle.

    If a match has more copies than one task should hold, deduplication runs on the headers
    instead, and a second scan fetches only the current payloads.
    """
    models = match_models(spark, data_dir)
    copy_counts = models["raw_matches"].groupBy("record_id").count()
    total_copies, max_copies = (
        copy_counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    if max_copies > documents.TEXTS_PER_TASK:
        headers = models.keeping("current_headers")["current_headers"]
        payloads = models["current_documents"].select(
            "match_id", "file_hash", "raw_payload"
        )
        current = headers.join(payloads.hint("merge"), ["match_id", "file_hash"])
        return models.using(
            current_documents=current.select(models["match_copies"].columns)
        )
    current = documents.current(
        documents.repartition_documents(
            models["match_copies"], total_copies, "match_id"
        )
    )
    return models.using(
        current_documents=current, current_headers=documents.headers(current)
    )


def header_models(spark: SparkSession, data_dir: str) -> Models:
    """Build models for queries that reuse the headers or use them to filter which balls to read.

    The headers are materialized up front. A second scan fetches only the required payloads.
    """
    return match_models(spark, data_dir).keeping("stg_match_headers")


def scoring_models(
    spark: SparkSession,
    data_dir: str,
    select_matches: Callable[[Models], DataFrame] | None = None,
) -> Models:
    """Build models for queries that run several aggregations over all balls.

    The balls are also materialized up front, limited to the columns needed for totals and to the
    matches returned by ``select_matches``, if given.
    """
    models = header_models(spark, data_dir)
    name = "int_match_deliveries"
    deliveries = (
        models.of_matches(name, select_matches(models))
        if select_matches
        else models[name]
    )
    scoring_df = materialize(deliveries.select(*SCORING_COLUMNS), "scored-balls")
    return models.using(int_match_deliveries=scoring_df, fact_deliveries=scoring_df)
