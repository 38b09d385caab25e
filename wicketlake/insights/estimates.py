"""Approximate summary statistics using sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from wicketlake.models.registry import Models
from wicketlake.reports.slicers import ALL, matches_with_totals

PERCENTILES = (25, 50, 75, 90, 99)


def estimate_season_distinct_counts(models: Models, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct batters, bowlers and pairings per season using HyperLogLog.

    The default sketch has a standard error of 0.8%. The grand total row has a null season and
    merges the per-season sketches, so the deliveries are scanned once.
    """
    distinct_keys = {
        "batters": ["batter"],
        "bowlers": ["bowler"],
        "pairings": ["batter", "bowler"],
    }
    pairing_counts = (
        models["fact_deliveries"].groupBy("match_id", "batter", "bowler").count()
    )
    sketches = (
        pairing_counts.join(
            models["fact_matches"].select("match_id", "season"), "match_id"
        )
        .groupBy("season")
        .agg(
            F.sum("count").alias("deliveries"),
            *(
                hll_sketch_agg(xxhash64(*columns), sketch_bits).alias(name)
                for name, columns in distinct_keys.items()
            ),
        )
    )
    # Ensure the grand total row exists even when there are no deliveries.
    zero_row = sketches.sparkSession.range(1).select(col("id").alias("deliveries"))
    return (
        sketches.withColumn(
            "season", explode(array_distinct(array("season", lit(None))))
        )
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("season")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def estimate_score_percentiles(models: Models, accuracy: int = 10_000) -> DataFrame:
    """Estimate match total percentiles per season, with a rank error of at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    season_stats = (
        matches_with_totals(models, ALL)
        .filter(isnotnull("total_runs"))
        .groupBy("season")
        .agg(
            count("*").alias("matches"),
            percentile_approx("total_runs", fractions, accuracy).alias("totals"),
        )
    )
    return season_stats.select(
        "season",
        "matches",
        *(
            col("totals")[index].alias(f"p{rank}")
            for index, rank in enumerate(PERCENTILES)
        ),
    )
