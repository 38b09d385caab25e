"""Check the generic operators against brute-force results on skewed and edge-case inputs."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.comparing import assert_same_rows
from tests.solvers import exact_strengths, reference_connected_components
from wicketlake.operators.bradley_terry import strengths
from wicketlake.operators.combine import merge_on_keys
from wicketlake.operators.components import connected_components
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.operators.sequences import Fold, aggregate_preceding_rows


@pytest.mark.parametrize("blocks", [1, 3, 40])
def test_running_aggregates_carry_across_partitions(
    spark, configure, monkeypatch, blocks
):
    monkeypatch.setattr("wicketlake.operators.sequences.MIN_HEAVY_ROWS", 0)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(blocks))
    rng = random.Random(1)
    rows = [
        (rng.choice("hhhhhhabcdef"), step, rng.randint(-9, 9)) for step in range(100)
    ]

    result_df = aggregate_preceding_rows(
        spark.createDataFrame(rows, "key string, step int, value bigint"),
        keys=["key"],
        order=["step"],
        count=Fold.count(),
        total=Fold.total("value"),
        least=Fold.least(col("value")),
        last=Fold.last_values("value", 4),
    )

    for row in result_df.collect():
        preceding = [
            value for key, step, value in rows if key == row.key and step < row.step
        ]
        assert row[3:] == (
            len(preceding),
            sum(preceding),
            min(preceding, default=None),
            preceding[-4:],
        )
    assert result_df.count() == len(rows)


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(100), 100)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(100, 170)),
        *((999, spoke) for spoke in range(200, 400)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(150)),
        (700, 700),
        (701, 702),
        (702, 701),
    ]

    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))

    roots = reference_connected_components(edges)
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_strengths_converge_for_unbeaten_teams_skewed_pairs_and_disconnected_groups(
    spark,
):
    wins = {
        ("a", "b"): 100_000,
        ("b", "a"): 900,
        ("b", "c"): 3,
        ("d", "e"): 40,
        ("e", "f"): 1,
    }
    matchups = {
        pair for winner, loser in wins for pair in [(winner, loser), (loser, winner)]
    }
    pairs_df = spark.createDataFrame(
        [(*pair, wins.get(pair, 0), wins.get(pair[::-1], 0)) for pair in matchups],
        "team string, opponent string, wins bigint, losses bigint",
    )

    actual = dict(
        strengths(pairs_df, prior_games=5, tolerance=0.001, max_passes=40).collect()
    )

    exact = exact_strengths(wins)
    assert actual.keys() == exact.keys()
    assert np.allclose(
        [actual[team] for team in exact], list(exact.values()), rtol=0.001, atol=0
    )


def test_lookup_join_splits_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 90_000, 1, 8).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")

    joined = left_join_lookup(df, df.groupBy("key").count(), ["key"])
    joined = joined.withColumn("task", spark_partition_id()).toPandas()

    assert joined["count"].value_counts().to_dict() == {1: 60_000, 30_000: 30_000}
    assert joined.task.value_counts().max() < 10_000


def test_merge_on_keys_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key string, x int")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key string, y int")

    assert_same_rows(
        merge_on_keys([left_df, right_df], ["key"]),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )
