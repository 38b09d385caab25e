from collections import Counter

from wicketlake.llm.salting import assign_shards


def test_only_hot_keys_are_salted_across_shards(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id div 30) AS key"
    )

    sharded_rows = assign_shards(skewed_df, "key", "id", share_rows=100).collect()

    assert sorted(row.id for row in sharded_rows) == list(range(30_000))
    shard_sizes = Counter((row.key, row.share) for row in sharded_rows)
    assert {shard for key, shard in shard_sizes if key == -1} == set(range(100))
    assert {shard for key, shard in shard_sizes if key != -1} == {0}
    assert max(shard_sizes.values()) < 150
