"""Salted joins between rows and per-key aggregates, to spread skewed keys across tasks.

Each row gets one of 64 salts. The aggregate stores a bitmask of the salts present for its key and
is replicated only for those salts, so rare keys add no overhead. Adaptive query execution can
split the salted partitions further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    getbit,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

_NUM_SALTS = 64


def add_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    return df.withColumn("salt", pmod(F.hash(*hash_cols), lit(_NUM_SALTS)))


def collect_salts() -> Column:
    """Aggregate a group's salts into the ``salts`` bitmask required by ``salted_join``."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def salted_join(salted_df: DataFrame, agg_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join salted rows to their per-key aggregates."""
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    salts = when(
        bit_count("salts") == 1,
        array(F.round(log2(F.abs(col("salts").cast("double")))).cast("int")),
    ).otherwise(F.filter(all_salts, lambda salt: getbit("salts", salt) == 1))
    replicated_df = agg_df.withColumn("salt", explode(salts)).drop("salts")
    return salted_df.join(replicated_df, [join_key, "salt"]).drop("salt")


def assign_shards(df: DataFrame, key: str, hash_col: str, share_rows: int) -> DataFrame:
    """Add a shard ID, ``share``, that splits each key into shards of about ``share_rows`` rows.

    Unlike salts, the shard count scales with the key's row count: a rare key gets one shard and a
    hot key as many as it needs. Use this when the aggregate is too wide to replicate cheaply.
    """
    df = add_salt(df, hash_col)
    shard_counts = df.groupBy(key).agg(
        ceil(count("*") / share_rows).alias("share"), collect_salts()
    )
    shard_id = pmod(xxhash64(hash_col), col("share"))
    return salted_join(df, shard_counts, key).withColumn("share", shard_id)
