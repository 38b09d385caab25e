"""Spark session configuration tuned for large, highly compressed JSON payloads."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_DEFAULTS = {
    # Match documents are about 30 KB each and compress about 15:1, so use smaller partitions and
    # batches than Spark's defaults.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Inferring a variant shredding schema for every file would double the cost of a load.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Corrections can arrive arbitrarily late, so streaming state is never evicted. Keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Duplicate keys are valid JSON. The last value is kept, matching from_json.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_CONFIG = {
    "spark.app.name": "wicketlake",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The models share most of their generated code, so cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DECODING_BATCH_BYTES = 2 << 20


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.config(map={**_STARTUP_CONFIG, **(overrides or {})})
    return with_job_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def with_job_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``JOB_DEFAULTS`` not already set by the cluster or the caller."""
    for key, value in JOB_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def decoding_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches to limit Python worker memory.

    A row may hold an entire file, and decoded objects are many times larger than the raw bytes.
    """
    previous_value = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(DECODING_BATCH_BYTES))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_value)
