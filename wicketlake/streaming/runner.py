"""Run a streaming query over all data that has arrived since the last run with the same ``root``.

No watermark is set, so corrections are applied no matter how late they arrive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wicketlake.storage.keyed_tables import KeyedTableSpec, KeyedTables
from wicketlake.storage.scratch import scratch_scope


def process_available_batches(
    stream: DataFrame,
    root: str,
    batch_handler: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each micro-batch, then release the scratch space it used.

    Spark can replay the last batch after a restart, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_handler(batch_df)

    run_until_caught_up(
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch), root
    )


def upsert_aggregate(
    aggregate_df: DataFrame, root: str, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return that table.

    Each micro-batch writes only the updated rows, without reading the target table.
    """
    tables = KeyedTables(
        aggregate_df.sparkSession, root, {table_name: KeyedTableSpec(tuple(keys))}
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        tables.stage(table_name, updates_df)
        tables.commit()

    process_available_batches(aggregate_df, root, upsert_batch, output_mode="update")
    if not tables.exist:
        return aggregate_df.sparkSession.createDataFrame([], aggregate_df.schema)
    return tables.read(table_name)


def run_until_caught_up(writer: DataStreamWriter, root: str) -> None:
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{root}/checkpoint"
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
