"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wicketlake.storage.folder import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder accessible to all executors and return its path.

    It is deleted when the application or the enclosing ``scratch_scope`` exits.
    """
    return _shared_folder(spark).temporary_child(purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once and read the result back from shared storage.

    This truncates lineage, survives executor loss, and gives the planner accurate size statistics
    for deciding whether to broadcast the result in later joins.
    """
    return MaterializedRows(rows, purpose).rows


class MaterializedRows:
    """A materialized DataFrame that can be freed early, e.g. once the next iteration is written."""

    def __init__(self, rows: DataFrame, purpose: str):
        spark = rows.sparkSession
        self._folder = _shared_folder(spark).temporary_child(purpose)
        location = f"{self._folder.path}/rows"
        rows.write.parquet(location)
        self.rows = spark.read.schema(rows.schema).parquet(location)

    def free(self) -> None:
        self._folder.remove()


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the data when the ``with`` block exits."""
    materialized = MaterializedRows(rows, "copy")
    try:
        yield materialized.rows
    finally:
        materialized.free()


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Like ``scratch_folder``, but delete the folder when the ``with`` block exits."""
    with _shared_folder(spark).working_child(purpose) as folder:
        yield folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, free all scratch space this thread allocated in the block, e.g. per micro-batch."""
    with working_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def _shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    path = _scope.get() or checkpoint_dir
    if not path and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, path or _local_temp_dir().name)


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="wicketlake-", ignore_cleanup_errors=True)
