"""Overwrite a dataset while preserving the existing data if the write fails.

The data is stored as the only partition of its parent folder. Spark stages a dynamic partition
overwrite and swaps it in only when the job commits.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from wicketlake.storage.folder import Folder

_EDITION = "edition"


def current_edition_path(base_path: str) -> str:
    return f"{base_path}/{_EDITION}=current"


def replace_edition(
    df: DataFrame, base_path: str, file_format: str, **options: str
) -> None:
    location = current_edition_path(base_path)
    if not Folder(df.sparkSession, location).exists():
        df.write.save(location, file_format, **options)
        return
    write_metrics = Observation()
    (
        df.observe(write_metrics, count(lit(1)).alias("rows"))
        .withColumn(_EDITION, lit("current"))
        .write.options(partitionOverwriteMode="dynamic", **options)
        .save(base_path, file_format, mode="overwrite", partitionBy=_EDITION)
    )
    if not write_metrics.get.get("rows"):
        # An empty DataFrame produces no partition to swap in, so overwrite it explicitly.
        df.limit(0).write.save(location, file_format, mode="overwrite")
