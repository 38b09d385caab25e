"""Source freshness checks for raw tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, unix_micros, when

from wicketlake.models.registry import Models

_MICROSECONDS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class Freshness:
    """Thresholds for a table's age at ``as_of``. Optional feeds have no policy by default."""

    as_of: datetime
    warn_after_hours: float = 24
    error_after_hours: float = 72
    table: str = "raw_matches"

    def check(self, models: Models) -> DataFrame:
        """Return one row with the table's age and status, which is ``error`` if never loaded."""
        age_micros = unix_micros(lit(self.as_of)) - unix_micros(F.max("loaded_at"))
        status = (
            when(
                isnull("age_hours") | (col("age_hours") > self.error_after_hours),
                "error",
            )
            .when(col("age_hours") > self.warn_after_hours, "warn")
            .otherwise("pass")
        )
        latest_load = models[self.table].agg(
            lit(self.table).alias("table_name"),
            F.max("loaded_at").alias("latest_loaded_at"),
            (age_micros / _MICROSECONDS_PER_HOUR).alias("age_hours"),
        )
        return latest_load.withColumn("status", status)

    def failures(self, models: Models) -> DataFrame:
        return self.check(models).filter(col("status") != "pass")
