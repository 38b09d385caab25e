"""Deterministic surrogate keys that are consistent across marts and builds."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

NULL_MARKER = "__null__"


@cache
def surrogate_key(*columns: str) -> Column:
    """Return the MD5 of the column values joined with ``-``, using ``NULL_MARKER`` for nulls."""
    parts = (coalesce(col(name).cast("string"), lit(NULL_MARKER)) for name in columns)
    return md5(concat_ws("-", *parts))
