"""Reconcile raw tables with the ingestion ledger and profile the schema of their payloads."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from wicketlake.functions.json_values import Number, load_json
from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.operators.combine import union_by_name
from wicketlake.sources.tables import INGESTION_METADATA_TABLE, RAW_TABLES, TableSource

register_pickle_by_value(__name__)

# Objects keyed by team or person name. Their keys are profiled as "*".
NAME_KEYED_PATHS = ("$.info.players", "$.info.registry.people")

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    Number: "number",
    bool: "boolean",
    type(None): "null",
}


def union_raw_tables(source: TableSource) -> DataFrame:
    """Union the four raw tables, tagging each row with its ``dataset``."""
    return union_by_name(
        source(table).withColumn("dataset", lit(dataset))
        for dataset, table in RAW_TABLES.items()
    )


def reconcile_ledger(source: TableSource) -> DataFrame:
    """Compare ledger and raw table record counts for every file that appears in either."""
    join_keys = ["dataset", "file_hash"]
    raw_counts = (
        union_raw_tables(source).groupBy(join_keys).agg(F.count("*").alias("raw_rows"))
    )
    ledger_counts = source(INGESTION_METADATA_TABLE).select(
        col("dataset_name").alias("dataset"),
        "file_hash",
        col("record_count").alias("ledger_count"),
        lit(True).alias("is_recorded"),
    )
    status = (
        when(isnull("is_recorded"), "not_in_ledger")
        .when(col("ledger_count") == col("raw_rows"), "ok")
        .when(col("raw_rows") == 0, "no_rows")
        .otherwise("count_differs")
    )
    return (
        ledger_counts.join(raw_counts, join_keys, "full")
        .fillna(0, "raw_rows")
        .select(*join_keys, "ledger_count", "raw_rows", status.alias("status"))
    )


def profile_paths(raw_df: DataFrame) -> DataFrame:
    """Count occurrences and documents for each JSON path and type.

    Exploding every value into a row would copy each payload once per nesting level. Instead, each
    task pre-aggregates its own payloads, and only the partial counts are shuffled.
    """
    partial_counts = raw_df.select("raw_payload").mapInArrow(
        _count_paths_in_batches,
        "path string, json_type string, occurrences bigint, documents bigint",
    )
    return partial_counts.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents")
    )


def _count_paths_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, documents = Counter(), Counter()
        for payload, payload_count in Counter(batch["raw_payload"].to_pylist()).items():
            for path_and_type, count in _count_values(payload).items():
                occurrences[path_and_type] += count * payload_count
                documents[path_and_type] += payload_count
        rows = [
            {
                # JSON allows escaped unpaired surrogates, which cannot be encoded as UTF-8.
                "path": path.encode(errors="replace").decode(),
                "json_type": json_type,
                "occurrences": count,
                "documents": documents[path, json_type],
            }
            for (path, json_type), count in occurrences.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _count_values(payload: str) -> Counter:
    """Count a payload's values by path and type, processing all values at a path together."""
    try:
        stack = [("$", [load_json(payload)])]
    except ValueError:
        return Counter({("$", "invalid"): 1})
    counts = Counter()
    while stack:
        path, values = stack.pop()
        type_counts = Counter(map(type, values))
        for value_type, count in type_counts.items():
            counts[path, _JSON_TYPES[value_type]] += count
        if list in type_counts:
            stack.append(
                (
                    f"{path}[]",
                    list(
                        chain.from_iterable(_filter_by_type(list, values, type_counts))
                    ),
                )
            )
        if dict in type_counts:
            stack.extend(
                _group_by_child_path(path, _filter_by_type(dict, values, type_counts))
            )
    return counts


def _filter_by_type(value_type: type, values: list, type_counts: Counter) -> list:
    return (
        values
        if len(type_counts) == 1
        else [value for value in values if type(value) is value_type]
    )


def _group_by_child_path(path: str, objects: list[dict]) -> list[tuple[str, list]]:
    if path in NAME_KEYED_PATHS:
        return [(f"{path}.*", list(chain.from_iterable(map(dict.values, objects))))]
    values_by_key = defaultdict(list)
    for key, value in chain.from_iterable(map(dict.items, objects)):
        values_by_key[key].append(value)
    return [(f"{path}.{key}", values) for key, values in values_by_key.items()]
