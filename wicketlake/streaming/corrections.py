"""Convert a stream of ranked upserts into a signed changelog.

Spark's state store holds the best-ranked row for each key. When a better row arrives, the old one
is retracted with ``sign`` -1 and the new one is emitted with +1, so downstream totals can be
maintained with simple sums. Each micro-batch reads state only for the keys it contains. A custom
stateful function is needed because Spark's built-in aggregates cannot emit the value they replace.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.streaming.runner import run_until_caught_up

register_pickle_by_value(__name__)

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Maps each key in a group to the [rank, row JSON] of its best-ranked row.
_BestRowsByKey = dict[str, list]


def build_signed_changelog(
    stream_df: DataFrame,
    keys: Sequence[str],
    rank: Column,
    values: Sequence[str],
    root: str,
    group: Sequence[Column | str] = (),
) -> DataFrame:
    """Append changes from ``stream_df`` to the changelog at ``root`` and return it as a stream.

    The lowest ``rank`` is kept for each key. The changelog has the ``values`` columns and ``sign``.
    Keys in the same ``group`` share one state entry, so a group must have a bounded number of keys.
    """

    def as_json(*columns: Column | str) -> Column:
        return to_json(struct(*columns), _JSON_OPTIONS)

    row_schema = stream_df.select(*values).schema
    changes_df = (
        stream_df.select(
            as_json(*(group or keys)), as_json(*keys), as_json(rank), as_json(*values)
        )
        .toDF("group", "key", "rank", "row")
        .mapInArrow(_deduplicate_batches, "group string, best string")
        .groupBy("group")
        .applyInPandasWithState(
            _update_group_state,
            "row string, sign int",
            "best string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(inline(array(from_json("row", row_schema, _JSON_OPTIONS))), "sign")
    )
    run_until_caught_up(
        changes_df.writeStream.format("parquet").option("path", f"{root}/log"), root
    )
    return stream_df.sparkSession.readStream.schema(changes_df.schema).parquet(
        f"{root}/log"
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by key, keeping the lowest rank, and emit one row per group."""
    parse_rank = json.JSONDecoder(
        object_hook=lambda fields: list(fields.values())
    ).decode
    for batch in batches:
        groups: dict[str, _BestRowsByKey] = defaultdict(dict)
        for group, key, rank, row in zip(*batch.to_pydict().values()):
            candidate = [parse_rank(rank), row]
            groups[group][key] = min(candidate, groups[group].get(key, candidate))
        if groups:
            yield pa.record_batch(
                {"group": [*groups], "best": [*map(json.dumps, groups.values())]}
            )


def _update_group_state(
    _: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous: _BestRowsByKey = json.loads(state.get[0]) if state.exists else {}
    best = dict(previous)
    for pdf in arrived:
        for candidates in map(json.loads, pdf["best"]):
            best |= {
                key: min(candidate, best.get(key, candidate))
                for key, candidate in candidates.items()
            }
    if changed_keys := [key for key in best if best[key] != previous.get(key)]:
        state.update((json.dumps(best),))
        retractions = [
            (previous[key][1], -1) for key in changed_keys if key in previous
        ]
        insertions = [(best[key][1], 1) for key in changed_keys]
        yield pd.DataFrame(retractions + insertions, columns=["row", "sign"])
