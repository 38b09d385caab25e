"""Flat-map rows with a Python generator, for formats that Spark cannot split natively."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wicketlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_BYTES = 2 << 20


def expand(
    rows: DataFrame,
    input_cols: Sequence[str],
    generate: Callable[..., Iterable[dict]],
    output_ddl: str,
    batch_rows: int = 1000,
    also: Sequence[str] = (),
) -> DataFrame:
    """Replace ``input_cols`` with the rows ``generate`` yields for them, typed by ``output_ddl``.

    All other columns are copied to each generated row; those in ``also`` are passed to ``generate``
    as well. Output is streamed in Arrow batches bounded by row count and size, so the rows from
    one large input are never all in memory at once.
    """
    passthrough_fields = [
        field for field in rows.schema if field.name not in input_cols
    ]
    passthrough_cols = [field.name for field in passthrough_fields]
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def to_batch(
        source: pa.RecordBatch, indices: list[int], buffer: list[dict]
    ) -> pa.RecordBatch:
        columns = source.select(passthrough_cols).take(indices).columns
        columns += pa.RecordBatch.from_pylist(buffer, arrow_schema).columns
        return pa.RecordBatch.from_arrays(
            columns, passthrough_cols + arrow_schema.names
        )

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, buffer, buffered_size = [], [], 0
            for index, arguments in enumerate(
                zip(*(batch[name] for name in (*input_cols, *also)))
            ):
                for row in generate(*(argument.as_py() for argument in arguments)):
                    source_indices.append(index)
                    buffer.append(row)
                    buffered_size += _payload_size(row.values())
                    if len(buffer) == batch_rows or buffered_size > _BATCH_BYTES:
                        yield to_batch(batch, source_indices, buffer)
                        source_indices, buffer, buffered_size = [], [], 0
            if buffer:
                yield to_batch(batch, source_indices, buffer)

    return rows.mapInArrow(
        expand_batches, StructType(passthrough_fields + output_schema.fields)
    )


def _payload_size(values: Iterable) -> int:
    """Return the total length of all string and bytes values, including those in nested lists."""
    total = 0
    for value in values:
        if isinstance(value, (str, bytes)):
            total += len(value)
        elif isinstance(value, (list, tuple)):
            total += _payload_size(value)
    return total
