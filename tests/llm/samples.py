"""Small test corpora. All texts, addresses and credentials are synthetic."""

from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id="int64", text="str", lang="str", source="str", n_chars="int64"
        ).items()
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}.items()),
    "labels": pa.schema({"doc_id": "int64", "toxic": "int32"}.items()),
}

_FOOTER = "All rights are reserved by nobody at all"

EDGE_CASE_DOCS = [
    (900_001, None),
    (900_002, ""),
    (900_003, " \t\r\n\x0b\x0c"),
    (900_004, "?!"),
    (900_005, "one"),
    (900_006, "ONE"),
    (900_007, "İstanbul ΟΔΟΣ é ǅ ﬁn 😀 漢字 a b\u0085c\x1cd\x00e <|endoftext|>it's"),
    (900_008, f"the same row twice\n{_FOOTER}"),
    (900_008, f"the same row twice\n{_FOOTER}"),
    (900_009, f"one id, first text\r\n  {_FOOTER.upper()}\r\n"),
    (900_009, "one id, second text, 😀 ann@example.org"),
    (None, f"{_FOOTER}\nno id\n{_FOOTER}"),
    (None, "one"),
    (-(2**63), _FOOTER),
    (2**63 - 1, "the largest id"),
    (
        900_010,
        " ".join(f"word{n % 9973}" for n in range(40_000)) + " token=" + "c0ffee" * 6,
    ),
    (900_011, "a" * 100_000 + " " + "7" * 50_000),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, or from texts with their index as the id."""
    pairs = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    columns = [[doc_id for doc_id, _ in pairs], [text for _, text in pairs]]
    schema = pa.schema([("doc_id", "int64"), ("text", "str")])
    return spark.createDataFrame(pa.table(columns, schema=schema))


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def numeric_gradient(loss: Callable[[], float], values: np.ndarray) -> np.ndarray:
    gradient = np.zeros_like(values)
    base_loss = loss()
    epsilon = 1e-7
    for index in np.ndindex(values.shape):
        values[index] += epsilon
        gradient[index] = (loss() - base_loss) / epsilon
        values[index] -= epsilon
    return gradient
