"""Detect content changes in JSON documents, ignoring formatting differences."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wicketlake.functions.json_values import digest, load_json
from wicketlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def payload_version(payload: Column | str) -> Column:
    """Return a content hash that is identical for equivalent JSON payloads.

    Key order, whitespace, escapes and number formatting are ignored. Invalid JSON is hashed as raw
    text. Serializing a variant back to JSON would be several times slower and would treat ``1e2``
    and ``100`` as different values.
    """
    return arrow_udf(_compute_versions, "binary")(payload)


def _compute_versions(payloads: pa.Array) -> pa.Array:
    return pa.array((_version(payload.as_py()) for payload in payloads), pa.binary())


def _version(text: str) -> bytes:
    try:
        return digest(load_json(text))
    except ValueError:
        return hashlib.sha256(b"not JSON: " + text.encode()).digest()
