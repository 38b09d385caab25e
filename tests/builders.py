"""Builders for small test inputs. All teams, players and matches are fictional."""

import io
import json
import warnings
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wicketlake.models.registry import Models
from wicketlake.sources import downloads

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_RAW_SCHEMA = pa.schema(
    dict(
        record_id=_TEXT,
        source_file=_TEXT,
        file_hash=_TEXT,
        raw_payload=_TEXT,
        loaded_at=_TIME,
    )
)
ARROW_SCHEMAS = {
    "raw_matches": _RAW_SCHEMA,
    "raw_deliveries": _RAW_SCHEMA,
    "raw_players": _RAW_SCHEMA,
    "raw_teams": _RAW_SCHEMA,
    "ingestion_metadata": pa.schema(
        dict(
            file_hash=_TEXT,
            dataset_name=_TEXT,
            source_file=_TEXT,
            source_url=_TEXT,
            record_count=_NUMBER,
            loaded_at=_TIME,
            load_status=_TEXT,
        )
    ),
    "landed_files": pa.schema(
        dict(
            file_id=_NUMBER,
            fetch_id=_NUMBER,
            file_name=_TEXT,
            source_url=_TEXT,
            fetched_at=_TIME,
            content=pa.binary(),
        )
    ),
    "team_renames": pa.schema(dict(old_name=_TEXT, new_name=_TEXT)),
}


def day(offset: float) -> datetime:
    """Return the UTC timestamp ``offset`` days after 2025-06-01."""
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(days=offset)


def ball(
    runs: int = 0, batter: Any = "Ash", bowler: Any = "Birch", **fields: Any
) -> dict:
    extras = sum(fields.get("extras", {}).values())
    scored = {"batter": runs, "extras": extras, "total": runs + extras}
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": "Aspen",
        "runs": scored,
    } | fields


def innings(*balls: Any, team: Any = "Owls", **fields: Any) -> dict:
    return {"team": team, "overs": [{"over": 0, "deliveries": list(balls)}]} | fields


def match(*match_innings: Any, revision: Any = 1, **info: Any) -> dict:
    """Build a valid match won by the Owls. ``info`` overrides the defaults."""
    defaults = {
        "season": "2022",
        "dates": ["2022-04-01"],
        "venue": "Mill Lane",
        "teams": ["Owls", "Foxes"],
        "toss": {"winner": "Owls", "decision": "bat"},
        "outcome": {"winner": "Owls", "by": {"runs": 3}},
        "players": {"Owls": ["Ash", "Aspen"], "Foxes": ["Birch", "Beech"]},
    }
    return {
        "meta": {"revision": revision},
        "info": defaults | info,
        "innings": list(match_innings),
    }


def raw(
    record_id: str, payload: Any, loaded: float = 0, file_hash: str | None = None
) -> dict:
    """Build a raw row. The payload is serialized to JSON unless it is already a string."""
    return {
        "record_id": record_id,
        "source_file": "made_up.zip",
        "file_hash": file_hash or f"hash-{loaded}",
        "raw_payload": payload if isinstance(payload, str) else json.dumps(payload),
        "loaded_at": day(loaded),
    }


def as_bytes(content: Any) -> bytes:
    if isinstance(content, bytes):
        return content
    return (content if isinstance(content, str) else json.dumps(content)).encode()


def archive(
    *members: tuple[str, Any], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as writer:
        for name, content in members:
            writer.writestr(zipfile.ZipInfo(name), as_bytes(content), compression)
    return buffer.getvalue()


def landed_file(
    file_id: int, file_name: str, content: Any, fetch_id: int | None = None
) -> dict:
    return {
        "file_id": file_id,
        "fetch_id": file_id if fetch_id is None else fetch_id,
        "file_name": file_name,
        "source_url": None,
        "fetched_at": day(30.5),
        "content": None if content is None else as_bytes(content),
    }


def append_parquet_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table to simulate a new batch of data."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), part_path)


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in ARROW_SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]))


def make_models(spark: SparkSession, *matches: dict, **tables: list[dict]) -> Models:
    """Build models from ``matches`` (with ids m0, m1, ...) and any extra rows in ``tables``."""
    match_rows = [raw(f"m{i}", document) for i, document in enumerate(matches)]
    tables["raw_matches"] = match_rows + tables.get("raw_matches", [])
    return Models(lambda name: make_dataframe(spark, name, tables.get(name, [])))


def downloaded(spark: SparkSession, *files: dict) -> DataFrame:
    return downloads.from_table(make_dataframe(spark, "landed_files", list(files)))
