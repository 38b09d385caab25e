"""Check that compaction merges a raw table's data directories without changing its rows."""

import pytest

from tests.builders import landed_file, write_tables
from tests.comparing import assert_same_rows
from wicketlake.cli import main
from wicketlake.ingest.load import SKIPPED, RawStore
from wicketlake.ingest.queries import load_raw_files
from wicketlake.sources.tables import INGESTION_METADATA_TABLE
from wicketlake.storage.warehouse import Layer


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def load_files(*file_ids: int):
        files = [
            landed_file(file_id, "teams.csv", f"id\n{file_id}\n")
            for file_id in file_ids
        ]
        data_dir = write_tables(
            tmp_path / "-".join(map(str, file_ids)), landed_files=files
        )
        return load_raw_files(spark, data_dir, warehouse.folder(Layer.RAW))

    return load_files


def test_compaction_preserves_records_and_ingestion_metadata(spark, warehouse, deliver):
    for file_id in range(3):
        deliver(file_id)
    before = RawStore(spark, warehouse.folder(Layer.RAW))
    assert len(before.tables.locations("raw_teams")) == 3

    for skip in (1, 0):
        assert (
            main(["compact", "--warehouse", warehouse.root, "--skip", str(skip)]) == 0
        )

        after = RawStore(spark, warehouse.folder(Layer.RAW))
        for table in ("raw_teams", INGESTION_METADATA_TABLE):
            assert (
                after.tables.locations(table)[:-1]
                == before.tables.locations(table)[:skip]
            )
            assert_same_rows(after.table(table), before.table(table))
    assert {row.status for row in deliver(0, 1, 2).collect()} == {SKIPPED}
