"""Tests for directory sources, publishing to the raw zone and loading the raw tables."""

import hashlib
import json
import zipfile

import pytest
from pyspark.sql.functions import spark_partition_id, variant_get

from tests.builders import archive, day, downloaded, landed_file, match
from tests.comparing import assert_same_rows
from wicketlake.gate import QualityGateError
from wicketlake.ingest import load, publish, queries, validate
from wicketlake.ingest.load import RawStore
from wicketlake.sources import archives, downloads, records
from wicketlake.sources.file_access import Storage
from wicketlake.sources.tables import INGESTION_METADATA_TABLE


def test_infers_dataset_and_format_from_file_name(spark):
    cases = [
        ("matches_league_json.zip", "matches", "zip"),
        ("Deliveries_2024.JSON", "deliveries", "json"),
        ("teams.csv", "teams", "csv"),
        ("teams", "teams", ""),
        ("teams.csv.tmp", None, "tmp"),
        ("players_1.csv.tmp", "players", "tmp"),
        ("playersheet.csv", None, "csv"),
    ]
    files_df = downloaded(
        spark, *(landed_file(n, name, "x") for n, (name, _, _) in enumerate(cases))
    )

    assert_same_rows(files_df.select("file_name", "dataset", "file_format"), cases)


def test_directory_validation_reports_empty_and_missing_files(
    spark, warehouse, tmp_path
):
    source_dir = tmp_path / "new files"
    (source_dir / "monday").mkdir(parents=True)
    (source_dir / "monday" / "teams_é +1%.csv").write_text("id\n1\n")
    (source_dir / "players.json").write_text('[{"id": 1}]')
    (source_dir / "teams_no bytes.csv").touch()

    files_df = downloads.from_folder(
        spark, str(source_dir), expected=["players.json", "matches.zip"]
    )
    quality_gate = validate.report(warehouse, validate.check_files(files_df))

    assert_same_rows(
        quality_gate.report.select("file_name", "errors", "fetch_passed"),
        [
            ("teams_é +1%.csv", "", True),
            ("players.json", "", False),
            ("teams_no bytes.csv", "file is empty", False),
            ("matches.zip", "file does not exist", False),
        ],
    )
    with pytest.raises(QualityGateError, match="2 downloaded files"):
        quality_gate.require()


def test_each_reader_accepts_a_directory(spark, empty_dir, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        archive(("1.json", '{"id":1}'), ("README.txt", "x"))
    )
    (tmp_path / "broken.zip").write_text("not an archive")
    (tmp_path / "b.json").write_text('[{"id": 2}]')
    (tmp_path / "c.csv").write_text("id\n3\n")
    readers = (
        queries.read_archive_records,
        queries.read_json_records,
        queries.read_csv_records,
    )

    rows_per_reader = [
        read(spark, empty_dir, folder=str(tmp_path)).collect() for read in readers
    ]

    assert [[row.raw_payload for row in rows] for rows in rows_per_reader] == [
        ['{"id":1}'],
        ['{"id": 2}'],
        ['{"id":3}'],
    ]


def test_large_archive_is_decompressed_in_parallel_without_full_buffering(
    spark, configure, tmp_path
):
    content = archive(*((f"{index}.json", {"n": index}) for index in range(2500)))
    (tmp_path / "matches_été 1.zip").write_bytes(content)
    configure("spark.sql.sources.binaryFile.maxLength", "1000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    files_df = downloads.from_folder(spark, str(tmp_path), large_file_bytes=1000)
    members = (
        archives.members(files_df).withColumn("task", spark_partition_id()).collect()
    )

    assert sorted(json.loads(row.raw_payload)["n"] for row in members) == list(
        range(2500)
    )
    assert {row.file_hash for row in members} == {hashlib.sha256(content).hexdigest()}
    assert len({row.task for row in members}) == 8


@pytest.mark.parametrize(
    "compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
)
def test_single_byte_archive_corruption_is_detected_or_harmless(spark, compression):
    valid_zip = archive(
        ("1.json", '{"id": 1}'), ("2.json", '{"id": 2}'), compression=compression
    )
    # Deliberately corrupted for the test, one byte at a time.
    corrupt_zips = [
        valid_zip[:i] + bytes([byte ^ 0x81]) + valid_zip[i + 1 :]
        for i, byte in enumerate(valid_zip)
    ]
    files_df = downloaded(
        spark,
        *(landed_file(n, "a.zip", content) for n, content in enumerate(corrupt_zips)),
    )

    readable_df = files_df.join(
        records.find_unreadable_files(files_df, ["zip"]), "file_id", "left_anti"
    )
    payloads_df = records.read(readable_df, ["zip"]).select("raw_payload").distinct()

    assert_same_rows(payloads_df, [('{"id": 1}',), ('{"id": 2}',)])


def test_required_columns_are_configurable(spark):
    files_df = downloaded(spark, landed_file(1, "teams.csv", "name\nOwls\n"))

    validation_df = validate.check_files(
        files_df, {"teams": ["name", "town", "colours.home"]}
    )

    assert (
        validation_df.first().errors == "missing required columns: colours.home, town"
    )
    assert validate.check_files(files_df, {}).first().errors == ""


def test_republishing_overwrites_files_without_duplicating_manifest_entries(
    spark, tmp_path
):
    def make_files_df(first_content: str):
        return downloaded(
            spark,
            landed_file(1, "teams.csv", first_content, fetch_id=7),
            landed_file(2, "teams.csv", "id\n2\n", fetch_id=7),
            landed_file(3, "../../players.json", "[]", fetch_id=8),
            landed_file(4, "matches.zip", "cut off", fetch_id=8),
        )

    raw_zone = tmp_path / "zone d'été"
    publish.publish(make_files_df("id\n0\n"), str(raw_zone))
    publish.publish(make_files_df("\ufeffid\r\n1\r\n"), str(raw_zone))

    published_files = {
        str(path.relative_to(raw_zone)): path.read_bytes().decode()
        for path in raw_zone.rglob("*")
        if path.is_file() and publish.MANIFEST not in path.parts
    }
    assert published_files == {
        "7/1/teams.csv": "\ufeffid\r\n1\r\n",
        "7/2/teams.csv": "id\n2\n",
        "8/3/.._.._players.json": "[]",
    }
    manifest_df = publish.read_manifest(spark, str(raw_zone))
    assert_same_rows(
        manifest_df.select("file_id", "record_count"), [(1, 1), (2, 1), (3, 0)]
    )
    assert {row.stored_path for row in manifest_df.collect()} == set(published_files)


def test_load_aborts_if_file_changes_after_validation(spark, tmp_path):
    unchanged_file = landed_file(1, "teams.csv", "id\n1\n")
    validation_df = validate.check_files(
        downloaded(spark, unchanged_file, landed_file(2, "players.csv", "id\n2\n"))
    )
    files_df = downloaded(
        spark, unchanged_file, landed_file(2, "players.csv", "id\n3\n")
    )

    with pytest.raises(Exception, match="players.csv changed"):
        load.load(RawStore(spark, str(tmp_path)), files_df, validation_df)

    assert RawStore(spark, str(tmp_path)).table("raw_teams").isEmpty()


def test_load_appends_records_and_ingestion_metadata_idempotently(spark, tmp_path):
    files_df = downloaded(
        spark,
        landed_file(
            1,
            "matches.zip",
            archive(("1.json", match()), ("2.json", match(venue="Top"))),
        ),
        landed_file(2, "teams.csv", "id,name\n5,Owls\n", fetch_id=1),
        landed_file(3, "players.csv", "id\nheld back by its fetch\n"),
        landed_file(4, "umpires.csv", "id\n1\n", fetch_id=3),
    )
    validation_df = validate.check_files(files_df)

    first_load_df = load.load(RawStore(spark, str(tmp_path)), files_df, validation_df)
    second_load_df = load.load(RawStore(spark, str(tmp_path)), files_df, validation_df)

    status_columns = ("file_id", "status", "records_loaded")
    blocked_rows = [(3, "BLOCKED", 0), (4, "BLOCKED", 0)]
    assert_same_rows(
        first_load_df.select(*status_columns),
        [(1, "LOADED", 2), (2, "LOADED", 1), *blocked_rows],
    )
    assert_same_rows(
        second_load_df.select(*status_columns),
        [(1, "SKIPPED", 0), (2, "SKIPPED", 0), *blocked_rows],
    )

    store = RawStore(spark, str(tmp_path))
    venue = variant_get("payload", "$.info.venue", "string")
    assert_same_rows(
        store.parsed("raw_matches").select(
            "record_id", "source_file", "loaded_at", venue
        ),
        [
            ("1.json", "matches.zip", day(30.5), "Mill Lane"),
            ("2.json", "matches.zip", day(30.5), "Top"),
        ],
    )
    assert store.table("raw_teams").first().raw_payload == '{"id":5,"name":"Owls"}'
    assert store.table("raw_players").isEmpty()
    assert_same_rows(
        store.table(INGESTION_METADATA_TABLE).select(
            "dataset_name", "record_count", "load_status"
        ),
        [("matches", 2, "LOADED"), ("teams", 1, "LOADED")],
    )

    store.commit({"raw_teams": store.tables.locations("raw_matches")[0]})
    store.compact("raw_teams")
    assert (
        len(store.tables.locations("raw_teams")) == 1
        and store.table("raw_teams").count() == 3
    )


def test_bare_carriage_return_is_not_a_row_delimiter(spark):
    files_df = downloaded(
        spark, landed_file(1, "teams.csv", 'id,name\r\n1,a\rb\n2,"c\r\nd\r"\r\n')
    )

    assert_same_rows(
        records.read(files_df).select("raw_payload"),
        [(r'{"id":1,"name":"a\rb"}',), (r'{"id":2,"name":"c\r\nd\r"}',)],
    )


def test_storage_resolves_hadoop_uris_using_session_config(spark):
    # The endpoint, region and bucket are dummy values and are never contacted.
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "store.invalid")
    session.conf.set("fs.s3a.endpoint.region", "far-1")
    session.conf.set("fs.s3a.bucket.cricket.endpoint.region", "near-1")

    file_system, path = Storage.of(session).locate("s3a://cricket/new%20files/é.zip")

    assert (file_system.type_name, file_system.region) == ("s3", "near-1")
    assert path == "cricket/new files/é.zip"
    assert Storage.reaches("wasbs://box@name.invalid/a") and not Storage.reaches(
        "viewfs://all/a"
    )
