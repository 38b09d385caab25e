"""Check that invalid JSON is rejected and valid JSON is never dropped due to size or nesting depth.

The malformed and oversized payloads here are synthetic.
"""

import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from tests.builders import (
    archive,
    downloaded,
    landed_file,
    match,
    make_models,
    raw,
    write_tables,
)
from tests.comparing import assert_same_rows
from wicketlake.functions.json_values import digest, load_json
from wicketlake.functions.strict_json import is_json
from wicketlake.ingest import publish, queries, validate
from wicketlake.ingest.load import RawStore
from wicketlake.sources import archives, downloads, json_files, records
from wicketlake.streaming import loads
from wicketlake.streaming.queries import stream_file_load

OVERSIZED_VALUES = {
    "long text": f'"{"x" * 21_000_000}"',
    "deep lists": "[" * 20_000 + "]" * 20_000,
    "deep objects": '{"a":' * 990 + "1" + "}" * 990,
    "long number": "7" * 5000,
    "long key": f'{{"{"k" * 60_000}": 1}}',
}
JSON_FRAGMENTS = [
    *'{}[],:" ',
    '"a"',
    '"a":',
    '"values":',
    '"skipped":',
    '{"id":1}',
    "[1]",
    "null",
]
JSON_FRAGMENTS += ["1", "-", "0", ".5", "e1", "true", "NaN", "\\", "\t", "'"]


def is_valid(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def generate_fuzzed_texts() -> list[str]:
    rng = random.Random(5)
    valid_texts = [
        '{"id":1,"tags":["a",{"b":null}]}',
        '[{"id":1},2.5e3]',
        '"text"',
        "12",
        "null",
    ]
    texts = [
        '{"id":1},"name":"x"',
        '[1],"more":[2]',
        '1],"values":[2',
        '1,"skipped":2',
        "1,2",
        "",
    ]
    for _ in range(4000):
        text = rng.choice(valid_texts)
        noise = "".join(rng.choices(JSON_FRAGMENTS, k=rng.randint(0, 3)))
        pos = rng.choice([len(text), rng.randint(0, len(text))])
        texts.append(
            text[:pos] + noise + rng.choice(["", text[pos:], rng.choice(valid_texts)])
        )
    return sorted(set(texts))


def test_is_json_matches_python_parser(spark):
    texts = generate_fuzzed_texts()
    df = spark.createDataFrame([(text,) for text in texts], "text string")

    assert_same_rows(
        df.select("text", is_json(df.text)), [(t, is_valid(t)) for t in texts]
    )


def test_chunked_validation_matches_python_parser(spark, monkeypatch):
    monkeypatch.setattr(json_files, "_PIECE_CHARACTERS", 3)
    texts = generate_fuzzed_texts()
    files_df = downloaded(
        spark, *(landed_file(n, "a.json", text) for n, text in enumerate(texts))
    )

    unreadable_df = records.find_unreadable_files(files_df, ["json"]).select("file_id")

    assert_same_rows(
        unreadable_df, [(n,) for n, text in enumerate(texts) if not is_valid(text)]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.sampled_from(generate_fuzzed_texts()))
def test_fallback_parser_matches_default_parser(text):
    oversized_json = f"[{OVERSIZED_VALUES['long number']},{text}]"
    regular_json = f"[7,{text}]"

    if is_valid(regular_json):
        assert digest(load_json(oversized_json)[1:]) == digest(
            load_json(regular_json)[1:]
        )
    else:
        with pytest.raises(ValueError):
            load_json(oversized_json)


def test_digest_of_oversized_values_ignores_formatting():
    def digest_nested(inner_json: str) -> bytes:
        return digest(load_json("[" * 20_000 + inner_json + "]" * 20_000))

    assert (
        digest_nested('{"a": 0.50, "b": []}')
        == digest_nested('{"b":[],"a":5e-1}')
        != digest_nested('{"a": 0.5}')
    )
    for zeros in (1200, 4299, 4300, 9000):
        assert digest(load_json("1" + "0" * zeros)) == digest(
            load_json(f"10.0e{zeros - 1}")
        )


def test_files_with_trailing_data_are_rejected_and_valid_files_load(
    spark, tmp_path, warehouse
):
    files = [
        landed_file(1, "teams_1.json", '{"id":1},"name":"x"'),
        landed_file(2, "teams_2.json", '[{"id":1}],"more":[{"id":2}]'),
        landed_file(3, "matches.zip", archive(("1.json", '{"innings":[]},"info":{}'))),
        landed_file(4, "teams_4.json", '[{"id":4}]'),
    ]
    data_dir = write_tables(tmp_path / "tables", landed_files=files)
    invalid_ids = [(1,), (2,), (3,)]
    zone_dir = f"{tmp_path}/zone"
    store_dir = f"{tmp_path}/raw"

    def get_file_ids(job, condition: str, **options):
        return job(spark, data_dir, **options).filter(condition).select("file_id")

    assert_same_rows(get_file_ids(queries.unreadable_files, "true"), invalid_ids)
    # Publishing checks only an archive's member list, not the members' contents.
    assert_same_rows(
        get_file_ids(queries.publish_raw_zone, "published", root=zone_dir), [(3,), (4,)]
    )
    assert_same_rows(
        get_file_ids(queries.validate_raw_files, "errors <> ''", into=warehouse),
        invalid_ids,
    )
    assert_same_rows(
        get_file_ids(queries.load_raw_files, "status = 'LOADED'", root=store_dir),
        [(4,)],
    )
    assert_same_rows(
        get_file_ids(queries.read_json_records, "true", into=warehouse), [(4,)]
    )
    assert stream_file_load(spark, data_dir, f"{tmp_path}/stream").count() == 1
    quarantined_df = loads.read_quarantined_files(RawStore(spark, f"{tmp_path}/stream"))
    assert_same_rows(quarantined_df.select("file_id"), invalid_ids)
    assert RawStore(spark, store_dir).table("raw_teams").count() == 1
    assert publish.read_manifest(spark, zone_dir).count() == 2
    assert warehouse.read("audit", "unreadable_json_files").count() == 2
    details_df = (
        warehouse.read("audit", "file_validation")
        .filter("file_id > 1")
        .select("detail")
    )
    assert_same_rows(
        details_df, [("not valid UTF-8 JSON",), ("1.json is not valid JSON",), (None,)]
    )


def test_deduplication_prefers_valid_payload_over_one_with_trailing_data(spark):
    malformed_row = raw("m0", json.dumps(match(revision=2)) + ',"more":1', loaded=1)

    staged_df = make_models(spark, match(), raw_matches=[malformed_row])["stg_matches"]

    assert staged_df.first().source_revision == 1


def test_oversized_values_do_not_drop_files_or_fields(spark):
    texts = [
        json.dumps(match(revision=revision))[:-1] + f', "note": {value}}}'
        for value in OVERSIZED_VALUES.values()
        for revision in (2, "2")
    ]
    files = [landed_file(n, "matches.json", text) for n, text in enumerate(texts[::2])]
    members = ((f"{n}.json", text) for n, text in enumerate(texts[::2]))
    files.append(landed_file(9, "matches.zip", archive(*members)))

    models = make_models(
        spark, raw_matches=[raw(str(n), text) for n, text in enumerate(texts)]
    )

    fields_df = models["stg_matches"].select("source_revision", "season", "venue")
    assert_same_rows(fields_df, [(2, "2022", "Mill Lane")] * len(texts))
    assert_same_rows(
        validate.check_files(downloaded(spark, *files)).select("errors"), [("",)] * 6
    )
    assert records.find_unreadable_files(downloaded(spark, *files)).isEmpty()


def test_parser_limit_error_identifies_the_payload(spark):
    text = (
        json.dumps(match(teams="not a list"))[:-1]
        + f', "note": {OVERSIZED_VALUES["deep lists"]}}}'
    )

    with pytest.raises(Exception, match="limits in 77.json made_up.zip"):
        make_models(spark, raw_matches=[raw("77.json", text)])["stg_matches"].collect()


def test_records_preserve_raw_json_text(spark):
    values = ["1e400", "1." + "1" * 42, '"\\u00e9"', '{"a": 1.10}', '{"\\ud800": null}']
    files_df = downloaded(spark, landed_file(1, "a.json", f"[ {' , '.join(values)} ]"))

    assert_same_rows(
        records.read(files_df).select("raw_payload"), [(value,) for value in values]
    )
    assert (
        validate.check_files(files_df).first().detail == "record 0 is not a JSON object"
    )


def test_large_files_are_counted_and_published_without_full_buffering(
    spark, configure, tmp_path
):
    (tmp_path / "new").mkdir()
    record = json.dumps({"id": 1, "profile": "x" * 142_000})
    (tmp_path / "new" / "players.json").write_text(
        f'{{"data": [{",".join([record] * 1001)}]}}'
    )
    (tmp_path / "new" / "teams.csv").write_text("id\n" + "1\n" * 3000)
    configure("spark.sql.sources.binaryFile.maxLength", "1000")

    files_df = downloads.from_folder(spark, f"{tmp_path}/new", large_file_bytes=1000)
    report_df = publish.publish(files_df, f"{tmp_path}/zone")

    assert_same_rows(
        report_df.select("record_count", "published"), [(1001, True), (3000, True)]
    )


def test_archive_member_over_row_limit_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(archives, "MAX_ROW_BYTES", 100)
    at_limit, over_limit = (archive(("1.json", "7" * size)) for size in (100, 101))

    assert_same_rows(
        records.read(downloaded(spark, landed_file(1, "a.zip", at_limit))).select(
            length("raw_payload")
        ),
        [(100,)],
    )
    with pytest.raises(Exception, match="1.json in b.zip has 101 bytes"):
        records.read(downloaded(spark, landed_file(1, "b.zip", over_limit))).collect()
