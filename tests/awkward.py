"""Synthetic edge-case and deliberately malformed rows for the tests."""

import json
import zipfile

from tests.builders import archive, ball, day, innings, landed_file, match, raw


def tables() -> dict[str, list[dict]]:
    return {
        "raw_matches": _with_duplicates(_edge_case_matches()),
        "raw_deliveries": _with_duplicates(_edge_case_deliveries()),
        "raw_players": _with_duplicates(_players()),
        "raw_teams": _with_duplicates(_edge_case_teams()),
        "ingestion_metadata": [
            {
                "file_hash": "hash-1",
                "dataset_name": "Matches",
                "source_file": "made_up.zip",
                "loaded_at": day(1),
                "load_status": "FAILED",
            }
        ],
        "landed_files": files(),
    }


def _with_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::2]


def _edge_case_matches() -> list[dict]:
    valid_match = match(innings(ball(4), ball(1)))
    valid_json = json.dumps(valid_match)
    wickets = [
        {
            "kind": "caught",
            "player_out": 7,
            "fielders": [{"name": " "}, "x", {"name": "Elm"}],
        },
        None,
        {"kind": " bowled ", "fielders": {"name": "Elm"}},
        {"kind": "", "fielders": [{"name": "Oak"}, {"name": 2.5}, {"name": "Elm"}]},
        {"kind": True},
    ]
    malformed_balls = [
        ball()
        | {
            "runs": {
                "batter": "4",
                "total": " 4.5",
                "extras": -2.5,
                "non_boundary": "true",
            }
        },
        "not a ball",
        ball(6) | {"runs": 6, "extras": [1], "wickets": {"kind": "bowled"}},
        None,
        ball(batter=True),
        ball(batter="true", bowler=12, wickets=wickets),
        ball(batter=" ", bowler="\tBirch"),
        ball(-3, batter="Birch", extras={"wides": -1, "byes": 9}),
        ball() | {"runs": {"batter": "1e1", "total": True, "extras": "+02"}},
    ]
    overs = [
        {"over": "3", "deliveries": malformed_balls},
        {"over": 3.4, "deliveries": [ball(2)]},
        {"deliveries": [ball(6)]},
        {"over": 10**12, "deliveries": [ball(6)]},
        {"over": 5, "deliveries": {"0": ball(6)}},
        [],
        {"over": 6, "deliveries": [ball(-1)]},
        {"over": 6, "deliveries": [ball(-1)]},
    ]
    return [
        raw(
            "odd-balls",
            match(7, innings(team=" oWLS ", super_over=1, overs=overs), {"overs": 2}),
        ),
        raw(
            "odd-printed",
            match(innings(ball(batter=["Ash"]), ball(bowler=1.5), ball(), team={})),
        ),
        raw(
            "odd-header",
            match(
                innings(ball(1), team=""),
                revision=" 2.5",
                season=2022.5,
                dates=["2022-02-30"],
                venue={"name": "Mill Lane"},
                teams=["  ", 17, "third"],
                toss="Owls",
                outcome={
                    "winner": False,
                    "eliminator": "ÉTOILE d'or  st-x",
                    "by": {"runs": -11},
                },
                players={
                    " ": ["Ash", " Ash ", 5, None, ["x"], ""],
                    "owls": "Ash",
                    "OWLS": ["Ash"],
                },
            ),
        ),
        raw(
            "odd-date",
            match(dates=["2022-4-1"], season=" 2021.5", teams=["owls", "OWLS"]),
        ),
        raw(
            "odd-padding",
            match(dates=[" 2022-04-01 "], teams={"0": "Owls"}, players=[["Ash"]]),
        ),
        raw(
            "odd-case",
            {
                "Meta": {"revision": 1},
                "INFO": valid_match["info"],
                "info": {"Venue": "x"},
            },
        ),
        raw("odd-toss", match(toss={"winner": "Owls", "decision": "Bowl"})),
        raw("odd-toss-again", match(toss={"winner": "Owls", "decision": " bowl"})),
        raw("odd-list", [valid_match]),
        raw("odd-null", "null"),
        raw("odd-empty", ""),
        raw("odd-tail", valid_json + " and more"),
        raw("odd-brace", valid_json + "}"),
        raw("odd-two", valid_json + valid_json),
        raw("odd-quotes", valid_json.replace('"', "'")),
        raw("odd-token", valid_json.replace('"Aspen", "runs"', 'tru, "runs"')),
        raw("", valid_match),
        raw("odd-copies", match(venue="First", revision=None), 1),
        raw("odd-copies", match(venue="Second", revision=-1), 2),
        raw("odd-copies", match(venue="Stale", revision=None), 3),
        raw("odd-copies", json.dumps(match(venue="Cut off", revision=9))[:-1], 4),
        raw("odd-copies", match(venue="Tie B", revision="2"), 25, "hash-b"),
        raw("odd-copies", match(venue="Tie A", revision=2), 25, "hash-a"),
        raw("odd-reprint", '{"a": 2.50, "b": "é", "c": 1e2}', 1),
        raw("odd-reprint", '{"c":100,"b":"\\u00e9","a":2.5}', 26),
        raw("odd-return", match(venue="There"), 1),
        raw("odd-return", match(venue="Elsewhere"), 2),
        raw("odd-return", match(venue="There"), 3),
    ]


def _edge_case_deliveries() -> list[dict]:
    delivery = {
        "match_id": "odd-balls",
        "innings": 1,
        "over": 3,
        "ball": 0,
        "team": " owls",
        "runs": 1,
    }
    return [
        raw("10", delivery | {"runs": "7", "wicket_kind": " retired hurt "}, 2),
        raw("9", delivery | {"runs": 2}, 2),
        raw("1", delivery, 1),
        raw(
            "2",
            delivery
            | {"ball": "1.5", "runs": None, "batter": {}, "wicket_kind": "Bowled"},
            1,
        ),
        raw("3", delivery | {"match_id": 404, "wicket_kind": " "}, 1.99),
        raw("4", delivery | {"over": "third"}, 1),
        raw("5", '{"match_id": "odd-balls", "innings": 1', 1),
    ]


def _players() -> list[dict]:
    return [
        raw("1", {"id": 7, "name": None, "player_name": " Ash ", "role": ""}, 1),
        raw("2", {"id": " ", "name": "", "player_name": "Blank Name"}, 1),
        raw("3", {"id": 7, "name": {"first": "A"}, "player_name": "Odd Name"}, 1),
        raw("10", {"id": 7, "name": "Birch", "role": "Bowler"}, 1),
        raw("4", {"id": 7, "name": "Birch", "role": "Batter"}, 1),
        raw("5", "{", 1),
    ]


def _edge_case_teams() -> list[dict]:
    return [
        raw("1", {"id": "T", "name": "owls"}, 1),
        raw("2", {"id": "T", "team_name": "OWLS ", "short_name": " OW "}, 1),
        raw("3", {"name": " ", "team_name": "Not Used"}, 1),
        raw("4", {"name": False, "team_name": "Used"}, 1),
        raw("only id", "[]", 1),
    ]


def files() -> list[dict]:
    valid_match = match(innings(ball(1)))
    valid_zip = archive(("1.json", valid_match), ("2.json", match()))
    corrupted_zip = valid_zip[:60] + bytes([valid_zip[60] ^ 0xFF]) + valid_zip[61:]
    large_csv = "id,score\n" + "".join(f"{n},{n}\n" for n in range(2500)) + "2500,n/a\n"
    quoted_csv = (
        '\n\nid,"a ""b""",n,m\r\n"x\r\n\ny", [é] ,+007,1\n\n""\nz,5" \\,-.50,1e3\nw,,5.'
    )
    contents = [
        (
            "matches.zip",
            archive(("1.json", match()), ("a.json/", ""), ("1.json", valid_match)),
        ),
        (
            "matches_stored.ZIP",
            archive(("é/1.JSON", valid_match), compression=zipfile.ZIP_STORED),
        ),
        (
            "matches_bzip.zip",
            archive(("1.json", valid_match), compression=zipfile.ZIP_BZIP2),
        ),
        (
            "matches_scalars.zip",
            archive(("1.json", "null"), ("2.json", '"x"'), ("3.json", [1])),
        ),
        ("matches_nulls.zip", archive(("1.json", {"innings": None}), ("2.json", {}))),
        ("matches_blank.zip", archive(("1.json", {}))),
        ("matches_none.zip", archive()),
        ("matches_tail.zip", archive(("1.json", valid_match), ("2.json", "{} {}"))),
        ("matches_void.zip", archive(("1.json", ""))),
        ("matches_bom.zip", archive(("1.json", "\ufeff{}"))),
        ("matches_flipped.zip", corrupted_zip),
        ("matches_headless.zip", valid_zip[40:]),
        ("matches_cut.zip", valid_zip[:-10]),
        (
            "players.json",
            [{"id": 1, "style": {"bowls": {"pace": "fast"}, "x": {}}, "y": [{}]}],
        ),
        (
            "players_equal.json",
            '[{"id": 1, "a": null, "b": 2.50}, {"b": 2.5, "id": 1e0}]',
        ),
        (
            "players_ids.json",
            [{"id": 1}, {"id": "1"}, {"id": [1]}, {"id": 1, "ID": None, "z": 0}],
        ),
        ("players_mixed.json", ' \n[null, "5", 5, {"a": null}, [1], true, -0.10]'),
        ("players_null.json", "null"),
        (
            "players_data.json",
            {"data": {"id": 1, "data": [1, 2]}, "teams": [1], "records": []},
        ),
        ("players_no_data.json", {"id": 1, "data": None, "players": [{}, {}]}),
        ("players_listed.json", [{"id": 1, "data": [{"x": 1}]}]),
        ("players_objects.json", [{}, {}]),
        ("players_tail.json", '[{"id": 1}]]'),
        ("players_two.json", '{"id": 1}, {"id": 2}'),
        ("players_nan.json", '[{"id": NaN}]'),
        ("players_bom.json", '\ufeff[{"id": 1}]'),
        ("players_latin.json", b'[{"id": "\xe9"}]'),
        ("teams.csv", quoted_csv),
        ("teams_equal.csv", "id,n\n1,\n1.0\n"),
        ("teams_many.csv", large_csv),
        ("teams_header.csv", "name,Id"),
        ("teams_repeated.csv", "id,id\n1,2\n"),
        ("teams_open.csv", 'id\n"never closed\n'),
        ("teams_long.csv", "id\n1\n2,\n"),
        ("teams_lines.csv", "\n\n"),
        ("teams_mark.csv", "\ufeff"),
        ("deliveries.v2.csv", "id\n1\n"),
        ("deliveries_a.b.csv", "over,id\n1,1\n1,1\n"),
        ("../teams_up.csv", "id\nup\n"),
        (f"teams_{'é' * 200}.csv", "id\nlong name\n"),
        ("teams", "id\n1\n"),
        ("teams_gone.csv", None),
    ]
    base_file_id = 10**9
    return [
        *(landed_file(base_file_id + i, *file) for i, file in enumerate(contents)),
        landed_file(base_file_id - 1, "teams_b.csv", "id\nsame bytes\n", fetch_id=-1),
        landed_file(base_file_id - 2, "teams_b.csv", "id\nsame name\n", fetch_id=-1),
        landed_file(base_file_id - 3, "teams_c.csv", "id\nsame bytes\n", fetch_id=-1),
    ]
