"""End-to-end tests on a small synthetic season with hand-calculated expected results.

m0: the Owls make 11 (4, a wide, 6, Ash caught) and the Foxes 8 (2, 6). The Owls win by 3 runs.
m1: no result.
m2: the final; the Owls make 3, with Ash retiring hurt, and the Foxes 4.
m3: no outcome was recorded.
"""

from datetime import date
from hashlib import md5

import pytest

from tests.builders import ball, day, innings, match, raw, write_tables
from tests.comparing import assert_same_rows
from wicketlake.cli import JOBS
from wicketlake.parallel import JobPool
from wicketlake.reports.slicers import ALL, Slicers


def birch_ball(runs: int) -> dict:
    return ball(runs, "Birch", "Ash", non_striker="Beech")


def raw_delivery(
    record_id: int,
    innings_number: int,
    ball_number: int,
    runs: int,
    loaded: int = 0,
    **fields,
) -> dict:
    payload = {
        "match_id": "m0",
        "innings": innings_number,
        "over": 0,
        "ball": ball_number,
        "runs": runs,
    } | fields
    return raw(str(record_id), payload, loaded, file_hash=f"feed-{loaded}")


CAUGHT = {"player_out": "Ash", "kind": "caught", "fielders": [{"name": "Beech"}]}
RETIRED = {"player_out": "Ash", "kind": "retired hurt"}
AWAY_MATCH_INFO = {"teams": ["Foxes", "Owls"], "venue": "Top Field"}
FOXES_FIELD_TOSS = {"winner": "Foxes", "decision": "field"}
MATCHES = [
    match(
        innings(ball(4), ball(extras={"wides": 1}), ball(6), ball(wickets=[CAUGHT])),
        innings(birch_ball(2), birch_ball(6), team="Foxes"),
    ),
    match(
        dates=["2022-04-08"],
        toss=FOXES_FIELD_TOSS,
        outcome={"result": "no result"},
        **AWAY_MATCH_INFO,
    ),
    match(
        innings(ball(1, wickets=[RETIRED]), ball(2, "Alder")),
        innings(birch_ball(4), team="Foxes"),
        dates=["2022-05-01"],
        event={"stage": "Final"},
        toss=FOXES_FIELD_TOSS,
        outcome={"winner": "Foxes", "by": {"wickets": 9}},
        players={"Owls": ["Ash", "Aspen", "Alder"], "Foxes": ["Birch", "Beech"]},
    ),
    match(dates=["2022-04-15"], toss=FOXES_FIELD_TOSS, outcome={}, **AWAY_MATCH_INFO),
]
TABLES = {
    "raw_matches": [raw(f"m{i}", document) for i, document in enumerate(MATCHES)],
    "raw_deliveries": [
        raw_delivery(0, 0, 0, 4),
        raw_delivery(1, 0, 1, 9),
        raw_delivery(2, 0, 2, 5),
        raw_delivery(3, 0, 3, 0, wicket_kind="caught"),
        raw_delivery(4, 1, 0, 2),
        raw_delivery(0, 0, 1, 1, loaded=1),
        raw_delivery(1, 0, 0, 3, loaded=1, match_id="m9"),
    ],
    "raw_players": [
        raw("0", {"id": 7, "name": " Ash ", "role": "batter"}, file_hash="people")
    ],
    "raw_teams": [
        raw("5", {"team_name": "OWLS", "short_name": "OW"}, file_hash="clubs")
    ],
    "ingestion_metadata": [
        {"dataset_name": "matches", "file_hash": "hash-0", "record_count": 4},
        {"dataset_name": "deliveries", "file_hash": "feed-0", "record_count": 6},
        {"dataset_name": "teams", "file_hash": "lost", "record_count": 2},
    ],
}
OPTIONS = {
    "head_to_head": {"slicers": Slicers(team="Owls")},
    "match_kpis": {"slicers": ALL},
    "executive_measures": {"slicers": Slicers(winner="Foxes")},
    "report_measures_any_context": {"by": ["player_name"]},
}

# For each job: the columns to compare, followed by the expected rows.
EXPECTED = {
    "ledger_reconciliation": (
        "file_hash ledger_count raw_rows status",
        ("hash-0", 4, 4, "ok"),
        ("feed-0", 6, 5, "count_differs"),
        ("feed-1", None, 2, "not_in_ledger"),
        ("people", None, 1, "not_in_ledger"),
        ("clubs", None, 1, "not_in_ledger"),
        ("lost", 2, 0, "no_rows"),
    ),
    "dismissal_events": (
        "delivery_id dismissal_kind fielders is_team_wicket is_bowler_wicket",
        ("m0-0-0-3", "caught", "Beech", True, True),
        ("m2-0-0-0", "retired hurt", None, False, False),
    ),
    "stg_teams": (
        "team_id team_name short_name file_hash",
        ("5", "Owls", "OW", "clubs"),
    ),
    "stg_players": (
        "player_name file_hash",
        ("Ash", "people"),
        *((name, "hash-0") for name in ("Aspen", "Alder", "Birch", "Beech")),
    ),
    "dim_player": (
        "player_id playing_role",
        ("7", "batter"),
        *(
            (md5(name).hexdigest(), None)
            for name in (b"Aspen", b"Alder", b"Birch", b"Beech")
        ),
    ),
    "current_feed_balls": (
        "match_id innings_number ball_number total_runs",
        *(
            ("m0", 0, ball_number, runs)
            for ball_number, runs in enumerate([4, 1, 5, 0])
        ),
        ("m0", 1, 0, 2),
        ("m9", 0, 0, 3),
    ),
    "feed_document_reconciliation": (
        "match_id innings_number ball_number problem feed_runs document_runs",
        ("m0", 0, 2, "runs_differ", 5, 6),
        ("m0", 1, 1, "only_in_document", None, 6),
        ("m9", 0, 0, "unknown_match", 3, None),
    ),
    "page_kpis": (
        "leading_team most_wins best_win_percentage top_run_scorer top_runs players_in_view",
        ("Foxes", 1, 25.0, "Birch", 12, 3),
    ),
    "data_coverage": (
        "earliest_season latest_season first_match_date last_match_date refreshed_at",
        ("2022", "2022", date(2022, 4, 1), date(2022, 5, 1), day(0)),
    ),
    "slicer_totals": (
        "season team_name venue matches total_runs total_wickets runs_per_match",
        *(
            (season, team, *venue_totals)
            for season in ("2022", None)
            for team in ("Owls", "Foxes", None)
            for venue_totals in [
                (None, 4, 26, 1, 6.5),
                ("Mill Lane", 2, 26, 1, 13.0),
                ("Top Field", 2, 0, 0, 0.0),
            ]
        ),
    ),
    "top_teams": ("position team_name wins", (1, "Foxes", 1), (2, "Owls", 1)),
    "top_players": (
        "board position player_name total",
        *(
            ("runs", *row)
            for row in [(1, "Birch", 12), (2, "Ash", 11), (3, "Alder", 2)]
        ),
        *(
            ("wickets", *row)
            for row in [(1, "Birch", 1), (2, "Alder", 0), (3, "Ash", 0)]
        ),
    ),
    "head_to_head": ("opponent matches team_wins", ("Foxes", 4, 1)),
    "head_to_head_matrix": (
        "team_name opponent matches wins win_fraction",
        ("Owls", "Foxes", 4, 1, 0.25),
        ("Foxes", "Owls", 4, 1, 0.25),
    ),
    "home_away_records": (
        "home_team home_short_name away_short_name matches home_wins away_wins undecided",
        ("Owls", "OW", None, 2, 1, 1, 0),
        ("Foxes", None, "OW", 2, 0, 0, 2),
    ),
    # Excluding the final, the run rates are 22 (11 runs off 3 balls) and 24 (8 off 2).
    "league_tables": (
        "team_name matches wins undecided points net_run_rate",
        ("Owls", 3, 1, 1, 3, -2.0),
        ("Foxes", 3, 0, 1, 1, 2.0),
    ),
    "player_measures": (
        "player_name matches runs_scored balls_faced wickets_taken strike_rate economy_rate",
        ("Ash", 4, 11, 4, 0, 275.0, 24.0),
        ("Birch", 4, 12, 3, 1, 400.0, 16.8),
        ("Alder", 1, 2, 1, 0, 200.0, 0.0),
        ("Aspen", 4, None, None, None, 0.0, 0.0),
        ("Beech", 4, None, None, None, 0.0, 0.0),
    ),
    "batter_bowler_matchups": (
        "batter bowler batter_role matches runs balls_faced fours sixes wickets",
        ("Ash", "Birch", "batter", 2, 11, 4, 1, 1, 1),
        ("Alder", "Birch", None, 1, 2, 1, 0, 0, 0),
        ("Birch", "Ash", None, 2, 12, 3, 1, 1, 0),
    ),
    "player_career_progress": (
        "player_name match_id appearance career_runs career_wickets recent_runs",
        ("Ash", "m0", 1, 10, 0, 10),
        ("Ash", "m2", 2, 11, 0, 11),
        ("Birch", "m0", 1, 8, 1, 8),
        ("Birch", "m2", 2, 12, 1, 12),
        ("Alder", "m2", 1, 2, 0, 2),
    ),
    "match_kpis": ("matches venues highest_run_margin", (4, 2, 3)),
    "venue_and_toss_counts": (
        "chart position value matches",
        ("venue", 1, "Mill Lane", 2),
        ("venue", 2, "Top Field", 2),
        ("toss_decision", 1, "field", 3),
        ("toss_decision", 2, "bat", 1),
    ),
    "high_scoring_matches": (
        "position match_id total_runs",
        (1, "m0", 19),
        (2, "m2", 7),
    ),
    "toss_share_by_season": (
        "toss_decision matches share",
        ("bat", 1, 0.25),
        ("field", 3, 0.75),
    ),
    "margin_histogram": (
        "margin_type bin_start matches",
        ("runs", 0, 1),
        ("wickets", 9, 1),
    ),
    "innings_scorecards": (
        "match_id batting_team runs wickets extras legal_balls run_rate top_scorer top_score",
        ("m0", "Owls", 11, 1, 1, 3, 22.0, "Ash", 10),
        ("m0", "Foxes", 8, 0, 0, 2, 24.0, "Birch", 8),
        ("m2", "Owls", 3, 0, 0, 2, 9.0, "Alder", 2),
        ("m2", "Foxes", 4, 0, 0, 1, 24.0, "Birch", 4),
    ),
    "batting_partnerships": (
        "match_id for_wicket batter_1 batter_2 runs legal_balls is_unbroken",
        ("m0", 1, "Ash", "Aspen", 11, 3, False),
        ("m0", 1, "Beech", "Birch", 8, 2, True),
        ("m2", 1, "Ash", "Aspen", 1, 1, False),
        ("m2", 1, "Alder", "Aspen", 2, 1, True),
        ("m2", 1, "Beech", "Birch", 4, 1, True),
    ),
    "over_run_rates": (
        "batting_team innings runs wickets boundaries legal_balls run_rate",
        ("Owls", 2, 14, 1, 2, 5, 16.8),
        ("Foxes", 2, 12, 0, 2, 3, 24.0),
    ),
    "season_cards": (
        "matches runs_per_match highest_match_total leading_batter leading_runs leading_bowler",
        (4, 6.5, 19, "Birch", 12, "Birch"),
    ),
    "executive_measures": (
        "total_matches total_players total_runs highest_run_scorer highest_wicket_taker",
        (1, 5, 7, "Birch", "Alder, Ash, Birch"),
    ),
    "report_measures_any_context": (
        "player_name highest_run_scorer highest_wicket_taker",
        *(
            (name, "Birch", "Birch")
            for name in ("Ash", "Aspen", "Alder", "Birch", "Beech")
        ),
    ),
    "stream_innings_scores": (
        "match_id innings_number deliveries runs wickets last_over updated_at",
        ("m0", 0, 4, 10, 1, 0, day(1)),
        ("m0", 1, 1, 2, 0, 0, day(0)),
        ("m9", 0, 1, 3, 0, 0, day(1)),
    ),
    "stream_load_monitor": (
        "dataset load_date records files",
        ("matches", date(2025, 6, 1), 4, 1),
        ("deliveries", date(2025, 6, 1), 5, 1),
        ("deliveries", date(2025, 6, 2), 2, 1),
        ("players", date(2025, 6, 1), 1, 1),
        ("teams", date(2025, 6, 1), 1, 1),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected test cases' jobs concurrently and yield their futures by job name."""
    data_dir = write_tables(tmp_path_factory.mktemp("season"), **TABLES)

    def run_job(name):
        return JOBS[name](spark, data_dir, **OPTIONS.get(name, {})).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with JobPool(spark, 4) as pool:
        yield {case["name"]: pool.submit(run_job, case["name"]) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    columns, *expected_rows = EXPECTED[name]

    assert_same_rows(results[name].result().select(columns.split()), expected_rows)
