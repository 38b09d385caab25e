"""Tests for cricket scoring rules, using matches small enough to verify by hand."""

import pytest

from tests.builders import ball, innings, match, make_models, raw
from tests.comparing import assert_same_rows
from wicketlake.models.team_names import MAX_INLINED_RENAMES


def _non_boundary_ball(runs: int) -> dict:
    return ball() | {
        "runs": {"batter": runs, "extras": 0, "total": runs, "non_boundary": True}
    }


def test_player_stats_by_delivery_type(spark):
    # Expected values: balls faced, balls bowled, runs conceded, fours and sixes.
    cases = [
        (ball(4), (1, 1, 4, 1, 0)),
        (ball(5), (1, 1, 5, 0, 0)),
        (ball(6), (1, 1, 6, 0, 1)),
        (_non_boundary_ball(4), (1, 1, 4, 0, 0)),
        (_non_boundary_ball(6), (1, 1, 6, 0, 0)),
        (ball(extras={"wides": 2}), (0, 0, 2, 0, 0)),
        (ball(4, extras={"noballs": 1}), (1, 0, 5, 1, 0)),
        (ball(extras={"noballs": 1, "byes": 2}), (1, 0, 1, 0, 0)),
        (ball(extras={"byes": 4}), (1, 1, 0, 0, 0)),
        (ball(extras={"legbyes": 2}), (1, 1, 0, 0, 0)),
        (ball(extras={"penalty": 5}), (1, 1, 0, 0, 0)),
    ]
    models = make_models(spark, *(match(innings(delivery)) for delivery, _ in cases))

    totals_df = (
        models["fact_player_performance"]
        .groupBy("match_id")
        .sum("balls_faced", "balls_bowled", "runs_conceded", "fours", "sixes")
    )

    assert_same_rows(
        totals_df, [(f"m{i}", *counts) for i, (_, counts) in enumerate(cases)]
    )


def test_wicket_attribution_by_dismissal_kind(spark):
    bowler_dismissals = [
        "bowled",
        "caught",
        "caught and bowled",
        "lbw",
        "stumped",
        "hit wicket",
    ]
    cases = [
        ([], 0, 0),
        *(([kind], 1, 1) for kind in bowler_dismissals),
        *(
            ([kind], 1, 0)
            for kind in ["run out", "retired out", "obstructing the field", "Bowled"]
        ),
        (["retired hurt"], 0, 0),
        ([None], 0, 0),
        (["retired hurt", None, "stumped"], 1, 1),
        (["timed out", "lbw", "hit wicket"], 3, 2),
    ]
    balls = (ball(wickets=[{"kind": kind} for kind in kinds]) for kinds, _, _ in cases)

    deliveries_df = make_models(spark, match(innings(*balls)))["fact_deliveries"]

    assert_same_rows(
        deliveries_df.select("ball_number", "is_wicket", "bowler_wickets"),
        [
            (i, wickets, bowler_wickets)
            for i, (_, wickets, bowler_wickets) in enumerate(cases)
        ],
    )


def test_super_overs_are_kept_in_deliveries_but_excluded_from_player_stats(spark):
    regular = innings(ball(1), ball(1), ball(wickets=[{"kind": "lbw"}]))
    models = make_models(
        spark, match(regular, innings(ball(6, batter="Elm"), super_over=True))
    )

    performance_df = models["fact_player_performance"]

    assert models["fact_deliveries"].count() == 4
    assert_same_rows(
        performance_df.select(
            "player_name", "runs_scored", "strike_rate", "bowling_average"
        ),
        [("Ash", 2, 66.67, None), ("Birch", 0, 0.0, 2.0)],
    )


def test_outcomes_are_resolved_without_correcting_invalid_winners(spark):
    models = make_models(
        spark,
        match(outcome={"winner": "foxes", "by": {"wickets": 4}}),
        match(outcome={"result": "tie", "eliminator": "Owls"}),
        match(outcome={"result": "no result"}),
        match(outcome={"winner": "Hares"}),
        match(outcome=None),
    )
    columns = ("match_id", "result_type", "match_winner", "winner_side", "win_by_runs")

    assert_same_rows(
        models["int_match_results"].select(*columns),
        [
            ("m0", "win", "Foxes", "Foxes", None),
            ("m1", "tie", "Owls", "Owls", None),
            ("m2", "no result", None, None, None),
            ("m3", "win", "Hares", None, None),
            ("m4", "unknown", None, None, None),
        ],
    )
    undecided_df = models["fact_matches"].filter("winner_key IS NULL")
    assert_same_rows(undecided_df.select("match_id"), [("m2",), ("m4",)])


def test_champion_requires_a_single_decided_final(spark):
    final = {"stage": " FINAL "}
    no_result = {"result": "no result"}
    models = make_models(
        spark,
        match(season="won"),
        match(season="won"),
        match(season="won", event=final, outcome={"winner": "Foxes"}),
        match(
            season="tied", event=final, outcome={"result": "tie", "eliminator": "Owls"}
        ),
        match(season="no final", event={"stage": "Semi Final"}),
        match(season="washed out", event=final, outcome=no_result),
        match(season="replayed", event=final, outcome=no_result),
        match(season="replayed", event=final),
    )

    assert_same_rows(
        models["fact_season_results"].drop("season_key"),
        [
            ("won", "Foxes", "m2"),
            ("tied", "Owls", "m3"),
            ("no final", None, None),
            ("washed out", None, None),
            ("replayed", None, None),
        ],
    )


def test_deduplication_prefers_highest_revision_over_latest_load(spark):
    raw_rows = [
        raw("m", match(innings(ball(1), ball(1)), revision=9), loaded=1),
        raw("m", match(innings(ball(4)), revision="10"), loaded=2),
        raw("m", match(innings(ball(4)), revision="10"), loaded=2),
        raw("m", match(innings(ball(1), ball(1)), revision=9), loaded=3),
    ]

    deliveries_df = make_models(spark, raw_matches=raw_rows)["stg_deliveries"]

    assert_same_rows(deliveries_df.select("total_runs", "file_hash"), [(4, "hash-2")])


@pytest.mark.parametrize("further_renames", [0, MAX_INLINED_RENAMES])
def test_team_names_are_standardized_with_small_and_large_mappings(
    spark, further_renames
):
    renames = [("OLD OWLS", "OWLS of Oz"), ("OWLS OF OZ", "Not Reached")]
    renames += [(f"CLUB {i}", "Other") for i in range(further_renames)]
    models = make_models(
        spark,
        match(teams=[" old Owls ", "éTOILE  d'OR-sur-mer"]),
        match(teams=[" ", None]),
        team_renames=[{"old_name": old, "new_name": new} for old, new in renames],
    )

    assert_same_rows(
        models["stg_matches"].select("team_1", "team_2"),
        [("OWLS of Oz", "Étoile  D'or-sur-mer"), ("", None)],
    )


def test_team_names_are_title_cased(spark):
    staged_df = make_models(spark, match(teams=["ǆem  ÉTOILE-d'OR", " ΩΣ owls"]))[
        "stg_matches"
    ]

    assert_same_rows(
        staged_df.select("team_1", "team_2"), [("Ǆem  Étoile-d'or", "Ως Owls")]
    )
