"""Check ratings and identities against brute force; estimates and forecasts against error bounds."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from tests.builders import ball, innings, match, make_models
from tests.comparing import assert_same_rows, row_multiset, run_reference_sql
from tests.solvers import exact_strengths, reference_connected_components
from wicketlake.cli import JOBS
from wicketlake.insights import forecasts, queries, sql, styles

INSIGHT_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == queries.__name__
]


def test_ratings_match_exact_solution_within_tolerance(spark, awkward_dir):
    wins = row_multiset(run_reference_sql(awkward_dir, sql.DECIDED_MATCHES))
    exact = exact_strengths(wins)

    ratings = queries.team_strength_ratings(spark, awkward_dir).collect()

    assert sorted(row.team_name for row in ratings) == sorted(exact)
    for team, match_count, win_count, strength in ratings:
        assert match_count == sum(count for pair, count in wins.items() if team in pair)
        assert win_count == sum(
            count for pair, count in wins.items() if team == pair[0]
        )
        assert strength == pytest.approx(exact[team], rel=0.001)


def test_identity_groups_are_connected_components_of_names_and_ids(spark, awkward_dir):
    edges = row_multiset(run_reference_sql(awkward_dir, sql.REGISTRY_LINKS))
    roots = reference_connected_components(
        (("name", name), ("id", person_id)) for name, person_id in edges
    )
    sizes = Counter((kind, root) for (kind, _), root in roots.items())

    assert_same_rows(
        queries.player_identity_groups(spark, awkward_dir),
        [
            (name, root[1], sizes["name", root], sizes["id", root])
            for (kind, name), root in roots.items()
            if kind == "name"
        ],
    )


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    exact = {
        row[0]: row
        for row in row_multiset(
            run_reference_sql(awkward_dir, sql.EXACT_SEASON_DISTINCT_COUNTS)
        )
    }

    estimates = queries.approx_season_reach(spark, awkward_dir).collect()

    assert_same_rows(
        [row[:2] for row in estimates], [row[:2] for row in exact.values()]
    )
    for row in estimates:
        assert row[2:] == pytest.approx(exact[row.season][2:], rel=0.05, abs=2)


def test_approx_percentiles_are_observed_totals_within_rank_tolerance(
    spark, awkward_dir
):
    exact = run_reference_sql(awkward_dir, sql.MATCH_TOTALS_BY_SEASON).to_pylist()
    totals_by_season = {row["season"]: np.array(row["totals"]) for row in exact}

    estimates = queries.approx_score_percentiles(spark, awkward_dir).collect()

    assert len(estimates) == len(totals_by_season)
    for season, count, *values in estimates:
        totals = totals_by_season[season]
        assert count == len(totals) and values == sorted(values)
        for quantile, value in zip([0.25, 0.5, 0.75, 0.9, 0.99], values):
            assert value in totals
            assert (totals < value).sum() <= (quantile + 0.01) * count + 1
            assert (totals <= value).sum() >= (quantile - 0.01) * count - 1


def _train_test_split(data_dir, query):
    pdf = run_reference_sql(data_dir, query).to_pandas()
    is_train = pdf.pop("match_date") < forecasts.TRAIN_BEFORE
    return pdf[is_train], pdf[~is_train].itertuples(index=False)


def test_chase_win_probability_beats_base_rate_on_holdout(spark, awkward_dir):
    train_pdf, holdout_rows = _train_test_split(awkward_dir, sql.CHASE_STATES)

    scored_pdf = queries.chase_win_probability(spark, awkward_dir).toPandas()
    probabilities = scored_pdf.pop("win_probability")

    assert_same_rows(scored_pdf.itertuples(index=False), holdout_rows)
    assert probabilities.between(0, 1).all()
    baseline_error = ((scored_pdf.chase_won - train_pdf.chase_won.mean()) ** 2).mean()
    assert ((scored_pdf.chase_won - probabilities) ** 2).mean() < 0.7 * baseline_error


def test_projections_beat_mean_baseline_on_holdout(spark, awkward_dir):
    train_pdf, holdout_rows = _train_test_split(
        awkward_dir, sql.FIRST_INNINGS_AT_TEN_OVERS
    )

    scored_pdf = queries.first_innings_projection(spark, awkward_dir).toPandas()
    projected_runs = scored_pdf.pop("projected_runs")

    assert_same_rows(scored_pdf.itertuples(index=False), holdout_rows)
    baseline_error = np.linalg.norm(scored_pdf.final_runs - train_pdf.final_runs.mean())
    assert np.linalg.norm(scored_pdf.final_runs - projected_runs) < 0.9 * baseline_error


@pytest.mark.parametrize(
    ("train_before", "winner", "chance", "projection"),
    [
        (date(2000, 1, 1), "Owls", 0.5, 8),
        (date(2023, 1, 1), "Owls", 0.0, 5),
        (date(2023, 1, 1), "Foxes", 1.0, 5),
    ],
)
def test_forecasts_with_zero_or_one_training_match(
    spark, train_before, winner, chance, projection
):
    overs = [
        {"over": 0, "deliveries": [ball(4)]},
        {"over": 10, "deliveries": [ball(1)]},
    ]
    both_innings = (innings(overs=overs), innings(ball(2), team="Foxes"))
    models = make_models(
        spark,
        match(*both_innings, outcome={"winner": winner}),
        match(*both_innings, dates=["2024-04-01"]),
    )

    probabilities_df = forecasts.predict_chase_win_probability(
        models, train_before
    ).where("match_id = 'm1'")
    totals_df = forecasts.predict_first_innings_totals(models, train_before).where(
        "match_id = 'm1'"
    )

    assert_same_rows(probabilities_df, [("m1", 0, 6, 0, False, chance)])
    assert_same_rows(totals_df, [("m1", 4, 0, 5, projection)])


def test_style_clusters_converge_with_low_inertia(spark, awkward_dir):
    clusters_pdf = queries.player_style_clusters(spark, awkward_dir).toPandas()
    style_labels = clusters_pdf.pop("style").to_numpy()
    means = clusters_pdf.filter(like="mean_").to_numpy()
    points = (means - means.mean(axis=0)) / means.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_reference_inertia(seed):
        labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert_same_rows(
        clusters_pdf.itertuples(index=False),
        run_reference_sql(awkward_dir, sql.PLAYER_MEANS),
    )
    assert set(style_labels) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(style_labels).argmin(axis=1) == style_labels
    ).mean() > 0.97
    inertia = compute_squared_distances(style_labels)[
        np.arange(len(style_labels)), style_labels
    ].sum()
    assert inertia < 1.2 * min(map(compute_reference_inertia, range(20)))


def test_styles_with_fewer_distinct_players_than_clusters(spark):
    document = match(innings(ball(1), ball(1, batter="Elm")))

    performances_df = make_models(spark, document, document, document)[
        "fact_player_performance"
    ]
    labels = {
        row.player_name: row.style
        for row in styles.cluster_playing_styles(performances_df).collect()
    }

    assert labels["Ash"] == labels["Elm"] != labels["Birch"]


@pytest.mark.parametrize("name", INSIGHT_JOBS)
def test_insight_jobs_handle_empty_tables(spark, empty_dir, name):
    expected = [(None, 0, 0, 0, 0)] if name == "approx_season_reach" else []

    assert_same_rows(JOBS[name](spark, empty_dir), expected)
