"""Fit a Bradley-Terry model, keeping both match results and team strengths distributed.

The likelihood is maximized with the vector-free L-BFGS of Chen et al., "Large-scale L-BFGS
using MapReduce" (2014). Each team's row stores its components of the history vectors. The search
direction needs only their inner products, so just a few hundred sums are collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    col,
    concat,
    exp,
    flatten,
    least,
    lit,
    log,
    sqrt,
    transform,
    when,
)

from wicketlake.functions.reuse import Columns, built_once
from wicketlake.storage.scratch import MaterializedRows

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class _FitState:
    teams: MaterializedRows
    """Per-team ``log_strength``, ``gradient`` and L-BFGS history (``moves`` and ``changes``)."""
    log_likelihood: float
    error_bound: float
    """Upper bound on the error of any log strength, multiplied by the number of prior games."""
    products: list[float]
    """Flattened Gram matrix of ``basis``: the scaled steps, gradient differences and gradient."""


def strengths(
    matchups: DataFrame, prior_games: float, tolerance: float, max_passes: int = 2000
) -> DataFrame:
    """Fit the model and return ``team`` and ``strength``, with relative error below ``tolerance``.

    ``matchups`` has ``team``, ``opponent``, ``wins`` and ``losses``, with a row for each direction.
    Every team also gets ``prior_games`` wins and as many losses against a virtual opponent of
    strength 1, which fixes the scale and keeps the strengths of unbeaten teams finite.
    """
    initial_df = (
        matchups.select("team")
        .distinct()
        .withColumns(dict.fromkeys(["log_strength", "gradient", "move"], lit(0.0)))
        .withColumns(dict.fromkeys(["moves", "changes"], array().cast("array<double>")))
    )
    best, step = _evaluate_step(matchups, initial_df, prior_games), 1.0
    for _ in range(max_passes):
        if best.error_bound / prior_games < tolerance:
            return best.teams.rows.select("team", exp("log_strength").alias("strength"))
        weights = ", ".join(
            f"{weight:.17e}" for weight in step * _search_direction(best.products)
        )
        terms = (
            f"zip_with(basis, array({weights}), (vector, weight) -> vector * weight)"
        )
        step_sql = (
            f"aggregate({terms}, 0D, (total, term) -> total + term) / scale AS move"
        )
        candidate = _evaluate_step(
            matchups, best.teams.rows.selectExpr("*", step_sql), prior_games
        )
        rounding_tolerance = 1e-12 * abs(best.log_likelihood)
        if candidate.log_likelihood >= best.log_likelihood - rounding_tolerance:
            best.teams.free()
            best, step = candidate, 1.0
        else:
            candidate.teams.free()
            step /= 2
    raise RuntimeError(
        f"Strengths were not within {tolerance} after {max_passes} passes"
    )


def _search_direction(inner_products: list[float]) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the basis coefficients instead of the full vectors."""
    size = round(len(inner_products) ** 0.5)
    gram = np.reshape(inner_products, (size, size))
    history_pairs = [(s_idx, s_idx + size // 2) for s_idx in range(size // 2)]
    valid_pairs = [pair for pair in history_pairs if gram[pair] > 0]

    weights, alphas = np.eye(size)[-1], {}
    for s_idx, y_idx in valid_pairs:
        alphas[s_idx] = gram[s_idx] @ weights / gram[s_idx, y_idx]
        weights[y_idx] -= alphas[s_idx]
    for s_idx, y_idx in valid_pairs[:1]:
        weights *= gram[s_idx, y_idx] / gram[y_idx, y_idx]
    for s_idx, y_idx in reversed(valid_pairs):
        weights[s_idx] += alphas[s_idx] - gram[y_idx] @ weights / gram[s_idx, y_idx]
    return weights


def _evaluate_step(
    matchups: DataFrame, teams: DataFrame, prior_games: float
) -> _FitState:
    """Add each team's ``move`` to its log strength and evaluate the resulting fit in one pass."""
    team_df = teams.selectExpr("team", "log_strength + move AS own")
    opponent_df = team_df.toDF("opponent", "other")
    joined = matchups.join(opponent_df, "opponent").join(team_df, "team")
    prior = (f"double({prior_games}) AS wins", f"double({prior_games}) AS losses")
    games = joined.selectExpr(
        "team", "own - other AS lead", "wins", "losses", "false AS is_prior"
    )
    games = games.union(
        team_df.selectExpr("team", "own AS lead", *prior, "true AS is_prior")
    )
    team_totals = games.groupBy("team").agg(*_team_aggregates())
    updated = (
        teams.drop("log_likelihood")
        .join(team_totals, "team")
        .select(*_next_state_columns())
    )
    metrics = Observation()
    materialized = MaterializedRows(
        updated.select("*", *_basis_columns()).observe(metrics, *_global_aggregates()),
        "strengths",
    )
    return _FitState(materialized, **metrics.get)


@built_once
def _team_aggregates() -> Columns:
    p_win = _win_probability(col("lead"))
    p_loss = _win_probability(-col("lead"))
    wins, losses = col("wins"), col("losses")
    # Real losses are counted as the opponent's wins, but the prior's virtual opponent has no row.
    prior_losses = when(col("is_prior"), losses).otherwise(0)
    return (
        F.sum(wins * log(p_win) + prior_losses * log(p_loss)).alias("log_likelihood"),
        F.sum(wins * p_loss - losses * p_win).alias("surplus_wins"),
        F.sum((wins + losses) * p_win * p_loss).alias("curvature"),
    )


@built_once
def _next_state_columns() -> Columns:
    def update_history(history: str, latest: Column) -> Column:
        return F.slice(array_prepend(history, latest), 1, _LBFGS_HISTORY_SIZE).alias(
            history
        )

    return (
        "team",
        "log_likelihood",
        (col("log_strength") + col("move")).alias("log_strength"),
        col("surplus_wins").alias("gradient"),
        sqrt("curvature").alias("scale"),
        update_history("moves", col("move")),
        update_history("changes", col("gradient") - col("surplus_wins")),
    )


@built_once
def _basis_columns() -> Columns:
    """Build ``basis``, preconditioned by curvature to offset large differences in match counts."""
    steps = transform("moves", lambda step: step * col("scale"))
    gradients = array_append("changes", col("gradient"))
    return (
        concat(steps, transform(gradients, lambda x: x / col("scale"))).alias("basis"),
    )


@built_once
def _global_aggregates() -> Columns:
    # Real opponents only increase the gradient magnitude of the team with the largest error, so
    # that error is bounded by its gradient divided by the slope from the prior games alone.
    log_strength = col("log_strength")
    slope_per_game = (
        2 * _win_probability(log_strength) * _win_probability(-log_strength)
    )
    outer_product = flatten(
        transform("basis", lambda a: transform("basis", lambda b: a * b))
    )
    return (
        F.sum("log_likelihood").alias("log_likelihood"),
        F.max(F.abs("gradient") / slope_per_game).alias("error_bound"),
        vector_to_array(Summarizer.sum(array_to_vector(outer_product))).alias(
            "products"
        ),
    )


def _win_probability(log_odds: Column) -> Column:
    """Apply the logistic function, clamped above 0 so extreme steps are rejected without error."""
    return 1 / (1 + exp(least(-log_odds, lit(300.0))))
