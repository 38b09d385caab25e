"""In-match forecasts, trained on matches before a cutoff date and applied to the rest."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    when,
)

from wicketlake.models.intermediate import (
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    regular_balls,
)
from wicketlake.models.registry import Models
from wicketlake.storage.scratch import materialize

TRAIN_BEFORE = date(2023, 1, 1)

HALFWAY_OVERS = OVERS_PER_INNINGS // 2


def predict_first_innings_totals(
    models: Models, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict first-innings totals in the test set from the runs and wickets after ten overs."""
    innings = materialize(_first_innings_features(models), "first-innings")
    features = [col("runs_at_ten"), col("wickets_at_ten")]
    train_df, test_df = _train_test_split(innings, train_before)
    if train_df.isEmpty():
        prediction = 2.0 * col("runs_at_ten")
    else:
        regression = LinearRegression(solver="normal", regParam=0.01)
        prediction = _fit_linear_predictor(regression, train_df, features, "final_runs")
    return test_df.withColumn("projected_runs", prediction).drop("match_date")


def predict_chase_win_probability(
    models: Models, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the chasing team's win probability before each over in the test set."""
    train_df, test_df = _train_test_split(
        materialize(_chase_states(models), "chases"), train_before
    )
    if train_df.isEmpty():
        log_odds = lit(0.0)
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=0.01, tol=1e-3
        )
        log_odds = _fit_linear_predictor(
            regression, train_df, _chase_features(), "chase_won"
        )
    probability = 1 / (1 + exp(-log_odds))
    return test_df.withColumn("win_probability", probability).drop(
        "match_date", "target"
    )


def _train_test_split(df: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    is_train = col("match_date") < lit(cutoff_date)
    return df.filter(is_train), df.filter(~is_train)


def _fit_linear_predictor(
    regression: LinearRegression | GeneralizedLinearRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: str,
) -> Column:
    """Fit the model and return its linear predictor as a column, so scoring needs no vectors."""
    examples = train_df.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        col(label).cast("double").alias("label"),
    )
    model = regression.fit(examples)
    terms = (
        float(weight) * value
        for weight, value in zip(model.coefficients.toArray(), features)
    )
    return sum(terms, lit(model.intercept))


def _first_innings_features(models: Models) -> DataFrame:
    """Build features for first innings longer than ten overs, in dated matches with a result."""

    def sum_to_halfway(column: str) -> Column:
        return F.sum(when(col("over_number") < HALFWAY_OVERS, col(column)).otherwise(0))

    completed_matches = models["fact_matches"].filter(col("result_type") != "no result")
    return (
        regular_balls(models["fact_deliveries"])
        .filter(col("innings_number") == 0)
        .groupBy("match_id")
        .agg(
            sum_to_halfway("total_runs").alias("runs_at_ten"),
            sum_to_halfway("is_wicket").alias("wickets_at_ten"),
            F.sum("total_runs").alias("final_runs"),
            F.max("over_number").alias("last_over"),
        )
        .filter(col("last_over") >= HALFWAY_OVERS)
        .drop("last_over")
        .join(completed_matches.select("match_id", "match_date").dropna(), "match_id")
    )


def _chase_states(models: Models) -> DataFrame:
    """Return the match state before each over of a chase, for dated matches won outright."""
    overs = (
        regular_balls(models["fact_deliveries"])
        .filter(col("innings_number").isin(0, 1))
        .groupBy("match_id", "innings_number", "batting_team", "over_number")
        .agg(F.sum("total_runs").alias("runs"), F.sum("is_wicket").alias("wickets"))
    )
    prior_overs = (
        Window.partitionBy("match_id")
        .orderBy("innings_number", "over_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def running_total(column: str, innings: int) -> Column:
        return F.sum(when(col("innings_number") == innings, col(column))).over(
            prior_overs
        )

    states = overs.withColumns(
        {
            "target": running_total("runs", innings=0) + 1,
            "runs_made": coalesce(running_total("runs", innings=1), lit(0)),
            "wickets_lost": coalesce(running_total("wickets", innings=1), lit(0)),
        }
    )
    outright_wins = models["fact_matches"].filter(
        (col("result_type") == "win")
        & isnull("result_method")
        & isnotnull("match_date")
    )
    chase_won = coalesce(col("batting_team") == col("match_winner"), lit(False))
    return (
        states.filter((col("innings_number") == 1) & isnotnull("target"))
        .join(outright_wins, "match_id")
        .select(
            "match_id",
            "match_date",
            "over_number",
            "target",
            (col("target") - col("runs_made")).alias("runs_needed"),
            "wickets_lost",
            chase_won.alias("chase_won"),
        )
    )


def _chase_features() -> list[Column]:
    """Build the win probability features.

    Remaining runs are roughly normal, with a standard deviation that grows with the square root of
    the overs left. Dividing by that root makes the log odds nearly linear in these features.
    """

    def clamp(value: Column, low: int, high: int) -> Column:
        return least(greatest(value, lit(low)), lit(high))

    overs_left = clamp(OVERS_PER_INNINGS - col("over_number"), 1, OVERS_PER_INNINGS)
    scale = sqrt(overs_left)
    runs_needed = col("runs_needed")
    target = col("target")
    wickets = clamp(col("wickets_lost"), 0, WICKETS_PER_INNINGS)
    return [
        runs_needed / scale,
        scale,
        1 / scale,
        wickets * scale,
        wickets * wickets,
        target * scale,
    ]
