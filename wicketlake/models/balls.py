"""Ball-by-ball staging models that flatten innings, overs and deliveries without a shuffle."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    lit,
    struct,
    transform,
    trim,
    when,
)

from wicketlake.functions.payload import clean_text, with_payload_fields
from wicketlake.functions.reuse import Columns, built_once
from wicketlake.models.documents import LINEAGE
from wicketlake.models.team_names import standardize

BALL_POSITION = ("match_id", "innings_number", "over_number", "ball_number")

# The kinds of dismissal that count towards the bowler's wickets.
BOWLER_KINDS = ("bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket")

# The only dismissal kind that does not cost the batting team a wicket.
NOT_OUT_KIND = "retired hurt"

_SCORING_FIELDS = """
    non_striker: string,
    runs: struct<batter: bigint, extras: bigint, total: bigint, non_boundary: boolean>,
    extras: struct<wides: bigint, noballs: bigint, byes: bigint, legbyes: bigint, penalty: bigint>,
    wickets: array<struct<player_out: string, kind: string>>
"""
_DISMISSAL_FIELDS = """
    wickets: array<struct<player_out: string, kind: string, fielders: array<struct<name: string>>>>
"""

TOTALS_SCHEMA = """array<struct<
    super_over: boolean,
    overs: array<struct<
        over: bigint,
        deliveries: array<struct<
            batter: string, bowler: string,
            runs: struct<total: bigint>, wickets: array<struct<kind: string>>
        >>
    >>
>>"""


def is_team_wicket(kind: Column) -> Column:
    """Return whether the batting team loses a wicket. Unknown kinds count; nulls do not."""
    return coalesce(kind != NOT_OUT_KIND, lit(False))


def is_bowler_wicket(kind: Column) -> Column:
    """Return whether the wicket is credited to the bowler. ``kind`` must match exactly."""
    return coalesce(kind.isin(*BOWLER_KINDS), lit(False))


def deliveries(documents: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Return one row per ball that has a batter, a bowler and an over number."""
    innings = standardize(
        _explode_innings(documents, _SCORING_FIELDS), team_renames, "batting_team"
    )
    return _explode_balls(innings).select(*_delivery_columns())


def dismissals(documents: DataFrame) -> DataFrame:
    """Return one row per wicket entry with its fielders. A ball can have multiple entries."""
    wickets = _explode_balls(_explode_innings(documents, _DISMISSAL_FIELDS)).selectExpr(
        "*", "posexplode(ball.wickets) AS (wicket_number, wicket)"
    )
    fielders = array_join(transform("wicket.fielders.name", clean_text), "; ")
    return wickets.select(
        "delivery_id",
        "match_id",
        "wicket_number",
        "is_super_over",
        "bowler",
        clean_text("wicket.player_out").alias("player_out"),
        clean_text("wicket.kind").alias("dismissal_kind"),
        clean_text(fielders).alias("fielders"),
        is_team_wicket(col("wicket.kind")).alias("is_team_wicket"),
        is_bowler_wicket(col("wicket.kind")).alias("is_bowler_wicket"),
    )


@cache
def document_totals() -> Column:
    """Aggregate a document's ``innings`` array (``TOTALS_SCHEMA``) without exploding it.

    Returns a struct of ``total_runs``, ``total_wickets`` and ``deliveries`` over the same balls as
    ``deliveries()``, excluding super overs.
    """

    def build_totals(runs: Column, wickets: Column, ball_count: Column) -> Column:
        return struct(
            runs.alias("total_runs"),
            wickets.alias("total_wickets"),
            ball_count.alias("deliveries"),
        )

    def add_ball(acc: Column, ball: Column) -> Column:
        wickets = array_size(F.filter(ball.wickets.kind, is_team_wicket))
        updated_totals = build_totals(
            acc.total_runs + coalesce(ball.runs.total, zero),
            acc.total_wickets + coalesce(wickets, zero),
            acc.deliveries + 1,
        )
        is_valid = (trim(ball.batter) != "") & (trim(ball.bowler) != "")
        return when(is_valid, updated_totals).otherwise(acc)

    zero = lit(0).cast("bigint")
    regular_innings = F.filter(
        "innings", lambda innings: ~innings.super_over.eqNullSafe(True)
    )
    overs = flatten(array_compact(regular_innings.overs))
    valid_overs = F.filter(overs, lambda over: over["over"].try_cast("int").isNotNull())
    balls = flatten(array_compact(valid_overs.deliveries))
    return aggregate(balls, build_totals(zero, zero, zero), add_ball)


def _explode_innings(documents: DataFrame, ball_fields: str) -> DataFrame:
    """Return one row per innings with its ``overs``, adding ``ball_fields`` to the ball schema."""
    schema = f"""struct<innings: array<struct<
        team: string,
        super_over: boolean,
        overs: array<struct<
            over: bigint,
            deliveries: array<struct<batter: string, bowler: string, {ball_fields}>>
        >>
    >>>"""
    innings = with_payload_fields(documents, schema).selectExpr(
        "*", "posexplode(innings) AS (innings_number, turn)"
    )
    return innings.selectExpr(
        "match_id",
        "innings_number",
        "turn.team AS batting_team",
        "turn.super_over IS TRUE AS is_super_over",
        "turn.overs",
        *LINEAGE,
    )


def _explode_balls(innings: DataFrame) -> DataFrame:
    return (
        innings.selectExpr("*", "inline(overs)")
        .selectExpr("*", "posexplode(deliveries) AS (ball_number, ball)")
        .select(*_ball_columns())
        .filter("batter IS NOT NULL AND bowler IS NOT NULL AND over_number IS NOT NULL")
    )


@built_once
def _ball_columns() -> Columns:
    over_number = col("over").try_cast("int")
    key_columns = (
        "match_id",
        "innings_number",
        over_number.alias("over_number"),
        "ball_number",
    )
    return (
        concat_ws("-", *key_columns).alias("delivery_id"),
        *key_columns,
        "batting_team",
        "is_super_over",
        clean_text("ball.batter").alias("batter"),
        clean_text("ball.bowler").alias("bowler"),
        "ball",
        *LINEAGE,
    )


@built_once
def _delivery_columns() -> Columns:
    def get_runs(field_path: str) -> Column:
        return coalesce(f"ball.{field_path}", lit(0))

    def count_wickets(is_credited: Callable[[Column], Column]) -> Column:
        wicket_count = array_size(F.filter("ball.wickets.kind", is_credited))
        return coalesce(wicket_count, lit(0)).cast("bigint")

    return (
        "delivery_id",
        *BALL_POSITION,
        "batting_team",
        "is_super_over",
        "batter",
        "bowler",
        clean_text("ball.non_striker").alias("non_striker"),
        get_runs("runs.batter").alias("batter_runs"),
        get_runs("runs.extras").alias("extra_runs"),
        get_runs("runs.total").alias("total_runs"),
        get_runs("extras.wides").alias("wides"),
        get_runs("extras.noballs").alias("no_balls"),
        get_runs("extras.byes").alias("byes"),
        get_runs("extras.legbyes").alias("leg_byes"),
        get_runs("extras.penalty").alias("penalty_runs"),
        coalesce("ball.runs.non_boundary", lit(False)).alias("is_non_boundary"),
        count_wickets(is_team_wicket).alias("team_wickets"),
        count_wickets(is_bowler_wicket).alias("bowler_wickets"),
        clean_text(get("ball.wickets.player_out", 0)).alias("player_out"),
        clean_text(get("ball.wickets.kind", 0)).alias("dismissal_kind"),
        *LINEAGE,
    )
