"""The second scorer's live feed, which emits one event per ball and resends it to correct it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from wicketlake.functions.payload import clean_text, with_payload_fields
from wicketlake.models.balls import BALL_POSITION
from wicketlake.models.team_names import standardize
from wicketlake.operators.preference import newest_first, deduplicate_by_rank

_BALL_SCHEMA = """struct<
    match_id: string, innings: bigint, over: bigint, ball: bigint,
    team: string, batter: string, bowler: string, runs: bigint, wicket_kind: string
>"""


def parse_ball_events(raw_deliveries: DataFrame) -> DataFrame:
    """Parse feed events, dropping those with a null in any ``BALL_POSITION`` key column."""
    events = with_payload_fields(raw_deliveries, _BALL_SCHEMA).select(
        clean_text("match_id").alias("match_id"),
        col("innings").try_cast("int").alias("innings_number"),
        col("over").try_cast("int").alias("over_number"),
        col("ball").try_cast("int").alias("ball_number"),
        col("team").alias("batting_team"),
        clean_text("batter").alias("batter"),
        clean_text("bowler").alias("bowler"),
        coalesce("runs", lit(0)).alias("total_runs"),
        clean_text("wicket_kind").alias("wicket_kind"),
        "loaded_at",
        "file_hash",
        "record_id",
    )
    return events.dropna(subset=list(BALL_POSITION))


def ball_event_rank() -> Column:
    """Return a sort key that ranks a ball's most recently loaded event first."""
    return struct(newest_first("loaded_at"), "file_hash", "record_id")


def current_balls(raw_deliveries: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Return the latest event per ball, removing duplicates and applying corrections."""
    balls = deduplicate_by_rank(
        parse_ball_events(raw_deliveries), BALL_POSITION, ball_event_rank()
    )
    return standardize(
        balls.drop("file_hash", "record_id"), team_renames, "batting_team"
    )
