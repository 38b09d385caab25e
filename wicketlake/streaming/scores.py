"""Live innings scores from the streaming delivery feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from wicketlake.models import feed
from wicketlake.models.balls import BALL_POSITION, is_team_wicket
from wicketlake.streaming.corrections import build_signed_changelog
from wicketlake.streaming.runner import upsert_aggregate

_INNINGS_KEYS = ("match_id", "innings_number")
# Each state entry covers this many overs and balls per over, enough for any regular innings.
_BLOCK_SIZE = 32


def maintain_scores(raw_deliveries: DataFrame, root: str) -> DataFrame:
    """Upsert the score of each innings into a table at ``root``, and return that table.

    When a ball is resent, its previous contribution is retracted and its latest event is added.
    This never decreases its over number or load time, so the max aggregates need no retraction.
    """
    block_keys = (
        floor(col(col_name) / _BLOCK_SIZE)
        for col_name in ("over_number", "ball_number")
    )
    changelog = build_signed_changelog(
        feed.parse_ball_events(raw_deliveries),
        BALL_POSITION,
        feed.ball_event_rank(),
        values=[
            *_INNINGS_KEYS,
            "over_number",
            "total_runs",
            "wicket_kind",
            "loaded_at",
        ],
        root=f"{root}/balls",
        group=[*_INNINGS_KEYS, *block_keys],
    )
    sign = col("sign")
    scores = changelog.groupBy(*_INNINGS_KEYS).agg(
        F.sum(sign).alias("deliveries"),
        F.sum(sign * col("total_runs")).alias("runs"),
        F.sum(sign * is_team_wicket(col("wicket_kind")).cast("int")).alias("wickets"),
        F.max("over_number").alias("last_over"),
        F.max("loaded_at").alias("updated_at"),
    )
    return upsert_aggregate(scores, root, "scores", _INNINGS_KEYS)
