"""Current match results and season standings from a stream of match documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from wicketlake.models import documents, intermediate, staging
from wicketlake.models.marts import explode_match_teams
from wicketlake.streaming.corrections import build_signed_changelog
from wicketlake.streaming.runner import upsert_aggregate

_STANDINGS_KEYS = ("season", "team_name")


def maintain_results(
    raw_matches: DataFrame, team_renames: DataFrame, root: str
) -> DataFrame:
    """Upsert each match's current result into a table at ``root``, and return that table.

    The state store holds the header of each match's highest-ranked version, so a batch's cost
    depends only on the matches it contains, and the upsert never reads the target table.
    """
    results = _build_match_results(
        documents.current(_extract_match_headers(raw_matches)), team_renames
    )
    return upsert_aggregate(results, root, "matches", ["match_id"])


def maintain_standings(
    raw_matches: DataFrame, team_renames: DataFrame, root: str
) -> DataFrame:
    """Upsert match and win counts per season and team into a table at ``root``, and return it.

    When a higher-ranked version of a match arrives, the previous version's contribution is
    retracted and the new one is added, so standings never need a full recomputation.
    """
    changelog = build_signed_changelog(
        _build_match_results(_extract_match_headers(raw_matches), team_renames),
        ["match_id"],
        documents.copy_rank(),
        values=["season", "team_1", "team_2", "match_winner"],
        root=f"{root}/results",
    )
    # A team listed as both sides explodes into two rows, so each gets half weight to count the
    # match once. Weights are doubled to keep them integers, and the sum is halved below.
    match_weight = when(col("team_1").eqNullSafe(col("team_2")), 1).otherwise(2)
    standings = explode_match_teams(changelog).groupBy(*_STANDINGS_KEYS)
    standings = standings.agg(
        shiftright(F.sum(col("sign") * match_weight), 1).alias("matches"),
        F.sum(col("sign") * col("is_win")).alias("wins"),
    )
    return upsert_aggregate(standings, root, "standings", _STANDINGS_KEYS).filter(
        col("matches") > 0
    )


def _extract_match_headers(raw_matches: DataFrame) -> DataFrame:
    return documents.headers(
        documents.match_copies(raw_matches, documents.RESULT_SHAPE)
    )


def _build_match_results(headers: DataFrame, team_renames: DataFrame) -> DataFrame:
    return staging.matches(headers, team_renames).select(
        "match_id",
        "source_revision",
        "season",
        "match_date",
        "venue",
        "team_1",
        "team_2",
        intermediate.result_type().alias("result_type"),
        intermediate.match_winner().alias("match_winner"),
        "file_hash",
        "loaded_at",
    )
