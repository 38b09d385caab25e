"""Standardize team name variants to a canonical name."""

from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    flatten,
    initcap,
    isnotnull,
    left,
    length,
    lit,
    lower,
    map_keys,
    octet_length,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

from wicketlake.functions.payload import with_payload_fields

MAX_INLINED_RENAMES = 100

_TEAM_NAMES_SCHEMA = """struct<
    info: struct<
        teams: array<string>,
        toss: struct<winner: string>,
        outcome: struct<winner: string, eliminator: string>,
        players: map<string, array<string>>
    >,
    innings: array<struct<team: string>>
>"""


def standardize(df: DataFrame, team_renames: DataFrame, *columns: str) -> DataFrame:
    """Map former team names in ``columns`` to their current names and capitalize all others.

    A small rename table is inlined as a map literal. A larger one is joined.
    """
    renames = _collect_limited_renames(team_renames)
    if len(renames) <= MAX_INLINED_RENAMES:
        return df.withColumns(
            {column: _standardize_inline(column, renames) for column in columns}
        )
    for column in columns:
        df = (
            df.join(team_renames, _lookup_key(column) == col("old_name"), "left")
            .withColumn(column, _standard_name(column, col("new_name")))
            .drop("old_name", "new_name")
        )
    return df


def spellings(raw_matches: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Return each distinct team spelling in any loaded match version, with its canonical name."""
    name_arrays = array(
        "info.teams",
        array("info.toss.winner", "info.outcome.winner", "info.outcome.eliminator"),
        map_keys("info.players"),
        "innings.team",
    )
    return (
        with_payload_fields(raw_matches, _TEAM_NAMES_SCHEMA)
        .select(explode(flatten(array_compact(name_arrays))).alias("spelling"))
        .dropna()
        .distinct()
        .join(team_renames, _lookup_key("spelling") == col("old_name"), "left")
        .select(
            "spelling",
            _standard_name("spelling", col("new_name")).alias("team_name"),
            isnotnull("old_name").alias("is_renamed"),
        )
    )


def _lookup_key(column: str) -> Column:
    return upper(trim(column))


def _standard_name(column: str, new_name: Column) -> Column:
    """Return ``new_name``, falling back to the trimmed name with each word capitalized.

    Non-ASCII names bypass ``initcap``, whose title case differs from upper case for a few letters.
    """

    def capitalize_word(word: Column) -> Column:
        initial = left(word, lit(1))
        return concat(upper(initial), substr(lower(word), length(lower(initial)) + 1))

    name = trim(column)
    capitalized_name = array_join(transform(split(name, " "), capitalize_word), " ")
    is_ascii = length(name) == octet_length(name)
    return coalesce(new_name, when(is_ascii, initcap(name)).otherwise(capitalized_name))


@lru_cache(maxsize=8)
def _collect_limited_renames(team_renames: DataFrame) -> tuple[Row, ...]:
    """Collect at most one row over the inline limit, enough to detect whether it is exceeded."""
    return tuple(team_renames.take(MAX_INLINED_RENAMES + 1))


@lru_cache(maxsize=64)
def _standardize_inline(column: str, renames: tuple[Row, ...]) -> Column:
    keys_and_values = chain.from_iterable(
        (rename.old_name, rename.new_name) for rename in renames
    )
    rename_map = create_map(*map(lit, keys_and_values)).cast("map<string,string>")
    return _standard_name(column, rename_map[_lookup_key(column)])
