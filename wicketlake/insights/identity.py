"""Entity resolution: group the player names that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from wicketlake.functions.payload import clean_text
from wicketlake.models import documents
from wicketlake.operators.combine import merge_on_keys
from wicketlake.operators.components import connected_components
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.storage.scratch import materialize

_REGISTRY_SCHEMA = "struct<registry: struct<people: map<string, string>>>"


def registry_links(raw_matches: DataFrame) -> DataFrame:
    """Return the distinct ``(player_name, registry_id)`` pairs in the current documents."""
    headers = documents.headers(documents.match_copies(raw_matches, _REGISTRY_SCHEMA))
    return (
        documents.current(headers)
        .select(explode("info.registry.people").alias("name", "id"))
        .select(
            clean_text("name").alias("player_name"),
            clean_text("id").alias("registry_id"),
        )
        .dropna()
        .distinct()
    )


def people(links: DataFrame) -> DataFrame:
    """Resolve each name to a person, defined as a connected component of names and ids.

    Spelling variants share an id, and reissued ids share a name. Only names with multiple ids
    connect different ids, so the graph search covers a small subset of the links.
    """
    links = materialize(links, "links")
    names = links.groupBy("player_name").agg(F.min("registry_id").alias("first_id"))
    merged_ids = connected_components(
        left_join_lookup(links, names, ["player_name"]).select(
            "registry_id", "first_id"
        )
    )
    resolved = left_join_lookup(
        names, merged_ids.toDF("first_id", "root"), ["first_id"]
    ).select("player_name", coalesce("root", "first_id").alias("person_id"))
    name_counts = resolved.groupBy("person_id").agg(count("*").alias("name_count"))
    id_counts = merged_ids.groupBy(col("root").alias("person_id")).agg(
        (count("*") + 1).alias("id_count")
    )
    component_sizes = merge_on_keys([name_counts, id_counts], ["person_id"]).fillna(
        1, "id_count"
    )
    return left_join_lookup(resolved, component_sizes, ["person_id"])
