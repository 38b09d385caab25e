"""Find near-duplicate documents with an exact Jaccard similarity join on word shingles.

Text is tokenised on ASCII whitespace, with ASCII letters lowercased. Text shorter than one shingle
yields a single shingle of all its words. Null or blank text has no shingles and never matches. Rows
that share a ``doc_id`` are each compared by their own text. No match is missed at any corpus size.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    isnull,
    least,
    struct,
    when,
)

from wicketlake.llm import shingles
from wicketlake.llm.corpus import select_one_row_per_key
from wicketlake.llm.prefix_join import PrefixJoin
from wicketlake.llm.salting import add_salt, salted_join, collect_salts
from wicketlake.operators.combine import union_by_name
from wicketlake.storage.scratch import materialize, working_copy

_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS_PER_PASS = 24
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class JoinSettings:
    shingle_words: int = 5
    min_percent: int = 75
    """Minimum Jaccard similarity for two documents to match, as a percentage."""
    passes: int = 2
    """Number of scans used to count shingles. More passes use less disk for the same result."""

    def __post_init__(self):
        if (
            min(self.shingle_words, self.passes, self.min_percent) < 1
            or self.min_percent > 100
        ):
            raise ValueError(f"Out of range: {self}")


def find_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``key``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, or null if all its ids
    are null. ``is_first`` flags the rows with that id; if their texts differ, only the rows with
    one of those texts are flagged.
    """
    with _prefix_join_context(docs, settings) as (doc_sets, prefix_join):
        roots = prefix_join.sets.join(prefix_join.components(), "node", "left")
        roots = roots.select(
            "set_id", coalesce("root", "node").cast("string").alias("root")
        )
        min_key = F.min(struct(isnull("key.doc_id").alias("no_id"), "key")).alias(
            "first"
        )
        sets = doc_sets.groupBy("set_id").agg(
            min_key, collect_salts().alias("row_salts")
        )
        sets = sets.join(roots, "set_id", "left")
        sets = add_salt(
            sets.withColumn("root", coalesce("root", F.hex("set_id"))), "set_id"
        )
        components = sets.groupBy("root").agg(
            F.min("first").alias("first"), collect_salts()
        )
        canonical_keys = salted_join(sets.drop("first"), components, "root")
        assigned = salted_join(
            doc_sets, canonical_keys.withColumnRenamed("row_salts", "salts"), "set_id"
        )

        canonical_key = when(shingles.set_size() > 0, col("first.key")).otherwise(
            col("key")
        )
        result = assigned.select(
            "key.doc_id",
            shingles.set_size().alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == col("key")).alias("is_first"),
            "key",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest id per component. Blank texts are kept once per id."""
    return select_one_row_per_key(
        docs, find_components(docs, settings).filter("is_first")
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return all similar set pairs as ``doc_id``, ``other_id``, ``intersection`` and ``union``.

    Documents with identical shingle sets are represented once, by their smallest id. Unlike
    ``find_components``, the output grows quadratically with the size of a near-duplicate cluster.
    """
    with _prefix_join_context(docs, settings) as (doc_sets, prefix_join):
        ids = doc_sets.groupBy("set_id").agg(F.min("key.doc_id").alias("id"))
        ids = ids.join(prefix_join.sets, "set_id").select("node", "id")
        pairs = (
            prefix_join.links()
            .join(ids, "node")
            .join(ids.toDF("other", "other_id"), "other")
        )
        result = pairs.select(
            least("id", "other_id").alias("doc_id"),
            array_sort(array("id", "other_id"))[1].alias("other_id"),
            "intersection",
            "union",
        )
        return materialize(result, "links")


@contextmanager
def _prefix_join_context(
    docs: DataFrame, settings: JoinSettings
) -> Iterator[tuple[DataFrame, PrefixJoin]]:
    """Yield salted (``key``, ``set_id``) rows and their ``PrefixJoin``, cleaning up on exit."""
    spark = docs.sparkSession
    with ExitStack() as cleanup:
        # Every step is materialized, so its shuffle files need not wait for garbage collection.
        cleanup.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")

        def materialize_temp(df: DataFrame) -> DataFrame:
            return cleanup.enter_context(working_copy(df))

        doc_sets = materialize_temp(
            shingles.assign_set_ids(docs, settings.shingle_words)
        )
        hot_shingles = spark.sparkContext.broadcast(
            shingles.find_hot_shingles(doc_sets)
        )
        cleanup.callback(hot_shingles.destroy)
        n_shingles = doc_sets.agg(F.sum(shingles.set_size())).first()[0] or 0
        n_buckets = max(
            n_shingles // _SHINGLES_PER_BUCKET, _MIN_BUCKETS_PER_PASS * settings.passes
        )
        with ExitStack() as pass_cleanup:
            bucket_ranges = (
                range(start, n_buckets, settings.passes)
                for start in range(settings.passes)
            )
            width = settings.shingle_words
            min_percent = settings.min_percent
            pass_dfs = (
                shingles.find_shared_shingles(docs, width, min_percent, hot_shingles, r)
                for r in bucket_ranges
            )
            shared_shingles = union_by_name(
                pass_cleanup.enter_context(working_copy(df)) for df in pass_dfs
            )
            prefix_join = PrefixJoin(
                shared_shingles, settings.min_percent, materialize_temp
            )
        yield add_salt(doc_sets.select("key", "set_id"), "key"), prefix_join
