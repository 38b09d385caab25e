"""Exact deduplication against a persistent index of text digests.

The index is bucketed and sorted by SHA-256. Each batch is aggregated to one row per digest and
anti-joined against the index, and the new digests are appended. The index is never shuffled or
rewritten when a batch is added. Only the DataFrame API is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from wicketlake.llm.corpus import (
    document_key,
    split_by_id_descending,
    select_one_row_per_key,
    text_or_empty,
)
from wicketlake.llm.salting import add_salt, salted_join, collect_salts
from wicketlake.llm.sorted_tables import SortedTable, get_or_create_index_settings
from wicketlake.operators.lookup import aggregate_and_anti_join
from wicketlake.storage.scratch import materialize, scratch_folder


class DigestIndex:
    """Maps the digest of every text seen so far to the ``keep_id`` of the retained document.

    Earlier batches take precedence. Within a batch the largest ``doc_id`` is retained, with nulls
    ranked last. Adding a batch is idempotent, so an interrupted job can be retried. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        buckets = get_or_create_index_settings(spark, root, buckets)["buckets"]
        schema = "digest binary, keep_id bigint"
        self._table = SortedTable(spark, f"{root}/digests", schema, "digest", buckets)

    @classmethod
    def empty(
        cls, spark: SparkSession, root: str, buckets: int | None = None
    ) -> "DigestIndex":
        """Create an index under ``root``, raising ``ValueError`` if it already has entries."""
        index = cls(spark, root, buckets)
        if not index.entries().isEmpty():
            raise ValueError(
                f"{root} already holds an index; use DigestIndex.admit to extend it"
            )
        return index

    def entries(self) -> DataFrame:
        return self._table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the new index entries for the given (``digest``, ``doc_id``) rows."""
        keep_id = F.max("doc_id").alias("keep_id")
        return aggregate_and_anti_join(
            digests.groupBy("digest"), self.entries(), "digest", keep_id
        )

    def add(self, digests: DataFrame) -> None:
        self._table.append(self.unseen(digests))

    def admit(self, docs: DataFrame) -> DataFrame:
        """Index a batch of documents and return one row for each retained document."""
        digests = materialize(_compute_digests(docs), "digests")
        self.add(digests)
        candidates = digests.groupBy("digest").agg(F.max("key").alias("key"))
        retained = candidates.join(self.entries(), "digest").filter(
            "keep_id <=> key.doc_id"
        )
        return select_one_row_per_key(docs, retained)

    def compacted(self, root: str, buckets: int | None = None) -> "DigestIndex":
        """Write a copy to an unused ``root``, compacting per-batch files into one per bucket.

        Pass more ``buckets`` if the index has outgrown its bucket count. This index is unchanged.
        """
        copy = DigestIndex.empty(
            self._table.spark, root, buckets or self._table.buckets
        )
        copy.add(self.entries().withColumnRenamed("keep_id", "doc_id"))
        return copy


def find_exact_duplicates(
    docs: DataFrame, n_batches: int = 3, index_root: str | None = None
) -> DataFrame:
    """Map each row to the document retained for its exact text: the one with the largest id.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 as ``digest``.
    Null and empty texts are treated as equal. Rows with the same text and id all count towards
    ``group_size``, and exactly one row per group is ``kept``.

    Documents are added to a new index in ``n_batches`` descending id ranges, which also reduces the
    size of each shuffle. Pass an unused ``index_root`` to persist the index for later batches.
    """
    spark = docs.sparkSession
    index = DigestIndex.empty(
        spark, index_root or scratch_folder(spark, "digest-index")
    )
    # Materialize the nondeterministic row ids before use so that a task retry cannot change them.
    numbered = (
        _compute_digests(docs)
        .drop("key")
        .withColumn("row", monotonically_increasing_id())
    )
    salted_digests = add_salt(materialize(numbered, "digests"), "row")
    for batch in split_by_id_descending(salted_digests, n_batches):
        index.add(batch)

    groups = salted_digests.groupBy("digest").agg(
        count("*").alias("group_size"),
        F.max(struct("doc_id", "row"))["row"].alias("kept_row"),
        collect_salts(),
    )
    return salted_join(
        salted_digests, groups.join(index.entries(), "digest"), "digest"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("row") == col("kept_row")).alias("kept"),
        "digest",
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id", document_key(), unhex(sha2(text_or_empty(), 256)).alias("digest")
    )
