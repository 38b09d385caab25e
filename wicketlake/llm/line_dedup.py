"""Remove boilerplate by deduplicating long lines that appear in many documents.

Line hashes are stored in sorted runs, organised into levels. Each batch is anti-joined against the
existing runs and written as a new run; a full level is compacted into one run in the next level.
All runs share the same bucketing, so joins and compaction do not shuffle them. Only the DataFrame
API is used.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    size,
    split,
    unhex,
    when,
)

from wicketlake.llm.corpus import (
    document_key,
    split_by_id_descending,
    text_or_empty,
    with_findings,
)
from wicketlake.llm.expressions import lower_ascii, drop_positions
from wicketlake.llm.salting import add_salt, salted_join, collect_salts
from wicketlake.llm.sorted_tables import SortedTable, get_or_create_index_settings
from wicketlake.storage.scratch import materialize, working_copy, working_folder
from wicketlake.storage.table_group import TableGroup

MIN_DOCS = 3
MIN_LENGTH = 20

_WHITESPACE = " \t\n\x0b\x0c\r"
_RUN_SCHEMA = "line_hash binary, n_docs bigint, keep_id bigint"


class LineIndex:
    """Incremental index of each line's document count and largest ``doc_id``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters; lines shorter than
    ``min_length`` are ignored. Once a run counts a line in ``min_docs`` documents, later batches
    record it only if they have a larger id for it, so counts are exact up to ``min_docs``.

    Rows that share a ``doc_id`` count as one document and must arrive in the same batch. Rows with
    a null id also count as one document, ranked lowest. An existing index keeps its settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        min_docs: int = MIN_DOCS,
        min_length: int = MIN_LENGTH,
        runs_per_level: int = 3,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        self._spark = spark
        self._levels = TableGroup(spark, root)
        self._settings = get_or_create_index_settings(
            spark,
            root,
            buckets,
            min_docs=min_docs,
            min_length=min_length,
            runs_per_level=runs_per_level,
        )

    @property
    def batches(self) -> int:
        """The number of committed batches, which is also the next batch id."""
        return self._levels.version

    def levels(self) -> list[list[str]]:
        """Return the run directories of each level, from the newest level to the oldest."""
        depth = self.batches.bit_length()
        return [self._levels.locations(f"level{level}") for level in range(depth)]

    def add(self, docs: DataFrame, batch_id: int) -> None:
        """Index a batch under its zero-based ``batch_id``, skipping it if already committed."""
        if batch_id > self.batches:
            raise ValueError(
                f"Batch {self.batches} must be added before batch {batch_id}"
            )
        if batch_id == self.batches:
            self.add_lines(self.lines(docs))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate lines as in ``remove_repeated_lines``, using all batches indexed so far."""
        return _drop_lines(docs, self.surplus(self.lines(docs)), with_counts=True)

    def lines(self, docs: DataFrame) -> DataFrame:
        """Return ``key``, ``doc_id``, ``position`` and a 128-bit ``line_hash`` per long line."""
        lines = docs.select(document_key(), "doc_id", "text").select(
            "key", "doc_id", posexplode(_split_lines()).alias("position", "line")
        )
        stripped = btrim("line", lit(_WHITESPACE))
        return lines.filter(length(stripped) >= self._settings["min_length"]).select(
            "key",
            "doc_id",
            "position",
            unhex(md5(lower_ascii(stripped))).alias("line_hash"),
        )

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Return the batch's index entries that could change which lines are removed."""
        line_docs = lines.select("line_hash", "doc_id").distinct()
        entries = line_docs.groupBy("line_hash").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("keep_id")
        )
        for run in self._runs():
            repeated = run.filter(self._is_repeated()).toDF(
                "run_hash", "run_docs", "run_keep_id"
            )
            same_line = col("line_hash") == col("run_hash")
            no_larger_id = isnull("keep_id") | (col("keep_id") <= col("run_keep_id"))
            entries = entries.join(repeated, same_line & no_larger_id, "left_anti")
        return entries

    def add_lines(self, lines: DataFrame) -> None:
        """Write the next batch as a run, compact any full levels, and commit atomically."""
        entries, updates = self.unsettled(lines), {}
        for level in (f"level{depth}" for depth in count()):
            location = self._levels.new_location(level)
            self._table(location).append(entries)
            updates[level] = [*self._levels.locations(level), location]
            if len(updates[level]) < self._settings["runs_per_level"]:
                break
            entries = _merged(
                [self._table(location).read() for location in updates[level]]
            )
            updates[level] = []
        self._levels.commit(updates)

    def repeated(self) -> DataFrame:
        """Return ``line_hash`` and ``keep_id`` for lines in at least ``min_docs`` documents."""
        runs = self._runs() or [self._levels.read("level0", _RUN_SCHEMA)]
        return _merged(runs).filter(self._is_repeated()).drop("n_docs")

    def surplus(self, lines: DataFrame) -> DataFrame:
        """Return the ``positions`` of the duplicate lines to drop for each affected ``key``."""
        lines = add_salt(lines, "key", "position")
        keep_ids = (
            lines.groupBy("line_hash")
            .agg(collect_salts())
            .join(self.repeated(), "line_hash")
        )
        return (
            salted_join(lines, keep_ids, "line_hash")
            .filter(~col("doc_id").eqNullSafe(col("keep_id")))
            .groupBy("key")
            .agg(collect_set("position").alias("positions"))
        )

    def _is_repeated(self) -> Column:
        return col("n_docs") >= self._settings["min_docs"]

    def _runs(self) -> list[DataFrame]:
        return [
            self._table(location).read()
            for level in self.levels()
            for location in level
        ]

    def _table(self, location: str) -> SortedTable:
        buckets = self._settings["buckets"]
        return SortedTable(self._spark, location, _RUN_SCHEMA, "line_hash", buckets)


def remove_repeated_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    min_length: int = MIN_LENGTH,
    n_batches: int = 4,
    with_counts: bool = True,
) -> DataFrame:
    """Take lines found in ``min_docs`` documents out of all but the one with the largest id.

    Replaces ``text``; ``with_counts`` adds ``n_lines`` (before) and ``n_dropped``. A null or empty
    text is one empty line and stays as it is; a text that loses every line becomes empty. See
    ``LineIndex`` for how lines and ids compare. The documents pass through a temporary index in
    ``batches`` ranges of ids, which does not affect the result.
    """
    with working_folder(docs.sparkSession, "line-index") as root:
        index = LineIndex(docs.sparkSession, root, min_docs, min_length)
        with working_copy(index.lines(docs)) as lines:
            for batch in split_by_id_descending(lines, n_batches):
                index.add_lines(batch)
            duplicates = materialize(index.surplus(lines), "surplus-lines")
    return _drop_lines(docs, duplicates, with_counts)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _merged(runs: list[DataFrame]) -> DataFrame:
    by_line = reduce(DataFrame.union, runs).groupBy("line_hash")
    return by_line.agg(
        F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id")
    )


def _drop_lines(docs: DataFrame, duplicates: DataFrame, with_counts: bool) -> DataFrame:
    def build_columns(finding: Column) -> dict[str, Column]:
        cleaned_text = array_join(
            drop_positions(_split_lines(), finding["positions"]), "\n"
        )
        text = {"text": when(finding.isNotNull(), cleaned_text).otherwise(col("text"))}
        counts = {
            "n_lines": size(_split_lines()).cast("long"),
            "n_dropped": coalesce(array_size(finding["positions"]), lit(0)).cast(
                "long"
            ),
        }
        return text | counts if with_counts else text

    return with_findings(docs, duplicates, build_columns)
