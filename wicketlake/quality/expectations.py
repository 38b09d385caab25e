"""Column test types and the functions that evaluate them."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wicketlake.functions.literals import sql_literal
from wicketlake.models.registry import Models
from wicketlake.operators.combine import union_by_name
from wicketlake.operators.lookup import aggregate_and_anti_join
from wicketlake.storage.scratch import materialize

# Columns that identify a model's rows within a match; the first one present is reported.
ROW_IDS = ("delivery_id", "player_name", "team_name")

_REPEATS_AT_ONCE = 100_000
# Candidate values are hashed into at most this many buckets to limit the broadcast size.
_SLOTS = 2**22


class Severity(StrEnum):
    """The status reported for a failing test. Only errors fail the quality gate."""

    WARN = "warn"
    ERROR = "error"


@dataclass(frozen=True)
class ColumnTest(ABC):
    """Base class for a data quality test on a single column of a model."""

    model: str
    column: str
    severity: Severity = field(default=Severity.ERROR, kw_only=True)

    kind: ClassVar[str]
    reported_per: ClassVar[tuple[str, ...]] = ()
    """Columns (``match_id``, ``row_id``) to group violations by, in addition to the value."""

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"

    @abstractmethod
    def suspects(self) -> str:
        """Return a SQL predicate that selects failure candidates: rows that may fail the test."""


class NotNull(ColumnTest):
    """Check that the column has no nulls. Empty strings pass."""

    kind = "not_null"
    reported_per = ("match_id", "row_id")

    def suspects(self) -> str:
        return f"{self.column} IS NULL"


@dataclass(frozen=True)
class Satisfies(ColumnTest):
    """Check a SQL ``condition`` appended to the column, such as ``>= 0``. A null result fails."""

    condition: str

    kind = "satisfies"
    reported_per = ("match_id", "row_id")

    def suspects(self) -> str:
        return f"({self.column} {self.condition}) IS NOT TRUE"


@dataclass(frozen=True)
class AcceptedValues(ColumnTest):
    """Check that the column contains only the given ``values``. Nulls pass."""

    values: tuple[str | int, ...]

    kind = "accepted_values"

    def suspects(self) -> str:
        return f"{self.column} NOT IN ({', '.join(map(sql_literal, self.values))})"


class Unique(ColumnTest):
    """Check that the column has no duplicate values. Nulls are ignored."""

    kind = "unique"

    def suspects(self) -> str:
        return f"{self.column} IS NOT NULL"


@dataclass(frozen=True)
class Relationship(ColumnTest):
    """Check referential integrity: every value must exist in the parent column. Nulls pass."""

    parent: str
    parent_column: str

    kind = "relationship"
    reported_per = ("match_id",)

    def suspects(self) -> str:
        return f"{self.column} IS NOT NULL"


def violations(
    models: Models, tests: Sequence[ColumnTest], screen: bool = False
) -> DataFrame:
    """Return the test violations, prefixed with the metadata columns from ``describe_tests``.

    Each violation has a ``value``, plus ``match_id`` and ``row_id`` if the test reports them, and
    its row count in ``occurrences``. Regardless of the number of tests, each model is scanned
    once, candidates are counted in one aggregation, and each parent needs one anti join.

    ``screen`` prefilters the candidates. The result is the same with a much smaller shuffle, but
    a model may be scanned several times, so it is best suited to materialized models.
    """
    candidates = (_prefilter_candidates if screen else _all_failure_candidates)(
        models, dict(enumerate(tests))
    )
    test_metadata = describe_tests(candidates.sparkSession, tests)
    failures = (
        candidates.groupBy("test", "match_id", "row_id", "value")
        .agg(count("*").alias("occurrences"))
        .join(broadcast(test_metadata), "test")
        .filter((col("kind") != Unique.kind) | (col("occurrences") > 1))
    )
    test_by_parent = {
        _parent_reference(test): test
        for test in tests
        if isinstance(test, Relationship)
    }
    if test_by_parent:
        materialized = materialize(failures, "suspects")
        orphans = (
            _find_orphans(materialized, models, test)
            for test in test_by_parent.values()
        )
        failures = union_by_name(
            [materialized.filter(col("kind") != Relationship.kind), *orphans]
        )
    return failures.select(
        *test_metadata.columns, "match_id", "row_id", "value", "occurrences"
    )


def failing_rows(models: Models, tests: Sequence[ColumnTest]) -> DataFrame:
    """Explode the violations into one row per occurrence in the model."""
    chunk_starts = sequence(lit(1), "occurrences", lit(_REPEATS_AT_ONCE))
    chunk_end = least("occurrences", col("first") + _REPEATS_AT_ONCE - 1)
    return (
        violations(models, tests)
        .withColumn("first", explode(chunk_starts))
        .withColumn("occurrence", explode(sequence("first", chunk_end)))
        .drop("first")
    )


def describe_tests(spark: SparkSession, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return one metadata row per test. Candidates carry only its index, the ``test`` join key."""
    rows = [
        {
            "test": test_id,
            "test_name": test.name,
            "kind": test.kind,
            "model": test.model,
            "column_name": test.column,
            "parent": _parent_reference(test),
            "severity": test.severity.value,
        }
        for test_id, test in enumerate(tests)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _parent_reference(test: ColumnTest) -> str:
    return (
        f"{test.parent}.{test.parent_column}" if isinstance(test, Relationship) else ""
    )


def _find_orphans(
    candidates: DataFrame, models: Models, test: Relationship
) -> DataFrame:
    """Return candidates missing from the test's parent, looking up each distinct value once."""
    child_rows = candidates.filter(col("parent") == _parent_reference(test))
    parent_values = models[test.parent].selectExpr(
        f"string({test.parent_column}) AS value"
    )
    missing_values = aggregate_and_anti_join(
        child_rows.groupBy("value"), parent_values, "value"
    )
    return child_rows.join(missing_values, "value", "left_semi")


def _prefilter_candidates(models: Models, tests: Mapping[int, ColumnTest]) -> DataFrame:
    """Return failure candidates, pruning nearly all values that are unique or have a parent row."""
    remaining_tests, candidate_dfs = dict(tests), []
    for test_type, find_hashes in (
        (Unique, _find_duplicate_hashes),
        (Relationship, _find_unmatched_hashes),
    ):
        tests_of_type = {
            i: remaining_tests.pop(i)
            for i, test in tests.items()
            if isinstance(test, test_type)
        }
        if not tests_of_type:
            continue
        flagged_hashes = materialize(find_hashes(models, tests_of_type), "doubtful")
        test_ids = sorted(
            row.test for row in flagged_hashes.select("test").distinct().collect()
        )
        buckets = broadcast(
            flagged_hashes.select(pmod("digest", _SLOTS).alias("slot")).distinct()
        )
        candidates = _all_failure_candidates(
            models, {i: tests_of_type[i] for i in test_ids} or tests_of_type
        )
        in_bucket = pmod(xxhash64("value"), _SLOTS) == col("slot")
        candidate_dfs.append(
            candidates.join(buckets, in_bucket, "left_semi")
            if test_ids
            else candidates.limit(0)
        )
    if remaining_tests:
        candidate_dfs.append(_all_failure_candidates(models, remaining_tests))
    return union_by_name(candidate_dfs)


def _find_duplicate_hashes(models: Models, tests: Mapping[int, Unique]) -> DataFrame:
    hash_groups = _all_failure_candidates(models, tests).groupBy(
        "test", xxhash64("value").alias("digest")
    )
    return hash_groups.count().filter("count > 1").drop("count")


def _find_unmatched_hashes(
    models: Models, tests: Mapping[int, Relationship]
) -> DataFrame:
    """Hash the values missing from their parent, deduplicating across matches before the join."""
    test_by_parent = {_parent_reference(test): test for test in tests.values()}
    parent_values = union_by_name(
        models[test.parent].select(
            lit(name).alias("parent"), expr(f"string({test.parent_column}) AS value")
        )
        for name, test in test_by_parent.items()
    )
    parent = coalesce(
        *(when(col("test") == i, _parent_reference(test)) for i, test in tests.items())
    )
    child_values = (
        _all_failure_candidates(models, tests).select("test", "value").distinct()
    )
    unmatched = child_values.withColumn("parent", parent).join(
        parent_values, ["parent", "value"], "left_anti"
    )
    return unmatched.select("test", xxhash64("value").alias("digest"))


def _all_failure_candidates(
    models: Models, tests: Mapping[int, ColumnTest]
) -> DataFrame:
    model_names = dict.fromkeys(test.model for test in tests.values())
    return union_by_name(
        _find_failure_candidates(models[model], model, tests) for model in model_names
    )


def _find_failure_candidates(
    rows: DataFrame, model: str, tests: Mapping[int, ColumnTest]
) -> DataFrame:
    """Return one row for each (model row, test) pair where the row may fail the test."""

    def id_expr(test: ColumnTest, name: str, source_columns: Sequence[str]) -> str:
        available = [column for column in source_columns if column in rows.columns]
        return f"string({available[0] if available and name in test.reported_per else 'NULL'})"

    model_tests = {
        test_id: test for test_id, test in tests.items() if test.model == model
    }
    candidate_structs = ", ".join(
        f"""if({test.suspects()}, struct(
            {test_id} AS test,
            {id_expr(test, "match_id", ["match_id"])} AS match_id,
            {id_expr(test, "row_id", ROW_IDS)} AS row_id,
            string({test.column}) AS value), NULL)"""
        for test_id, test in model_tests.items()
    )
    return (
        rows.filter(" OR ".join(test.suspects() for test in model_tests.values()))
        .selectExpr(f"inline(array({candidate_structs}))")
        .filter("test IS NOT NULL")
    )
