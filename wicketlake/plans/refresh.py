"""The end-to-end refresh pipeline, from downloaded files to a tested star schema."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from threading import Event, Thread
from time import monotonic
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from wicketlake.gate import Gate
from wicketlake.ingest import load, publish, validate
from wicketlake.ingest.load import RawStore
from wicketlake.models.registry import Models
from wicketlake.plans.build import build, count_mart_rows
from wicketlake.plans.run_log import RunLog
from wicketlake.quality import suite
from wicketlake.quality.expectations import Severity
from wicketlake.quality.freshness import Freshness
from wicketlake.sources.tables import TableSource
from wicketlake.storage.warehouse import Layer, Warehouse

_log = logging.getLogger(__name__)

STAGES = ("publish", "validate", "load", "build", "test")


@dataclass(frozen=True)
class RefreshSettings:
    """Validation, retry and timeout settings. By default, freshness is evaluated as of now."""

    freshness: Freshness = field(default_factory=lambda: Freshness(datetime.now(UTC)))
    required_columns: validate.RequiredColumns = field(
        default_factory=lambda: validate.REQUIRED_COLUMNS
    )
    severities: Mapping[str, Severity] = field(default_factory=dict)
    earlier_loads: Mapping[str, str] = field(default_factory=dict)
    """Locations, by name, of the raw tables and ledger used to bootstrap a new warehouse."""
    retries: int = 2
    retry_delay: timedelta = timedelta(seconds=30)
    time_limit: timedelta | None = None
    """Optional refresh timeout. The lock also expires after it, even if the process was killed."""
    stage_time_limits: Mapping[str, timedelta] = field(default_factory=dict)
    """Per-attempt timeout for any of ``STAGES``. An attempt that times out counts as a crash."""
    all_column_tests: bool = False
    """Whether to also gate the refresh on all declared column tests in every layer."""

    def __post_init__(self):
        if unknown := sorted(set(self.stage_time_limits) - set(STAGES)):
            raise ValueError(f"There are no stages called {unknown}")


@dataclass(frozen=True)
class RefreshResult:
    """The per-file load results, persisted models and data test results of a refresh."""

    run: int
    files: Gate
    models: Models
    tests: Gate
    column_tests: Gate | None = None

    @property
    def succeeded(self) -> bool:
        """Whether no fetch was blocked and no test found an error."""
        return all(
            gate.passed for gate in (self.files, self.tests, self.column_tests) if gate
        )


def refresh(
    warehouse: Warehouse,
    files: DataFrame,
    team_renames: DataFrame,
    settings: RefreshSettings,
) -> RefreshResult:
    """Publish, validate and load ``files``, then rebuild and test the models.

    Invalid data does not abort the refresh: blocked fetches are skipped, the rest are loaded, and
    the run is recorded as failed. A stage that crashes is retried; once retries are exhausted, no
    later stage runs. Every stage is idempotent, so a refresh can be resumed by rerunning it.
    Each stage's status, counts, attempts and duration are written to the run log
    (see ``open_run_log``).
    """
    run_log = open_run_log(warehouse)

    def run_stage[T](
        name: str, func: Callable[[], T], count: Callable[[T], tuple[int, int]]
    ) -> T:
        limit = settings.stage_time_limits.get(name)
        start_time = monotonic()
        entry = {
            "run": outcome["run"],
            "stage": name,
            "position": STAGES.index(name) + 1,
            "time_limit_minutes": (
                None if limit is None else limit / timedelta(minutes=1)
            ),
            "status": "crashed",
            "attempts": 0,
        }

        def run_attempt() -> T:
            entry["attempts"] += 1
            with _deadline(warehouse.spark, limit):
                stage_result = func()
                entry["accepted"], entry["rejected"] = count(stage_result)
            entry["status"] = "error" if entry["rejected"] else "pass"
            return stage_result

        _log.info("Starting stage %s", name)
        outcome["last_stage"] = name
        try:
            return _run_with_retries(run_attempt, settings, expired)
        finally:
            run_log.record_stage(entry | {"seconds": monotonic() - start_time})

    def open_raw_store() -> RawStore:
        return RawStore(
            warehouse.spark, warehouse.folder(Layer.RAW), settings.earlier_loads
        )

    def validate_files() -> DataFrame:
        checked_files = validate.check_files(files, settings.required_columns)
        validate.report(warehouse, checked_files)
        return checked_files

    def load_files() -> Gate:
        return load.blocked_files_gate(
            load.load(open_raw_store(), files, validation_df)
        )

    def build_models() -> Models:
        return build(warehouse, inputs(open_raw_store(), team_renames))

    def run_model_tests() -> list[Gate]:
        gates = [suite.run_tests(warehouse, models, tests)]
        if settings.all_column_tests:
            gates.append(suite.run_column_tests(warehouse, models))
        return gates

    tests = suite.refresh_tests(settings.freshness, settings.severities)
    with (
        _deadline(warehouse.spark, settings.time_limit) as expired,
        run_log.exclusive_run(settings.time_limit) as outcome,
    ):
        raw_zone = f"{warehouse.root}/raw_zone"
        run_stage(
            "publish",
            lambda: publish.publish(files, raw_zone),
            _make_row_counter("published"),
        )
        validation_df = run_stage(
            "validate", validate_files, _make_row_counter("errors = ''")
        )
        loaded = run_stage("load", load_files, _count_records_and_blocked_files)
        models = run_stage("build", build_models, _count_total_mart_rows)
        test_gates = run_stage("test", run_model_tests, _count_tests_by_status)
        result = RefreshResult(outcome["run"], loaded, models, *test_gates)
        outcome.update(
            status="succeeded" if result.succeeded else "failed",
            blocked_files=loaded.errors,
            failed_tests=sum(gate.errors for gate in test_gates),
        )
    return result


def open_run_log(warehouse: Warehouse) -> RunLog:
    return RunLog(warehouse.spark, f"{warehouse.root}/runs")


def inputs(store: RawStore, team_renames: DataFrame) -> TableSource:
    """Return the models' table source: the persisted raw tables plus ``team_renames``."""
    return lambda name: team_renames if name == "team_renames" else store.table(name)


def _make_row_counter(condition: str) -> Callable[[DataFrame], tuple[int, int]]:
    accepted_count = count_if(expr(condition))
    return lambda df: df.agg(accepted_count, F.count("*") - accepted_count).first()


def _count_records_and_blocked_files(loaded: Gate) -> tuple[int, int]:
    return loaded.report.agg(F.sum("records_loaded")).first()[0] or 0, loaded.errors


def _count_total_mart_rows(models: Models) -> tuple[int, int]:
    return count_mart_rows(models).agg(F.sum("row_count")).first()[0], 0


def _count_tests_by_status(gates: list[Gate]) -> tuple[int, int]:
    failed_count = sum(gate.errors for gate in gates)
    return sum(gate.report.count() for gate in gates) - failed_count, failed_count


@contextmanager
def _deadline(spark: SparkSession, limit: timedelta | None) -> Iterator[Event]:
    """After ``limit``, set the yielded event and keep cancelling the block's Spark jobs."""
    sc = spark.sparkContext
    job_tag = f"refresh-{uuid4().hex}"
    expired, finished = Event(), Event()

    def cancel_on_timeout() -> None:
        while not finished.wait(1 if expired.is_set() else limit.total_seconds()):
            expired.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    if limit is not None:
        Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield expired
    except Exception as error:
        if expired.is_set():
            raise TimeoutError(f"Cancelled after {limit}") from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def _run_with_retries[T](
    func: Callable[[], T], settings: RefreshSettings, expired: Event
) -> T:
    retries_left = settings.retries
    while not expired.is_set():
        try:
            return func()
        except Exception:
            if retries_left == 0:
                raise
            retries_left -= 1
            _log.exception("The stage crashed")
            expired.wait(settings.retry_delay.total_seconds())
    raise TimeoutError(f"The refresh took longer than {settings.time_limit}")
