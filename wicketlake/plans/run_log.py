"""Refresh run history, which also serves as a lock against concurrent refreshes."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wicketlake.storage.folder import Folder

_STARTED = ".started.json"
_ENDED = ".ended.json"
_STAGE = ".stage.json"
_STAGE_SCHEMA = (
    "run bigint, stage string, position int, time_limit_minutes double, accepted bigint, "
    "rejected bigint, status string, attempts int, seconds double"
)


class RefreshInProgressError(RuntimeError):
    """Raised when another refresh of this warehouse holds the lock."""


class RunLog:
    """Tracks runs with numbered start and end markers. Creating a start marker takes the lock."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def stages(self) -> DataFrame:
        """Return the stage records of all runs. ``status`` is pass, error or crashed."""
        reader = self._spark.read.schema(_STAGE_SCHEMA)
        return reader.json(self._folder.path, pathGlobFilter=f"*{_STAGE}")

    def record_stage(self, entry: dict) -> None:
        self._folder.create(
            _run_file_name(entry["run"], f"-{entry['position']}{_STAGE}"), entry
        )

    def last_outcome(self) -> dict | None:
        """Return the latest run's outcome, or None if there are no runs or it has not ended."""
        return self._folder.read(_run_file_name(self._last_number(), _ENDED))

    @contextmanager
    def exclusive_run(self, time_limit: timedelta | None) -> Iterator[dict]:
        """Hold the lock for a ``with`` block, and record the outcome that the block populates."""
        run_number = self.start(time_limit)
        outcome = {"run": run_number, "status": "crashed"}
        try:
            yield outcome
        finally:
            self._end(run_number, outcome)

    def start(self, time_limit: timedelta | None) -> int:
        """Acquire the lock and return the new run number.

        A killed process cannot write its end marker. Its lock expires after ``time_limit``, if
        set, or is released by calling ``abandon``.
        """
        last_run = self._last_number()
        now = datetime.now(UTC)
        if last_run and self.last_outcome() is None:
            expires_at = self._folder.read(_run_file_name(last_run, _STARTED))[
                "lapses_at"
            ]
            if expires_at is None or now < datetime.fromisoformat(expires_at):
                locked_until = expires_at or "it ends or is abandoned"
                raise RefreshInProgressError(
                    f"Run {last_run} holds the lock until {locked_until}"
                )
        expires_at = None if time_limit is None else (now + time_limit).isoformat()
        lock_record = {"started_at": now.isoformat(), "lapses_at": expires_at}
        try:
            self._folder.create(_run_file_name(last_run + 1, _STARTED), lock_record)
        except FileExistsError as error:
            raise RefreshInProgressError(
                f"Run {last_run + 1} has just started"
            ) from error
        return last_run + 1

    def abandon(self) -> None:
        """Release the lock of a run whose process is known to be dead."""
        if self._last_number() and self.last_outcome() is None:
            self._end(self._last_number(), {"status": "abandoned"})

    def _end(self, run_number: int, outcome: dict) -> None:
        ended_at = datetime.now(UTC).isoformat()
        self._folder.create(
            _run_file_name(run_number, _ENDED), {**outcome, "ended_at": ended_at}
        )

    def _last_number(self) -> int:
        file_name = self._folder.last(_STARTED)
        return int(file_name.removesuffix(_STARTED)) if file_name else 0


def _run_file_name(run_number: int, suffix: str) -> str:
    return f"{run_number:08d}{suffix}"
