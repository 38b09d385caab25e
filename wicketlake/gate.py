"""Quality gates that determine whether a pipeline step succeeded."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

_log = logging.getLogger(__name__)


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails. The stored report lists the errors."""


@dataclass(frozen=True)
class Gate:
    """Result of a quality check: the full report and the number of error rows."""

    subject: str
    report: DataFrame
    errors: int

    @classmethod
    def over(cls, subject: str, report: DataFrame, is_error: Column) -> "Gate":
        gate = cls(subject, report, report.filter(is_error).count())
        if not gate.passed:
            _log.warning("%d %s failed", gate.errors, subject)
        return gate

    @property
    def passed(self) -> bool:
        return self.errors == 0

    def require(self) -> DataFrame:
        """Return the report, or raise ``QualityGateError`` if the check failed."""
        if not self.passed:
            raise QualityGateError(f"{self.errors} {self.subject} failed")
        return self.report
