"""Run all checks in a data quality suite, store the report, and return a pass/fail result."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ladderbook.operators.staging import read_staged_tables
from ladderbook.plans.marts import read_marts
from ladderbook.quality.declared import staging_quality_report
from ladderbook.quality.marts import mart_quality_report
from ladderbook.quality.plausibility import (
    PlausibilityThresholds,
    mart_statistical_checks,
)
from ladderbook.sources.schemas import Book
from ladderbook.sources.store import Store


class DataQualityError(RuntimeError):
    """Raised to prevent the use of data that failed its quality checks."""


@dataclass(frozen=True)
class AuditResult:
    """A stored quality report and its number of failed checks."""

    report: DataFrame
    failed_checks: int
    location: str

    @property
    def passed(self) -> bool:
        """Whether all checks passed, so the data may be used downstream."""
        return self.failed_checks == 0

    def require_passed(self) -> None:
        """Raise :class:`DataQualityError` if any check failed."""
        if not self.passed:
            raise DataQualityError(
                f"{self.failed_checks} checks failed; see {self.location}"
            )


def audit_sources(raw_book: Book, target: str, **notes) -> AuditResult:
    """Validate a raw book against the 28 declared rules."""
    return _publish_report(staging_quality_report(raw_book), target, **notes)


def audit_marts(
    spark: SparkSession, marts: str, source: str, target: str, **notes
) -> AuditResult:
    """Run the 20 rules and assertions on the stored ``marts``, against the book at ``source``."""
    claims, ledger = read_staged_tables(spark, source, "claims", "claim_transactions")
    report = mart_quality_report(read_marts(Store(spark, marts)), claims, ledger)
    return _publish_report(report, target, **notes)


def audit_plausibility(
    marts: Store,
    target: str,
    thresholds: PlausibilityThresholds = PlausibilityThresholds(),
    **notes,
) -> AuditResult:
    """Run the statistical checks on stored marts."""
    return _publish_report(
        mart_statistical_checks(read_marts(marts), thresholds), target, **notes
    )


def _publish_report(report: DataFrame, target: str, **notes) -> AuditResult:
    """Publish the ``report`` table with a ``failed_checks`` note for downstream jobs."""
    store = Store(report.sparkSession, target)
    files = store.write("report", report.repartition(1))
    stored_report = store.scan(files)
    failed_count = stored_report.filter("NOT passed").count()
    store.commit(
        {"report": files}, **({"build": None} | notes), failed_checks=failed_count
    )
    return AuditResult(stored_report, failed_count, target)
