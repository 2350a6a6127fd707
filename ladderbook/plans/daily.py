"""The daily reserving pipeline: clean, load, build, validate, then release or block.

Each step reads the stored output of the previous step, so it can also run independently.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ladderbook.plans.audit import (
    AuditResult,
    audit_marts,
    audit_plausibility,
    audit_sources,
)
from ladderbook.plans.marts import build_marts
from ladderbook.plans.refresh import full_refresh
from ladderbook.plans.silver import bronze_to_silver
from ladderbook.session import run_concurrently, generate_unique_name
from ladderbook.sources.scans import scan_book
from ladderbook.sources.store import Store

BLOCKING_AUDITS = ("sources", "marts")
"""The audits whose 48 rules must all pass before a release."""


@dataclass(frozen=True)
class DailyRunResult:
    """The marts built by a run, their audit results, and whether they were released."""

    marts: Store
    verdicts: dict[str, AuditResult]
    released: bool

    @property
    def failed_checks(self) -> int:
        """The number of failures among the 48 source and mart rules."""
        return sum(self.verdicts[name].failed_checks for name in BLOCKING_AUDITS)


def daily_reserving_run(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str | None = None,
    incurred_tail: float = 1.0,
    require_plausible: bool = False,
) -> DailyRunResult:
    """Run the pipeline from the raw book at ``source`` to released reserves under ``target``.

    The steps publish the stores ``silver``, ``live``, ``marts`` and ``quality/...``, and a failed
    step aborts the run. Consumers read the ``release`` store, which points to the new marts only
    if every rule passes. The statistical checks are advisory unless ``require_plausible`` is set.

    An interrupted run is safe to restart. Given the same ``run_id``, such as the business date,
    it skips the cleaning and loading steps that already completed.
    """
    run_id = run_id or generate_unique_name()

    def run_step_once(zone: str, step: Callable[[str], Store]) -> Store:
        store = Store(spark, f"{target}/{zone}")
        if store.notes.get("finished") != [run_id, store.version]:
            store = step(store.root)
            store.commit({}, finished=[run_id, store.version + 1])
        return store

    silver = run_step_once("silver", lambda root: bronze_to_silver(spark, source, root))
    live = run_step_once("live", lambda root: full_refresh(spark, silver.root, root))
    marts = build_marts(spark, live.root, f"{target}/marts", incurred_tail)
    audit_results = check_build(spark, live.root, marts.root, f"{target}/quality")
    released = release_build(
        spark,
        marts.root,
        f"{target}/quality",
        f"{target}/release",
        run_id,
        require_plausible,
    )
    return DailyRunResult(Store(spark, marts.root), audit_results, released)


def check_build(
    spark: SparkSession, source: str, marts: str, target: str
) -> dict[str, AuditResult]:
    """Run all checks on stored ``marts`` and their ``source``, and store the reports at ``target``.

    Each report records the id of the audited build.
    """
    mart_store = Store(spark, marts)
    notes = {"build": _build_id(mart_store)}
    audits = {
        "sources": lambda root: audit_sources(scan_book(spark, source), root, **notes),
        "marts": lambda root: audit_marts(spark, marts, source, root, **notes),
        "plausibility": lambda root: audit_plausibility(mart_store, root, **notes),
    }
    return run_concurrently(
        spark, lambda name: audits[name](f"{target}/{name}"), audits
    )


def release_build(
    spark: SparkSession,
    marts: str,
    quality: str,
    target: str,
    run_id: str | None = None,
    require_plausible: bool = False,
) -> bool:
    """Release ``marts`` to ``target`` if the reports at ``quality`` show that this build passed.

    An unaudited build is blocked like a failed one. Returns whether the build was released.
    """
    mart_store = Store(spark, marts)
    blocking_audits = (
        [*BLOCKING_AUDITS, "plausibility"] if require_plausible else BLOCKING_AUDITS
    )
    report_notes = (Store(spark, f"{quality}/{name}").notes for name in blocking_audits)
    passed = all(
        notes.get("build") == _build_id(mart_store) and not notes["failed_checks"]
        for notes in report_notes
    )
    if passed:
        mart_store.release(target, run_id=run_id)
    return passed


def _build_id(marts: Store) -> list[str]:
    return sorted(load for files in marts.tables.values() for load in files.loads())
