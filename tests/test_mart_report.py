"""Failure counts and scan counts for the ledger checks in the mart quality report."""

import pytest

from ladderbook.operators.skew import HOT_KEY_ROWS_CONF
from ladderbook.operators.staging import read_staged
from ladderbook.plans.marts import publish_marts, read_marts
from ladderbook.quality.marts import mart_quality_report
from tests.support import (
    claim,
    event,
    measured,
    collect_sorted,
    settings,
    make_staged_df,
    write_tables,
)


def ledger_failures(spark, base_dir, headers, events) -> tuple[list[int], int]:
    """Return failure counts for the three ledger checks and the total rows read by the report."""
    source = write_tables(base_dir / "book", {"claim_transactions": events})
    ledger = read_staged(spark, source, "claim_transactions")
    truth = make_staged_df(spark, "claims_truth", [])
    marts = read_marts(publish_marts(ledger, truth, f"{base_dir}/marts"))
    with measured(spark) as metrics:
        report = mart_quality_report(
            marts, make_staged_df(spark, "claims", headers), ledger
        )
        failures_by_check = dict(collect_sorted(report, "check_name", "failures"))
    check_names = ("event_order", "closed_no_reserve", "triangle_reconciles")
    return [failures_by_check[name] for name in check_names], metrics["read_rows"]


@pytest.mark.parametrize(
    "day, early, scans", [("2025-02-01", 0, 1), ("2025-01-31", 1, 2)]
)
def test_ledger_is_rescanned_only_to_count_early_events(
    spark, tmp_path, day, early, scans
):
    events = [event(n, 1, "2025-03-01") for n in range(1, 2000)] + [event(0, 2, day)]
    failures, rows_read = ledger_failures(spark, tmp_path, [claim(1), claim(2)], events)
    assert failures == [early, 0, 0]
    assert rows_read < (scans + 0.1) * len(events)


@pytest.mark.parametrize("hot_key_rows", ["3", "50000"])
def test_failure_counts_include_nulls_duplicates_and_header_versions(
    spark, tmp_path, hot_key_rows
):
    headers = [
        *[claim(1, status="Closed")] * 2,
        claim(1, report_date="2025-04-01"),
        claim(2, report_date="2025-01-01"),
        claim(3, report_date=None, status="Closed"),
        claim(None, status="Closed"),
    ]
    events = [
        # Two duplicates predate all three headers' report dates; the next predates only the last.
        *[event(1, 1, "2025-01-15", reserved=5.0)] * 2,
        event(None, 1, "2025-03-01", paid=None, reserved=-5.0),
        event(2, 1, "2025-05-01"),
        # Fails despite the null date because the claim was reported before its accident.
        event(3, 2, "2025-05-01", transaction_date=None),
        event(4, 3, "2025-01-01", paid=2.0, reserved=None),
        event(5, None, "2025-01-01", paid=7.0, reserved=1.0),
        event(6, 9, "2025-01-01", paid=3.0),
    ]
    with settings(spark, {HOT_KEY_ROWS_CONF: hot_key_rows}):
        assert ledger_failures(spark, tmp_path, headers, events)[0] == [8, 1, 0]
