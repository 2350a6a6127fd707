"""The command line: one subcommand per job, for a shell or a scheduler.

The exit status is 0 on success and 3 if the job ran but its checks block the result.
"""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ladderbook.operators.backtest import backtest_summary
from ladderbook.operators.staging import read_staged
from ladderbook.plans import (
    audit,
    book,
    compaction,
    daily,
    incremental,
    inventory,
    marts,
    merges,
)
from ladderbook.plans.refresh import full_refresh
from ladderbook.plans.silver import bronze_to_silver, count_outcomes
from ladderbook.queries import catalog
from ladderbook.session import build_session
from ladderbook.sources.scans import scan_book, scan_table
from ladderbook.sources.schemas import BOOK_TABLES
from ladderbook.sources.store import Store
from ladderbook.streaming import alerts, balances, intake
from ladderbook.streaming.sink import read_inbox

EXIT_BLOCKED = 3

_MAX_SHOW_ROWS = 2**31 - 2

# Argument definitions for all subcommands; names starting with "--" are optional.
_ARGUMENTS = {
    "source": {"help": "folder of the input tables"},
    "target": {"help": "folder of the job's output"},
    "marts": {"help": "folder of stored marts"},
    "quality": {"help": "folder of the reports that the command check has stored"},
    "store": {"help": "folder of a job's output"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "table": {"help": "name of a table in the store"},
    "name": {
        "choices": sorted(catalog()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "valuation": {"type": date.fromisoformat, "help": "valuation date, as YYYY-MM-DD"},
    "threshold": {"type": Decimal, "help": "incurred dollars that raise an alert"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 1000,
        "help": "rows to show; 0 for all (default: 1000)",
    },
    "--no-history": {
        "dest": "history",
        "action": "store_false",
        "help": "skip the policy history",
    },
    "--removable": {
        "action": "store_true",
        "help": "list only the folders that no reader needs",
    },
    "--tables": {"nargs": "+", "choices": BOOK_TABLES, "default": BOOK_TABLES},
    "--incurred-tail": {
        "type": float,
        "default": 1.0,
        "help": "growth beyond the last age",
    },
    "--run-id": {
        "help": "a restart with the same id skips the steps that have finished"
    },
    "--require-plausible": {
        "action": "store_true",
        "help": "let statistical checks block too",
    },
    "--horizon": {
        "type": date.fromisoformat,
        "help": "last day of cover; default the valuation",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace a book that is already there",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--batch-bytes": {
        "type": int,
        "help": "work a backlog off in batches of about this size",
    },
}


def _run_query(
    spark: SparkSession, name: str, source: str, output: str | None, rows: int
) -> None:
    """Run a ready-made query."""
    result = catalog()[name](spark, source)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows or _MAX_SHOW_ROWS, truncate=False)


def _run_daily(spark: SparkSession, source: str, target: str, **options) -> bool:
    """Clean, load, build the marts, check them, and release or block them."""
    run = daily.daily_reserving_run(spark, source, target, **options)
    for audit_result in run.verdicts.values():
        _show(audit_result.report.filter("NOT passed"))
    return run.released


def _build_silver(spark: SparkSession, **options) -> None:
    """Clean a raw book into silver tables, quarantine and policy history."""
    _show(
        count_outcomes(bronze_to_silver(spark, **options)).orderBy(
            "table_name", "outcome"
        )
    )


def _load_raw_tables(
    spark: SparkSession, source: str, target: str, tables: Sequence[str]
) -> None:
    """Replace the live raw tables, with lineage and verified row counts."""
    sources = full_refresh(spark, source, target, tables).notes["sources"]
    for name in tables:
        print(f"{name}: {sources[name]['row_count']} rows")


def _build_marts(
    spark: SparkSession, source: str, target: str, incurred_tail: float
) -> bool:
    """Build triangle, factors, reserve and backtest."""
    store = marts.build_marts(spark, source, target, incurred_tail)
    _show(
        backtest_summary(store.read("reserve_backtest")).orderBy(
            "line_of_business", "method"
        )
    )
    return store.notes["fit_for_release"]


def _audit_raw_tables(spark: SparkSession, source: str, target: str) -> bool:
    """Run the declared rules on a raw book."""
    audit_result = audit.audit_sources(scan_book(spark, source), target)
    _show(audit_result.report.filter("NOT passed"))
    return audit_result.passed


def _audit_marts(spark: SparkSession, **folders) -> bool:
    """Run the rules and assertions on marts as they are stored."""
    audit_result = audit.audit_marts(spark, **folders)
    _show(audit_result.report.filter("NOT passed"))
    return audit_result.passed


def _run_release_checks(spark: SparkSession, **folders) -> bool:
    """Run all checks on stored marts and their source, ready for a release."""
    audit_results = daily.check_build(spark, **folders)
    for audit_result in audit_results.values():
        _show(audit_result.report.filter("NOT passed"))
    return all(audit_results[name].passed for name in daily.BLOCKING_AUDITS)


def _release_marts(spark: SparkSession, **options) -> bool:
    """Hand stored marts to their consumers, if they have passed their checks."""
    return daily.release_build(spark, **options)


def _list_loads(spark: SparkSession, store: str, removable: bool) -> None:
    """List every load as live, released, superseded or unfinished."""
    if removable:
        print(*inventory.removable_folders(spark, store), sep="\n")
    else:
        _show(inventory.store_inventory(spark, store).orderBy("load_no"))


def _derive_book(
    spark: SparkSession,
    source: str,
    target: str,
    valuation: date,
    horizon: date | None,
    overwrite: bool,
) -> None:
    """Turn policy and claim facts into a five-table book."""
    facts = (
        scan_table(spark, source, n, verify=True)
        for n in ("policy_facts", "claim_facts")
    )
    book.build_book_from_facts(
        *facts, target, horizon or valuation, valuation, overwrite
    )


def _load_feed(spark: SparkSession, source: str, target: str) -> None:
    """Add new feed deliveries to the stored ledger, and roll its triangle forward."""
    ledger_root = f"{target}/ledger"
    if "ledger" not in Store(spark, ledger_root).tables:
        incremental.initialize_ledger(
            read_staged(spark, source, "claim_transactions"), ledger_root
        )
    feed = scan_table(spark, source, "ledger_feed", verify=True)
    ledger = incremental.load_deliveries(feed, ledger_root)
    incremental.refresh_triangle(ledger, f"{target}/triangle")
    _show(
        ledger.read("batches").drop("delivery").orderBy("batch_date", ascending=False)
    )


def _merge_claims(spark: SparkSession, source: str, target: str) -> None:
    """Merge claim header updates into the stored claims."""
    if "claims" not in Store(spark, target).tables:
        merges.store_claims(scan_table(spark, source, "claims", verify=True), target)
    store = merges.upsert_claims(
        scan_table(spark, source, "claim_updates", verify=True), target
    )
    _show(store.read("changes").groupBy("action").count())


def _merge_policies(spark: SparkSession, source: str, target: str) -> None:
    """Merge policy images into the stored type 2 dimension."""
    changes = read_staged(spark, source, "policy_changes")
    if "dimension" in Store(spark, target).tables:
        _show(
            merges.merge_policy_images(changes, target)
            .read("changes")
            .groupBy("action")
            .count()
        )
    else:
        merges.store_policy_dimension(changes, target)


def _compact(spark: SparkSession, target: str, table: str) -> None:
    """Compact the small files of a stored table."""
    _show(compaction.compact(Store(spark, target), table))


def _stream_feed(spark: SparkSession, source: str, **options) -> None:
    """Append the new events of arriving feed files."""
    ledger = scan_table(spark, source, "claim_transactions")
    _run_stream(
        spark, "ledger_feed", intake.stream_feed_to_ledger, ledger=ledger, **options
    )


def _stream_cells(spark: SparkSession, **options) -> None:
    """Keep development cells current from arriving ledger files."""
    _run_stream(
        spark, "claim_transactions", balances.stream_development_cells, **options
    )


def _stream_positions(spark: SparkSession, **options) -> None:
    """Keep claim positions current from arriving ledger files."""
    _run_stream(spark, "claim_transactions", balances.stream_claim_positions, **options)


def _stream_alerts(spark: SparkSession, **options) -> None:
    """Raise large-loss alerts from arriving ledger files."""
    _run_stream(spark, "claim_transactions", alerts.stream_large_loss_alerts, **options)


def _run_stream(
    spark: SparkSession,
    table: str,
    start: Callable[..., StreamingQuery],
    inbox: str,
    target: str,
    batch_bytes: int | None,
    **options,
) -> None:
    start(
        read_inbox(spark, inbox, table, batch_bytes), root=target, **options
    ).awaitTermination()


_COMMANDS: dict[str, tuple[Callable[..., bool | None], str]] = {
    "query": (_run_query, "name source --output --rows"),
    "daily": (_run_daily, "source target --run-id --incurred-tail --require-plausible"),
    "silver": (_build_silver, "source target --no-history"),
    "load": (_load_raw_tables, "source target --tables"),
    "marts": (_build_marts, "source target --incurred-tail"),
    "audit": (_audit_raw_tables, "source target"),
    "audit-marts": (_audit_marts, "source marts target"),
    "check": (_run_release_checks, "source marts target"),
    "release": (_release_marts, "marts quality target --run-id --require-plausible"),
    "inventory": (_list_loads, "store --removable"),
    "derive-book": (_derive_book, "source target valuation --horizon --overwrite"),
    "load-feed": (_load_feed, "source target"),
    "merge-claims": (_merge_claims, "source target"),
    "merge-policies": (_merge_policies, "source target"),
    "compact": (_compact, "target table"),
    "stream-feed": (_stream_feed, "inbox source target --every --batch-bytes"),
    "stream-cells": (_stream_cells, "inbox target --every --batch-bytes"),
    "stream-positions": (_stream_positions, "inbox target --every --batch-bytes"),
    "stream-alerts": (_stream_alerts, "inbox target threshold --every --batch-bytes"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, in the active session if there is one, and return the exit status."""
    parser = argparse.ArgumentParser(prog="ladderbook", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        for argument in arguments.split():
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    options = vars(parser.parse_args(argv))
    passed = options.pop("job")(
        SparkSession.getActiveSession() or build_session(), **options
    )
    return EXIT_BLOCKED if passed is False else 0


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_SHOW_ROWS, truncate=False)
