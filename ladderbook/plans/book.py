"""Derive a five-table book from policy and claim facts, and summarize a stored book."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import cents, dollars, exprs, literal
from ladderbook.operators.exposure import earned_premium, exposure_window, was_in_force
from ladderbook.operators.lifecycle import (
    IS_PAYABLE,
    claim_ledger,
    claim_outcomes,
    claim_status_as_of,
    enrich_claims,
)
from ladderbook.operators.rows import union_all
from ladderbook.operators.staging import stage_table
from ladderbook.session import run_concurrently
from ladderbook.sources.filesystem import FileSystem
from ladderbook.sources.folders import require_no_book, write_book, write_table
from ladderbook.sources.schemas import TABLES, Book, conform_to_schema

_MAIN_AMOUNT_COLUMNS = {
    "policies": "annual_premium",
    "premiums": "earned_premium",
    "claim_transactions": "paid_amount",
    "claims_truth": "ultimate_loss",
}


def book_from_facts(
    policy_facts: DataFrame, claim_facts: DataFrame, horizon: date, valuation: date
) -> Book:
    """Derive the raw tables from raw facts, with ``created_at`` set to the current time.

    Coverage and premium run up to ``horizon``. Claim headers and the ledger stop at ``valuation``,
    while the ground-truth losses include claims reported later. Non-payable claims are excluded.
    """
    exposure_windows = exposure_window(stage_table(policy_facts), horizon)
    claims = enrich_claims(claim_facts, policy_facts).filter(IS_PAYABLE)
    table_builders = {
        "policies": lambda: exposure_windows,
        "premiums": lambda: earned_premium(exposure_windows),
        "claims": lambda: claim_status_as_of(claims, valuation),
        "claim_transactions": lambda: claim_ledger(claims, valuation),
        "claims_truth": lambda: claim_outcomes(claims, valuation),
    }
    now = F.lit(datetime.now(timezone.utc))

    def build_table(name: str) -> DataFrame:
        return conform_to_schema(
            table_builders[name]().withColumn("created_at", now), name
        )

    return run_concurrently(policy_facts.sparkSession, build_table, table_builders)


def build_book_from_facts(
    policy_facts: DataFrame,
    claim_facts: DataFrame,
    root: str,
    horizon: date,
    valuation: date,
    overwrite: bool = False,
) -> None:
    """Write the :func:`book_from_facts` tables to ``root``, and rejects to its ``quarantine``.

    Fails fast if ``root`` already contains a book, unless ``overwrite`` is set.
    """
    spark = policy_facts.sparkSession
    if not overwrite:
        require_no_book(FileSystem(spark, root), root)
    write_book(
        book_from_facts(policy_facts, claim_facts, horizon, valuation), root, overwrite
    )
    rejected = {
        "policy_facts": policy_facts.filter(f"NOT {was_in_force(horizon)}").selectExpr(
            "*", "'never_in_force' AS reason"
        ),
        "claim_facts": claim_facts.filter(f"NOT {IS_PAYABLE}").selectExpr(
            "*", "'not_payable' AS reason"
        ),
    }
    run_concurrently(
        spark,
        lambda name: write_table(rejected[name], f"{root}/quarantine", name),
        rejected,
    )


def book_manifest(raw_book: Book) -> DataFrame:
    """Return the row count, id range and main amount total per table and year partition."""

    def select_manifest_columns(name: str, df: DataFrame) -> DataFrame:
        table = TABLES[name]
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            f"CAST({table.year_column or 'NULL'} AS INT) AS folder_year",
            f"{table.key} AS id",
            f"{cents(_MAIN_AMOUNT_COLUMNS.get(name, 'NULL'))} AS amount",
        )

    return (
        union_all(select_manifest_columns(name, df) for name, df in raw_book.items())
        .groupBy("table_name", "folder_year")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(id) AS min_id",
                "max(id) AS max_id",
                f"{dollars('sum(amount)')} AS money_total",
            )
        )
    )
