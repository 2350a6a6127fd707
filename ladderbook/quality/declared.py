"""Declared constraints on source tables: uniqueness, not-null, accepted values and foreign keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ladderbook.domain import CLAIM_STATUSES, LINE, LINES_OF_BUSINESS, TRANSACTION_TYPES
from ladderbook.functions import exprs, listed, literal, one_of, total
from ladderbook.operators.membership import likely_matches
from ladderbook.operators.repeats import find_duplicate_candidates, max_groups_expr
from ladderbook.operators.rows import dealt_by, with_labels, union_all
from ladderbook.operators.skew import find_hot_keys, skew_join
from ladderbook.session import (
    run_concurrently,
    observed,
    materialize,
    materialize_and_count,
)
from ladderbook.sources.schemas import BOOK_TABLES, TABLES, Book

# Constraints use the raw tables' column names. Each table's primary key must also be unique.
REQUIRED_COLUMNS = {
    "policies": ("policy_id", LINE, "effective_date", "exposure_end_date"),
    "premiums": ("premium_id", "policy_id", "earned_premium"),
    "claims": ("claim_id", "policy_id", "accident_year"),
    "claim_transactions": (
        "transaction_id",
        "claim_id",
        "paid_amount",
        "case_reserve_change",
    ),
    "claims_truth": ("claim_id", "ultimate_loss"),
}
ACCEPTED_VALUES = {
    ("policies", LINE): LINES_OF_BUSINESS,
    ("claims", "status"): CLAIM_STATUSES,
    ("claim_transactions", "transaction_type"): TRANSACTION_TYPES,
}
FOREIGN_KEYS = {
    ("premiums", "policy_id"): "policies",
    ("claims", "policy_id"): "policies",
    ("claims", "claim_id"): "claims_truth",
    ("claim_transactions", "claim_id"): "claims",
}


def check_not_null(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the column name and record id for each null value in ``columns``."""
    null_column_exprs = listed(
        f"IF({name} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    return rows.filter(" OR ".join(f"{name} IS NULL" for name in columns)).selectExpr(
        f"explode(array_compact(array({null_column_exprs}))) AS column_name",
        f"{key} AS record_id",
    )


def check_unique(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys; a ``version_count`` of 1 indicates exact duplicates only."""
    return (
        _find_duplicate_candidates(rows, key, "created_at")
        .groupBy(*exprs(f"{key} AS record_id"))
        .agg(
            *exprs(
                "count(*) AS row_count", "count(DISTINCT created_at) AS version_count"
            )
        )
        .filter("row_count > 1")
    )


def check_accepted_values(
    rows: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Return the non-null values that have no exact match in ``values``, with their row counts."""
    return (
        rows.filter(f"NOT {one_of(column, values)}")
        .groupBy(*exprs(f"{column} AS bad_value"))
        .agg(*exprs("count(*) AS row_count"))
    )


def check_relationships(
    child: DataFrame, key: str, foreign_key: str, parent: DataFrame
) -> DataFrame:
    """Return the ``child`` rows whose non-null ``foreign_key`` has no match in ``parent``."""
    child_keys = child.filter(f"{foreign_key} IS NOT NULL").selectExpr(
        f"{key} AS record_id", f"{foreign_key} AS missing_id"
    )
    parent_keys = parent.selectExpr(f"{foreign_key} AS missing_id").distinct()
    orphans = skew_join(
        child_keys, parent_keys, find_hot_keys(child_keys, "missing_id"), "left_anti"
    )
    return orphans.selectExpr(*child_keys.columns)


def find_missing_values(raw: Book) -> DataFrame:
    """Run :func:`check_not_null` on all required columns of a raw book."""
    return union_all(
        with_labels(
            check_not_null(raw[name], TABLES[name].key, columns), table_name=name
        )
        for name, columns in REQUIRED_COLUMNS.items()
    )


def find_duplicate_ids(raw: Book) -> DataFrame:
    """Run :func:`check_unique` on all tables of a raw book."""

    def find_duplicates(name: str) -> DataFrame:
        return with_labels(check_unique(raw[name], TABLES[name].key), table_name=name)

    return union_all(
        run_concurrently(
            raw["policies"].sparkSession, find_duplicates, BOOK_TABLES
        ).values()
    )


def find_invalid_values(raw: Book) -> DataFrame:
    """Run :func:`check_accepted_values` on all declared categorical columns of a raw book."""
    return union_all(
        with_labels(
            check_accepted_values(raw[name], column, values),
            table_name=name,
            column_name=column,
        )
        for (name, column), values in ACCEPTED_VALUES.items()
    )


def find_orphan_records(raw: Book) -> DataFrame:
    """Run :func:`check_relationships` on all declared foreign keys of a raw book."""

    def find_orphans(foreign_key: tuple[str, str]) -> DataFrame:
        name, column = foreign_key
        rows = check_relationships(
            raw[name], TABLES[name].key, column, raw[FOREIGN_KEYS[foreign_key]]
        )
        return with_labels(rows, table_name=name, column_name=column)

    return union_all(
        run_concurrently(
            raw["policies"].sparkSession, find_orphans, FOREIGN_KEYS
        ).values()
    )


def staging_quality_report(raw: Book) -> DataFrame:
    """Return the failure count for each of the 28 declared constraints on a raw book.

    Counting failures is cheaper than listing them: a table's not-null checks share one scan, only
    candidate duplicate keys are grouped, and child rows are pre-aggregated by foreign key before
    the shuffle.
    """
    relationship_failures, groups = _relationship_failures(raw)

    def count_table_failures(name: str) -> DataFrame:
        return _key_and_null_failures(name, raw[name], groups[name])

    counts = list(
        run_concurrently(
            raw["policies"].sparkSession, count_table_failures, BOOK_TABLES
        ).values()
    )
    for (name, column), values in ACCEPTED_VALUES.items():
        invalid_values = check_accepted_values(raw[name], column, values)
        counts.append(
            _count_failures(
                invalid_values, name, {(column, "accepted_values"): "count(*)"}
            )
        )
    return union_all([*counts, relationship_failures]).selectExpr(
        "*", "failures = 0 AS passed"
    )


def _relationship_failures(raw: Book) -> tuple[DataFrame, dict[str, int | None]]:
    """Count foreign key failures and observe each table's :func:`max_groups_expr` in the same scans."""
    observed_tables, groups, counts = {}, {}, []
    for name in BOOK_TABLES:
        observed_tables[name], groups[name] = observed(
            raw[name], max_groups_expr(raw[name], TABLES[name].key)
        )
    for (name, column), parent in FOREIGN_KEYS.items():
        # Avoid an anti join: Spark may push it below the aggregation and shuffle every child row.
        orphan_keys = (
            observed_tables[name]
            .selectExpr(column, "false AS is_known")
            .union(observed_tables[parent].selectExpr(column, "true"))
            .groupBy(column)
            .agg(*exprs("count(*) AS count", "bool_or(is_known) AS is_known"))
            .filter(f"{column} IS NOT NULL AND NOT is_known")
        )
        counts.append(
            _count_failures(
                orphan_keys, name, {(column, "relationships"): total("count")}
            )
        )
    failures = materialize(union_all(counts))
    return failures, {name: groups[name]() for name in BOOK_TABLES}


def _find_duplicate_candidates(
    rows: DataFrame, key: str, *columns: str, groups: int | None = None
) -> DataFrame:
    """Return all rows with a duplicate non-null ``key``, partitioned for grouping by that key.

    The result may include a few false positives.
    """
    candidate_keys, count = materialize_and_count(
        find_duplicate_candidates(rows, key, groups)
    )
    non_null_rows = rows.filter(f"{key} IS NOT NULL").select(
        *dict.fromkeys([key, *columns])
    )
    if not count:
        return non_null_rows.limit(0)
    candidate_rows, count = materialize_and_count(
        likely_matches(non_null_rows, candidate_keys, key)
    )
    return dealt_by(candidate_rows, key, count)


def _key_and_null_failures(name: str, rows: DataFrame, groups: int | None) -> DataFrame:
    key = TABLES[name].key
    null_count_exprs = {
        (column, "not_null"): f"count_if({column} IS NULL)"
        for column in REQUIRED_COLUMNS[name]
    }
    # Predicate pushdown lets Parquet skip row groups whose statistics show no nulls.
    rows_with_nulls = rows.filter(
        " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS[name])
    )
    key_counts = (
        _find_duplicate_candidates(rows, key, groups=groups).groupBy(key).count()
    )
    uniqueness_failures = _count_failures(
        key_counts, name, {(key, "unique"): "count_if(count > 1)"}
    )
    return _count_failures(rows_with_nulls, name, null_count_exprs).union(
        uniqueness_failures
    )


def _count_failures(
    rows: DataFrame, table: str, counts: dict[tuple[str, str], str]
) -> DataFrame:
    """Return one report row per entry in ``counts``, which maps (column, check) to an aggregate."""
    stack_args = listed(
        f"{literal(table)}, {literal(column)}, {literal(check)}, {count_expr}"
        for (column, check), count_expr in counts.items()
    )
    return rows.selectExpr(
        f"stack({len(counts)}, {stack_args}) AS (table_name, column_name, check_name, failures)"
    )
