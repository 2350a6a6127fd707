"""Declared schemas and partitioning for all input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ladderbook.functions import listed


class SchemaError(ValueError):
    """Raised when a table does not have the expected columns, types or partition layout."""


@dataclass(frozen=True)
class TableSchema:
    """A table's column names and types, and its optional year partition column."""

    columns: dict[str, str]
    year_column: str | None = None

    @property
    def key(self) -> str:
        """The record ID column. Raw tables may contain duplicates and multiple versions per ID."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return to_ddl(self.columns)

    @property
    def folders(self) -> list[str]:
        """The partition columns to use when writing the table."""
        return [self.year_column] if self.year_column else []


_LEDGER_SCHEMA = TableSchema(
    {
        "transaction_id": "bigint",
        "claim_id": "bigint",
        "transaction_date": "date",
        "transaction_year": "smallint",
        "transaction_type": "string",
        "paid_amount": "double",
        "case_reserve_change": "double",
        "accident_year": "smallint",
        "line_of_business": "string",
        "created_at": "timestamp",
    },
    year_column="transaction_year",
)

_CLAIMS_SCHEMA = TableSchema(
    {
        "claim_id": "bigint",
        "policy_id": "bigint",
        "accident_date": "date",
        "report_date": "date",
        "accident_year": "smallint",
        "line_of_business": "string",
        "state": "string",
        "status": "string",
        "closed_date": "date",
        "created_at": "timestamp",
    },
    year_column="accident_year",
)

TABLES = {
    "policies": TableSchema(
        {
            "policy_id": "bigint",
            "policy_holder_id": "bigint",
            "effective_date": "date",
            "exposure_end_date": "date",
            "line_of_business": "string",
            "state": "string",
            "annual_premium": "double",
            "active_years": "smallint",
            "is_lapsed": "boolean",
            "created_at": "timestamp",
        }
    ),
    "premiums": TableSchema(
        {
            "premium_id": "bigint",
            "policy_id": "bigint",
            "earned_period": "date",
            "earned_year": "smallint",
            "earned_days": "smallint",
            "earned_premium": "double",
            "line_of_business": "string",
            "state": "string",
            "created_at": "timestamp",
        },
        year_column="earned_year",
    ),
    "claims": _CLAIMS_SCHEMA,
    "claim_transactions": _LEDGER_SCHEMA,
    "claims_truth": TableSchema(
        {
            "claim_id": "bigint",
            "policy_id": "bigint",
            "accident_date": "date",
            "report_date": "date",
            "accident_year": "smallint",
            "line_of_business": "string",
            "is_reported": "boolean",
            "ultimate_loss": "double",
            "created_at": "timestamp",
        },
        year_column="accident_year",
    ),
    "prior_transactions": _LEDGER_SCHEMA,
    "claim_updates": _CLAIMS_SCHEMA,
    "ledger_feed": TableSchema(
        {
            "feed_id": "bigint",
            "batch_date": "date",
            "transaction_id": "bigint",
            "claim_id": "bigint",
            "transaction_date": "string",
            "transaction_type": "string",
            "paid_amount": "string",
            "case_reserve_change": "string",
            "accident_year": "string",
            "line_of_business": "string",
            "note": "string",
            "created_at": "timestamp",
        }
    ),
    "policy_changes": TableSchema(
        {
            "change_id": "bigint",
            "policy_id": "bigint",
            "change_date": "date",
            "policy_holder_id": "bigint",
            "line_of_business": "string",
            "state": "string",
            "annual_premium": "double",
            "is_lapsed": "boolean",
            "note": "string",
            "created_at": "timestamp",
        }
    ),
    "policy_facts": TableSchema(
        {
            "policy_id": "bigint",
            "policy_holder_id": "bigint",
            "effective_date": "date",
            "line_of_business": "string",
            "state": "string",
            "annual_premium": "double",
            "years_to_lapse": "int",
        }
    ),
    "claim_facts": TableSchema(
        {
            "claim_id": "bigint",
            "policy_id": "bigint",
            "accident_date": "date",
            "report_date": "date",
            "settle_date": "date",
            "base_loss_cents": "bigint",
            "adequacy": "double",
            "payment_plan": "array<struct<fraction:double,weight:int>>",
            "reopen_date": "date",
            "reclose_date": "date",
            "reopen_loss_cents": "bigint",
        }
    ),
}

BOOK_TABLES = ("policies", "premiums", "claims", "claim_transactions", "claims_truth")

Book = dict[str, DataFrame]
"""DataFrames for ``BOOK_TABLES``, keyed by table name and either all raw or all staged."""


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return listed(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_declared_columns(
    name: str, dtypes: dict[str, str], check_types: bool = True
) -> None:
    """Validate that ``dtypes`` has every declared column of table ``name``, with the right type.

    An int is accepted for a smallint because Spark infers year partition values as int.
    """
    errors = []
    for column, expected in TABLES[name].columns.items():
        if column not in dtypes:
            errors.append(f"{column} is missing")
        elif check_types and dtypes[column] not in (
            expected,
            expected.removeprefix("small"),
        ):
            errors.append(f"{column} is {dtypes[column]}, not {expected}")
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def require_flat_columns(df: DataFrame) -> None:
    """Reject nested and binary columns, which downstream layers do not support."""
    for column, dtype in df.dtypes:
        if dtype.startswith(("array", "map", "struct", "binary", "variant")):
            raise SchemaError(f"{column} has the unsupported type {dtype}")


def conform_types(df: DataFrame) -> DataFrame:
    """Cast date columns to date and ID columns to bigint, regardless of their source types."""
    require_flat_columns(df)
    overrides = {
        column: dtype
        for name in BOOK_TABLES
        for column, dtype in TABLES[name].columns.items()
        if dtype in ("date", "bigint")
    }
    return _cast_columns(
        df, {column: overrides.get(column, dtype) for column, dtype in df.dtypes}
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their declared types."""
    return _cast_columns(df, TABLES[name].columns)


def _cast_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"CAST(`{c}` AS {dtype}) AS `{c}`" for c, dtype in columns.items())
    )
