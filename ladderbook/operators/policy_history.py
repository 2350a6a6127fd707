"""SCD Type 2 policy dimension: versioned policy terms with their validity periods."""

from pyspark.sql import DataFrame

from ladderbook.domain import LINE
from ladderbook.functions import listed
from ladderbook.operators.skew import find_hot_keys, skew_join
from ladderbook.operators.versions import get_latest_records

TRACKED_COLUMNS = ("policy_holder_id", LINE, "state", "annual_premium", "is_lapsed")
"""A change in any of these columns starts a new version."""


def get_latest_daily_images(changes: DataFrame) -> DataFrame:
    """Return the latest recorded row image for each policy and day.

    Keeping at most one row per calendar day bounds the window partitions over a policy's history,
    however often the policy changes. This operation is idempotent.
    """
    images = changes.selectExpr(
        "policy_id", "change_date", *TRACKED_COLUMNS, "created_at", "change_id"
    )
    return get_latest_records(
        images, "policy_id", "change_date", by="struct(created_at, change_id)"
    )


def policy_dimension(changes: DataFrame) -> DataFrame:
    """Build one row per policy and period of unchanged terms, ``[valid_from, valid_to)``."""
    terms = f"struct({listed(TRACKED_COLUMNS)})"
    policy_window = "OVER (PARTITION BY policy_id ORDER BY change_date)"
    return (
        get_latest_daily_images(changes)
        .selectExpr("*", f"{terms} <=> lag({terms}) {policy_window} AS changes_nothing")
        .filter("NOT changes_nothing")
        .selectExpr(
            "policy_id",
            f"row_number() {policy_window} AS version_no",
            "change_date AS valid_from",
            f"lead(change_date) {policy_window} AS valid_to",
            f"lead(change_date) {policy_window} IS NULL AS is_current",
            *TRACKED_COLUMNS,
        )
    )


def dimension_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two dimension snapshots into inserts, updates and deletes, ignoring ``version_no``."""
    join_keys = ["policy_id", "valid_from"]
    values = f"struct(valid_to, {listed(TRACKED_COLUMNS)})"
    return (
        before.selectExpr(*join_keys, f"{values} AS was")
        .join(after.selectExpr(*join_keys, f"{values} AS now"), join_keys, "full")
        .filter("NOT was <=> now")
        .selectExpr(
            *join_keys,
            """CASE WHEN was IS NULL THEN 'insert'
                    WHEN now IS NULL THEN 'delete'
                    ELSE 'update' END AS action""",
            "coalesce(now, was) AS version",
        )
        .selectExpr(*join_keys, "action", "version.*")
    )


def claims_with_policy_version(claims: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join each claim's latest header to the policy version in effect on its accident date.

    A range join would pair every claim on a fleet policy with every version of that policy.
    Instead, this as-of join unions the distinct accident dates into the policy's timeline,
    forward-fills the version, and equi-joins the claims on policy and accident date.
    """
    join_keys = ["policy_id", "accident_date"]
    version_expr = "struct(valid_from, policy_holder_id, state, annual_premium, is_lapsed) AS version"
    timeline_window = (
        "OVER (PARTITION BY policy_id ORDER BY accident_date, version IS NULL)"
    )
    accidents = claims.selectExpr("claim_id", *join_keys, "created_at")
    version_lookup = (
        dimension.selectExpr("policy_id", "valid_from AS accident_date", version_expr)
        .unionByName(accidents.select(*join_keys).distinct(), allowMissingColumns=True)
        .selectExpr(
            *join_keys,
            "version IS NULL AS is_accident",
            f"last_value(version) IGNORE NULLS {timeline_window} AS version",
        )
        .filter("is_accident")
    )
    latest_claims = get_latest_records(accidents, "claim_id")
    return skew_join(
        latest_claims, version_lookup, find_hot_keys(accidents, *join_keys)
    ).selectExpr("claim_id", *join_keys, "version.*")
