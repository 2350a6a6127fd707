"""Row-level validation and deduplication of raw tables for the silver layer."""

from pyspark.sql import DataFrame

from ladderbook.domain import CLAIM_STATUSES, LINE, LINES_OF_BUSINESS, TRANSACTION_TYPES
from ladderbook.functions import cents, exprs, one_of
from ladderbook.operators.membership import flag_matches, build_bloom_filter
from ladderbook.operators.repeats import find_duplicate_candidates, max_groups_expr
from ladderbook.operators.skew import find_hot_keys, with_running_total, skew_join
from ladderbook.session import observed, materialize, materialize_and_count

KEPT = "kept"

_OPTIONAL_COLUMNS = ("closed_date", "state", "policy_holder_id")
_ACCEPTED_VALUES = {
    LINE: LINES_OF_BUSINESS,
    "status": CLAIM_STATUSES,
    "transaction_type": TRANSACTION_TYPES,
}


def classify_rows(
    raw: DataFrame, key: str, parents: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Label each row of a raw table with the first ``outcome`` that applies.

    * ``duplicate``: an older version of its id, or an extra copy of the latest version
    * ``missing_value``: a required column is null
    * ``unknown_value``: a categorical column does not exactly match an accepted value
    * ``orphan``: its foreign key is not in ``parents``, a single column of unique ids
    * ``kept``: none of the above

    Monetary amounts in kept rows are rounded to cents. Rejected rows are unchanged for auditing.

    Duplicate ids and missing parents are detected from the key columns alone. Returns two
    DataFrames: rows known to be valid, taken directly from the scan, and the few suspect rows,
    which are the only ones shuffled for classification.
    """
    null_checks = [
        f"{name} IS NULL" for name in raw.columns if name not in _OPTIONAL_COLUMNS
    ]
    value_checks = [
        one_of(c, values) for c, values in _ACCEPTED_VALUES.items() if c in raw.columns
    ]
    has_nulls = " OR ".join(null_checks)
    is_unknown = f"NOT ({' AND '.join(value_checks) or 'true'})"
    missing_parents, max_groups = (
        (None, None) if parents is None else _find_missing_parents(raw, key, parents)
    )
    flagged = _flag_suspects(
        raw, find_duplicate_candidates(raw, key, max_groups), missing_parents
    )
    is_suspect = f"_is_suspect OR {has_nulls} OR {is_unknown}"

    suspects, count = materialize_and_count(
        flagged.filter(is_suspect).selectExpr(*raw.columns)
    )
    df, is_orphan = suspects, "false"
    if parents is not None:
        (parent_key,) = parents.columns
        orphan_flags = missing_parents.selectExpr(parent_key, "true AS _lacks_parent")
        df = skew_join(
            suspects, orphan_flags, find_hot_keys(suspects, parent_key, row_count=count)
        )
        is_orphan = f"_lacks_parent OR {parent_key} IS NULL"
    hot_keys = find_hot_keys(suspects, key, row_count=count)
    df = with_running_total(df, hot_keys, ["-unix_micros(created_at)"], "1", "_recency")
    outcome = f"""CASE WHEN _recency > 1 THEN 'duplicate'
                       WHEN {has_nulls} THEN 'missing_value'
                       WHEN {is_unknown} THEN 'unknown_value'
                       WHEN {is_orphan} THEN 'orphan'
                       ELSE '{KEPT}' END"""
    columns = [
        (
            f"IF(outcome = '{KEPT}', {cents(name)} / 100, {name}) AS {name}"
            if dtype == "double"
            else name
        )
        for name, dtype in raw.dtypes
    ]
    valid = flagged.filter(f"NOT ({is_suspect})").selectExpr(
        "*", f"'{KEPT}' AS outcome"
    )
    classified = df.selectExpr("*", f"{outcome} AS outcome")
    return valid.selectExpr(*columns, "outcome"), classified.selectExpr(
        *columns, "outcome"
    )


def _find_missing_parents(
    raw: DataFrame, key: str, parents: DataFrame
) -> tuple[DataFrame, int | None]:
    """Find the parent ids that ``raw`` references but ``parents`` does not contain.

    Returns the materialized ids and the :func:`max_groups_expr` value observed in the same scan.
    """
    (parent_key,) = parents.columns
    children, get_max_groups = observed(raw, max_groups_expr(raw, key))
    # Avoid an anti join, which Spark would push below the aggregation that deduplicates the keys.
    missing_parents = materialize(
        children.selectExpr(parent_key, "false AS is_known")
        .union(parents.selectExpr(parent_key, "true"))
        .groupBy(parent_key)
        .agg(*exprs("bool_or(is_known) AS is_known"))
        .filter("NOT is_known")
        .select(parent_key)
    )
    return missing_parents, get_max_groups()


def _flag_suspects(
    raw: DataFrame, duplicates: DataFrame, missing_parents: DataFrame | None
) -> DataFrame:
    """Add ``_is_suspect``, flagging ids in ``duplicates`` and parent ids in ``missing_parents``."""
    (key,) = duplicates.columns
    duplicate_keys = duplicates.selectExpr("0 AS kind", f"{key} AS id")
    if missing_parents is None:
        return _flag_suspect_keys(raw, duplicate_keys, key)
    (parent_key,) = missing_parents.columns
    return _flag_suspect_keys(
        raw,
        duplicate_keys.union(missing_parents.selectExpr("1", parent_key)),
        key,
        parent_key,
    )


def _flag_suspect_keys(
    raw: DataFrame, suspect_keys: DataFrame, *columns: str
) -> DataFrame:
    """Add ``_is_suspect`` by probing a Bloom filter built from ``suspect_keys``.

    Each key's ``kind`` is the index of its column in ``columns``. With no suspect keys the lookup
    is skipped, so the remaining value predicates can be pushed down to the Parquet reader.
    """
    bloom_filter, word_count = materialize_and_count(
        build_bloom_filter(suspect_keys, "kind, id")
    )
    if not word_count:
        return raw.selectExpr("*", "false AS _is_suspect")
    flag_columns = [f"_suspect_{i}" for i in range(len(columns))]
    for i, column in enumerate(columns):
        raw = flag_matches(raw, f"{i}, {column}", bloom_filter, flag_columns[i])
    return raw.selectExpr("*", f"{' OR '.join(flag_columns)} AS _is_suspect")
