"""Bronze-to-silver job: clean the raw book tables and write them to the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.functions import exprs
from ladderbook.operators.cleaning import KEPT, classify_rows
from ladderbook.operators.policy_history import policy_dimension
from ladderbook.operators.rows import repartition_for_write, with_labels, union_all
from ladderbook.operators.staging import stage_table
from ladderbook.session import run_concurrently
from ladderbook.sources.scans import scan_table
from ladderbook.sources.schemas import BOOK_TABLES, TABLES
from ladderbook.sources.store import Files, Store

# A child row is kept only if its parent row was, so each child table runs right after its parent.
_ROOT_TABLES = ("policies", "claims_truth", "policy_changes")
_CHILD_TABLES = {"policies": ("premiums", "claims"), "claims": ("claim_transactions",)}

_ZONE_EXPR = f"IF(outcome = '{KEPT}', 'silver', 'quarantine') AS zone"


def bronze_to_silver(
    spark: SparkSession, source: str, target: str, history: bool = True
) -> Store:
    """Publish the cleaned tables, a ``NAME_quarantine`` table for each, and ``policy_history``.

    Every source row goes to either its silver table or its quarantine table, and both are written
    in the same job. A rerun overwrites all outputs in a single commit. If ``history`` is false,
    ``policy_history`` is skipped and the source does not need a ``policy_changes`` table.
    """
    input_tables = (*BOOK_TABLES, "policy_changes") if history else BOOK_TABLES
    raw = run_concurrently(
        spark, lambda name: scan_table(spark, source, name, verify=True), input_tables
    )
    silver = Store(spark, target)
    written_files: dict[str, Files] = {}

    def clean_table(name: str, parent_ids: DataFrame | None = None) -> None:
        if name == "policy_changes":
            policy_history = policy_dimension(stage_table(raw[name]))
            written_files["policy_history"] = silver.write(
                "policy_history", policy_history
            )
            return
        table = TABLES[name]
        classified_dfs = classify_rows(raw[name], table.key, parent_ids)
        valid_rows, suspect_rows = (
            df.selectExpr("*", _ZONE_EXPR) for df in classified_dfs
        )
        suspect_rows, partition_cols = repartition_for_write(
            suspect_rows, ["zone", *table.folders]
        )
        files = silver.write(
            name, valid_rows.union(suspect_rows), partition_cols
        ).hiding("zone")
        written_files[name] = files.only("zone", ["silver"]).hiding("outcome")
        written_files[f"{name}_quarantine"] = files.only("zone", ["quarantine"])
        if name in _CHILD_TABLES:
            valid_ids = silver.scan(written_files[name]).select(table.key)
            run_concurrently(
                spark, lambda child: clean_table(child, valid_ids), _CHILD_TABLES[name]
            )

    run_concurrently(spark, clean_table, [name for name in _ROOT_TABLES if name in raw])
    silver.commit(written_files)
    return silver


def count_outcomes(silver: Store) -> DataFrame:
    """Count each table's source rows by outcome: kept, or the reason they were quarantined."""

    def read_outcomes(name: str) -> DataFrame:
        valid_rows = silver.read(name).selectExpr(f"'{KEPT}' AS outcome")
        quarantined_rows = silver.read(f"{name}_quarantine").select("outcome")
        return with_labels(valid_rows.union(quarantined_rows), table_name=name)

    return (
        union_all(read_outcomes(name) for name in BOOK_TABLES)
        .groupBy("table_name", "outcome")
        .agg(*exprs("count(*) AS row_count"))
    )
