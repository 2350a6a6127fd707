"""Check that every query expressible in SQL matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ladderbook.operators.skew import HOT_KEY_ROWS_CONF
from ladderbook.queries import catalog, load_reference_sql
from tests.support import assert_matches_sql, collect_sorted, settings

QUERIES = catalog()
WITH_SQL = [name for name in QUERIES if load_reference_sql(name)]

# Lower the hot-key threshold to three rows on the messy dataset to exercise skew handling.
DATASET_CONFIGS = {
    "sample_dir": {},
    "messy_dir": {HOT_KEY_ROWS_CONF: "3"},
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=DATASET_CONFIGS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected_queries = {item.callspec.params["name"] for item in tests}

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), load_reference_sql(name), data_dir
        )

    with settings(spark, DATASET_CONFIGS[request.param]), ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        return {
            name: pool.submit(compare, name)
            for name in WITH_SQL
            if name in selected_queries
        }


def test_compacted_premiums_match_sql_excluding_file_counts(spark, messy_dir):
    result = QUERIES["compact_premium_files"](spark, messy_dir)
    sql = load_reference_sql("premium_totals_by_year")
    assert_matches_sql(result.drop("files_before", "files_after"), sql, messy_dir)
    assert set(collect_sorted(result, "files_before > 1", "files_after")) == {(True, 1)}


def test_comparison_detects_one_cent_difference(spark, messy_dir):
    balances = QUERIES["claim_balances"](spark, messy_dir)
    add_cent_expr = "CAST(incurred_to_date + IF(claim_id = 7, 0.01, 0) AS DECIMAL(18,2)) AS incurred_to_date"
    altered_df = balances.selectExpr("* EXCEPT (incurred_to_date)", add_cent_expr)
    with pytest.raises(AssertionError, match="incurred_to_date"):
        assert_matches_sql(altered_df, load_reference_sql("claim_balances"), messy_dir)
