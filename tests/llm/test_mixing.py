"""Test source mixing: hand-computed targets, sampling rate optimality, and copy counts."""

import math

import numpy as np
import pytest

from ladderbook.llm import mixing, queries
from ladderbook.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from tests.llm.corpora import EDGE_CASE_ROWS, documents, make_sentence, table, words_of


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(0, "", None, source) for source in (None, "😀", "￿", "a", "Z")]
    )
    weights = dict(assign_round_robin_weights(docs, (5, 2, 1)).collect())
    assert weights == {"Z": 5, "a": 2, "￿": 1, "😀": 5, None: 2}


def test_redistributes_excess_and_fits_sampling_rates_to_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", 2)
    sizes = {
        "tiny": [4, 6],
        "small": [25] * 20,
        "large": range(1, 101),
        "unweighted": [440],
    }
    rows = [(source, size) for source in sizes for size in sizes[source]]
    docs = documents(
        spark,
        [(i, make_sentence(i, n), "en", source) for i, (source, n) in enumerate(rows)],
    )
    weights_df = table(
        spark,
        [("tiny", 7.0), ("small", 2.0), ("large", 1.0)],
        "source string, weight double",
    )
    plan = (
        plan_mix(docs, weights_df)
        .join(docs.select("doc_id", "source"), "doc_id")
        .toPandas()
    )

    targets = {"tiny": 30, "small": 1500, "large": 4470, "unweighted": 0}
    for source, group in plan.groupby("source"):
        assert group.target.tolist() == pytest.approx([targets[source]] * len(group))
        assert group.rate @ group["size"] == pytest.approx(targets[source], abs=1)
        assert group.copies @ group["size"] == pytest.approx(targets[source], rel=0.01)
    assert ((plan.copies - plan.rate).abs() < 1).all()
    large_source = plan[plan.source == "large"]
    tilts = np.log(large_source.rate) / large_source["size"]
    assert tilts.max() < 0 and math.isclose(tilts.min(), tilts.max(), rel_tol=1e-6)


def test_sample_plan_meets_targets_and_matches_mixed_output(
    spark, sample_dir, sample_docs
):
    plan = queries.source_mix(spark, sample_dir).join(sample_docs, "doc_id").toPandas()
    assert (plan["size"] == plan.text.map(lambda text: len(words_of(text)))).all()
    assert (plan.taken <= 3 * plan["size"]).all()
    source_totals = plan.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "sum"}
    )
    assert source_totals.target.sum() == pytest.approx(source_totals["size"].sum())
    assert source_totals.taken.tolist() == pytest.approx(
        source_totals.target.tolist(), rel=0.03
    )

    weights_df = assign_round_robin_weights(sample_docs, queries.SOURCE_WEIGHTS)
    counts_df = (
        mix_sources(sample_docs.repartition(5), weights_df).groupBy("doc_id").count()
    )
    assert dict(counts_df.collect()) == dict(
        plan[plan.copies > 0][["doc_id", "copies"]].values
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    weights_df = assign_round_robin_weights(odd_docs, (5, 2, 1))
    plan = plan_mix(odd_docs, weights_df).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert {row.copies for row in plan if row["size"] == 0} == {0}
    assert [row.copies for row in plan if row.doc_id == 1] == [3, 3, 3]
    assert plan_mix(no_docs, assign_round_robin_weights(no_docs, (1,))).isEmpty()
