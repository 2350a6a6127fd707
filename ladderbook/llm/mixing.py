"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates up to ``max_copies`` that give each source its target word count, those
that minimise relative entropy to a uniform rate of 1 are exponentially tilted::

    rate = min(max_copies, exp(source tilt * document size))

The tilts are found by solving the convex dual with Newton's method, using Spark to aggregate the
gradient and Hessian. The rates are then rounded to integer copy counts that keep each source at its
target. Everything runs in Spark SQL, scales to any number of sources, and is deterministic.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import exprs, listed
from ladderbook.llm.corpus import WORD_PATTERN
from ladderbook.llm.scratch import Scratch, limit_partitions
from ladderbook.operators.skew import assign_surrogate_keys
from ladderbook.session import materialize

_BROADCAST_SOURCES = 10_000
_MAX_STEPS = 200
_IS_CONVERGED = "abs(gradient) <= greatest(0.5, 1e-6 * target)"
_CLASSES_PER_DOUBLING = 8


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling rate and copy count for each row of ``docs``.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. ``total_words``, which defaults to the
    word count of ``docs``, is allocated to sources by weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed. A null source is treated
    like any other source. Sources without a positive weight get no copies.

    Null texts and texts without words have size 0 and get no copies. A source can miss its target
    by a fraction of one document. Rows with the same id, text and source get the same copy count.
    Other columns are ignored.
    """
    sized_docs = materialize(_with_sampling_columns(docs, seed, "doc_id"))
    sampler = _SourceSampler(sized_docs, weights, total_words, max_copies)
    return sampler.with_copies(sized_docs).select(
        "doc_id", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    sampler = _SourceSampler(
        materialize(_with_sampling_columns(docs, seed)),
        weights,
        total_words,
        max_copies,
    )
    return (
        sampler.with_copies(_with_sampling_columns(docs, seed, "struct(*) AS document"))
        .selectExpr("document", "explode(array_repeat(0, int(copies)))")
        .select("document.*")
    )


def assign_round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = assign_surrogate_keys(
        docs.select("source").distinct(), ["source IS NULL", "source"], "rank"
    )
    weight = f"array({listed(map(str, cycle))})[int((rank - 1) % {len(cycle)})]"
    return ranked.selectExpr("source", f"double({weight}) AS weight")


def _with_sampling_columns(
    docs: DataFrame, seed: int, *passthrough_exprs: str
) -> DataFrame:
    """Select the source key, size and ``luck``, a logistic variate hashed from the id and text."""
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id, text), 12) + 0.5D) / {2**52}D"
    )
    # Use a generator expression so Spark counts words once, however often size is referenced.
    sampling_struct = f"struct(bigint(coalesce(regexp_count(text, {WORD_PATTERN}), 0)), -ln(1 / ({uniform}) - 1))"
    return docs.selectExpr(
        *passthrough_exprs,
        "xxhash64(source) AS source_key",
        f"inline(array({sampling_struct})) AS (size, luck)",
    )


class _SourceSampler:
    """Per-source sampling parameters used to compute each document's copy count independently."""

    def __init__(
        self,
        sized_docs: DataFrame,
        weights: DataFrame,
        total_words: float | None,
        max_copies: int,
    ):
        if max_copies < 1:
            raise ValueError("max_copies must be at least 1")
        self._cap = max_copies
        self._rate = f"IF(size = 0, 0D, least({max_copies}D, exp(tilt * size)))"
        with Scratch(sized_docs.sparkSession, "mixing") as scratch:
            cells = sized_docs.groupBy("source_key", "size").agg(
                F.expr("sum(size) AS words")
            )
            cells = scratch.store(cells)
            sources, self._source_count, corpus_words = scratch.store_and_measure(
                _weighted_sources(cells, weights),
                "count(*)",
                "coalesce(sum(source_size), 0)",
            )
            targets = self._targets(
                sources, corpus_words if total_words is None else total_words
            )
            tilts = self._tilts(cells, targets, scratch)
            self._sources = materialize(
                self._rounding(sized_docs, cells, tilts, scratch)
            )

    def with_copies(self, sized_docs: DataFrame) -> DataFrame:
        """Join each row to its source's sampling parameters and add ``rate`` and ``copies``."""
        is_rounded_up = "coalesce(priority <= cutoff, false) != array_contains(exceptions, priority)"
        copies = f"floor(rate) + IF({is_rounded_up}, 1, 0) AS copies"
        return self._with_priority(sized_docs, self._sources).selectExpr("*", copies)

    def _targets(self, sources: DataFrame, total_words: float) -> DataFrame:
        """Allocate words by weight, redistributing excess from capped sources (water-filling)."""
        capacity = f"{self._cap}D * source_size"
        words_per_weight, prev_capped_count = 0.0, -1
        while True:
            is_capped = f"weight * {words_per_weight!r}D >= {capacity}"
            capped_count, capped_words, uncapped_weight = sources.selectExpr(
                f"count_if({is_capped})",
                f"sum(IF({is_capped}, {capacity}, 0))",
                f"sum(IF({is_capped}, 0, weight))",
            ).first()
            if capped_count == prev_capped_count or not uncapped_weight:
                return sources.selectExpr(
                    "*", f"least(weight * {words_per_weight!r}D, {capacity}) AS target"
                )
            words_per_weight = max(
                words_per_weight, (total_words - capped_words) / uncapped_weight
            )
            prev_capped_count = capped_count

    def _tilts(
        self, cells: DataFrame, targets: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Solve the dual for each source's tilt using Newton's method.

        The Hessian is diagonal because each document has one source. The cap makes the gradient
        non-smooth, so a step that would leave the bracketing interval falls back to bisection.
        """
        min_tilt = -1000.0
        max_tilt = math.log(self._cap) + 1
        state = targets.selectExpr(
            "source_key",
            "source_size",
            "target",
            f"CASE WHEN target <= 0 THEN {min_tilt}D WHEN target >= {self._cap} * source_size "
            f"THEN {max_tilt}D ELSE 0D END AS tilt",
            f"{min_tilt}D AS low",
            f"{max_tilt}D AS high",
        )
        for _ in range(_MAX_STEPS):
            derivatives = (
                self._join(cells, state)
                .groupBy(*state.columns)
                .agg(
                    F.expr(f"sum(words * {self._rate}) - target AS gradient"),
                    F.expr(
                        f"sum(words * {self._rate} * size) "
                        f"FILTER (WHERE exp(tilt * size) <= {self._cap}) AS hessian"
                    ),
                )
            )
            derivatives, unconverged_count = scratch.store_and_measure(
                limit_partitions(derivatives, self._source_count),
                f"count_if(NOT ({_IS_CONVERGED}))",
            )
            if not unconverged_count:
                # Drop the last digits: they depend on summation order and must not affect rounding.
                tilt = "double(float(tilt)) AS tilt"
                return derivatives.selectExpr(
                    "source_key", "source_size", "target", tilt
                )
            state = derivatives.withColumns(
                {
                    "low": F.expr("IF(gradient < 0, tilt, low)"),
                    "high": F.expr("IF(gradient > 0, tilt, high)"),
                    "newton": F.expr("tilt - try_divide(gradient, hessian)"),
                }
            ).selectExpr(
                "source_key",
                "source_size",
                "target",
                f"CASE WHEN {_IS_CONVERGED} THEN tilt WHEN newton > low AND newton < high THEN newton "
                "ELSE (low + high) / 2 END AS tilt",
                "low",
                "high",
            )
        raise ArithmeticError("the sampling rates did not converge")

    def _rounding(
        self,
        sized_docs: DataFrame,
        cells: DataFrame,
        tilts: DataFrame,
        scratch: Scratch,
    ) -> DataFrame:
        """Add each source's priority ``cutoff`` for rounding up, and the ``exceptions`` to it.

        Rounding every rate down leaves each source short by ``missing`` words. Documents get one
        extra copy in priority order while they fit (Pareto sampling; Rosén, 1997). The remaining
        gap is closed using the documents nearest the cutoff in each size class.
        """
        shortfalls = (
            self._join(cells, tilts)
            .groupBy(*tilts.columns)
            .agg(F.expr(f"target - sum(words * floor({self._rate})) AS missing"))
        )
        candidates = (
            self._with_priority(sized_docs, tilts)
            .filter("priority IS NOT NULL")
            .groupBy("source_key", "priority")
            .agg(F.expr("sum(size) AS words"))
        )
        candidates = scratch.store(
            assign_surrogate_keys(
                candidates, ["source_key", "priority"], "start", width="words"
            )
        )

        def with_candidate_stats(
            sources: DataFrame, condition: str, *agg_exprs: str
        ) -> DataFrame:
            grouped = (
                self._join(candidates, sources).filter(condition).groupBy("source_key")
            )
            joined = sources.join(grouped.agg(*exprs(*agg_exprs)), "source_key", "left")
            return scratch.store(limit_partitions(joined, self._source_count))

        sources = with_candidate_stats(shortfalls, "true", "min(start) AS origin")
        sources = with_candidate_stats(
            sources,
            "start - origin + words <= missing",
            "max(priority) AS cutoff",
            "sum(words) AS placed",
        ).selectExpr(*tilts.columns, "cutoff", "missing - coalesce(placed, 0) AS gap")
        nearest = "min_by(struct(words, priority), IF(is_placed, -priority, priority)) AS nearest"
        collect_sorted = (
            "sort_array(collect_list(nearest) FILTER (WHERE {}), false)".format
        )
        gap_candidates = (
            self._join(candidates, sources)
            .selectExpr("*", "coalesce(priority <= cutoff, false) AS is_placed")
            .groupBy(
                *exprs(
                    "source_key",
                    "is_placed",
                    f"floor({_CLASSES_PER_DOUBLING} * log2(words))",
                )
            )
            .agg(F.expr(nearest))
            .groupBy("source_key")
            .agg(
                *exprs(
                    f"{collect_sorted('is_placed')} AS placed",
                    f"{collect_sorted('NOT is_placed')} AS spare",
                )
            )
        )
        adjusted = _with_gap_adjustments(
            sources.join(gap_candidates, "source_key", "left")
        )
        return limit_partitions(
            adjusted.select(*tilts.columns, "cutoff", "exceptions"), self._source_count
        )

    def _with_priority(self, sized_docs: DataFrame, sources: DataFrame) -> DataFrame:
        """Add ``rate`` and ``priority`` (lowest is rounded up first; null for integer rates)."""
        return (
            self._join(sized_docs, sources)
            .selectExpr("*", f"{self._rate} AS rate")
            .selectExpr("*", "luck - ln(rate % 1) + ln(1 - rate % 1) AS priority")
        )

    def _join(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        should_broadcast = self._source_count <= _BROADCAST_SOURCES
        return rows.join(
            F.broadcast(sources) if should_broadcast else sources, "source_key"
        )


def _with_gap_adjustments(sources: DataFrame) -> DataFrame:
    """Greedily fill each ``gap`` with ``spare`` documents, largest first.

    If it gets closer to the target, overshoot by one spare document and remove ``placed``
    documents to compensate.
    """

    def greedy_fill(documents: str, gap: str) -> str:
        next_state = "struct(so_far.gap - next.words AS gap, array_append(so_far.used, next) AS used)"
        merge = f"(so_far, next) -> IF(next.words <= so_far.gap, {next_state}, so_far)"
        return f"aggregate({documents}, struct({gap} AS gap, slice(spare, 1, 0) AS used), {merge})"

    exceptions = """IF(abs(over.gap) < under.gap,
        concat(under.used, array(extra), over.used), under.used).priority AS exceptions"""
    return (
        sources.selectExpr("*", f"{greedy_fill('spare', 'gap')} AS under")
        .selectExpr("*", "array_min(array_except(spare, under.used)) AS extra")
        .selectExpr("*", f"{greedy_fill('placed', 'extra.words - under.gap')} AS over")
        .selectExpr("*", exceptions)
    )


def _weighted_sources(cells: DataFrame, weights: DataFrame) -> DataFrame:
    weights = weights.groupBy(F.expr("xxhash64(source) AS source_key")).agg(
        F.expr("double(sum(weight)) AS weight")
    )
    return (
        cells.groupBy("source_key")
        .agg(F.expr("sum(words) AS source_size"))
        .join(weights, "source_key", "left")
        .selectExpr("source_key", "source_size", "greatest(weight, 0D) AS weight")
    )
