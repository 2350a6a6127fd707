"""Corpus-wide removal of duplicate and near-duplicate lines using MinHash LSH.

Lines are compared by the Jaccard similarity of their character shingles. LSH banding generates
candidate pairs, which are verified against the full shingle sets. Union-find groups the matches
into connected components, and the first line of each is kept. Everything runs in Spark SQL.
"""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderbook.functions import exprs, listed
from ladderbook.llm.components import (
    cluster_buckets,
    find_roots,
    node_id,
    find_shared_buckets,
)
from ladderbook.llm.corpus import DOCUMENT_KEY, has_word, with_document_key
from ladderbook.llm.parity import may_reach_similarity, parity_bitmaps
from ladderbook.llm.scratch import Scratch
from ladderbook.operators.membership import likely_matches
from ladderbook.session import materialize, get_shuffle_partitions

_ANSI_ENABLED_CONF = "spark.sql.ansi.enabled"
_LINE_KEY = ["line_hash", "line_check"]
_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(32)]

# Each MinHash function references every shingle column, so use fewer columns to limit plan size.
_SIGNATURE_SHINGLE_COLUMNS = _SHINGLE_COLUMNS[:20]
_RETRY_SHINGLE_COLUMNS = _SHINGLE_COLUMNS[:8]
_MAX_HASH_THRESHOLD = 2**31 - 1

# The explode keeps the hashing out of the aggregate, where it would run without codegen.
_HASH_ARRAY_SQL = f"explode(array(array({listed(f'xxhash64({name})' for name in _SHINGLE_COLUMNS)}))) AS hashes"
_HASH_SET_SQL = "array_distinct(flatten(collect_list(hashes) FILTER (WHERE {})))"

# Similar lines collide in several buckets, but each pair only needs to be compared once.
_IN_FIRST_COMMON_BUCKET = "x.bucket = array_min(array_intersect(x.buckets, y.buckets))"


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold and LSH parameters for matching lines.

    Shingles are ``shingle_chars`` UTF-16 code units long; a shorter line yields a single shingle.
    Two lines match if the Jaccard similarity of their shingle sets is at least ``percent`` percent.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 12
    band_rows: int = 4

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines in ``text``, keeping the first line of each near-duplicate component.

    Lines are split on ``\\n`` and ordered by ``doc_id`` (nulls last, ties broken by text hash), then
    by position. Lines without words are never removed. ``n_lines`` counts the lines with words
    before deduplication and ``n_lines_removed`` counts those removed; both overwrite existing
    columns. ``n_chars``, if present, is updated where the text changed. Other columns pass through.

    Every row is returned, and null or empty texts are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Cost is linear in line length.
    """
    return _restore_document_columns(
        _remove_duplicate_lines(docs, config), "text", "n_lines", "n_lines_removed"
    )


def drop_repeated_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Like :func:`dedup_lines`, but add no columns and drop rows whose lines were all removed."""
    deduplicated = _remove_duplicate_lines(docs, config)
    return _restore_document_columns(
        deduplicated.filter("n_lines_removed = 0 OR n_lines_removed < n_lines"), "text"
    )


def _remove_duplicate_lines(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    documents = with_document_key(docs)
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        duplicates = materialize(_find_duplicate_lines(documents, config, scratch))
    # The explode stops Spark from inlining the split into the lambda and re-evaluating it there.
    split_docs = documents.join(
        duplicates.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    ).selectExpr(
        "document", "cut", r"explode(array(split(document.text, '\n'))) AS lines"
    )
    remaining = (
        "transform(array_except(sequence(0, size(lines) - 1), cut), i -> lines[i])"
    )
    return split_docs.selectExpr(
        "document",
        rf"IF(cut IS NULL, document.text, array_join({remaining}, '\n')) AS text",
        f"bigint(coalesce(array_size(filter(lines, line -> {has_word('line')})), 0)) AS n_lines",
        "bigint(coalesce(array_size(cut), 0)) AS n_lines_removed",
    )


def _restore_document_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Flatten the ``document`` struct, adding or overwriting ``columns`` from ``df``."""
    document = F.col("document")
    for name in columns:
        document = document.withField(name, F.col(name))
    if "n_chars" in df.schema["document"].dataType.names:
        n_chars = "IF(n_lines_removed = 0, document.n_chars, length(text))"
        document = document.withField("n_chars", F.expr(n_chars))
    return df.select(document.alias("document")).select("document.*")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per line containing a word, with its position and a 128-bit hash key."""
    return (
        documents.selectExpr(
            *DOCUMENT_KEY,
            r"posexplode(split(document.text, '\n')) AS (line_number, line)",
        )
        .filter(has_word("line"))
        .selectExpr(
            "*", "xxhash64(line) AS line_hash", "xxhash64(1, line) AS line_check"
        )
    )


def _find_duplicate_lines(
    documents: DataFrame, config: LineMatchConfig, scratch: Scratch
) -> DataFrame:
    """Return the key of each affected document, with the line numbers to remove in ``cut``."""
    signatures, members = _build_lsh_index(documents, config, scratch)
    shared_buckets = find_shared_buckets(members, scratch, mostly_alone=True)
    candidates = shared_buckets.selectExpr("node", "true AS is_candidate")
    possible_duplicates, key_count = scratch.store_and_measure(
        signatures.join(candidates.distinct().hint("shuffle_hash"), "node", "left")
        .filter("copies > 1 OR is_candidate")
        .select(*_LINE_KEY, "node", "is_candidate"),
        "count(*)",
    )
    prefiltered = likely_matches(
        _explode_lines(documents), possible_duplicates, "line_hash", key_count
    )
    occurrences = scratch.store(
        prefiltered.join(possible_duplicates.hint("shuffle_hash"), _LINE_KEY)
        .withColumn("line", F.expr("IF(is_candidate, line, NULL)"))
        .drop(*_LINE_KEY)
    )
    texts = scratch.store(
        occurrences.filter("is_candidate").select("node", "line").distinct()
    )

    def build_filter_features(nodes: DataFrame) -> DataFrame:
        buckets = shared_buckets.groupBy("node").agg(
            F.expr("collect_list(bucket) AS buckets")
        )
        sets = _shingle_sets(texts.join(nodes, "node"), config)
        return parity_bitmaps(sets).join(buckets, "node")

    forest = cluster_buckets(
        shared_buckets,
        lambda pairs: _verify_pairs(pairs, texts, config),
        scratch,
        compatible=f"{may_reach_similarity(config.percent)} AND {_IN_FIRST_COMMON_BUCKET}",
        describe=build_filter_features,
    )

    position_expr = f"struct({listed(DOCUMENT_KEY)}, line_number) AS place"
    positions = find_roots(
        occurrences.selectExpr("node", position_expr), "node", forest
    )
    first_positions = scratch.store(
        positions.groupBy("node").agg(F.expr("min(place) AS first_place"))
    )
    return (
        positions.join(first_positions, "node")
        .filter("place != first_place")
        .select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("collect_set(line_number) AS cut"))
    )


def _explode_shingles(
    lines: DataFrame,
    keys: list[str],
    config: LineMatchConfig,
    names: list[str] = _SHINGLE_COLUMNS,
) -> DataFrame:
    """Explode each line into rows of shingles, with one shingle per column in ``names``.

    Exploded rows benefit from codegen, unlike higher-order array functions, and the fixed-width
    encoding locates a shingle without scanning the line. The last row is padded by repeating the
    final shingle.
    """
    width = 2 * config.shingle_chars
    step = 2 * len(names)
    shingle_exprs = (
        f"substring(piece, least({2 * i + 1}, last_start), {width}) AS {name}"
        for i, name in enumerate(names)
    )
    starts = f"sequence(1, greatest(length(units) - {width - 1}, 1), {step})"
    return (
        lines.selectExpr(*keys, "encode(line, 'UTF-16LE') AS units")
        .selectExpr("*", f"explode({starts}) AS start")
        .selectExpr(*keys, f"substring(units, start, {step + width - 2}) AS piece")
        .selectExpr("*", f"greatest(length(piece) - {width - 1}, 1) AS last_start")
        .selectExpr(*keys, *shingle_exprs)
    )


@contextmanager
def _wrapping_arithmetic(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable ANSI mode so that integer overflow wraps around.

    Expressions added to a DataFrame inside the block keep this behaviour even if executed later.
    """
    previous = spark.conf.get(_ANSI_ENABLED_CONF)
    spark.conf.set(_ANSI_ENABLED_CONF, "false")
    try:
        yield
    finally:
        spark.conf.set(_ANSI_ENABLED_CONF, previous)


def _build_lsh_index(
    documents: DataFrame, config: LineMatchConfig, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines (key, ``node``, ``copies``) and each node's ``bucket`` per band.

    The first pass caps the MinHash values at a threshold that few hashes fall below, because
    predictable comparisons are much faster. The few lines with a minimum above the threshold have
    their signatures recomputed without it.
    """
    distinct_lines = (
        _explode_lines(documents)
        .groupBy(*_LINE_KEY)
        .agg(
            *exprs(
                "count(*) AS copies", "min(doc_hash) AS doc_hash", "first(line) AS line"
            )
        )
    )
    bucket_cols = [f"bucket_{band}" for band in range(config.bands)]
    bucket_exprs = [
        f"buckets[{band}] AS {name}" for band, name in enumerate(bucket_cols)
    ]
    node_expr = f"{node_id('monotonically_increasing_id()', 'copies')} AS node"
    signatures = _compute_minhash_buckets(
        distinct_lines, config, _hash_threshold(config)
    )
    signatures, inexact_count = scratch.store_and_measure(
        signatures.selectExpr("* EXCEPT (buckets)", node_expr, *bucket_exprs),
        "count_if(NOT is_exact)",
    )
    exact = signatures.filter("is_exact").select("node", *bucket_cols)
    if inexact_count:
        inexact = scratch.store(
            signatures.filter("NOT is_exact").select(*_LINE_KEY, "doc_hash", "node")
        )
        retry_lines = (
            _explode_lines(
                likely_matches(documents, inexact, "doc_hash", inexact_count)
            )
            .transform(likely_matches, inexact, "line_hash", inexact_count)
            .groupBy(*_LINE_KEY)
            .agg(F.expr("first(line) AS line"))
            .join(inexact.drop("doc_hash").hint("shuffle_hash"), _LINE_KEY)
        )
        recomputed = _compute_minhash_buckets(
            retry_lines, config, names=_RETRY_SHINGLE_COLUMNS
        )
        exact = exact.union(scratch.store(recomputed.selectExpr("node", *bucket_exprs)))
    return signatures, exact.selectExpr(
        f"explode(array({listed(bucket_cols)})) AS bucket", "node"
    )


def _hash_threshold(config: LineMatchConfig) -> str:
    """Return a SQL expression for a threshold that about ten of a line's hashes fall below.

    Long lines are allowed more, since they contain more repeated shingles.
    """
    n_shingles = f"greatest(length(line) - {config.shingle_chars - 1}, 1)"
    return f"int(least({_MAX_HASH_THRESHOLD}, (10 / {n_shingles} + 1 / 256) * {2**32} - {2**31}))"


def _compute_minhash_buckets(
    lines: DataFrame,
    config: LineMatchConfig,
    threshold: str | int = _MAX_HASH_THRESHOLD,
    names: list[str] = _SIGNATURE_SHINGLE_COLUMNS,
) -> DataFrame:
    """Replace the text of the distinct ``lines`` with their LSH ``buckets``, one per band.

    Each MinHash function multiplies the 32-bit shingle hashes by its own odd factor, which permutes
    them independently. XOR masks alone would bias every function toward the same few shingles.
    Values are capped at the SQL expression ``threshold``; ``is_exact`` means the cap changed none.
    """
    rng = random.Random(0)
    minhashes, buckets = {}, []
    for band in range(config.bands):
        band_cols = [f"min_{band}_{row}" for row in range(config.band_rows)]
        for col_name in band_cols:
            factor = rng.getrandbits(31) | 1
            minhashes[col_name] = listed(f"hash({name}) * {factor}" for name in names)
        buckets.append(f"xxhash64({band}, {listed(band_cols)})")
    keys = lines.drop("line").columns
    with_threshold = lines.selectExpr("*", f"{threshold} AS ceiling")
    shingles = _explode_shingles(with_threshold, [*keys, "ceiling"], config, names)
    with _wrapping_arithmetic(lines.sparkSession):
        signatures = shingles.groupBy(*keys, "ceiling").agg(
            *exprs(
                *(
                    f"min(least(ceiling, {hashes})) AS {name}"
                    for name, hashes in minhashes.items()
                )
            )
        )
    max_minhash = f"array_max(array({listed(minhashes)}))"
    return signatures.selectExpr(
        *keys,
        f"array({listed(buckets)}) AS buckets",
        f"{max_minhash} < ceiling OR ceiling = {_MAX_HASH_THRESHOLD} AS is_exact",
    )


def _shingle_sets(texts: DataFrame, config: LineMatchConfig) -> DataFrame:
    return (
        _explode_shingles(
            texts.repartition(get_shuffle_partitions(texts), "node"), ["node"], config
        )
        .selectExpr("node", _HASH_ARRAY_SQL)
        .groupBy("node")
        .agg(F.expr(f"{_HASH_SET_SQL.format('true')} AS shingles"))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return the ``pairs`` whose shingle sets meet the Jaccard similarity threshold.

    A shingle set is eight times the size of its line, so it is built only after the last shuffle.
    """
    pair_lines = (
        pairs.join(texts.toDF("b", "line_b"), "b")
        .join(texts.toDF("a", "line_a"), "a")
        .repartition(get_shuffle_partitions(pairs), "a", "b")
        .selectExpr("a", "b", "posexplode(array(line_a, line_b)) AS (side, line)")
    )
    shingles = _explode_shingles(pair_lines, ["a", "b", "side"], config)
    set_exprs = (
        f"{_HASH_SET_SQL.format(f'side = {side}')} AS of_{name}"
        for side, name in enumerate("ab")
    )
    overlap = "(size(of_a) - size(array_except(of_a, of_b)))"
    scaled_threshold = f"{config.percent}L * (size(of_a) + size(of_b))"
    return (
        shingles.selectExpr("a", "b", "side", _HASH_ARRAY_SQL)
        .groupBy("a", "b")
        .agg(*exprs(*set_exprs))
        .filter(f"{100 + config.percent}L * {overlap} >= {scaled_threshold}")
        .select("a", "b")
    )
