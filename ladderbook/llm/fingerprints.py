"""Document fingerprints for set reconciliation: invertible Bloom lookup tables of paragraphs.

Every distinct paragraph (a non-blank line) is hashed to a 64-bit digest and added to one cell in
each of three hash tables. A cell holds a count, the XOR of its digests and the XOR of their
checksums. Subtracting one sketch from another cancels any number of shared paragraphs, and the
differing ones can be decoded by peeling cell by cell (Eppstein, Goodrich, Uyeda and Varghese,
2011). If too many differ, decoding fails and is retried with larger sketches.

A sketch is stored as a sorted array of non-empty cells. All steps are row-level Spark SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderbook.functions import listed
from ladderbook.llm.corpus import WORD_PATTERN

DEFAULT_SKETCH_WIDTH = 32
"""Cells in each of the three hash tables; enough for about 60 differing paragraphs."""

_NUM_HASH_TABLES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_RETRIES = 20
_EMPTY_ITEMS = "CAST(array() AS ARRAY<STRUCT<digest: BIGINT, sign: INT>>)"


def with_sketch(
    df: DataFrame, text_col: str, output_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add or replace ``output_col`` with the sketch of the full text in ``text_col``.

    Equal texts have equal sketches; paragraph order and duplicate paragraphs are ignored. Null or
    blank text produces an empty sketch. A sketch has at most ``3 * width`` cells.
    """
    return df.withColumn(
        output_col, F.expr(_build_sketch(paragraph_digests(text_col), f"{width}L"))
    )


def with_difference(
    df: DataFrame,
    sketch_cols: tuple[str, str],
    output_col: str,
    text_cols: tuple[str, str] | None = None,
    width: int = DEFAULT_SKETCH_WIDTH,
) -> DataFrame:
    """Add the diff between the ``(old, new)`` ``sketch_cols`` as the struct ``output_col``.

    The struct holds the ``removed`` and ``added`` digests, ``likeness`` (Jaccard similarity of the
    paragraph sets; 1 if both are empty), and the ``width`` at which decoding succeeded. Retries
    build larger sketches from ``text_cols``. Without them, or for a null sketch, a failed decode
    returns null.
    """
    old, new = sketch_cols
    decoded = _decode_difference(_subtract_sketches(old, new), f"{width}L")
    if text_cols:
        signed_items = (
            _signed_items(paragraph_digests(text), sign)
            for text, sign in zip(text_cols, (1, -1))
        )
        decoded_wider = _decode_difference(
            _sum_cells(_items_to_cells(f"concat({listed(signed_items)})", "wider")),
            "wider",
        )
        retry_widths = listed(
            f"{width * _WIDTH_GROWTH_FACTOR**n}L" for n in range(1, _MAX_RETRIES + 1)
        )
        retry = f"(tried, wider) -> IF(size(tried.cells) > 0, {decoded_wider}, tried)"
        decoded = f"aggregate(array({retry_widths}), {decoded}, {retry})"
    total_paragraphs = f"aggregate(concat({old}.count, {new}.count), 0L, (sum, n) -> sum + n) / {_NUM_HASH_TABLES}"
    jaccard = (
        "coalesce(try_divide(both - size(peeled.items), both + size(peeled.items)), 1D)"
    )
    difference = f"""IF(size(peeled.cells) = 0, struct(
        sort_array(filter(peeled.items, item -> item.sign > 0).digest) AS removed,
        sort_array(filter(peeled.items, item -> item.sign < 0).digest) AS added,
        {_let("both", total_paragraphs, jaccard)} AS likeness,
        peeled.width AS width), NULL)"""
    return df.withColumn(output_col, F.expr(_let("peeled", decoded, difference)))


def compare_versions(
    old_docs: DataFrame, new_docs: DataFrame, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Compare two corpus versions, returning the :func:`with_difference` fields per ``doc_id``.

    A document missing from one version is treated as empty there, and null ids never match.
    Duplicate ids are deduplicated by taking the minimum text. Other columns are ignored.
    """

    def build_sketches(docs: DataFrame, version: str) -> DataFrame:
        texts = docs.groupBy("doc_id").agg(F.expr(f"min(text) AS {version}_text"))
        return with_sketch(texts, f"{version}_text", version, width)

    pairs = build_sketches(old_docs, "old").join(
        build_sketches(new_docs, "new"), "doc_id", "full"
    )
    pairs = pairs.withColumns(
        {v: F.expr(f"coalesce({v}, array())") for v in ("old", "new")}
    )
    diffs = with_difference(
        pairs, ("old", "new"), "change", ("old_text", "new_text"), width
    )
    return diffs.select("doc_id", "change.*")


def paragraph_digests(text: str) -> str:
    """Build SQL for the distinct ``xxhash64`` digests of the paragraphs in ``text``."""
    paragraphs = (
        rf"filter(split(coalesce({text}, ''), '\n'), line -> line RLIKE {WORD_PATTERN})"
    )
    return f"array_distinct(transform({paragraphs}, line -> xxhash64(line)))"


def format_sketch(sketch: str) -> str:
    """Build SQL that formats each cell of a sketch as ``cell:count:digests:checks``."""
    cell = "concat_ws(':', hex(c.cell), string(c.count), hex(c.digests), hex(c.checks))"
    return f"concat('[', array_join(transform({sketch}, c -> {cell}), ' '), ']')"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _signed_items(digests: str, sign: int) -> str:
    return f"transform({digests}, digest -> named_struct('digest', digest, 'sign', {sign}))"


def _build_sketch(digests: str, width: str) -> str:
    return _sum_cells(_items_to_cells(_signed_items(digests, 1), width))


def _items_to_cells(items: str, width: str) -> str:
    """Map each signed item to one unaggregated cell entry per hash table.

    Each of the three tables derives its cell index from the low bits of a different 64-bit hash.
    """
    hash_exprs = (
        "item.digest",
        "checksum",
        "shiftrightunsigned(item.digest ^ checksum, 20)",
    )
    cells = (
        f"named_struct('cell', {table_index} * {width} + pmod({hash_expr}, {width}), "
        "'count', item.sign, 'digests', item.digest, 'checks', checksum)"
        for table_index, hash_expr in enumerate(hash_exprs)
    )
    item_cells = _let("checksum", "xxhash64(item.digest)", f"array({listed(cells)})")
    return f"flatten(transform({items}, item -> {item_cells}))"


def _sum_cells(cells: str) -> str:
    """Aggregate entries by cell index and drop cells that cancel to zero."""
    boundaries = (
        "filter(sequence(0, size(ids)), i -> NOT (get(ids, i - 1) <=> get(ids, i)))"
    )
    merge_fn = """(sum, c) -> named_struct('cell', sum.cell, 'count', sum.count + c.count,
        'digests', sum.digests ^ c.digests, 'checks', sum.checks ^ c.checks)"""
    summed = f"""transform(slice(borders, 2, size(borders)), (border, run) -> aggregate(
        slice(entries, borders[run] + 1, border - borders[run] - 1), entries[border - 1], {merge_fn}))"""
    non_empty_cells = (
        f"filter({summed}, c -> c.digests != 0 OR c.count != 0 OR c.checks != 0)"
    )
    aggregated_cells = _let(
        "borders", _let("ids", "entries.cell", boundaries), non_empty_cells
    )
    return _let("entries", f"sort_array({cells})", aggregated_cells)


def _subtract_sketches(sketch: str, other: str) -> str:
    negated = """named_struct('cell', c.cell, 'count', -c.count,
        'digests', c.digests, 'checks', c.checks)"""
    return _sum_cells(f"concat({sketch}, transform({other}, c -> {negated}))")


def _decode_difference(difference: str, width: str) -> str:
    """Decode ``difference`` by peeling, returning the decoded ``items`` and remaining ``cells``.

    A pure cell (count of 1 or -1 and a matching checksum) holds a single digest. Each iteration
    removes all such digests from their three cells, emptying at least one, so the initial cell
    count bounds the number of iterations.
    """
    pure_cells = (
        "filter(state.cells, c -> abs(c.count) = 1 AND c.checks = xxhash64(c.digests))"
    )
    pure_items = (
        _signed_items(
            f"array_distinct(filter(pure, c -> c.count = {sign}).digests)", sign
        )
        for sign in (1, -1)
    )
    negated_items = "transform(found, item -> named_struct('digest', item.digest, 'sign', -item.sign))"
    remaining_cells = _sum_cells(
        f"concat(state.cells, {_items_to_cells(negated_items, width)})"
    )
    next_state = _let(
        "found",
        _let("pure", pure_cells, f"concat({listed(pure_items)})"),
        f"""struct({remaining_cells} AS cells, concat(state.items, found) AS items,
            size(found) = 0 AS stalled, {width} AS width)""",
    )
    decode_loop = f"""aggregate(
        coalesce(start.cell, array()),
        struct(start AS cells, {_EMPTY_ITEMS} AS items, false AS stalled, {width} AS width),
        (state, turn) -> IF(size(state.cells) = 0 OR state.stalled, state, {next_state}))"""
    return _let("start", difference, decode_loop)
