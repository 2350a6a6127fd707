"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "document given added node root line lines cut size rate copies priority digest shingles "
    "votes quality kept n_words n_tokens score ids row_id place copy doc_hash payload e row level"
).split()

_SYLLABLES = (
    "an ber co di el fu ga hi jo ka lu me no pa qui ro sa tu ve wo xi yo zu".split()
)


def make_sentence(
    seed: int, num_words: int, syllables: Iterable[str] = tuple(_SYLLABLES)
) -> str:
    """Generate a line of ``num_words`` random words ending in a period."""
    rng, syllables = random.Random(seed), list(syllables)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def make_paragraphs(seed: int, count: int, num_words: int = 30) -> str:
    return "\n".join(
        make_sentence(1_000_003 * seed + n, num_words) for n in range(count)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Return ``text`` with the words at ``positions`` replaced by ``word``."""
    return " ".join(
        word if i in positions else old for i, old in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples or texts (IDs start at 0)."""
    rows = [
        row if type(row) is tuple else (i, row, "en", "web")
        for i, row in enumerate(rows)
    ]
    rows = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return table(spark, rows, COLUMNS)


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    arrow_types = {"long": "int64", "double": "float64", "string": "string"}
    schema = pa.schema(
        [(name, arrow_types[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )
    rows = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(rows, ddl).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def run_sql(sql: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).fetchall()


LONG_TEXT = make_paragraphs(90, 400) + "\n" + make_sentence(91, 20_000)

# Covers nulls in every column, blank texts, a very long text, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, make_paragraphs(1, 3), "en", "web"),
    (1, make_paragraphs(1, 3), "en", "web"),
    (1, make_paragraphs(2, 3), "en", "web"),
    (2, make_paragraphs(1, 3), None, None),
    (3, None, "en", "web"),
    (4, "", "en", "books"),
    (5, " \t\n\r\n ", None, "books"),
    (6, LONG_TEXT, "en", "books"),
    (-7, "Ünï 😀 \x00 中文 text\r\n\nÜnï", "zh", "😀"),
    (None, make_paragraphs(3, 2), "en", None),
    (None, None, None, None),
]
