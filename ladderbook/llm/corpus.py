"""Definitions shared by all corpus operators: the word pattern and the document key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
"""SQL regex literal for a word: a run of characters other than ASCII whitespace."""

DOCUMENT_KEY = ["doc_order", "doc_hash"]
"""Identifies and orders documents, even when ``doc_id`` is null (sorts last) or duplicated."""

_MAX_ID = 2**63 - 1


def has_word(text: str) -> str:
    """Build SQL that checks ``text`` has a word. Trimming is several times cheaper than the regex."""
    return rf"ltrim(' \t\n\u000B\u000C\r', {text}) != ''"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct and add the ``DOCUMENT_KEY`` columns.

    The struct prevents name collisions between the caller's columns and an operator's intermediate
    columns. Rows with the same id and text have the same key.
    """
    return docs.selectExpr(
        "struct(*) AS document",
        f"coalesce(CAST(doc_id AS BIGINT), {_MAX_ID}L) AS doc_order",
        "xxhash64(doc_id, text) AS doc_hash",
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same name."""
    nested = df.select(F.expr("struct(*) AS given"), struct.alias("added"))
    added_names = {name.lower() for name in nested.schema["added"].dataType.names}
    passthrough_cols = [
        F.col("given")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_names
    ]
    return nested.select(*passthrough_cols, "added.*")
