"""Predefined queries that run each operator on a full table with its production settings.

Each takes a session and the directory containing ``documents``, ``pages`` and ``labels``.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ladderbook.llm import warc
from ladderbook.llm.jaccard_join import find_near_duplicate_components
from ladderbook.llm.language_id import identify_languages, train_language_model
from ladderbook.llm.line_dedup import dedup_lines
from ladderbook.llm.mixing import plan_mix, assign_round_robin_weights
from ladderbook.llm.packing import pack_documents
from ladderbook.llm.perplexity import (
    score_documents,
    threshold_by_language,
    train_trigram_model,
)
from ladderbook.llm.quality_rules import classify_documents
from ladderbook.llm.tokens import count_tokens, resolve_tokenizer_path
from ladderbook.operators.membership import bloom_semi_join
from ladderbook.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
"""Mixing weights, assigned to sources in round-robin order."""

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read ``name.sql``, the DuckDB reference query that tests compare with the Spark query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether the label model keeps it."""
    return classify_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "rate",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier line in the corpus."""
    deduped_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "n_lines", "n_lines_removed", "text")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on documents labelled good, and flag those to keep."""
    docs = read_table(spark, data_dir, "documents")
    good_df = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    model = train_trigram_model(
        bloom_semi_join(docs.select("doc_id", "text"), good_df, "doc_id")
    )
    return threshold_by_language(score_documents(docs, model))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.page_chunks(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.index_records(warc.read_chunks(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_components(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language and spans of all documents, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "text",
        "lang",
        "coalesce(crc32(string(doc_id)) % 4 = 2, false) AS held_out",
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )
