"""Pipeline that turns raw documents into packed training sequences.

    quality rules -> line dedup -> near duplicates -> source mixing -> packing

Every stage takes a session, the previous stage's output, and the input directory. All stages but
the last preserve their input columns, regardless of column names. See each stage's operator for
how nulls, empty tables and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from ladderbook.llm.jaccard_join import drop_near_duplicates
from ladderbook.llm.line_dedup import drop_repeated_lines
from ladderbook.llm.mixing import mix_sources, assign_round_robin_weights
from ladderbook.llm.packing import PackingConfig, pack_documents
from ladderbook.llm.quality_rules import filter_by_quality
from ladderbook.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS, read_table
from ladderbook.llm.tokens import resolve_tokenizer_path
from ladderbook.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or fail the weighted quality rules; duplicates are kept."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match an earlier line, and drop documents that lose all their lines."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so every source, including null, gets its word share."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all token chunks and their positions; a document's copies go in separate passes."""
    return pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        PackingConfig(spread_copies=True),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    scratch_dir = new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
