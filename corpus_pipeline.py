"""Training corpus pipeline: poor texts, near copies, benchmark passages and secrets go, then texts become tokens.

Each stage is a function of (spark, docs, source_dir) that takes a table of
documents and returns the next one. All but the last keep the columns of the
documents. ``run`` applies them to the whole table of documents and writes each
stage's result, so that a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm import byte_pairs, decontamination, quality_classifier, secret_ledger, similarity_join
from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.drop_poor_texts(spark, docs, read_parquet_table(spark, source_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts."""
    return similarity_join.keep_one_of_each(spark, docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    clean = decontamination.remove_passages(spark, docs, read_parquet_table(spark, source_dir, "benchmark"))
    return _with_length(clean, docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put a marker in place of every secret."""
    ledger = f"{Stages(spark, 'secret_ledger').folder}/ledger"
    return _with_length(secret_ledger.redact_secrets(spark, docs, ledger), docs)


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of every document."""
    tokens = byte_pairs.encode_texts(spark, docs)
    return tokens.withColumn("n_tokens", F.size("ids").cast("bigint"))


def _with_length(clean: DataFrame, docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the changed text, where the documents have it."""
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality classifier", drop_poor),
    ("near copies", drop_copies),
    ("benchmark passages", remove_benchmarks),
    ("secrets", remove_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    stages, docs = Stages(spark, "corpus"), read_parquet_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stages.keep(f"stage-{number}", stage(spark, docs, source_dir))
    return docs
