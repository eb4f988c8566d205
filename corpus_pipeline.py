"""From raw documents to token ids for language-model training.

Each stage works on all that the stage before it kept. Its result is written to the
shared checkpoint folder as Parquet and read back, so a lost executor never sets the job
back further than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposcape.llm import bpe, decontamination, quality_classifier, quality_rules, simhash
from exposcape.llm.common import written
from exposcape.sources.tables import read_table


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the base rules or exceed the limits of their language and source."""
    return quality_rules.keep_good(docs)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned classifier takes for bad text."""
    return quality_classifier.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text, and the text decoded from them."""
    return bpe.encode_decode(docs)


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("quality_classifier", pass_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
