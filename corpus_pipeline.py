"""Pipeline that turns raw documents into training tokens.

Removes toxic documents, deduplicates near-duplicates (keeping the first of each cluster), then
removes documents that contain a benchmark item. The remaining documents are sampled to the target
mixture weights and written as token files.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` unchanged,
including extra columns; mixing returns a document once per epoch in which it is sampled. Null and
empty texts are treated as non-toxic and as near-duplicates of each other, and are never sampled.
Identical rows are kept or dropped together, and texts are scored and encoded without truncation.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.llm.decontamination import drop_contaminated
from paceline.llm.frames import save_table
from paceline.llm.mixing import apply_mixture
from paceline.llm.queries import TRAINING_MIX, export_tokens
from paceline.llm.simhash import drop_near_duplicates
from paceline.llm.toxicity import drop_toxic, train_on_flags
from paceline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled data in ``sf_dir``."""
    training_dfs = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return drop_toxic(docs, train_on_flags(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mixture weights."""
    return apply_mixture(docs, TRAINING_MIX)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared directory and list the documents read back from them."""
    return export_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), name)
    return docs
