"""Predefined corpus processing jobs, each a function of ``(spark, data_dir)``.

They read the Parquet tables ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``.
Vocabulary files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.llm.decontamination import build_contamination_report
from paceline.llm.divergence import compute_source_divergence
from paceline.llm.exact_dedup import find_exact_duplicates
from paceline.llm.language_id import identify_languages, train_language_model
from paceline.llm.lattice import Vocabulary
from paceline.llm.lm_scoring import score_documents
from paceline.llm.mixing import MixtureConfig, sample_mixture
from paceline.llm.neighbours import find_nearest_neighbours
from paceline.llm.simhash import find_near_duplicates
from paceline.llm.token_files import read_token_files, write_token_files
from paceline.llm.tokenizing import TokenizerConfig
from paceline.llm.toxicity import score_toxicity, train_on_flags
from paceline.llm.web_archive import archive_inventory, archive_pages
from paceline.session import get_unique_work_dir
from paceline.sources.tables import read_table

# The training mix: web data plus two small curated domains, with English at twice the weight of
# any other language. Low-resource strata may be sampled for up to two epochs.
TRAINING_MIX = MixtureConfig(
    weights={"domain": {"web": 6, "books": 2, "news": 2}, "lang": {"en": 2}},
    domains={
        **dict.fromkeys(["src1", "src2", "src3"], "books"),
        **dict.fromkeys(["src4", "src5", "src6", "src7"], "news"),
    },
    budget_share=0.8,
    max_epochs=2,
    seed=1,
)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return build_contamination_report(
        read_table(spark, data_dir, "documents"), benchmark
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the training mix, returning one row per sampled document and epoch."""
    return sample_mixture(read_table(spark, data_dir, "documents"), TRAINING_MIX)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the latest document (largest id) in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def lm_scoring(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability under models trained on four fifths of the corpus."""
    vocabulary = Vocabulary.from_sentencepiece(
        _vocabulary("piece_bpe_32k.model", tokenizer_dir)
    )
    return score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, _is_held_out(5)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~_is_held_out(3)))
    )
    return predictions.select(
        "doc_id", _is_held_out(3), "lang_pred", "score", "ambiguous"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag toxic documents for rejection."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_on_flags(docs, read_table(spark, data_dir, "labels"))
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return an inventory of the written records."""
    folder = get_unique_work_dir(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return archive_inventory(spark, folder)


def token_output(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return an inventory of their contents."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_dir=tokenizer_dir
    )


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the divergence between the term distributions of sources in the same language."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and return each document's offset, token count and CRC.

    ``folder`` defaults to a new work directory.
    """
    folder = folder or get_unique_work_dir(docs.sparkSession, "tokens")
    vocab_path = _vocabulary("word_bpe_49k.json", tokenizer_dir)
    write_token_files(
        docs, folder, TokenizerConfig(vocab_path, end_id=2, word_wise=True)
    )
    stored = read_token_files(docs.sparkSession, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def _vocabulary(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
