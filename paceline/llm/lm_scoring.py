"""Document scoring by marginal probability under a unigram subword model.

The pieces and their initial weights come from an existing vocabulary. The pieces stay fixed while
the weights are fitted to the training documents by expectation maximisation (EM). No piece spans
two words, so a document's marginal probability is the product of its words' marginals, and
lattices are built per distinct word rather than per occurrence.

Texts are split on ASCII whitespace, with A to Z lower-cased and an end token appended. A smoothed
word-frequency score is reported alongside the lattice score as a baseline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.llm.frames import save_table
from paceline.llm.lattice import Lattice, Vocabulary
from paceline.llm.words import TokenizedTexts
from paceline.llm.workers import Batches, split_batches_by_size, map_batches, offsets

_TEXT_BYTES = 2**23
_LATTICE_BYTES = 2**17
_MAX_COMMON_WORD_LENGTH = 64
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class ScoringConfig:
    """Settings for vocabulary adaptation and document scoring.

    Attributes:
        iterations: Number of EM iterations; 0 keeps the initial weights.
        prior_uses: Total pseudo-count given to the initial weights.
        common_words: Maximum number of words whose scores are sent to every task. All other words
            are joined. This removes the hot keys from that join and does not affect results.
    """

    iterations: int = 2
    prior_uses: float = 1_000.0
    common_words: int = 300_000


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and the log10 probabilities ``base_score`` (word model) and
    ``score`` (lattice model).

    A null text is treated as empty and has only the end token. Rows are counted and scored
    independently, even with null or duplicate ids. Rows where ``held_out`` is null are used for
    training. With no training rows, the vocabulary keeps its initial weights. Texts and words are
    never truncated. Empty input returns an empty DataFrame.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), is_held_out.alias("held_out"), "text"
    )
    counts = save_table(_count_words(texts), "word-counts")
    train_counts = counts.where("trained > 0").select("word", "trained")
    train_tokens, num_distinct = train_counts.agg(
        F.zeroifnull(F.sum("trained")), F.count("*")
    ).first()
    adapted = adapt_vocabulary(train_counts, vocabulary, config)

    smoothed_total = train_tokens + 0.5 * (num_distinct + 1)
    common_scores = _score_words(
        _select_common_words(counts, config.common_words), adapted, smoothed_total
    ).toArrow()
    partial_sums = _sum_common_words(texts, common_scores).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_sums = save_table(partial_sums, "partial-scores")
    rare_sums = (
        partial_sums.select("row", F.explode("rare_words").alias("word"))
        .join(_score_words(counts, adapted, smoothed_total), "word")
        .groupBy("row")
        .agg(
            F.struct(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)).alias("rest")
        )
    )
    totals = {name: F.col(name) + F.zeroifnull(f"rest.{name}") for name in _SUM_COLUMNS}
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        totals["base_score"].alias("base_score"),
        totals["score"].alias("score"),
    )


def adapt_vocabulary(
    words: DataFrame, prior: Vocabulary, config: ScoringConfig
) -> Vocabulary:
    """Fit piece weights by EM, using each ``word`` and its training count ``trained``."""
    vocabulary = prior
    for _ in range(config.iterations):
        vocabulary = prior.updated(
            _compute_expected_counts(words, vocabulary), config.prior_uses
        )
    return vocabulary


def _compute_expected_counts(words: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def aggregate_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(vocabulary.pieces))
        for batch in split_batches_by_size(batches, "word", _LATTICE_BYTES):
            counts += Lattice(batch["word"], vocabulary).expected_uses(
                batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = map_batches(words, aggregate_partition, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    piece_ids = totals["piece"].to_numpy()
    counts = totals["uses"].to_numpy()
    return np.bincount(piece_ids, counts, len(vocabulary.pieces))


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each word in all rows (``seen``) and in training rows (``trained``).

    Counts are pre-aggregated per batch before the shuffle.
    """

    def count_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            train_codes = words.codes[np.repeat(~held_out, np.diff(words.bounds))]
            counts = np.bincount(words.codes)
            train_counts = np.bincount(train_codes, minlength=len(counts))
            yield pa.record_batch(
                {"word": words.distinct, "seen": counts, "trained": train_counts}
            )

    partial_counts = map_batches(
        texts, count_batches, "word string, seen long, trained long"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _select_common_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of the most frequent short words, avoiding a global sort."""
    short_words = counts.where(F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
    frequency_bucket = F.floor(4 * F.log2("seen"))
    running_total = 0
    for bucket, num_words in sorted(
        short_words.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        running_total += num_words
        if running_total > limit:
            return short_words.where(frequency_bucket > bucket)
    return short_words


def _score_words(
    counts: DataFrame, vocabulary: Vocabulary, smoothed_total: float
) -> DataFrame:
    """Compute each word's per-occurrence contribution to a document's totals."""

    def add_score(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "word", _LATTICE_BYTES):
            scores = Lattice(batch["word"], vocabulary).log_likelihoods() / math.log(10)
            yield batch.append_column("score", pa.array(scores))

    words = counts.select("word", "trained")
    return map_batches(
        words, add_score, "word string, trained long, score double"
    ).select(
        "word",
        (F.col("trained") > 0).cast("long").alias("n_known"),
        F.log10((F.col("trained") + 0.5) / smoothed_total).alias("base_score"),
        "score",
    )


def _sum_common_words(texts: DataFrame, common_scores: pa.Table) -> DataFrame:
    """Sum each row's common-word scores and list its remaining ``rare_words`` for a later join."""

    def score_batches(batches: Batches) -> Batches:
        values = {
            name: np.append(common_scores[name].to_numpy(), 0) for name in _SUM_COLUMNS
        }
        for batch in split_batches_by_size(batches, "text", _TEXT_BYTES):
            words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
            indices = (
                pc.index_in(words.distinct, common_scores["word"])
                .fill_null(-1)
                .to_numpy()
            )
            is_rare = (indices < 0)[words.codes]
            rare_words = pa.ListArray.from_arrays(
                pa.array(offsets(is_rare)[words.bounds], pa.int32()),
                words.distinct.take(words.codes[is_rare]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(words.bounds),
                    **{
                        name: words.sum_per_text(values[name][indices])
                        for name in _SUM_COLUMNS
                    },
                    "rare_words": rare_words,
                }
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, "
        "n_known long, base_score double, score double, rare_words array<string>"
    )
    return map_batches(texts, score_batches, schema)
