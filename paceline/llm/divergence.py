"""Term distribution divergence between a language's sources, and each source's distinctive terms.

A term's scaled probability in a source is
``p = 1 + floor(1e9 * (count + 1) / (total + vocabulary))``, and its contribution to the chi-square
divergence from a reference probability is ``floor((p - q)^2 / q)``. Only integer arithmetic is
used, so results do not depend on partitioning.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.frames import save_table
from paceline.llm.term_counts import SHARD_KEY_COLUMNS, count_terms
from paceline.llm.workers import Batches, map_groups

SCALE = 10**9

_GROUP_COLUMNS = ["lang", "source", "part"]
_DIVERGENCE_SCHEMA = "lang string, source string, part string, item string, value long"


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` ranks the language's other sources by divergence over the whole vocabulary. Part
    ``term`` ranks the source's ``top_terms`` most overrepresented terms relative to the language
    overall. A language's vocabulary is the terms found in at least ``min_documents`` of its rows.

    A null text, language or source is treated as empty, and sources with no terms are still
    compared. Texts are not truncated and rows are not deduplicated. Ties are broken by ``item`` in
    byte order. Other columns are ignored, and empty input gives an empty result.
    """
    term_counts = count_terms(docs, min_documents)
    sources = F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")
    languages = term_counts.groups.groupBy("lang", "vocabulary").agg(sources)
    shards = term_counts.shards.select(*SHARD_KEY_COLUMNS, "keys").join(
        languages, "lang"
    )
    compare = partial(_compare_shard, top_terms=top_terms)
    shard_scores = map_groups(
        shards, term_counts.counts, SHARD_KEY_COLUMNS, compare, _DIVERGENCE_SCHEMA
    )
    shard_scores = save_table(shard_scores, "divergence")

    empty_sources = term_counts.groups.where("vocabulary = 0").select("lang", "source")
    empty_pairs = empty_sources.join(empty_sources.toDF("lang", "item"), "lang").where(
        "source != item"
    )
    pairs = (
        shard_scores.where("part = 'pair'")
        .unionByName(
            empty_pairs.withColumns({"part": F.lit("pair"), "value": F.lit(0)})
        )
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(F.sum("value").alias("value"))
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(F.desc("value"), "item")
    )
    terms = shard_scores.where("part = 'term'").withColumn("rank", rank)
    return pairs.withColumn("rank", rank).unionByName(
        terms.where(F.col("rank") <= top_terms)
    )


def compute_smoothed_probabilities(
    counts: np.ndarray, totals: np.ndarray | int, vocab_size: int
) -> np.ndarray:
    """Return Laplace-smoothed probabilities as integers scaled by ``SCALE``."""
    if counts.max(initial=0) >= np.iinfo(np.int64).max // SCALE:
        counts = counts.astype(object)
    return (1 + SCALE * (counts + 1) // (totals + vocab_size)).astype(np.int64)


def _compare_shard(shard: pa.RecordBatch, batches: Batches, top_terms: int) -> Batches:
    """Yield one shard's partial divergence per source pair and its top terms per source."""
    terms, (sources, totals) = (
        shard["keys"].flatten(),
        shard["sources"].flatten().flatten(),
    )
    lang = shard["lang"][0]
    vocab_size = shard["vocabulary"][0].as_py()
    counts = np.zeros((len(sources), len(terms)), np.int64)
    for batch in (
        pa.RecordBatch.from_struct_array(b["by_source"].flatten()) for b in batches
    ):
        rows = pc.index_in(batch["source"], sources).to_numpy().astype(np.int64)
        flat_indices = np.repeat(
            rows * len(terms), batch["slots"].value_lengths().to_numpy()
        )
        flat_indices += batch["slots"].flatten().to_numpy()
        np.add.at(
            counts.reshape(-1), flat_indices, batch["counts"].flatten().to_numpy()
        )
    source_probs = compute_smoothed_probabilities(
        counts, totals.to_numpy()[:, None], vocab_size
    )
    lang_probs = compute_smoothed_probabilities(
        counts.sum(axis=0), pc.sum(totals).as_py(), vocab_size
    )
    lexical_rank = pc.rank(terms).to_numpy()

    def build_batch(
        row: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.RecordBatch:
        group_arrays = (
            pa.repeat(value, len(items)) for value in (lang, sources[row], part)
        )
        return pa.record_batch(
            [*group_arrays, items, values], [*_GROUP_COLUMNS, "item", "value"]
        )

    for row, p in enumerate(source_probs):
        others = np.flatnonzero(np.arange(len(sources)) != row)
        yield build_batch(
            row,
            "pair",
            sources.take(others),
            ((p - source_probs) ** 2 // source_probs).sum(1)[others],
        )
        overrepresented = np.flatnonzero((counts[row] > 0) & (p > lang_probs))
        scores = (p - lang_probs) ** 2 // lang_probs
        top_indices = overrepresented[
            np.lexsort((lexical_rank[overrepresented], -scores[overrepresented]))[
                :top_terms
            ]
        ]
        yield build_batch(row, "term", terms.take(top_indices), scores[top_indices])
