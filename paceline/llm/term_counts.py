"""Compute exact counts of frequent terms by language and source, in two passes over the texts.

The first pass filters terms by document frequency and builds sharded minimal perfect hashes over
the resulting vocabulary. The second pass looks up each term's slot and increments a dense count
array per source, which avoids shuffling strings or rare terms.

The hash tables are broadcast if their measured size is within the limit. Otherwise, per-batch term
counts are shuffled by shard and the same lookup runs in the task that holds each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paceline.llm.frames import save_table
from paceline.llm.perfect_hash import PerfectHash, build_shard, hash_keys, assign_shards
from paceline.llm.words import TokenizedTexts
from paceline.llm.workers import (
    Batches,
    build_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    iter_groups,
    map_batches,
    map_groups,
    offsets,
)

MAX_BROADCAST_BYTES = 48 * 2**20
SHARD_KEY_COLUMNS = ["lang", "shard"]

_SLICE_BYTES = 2**22
_COUNTER_BYTES = 2**26
# Target number of terms per shard, reduced when the source-by-term matrix would be too large.
SHARD_TERMS = 2**13
_SHARD_CELLS = 2**21
_TERM_OVERHEAD_BYTES = 6
_SLOT_COUNT_FIELDS = {
    "source": pa.string(),
    "slots": pa.list_(pa.int32()),
    "counts": pa.list_(pa.int64()),
}
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "source": pa.string(), "total": pa.int64()}
    | {"shard": pa.int64(), "by_source": pa.list_(pa.struct(_SLOT_COUNT_FIELDS))}
)

# A term is a contiguous sequence of ASCII letters and non-ASCII characters. This lookup table
# lowercases ASCII letters and maps all other ASCII bytes to spaces.
_BYTE_NORMALISATION_TABLE = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalpha() else " ")
        for b in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TermCounts:
    """The vocabulary of frequent terms and their occurrence counts per source.

    Attributes:
        groups: One row per ``lang`` and ``source``, with the ``total`` occurrences of vocabulary
            terms and the language's ``vocabulary`` size.
        shards: One row per ``lang`` and ``shard``, with its terms as ``keys`` in slot order.
        counts: Partial counts per shard. Each ``by_source`` entry has ``slots`` and ``counts``.
    """

    groups: DataFrame
    shards: DataFrame
    counts: DataFrame


def count_terms(docs: DataFrame, min_documents: int) -> TermCounts:
    """Count the terms that appear in at least ``min_documents`` documents of their language."""
    columns = ("lang", "source", "text")
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in columns))
    groups = save_table(texts.select("lang", "source").distinct(), "term-groups")
    frequent_terms = save_table(
        _find_frequent_terms(texts, min_documents), "kept-terms"
    )
    language_stats = save_table(
        _compute_language_stats(frequent_terms, groups), "term-languages"
    )
    shards = save_table(
        _build_perfect_hashes(frequent_terms, language_stats), "term-hashes"
    )
    (total_bytes,) = language_stats.agg(F.sum("bytes")).first()
    recount = (
        _recount_map_side
        if (total_bytes or 0) <= MAX_BROADCAST_BYTES
        else _recount_by_shard
    )
    counts = save_table(recount(texts, shards), "term-counts")
    totals = (
        counts.where("shard IS NULL")
        .unionByName(groups, allowMissingColumns=True)
        .groupBy("lang", "source")
        .agg(F.sum("total").alias("total"))
        .join(language_stats.select("lang", "vocabulary"), "lang", "left")
    )
    counts_by_shard = counts.where("shard IS NOT NULL").select(
        *SHARD_KEY_COLUMNS, "by_source"
    )
    return TermCounts(
        save_table(totals.fillna(0), "term-totals"), shards, counts_by_shard
    )


def _extract_terms(texts: pa.Array) -> TokenizedTexts:
    text_bytes, text_offsets = get_bytes_and_offsets(texts)
    return TokenizedTexts.of(
        build_binary_array(_BYTE_NORMALISATION_TABLE[text_bytes], text_offsets).view(
            pa.string()
        )
    )


def _count_owner_terms(
    terms: TokenizedTexts, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count term occurrences per group, given the group ID of each text.

    Returns parallel arrays of group IDs, term codes and counts, sorted by group ID.
    """
    pairs = np.repeat(group_ids.astype(np.int64), np.diff(terms.bounds)) * len(
        terms.distinct
    )
    pairs, counts = np.unique(
        (pairs + terms.codes)[terms.codes > 0], return_counts=True
    )
    return *np.divmod(pairs, len(terms.distinct)), counts


def _batch_by_language(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for (lang,), rows in iter_groups(batch.sort_by("lang"), ["lang"]):
            for chunk in split_batches_by_size([rows], "text", _SLICE_BYTES):
                yield lang, chunk


def _find_frequent_terms(texts: DataFrame, min_documents: int) -> DataFrame:
    def compute_doc_freqs(batches: Batches) -> Batches:
        for lang, rows in _batch_by_language(batches):
            terms = _extract_terms(rows["text"])
            _, codes, _ = _count_owner_terms(terms, np.arange(len(rows)))
            doc_freqs = np.bincount(codes, minlength=len(terms.distinct))
            columns = [pa.repeat(lang, len(doc_freqs)), terms.distinct, doc_freqs]
            yield pa.record_batch(columns, ["lang", "term", "documents"]).slice(1)

    schema = "lang string, term string, documents long"
    partial_freqs = map_batches(texts.select("lang", "text"), compute_doc_freqs, schema)
    total_freqs = partial_freqs.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents")
    )
    return total_freqs.where(F.col("documents") >= min_documents).drop("documents")


def _compute_language_stats(frequent_terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the vocabulary size, byte size and shard count per language with frequent terms."""
    sizes = frequent_terms.groupBy("lang").agg(
        F.count("*").alias("vocabulary"),
        F.sum(F.octet_length("term") + _TERM_OVERHEAD_BYTES).alias("bytes"),
    )
    terms_per_shard = F.least(F.lit(SHARD_TERMS), F.ceil(_SHARD_CELLS / F.col("count")))
    language_stats = sizes.join(groups.groupBy("lang").count(), "lang")
    return language_stats.withColumn(
        "shards", F.ceil(F.col("vocabulary") / terms_per_shard)
    ).drop("count")


def _build_perfect_hashes(
    frequent_terms: DataFrame, language_stats: DataFrame
) -> DataFrame:
    def add_shard_column(batches: Batches) -> Batches:
        for batch in batches:
            shard_ids = assign_shards(
                hash_keys(batch["term"]), batch["shards"].to_numpy()
            )
            yield batch.append_column("shard", pa.array(shard_ids))

    def build_shard_row(terms: pa.Table) -> pa.Table:
        pilots, keys = build_shard(terms["term"].combine_chunks().sort())
        shard_row = (
            terms.select([*SHARD_KEY_COLUMNS, "shards"])
            .slice(0, 1)
            .append_column("pilots", [[pilots]])
        )
        return shard_row.append_column(
            "keys", pa.ListArray.from_arrays([0, len(keys)], keys)
        )

    terms = frequent_terms.join(language_stats.select("lang", "shards"), "lang")
    sharded_terms = map_batches(
        terms, add_shard_column, "lang string, term string, shards long, shard long"
    )
    schema = (
        "lang string, shard long, shards long, pilots array<int>, keys array<string>"
    )
    return sharded_terms.groupBy(*SHARD_KEY_COLUMNS).applyInArrow(
        build_shard_row, schema
    )


class _Counters:
    """Dense count arrays per language and source, flushed when they exceed the memory limit."""

    def __init__(self) -> None:
        self._counts: dict[tuple[str, str], tuple[PerfectHash, np.ndarray]] = {}
        self._bytes = 0

    def add(
        self,
        group: tuple[str, str],
        hash_table: PerfectHash,
        slots: np.ndarray,
        term_freqs: np.ndarray,
    ) -> Batches:
        """Add term frequencies to a group's slots, skipping out-of-vocabulary terms (slot -1)."""
        if group not in self._counts:
            if self._bytes > _COUNTER_BYTES:
                yield from self.drain()
            self._counts[group] = hash_table, np.zeros(len(hash_table), np.int64)
            self._bytes += self._counts[group][1].nbytes
        np.add.at(self._counts[group][1], slots[slots >= 0], term_freqs[slots >= 0])

    def drain(self) -> Batches:
        """Flush and reset the counters.

        Emits one row per group with its total, and one per shard with each source's nonzero slots.
        """
        for lang, groups in groupby(sorted(self._counts), itemgetter(0)):
            slot_batches, totals = [], []
            for group in groups:
                hash_table, counts = self._counts.pop(group)
                slot_batches.append(
                    _build_slot_count_batch(group[1], hash_table, counts)
                )
                totals.append({"lang": lang, "source": group[1], "total": counts.sum()})
            yield pa.RecordBatch.from_pylist(totals, _COUNTS_SCHEMA)
            for (shard,), shard_rows in iter_groups(
                pa.concat_batches(slot_batches).sort_by("shard"), ["shard"]
            ):
                sources = shard_rows.drop_columns("shard").to_struct_array()
                by_source = pa.ListArray.from_arrays([0, len(shard_rows)], sources)
                yield pa.record_batch(
                    [[lang], [None], [None], [shard], by_source], _COUNTS_SCHEMA
                )
        self._bytes = 0


def _build_slot_count_batch(
    source: str, hash_table: PerfectHash, counts: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of one source's nonzero slots and their counts, with one row per shard."""
    nonzero_slots = np.flatnonzero(counts)
    shard_ids = np.searchsorted(hash_table.first_slots, nonzero_slots, "right") - 1
    shards, sizes = np.unique(shard_ids, return_counts=True)
    list_offsets = offsets(sizes)
    local_slots = (nonzero_slots - hash_table.first_slots[shard_ids]).astype(np.int32)
    return pa.record_batch(
        {
            "shard": shards,
            "source": pa.repeat(source, len(shards)),
            "slots": pa.ListArray.from_arrays(list_offsets, local_slots),
            "counts": pa.ListArray.from_arrays(list_offsets, counts[nonzero_slots]),
        }
    )


def _recount_map_side(texts: DataFrame, shards: DataFrame) -> DataFrame:
    by_language = iter_groups(shards.toArrow().sort_by("lang"), ["lang"])
    hash_tables = {
        lang: PerfectHash.join(lang_shards, lang_shards["shards"][0].as_py())
        for (lang,), lang_shards in by_language
    }
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(hash_tables)

    def count_partition_terms(batches: Batches) -> Batches:
        counters = _Counters()
        for lang, rows in _batch_by_language(batches):
            if (hash_table := broadcast_tables.value.get(lang)) is None:
                continue
            terms = _extract_terms(rows["text"])
            sources = rows["source"].dictionary_encode()
            source_ids, codes, term_freqs = _count_owner_terms(
                terms, sources.indices.to_numpy()
            )
            slots = hash_table.slots_of(terms.distinct)[codes]
            source_offsets = np.searchsorted(
                source_ids, np.arange(len(sources.dictionary) + 1)
            )
            for source, start, end in zip(
                sources.dictionary.to_pylist(), source_offsets, source_offsets[1:]
            ):
                yield from counters.add(
                    (lang, source), hash_table, slots[start:end], term_freqs[start:end]
                )
        yield from counters.drain()

    return map_batches(
        texts, count_partition_terms, from_arrow_schema(_COUNTS_SCHEMA).toDDL()
    )


def _recount_by_shard(texts: DataFrame, shards: DataFrame) -> DataFrame:
    def count_batch_terms(batches: Batches) -> Batches:
        for lang, rows in _batch_by_language(batches):
            terms = _extract_terms(rows["text"])
            sources = rows["source"].dictionary_encode()
            source_ids, codes, term_freqs = _count_owner_terms(
                terms, sources.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(term_freqs)),
                    "shard": assign_shards(
                        hash_keys(terms.distinct), rows["shards"][0].as_py()
                    )[codes],
                    "source": sources.dictionary.take(source_ids),
                    "term": terms.distinct.take(codes),
                    "uses": term_freqs,
                }
            )

    def count_shard_terms(shard_row: pa.RecordBatch, batches: Batches) -> Batches:
        hash_table = PerfectHash.join(
            pa.table(shard_row), shard_row["shards"][0].as_py()
        )
        counters = _Counters()
        for batch in batches:
            with_slots = batch.append_column(
                "slot", pa.array(hash_table.slots_of(batch["term"]))
            )
            for group, rows in iter_groups(
                with_slots.sort_by("source"), ["lang", "source"]
            ):
                slots = rows["slot"].to_numpy()
                term_freqs = rows["uses"].to_numpy()
                yield from counters.add(group, hash_table, slots, term_freqs)
        yield from counters.drain()

    shards_per_language = save_table(
        shards.select("lang", "shards").distinct(), "term-shards"
    )
    schema = "lang string, shard long, source string, term string, uses long"
    partial_freqs = map_batches(
        texts.join(shards_per_language, "lang"), count_batch_terms, schema
    )
    total_freqs = partial_freqs.groupBy(*SHARD_KEY_COLUMNS, "source", "term").agg(
        F.sum("uses").alias("uses")
    )
    return map_groups(
        shards,
        total_freqs,
        SHARD_KEY_COLUMNS,
        count_shard_terms,
        from_arrow_schema(_COUNTS_SCHEMA).toDDL(),
    )
