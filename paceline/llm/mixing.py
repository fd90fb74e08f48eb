"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
and any amount above a child's capacity is redistributed to its siblings. A shortfall moves to the
parent's siblings only when all children are at capacity. Each leaf then samples its documents in
epochs, each with its own seeded order, until it reaches its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.frames import lookup
from paceline.scale.joins import broadcast_if_small
from paceline.scale.ordered import SlicedRows, running_sum
from paceline.session import checkpoint

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    Attributes:
        weights: Each node's weight relative to its siblings, by level. A key is a name, such as
            ``en``, or a path, such as ``web/en``, which overrides the name. Unlisted nodes default
            to 1, and a weight of 0 excludes the node.
        domains: Mapping from source to domain. Unlisted sources use ``default_domain``.
        budget_tokens: Total token budget. Defaults to ``budget_share`` of the corpus.
        max_epochs: Maximum number of passes over a leaf; may be fractional.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"weights name levels other than {LEVELS}: {sorted(unknown)}"
            )
        values = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        values += [self.budget_tokens or 0, self.budget_share, self.max_epochs]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budget and epochs must be finite and not negative"
            )

    def weight(self, depth: int) -> Column:
        """Return the weight of each row's node at ``LEVELS[depth]``."""
        weights = {
            key: float(value)
            for key, value in self.weights.get(LEVELS[depth], {}).items()
        }
        path = F.concat_ws("/", *LEVELS[: depth + 1])
        return F.coalesce(
            lookup(weights, path), lookup(weights, F.col(LEVELS[depth])), F.lit(1.0)
        )


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Compute each leaf's ``available`` tokens, ``capacity`` across all epochs and ``budget``.

    The budgets sum to the mixture's budget, capped at the total capacity.
    """
    return _compute_leaf_budgets(
        _build_sampling_units(docs, config, token_count), config
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and ``epoch``.

    ``start`` is the document's offset in its leaf's token stream. ``docs`` must also have ``lang``
    and ``source``; nulls in either map to ``unknown``. ``token_count`` gives the document length
    and defaults to the word count.

    A document is included in full if it starts within the leaf's ``budget``, so only a leaf's last
    document can have ``tokens_in_budget`` below ``n_tokens``. Null and empty texts have no tokens
    and are never sampled. Duplicate rows are sampled together, with their tokens summed. A null id
    is treated like any other id, and long texts are never split. Empty input returns an empty
    DataFrame.
    """
    return _sample_leaves(docs, config, token_count).drop("row_key")


def apply_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``sample_mixture`` samples it."""
    sample_counts = (
        _sample_leaves(docs, config, token_count).groupBy("doc_id", "row_key").count()
    )
    sampled = broadcast_if_small(sample_counts.toDF("drawn_id", "drawn_key", "times"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _row_key())
    join_condition = F.expr("doc_id <=> drawn_id AND row_key = drawn_key")
    repeated = rows.join(sampled, join_condition).select(
        "row", F.explode(F.sequence(F.lit(1), "times"))
    )
    return repeated.select("row.*")


def _row_key() -> Column:
    return F.xxhash64("text", F.to_json(F.struct("lang", "source"))).alias("row_key")


def _build_sampling_units(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Compute each distinct row's leaf and token count. This is the sampler's only text scan."""
    length = (
        F.regexp_count("text", F.lit(r"\S+")) if token_count is None else token_count
    )
    source = F.coalesce("source", F.lit(UNKNOWN))
    doc_metadata = docs.select(
        "doc_id",
        _row_key(),
        F.coalesce(lookup(config.domains, source), F.lit(config.default_domain)).alias(
            "domain"
        ),
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        length.cast("long").alias("n_tokens"),
    )
    units = doc_metadata.groupBy("doc_id", "row_key", *LEVELS).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    return checkpoint(units.where("n_tokens > 0"))


def _compute_leaf_budgets(units: DataFrame, config: MixtureConfig) -> DataFrame:
    is_included = F.least(*(config.weight(depth) for depth in range(len(LEVELS)))) > 0
    capacity = F.when(
        is_included, F.floor(F.col("available") * config.max_epochs)
    ).otherwise(0)
    leaf_tokens = units.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("available"))
    leaves = checkpoint(leaf_tokens.withColumn("capacity", capacity))
    corpus_tokens, total_capacity = leaves.agg(
        F.sum("available"), F.sum("capacity")
    ).first()
    requested_tokens = config.budget_tokens
    if requested_tokens is None:
        requested_tokens = round((corpus_tokens or 0) * config.budget_share)
    total_budget = min(requested_tokens, total_capacity or 0)

    budgets = None
    for depth in range(len(LEVELS)):
        nodes = leaves.where("capacity > 0").groupBy(*LEVELS[: depth + 1])
        nodes = nodes.agg(F.sum("capacity").alias("capacity"))
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(total_budget))
        else:
            nodes = nodes.join(budgets, list(LEVELS[:depth]))
        budgets = _allocate_sibling_budgets(
            nodes.withColumn("weight", config.weight(depth)), depth
        )
    return leaves.join(budgets, list(LEVELS), "left").fillna({"budget": 0})


def _allocate_sibling_budgets(nodes: DataFrame, depth: int) -> DataFrame:
    """Replace the parent ``budget`` on each node with that node's integer token allocation.

    Uses weighted water-filling: siblings get the same rate of tokens per unit weight, up to their
    capacity. They saturate in order of capacity per weight, and the rate is the maximum over all
    possible numbers of saturated siblings. Shares are rounded by the largest remainder method.
    """
    level = LEVELS[depth]
    window = Window.partitionBy(F.lit(0), *LEVELS[:depth])
    capacity_per_weight = F.col("capacity") / F.col("weight")
    preceding_capacity = F.sum("capacity").over(
        window.orderBy(capacity_per_weight, level)
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        window.orderBy(capacity_per_weight.desc(), F.desc(level))
    )
    rates = nodes.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    shares = rates.withColumn(
        "share", F.least("capacity", F.max("rate").over(window) * F.col("weight"))
    )
    floored_share = F.floor("share")
    unallocated = F.col("budget") - F.sum(floored_share).over(window)
    remainder_rank = F.row_number().over(
        window.orderBy(floored_share - F.col("share"), level)
    )
    node_budget = F.least(
        "capacity", floored_share + (remainder_rank <= unallocated).cast("long")
    )
    return shares.select(*LEVELS[: depth + 1], node_budget.alias("budget"))


def _sample_leaves(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None
) -> DataFrame:
    """Select the prefix of each leaf's token stream that fills its budget.

    Running sums are computed in slices, so a large leaf is never processed by a single task.
    """
    units = _build_sampling_units(docs, config, token_count)
    budgets = broadcast_if_small(
        _compute_leaf_budgets(units, config).where("budget > 0")
    )
    last_epoch = F.expr("(budget - 1) DIV available").cast("int")
    candidates = (
        units.join(budgets, list(LEVELS))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("lot", F.xxhash64(F.lit(config.seed), "epoch", "doc_id", "row_key"))
        .drop("available", "capacity")
    )
    ordered = SlicedRows.of(candidates, LEVELS, ["epoch", "lot", "doc_id", "row_key"])
    with_offsets = ordered.scan(end=running_sum(F.col("n_tokens"))).rows
    start = F.col("end") - F.col("n_tokens")
    return with_offsets.where(start < F.col("budget")).select(
        "doc_id",
        "row_key",
        *LEVELS,
        "epoch",
        "n_tokens",
        start.alias("start"),
        (F.least("end", "budget") - start).alias("tokens_in_budget"),
        "budget",
    )
