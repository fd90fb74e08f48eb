"""Test token budgets against hand-computed values, and the prefix sampling that fills them."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from paceline.llm.mixing import (
    LEVELS,
    MixtureConfig,
    _row_key,
    apply_mixture,
    sample_mixture,
    plan_budgets,
)
from tests.llm.corpus import create_documents_df
from tests.support import (
    SKEW_CONF,
    assert_same_rows,
    configured,
    get_executed_plan,
    collect_records,
)

# Available tokens by (language, source). "novels" and "poems" map to books, all others to web.
SUPPLY = {
    ("en", "novels"): 100,
    ("en", "poems"): 1000,
    ("de", "novels"): 1000,
    ("en", "blogs"): 6000,
    ("de", "blogs"): 200,
}
MIX = MixtureConfig(domains={"novels": "books", "poems": "books"}, max_epochs=1)


@pytest.fixture(scope="module")
def docs(spark):
    leaves = [leaf for leaf, tokens in SUPPLY.items() for _ in range(tokens // 10)]
    return create_documents_df(
        spark, ((n, "w " * (7, 13)[n % 2], *leaf) for n, leaf in enumerate(leaves))
    )


@pytest.mark.parametrize(
    ("changes", "budgets"),
    [
        pytest.param({"budget_tokens": 800}, [100, 100, 200, 200, 200], id="by weight"),
        pytest.param(
            {"budget_tokens": 2000}, [100, 400, 500, 800, 200], id="siblings first"
        ),
        pytest.param(
            {"budget_tokens": 6000}, [100, 1000, 1000, 3700, 200], id="then ancestors"
        ),
        pytest.param(
            {"budget_share": 9, "max_epochs": 1.5},
            [150, 1500, 1500, 9000, 300],
            id="all dry",
        ),
        pytest.param(
            {
                "budget_tokens": 101,
                "weights": {"domain": {"web": 2}, "lang": {"web/de": 0}},
            },
            [9, 8, 17, 67, 0],
            id="whole tokens",
        ),
    ],
)
def test_budgets_are_allocated_hierarchically(docs, changes, budgets):
    budget_rows = collect_records(plan_budgets(docs, replace(MIX, **changes)))

    assert {(row["lang"], row["source"]): row["budget"] for row in budget_rows} == dict(
        zip(SUPPLY, budgets)
    )


def test_each_leaf_samples_a_prefix_of_its_epochs_regardless_of_partitioning(
    spark, docs
):
    config = replace(MIX, budget_tokens=2000, max_epochs=3)
    sampled_df = sample_mixture(docs, config)
    sampled_rows = collect_records(sampled_df, "start")

    for leaf, available_tokens in SUPPLY.items():
        leaf_rows = [
            row for row in sampled_rows if (row["lang"], row["source"]) == leaf
        ]
        assert [row["start"] for row in leaf_rows] == [
            0,
            *accumulate(r["n_tokens"] for r in leaf_rows[:-1]),
        ]
        assert [row["epoch"] for row in leaf_rows] == [
            row["start"] // available_tokens for row in leaf_rows
        ]
        assert len({(row["doc_id"], row["epoch"]) for row in leaf_rows}) == len(
            leaf_rows
        )
        assert (
            sum(row["tokens_in_budget"] for row in leaf_rows) == leaf_rows[0]["budget"]
        )
    assert sum(row["tokens_in_budget"] for row in sampled_rows) == 2000
    assert not any(
        operator in get_executed_plan(sampled_df) for operator in ("Python", "Arrow")
    )
    with configured(spark, SKEW_CONF):
        assert_same_rows(sample_mixture(docs.repartition(5), config), sampled_rows)
    reseeded_rows = collect_records(sample_mixture(docs, replace(config, seed=1)))
    assert {row["doc_id"] for row in reseeded_rows} != {
        row["doc_id"] for row in sampled_rows
    }


def test_apply_mixture_upsamples_whole_rows_and_skips_empty_texts(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c " * 50_000, "en", None),
    ]
    docs = create_documents_df(
        spark, [*rows, (3, None, "en", "x"), (4, " ", "en", "x")]
    )

    mixed_df = apply_mixture(docs, MixtureConfig(budget_share=2))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 2}


def test_empty_input_returns_no_rows(spark):
    assert sample_mixture(create_documents_df(spark, []), MIX).count() == 0


@pytest.mark.parametrize("weights", [{"lang": {"en": -1}}, {"topic": {}}])
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weights"):
        MixtureConfig(weights=weights)


def compute_expected_budgets(budget, capacity, weights, path=()):
    """Allocate a budget recursively by weight, redistributing excess from children at capacity."""
    if len(path) == len(LEVELS):
        return {path: budget}
    child_capacity = Counter()
    level_weights = weights[LEVELS[len(path)]]
    for leaf, tokens in capacity.items():
        if leaf[: len(path)] == path:
            child_capacity[leaf[len(path)]] += tokens
    saturated = set()
    while True:
        remaining = budget - sum(child_capacity[name] for name in saturated)
        rate = remaining / (
            sum(level_weights[name] for name in child_capacity.keys() - saturated) or 1
        )
        if not (
            over_capacity := {
                name
                for name in child_capacity.keys() - saturated
                if rate * level_weights[name] > child_capacity[name]
            }
        ):
            break
        saturated |= over_capacity
    quotas = {
        name: child_capacity[name] if name in saturated else rate * level_weights[name]
        for name in child_capacity
    }
    allocations = {name: int(quota) for name, quota in quotas.items()}
    by_remainder = sorted(
        child_capacity, key=lambda name: (allocations[name] - quotas[name], name)
    )
    for name in by_remainder[: budget - sum(allocations.values())]:
        allocations[name] += 1
    subtree_budgets = (
        compute_expected_budgets(child_budget, capacity, weights, (*path, name))
        for name, child_budget in allocations.items()
    )
    return {
        leaf: leaf_budget
        for budgets in subtree_budgets
        for leaf, leaf_budget in budgets.items()
    }


@pytest.mark.parametrize(("seed", "share"), [(0, 0.6), (1, 1.3)])
def test_sample_matches_reference_implementation(spark, seed, share):
    rng = random.Random(seed)
    domains = dict(zip("pqrstu", "aabbbc"))
    names_by_level = {"domain": "abc", "lang": "xyz", "source": "pqrstu"}
    weights = {
        level: {name: rng.uniform(0.2, 5) for name in names}
        for level, names in names_by_level.items()
    }
    leaves = zip(rng.choices("xxxxyyz", k=400), rng.choices("ppppqrrstu", k=400))
    rows = [(n, "w " * rng.randint(1, 40), *leaf) for n, leaf in enumerate(leaves)]
    docs = create_documents_df(spark, rows)
    config = MixtureConfig(weights, domains, budget_share=share, max_epochs=1.5)

    epochs_df = docs.select(
        "doc_id", _row_key(), F.explode(F.lit([0, 1])).alias("epoch")
    )
    sort_keys_df = epochs_df.select(
        "epoch", F.xxhash64(F.lit(0), "epoch", "doc_id", "row_key"), "doc_id"
    )
    streams = defaultdict(list)
    for epoch, _, doc_id in sorted(sort_keys_df.collect()):
        _, text, lang, source = rows[doc_id]
        streams[domains[source], lang, source].append(
            (doc_id, epoch, len(text.split()))
        )
    available_tokens = {
        leaf: sum(size for *_, size in stream) // 2 for leaf, stream in streams.items()
    }
    capacity = {leaf: int(tokens * 1.5) for leaf, tokens in available_tokens.items()}
    expected = set()
    total_budget = round(sum(available_tokens.values()) * share)
    for leaf, budget in compute_expected_budgets(
        total_budget, capacity, weights
    ).items():
        offsets = accumulate((size for *_, size in streams[leaf]), initial=0)
        expected |= {
            (*row, offset, budget)
            for row, offset in zip(streams[leaf], offsets)
            if offset < budget
        }

    sampled_df = sample_mixture(docs, config).select(
        "doc_id", "epoch", "n_tokens", "start", "budget"
    )
    assert set(map(tuple, sampled_df.collect())) == expected
