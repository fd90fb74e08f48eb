"""Tests that benchmark items are detected despite changed slot values, without false positives."""

import random

import pytest

from paceline.llm.decontamination import (
    MatchConfig,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
    find_short_items,
    find_window_matches,
)
from tests.llm import plain_matching
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    configured,
    get_executed_plan,
    collect_records,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = (
    "{} gave {} {} apples and then {} took {} back, so {} walked {} to ask {} for more."
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", "Ann", 5, "Tom", 2, "Ann", "3 km", "Tom")),
    (2, generate_text(1, 40)),
    (2, generate_text(1, 40)),
    (3, "which river feeds that lake"),
    (4, "2 3 5 7 11 13 17 19 23 29 31 37 41 43"),
    (5, "thank you"),
    (6, None),
    (None, generate_text(2, 20)),
    (
        7,
        "Mary Ann drove twenty-five miles from New York, so how far is Mary Ann from home by now?",
    ),
    (8, "Tom ran 5 km"),
    (9, "Who is the president of France?"),
    (10, "小明有5个苹果，他给了小红2个，还剩几个？"),
    (11, "Al, Bo, Cy and Di"),
]
CASES = {
    "verbatim": (BENCHMARK_ITEMS[0][1], 1),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Ivo", "Zoë", "twelve", "Ivo", 7.5, "Zoë", "9 miles", "Ivo"
        ),
        1,
    ),
    "upper case": (BENCHMARK_ITEMS[0][1].upper().replace(" ", "\n"), 1),
    "lower case": (BENCHMARK_ITEMS[0][1].lower().replace(",", " -"), 1),
    "long part": (" ".join(generate_text(1, 40).split()[5:18]), 2),
    "short item": ("which river feeds that lake?", 3),
    "same numbers": (BENCHMARK_ITEMS[4][1], 4),
    "title case": (BENCHMARK_ITEMS[0][1].title(), 1),
    "opens a sentence": ("Which river feeds that lake?", 3),
    "longer values": (
        QUESTION_TEMPLATE.format(
            "Li Na", "Jo-Ann", "two hundred", "Li Na", 9, "Jo-Ann", "1 mile", "Li Na"
        ),
        1,
    ),
    "shorter values": (
        "Task: Bo drove 8 km from Oslo, so how far is Bo from home by now?",
        7,
    ),
    "names split": (
        QUESTION_TEMPLATE.format("Al", "Bo", 5, "Cy", 2, "Di", "3 km", "Ed"),
        None,
    ),
    "values merged": (
        QUESTION_TEMPLATE.format("Al", "Al", 1, "Al", 1, "Al", "1 km", "Al"),
        None,
    ),
    "long names split": (
        QUESTION_TEMPLATE.format(
            "Li Na", "Li Bo", 5, "Li Yu", 2, "Li An", "3 km", "Li Xi"
        ),
        None,
    ),
    "wrong kinds": (
        QUESTION_TEMPLATE.format(4, 5, "Tom", 6, "Ann", 7, "Bo Cy", 8),
        None,
    ),
    "short part": (" ".join(generate_text(1, 40).split()[5:17]), None),
    "other numbers": (" ".join(map(str, range(100, 130))), None),
    "everyday phrase": ("thank you", None),
    "mostly slots": ("Maria ran twelve miles", 8),
    "another country": ("Who is the president of Peru?", 9),
    "a statement": ("Jane Smith is the president of Acme", None),
    "no spaces": ("题目小明有5个苹果他给了小红2个还剩几个答案", 10),
    "no spaces, other values": ("小明有12个苹果，他给了小红7个，还剩几个？", 10),
    "same names": ("Al, Bo, Cy and Di", 11),
    "only a shape": ("Ed, Flo, Gus and Hal", None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    case_texts = [
        f"{generate_text(9, 30)} ( {text} ) {generate_text(8, 30)}"
        for text, _ in CASES.values()
    ]
    return create_documents_df(spark, enumerate(case_texts + EDGE_CASE_TEXTS))


@pytest.fixture(scope="module")
def report(docs, benchmark):
    return collect_records(build_contamination_report(docs, benchmark), "doc_id")


@pytest.mark.parametrize("case", CASES)
def test_embedded_passage_matches_expected_item(report, case):
    row = report[list(CASES).index(case)]
    item_id = CASES[case][1]

    assert (row["contaminated"], row["item_id"]) == (item_id is not None, item_id)
    assert row["n_items"] == row["contaminated"]


def test_report_measures_coverage_and_changed_slots(report):
    metrics = [
        (row["matched_tokens"], row["coverage"], row["changed_slots"]) for row in report
    ]

    assert metrics[:2] == [(21, 1.0, 0), (21, 1.0, 6)]
    assert metrics[4] == (13, 13 / 40, 0)
    assert metrics[7:10] == [(21, 1.0, 0), (5, 1.0, 0), (21, 1.0, 6)]
    assert metrics[len(CASES) :] == [(0, 0.0, 0)] * len(EDGE_CASE_TEXTS)


def test_report_is_unchanged_when_benchmark_is_too_large_to_broadcast(
    spark, docs, benchmark, report, monkeypatch
):
    monkeypatch.setattr("paceline.scale.joins.MAX_BROADCAST_BYTES", 0)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_report_df = build_contamination_report(docs, benchmark)
        assert_same_rows(shuffle_report_df, report)
    plan = get_executed_plan(shuffle_report_df)
    assert all(
        "filter_word" in node
        for node in plan.splitlines()
        if "BroadcastHashJoin" in node
    )
    assert not any(node in plan for node in ("Python", "Arrow"))


def test_boilerplate_alone_yields_no_candidates_but_counts_towards_match(spark):
    boilerplate = "which of the following is the best answer to"
    items = [
        (n or None, f"{boilerplate} {'q' * (n + 1)} {generate_text(n, 12)}")
        for n in range(60)
    ]
    benchmark = create_df(spark, items, "item_id long, text string")
    rows = [
        (n, f"{generate_text(-n, 10)} {boilerplate} nothing") for n in range(100, 300)
    ]
    rows += [
        (None, " ".join(items[0][1].split()[:13])),
        (1, " ".join(items[1][1].split()[:12])),
    ]
    docs = create_documents_df(spark, [*rows, items[2]])

    candidate_pairs = (
        find_window_matches(docs, benchmark)
        .select("doc_id", "item_id")
        .distinct()
        .collect()
    )
    assert set(map(tuple, candidate_pairs)) == {(None, None), (1, 1), (2, 2)}
    matches = (
        find_benchmark_matches(docs, benchmark)
        .select("doc_id", "matched_tokens")
        .collect()
    )
    assert set(map(tuple, matches)) == {(None, 13), (2, 22)}


def test_matches_are_independent_of_boilerplate_threshold(spark):
    rng = random.Random(0)
    phrases = [generate_text(n, 5 + n) for n in range(12)] + [
        BENCHMARK_ITEMS[0][1],
        CASES["other values"][0],
    ]
    texts = [
        " ".join(rng.choices(phrases, range(14, 0, -1), k=1 + n % 3)) for n in range(90)
    ]
    benchmark = create_df(spark, enumerate(texts[:40]), "item_id long, text string")
    docs = create_documents_df(spark, enumerate(texts[30:]))

    all_matches = collect_records(
        find_benchmark_matches(docs, benchmark, MatchConfig(max_sharers=40))
    )
    assert len(all_matches) > 50
    assert_same_rows(
        find_benchmark_matches(docs, benchmark, MatchConfig(max_sharers=1)), all_matches
    )


def test_drop_contaminated_filters_by_text_despite_duplicate_or_null_ids(
    spark, benchmark
):
    rows = [
        (None, generate_text(2, 20)),
        (None, "clean"),
        (1, generate_text(1, 40)),
        (1, "clean"),
        (1, "clean"),
    ]
    docs = create_documents_df(spark, rows)

    assert_same_rows(drop_contaminated(docs, benchmark), docs.where("text = 'clean'"))


def test_empty_inputs_return_no_matches(spark, benchmark):
    docs = create_documents_df(spark, [(1, generate_text(1, 40))])

    assert find_benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert not build_contamination_report(docs, benchmark.limit(0)).first().contaminated


def test_short_items_are_listed_and_only_match_whole_documents(spark, benchmark):
    docs = create_documents_df(
        spark, [(1, "Thank you!"), (2, "thank you all"), (3, "you")]
    )

    assert sorted(map(tuple, find_short_items(benchmark).collect())) == [(5, 2), (6, 0)]
    assert collect_column(
        build_contamination_report(docs, benchmark), "item_id", "doc_id"
    ) == [5, None, None]


def test_report_breaks_ties_by_lowest_item_id(spark):
    duplicate_items_df = create_df(
        spark,
        [(n, generate_text(1, 20)) for n in (4, 2, 3)],
        "item_id long, text string",
    )

    (row,) = collect_records(
        build_contamination_report(
            create_documents_df(spark, [(1, generate_text(1, 20))]), duplicate_items_df
        )
    )
    assert (row["item_id"], row["n_items"]) == (2, 3)


def generate_question(seed, slot_rng):
    """Generate a 4-30 token question with a template from ``seed`` and values from ``slot_rng``."""
    template_rng = random.Random(seed)
    names = slot_rng.sample(
        ["Ann", "Li Na", "Zoë", "Omar", "Jo-Ann", "Mary Lou", "Ivo"], 3
    )
    numbers = slot_rng.sample(
        ["3", "7.5", "twelve", "1,200", "twenty-five", "48", "nine"], 3
    )
    units = slot_rng.sample(["km", "miles", "kg", "hours", "%", "dollars"], 2)
    slots = [*names, *numbers, *(f"{numbers[0]} {unit}" for unit in units)]
    connectors = [
        "and",
        "of the",
        "has",
        ", then",
        *(generate_text(seed * 9 + n, 1 + n % 3) for n in range(9)),
    ]
    clauses = [
        f"{template_rng.choice(slots)} {template_rng.choice(connectors)}"
        for _ in range(template_rng.randint(1, 8))
    ]
    return " ".join(
        [
            *clauses,
            template_rng.choice(slots),
            "x" + generate_text(-seed, 2).replace(" ", ""),
        ]
    )


def test_detects_changed_slot_values_without_false_positives(spark):
    rng = random.Random(1)
    items_df = create_df(
        spark,
        [(n, generate_question(n, rng)) for n in range(300)],
        "item_id long, text string",
    )
    texts = [
        f"{generate_text(n, 20)}. {generate_question(n, rng)}? {generate_text(-n, 20)}"
        for n in range(600)
    ]

    matched_item_ids = collect_column(
        build_contamination_report(
            create_documents_df(spark, enumerate(texts)), items_df
        ),
        "item_id",
        "doc_id",
    )
    assert matched_item_ids == [*range(300), *[None] * 300]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(window=5, min_tokens=7, max_sharers=1)]
)
def test_matches_agree_with_reference_implementation(spark, matching):
    rng = random.Random(2)
    items = [generate_question(n, rng) for n in range(12)] + [
        text for _, text in BENCHMARK_ITEMS
    ]

    def perturb_text(text):
        words = [
            rng.choice([word] * 15 + ["Ivo", "3", word.upper(), ""])
            for word in text.split()
        ]
        return " ".join(words[rng.randint(0, 2) :])

    source_texts = [generate_question(n % 14, rng) for n in range(40)] + [
        text for text, _ in CASES.values()
    ]
    texts = [
        ". ".join(map(perturb_text, rng.sample(source_texts, 1 + n % 3)))
        for n in range(150)
    ] + source_texts
    expected = {
        (doc_id, item_id, num_matched)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (num_matched := plain_matching.matched_tokens(text, item or "", matching))
    }

    benchmark = create_df(spark, enumerate(items), "item_id long, text string")
    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(texts)), benchmark, matching
    )
    assert len(expected) > 80
    assert {
        (row.doc_id, row.item_id, row.matched_tokens) for row in matches_df.collect()
    } == expected
