import re
from collections import Counter
from itertools import cycle, product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from routepulse.llm import knapsack
from routepulse.llm.knapsack import select_for_budget, solve_bounded_knapsack
from routepulse.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from routepulse.llm.queries import source_mix
from tests import helpers
from tests.brute_force import group_by_keys
from tests.helpers import rows, collect_sorted_tuples
from tests.llm.corpus import (
    LARGE_DATA_SETTINGS,
    make_documents,
    make_duplicate_documents,
    prose,
    add_conflicting_columns,
    words,
)


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 6)), max_size=4),
    st.integers(0, 200),
)
@settings(deadline=None, max_examples=300)
def test_knapsack_finds_sum_closest_to_budget(items, budget):
    lengths, counts = np.array(items, np.int64).reshape(-1, 2).T
    selected = solve_bounded_knapsack(lengths, counts, budget)
    sums = {
        int(lengths @ np.array(c, int))
        for c in product(*(range(n + 1) for n in counts))
    }
    assert lengths @ selected == min(
        sums, key=lambda total: (abs(total - budget), total)
    )
    assert ((0 <= selected) & (selected <= counts)).all()


@pytest.mark.parametrize("share", [0.001, 0.37, 0.999])
def test_large_budget_is_met_exactly_and_preserves_length_distribution(share):
    lengths = np.arange(1, 20_000)
    counts = 10**11 // lengths**2
    budget = int(share * (lengths @ counts))
    selected = select_for_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected == budget and (selected <= counts).all()
    assert selected[5000:].sum() / counts[5000:].sum() == pytest.approx(share, rel=0.01)


@pytest.mark.parametrize("budget", [3, 400_000, 900_000, 1_000_002])
def test_selects_very_large_document_when_closer_to_budget(budget):
    lengths = np.array([1, 1_000_000])
    counts = np.array([5, 1])
    sums = [small + large for small in range(6) for large in (0, 1_000_000)]
    closest_sum = min(sums, key=lambda total: abs(total - budget))
    assert lengths @ select_for_budget(lengths, counts, budget, seed=0) == closest_sum


@given(
    st.dictionaries(
        st.integers(0, 40) | st.integers(1, 10**10), st.integers(1, 6), max_size=4
    ),
    st.floats(0, 1),
    st.integers(1, 20),
)
@settings(deadline=None, max_examples=500)
def test_selection_is_optimal_for_any_budget(counts_by_length, share, light_sums):
    lengths, counts = (
        np.array(sorted(counts_by_length.items()), np.int64).reshape(-1, 2).T
    )
    budget = int(share * (lengths @ counts))
    with patch.object(knapsack, "_LIGHT_SUMS", light_sums):
        selected = select_for_budget(lengths, counts, budget, seed=0, reserve=5)
    sums = {
        int(lengths @ np.array(c, int))
        for c in product(*(range(n + 1) for n in counts))
    }
    assert abs(lengths @ selected - budget) == min(
        abs(total - budget) for total in sums
    )
    assert ((0 <= selected) & (selected <= counts)).all()


@pytest.mark.parametrize(
    ("lengths", "counts", "budget", "miss"),
    [
        ([3_000_000, 4_000_000, 5_000_000], [1, 1, 1], 5_000_000, 0),
        ([5_000_000 + n**4 for n in range(60)], [1] * 60, 200_000_001, 0),
        ([999_983, 1_000_003], [10**7, 10**7], 10**13 + 7, 0),
        ([1, *range(4, 8000, 4)], [1] + [10**6] * 1999, 10**12 + 2, 1),
        ([*range(1, 2000), 10**7], [1] * 2000, 7_000_000, 3_000_000),
    ],
)
def test_selection_is_optimal_for_pathological_lengths_at_scale(
    lengths, counts, budget, miss
):
    selected = select_for_budget(np.array(lengths), np.array(counts), budget, seed=0)
    assert abs(np.array(lengths) @ selected - budget) == miss


def reference_targets(sizes: dict) -> dict:
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped_targets: dict = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        remaining = sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                n: 3 * sizes[n]
                for n, allocation in allocations.items()
                if allocation > 3 * sizes[n]
            }
        ):
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_meets_targets(plan_rows: list[dict], slack: float):
    docs_by_source = {
        name: docs for (name,), docs in group_by_keys(plan_rows, "source").items()
    }
    sizes = {
        name: sum(doc["size"] for doc in docs) for name, docs in docs_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        docs = docs_by_source[name]
        assert [(d["source_size"], d["target"]) for d in docs] == [
            (sizes[name], pytest.approx(target))
        ] * len(docs)
        assert abs(sum(doc["taken"] for doc in docs) - target) <= slack
        copies = [doc["copies"] for doc in docs if doc["size"]] or [0]
        assert max(copies) <= min(min(copies) + 1, 3)


def test_stored_sources_meet_targets(spark, data):
    plan_df = source_mix(spark, data)
    assert_meets_targets(rows(plan_df), slack=10)
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{data}/documents.parquet"), "doc_id", "text"
    )
    assert collect_sorted_tuples(plan_df, "doc_id", "size") == [
        (i, len(words(text))) for i, text in texts
    ]


def test_mix_planning_does_not_shuffle_text(spark, data, capsys):
    with helpers.settings(spark, LARGE_DATA_SETTINGS):
        source_mix(spark, data).explain("formatted")
    exchanges = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert exchanges and not any("text" in columns for columns in exchanges)


def test_small_plan_is_applied_without_shuffle_or_sort(spark, data, capsys):
    docs = spark.read.parquet(f"{data}/documents.parquet")
    mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1])).explain("formatted")
    assert not re.search("hashpartitioning|Sort", capsys.readouterr().out)


def test_heavily_duplicated_row_is_split_across_partitions_and_meets_target(spark):
    with helpers.settings(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        plan_df = plan_mix(
            make_duplicate_documents(spark, "two words", 8000), {"heap": 1}, share=1.3
        )
        actual = rows(plan_df.selectExpr("copies", "spark_partition_id() AS task"))
    assert Counter(row["copies"] for row in actual) == {1: 5600, 2: 2400}
    assert max(Counter(row["task"] for row in actual).values()) <= 4000


@pytest.fixture(scope="module")
def odd_docs(spark):
    edge_cases = [(n, "the same three", "hot") for n in range(600)] + [
        (7, "the same three", "hot")
    ] * 3
    edge_cases += [(None, prose(n, n % 40), None) for n in range(90)] + [
        (800, "a few words", "Tiny")
    ]
    edge_cases += [(801, None, "blank"), (802, "", "blank"), (803, prose(0, 400), "￿")]
    edge_cases += [
        (900 + n, prose(n, 1 + n % 9), source) for n in range(99) for source in "😀￿"
    ]
    return add_conflicting_columns(
        make_documents(spark, edge_cases), "size", "taken", "weight", "copies"
    )


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, odd_docs):
    weights = assign_cyclic_weights(odd_docs, [5, 2, 1])
    plan_rows = rows(plan_mix(odd_docs, weights))
    assert len(plan_rows) == odd_docs.count()
    assert_meets_targets(plan_rows, slack=2)
    with helpers.settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        helpers.assert_same_rows(plan_mix(odd_docs.repartition(5), weights), plan_rows)


def test_mix_repeats_rows_unchanged_and_excludes_unweighted_sources(odd_docs):
    mixed_df = mix_sources(odd_docs, {"Tiny": 1, "blank": 1, "hot": 0}, max_epochs=2)
    assert rows(mixed_df) == rows(odd_docs.filter("source = 'Tiny'")) * 2


def test_seed_controls_sampling_of_equal_length_documents(spark):
    docs = make_documents(spark, [(n, "x", "only") for n in range(40)])
    first, second = (
        collect_sorted_tuples(
            mix_sources(docs, {"only": 1}, lit(10**6), share=0.5, seed=seed), "doc_id"
        )
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 20 and first != second


def test_empty_input_returns_empty_mix(spark):
    docs = make_documents(spark, [])
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).count() == 0
