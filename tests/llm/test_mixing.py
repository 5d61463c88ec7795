"""Tests for source targets, the knapsack solver and data mixing, using reference and brute-force implementations."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, add_conflicting_columns, create_df
from wardlight.llm.mixing import apply_mix, fit_budget, plan_mix, word_count

SCHEMA = "doc_id long, source string, text string"


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping sources at their epoch limit and redistributing until none exceeds it."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
def test_knapsack_matches_brute_force_optimum(histogram, fraction):
    lengths = np.array(list(histogram))
    counts = np.array(list(histogram.values()))
    budget = fraction * (lengths @ counts)
    selected = fit_budget(lengths, counts, budget, seed=0)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        (selected >= 0).all()
        and (selected <= counts).all()
        and abs(lengths @ selected - budget) == pytest.approx(min_error)
    )


def test_large_source_meets_budget_exactly_and_preserves_length_distribution():
    lengths = np.array([*range(1, 3000), 5_000_000])
    counts = np.maximum(10**12 // lengths**2, 1)
    budget = int(lengths @ counts * 0.37)
    selected = fit_budget(lengths, counts, budget, seed=1)
    assert (
        lengths @ selected == budget
        and np.abs(selected / counts - 0.37)[:-1].max() < 0.001
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 500 + ["B"] * 60 + ["a"] * 150 + ["é"] * 130 + [None] * 80
    generated_rows = [
        (*id_and_source, " w\t" * rng.choice([7, 7, rng.randint(1, 90)]))
        for id_and_source in enumerate(sources)
    ]
    edge_case_rows = [
        (2000, "a", None),
        (2001, "void", ""),
        (2002, "hot", "w w " * 3000),
        (None, "B", "no id"),
        generated_rows[0],
    ]
    return generated_rows + edge_case_rows


@pytest.fixture(scope="module")
def plan(spark, rows):
    return plan_mix(
        add_conflicting_columns(create_df(spark, rows, SCHEMA)),
        word_count(F.col("text")),
        (3, 1, 2),
        1.5,
        2,
    )


def test_each_source_meets_target_after_redistribution(rows, plan):
    sizes = Counter()
    selected_sizes = Counter()
    plan_rows = plan.collect()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    weights = dict(zip(["B", "a", "hot", "void", "é", None], [3, 1, 2] * 2))
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total(), 2)
    for row in plan_rows:
        selected_sizes[row.source] += row.size * row.copies
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert len(plan_rows) == len(rows) and {row.copies for row in plan_rows} <= {
        0,
        1,
        2,
    }
    assert all(
        abs(selected_sizes[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_apply_mix_repeats_rows_as_planned(spark, rows, plan):
    documents_df = add_conflicting_columns(create_df(spark, rows, SCHEMA))
    mixed_df = apply_mix(documents_df, plan, word_count(F.col("text")))
    assert mixed_df.columns == documents_df.columns
    assert_same_rows(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan.collect() for _ in range(row.copies)],
    )


def test_selection_depends_on_seed_but_not_row_order_or_partitioning(
    spark, rows, plan, at_scale
):
    shuffled_df = create_df(spark, rows[::-1], SCHEMA).repartition(5)
    same_seed_df, other_seed_df = (
        plan_mix(shuffled_df, word_count(F.col("text")), (3, 1, 2), 1.5, 2, seed)
        for seed in (0, 1)
    )
    assert (
        Counter(same_seed_df.collect())
        == Counter(plan.collect())
        != Counter(other_seed_df.collect())
    )


def test_handles_weights_table_and_empty_input(spark):
    documents_df = create_df(
        spark, [(i, [None, "a", "b"][i % 3], "w") for i in range(30)], SCHEMA
    )
    weights_df = create_df(
        spark,
        [(None, 1.0), ("a", 2.0), ("absent", 9.0)],
        "source string, weight double",
    )
    plan_df = plan_mix(documents_df, F.lit(1), weights_df, total_share=0.4)
    assert_same_rows(
        plan_df.groupBy("source").sum("copies"), [(None, 4), ("a", 8), ("b", 0)]
    )
    assert plan_mix(create_df(spark, [], SCHEMA), F.lit(1), (1,)).isEmpty()


def test_distinct_rows_with_null_ids_get_separate_copy_counts(spark):
    rows = [(None, f"text number {i}", "en", "web") for i in range(600)]
    rows += [(i, f"a longer text, number {i}", "en", "books") for i in range(360)]
    size_col = word_count(F.col("text"))
    copy_counts = []
    for documents_df in (
        create_df(spark, rows, DOCUMENT_SCHEMA),
        create_df(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(5),
    ):
        documents_df = documents_df.withColumn(
            "tags", F.create_map(F.lit("kind"), "source")
        )
        mixed_df = apply_mix(
            documents_df,
            plan_mix(documents_df, size_col, (1,), total_share=1.5, max_epochs=2),
            size_col,
        )
        copy_counts.append(Counter(row.text for row in mixed_df.collect()))
    assert copy_counts[0] == copy_counts[1]
    assert Counter(
        copy_counts[0][text] for doc_id, text, _, _ in rows if doc_id is None
    ) == {1: 300, 2: 300}
    assert Counter(
        copy_counts[0][text] for doc_id, text, _, _ in rows if doc_id is not None
    ) == {1: 180, 2: 180}
