"""Test that source targets are allocated by weight and that dependent rounding meets them without bias."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from holdshort.llm import queries
from holdshort.llm.mixing import mix_corpus, pivot, plan_mix
from tests.llm.samples import documents, with_conflicting_columns


def test_pivot_preserves_total_mass_and_inclusion_probabilities():
    capacities = [1, 10, 3, 7, 2]
    probabilities = np.array([0.2, 0.5, 0.9, 0.4, 0.0])
    rng = random.Random(0)
    outcomes = []
    for _ in range(20_000):
        masses = (probabilities * capacities).tolist()
        residual_index = pivot(masses, capacities, [rng.random() for _ in capacities])
        assert all(
            mass in (0, capacities[index])
            for index, mass in enumerate(masses)
            if index != residual_index
        )
        outcomes.append(masses)
    assert np.allclose(np.sum(outcomes, axis=1), probabilities @ capacities)
    assert np.mean(outcomes, axis=0) / capacities == pytest.approx(
        probabilities, abs=0.015
    )


def test_redistributes_excess_from_capped_sources(spark):
    # With weights 5, 2, 1, 5 over 1300 words, "B" hits its cap immediately, "a" only after the first redistribution.
    sizes = {"B": 10, "a": 100, "é": 590, None: 600}
    docs = documents(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    targets = {row.source: row.target for row in plan_mix(docs, (5, 2, 1)).collect()}
    assert targets == pytest.approx(
        {"B": 30, "a": 300, "é": 970 / 6, None: 970 * 5 / 6}
    )


def test_deep_tree_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        ["w " * rng.randint(1, 40) for _ in range(600)],
        source=["hot"] * 500 + ["cold"] * 100,
    )
    rows, repartitioned_rows = (
        plan_mix(df, {"hot": 3, "cold": 1}, fan_in=8).collect()
        for df in (docs, docs.repartition(5))
    )
    assert sorted(rows) == sorted(repartitioned_rows)
    for source, expected_copies in (("hot", {0, 1}), ("cold", {1, 2})):
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 20
        )
        assert {row.copies for row in source_rows} == expected_copies


def test_handles_edge_case_rows(spark):
    texts = [None, "", "a b", "a b", "c d", "w " * 200_000, "unwanted"]
    docs = documents(
        spark,
        texts,
        doc_id=[0, 1, 2, 2, None, 3, 4],
        source=["x", "y", None, None, None, "y", "z"],
    )
    docs = with_conflicting_columns(
        docs, "size", "copies", "row", "unit", "name", "plan"
    )
    mixed_df = mix_corpus(docs, {"x": 1, "y": 1, None: 1})
    assert mixed_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in mixed_df.filter("copies = 'mine'").collect()
    ) == {2: 6, None: 3, 3: 1}
    assert mix_corpus(docs.limit(0), [1]).isEmpty()


def test_meets_source_targets_on_generated_documents(spark, data_dir, generated):
    rows = queries.source_mix(spark, str(data_dir)).collect()
    rows_by_source = defaultdict(list)
    assert sorted(row.doc_id for row in rows) == sorted(generated)
    for row in rows:
        assert (
            row.size == len((generated[row.doc_id].text or "").encode().split())
            and row.taken <= 3 * row.size
        )
        rows_by_source[generated[row.doc_id].source].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
