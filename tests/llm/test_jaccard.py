"""Tests for the prefix-tree similarity join, checked against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdshort.llm import queries
from holdshort.llm.components import find_component_roots
from holdshort.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_groups,
)
from holdshort.llm.prefix_tree import PrefixTree
from tests.llm.samples import documents, generate_text, with_conflicting_columns

SETS_STRATEGY = st.lists(
    st.tuples(
        st.sets(st.integers(0, 8) | st.integers(0, 200), min_size=1), st.integers(0, 2)
    ),
    min_size=1,
)


def brute_force_components(
    texts: dict[int, str | None], config: SimilarityConfig
) -> list[tuple]:
    """Return each document's id, shingle count, component id and link count by comparing all pairs."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = set(
            zip(*(words[offset:] for offset in range(min(config.n, len(words)))))
        )
    components, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    numerator, denominator = config.fraction.as_integer_ratio()
    for (a, set_a), (b, set_b) in combinations(
        ((key, set(map(hash, ngrams))) for key, ngrams in shingles.items() if ngrams), 2
    ):
        if denominator * min(len(set_a), len(set_b)) >= numerator * max(
            len(set_a), len(set_b)
        ):
            if denominator * len(set_a & set_b) >= numerator * (
                len(set_a) + len(set_b) - len(set_a & set_b)
            ):
                link_counts[a], link_counts[b], merged = (
                    link_counts[a] + 1,
                    link_counts[b] + 1,
                    components[a] | components[b],
                )
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(ngrams), min(components[doc_id]), link_counts[doc_id])
        for doc_id, ngrams in shingles.items()
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            rng.choice("abcdefgh")
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def families() -> list[str]:
    """Return tight and loose near-duplicate clusters, a chain of successive edits, and texts sharing only a prefix."""
    rng = random.Random(0)
    chain = [generate_text(3, 70)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    texts = [
        apply_random_edits(generate_text(1, 80), rng.randint(0, 1), rng)
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(2, 50), rng.randint(1, 5), rng)
        for _ in range(80)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, rng.randint(1, 30))}"
        for seed in range(10, 70)
    ] + chain
    return rng.sample(texts, len(texts))


@settings(deadline=None, max_examples=200)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from([Fraction(1, 5), Fraction(1, 2), Fraction(17, 20), Fraction(1)]),
)
def test_prefix_tree_matches_brute_force(indexed, probes, threshold):
    def to_arrays(sets):
        return [np.array(sorted(tokens)) for tokens, _ in sets], np.array(
            [len(tokens) + n_unique for tokens, n_unique in sets]
        )

    matches = PrefixTree(*to_arrays(indexed)).matches(*to_arrays(probes), threshold)
    assert sorted(
        (set_id, probe_id) for set_id, probe_ids in matches for probe_id in probe_ids
    ) == [
        (set_id, probe_id)
        for set_id, (a, n_unique_a) in enumerate(indexed)
        for probe_id, (b, n_unique_b) in enumerate(probes)
        if len(a & b) >= threshold * (len(a | b) + n_unique_a + n_unique_b)
    ]


def test_finds_component_roots_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 150)),
        (900, 900),
    ]
    roots = dict(
        find_component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 500], 100
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_finds_groups_spanning_multiple_blocks(spark, families, count_links):
    config = SimilarityConfig(n=3, threshold=0.8, block_shingles=1000)
    actual = sorted(
        similarity_groups(documents(spark, families), config, count_links).collect()
    )
    assert actual == [
        row[: 3 + count_links]
        for row in brute_force_components(dict(enumerate(families)), config)
    ]


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = generate_text(5, 60_000)
    texts = [
        None,
        None,
        "",
        " ",
        "One two",
        "one\tTWO",
        "É",
        "é",
        long_text,
        f"{long_text} the end",
    ]
    texts += [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    docs = with_conflicting_columns(
        documents(spark, texts), "size", "node", "digest", "sketch", "component_id"
    )
    actual = sorted(
        similarity_groups(
            docs, queries.NEAR_DUPLICATE_SIMILARITY, count_links=True
        ).collect()
    )
    assert actual == brute_force_components(
        dict(enumerate(texts)), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert [row.component_id for row in actual] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
    ]
    assert similarity_groups(docs.limit(0)).isEmpty()


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    base_text = generate_text(6, 100)
    unrelated_text = generate_text(7, 100)
    texts = [
        f"{base_text} more",
        base_text,
        base_text,
        f"well {base_text}",
        unrelated_text,
        None,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[9, 4, 4, None, None, 1, 2]),
        "row",
        "kept",
        "id",
        "size",
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = sorted((row.doc_id or 0, row.text) for row in deduplicated.collect())
    assert actual == [(0, unrelated_text), (1, None), (2, None), (4, base_text)]


def test_queries_match_brute_force_on_generated_documents(spark, data_dir, generated):
    expected = brute_force_components(
        {doc_id: row.text for doc_id, row in generated.items()},
        queries.NEAR_DUPLICATE_SIMILARITY,
    )
    assert sorted(queries.copy_groups(spark, str(data_dir)).collect()) == [
        row[:3] for row in expected
    ]
    assert sorted(queries.copy_link_counts(spark, str(data_dir)).collect()) == expected
