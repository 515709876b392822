"""Test weighted shard assignment, contiguous slots and minimal data movement when resharding."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from holdshort.llm import queries
from holdshort.llm.sharding import assign_shards, shard_of, write_shards
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_resharding_moves_only_affected_rows(spark):
    layouts = ([1, 2, 5], [1, 2, 5, 2], [1, 0, 5], [1, 4, 5])
    rows = (
        spark.range(40_000)
        .select(*(shard_of(col("id"), weights) for weights in layouts))
        .collect()
    )
    for weights, shards in zip(layouts, zip(*rows)):
        fractions = [
            Counter(shards)[shard] / len(rows) for shard in range(len(weights))
        ]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    for original, after_add, after_remove, after_upweight in rows:
        assert (
            after_add in (original, 3)
            and original in (after_remove, 1)
            and after_upweight in (original, 1)
        )


def test_assigns_slots_to_all_edge_case_rows(spark, tmp_path):
    ids = [None, None, 5, 5, 5, -1, 2**62, 7, 8, 9]
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, doc_id=ids),
        "shard",
        "count",
        "block",
        "offset",
        "range",
    )
    write_shards(assign_shards(docs, [1, 1, 1]), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(ids, EDGE_CASE_TEXTS)
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))
    assert {(row["count"], row.offset) for row in rows} == {("mine", "mine")}
    assert_contiguous_slots(rows)
    assert assign_shards(docs.limit(0), [1]).isEmpty()


def test_sharding_by_text_colocates_duplicates(spark):
    rows = assign_shards(
        documents(spark, ["a", "b", "c"] * 50), [1] * 8, key="text"
    ).collect()
    assert len({(row.text, row.shard) for row in rows}) == 3
    assert_contiguous_slots(rows)


def test_assignment_is_independent_of_partitioning_and_integer_type(spark):
    long_df = spark.range(500).toDF("doc_id")
    int_df = long_df.select(col("doc_id").cast("int")).repartition(7)
    assert sorted(assign_shards(long_df, [1, 3]).collect()) == sorted(
        assign_shards(int_df, [1, 3]).collect()
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        shard_of(col("id"), weights)


def test_shard_assignment_on_generated_documents(spark, data_dir, generated):
    rows = queries.document_shards(spark, str(data_dir)).collect()
    encoded = {doc_id: (row.text or "").encode() for doc_id, row in generated.items()}
    digests = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(digests)
    assert {row.shard for row in rows} == set(range(8)) and all(
        row.grown_shard in (row.shard, 8) for row in rows
    )
    assert_contiguous_slots(rows)
