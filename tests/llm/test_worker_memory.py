"""Test the memory retained by Python workers during and after operator execution."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from holdshort.llm.tasks import map_batches, map_texts, per_worker
from holdshort.llm.words import SpanCache


def make_numbered_words(start: int, stop: int) -> str:
    return "".join(f" w{number}" for number in range(start, stop))


def round_trip_texts(cache: SpanCache, *texts: str) -> list[str]:
    data, offsets = cache(pa.array(texts))
    return [part.tobytes().decode() for part in np.split(data, offsets[1:-1])]


def measure_retained_bytes(cache: SpanCache, n_spans: int) -> int:
    round_trip_texts(cache, "first")
    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for start in range(0, n_spans, 2000):
            round_trip_texts(cache, make_numbered_words(start, start + 2000))
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_arrow_bytes
        )
    finally:
        tracemalloc.stop()


def test_span_cache_has_low_memory_overhead():
    assert (
        measure_retained_bytes(SpanCache(lambda spans: map(str.encode, spans)), 100_000)
        < 40 * 100_000
    )


def test_span_cache_stays_within_capacity():
    assert (
        measure_retained_bytes(
            SpanCache(lambda spans: map(str.encode, spans), 1_000_000), 100_000
        )
        < 1_100_000
    )


def test_span_cache_computes_each_span_once():
    computed_spans = []

    def encode_spans(spans):
        computed_spans.extend(spans)
        return map(str.encode, spans)

    cache = SpanCache(encode_spans)
    for start, stop in [
        (0, 0),
        (20_000, 40_000),
        (5, 10),
        (0, 30),
        (0, 60_000),
        (7, 50_000),
        (0, 0),
    ]:
        texts = [make_numbered_words(start, stop), "", make_numbered_words(start, stop)]
        assert round_trip_texts(cache, *texts) == texts
    assert len(computed_spans) == len(set(computed_spans)) == 60_000


@pytest.mark.parametrize("next_step", ["texts", "batches"])
def test_worker_cache_is_cleared_when_next_stage_starts(spark, next_step):
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    broadcast_var = spark.sparkContext.broadcast("abc")
    docs = spark.range(n_tasks, numPartitions=n_tasks).selectExpr("string(id) AS text")

    def populate_cache(texts):
        return pa.array([len(per_worker(list, broadcast_var))] * len(texts))

    def get_cache_size(texts):
        return pa.array([per_worker.cache_info().currsize] * len(texts))

    assert (
        docs.select(map_texts(populate_cache, "long", "text")).collect()
        == [(3,)] * n_tasks
    )
    if next_step == "texts":
        cache_sizes_df = docs.select(map_texts(get_cache_size, "long", "text"))
    else:
        cache_sizes_df = map_batches(
            docs,
            lambda batches: (
                pa.record_batch({"n": get_cache_size(batch)}) for batch in batches
            ),
            "n long",
        )
    assert cache_sizes_df.collect() == [(0,)] * n_tasks
