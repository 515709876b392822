"""Test that prefix token counts match the result of tokenizing each prefix independently."""

import json

import pytest
from hypothesis import given, settings
from pyspark.sql.functions import col, lit

from holdshort.llm import queries
from holdshort.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    tokens_in_prefix,
    truncate,
)
from holdshort.llm.vocabularies import read_byte_bpe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def counter() -> PrefixCounter:
    return PrefixCounter(read_byte_bpe())


def count_tokens_per_prefix(tokenizer, text: str) -> list[int]:
    return [
        len(encoded)
        for encoded in tokenizer.encode_batch_fast(
            [text[:end] for end in range(len(text) + 1)]
        )
    ]


@settings(deadline=None, max_examples=1000)
@given(text=EDGE_CASE_TEXT_STRATEGY)
def test_prefix_counts_match_tokenizing_each_prefix(counter, tokenizer, text):
    counts_by_byte_offset = counter.counts(text)
    assert [
        counts_by_byte_offset[len(text[:end].encode())] for end in range(len(text) + 1)
    ] == count_tokens_per_prefix(tokenizer, text)


def test_stored_prefix_counts_support_lookup_and_truncation(spark, tokenizer):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 60)]), "n_tokens", "fields"
    )
    prefix_counts = col("prefix_tokens")
    derived_columns = {
        "of_nine": tokens_in_prefix(prefix_counts, lit(9)),
        "cut": truncate(col("text"), prefix_counts, lit(3)),
    }
    rows = (
        count_tokens(docs, budget=5, keep_table=True)
        .withColumns(derived_columns)
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    for row in rows:
        expected = count_tokens_per_prefix(tokenizer, row.text or "")
        assert (row.prefix_tokens, row.n_tokens, row.of_nine) == (
            expected,
            expected[-1],
            expected[:10][-1],
        )
        assert row.fit_chars == max(
            end for end, count in enumerate(expected) if count <= 5
        )
        assert len(row.cut or "") == max(
            end for end, count in enumerate(expected) if count <= 3
        )
        assert row.fields == row["odd.name"] == "mine"


def test_handles_very_long_texts_and_empty_input(spark, tokenizer):
    texts = [generate_text(2, 100_000), generate_text(3, 20_000).replace(" ", "")]
    docs = documents(spark, texts, doc_id=[None, None])
    assert [row.n_tokens for row in count_tokens(docs, 10).collect()] == [
        len(tokenizer.encode(text)) for text in texts
    ]
    assert count_tokens(docs.limit(0), 10).isEmpty()


def test_rejects_tokenizer_with_normalizer(tmp_path):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(json.loads(read_byte_bpe()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError):
        read_byte_bpe(str(path))


def test_token_counts_on_generated_documents(spark, data_dir, generated, tokenizer):
    rows = queries.document_token_counts(spark, str(data_dir)).collect()
    assert len(rows) == len(generated)
    for row in rows:
        text = generated[row.doc_id].text or ""
        n_tokens = len(tokenizer.encode(text))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            n_tokens,
            n_tokens > 1024,
        )
