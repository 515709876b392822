"""Test that each corpus pipeline stage passes its output to the next stage."""

from collections import Counter

import corpus_pipeline
from holdshort.workspace import materialize
from tests.llm.samples import documents, generate_text, with_conflicting_columns


def test_stages_filter_deduplicate_and_resample_documents(spark, tokenizer):
    base_text = generate_text(0, 200)
    texts = [
        None,
        "12 34",
        "too short",
        "spam and eggs " * 50,
        base_text,
        base_text,
        f"{base_text} again",
        generate_text(1, 200),
    ]
    texts += [generate_text(2, 1000), generate_text(2, 1000)]
    docs = documents(
        spark,
        texts,
        doc_id=[*range(9), 8],
        lang=["xx"] * 9 + [None],
        source=["a"] * 8 + [None] * 2,
    )
    docs = with_conflicting_columns(
        docs, "row", "kept", "score", "size", "copies", "copy", "ids"
    )
    expected_ids_by_stage = [[2, 3, 4, 5, 6, 7, 8, 8], [4, 5, 6, 7, 8, 8], [4, 7, 8]]
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        filtered_df = materialize(stage(spark, docs, ""))
        assert sorted(
            row.doc_id for row in filtered_df.collect()
        ) == expected_ids and set(filtered_df.collect()) <= set(docs.collect())
        docs = filtered_df

    # Source "a" gets 5/7 of 1400 words (five 200-word documents). The long document is over twice its 400-word target, so is dropped.
    mixed_df = materialize(corpus_pipeline.mix_sources(spark, docs, ""))
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert mixed_df.columns == docs.columns and copies in ({4: 2, 7: 3}, {4: 3, 7: 2})

    pieces = corpus_pipeline.pack_sequences(spark, mixed_df, "").collect()
    assert sorted((row.doc_id, row.copy, row.length) for row in pieces) == [
        (doc_id, copy, len(tokenizer.encode(texts[doc_id])) + 1)
        for doc_id in (4, 7)
        for copy in range(copies[doc_id])
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
