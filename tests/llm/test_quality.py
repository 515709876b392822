"""Test word statistics against a brute-force reference, and quality filtering by compression ratio."""

import base64
import random
import re
from collections import Counter

from pyspark.sql.functions import col

from holdshort.llm import queries
from holdshort.llm.quality import QualityRules, fit_compression_bands, evaluate_quality
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def statistics(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def make_encoded_noise(n_words: int) -> str:
    """Generate synthetic words from Base85-encoded random bytes."""
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def test_handles_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "x\n\nx\n \n \nx\r\n#<|>",
        generate_text(0, 400_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "ratio", "fields")
    rows = evaluate_quality(docs).collect()
    assert list(map(statistics, rows)) == list(map(brute_force, texts))
    assert [row.kept for row in rows] == [False] * (len(texts) - 1) + [True]
    assert rows[0].ratio is None and rows[0].fields == "mine"
    assert evaluate_quality(docs.limit(0)).isEmpty()


def test_each_rule_reports_its_rejection_reason(spark):
    boilerplate = " ".join(
        f"https://shop.example.com/catalogue/item?number={number}"
        for number in range(150)
    )
    cases = {
        generate_text(1, 49): "too_short",
        generate_text(1, 50): None,
        generate_text(2, 5000): None,
        "buy it now " * 40: "repeated_words",
        boilerplate: "repetitive",
        make_encoded_noise(300): "incompressible",
        f"{boilerplate} {make_encoded_noise(300)}": "bad_chunks",
        f"{generate_text(3, 5000)} {make_encoded_noise(60)}": None,
    }
    rows = evaluate_quality(documents(spark, list(cases))).collect()
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in cases.values()
    ]


def test_ratio_limits_are_interpolated_by_length(spark):
    rules = QualityRules(bands=((10, 0.4, 1.0), (1000, 0.2, 0.6)))
    lengths_df = spark.createDataFrame([(0,), (10,), (100,), (10**9,)], "n long")
    limits = [
        (round(lower, 9), round(upper, 9))
        for lower, upper in lengths_df.select(*rules.limits(col("n"))).collect()
    ]
    assert limits == [(0.4, 1.0), (0.4, 1.0), (0.3, 0.8), (0.2, 0.6)]


def test_fitted_bands_detect_padding_and_are_robust_to_duplicates(spark):
    clean_texts = [generate_text(seed, round(100 * 1.004**seed)) for seed in range(600)]
    # Synthetic spam, and a text that is less compressible than the rest and makes up half of the rows.
    padded_text = generate_text(0, 150).replace(" ", " ||| ")
    duplicate_text = generate_text(
        1, 350, "ta ko ri men sul ve da nor pi la xu fy qe zob"
    )
    docs = with_conflicting_columns(
        documents(
            spark, [padded_text, *clean_texts, *[duplicate_text] * 600, None, ""]
        ),
        "class",
        "ratio",
        "count",
    )
    assert evaluate_quality(docs).first().kept
    reasons = [
        row.reason
        for row in evaluate_quality(docs, fit_compression_bands(docs)).collect()
    ]
    assert reasons == ["repetitive", *[None] * 1200, "too_short", "too_short"]


def test_keeps_default_bands_when_sample_is_too_small(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    assert (
        fit_compression_bands(docs)
        == fit_compression_bands(docs.limit(0))
        == QualityRules()
    )


def test_statistics_and_filtering_on_generated_documents(spark, data_dir, generated):
    rows = queries.quality_verdicts(spark, str(data_dir)).collect()
    expected = {doc_id: brute_force(row.text) for doc_id, row in generated.items()}
    assert {row.doc_id: statistics(row) for row in rows} == expected
    high_quality_ids = {
        row.doc_id
        for row in spark.read.parquet(str(data_dir / "labels.parquet"))
        .filter("quality = 1")
        .collect()
    }
    assert all(
        row.kept
        for row in rows
        if row.doc_id in high_quality_ids and not row.base_failed
    )
    assert any(not row.kept and not row.base_failed for row in rows)
