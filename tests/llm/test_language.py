"""Test lattice marginalisation against brute-force enumeration, and accuracy on held-out documents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from holdshort.llm import queries
from holdshort.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from holdshort.llm.lattice import Lattice, PieceMatcher
from tests.llm.samples import documents, generate_text, with_conflicting_columns

VOCAB_TOKENS = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b" a",
    "é".encode(),
]
# Two synthetic languages.
SYLLABLES = {"north": "sk vald bj ørn ul", "south": "mi la to pe ra"}


def enumerate_segmentations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for token_id, token in enumerate(VOCAB_TOKENS):
        if data.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_segmentations(data[len(token) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    labels = [*SYLLABLES] * 15
    texts = [
        generate_text(seed, 40, SYLLABLES[label]) for seed, label in enumerate(labels)
    ]
    training_df = documents(
        spark,
        [*texts, None, "123", "unlabelled"],
        lang=[*labels, "void", "digits", None],
    )
    return fit_language_model(
        with_conflicting_columns(training_df, "label", "language", "place"),
        sample_per_language=10,
        iterations=2,
    )


def test_lattice_likelihoods_and_posteriors_match_brute_force():
    spans = ["ababa", " abé", "b", "abab"]
    token_probs = np.random.default_rng(0).uniform(0.1, 1, (len(VOCAB_TOKENS), 2))
    lattice = Lattice(pa.array(spans), PieceMatcher(VOCAB_TOKENS))
    likelihoods = np.exp(lattice.log_likelihoods(np.log(token_probs)))
    expected_counts = np.zeros(len(VOCAB_TOKENS))
    for span, likelihood in zip(spans, likelihoods):
        segmentations = list(enumerate_segmentations(span.encode()))
        assert likelihood == pytest.approx(
            sum(token_probs[token_ids].prod(axis=0) for token_ids in segmentations)
        )
        for token_ids in segmentations:
            np.add.at(
                expected_counts,
                token_ids,
                math.prod(token_probs[token_ids, 0]) / likelihood[0],
            )
    posteriors = lattice.edge_posteriors(np.log(token_probs[lattice.piece, 0]))
    assert np.bincount(lattice.piece, posteriors, len(VOCAB_TOKENS)) == pytest.approx(
        expected_counts
    )


def test_handles_edge_case_texts(spark, model):
    mostly_south = (
        generate_text(1, 2000, SYLLABLES["north"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["south"])
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?!", "und"),
        ("MILATO", "south"),
        ("MILATO", "south"),
    ]
    cases += [("bjørn" * 3000, "north"), (mostly_south, "south")]
    docs = with_conflicting_columns(
        documents(spark, [text for text, _ in cases]), "score", "row"
    )
    rows = identify_languages(docs, model).collect()
    assert model.languages == ["north", "south"]
    assert [(row.text, row.lang_pred) for row in rows] == cases
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1
        for row in rows
    )
    assert filter_by_language_score(docs, model).collect() == docs.collect()[3:]
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = documents(spark, ["same text"] * 2, lang=["b", "a"])
    tied_model = fit_language_model(docs, iterations=1)
    assert {
        (row.lang_pred, round(row.score, 6))
        for row in identify_languages(docs, tied_model).collect()
    } == {("a", 0.5)}
    assert filter_by_language_score(docs, tied_model).isEmpty()


def test_model_without_labels_predicts_undetermined(spark):
    docs = documents(spark, ["some text", None])
    empty_model = fit_language_model(docs)
    assert {
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    } == {"und"}
    assert filter_by_language_score(docs, empty_model).count() == 1


def test_held_out_accuracy_on_generated_documents(spark, data_dir, generated):
    rows = queries.document_languages(spark, str(data_dir)).collect()
    is_correct = [
        row.lang_pred == generated[row.doc_id].lang for row in rows if row.held_out
    ]
    assert len(rows) == len(generated) and 0.2 < len(is_correct) / len(rows) < 0.3
    assert np.mean(is_correct) >= 0.97
