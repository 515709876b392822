"""Language identification using unigram models marginalised over segmentations.

Each language is a probability distribution over the subword pieces of one fixed public vocabulary. The likelihood
of a text sums over all its segmentations, which avoids tokenizer bias towards any language. The distributions are
fitted by expectation-maximisation: each task computes expected piece counts, and only those counts are aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    lit,
    struct,
    when,
)

from holdshort.llm.columns import text_or_empty, uniform, with_struct_fields
from holdshort.llm.lattice import Lattice, PieceMatcher
from holdshort.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    map_texts,
    per_worker,
    slice_by_bytes,
)
from holdshort.llm.vocabularies import read_pieces
from holdshort.llm.words import SpanCache, split_spans
from holdshort.workspace import materialize, short_lived

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1000
MAX_LANGUAGES = 256
MIN_SCORE = 0.65
_LETTER = r"\p{L}"
_SMOOTHING = 0.1
_LATTICE_BYTES = 128 * 1024
_LANGUAGES_PER_FULL_SLICE = 16


@dataclass(frozen=True)
class LanguageModel:
    """Log priors of the languages, and log-probabilities of each piece (rows) in each language (columns)."""

    languages: list[str]
    log_priors: np.ndarray
    log_chances: np.ndarray
    finder: PieceMatcher


def fit_language_model(
    labelled_docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    iterations: int = 3,
    vocabulary_path: str | None = None,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on at most ``sample_per_language`` distinct full texts per label, sampled by hash.

    Rows with a null label or no letters are ignored, and duplicate texts count once. If no rows remain,
    the model has no languages. To bound the model's size, more than ``MAX_LANGUAGES`` labels raise a
    ``ValueError``.
    """
    spark = labelled_docs.sparkSession
    examples = labelled_docs.select(
        col(label_col).cast("string").alias("label"),
        text_or_empty(text_col).alias("text"),
    )
    examples = examples.filter(col("label").isNotNull() & col("text").rlike(_LETTER))
    label_stats = examples.groupBy("label").agg(approx_count_distinct("text"))
    label_counts = dict(sorted(label_stats.limit(MAX_LANGUAGES + 1).collect()))
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
    pieces = read_pieces(vocabulary_path)
    prior_counts = np.array(list(label_counts.values()), float)
    uniform_counts = np.ones((len(pieces), len(label_counts)))
    model = LanguageModel(
        list(label_counts),
        _log_probabilities(prior_counts),
        _log_probabilities(uniform_counts),
        PieceMatcher(pieces),
    )
    if not label_counts:
        return model
    with short_lived(spark):
        sample = _sample_by_language(examples, label_counts, sample_per_language)
        partial_counts = map_batches(
            sample, _count_spans, "language long, span string, n long"
        )
        span_counts = materialize(
            partial_counts.groupBy("language", "span").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            model = replace(
                model,
                log_chances=_log_probabilities(
                    _expected_piece_counts(span_counts, model) + _SMOOTHING
                ),
            )
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full lowercased text, and its posterior ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the first language in code-point order. Rows are scored independently without a
    shuffle, so duplicates and empty input need no special handling.
    """
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return with_struct_fields(docs, unknown)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = min(
        SLICE_BYTES, SLICE_BYTES * _LANGUAGES_PER_FULL_SLICE // len(model.languages)
    )
    prediction = map_texts(
        lambda texts: _predict(texts, broadcast_model),
        "lang_pred string, score double",
        text_col,
        slice_bytes,
    )
    return with_struct_fields(
        docs, when(col(text_col).rlike(_LETTER), prediction).otherwise(unknown)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(_LETTER))
    predictions = identify_languages(
        docs.select(col(text_col).alias("text"), struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _sample_by_language(
    examples: DataFrame, label_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language.

    Downsample to about twice that size before the shuffle, so no window partition holds all of a large language.
    """
    language_id = array_position(lit(list(label_counts)), col("label")) - 1
    sample_rate = get(
        lit([2 * sample_size / count for count in label_counts.values()]),
        language_id.cast("int"),
    )
    downsampled = (
        examples.filter(uniform("text") < sample_rate)
        .select(language_id.alias("language"), "text")
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy(uniform("text"))
    )
    return (
        downsampled.withColumn("place", row_number)
        .filter(col("place") <= sample_size)
        .drop("place")
    )


def _count_spans(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            spans, offsets = split_spans(pc.utf8_lower(batch["text"][row_slice]))
            language_ids = np.repeat(
                batch["language"][row_slice].to_numpy(), np.diff(offsets)
            )
            keys, counts = np.unique(
                language_ids * len(spans.dictionary) + spans.indices.to_numpy(),
                return_counts=True,
            )
            language_ids, span_ids = np.divmod(keys, len(spans.dictionary))
            span_texts = spans.dictionary.take(span_ids).cast(pa.string())
            yield pa.record_batch(
                {"language": language_ids, "span": span_texts, "n": counts}
            )


def _expected_piece_counts(span_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language (the E-step). The result is the same size as the model."""
    sc = span_counts.sparkSession.sparkContext
    broadcast_model = sc.broadcast(model)

    def count_pieces(batches: Batches) -> Batches:
        log_probs = broadcast_model.value.log_chances
        matcher = broadcast_model.value.finder
        expected_counts = np.zeros(log_probs.size)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["span"], _LATTICE_BYTES):
                lattice = Lattice(batch["span"][row_slice], matcher)
                flat_indices = (
                    lattice.piece * log_probs.shape[1]
                    + batch["language"][row_slice].to_numpy()[lattice.span]
                )
                occurrences = batch["n"][row_slice].to_numpy()[lattice.span]
                np.add.at(
                    expected_counts,
                    flat_indices,
                    occurrences * lattice.edge_posteriors(log_probs.take(flat_indices)),
                )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(expected_counts),
                "uses": expected_counts[expected_counts != 0],
            }
        )

    partial_counts = map_batches(
        span_counts.repartition(sc.defaultParallelism),
        count_pieces,
        "cell long, uses double",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.unpersist()
    expected_counts = np.bincount(
        totals["cell"].to_numpy(), totals["uses"].to_numpy(), model.log_chances.size
    )
    return expected_counts.reshape(model.log_chances.shape)


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _build_span_scorer(model: LanguageModel) -> SpanCache:
    def score_spans(spans: list[str]) -> Iterator[bytes]:
        texts = pa.array(spans, pa.large_string())
        for row_slice in slice_by_bytes(texts, _LATTICE_BYTES):
            log_likelihoods = Lattice(texts[row_slice], model.finder).log_likelihoods(
                model.log_chances
            )
            yield from log_likelihoods.astype(np.float32).view(
                f"V{4 * len(model.languages)}"
            ).ravel().tolist()

    return SpanCache(score_spans)


def _predict(texts: pa.Array, broadcast_model: Broadcast) -> pa.Array:
    model = broadcast_model.value
    data, offsets = per_worker(_build_span_scorer, broadcast_model)(
        pc.utf8_lower(texts)
    )
    scores_by_text = (
        chunk.view(np.float32).reshape(-1, len(model.languages))
        for chunk in np.split(data, offsets[1:-1])
    )
    log_joint = (
        np.array(
            [
                span_scores.sum(axis=0, dtype=np.float64)
                for span_scores in scores_by_text
            ]
        )
        + model.log_priors
    )
    posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
        axis=1
    )
    predictions = pa.array(model.languages).take(log_joint.argmax(axis=1))
    return pa.StructArray.from_arrays(
        [predictions, pa.array(posteriors)], ["lang_pred", "score"]
    )
