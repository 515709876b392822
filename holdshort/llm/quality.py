"""Text quality filtering based on compression ratio bands.

The zstandard compression ratio of prose depends mostly on its length. Text that compresses much better is
repetitive, and text that compresses much worse is encoded data or noise. Fixed-size chunks are also checked,
because the two defects can cancel out over a whole document, and surrounding prose can mask a bad section.

The default bands are wide enough for any prose. :func:`fit_compression_bands` narrows them to a corpus, which
also catches text that is padded with separators or symbols but has no repeated words.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    log,
    log2,
    octet_length,
    percentile,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from holdshort.llm.columns import with_struct_fields
from holdshort.llm.tasks import map_texts
from holdshort.llm.words import split_words

# Tukey's outer fence, in interquartile ranges below the first quartile.
IQR_MULTIPLIER = 3.0
MIN_MARGIN = 0.08
MIN_TEXTS_PER_BUCKET = 30
_BUCKETS_PER_DOUBLING = 3
_SMOOTHING_RADIUS = 2
_SYMBOLS = b"#*$%&|<>"
_METRICS_TYPE = pa.struct(
    dict.fromkeys(
        (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_bytes",
        ),
        pa.int64(),
    )
    | {"ratio": pa.float64(), "chunk_ratios": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratios are compressed size divided by UTF-8 size, at the given zstandard ``level``."""

    # (length in bytes, minimum ratio, maximum ratio) for prose. Limits are interpolated on a logarithmic
    # length scale and clamped to the first or last entry outside this range.
    bands: tuple[tuple[float, float, float], ...] = (
        (1, 0.50, 12.0),
        (64, 0.50, 1.25),
        (256, 0.36, 0.98),
        (1024, 0.27, 0.76),
        (4096, 0.21, 0.70),
        (16384, 0.17, 0.66),
        (65536, 0.14, 0.62),
    )
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def limits(self, n_bytes: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum accepted ratios for text of this length."""
        lengths, min_ratios, max_ratios = zip(*self.bands)
        return _interpolate(n_bytes, lengths, min_ratios), _interpolate(
            n_bytes, lengths, max_ratios
        )


def fit_compression_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_margin: float = MIN_MARGIN,
    text: str = "text",
) -> QualityRules:
    """Return ``rules`` with the minimum ratios raised to the corpus's outlier threshold for each length bucket.

    The threshold is ``iqr_multiplier`` interquartile ranges below the first quartile, and at most
    ``1 - min_margin`` times the median. Duplicates can dominate one bucket but not its neighbours, so thresholds
    are smoothed with a five-bucket rolling median. Buckets with fewer than ``MIN_TEXTS_PER_BUCKET`` texts count
    towards keeping the existing limit. Null and empty texts are ignored, and an empty table changes no limits.
    Maximum ratios are unchanged because noise compresses similarly in every corpus. Scripts that compress very
    differently, such as Latin and Cyrillic, are best fitted separately.
    """
    quartiles = _quartiles_by_length(docs, rules.level, text)
    if not quartiles:
        return rules
    buckets = np.arange(max(quartiles) + _SMOOTHING_RADIUS + 1)
    lengths = np.exp2(buckets / _BUCKETS_PER_DOUBLING)
    q1, median, q3 = np.transpose(
        [quartiles.get(bucket, [0.0] * 3) for bucket in buckets]
    )
    thresholds = np.minimum(q1 - iqr_multiplier * (q3 - q1), (1 - min_margin) * median)
    smoothed = np.median(
        sliding_window_view(
            np.pad(thresholds, _SMOOTHING_RADIUS), 2 * _SMOOTHING_RADIUS + 1
        ),
        axis=1,
    )

    base_lengths, base_min_ratios, base_max_ratios = zip(*rules.bands)
    knots = np.union1d(lengths, base_lengths)

    def interpolate_at_knots(band_lengths, limits) -> np.ndarray:
        return np.interp(np.log(knots), np.log(band_lengths), limits)

    min_ratios = np.maximum(
        interpolate_at_knots(base_lengths, base_min_ratios),
        interpolate_at_knots(lengths, smoothed),
    )
    max_ratios = interpolate_at_knots(base_lengths, base_max_ratios)
    return replace(
        rules,
        bands=tuple(zip(knots.tolist(), min_ratios.tolist(), max_ratios.tolist())),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add per-document quality metrics, ``base_failed``, the first rejection ``reason``, and ``kept``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier one), ``n_repeat_words`` (words in trigrams that occur more than once), ``n_bytes``, the
    compression ``ratio`` and the ``chunk_ratios``. The last chunk overlaps the previous one so that all chunks
    are the same size; a text shorter than one chunk has no chunks.

    A null or empty text has zero counts and a null ratio, and fails as too short. Limits are inclusive. Rows are
    evaluated independently without a shuffle, so duplicates and empty tables need no special handling.
    """
    metrics_df = with_struct_fields(
        docs,
        map_texts(
            lambda texts: _measure(texts, rules), from_arrow_type(_METRICS_TYPE), text
        ),
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    min_ratio, max_ratio = rules.limits(col("n_bytes"))
    min_chunk_ratio, max_chunk_ratio = rules.limits(lit(rules.chunk_bytes))
    n_bad_chunks = size(
        F.filter(
            "chunk_ratios",
            lambda ratio: ~ratio.between(min_chunk_ratio, max_chunk_ratio),
        )
    )
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < min_ratio, "repetitive")
        .when(col("ratio") > max_ratio, "incompressible")
        .when(
            n_bad_chunks > rules.max_bad_chunk_share * size("chunk_ratios"),
            "bad_chunks",
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _interpolate(
    n_bytes: Column, lengths: tuple[float, ...], limits: tuple[float, ...]
) -> Column:
    log_length = log(n_bytes)
    limit = when(n_bytes <= lengths[0], limits[0])
    for (left, left_limit), (right, right_limit) in pairwise(zip(lengths, limits)):
        slope = (right_limit - left_limit) / math.log(right / left)
        limit = limit.when(
            n_bytes < right, left_limit + slope * (log_length - math.log(left))
        )
    return limit.otherwise(limits[-1])


def _quartiles_by_length(
    docs: DataFrame, level: int, text: str
) -> dict[int, list[float]]:
    """Collect compression ratio quartiles per length bucket (under 100 buckets). Only a histogram is shuffled."""

    def compute_ratios(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level).compress
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [len(compress(data)) / max(1, len(data)) for data in encoded], pa.float64()
        )

    length_bucket = F.round(_BUCKETS_PER_DOUBLING * log2(octet_length(text))).cast(
        "int"
    )
    ratios_df = docs.where(octet_length(text) > 0).select(
        length_bucket.alias("class"),
        F.round(map_texts(compute_ratios, "double", text), 3).alias("ratio"),
    )
    quartiles = percentile("ratio", [0.25, 0.5, 0.75], col("count")).alias("quartiles")
    bucket_stats = (
        ratios_df.groupBy("class", "ratio")
        .count()
        .groupBy("class")
        .agg(quartiles, F.sum("count").alias("n"))
    )
    return dict(
        bucket_stats.where(col("n") >= MIN_TEXTS_PER_BUCKET)
        .select("class", "quartiles")
        .collect()
    )


def _measure(texts: pa.Array, rules: QualityRules) -> pa.Array:
    compress = zstandard.ZstdCompressor(rules.level).compress
    chunk_size = rules.chunk_bytes
    words, doc_offsets = split_words(texts)
    all_word_ids = words.indices.to_numpy().astype(np.int64)
    word_lengths = pc.utf8_length(words.dictionary).to_numpy()

    def compute_metrics(data: bytes, word_ids: np.ndarray) -> tuple:
        lines = [line for line in data.split(b"\n") if line.strip()]
        chunk_starts = (
            [*range(0, len(data) - chunk_size, chunk_size), len(data) - chunk_size]
            if len(data) >= chunk_size
            else []
        )
        return (
            len(word_ids),
            int(word_lengths[word_ids].sum()),
            len(data) - len(data.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_words_in_repeated_trigrams(word_ids, len(word_lengths)),
            len(data),
            len(compress(data)) / len(data) if data else None,
            [
                len(compress(data[start : start + chunk_size])) / chunk_size
                for start in chunk_starts
            ],
        )

    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        list(map(compute_metrics, encoded, np.split(all_word_ids, doc_offsets[1:-1]))),
        _METRICS_TYPE,
    )


def _count_words_in_repeated_trigrams(
    word_ids: np.ndarray, vocabulary_size: int
) -> int:
    if len(word_ids) < 3:
        return 0
    # Map bigrams to dense ids first so that trigram keys cannot overflow.
    _, bigram_ids = np.unique(
        word_ids[:-2] * vocabulary_size + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * vocabulary_size + word_ids[2:],
        return_inverse=True,
        return_counts=True,
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] > 1, [1, 1, 1])))
