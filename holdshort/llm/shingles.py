"""Word shingle sets, represented as sorted arrays of hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from holdshort.llm.words import split_words

# Reserves the high bits of a signed 64-bit integer for a frequency class.
HASH_BITS = 57
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield the distinct word n-gram hashes of each text after ASCII lowercasing.

    A text with fewer than ``n`` words produces one shingle, or none if it has no words.
    """
    words, text_offsets = split_words(pc.ascii_lower(texts))
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )[words.indices.to_numpy()]
    ngram_hashes = _hash_ngrams(word_hashes, n)
    for start, end in zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist()):
        shingles = (
            np.sort(ngram_hashes[start : end - n + 1])
            if end - start >= n
            else _hash_ngrams(word_hashes[start:end], end - start)
        )
        yield (
            shingles[np.append(True, shingles[1:] != shingles[:-1])]
            if start < end
            else shingles[:0]
        )


def _hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    ngram_hashes = np.zeros(max(0, len(word_hashes) - n + 1), np.uint64)
    for offset in range(n):
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _MULTIPLIER
    return (ngram_hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
