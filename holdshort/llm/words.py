"""Vectorized word splitting for Arrow string arrays, without allocating a Python object per word."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_MAX_BYTES = 144 * 1024 * 1024
# Each lookup scans all cached spans, so the entry count is capped as well.
CACHE_MAX_SPANS = 1_000_000
_CACHE_ENTRY_SCHEMA = pa.schema({"span": pa.large_string(), "value": pa.large_binary()})
_CACHE_BLOCKS = 64
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_WHITESPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
# ASCII punctuation, excluding characters used in special tokens.
_IS_PUNCTUATION = np.isin(
    np.arange(256), list(set(string.punctuation.encode()) - set(b"<|>[]/_-"))
)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. The array must not contain nulls."""
    binary_values = values.cast(pa.large_binary())
    _, offset_buffer, data = binary_values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from the output of :func:`buffers`. ``data_type`` must use 64-bit offsets."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    data, offsets = buffers(texts)
    is_word_byte = ~_IS_WHITESPACE[data]
    is_word_start = np.append(True, ~is_word_byte)
    is_word_start[offsets] = True
    is_word_start = is_word_start[:-1] & is_word_byte
    words = from_buffers(
        data[is_word_byte],
        np.flatnonzero(np.append(is_word_start[is_word_byte], True)),
        pa.large_string(),
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def split_spans(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into *spans* (words with leading whitespace), returning a flat array and each text's offset into it.

    Byte-level tokens never extend from a word into the following whitespace or punctuation, so spans can be
    tokenized independently. No split is made where a character's class is ambiguous.
    """
    data, offsets = buffers(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    can_end_word = data > 0x20
    can_end_word[1:] &= (next_bytes < 0x80) | ~_MAY_BE_MULTIBYTE_WHITESPACE[prev_bytes]
    is_span_start = np.zeros(len(data) + 1, bool)
    is_span_start[1:-1] = (can_end_word[:-1] & _IS_WHITESPACE[next_bytes]) | (
        _IS_ALPHANUMERIC[prev_bytes] & _IS_PUNCTUATION[next_bytes]
    )
    is_span_start[offsets] = True
    span_offsets = np.flatnonzero(is_span_start)
    return from_buffers(
        data, span_offsets, pa.large_string()
    ).dictionary_encode(), np.searchsorted(span_offsets, offsets)


class SpanCache:
    """Caches a computed byte string per distinct span and concatenates the results for each text.

    Entries are stored in Arrow record batches, since Python objects would use several times as much memory.
    When full, the cache evicts its newer half, because the spans seen first tend to be the most frequent.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        capacity_bytes: int = CACHE_MAX_BYTES,
    ):
        self._compute = compute
        self._capacity = capacity_bytes
        self._blocks: list[pa.RecordBatch] = []

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the values of all spans concatenated in order, and each text's byte offset into them."""
        spans, text_offsets = split_spans(texts)
        data, value_offsets = buffers(
            self._values(spans.dictionary).take(spans.indices)
        )
        return data, value_offsets[text_offsets]

    def _values(self, spans: pa.Array) -> pa.Array:
        cached_entries = pa.Table.from_batches(self._blocks, _CACHE_ENTRY_SCHEMA)
        # Probe the input spans with the cached entries so the hash table is built on the smaller side.
        match_indices = pc.index_in(cached_entries["span"], value_set=spans)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(spans)), hit_indices)
        uncached_spans = spans.take(miss_indices)
        values = cached_entries["value"].filter(match_indices.is_valid()).chunks
        if len(uncached_spans):
            values.append(
                pa.array(
                    list(self._compute(uncached_spans.to_numpy(False).tolist())),
                    pa.large_binary(),
                )
            )
            self._remember(
                pa.record_batch(
                    [uncached_spans, values[-1]], schema=_CACHE_ENTRY_SCHEMA
                )
            )
        return (
            pa.chunked_array(values, pa.large_binary())
            .combine_chunks()
            .take(np.append(hit_indices, miss_indices).argsort())
        )

    def _remember(self, entries: pa.RecordBatch) -> None:
        last_block_has_capacity = (
            self._blocks and self._fill(self._blocks[-1:]) < 1 / _CACHE_BLOCKS
        )
        # Concatenation also copies the entries into exactly sized buffers.
        self._blocks.append(
            pa.concat_batches(
                [self._blocks.pop(), entries] if last_block_has_capacity else [entries]
            )
        )
        if self._fill(self._blocks) > 1:
            while self._fill(self._blocks) > 0.5:
                self._blocks.pop()

    def _fill(self, blocks: list[pa.RecordBatch]) -> float:
        """Return the fraction of cache capacity used by ``blocks``, by bytes or entry count, whichever is higher."""
        return max(
            sum(block.nbytes for block in blocks) / self._capacity,
            sum(map(len, blocks)) / CACHE_MAX_SPANS,
        )
