"""Exact token counts for every prefix of a text, using dynamic programming over byte-level BPE.

Truncating a text changes its final tokens, so prefix counts cannot be read from the offsets of the full
encoding. However, dropping the last token of a prefix's encoding gives the encoding of a shorter prefix. Of the
tokens ending at a position, exactly one can follow the last token of the preceding prefix, so each count can be
derived from an earlier one. The resulting lookup table supports truncation at any length or token budget.
"""

import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, least, reverse, size, transform
from tokenizers.pre_tokenizers import ByteLevel

from holdshort.llm.columns import with_struct_fields
from holdshort.llm.tasks import map_texts, per_worker
from holdshort.llm.vocabularies import read_byte_bpe
from holdshort.llm.words import SpanCache, buffers

# Pre-tokens that split in two when their last letter is truncated.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_PAIR_CACHE_SIZE = 2**17


def count_tokens(
    docs_df: DataFrame,
    budget: int,
    keep_table: bool = False,
    tokenizer_path: str | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars``, the length of the longest prefix with at most ``budget`` tokens.

    If ``keep_table`` is set, also add ``prefix_tokens``, where element ``i`` (zero-based) is the token count
    of the first ``i`` characters; see :func:`tokens_in_prefix` and :func:`truncate`. Special tokens in the
    text count as one token each, and none are inserted. Null text is treated as empty, giving zero tokens
    and the table ``[0]``. Rows are processed independently, so duplicates and empty input need no special handling.
    """
    if budget < 0:
        raise ValueError("a budget cannot be negative")
    definition_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        read_byte_bpe(tokenizer_path)
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        prefix_tables = list(
            _prefix_tables(texts, per_worker(_build_delta_cache, definition_broadcast))
        )
        fields = {
            "n_tokens": pa.array([table[-1] for table in prefix_tables], pa.int64()),
            "fit_chars": pa.array(
                [np.flatnonzero(table <= budget)[-1] for table in prefix_tables],
                pa.int64(),
            ),
        }
        if keep_table:
            fields["prefix_tokens"] = pa.array(prefix_tables, pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_type = "n_tokens long, fit_chars long" + (
        ", prefix_tokens array<int>" if keep_table else ""
    )
    return with_struct_fields(
        docs_df, map_texts(count_batch_tokens, result_type, text_col)
    )


def tokens_in_prefix(prefix_table: Column, n_chars: Column) -> Column:
    """Return the token count of the first ``n_chars`` characters, or of the whole text if it is shorter."""
    return get(prefix_table, least(n_chars, size(prefix_table) - 1).cast("int"))


def longest_prefix_within(prefix_table: Column, budget: Column) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Prefix counts are not monotonic: extending a word can reduce its token count.
    """
    return size(prefix_table) - array_position(
        reverse(transform(prefix_table, lambda count: count <= budget)), True
    )


def truncate(text: Column, prefix_table: Column, budget: Column) -> Column:
    """Truncate the text to the longest prefix that encodes to at most ``budget`` tokens."""
    return F.left(text, longest_prefix_within(prefix_table, budget).cast("int"))


class PrefixCounter:
    """Computes prefix token counts for one tokenizer. Tokens use its byte-level alphabet (one character per byte)."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        merges = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in config["model"]["merges"]
        ]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._origins = {
            "".join(pair): (rank, *pair) for rank, pair in enumerate(merges)
        }
        self._origins |= {byte: (-1, None, None) for byte in ByteLevel.alphabet()}
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._split_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        self._pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._can_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def counts(self, span: str) -> list[int]:
        """Return the token count of every byte prefix of ``span``, starting with the empty prefix."""
        counts = [0]
        *parts, trailing_text = self._split_specials(span)
        for plain_text, special_token in zip(parts[::2], parts[1::2]):
            # An incomplete special token is tokenized as ordinary text.
            self._extend(counts, plain_text + special_token)
            counts[-1] = counts[-1 - len(special_token.encode())] + 1
        self._extend(counts, trailing_text)
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix counts for each pre-token in ``text`` to ``counts``.

        Truncated contractions and trailing whitespace are special cases: they pre-tokenize differently in a prefix.
        """
        total_count, prev_whitespace = counts[-1], ""
        for word, (start, end) in self._pre_tokenize(text):
            word_offset = len(counts) - 1
            counts += self._within_word(word, total_count)
            base_count, total_count = total_count, counts[-1]
            if word in _LONG_CONTRACTIONS:
                counts[word_offset + 2] = base_count + 2
            elif (
                prev_whitespace
                and len(pre_tokens := self._pre_tokenize(prev_whitespace + text[start]))
                == 1
            ):
                # The last character of a whitespace run is only split off when a word follows it.
                run = pre_tokens[0][0]
                run_start = word_offset - len(prev_whitespace.encode())
                counts[run_start + len(run)] = self._within_word(
                    run, counts[run_start]
                )[-1]
            prev_whitespace = text[start:end] if text[start:end].isspace() else ""

    def _within_word(self, word: str, base_count: int) -> list[int]:
        vocabulary = self._origins
        can_follow = self._can_follow
        last_tokens, counts = [""], [base_count]
        for end in range(1, len(word) + 1):
            start = end - 1
            token = word[start]
            while start and not (
                token in vocabulary and can_follow(last_tokens[start], token)
            ):
                start -= 1
                token = word[start:end]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE leaves two adjacent tokens unchanged.

        Undoes their merges in reverse order, checking for a higher-priority merge across the token boundary.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                self._origins[left],
                self._origins[right],
            )
            if max(left_rank, right_rank) < 0:
                return True
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            else:
                # Merges of equal rank apply left to right, so one across the boundary would take priority.
                right, rank_limit = right_prefix, right_rank + 1
        return False


def _build_delta_cache(definition: str) -> SpanCache:
    """Build a cache of per-byte token count deltas for each span. Deltas do not depend on the span's position."""
    counter = PrefixCounter(definition)

    def compute_deltas(spans: list[str]) -> Iterator[bytes]:
        for counts in map(counter.counts, spans):
            yield array("i", map(sub, counts[1:], counts)).tobytes()

    return SpanCache(compute_deltas)


def _prefix_tables(texts: pa.Array, delta_cache: SpanCache) -> Iterator[np.ndarray]:
    data, offsets = buffers(texts)
    cumulative_counts = np.append(
        np.int32(0), delta_cache(texts)[0].view(np.int32).cumsum(dtype=np.int32)
    )
    is_char_boundary = np.append((data & 0xC0) != 0x80, True)
    for start, end in pairwise(offsets.tolist()):
        yield cumulative_counts[start : end + 1][
            is_char_boundary[start : end + 1]
        ] - cumulative_counts[start]
