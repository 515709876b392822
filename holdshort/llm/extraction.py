"""Main-text extraction by diffing pages with neighbouring URLs.

Pages with similar paths on the same host share a template. Their text lines are aligned by longest common
subsequence (LCS) and shared lines are removed, which catches boilerplate that the markup does not identify.
Ads and comments vary between pages, so lines excluded by the markup rules are removed afterwards.

Pages are parsed once and shuffled once, into URL range partitions that overlap by a few pages. This spreads
a large host across many tasks, each of which runs a small sliding window over its partition.
"""

from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from os.path import commonprefix
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lower, make_valid_utf8, regexp_extract
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from holdshort.llm.columns import get_shuffle_partitions, text_or_empty
from holdshort.llm.markup import LineLabel, parse_page
from holdshort.llm.tasks import Batches, map_batches_to_rows, iter_rows
from holdshort.operators.ordering import with_row_number
from holdshort.workspace import short_lived

NEIGHBOUR_PAGES = 6
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#\s]*)([^#]*)"
_MIN_RANGE_PAGES = 64
_NEAR_DUPLICATE_THRESHOLD = 0.8


class _Page(NamedTuple):
    key: bytes
    lent: bool
    page_id: Any
    url: str | None
    title: str
    lines: list[str]
    standings: np.ndarray
    hashes: np.ndarray

    @property
    def host(self) -> bytes:
        return self.key.partition(b" ")[0]


def extract_main_text(
    pages_df: DataFrame, num_neighbours: int = NEIGHBOUR_PAGES
) -> DataFrame:
    """Map ``page_id``, ``url`` and ``html`` to ``page_id``, ``url``, the main ``text`` and ``n_shared_lines``.

    The text has one line per block, with HTML entities decoded and whitespace collapsed. Each page is aligned with
    the ``num_neighbours`` same-host pages with the longest common path prefix; ties go to the closer page in URL
    order, then the earlier one. A line is removed if the nearest neighbour, or at least half of them, share it.
    Articles quote each other, so a line inside ``<article>`` is only removed if all ``num_neighbours`` share it.

    Copies and revisions of a page, including duplicate rows, do not count as neighbours and so keep their text.
    A page without neighbours, such as one with a null or hostless URL, is cleaned by markup rules only. Null HTML
    yields empty text. Each input row produces one output row regardless of its ID; other columns are dropped.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    sort_key = (
        concat_ws(" ", lower(host), path, col("page_id").cast("string"))
        .cast("binary")
        .alias("key")
    )
    overlap_starts, boundaries, overlap_ends = _compute_range_boundaries(
        pages_df, sort_key, num_neighbours
    )
    id_fields = {
        "page_id": to_arrow_type(pages_df.schema["page_id"].dataType),
        "url": pa.string(),
    }
    parsed_schema = pa.schema(
        {"range": pa.int32(), "key": pa.binary(), "lent": pa.bool_(), **id_fields}
        | {"title": pa.string(), "lines": pa.string(), "standings": pa.binary()}
    )
    output_schema = pa.schema(
        id_fields | {"text": pa.string(), "n_shared_lines": pa.int64()}
    )

    def parse_and_assign_ranges(batches: Batches) -> Iterator[tuple]:
        for page_key, page_id, url, html in iter_rows(batches, "html"):
            title, lines, labels = parse_page(html)
            primary_range_id = bisect_right(boundaries, page_key)
            for range_id in range(
                bisect_left(overlap_ends, page_key),
                bisect_right(overlap_starts, page_key) + 1,
            ):
                yield range_id, page_key, range_id != primary_range_id, page_id, url, title, "\n".join(
                    lines
                ), bytes(
                    labels
                )

    def remove_boilerplate(batches: Batches) -> Iterator[tuple]:
        for page, neighbours in _iter_pages_with_neighbours(
            (_build_page(*row[1:]) for row in iter_rows(batches, "lines")),
            num_neighbours,
        ):
            template_mask = _detect_template_lines(page, neighbours, num_neighbours)
            content_indices = np.flatnonzero(
                ~template_mask & (page.standings != LineLabel.EXCLUDED)
            )
            yield page.page_id, page.url, "\n".join(
                page.lines[i] for i in content_indices
            ), int(template_mask.sum())

    keyed_df = pages_df.select(
        sort_key, "page_id", make_valid_utf8("url"), text_or_empty("html").alias("html")
    )
    partitioned_df = (
        map_batches_to_rows(keyed_df, parse_and_assign_ranges, parsed_schema)
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key")
    )
    return map_batches_to_rows(partitioned_df, remove_boilerplate, output_schema)


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices in ``left`` of a longest common subsequence with ``right``, using linear memory."""
    common_values = set(left.tolist()).intersection(right.tolist())
    indices = np.flatnonzero([value in common_values for value in left.tolist()])
    left, right = (
        left[indices],
        right[[value in common_values for value in right.tolist()]],
    )
    min_len = min(len(left), len(right))
    if np.array_equal(left[:min_len], right[:min_len]):
        return indices[:min_len]
    prefix_len = int(np.argmax(left[:min_len] != right[:min_len]))
    suffix_len = int(
        np.argmax(
            np.append(
                left[::-1][: min_len - prefix_len]
                != right[::-1][: min_len - prefix_len],
                True,
            )
        )
    )
    left, right, inner_indices = (
        values[prefix_len : len(values) - suffix_len]
        for values in (left, right, indices)
    )
    mid = len(left) // 2
    split = np.argmax(
        _lengths(left[:mid], right) + _lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    first_lcs = longest_common_subsequence(left[:mid], right[:split])
    second_lcs = longest_common_subsequence(left[mid:], right[split:])
    return np.concatenate(
        [
            indices[:prefix_len],
            inner_indices[first_lcs],
            inner_indices[mid + second_lcs],
            indices[len(indices) - suffix_len :],
        ]
    )


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    dp_row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == value))
        )
    return dp_row


def _compute_range_boundaries(
    pages_df: DataFrame, sort_key: Column, overlap: int
) -> list[list[bytes]]:
    """Return the overlap start, boundary and overlap end keys, with at most one boundary per shuffle partition."""
    with short_lived(pages_df.sparkSession):
        numbered_df = with_row_number(pages_df.select(sort_key).orderBy("key"), "place")
        num_pages = pages_df.count()
        range_size = max(
            _MIN_RANGE_PAGES,
            2 * overlap,
            -(-num_pages // get_shuffle_partitions(pages_df)),
        )
        offsets = (-overlap, 0, overlap - 1)
        row_index = col("place") - 1
        keys_by_index = dict(
            numbered_df.where(
                (row_index % range_size).isin(
                    [offset % range_size for offset in offsets]
                )
            )
            .select(row_index, "key")
            .collect()
        )
    return [
        [
            bytes(keys_by_index[start + offset])
            for start in range(range_size, num_pages - overlap, range_size)
        ]
        for offset in offsets
    ]


def _build_page(
    key: bytes,
    is_overlap: bool,
    page_id: Any,
    url: str | None,
    title: str,
    text: str,
    labels: bytes,
) -> _Page:
    lines = text.split("\n") if text else []
    hashes = np.array([xxh3_64_intdigest(line.encode()) for line in lines], np.uint64)
    return _Page(
        key,
        is_overlap,
        page_id,
        url,
        title,
        lines,
        np.frombuffer(labels, np.uint8),
        hashes,
    )


def _iter_pages_with_neighbours(
    pages: Iterable[_Page], num_neighbours: int
) -> Iterator[tuple[_Page, list[_Page]]]:
    """Yield each non-overlap page with its nearest same-host neighbours.

    ``pages`` must be sorted by key, so the paths with the longest common prefix fall within the sliding window.
    """
    window = deque(repeat(None, 2 * num_neighbours), 2 * num_neighbours + 1)
    indices_by_distance = sorted(
        range(2 * num_neighbours + 1), key=lambda i: abs(i - num_neighbours)
    )[1:]
    for next_page in chain(pages, repeat(None, num_neighbours)):
        window.append(next_page)
        if (page := window[num_neighbours]) and not page.lent:
            candidates = [
                window[i] for i in indices_by_distance if page.host and window[i]
            ]
            same_host_pages = [other for other in candidates if other.host == page.host]
            yield page, sorted(
                same_host_pages,
                key=lambda other: -len(commonprefix([page.key, other.key])),
            )[:num_neighbours]


def _detect_template_lines(
    page: _Page, neighbours: list[_Page], required_article_votes: int
) -> np.ndarray:
    weights = np.array([len(line) for line in page.lines]) * (
        page.standings != LineLabel.EXCLUDED
    )
    votes = []
    for neighbour in neighbours:
        shared_mask = np.zeros(len(page.lines), bool)
        shared_mask[longest_common_subsequence(page.hashes, neighbour.hashes)] = True
        duplicate_threshold = (
            _NEAR_DUPLICATE_THRESHOLD
            if page.title and page.title == neighbour.title
            else 1.0
        )
        if weights @ shared_mask < duplicate_threshold * weights.sum():
            votes.append(shared_mask)
    if not votes:
        return np.zeros(len(page.lines), bool)
    vote_counts = np.sum(votes, axis=0)
    return np.where(
        page.standings == LineLabel.DECLARED,
        vote_counts == required_article_votes,
        votes[0] | (2 * vote_counts >= len(votes)),
    )
