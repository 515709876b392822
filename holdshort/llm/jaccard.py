"""Exact Jaccard similarity self-join on word shingles using prefix trees, with connected-component clustering.

Two texts are *linked* if their similarity meets the threshold.

1. Exact duplicates are collapsed into one *node*. Counting the shingles in a fixed fraction of the hash range
   prunes most nodes, because they have too many unique shingles to reach the threshold.
2. All shingles of the remaining nodes are counted, and each set is sorted in one global order, rarest first.
   Two linked sets must then share a shingle in their *prefixes* (prefix filtering).
3. Each set is assigned to one *block* of bounded size, keyed by the most frequent shingle of its prefix, so that
   near duplicates are co-located. A task indexes a block in a :class:`PrefixTree` and self-joins it.
   A few *representatives* are replicated to all blocks of a hot shingle.
4. Each set then probes every other block where its prefix overlaps that of a set in a higher-ranked group. This
   avoids pairwise comparisons within a large group of near duplicates once it is connected.

No step drops a candidate that could link. Shingles are compared by 57-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha1,
    shiftleft,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from holdshort.llm.columns import text_or_empty, uniform
from holdshort.llm.components import find_component_roots
from holdshort.llm.prefix_tree import PrefixTree
from holdshort.llm.shingles import HASH_BITS, shingle_sets
from holdshort.llm.steps import run_step, aggregate_for_skew_join
from holdshort.llm.tasks import Batches, map_batches, map_texts, split_batches_by_key
from holdshort.workspace import materialize

# Fraction of the hash range counted in step 1, as a multiple of the maximum fraction of unique shingles in a linked set.
_PREFILTER_FACTOR = 1.6
# Number of sets containing a hot blocking token that the first pass replicates to all its blocks to connect them.
_NUM_REPRESENTATIVES = 4
# A block's self-join is quadratic in its number of sets, so blocks stay this small unless all links must be counted.
_SETS_PER_BLOCK = 100
_ROWS_PER_BATCH = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their sets of ``n``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``block_shingles`` is the target size of a prefix tree; it affects performance but never the result.
    """

    n: int = 5
    threshold: float = 0.8
    block_shingles: int = 250_000

    def __post_init__(self):
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and at most at 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold are linked."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles that a set must share with another to link to it."""
        return ceil(size * self.fraction.numerator / self.fraction.denominator)

    def largest_partner(self, size: Column, remaining: Column) -> Column:
        """Return the maximum size of a set that can link to this one with at most ``remaining`` shared shingles."""
        return (
            floor(
                remaining
                * sum(self.fraction.as_integer_ratio())
                / self.fraction.numerator
            )
            - size
        )


def similarity_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    ``component_id`` is the minimum id in the row's connected component. ``count_links`` adds ``n_links``, the
    number of other rows that a row links to directly. This requires finding every link, so the cost is quadratic
    in the size of a group of near (not exact) duplicates.

    A text of fewer than ``n`` words is a single shingle. A text that is null or has no words has no shingles or
    links and forms its own component. Repeated rows count as exact duplicates. ``component_id`` is null only if
    all ids in the component are null. Other columns are dropped, and empty input gives empty output.
    """
    rows, nodes = _cluster_texts(docs, config, count_links)
    has_words = col("size") > 0
    component_id = (
        when(has_words, col("component.doc_id"))
        .otherwise(col("doc_id"))
        .alias("component_id")
    )
    n_links = (
        when(has_words, zeroifnull("links") + col("copies") - 1)
        .otherwise(0)
        .alias("n_links")
    )
    members = rows.select("doc_id", "digest").join(nodes, "digest")
    groups = members.select(
        "doc_id", col("size").alias("n_shingles"), component_id, n_links
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each group of :func:`similarity_groups`.

    Repeated rows are deduplicated. Rows without words belong to no group and are all kept.
    """
    _, nodes = _cluster_texts(docs, config, count_links=False)
    should_keep = (col("node") == col("component.node")) | (col("size") == 0)
    retained_keys = nodes.filter(should_keep).select(
        col("digest").alias("kept"), col("component.doc_id").alias("id"), "size"
    )
    rows = docs.select(_text_digest(), "doc_id", struct("*").alias("row"))
    join_condition = (col("digest") == col("kept")) & (
        col("doc_id").eqNullSafe(col("id")) | (col("size") == 0)
    )
    retained_rows = rows.join(retained_keys, join_condition)
    if nodes.filter("repeats_id AND size > 0").isEmpty():
        return retained_rows.select("row.*")
    return (
        retained_rows.filter("size > 0")
        .dropDuplicates(["digest"])
        .union(retained_rows.filter("size = 0"))
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha1(text_or_empty("text"))).alias("digest")


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: one row per document, and one per distinct text with its ``component`` and link count."""
    spark = docs.sparkSession
    rows = run_step(spark, lambda: _prefilter_candidates(docs, config))
    nodes = materialize(
        rows.groupBy("digest", "size", "hopeful", "doc_id")
        .agg(F.min("node").alias("node"), count("*").alias("copies"))
        .groupBy("digest", "size", "hopeful")
        .agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("least_id"),
            F.sum("copies").alias("copies"),
            (F.max("copies") > 1).alias("repeats_id"),
        )
    )
    candidates = nodes.filter("hopeful").select("digest", "node", "size", "copies")

    def join_candidates() -> DataFrame:
        return _similarity_join(
            run_step(spark, lambda: _build_sorted_token_sets(docs, candidates, config)),
            config,
            count_links,
        )

    nodes_with_root = nodes.join(
        run_step(spark, join_candidates), "node", "left"
    ).withColumn("root", coalesce("root", "node"))
    sort_key = struct(
        isnull("least_id").alias("unnamed"), col("least_id").alias("doc_id"), "node"
    )
    return rows, nodes_with_root.join(
        aggregate_for_skew_join(
            nodes_with_root, "root", F.min(sort_key).alias("component")
        ),
        "root",
    )


def _prefilter_candidates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's ``size`` and flag it ``hopeful`` if it can link without its sampled unique shingles."""
    hash_limit = int(
        min(1.0, _PREFILTER_FACTOR * (1 - config.threshold)) * 2**HASH_BITS
    )

    def build_sketches(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, config.n))
        sampled = pa.array(
            [shingles[: shingles.searchsorted(hash_limit)] for shingles in sets],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), sampled], ["size", "counted"]
        )

    sketch_col = map_texts(
        build_sketches, "size long, counted array<long>", "text"
    ).alias("sketch")
    sketches = docs.select("doc_id", _text_digest(), sketch_col)
    rows = materialize(
        sketches.select(
            "doc_id", "digest", "sketch.*", monotonically_increasing_id().alias("node")
        )
    )
    postings = rows.select("node", explode("counted").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1").groupBy("node").agg(count("*").alias("own"))
    )
    is_candidate = (col("size") > 0) & (
        col("size") - zeroifnull("own") >= config.least_overlap(col("size"))
    )
    return rows.join(unique_counts, "node", "left").select(
        "doc_id", "digest", "size", "node", is_candidate.alias("hopeful")
    )


def _build_sorted_token_sets(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the shared shingles (``tokens``) of each node with enough to link, sorted by frequency bucket and hash."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(list(shingle_sets(texts, config.n)), pa.list_(pa.int64()))

    texts = (
        docs.select(_text_digest(), "text")
        .dropDuplicates(["digest"])
        .join(candidates, "digest")
    )
    shingled = materialize(
        texts.select(
            "node", map_texts(compute_shingles, "array<long>", "text").alias("shingles")
        )
    )
    postings = shingled.select("node", explode("shingles").alias("shingle"))
    frequency_bucket = least(
        floor(1.5 * log2(count("*"))), lit(2 ** (63 - HASH_BITS) - 1)
    )
    shared_shingles = aggregate_for_skew_join(
        postings, "shingle", frequency_bucket.alias("frequency")
    ).filter("frequency > 0")
    tokens = sort_array(
        collect_list(shiftleft("frequency", HASH_BITS) + col("shingle"))
    )
    token_sets = (
        postings.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(tokens.alias("tokens"))
        .join(candidates, "node")
    )
    return token_sets.filter(
        F.size("tokens") >= config.least_overlap(col("size"))
    ).drop("digest")


def _similarity_join(
    token_sets: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each linked node's ``root`` (null if it is the root) and ``links`` count (exact if ``count_links``)."""
    prefixes = _explode_prefix_tokens(token_sets, config)
    assignments = materialize(_assign_blocks(prefixes, config, count_links))
    block_members = assignments.select("node", "block", lit(False).alias("guest"))
    threshold = config.fraction

    def find_links(block_rows: DataFrame, self_join: bool) -> DataFrame:
        partitioned = (
            block_rows.join(token_sets, "node")
            .repartition("block")
            .sortWithinPartitions("block", "guest", "node")
        )
        schema = "node long, leader long, links long"
        return materialize(
            map_batches(
                partitioned,
                lambda batches: _probe_blocks(batches, threshold, self_join),
                schema,
            )
        )

    if count_links:
        intra_block_links = find_links(block_members, self_join=True)
        ranked = assignments.withColumn("rank", col("block"))
    else:
        representatives = assignments.select(explode("scouts"), "block", lit(False))
        intra_block_links = find_links(
            block_members.union(representatives).distinct(), self_join=True
        )
        ranked = _rank_by_group(assignments, intra_block_links)
    probe_side = materialize(
        _find_candidate_blocks(
            prefixes.join(ranked.select("node", "block", "rank"), "node")
        )
    )
    build_side = block_members.join(probe_side, "block", "left_semi")
    links = intra_block_links.union(
        find_links(
            build_side.unionByName(probe_side.withColumn("guest", lit(True))),
            self_join=False,
        )
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    return degrees.join(
        find_component_roots(links.select("node", "leader")), "node", "left"
    )


def _explode_prefix_tokens(
    token_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per prefix token, with the maximum size (``reach``) of a linked set that first overlaps there."""
    prefix_length = F.size("tokens") - config.least_overlap(col("size")) + 1
    prefix = posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
        "place", "token"
    )
    max_match_size = config.largest_partner(col("size"), col("shared") - col("place"))
    exploded = token_sets.select(
        "node", "size", F.size("tokens").cast("long").alias("shared"), prefix
    )
    return exploded.select("node", "size", "token", max_match_size.alias("reach"))


def _assign_blocks(
    prefixes: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Assign a ``block`` to each set that shares a prefix token, salting hot tokens across several blocks.

    For a salted token, ``scouts`` lists its representatives: the minimum node of each hash bucket of the sets with
    that token in their prefix. Using the minimum makes the blocks likely to choose the same ``leader``.
    """
    min_nodes = [
        F.min(
            when(pmod(F.hash("node"), lit(_NUM_REPRESENTATIVES)) == bucket, col("node"))
        )
        for bucket in range(_NUM_REPRESENTATIVES)
    ]
    aggregations = (
        count("*").alias("crowd"),
        F.sum("size").alias("load"),
        array(*min_nodes).alias("scouts"),
    )
    top_token = F.max(
        struct("crowd", (-col("token")).alias("home"), "load", "scouts")
    ).alias("favourite")
    token_stats = aggregate_for_skew_join(prefixes, "token", *aggregations).filter(
        "crowd > 1"
    )
    blocking_keys = (
        prefixes.join(token_stats, "token")
        .groupBy("node")
        .agg(top_token)
        .select("node", "favourite.*")
    )
    num_blocks = least(ceil(col("load") / config.block_shingles), "crowd")
    if not count_links:
        num_blocks = greatest(num_blocks, ceil(col("crowd") / _SETS_PER_BLOCK))
    block = xxhash64("home", floor(uniform("node") * num_blocks)).alias("block")
    return blocking_keys.select(
        "node", block, when(num_blocks > 1, array_compact("scouts")).alias("scouts")
    )


def _rank_by_group(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``rank`` that is shared only by connected sets and is higher for larger groups.

    A node's group id is the minimum leader of its leader. If this splits a group, the parts just probe each other.
    """
    leaders = aggregate_for_skew_join(links, "node", F.min("leader").alias("leader"))
    roots = leaders.join(leaders.toDF("leader", "root"), "leader")
    nodes_with_root = assignments.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    # Node ids leave the high bits of a long unused, provided the table has fewer than 16 million partitions.
    rank = shiftleft(floor(log2(count("*"))), HASH_BITS) + col("root")
    return nodes_with_root.join(
        aggregate_for_skew_join(nodes_with_root, "root", rank.alias("rank")), "root"
    )


def _find_candidate_blocks(prefixes: DataFrame) -> DataFrame:
    """For each set, find the other blocks where a higher-ranked set of compatible size shares a prefix token."""
    prefixes = materialize(prefixes)
    bounds = [
        F.max("rank").alias("top_rank"),
        F.max("reach").alias("top_reach"),
        F.min("size").alias("least_size"),
    ]
    can_match = expr("rank < top_rank AND size <= top_reach AND reach >= least_size")
    # Filter on per-token bounds first to avoid joining each member of a large group to all of the group's blocks.
    probe_prefixes = prefixes.join(
        aggregate_for_skew_join(prefixes, "token", *bounds), "token"
    ).filter(can_match)
    block_bounds = prefixes.groupBy("token", col("block").alias("host")).agg(*bounds)
    candidates = (
        probe_prefixes.select(prefixes.columns)
        .join(block_bounds, "token")
        .filter(can_match & expr("host != block"))
    )
    return candidates.select("node", col("host").alias("block")).distinct()


def _probe_blocks(batches: Batches, threshold: Fraction, self_join: bool) -> Batches:
    """Build and probe each block's prefix tree. Build-side rows must precede the block's probe-side (``guest``) rows."""
    buffered, buffer_size = [], 0
    for _, keyed_parts in groupby(
        split_batches_by_key(batches, "block", "guest"), lambda item: item[0][0]
    ):
        block_index = None
        for (_, is_probe_side), parts in groupby(keyed_parts, lambda item: item[0]):
            if not is_probe_side:
                block_index = _BlockIndex(
                    pa.concat_batches(part for _, part in parts), threshold
                )
                if self_join:
                    block_index.link_residents()
            elif block_index:
                yield from (
                    links
                    for _, part in parts
                    for links in block_index.link_guests(part)
                )
        if block_index:
            buffered.append(block_index.linked_residents())
            if (buffer_size := buffer_size + len(buffered[-1]) + 1) >= _ROWS_PER_BATCH:
                yield pa.concat_batches(buffered)
                buffered, buffer_size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


class _BlockIndex:
    """Prefix-tree index of one block. Counts links and merges groups incrementally, without materializing pairs."""

    def __init__(self, build_batch: pa.RecordBatch, threshold: Fraction):
        self._residents = build_batch
        self._threshold = threshold
        self._nodes = build_batch["node"].to_numpy()
        self._copies = build_batch["copies"].to_numpy()
        self._tree = PrefixTree(
            build_batch["tokens"].to_numpy(zero_copy_only=False),
            build_batch["size"].to_numpy(),
        )
        self._leaders = np.arange(len(build_batch))
        self._links = np.zeros(len(build_batch), np.int64)

    def link_residents(self) -> None:
        """Self-join the block."""
        for offset in range(0, len(self._residents), self._tree.probes_at_once):
            probes = self._residents.slice(offset, self._tree.probes_at_once)
            self._link(probes, anchors=offset + np.arange(len(probes)))

    def link_guests(self, probe_batch: pa.RecordBatch) -> Batches:
        """Yield each probe node that links to this block, with one connected indexed node and its link count."""
        for offset in range(0, len(probe_batch), self._tree.probes_at_once):
            probes = probe_batch.slice(offset, self._tree.probes_at_once)
            anchors = np.full(len(probes), -1)
            if (link_counts := self._link(probes, anchors)).any():
                yield _build_link_batch(
                    probes["node"].to_numpy(),
                    self._nodes[self._leaders[anchors]],
                    link_counts,
                )

    def linked_residents(self) -> pa.RecordBatch:
        """Return each indexed node that has a link, with its group's minimum node in this block and its link count."""
        return _build_link_batch(self._nodes, self._nodes[self._leaders], self._links)

    def _link(self, probes: pa.RecordBatch, anchors: np.ndarray) -> np.ndarray:
        """Count each probe's links and merge the groups they connect.

        ``anchors``, updated in place, maps each probe to an indexed set in its group: itself or its first match.
        """
        nodes, tokens, sizes, copies = (
            probes[name].to_numpy(False)
            for name in ("node", "tokens", "size", "copies")
        )
        link_counts = np.zeros(len(probes), np.int64)
        for build_idx, matches in self._tree.matches(tokens, sizes, self._threshold):
            linked = matches[nodes[matches] != self._nodes[build_idx]]
            anchors[linked[anchors[linked] < 0]] = build_idx
            link_counts[linked] += self._copies[build_idx]
            self._links[build_idx] += copies[linked].sum()
            leaders_to_merge = self._leaders[np.append(anchors[linked], build_idx)]
            if leaders_to_merge.min() < leaders_to_merge.max():
                leader_map = np.arange(len(self._leaders))
                leader_map[leaders_to_merge] = leaders_to_merge.min()
                self._leaders = leader_map[self._leaders]
        return link_counts


def _build_link_batch(
    nodes: np.ndarray, leaders: np.ndarray, link_counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [column[link_counts > 0] for column in (nodes, leaders, link_counts)],
        ["node", "leader", "links"],
    )
