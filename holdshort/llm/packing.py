"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

:func:`tokenize_and_split` tokenises documents into pieces, :func:`pack_pieces` assigns the pieces to sequences
and :func:`assemble_sequences` concatenates them. Token ids are stored in binary columns as little-endian
uint32 values, the layout that data loaders memory-map.
"""

import math
import struct
from collections import defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from holdshort.llm.tasks import Batches, map_batches, map_texts, per_worker
from holdshort.llm.vocabularies import as_pre_token, read_byte_bpe
from holdshort.llm.words import SpanCache, from_buffers

SEQUENCE_TOKENS = 2048
MAX_OPEN_BINS = 1024
DOCUMENTS_PER_PACKER = 50_000
_ID_BYTES = 4
_SEQUENCE_BITS = 32


class BestFitPacker:
    """An online best-fit bin packer that keeps at most ``open_bins`` bins open.

    Bit ``f`` of a bitmask is set when some open bin has free space ``f``. The best fit for an item is the
    lowest set bit at or above its length. The fullest bin, which is closed first, is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._spare_bins = open_bins
        self._occupied = 0
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin, and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens cannot go into a sequence of {self._capacity}"
            )
        if fit_mask := self._occupied >> length:
            free_space = length + _lowest_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if not self._spare_bins:
                self._take(_lowest_bit(self._occupied))
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_id = self._bins_by_room[free_space].pop()
        if not self._bins_by_room[free_space]:
            self._occupied ^= 1 << free_space
        self._spare_bins += 1
        return bin_id

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        self._bins_by_room[free_space].append(bin_id)
        self._occupied |= 1 << free_space
        self._spare_bins -= 1


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    keys: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``end_id`` and split the result only if it exceeds ``capacity``.

    Returns ``keys``, ``piece`` (0-based), ``start``, ``length`` and ``ids``; other columns are dropped.
    The first piece holds the remainder, so all later pieces are full. A null or empty text produces one piece
    containing only ``end_id``. Keys pass through unchanged, and duplicate rows are treated as separate documents.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_byte_bpe(tokenizer_path))

    def encode(texts: pa.Array) -> pa.Array:
        return from_buffers(
            *per_worker(_build_span_encoder, definition)(texts), pa.large_binary()
        )

    ids_with_eos = concat(
        map_texts(encode, "binary", text), lit(struct.pack("<I", end_id))
    )
    encoded = docs.select(F.struct(*keys).alias("key"), ids_with_eos.alias("ids"))
    last_idx = (octet_length("ids") / _ID_BYTES).cast("long") - 1
    piece_ends = posexplode(
        sequence(last_idx % capacity + 1, last_idx + 1, lit(capacity).cast("long"))
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    ids = substring(
        "ids", (start * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")
    )
    return encoded.select("*", piece_ends.alias("piece", "end")).select(
        "key.*", "piece", start.alias("start"), length.alias("length"), ids.alias("ids")
    )


def estimate_num_packers(docs: DataFrame) -> int:
    """Estimate how many parallel packers keep tasks short while giving each enough documents to pack well."""
    return max(1, math.ceil(docs.count() / DOCUMENTS_PER_PACKER))


def pack_pieces(
    pieces: DataFrame,
    lanes: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column, preserving all other columns.

    Pieces are partitioned across ``lanes`` packers and sorted by row hash, so task retries are deterministic
    and sources are mixed regardless of input order. Ties between best-fit bins go to the most recently used
    one. Empty input produces empty output.
    """
    if open_bins < 1:
        raise ValueError("at least one bin must stay open")
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Batches) -> Batches:
        packer = BestFitPacker(capacity, open_bins)
        base_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            sequence_ids = pa.array(
                [base_id + bin_id for bin_id, _ in placements], pa.int64()
            )
            offsets = pa.array([offset for _, offset in placements], pa.int64())
            yield batch.append_column("sequence_id", sequence_ids).append_column(
                "offset", offsets
            )

    row_hash = xxhash64(*pieces.columns)
    partitioned = pieces.repartition(lanes, row_hash).sortWithinPartitions(
        row_hash, *pieces.columns
    )
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    return map_batches(
        partitioned, pack_partition, StructType([*pieces.schema, *placement_fields])
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` and piece start offsets (``boundaries``)."""
    sorted_pieces = array_sort(collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("boundaries"),
    )


def _build_span_encoder(definition: str) -> SpanCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenize_word = tokenizer.model.tokenize

    def encode(span: str) -> bytes:
        if word := as_pre_token(span):
            ids = [token.id for token in tokenize_word(word)]
        else:
            ids = tokenizer.encode(span, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return SpanCache(lambda spans: map(encode, spans))


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
