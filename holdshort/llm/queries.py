"""Queries that run the corpus operators with production settings on the tables in a data directory.

Each query returns auditable digests and decisions instead of the texts, ids or files the operator produces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length

from holdshort.llm import (
    extraction,
    jaccard,
    language,
    mixing,
    packing,
    quality,
    sharding,
    token_counts,
    warc,
)
from holdshort.llm.columns import text_or_empty
from holdshort.llm.neighbours import ProjectionIndex
from holdshort.sources.datasets import resolve_table_path
from holdshort.workspace import allocate_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 8
TOKEN_LIMIT = 1024
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NEAR_DUPLICATE_SIMILARITY = jaccard.SimilarityConfig(n=4, threshold=0.85)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from a data directory."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = (
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces, packing.estimate_num_packers(docs))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extraction.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_shared_lines",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and quality result, using compression bands fitted to the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = quality.evaluate_quality(docs, quality.fit_compression_bands(docs))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight equal shards, and its shard after adding a ninth."""
    encoded = text_or_empty("text").cast("binary")
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(encoded).cast("long") + 1).alias("size"),
        crc32(encoded).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(digests, [1] * NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard", sharding.shard_of(col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    planned = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out.eqNullSafe(True)
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact token count and the number of characters that fit within 1024 tokens."""
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), TOKEN_LIMIT
    )
    n_bytes = octet_length(text_or_empty("text")).cast("long")
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
        "fit_chars",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return ProjectionIndex(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.similarity_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def copy_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups from :func:`copy_groups`, with each document's number of direct near-duplicate links."""
    return jaccard.similarity_groups(
        read_corpus_table(spark, data_dir, "documents"),
        NEAR_DUPLICATE_SIMILARITY,
        count_links=True,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, with revisit records for duplicate payloads, and return the records read back."""
    pages = read_corpus_table(spark, data_dir, "pages")
    archive_dir = allocate_scratch_path(spark, "archives")
    warc.archive_pages(pages, archive_dir)
    id_field = warc.PAGE_ID_FIELD.lower()
    id_type = pages.schema["page_id"].dataType
    return warc.resolve_revisits(warc.read_chunks(spark, archive_dir)).select(
        col("fields")[id_field].cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        col("fields")["warc-type"].alias("record_type"),
        col("original_fields")[id_field].cast(id_type).alias("refers_to"),
    )
