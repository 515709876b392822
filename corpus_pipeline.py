"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. Stages fit any models they need on ``docs``, so each can also run independently.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import crc32, row_number, struct

from holdshort.llm import jaccard, language, mixing, packing, quality
from holdshort.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from holdshort.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with a low language score."""
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, incompressible, or far more repetitive than others of similar length."""
    evaluated_df = quality.evaluate_quality(
        docs.select("text", struct("*").alias("row")),
        quality.fit_compression_bands(docs),
    )
    return evaluated_df.filter("kept").select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ``doc_id``."""
    return mixing.mix_corpus(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack every piece into a 2048-token sequence.

    ``copy`` numbers the duplicates of a piece, which also spreads them across the stream.
    """
    pieces_df = (
        packing.tokenize_and_split(docs)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    copy_index = (
        row_number().over(
            Window.partitionBy("doc_id", "piece", "ids_crc32").orderBy("length")
        )
        - 1
    )
    return packing.pack_pieces(
        pieces_df.withColumn("copy", copy_index), packing.estimate_num_packers(docs)
    ).select(*pieces_df.columns, "sequence_id", "offset", "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_prose),
    ("jaccard_join", keep_one_per_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
