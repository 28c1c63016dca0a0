"""Pipeline stages that turn raw documents into packed training data.

Each stage takes a Spark session, the remaining documents and the directory containing
``labels.parquet`` and the unfiltered ``documents.parquet``. Filters preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.jaccard_join import JaccardJoin
from tillbook.llm.packing import split_into_pieces, pack
from tillbook.llm.quality_classifier import QualityClassifier
from tillbook.llm.quality_rules import QualityRules
from tillbook.llm.settings import (
    FOLDS,
    HELD_OUT_FOLD,
    MIN_QUALITY,
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    TRAINING_TOKENIZER,
)
from tillbook.llm.tokenization import IdFormat
from tillbook.operators.joins import broadcast_if_small


def keep_by_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents whose nearest-neighbour quality score is at least ``MIN_QUALITY``.

    Null and empty texts are dropped. Duplicate rows and rows with null ids are scored on their
    text as usual. If no document is labelled, every text that contains words is kept.
    """
    return docs.filter(fit_classifier(spark, docs, data_dir).score() >= MIN_QUALITY)


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and resemble those labelled high quality.

    Null and empty texts are dropped. Duplicate rows and rows with null ids are evaluated on their
    text as usual. If no document is labelled high quality, only the base rules apply.

    The ratios are fitted on the unfiltered corpus in ``data_dir``. The output of an earlier filter
    is too similar to the high-quality documents to reveal which words indicate low quality.
    """
    return fit_rules(spark, read_table(spark, data_dir, "documents"), data_dir).keep(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents with a Jaccard similarity of at least 0.8 on five-word shingles.

    Each connected component keeps a single row, the one with the smallest id. Texts without words
    and rows with null ids belong to no component.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).survivors()


def pack_for_training(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document pieces with their token ids and positions in packed training sequences.

    Token ids are little-endian unsigned 32-bit integers. Every row produces at least one piece;
    for a null or empty text, that piece contains only the end token id.
    """
    packed = pack(build_training_pieces(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out evaluation fold. False for null ids."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def fit_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    labels = read_table(spark, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def fit_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityRules:
    """Fit quality rules by comparing all documents with those labelled high quality."""
    positive_ids = (
        read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    )
    reference_docs = docs.join(
        broadcast_if_small(positive_ids, positive_ids.count()), "doc_id", "left_semi"
    )
    return QualityRules.fit(docs, reference_docs)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    pieces = split_into_pieces(
        docs, TRAINING_TOKENIZER, SEQUENCE_TOKENS, SEQUENCE_END_ID, IdFormat.BYTES
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))
