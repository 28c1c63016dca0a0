"""Corpus jobs configured with their production settings.

Each job takes a SparkSession and a directory containing ``documents.parquet``, ``labels.parquet``
and ``pages.parquet``, processes full tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import byte_bpe
from tillbook.llm.jaccard_join import JaccardJoin
from tillbook.llm.language_id import LanguageModel
from tillbook.llm.packing import pack
from tillbook.llm.settings import (
    CODEC_RANKS,
    CONTEXT_TOKENS,
    COUNTING_TOKENIZER,
    FILE_END_ID,
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    TRAINING_TOKENIZER,
)
from tillbook.llm.stages import (
    fit_classifier,
    fit_rules,
    is_held_out,
    read_table,
    build_training_pieces,
)
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenization import IdFormat
from tillbook.llm.warc import parse_page_id, read_warc, write_warc
from tillbook.session import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_classifier(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``CONTEXT_TOKENS``."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    folder = folder or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    declared_bytes = F.col("http_fields")["content-length"].cast("long")
    return read_warc(spark, folder).select(
        parse_page_id("record_id").alias("page_id"),
        _measured_or_declared(F.length("payload"), declared_bytes).alias(
            "payload_bytes"
        ),
        _measured_or_declared(F.sha1("payload"), F.col("payload_sha1")).alias(
            "payload_digest"
        ),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    token_ids = F.col("token_ids")
    return byte_bpe.encode(docs, CODEC_RANKS, form=IdFormat.BYTES).select(
        "doc_id",
        F.expr("length(token_ids) div 4 AS n_tokens"),
        F.sha2(token_ids, 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(token_ids, CODEC_RANKS), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return each piece's position and checksum."""
    pieces = build_training_pieces(read_table(spark, data_dir, "documents"))
    return pack(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's metrics and check the base rules and similarity to good documents."""
    docs = read_table(spark, data_dir, "documents")
    return fit_rules(spark, docs, data_dir).judge(docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).groups()


def stored_tokens(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids to seekable files, read them back and return offsets, counts and checksums."""
    folder = folder or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, folder, TRAINING_TOKENIZER, FILE_END_ID)
    return read_token_files(spark, folder, form=IdFormat.BYTES).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) div 4 AS n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def _measured_or_declared(measured: Column, declared: Column) -> Column:
    """Use the measured value for responses and the header value for revisits (no payload)."""
    return F.when(F.col("record_type") == "response", measured).otherwise(declared)
