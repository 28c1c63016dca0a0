"""End-to-end pipeline tests on synthetic documents with injected junk and duplicates."""

import hashlib
import zlib
from random import Random

import numpy as np
import pytest

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import create_documents_df, library_ids, generate_text
from tests.made_up_feeds import frame
from tillbook.llm import jobs
from tillbook.llm.settings import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tillbook.llm.stages import fit_rules, keep_by_classifier, keep_by_rules, read_table
from tillbook.session import materialize

CLEAN_DOCS = [
    *[(doc_id, generate_text(doc_id)) for doc_id in range(50)],
    (None, generate_text(50, 9000)),
]
JUNK_DOCS = [
    (doc_id, generate_text(doc_id).upper().replace(" ", "!! "))
    for doc_id in range(100, 130)
]
LABELS = [
    *[(doc_id, 1) for doc_id in range(30)],
    *[(doc_id, 0) for doc_id in range(100, 120)],
]


def write_tables(spark, data_dir, docs, labels):
    create_documents_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_each_stage_removes_expected_documents(spark, tmp_path):
    empty = [(200, None), (201, "")]
    repetitive = [(202, f"{generate_text(60)} {generate_text(60, 30)}")]
    duplicates = [
        CLEAN_DOCS[3],
        (203, generate_text(4)),
        (204, generate_text(5) + " One more line."),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + JUNK_DOCS + empty + repetitive + duplicates,
        LABELS,
    )

    docs = read_table(spark, data_dir, "documents")
    *filters, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), remaining in zip(
        filters, (repetitive + duplicates, duplicates, []), strict=True
    ):
        docs = materialize(stage(spark, docs, data_dir))
        assert_same_rows(docs, create_documents_df(spark, CLEAN_DOCS + remaining))
    pieces = sorted(
        packing_stage(spark, docs, data_dir).collect(), key=lambda piece: piece.start
    )
    for doc_id, text in CLEAN_DOCS:
        token_bytes = b"".join(
            piece.token_ids for piece in pieces if piece.doc_id == doc_id
        )
        assert np.frombuffer(token_bytes, "<u4").tolist() == library_ids(
            TRAINING_TOKENIZER, text
        ) + [1]
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)


def test_rules_are_fitted_on_unfiltered_corpus(spark, tmp_path):
    def generate_spam(seed, num_words):
        # Synthetic spam for this test.
        spam_words = (
            "win",
            "cash",
            "bonus",
            "jackpot",
            "free",
            "now",
            "click",
            "prize",
        )
        return " ".join(Random(seed).choices(spam_words, k=num_words))

    spam = [
        (doc_id + 200, f"{text} {text} {generate_spam(doc_id, 60)}")
        for doc_id, text in JUNK_DOCS
    ]
    partial_spam = [(400, f"{generate_text(70, 40)} {generate_spam(0, 40)}")]
    data_dir = write_tables(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + spam + partial_spam, LABELS
    )

    docs = read_table(spark, data_dir, "documents")
    filtered_df = materialize(keep_by_classifier(spark, docs, data_dir))
    assert_same_rows(filtered_df, create_documents_df(spark, CLEAN_DOCS + partial_spam))
    assert (
        fit_rules(spark, docs, data_dir)
        .judge(filtered_df)
        .filter("base_failed")
        .isEmpty()
    )
    assert_same_rows(
        keep_by_rules(spark, filtered_df, data_dir),
        create_documents_df(spark, CLEAN_DOCS),
    )


@pytest.mark.parametrize(
    "docs", [[], CLEAN_DOCS[:2]], ids=["no documents", "no labels"]
)
def test_pipeline_runs_without_training_data(spark, tmp_path, docs):
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, []))
    assert sorted(piece.doc_id for piece in pieces.collect()) == [
        doc_id for doc_id, _ in docs
    ]


def test_token_jobs_match_reference_libraries(spark, small_sample):
    texts = dict(
        read_table(spark, small_sample, "documents").select("doc_id", "text").collect()
    )
    counts = []
    digests = []
    pieces = []
    stored = []
    start = 0
    for doc_id, text in sorted(texts.items()):
        count = len(library_ids(COUNTING_TOKENIZER, text))
        token_ids = library_ids(TRAINING_TOKENIZER, text)
        counts.append((doc_id, len(text.encode()), count, count > 512))
        digests.append((doc_id, hashlib.sha256(text.encode()).hexdigest()))
        for offset in range(0, len(token_ids) + 1, 4096):
            piece = [*token_ids, 1][offset : offset + 4096]
            pieces.append((doc_id, offset // 4096, offset, len(piece), checksum(piece)))
        stored.append((doc_id, start, len(token_ids) + 1, checksum([*token_ids, 2])))
        start += len(token_ids) + 1

    assert_same_rows(jobs.token_counts(spark, small_sample), counts)
    decoded = jobs.byte_pair_digests(spark, small_sample).select(
        "doc_id", "decoded_sha256"
    )
    assert_same_rows(decoded, digests)
    assert_same_rows(
        jobs.packed_pieces(spark, small_sample).drop("sequence_id", "offset"), pieces
    )
    assert_same_rows(jobs.stored_tokens(spark, small_sample), stored)
