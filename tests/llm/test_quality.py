"""Tests that both quality filters keep synthetic prose, reject junk and match their formulas."""

import math
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)
from tests.made_up_feeds import frame
from tillbook.llm import jobs
from tillbook.llm.definitions import BASE_RULES_SQL
from tillbook.llm.quality_classifier import QualityClassifier
from tillbook.llm.quality_rules import QualityRules
from tillbook.llm.stages import is_held_out, read_table
from tillbook.llm.term_vectors import compute_term_vectors
from tillbook.session import materialize


def generate_junk_text(seed):
    return "$$$ ".join(generate_text(seed).split())


GOOD_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 160)]
BAD_DOCS = [(doc_id, generate_junk_text(doc_id)) for doc_id in range(200, 240)]
LABELS = [
    *[(doc_id, 1) for doc_id, _ in GOOD_DOCS],
    *[(doc_id, 0) for doc_id, _ in BAD_DOCS],
]


def fit_classifier(spark, docs, labels, **options):
    labels_df = frame(spark, "doc_id long, quality int", labels)
    return QualityClassifier.fit(create_documents_df(spark, docs), labels_df, **options)


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_score_matches_brute_force_knn(spark):
    model = fit_classifier(
        spark, GOOD_DOCS + BAD_DOCS, [(doc_id, doc_id % 2) for doc_id, _ in LABELS]
    )
    texts = [generate_text(1), generate_junk_text(2), "one", GOOD_DOCS[0][1]]
    for text, score in zip(texts, model.score_batch(pa.array(texts)).to_pylist()):
        vector = compute_term_vectors(pa.array([text]))[0] @ model.projection
        cosines = [
            example @ vector / np.linalg.norm(vector) for example in model.examples
        ]
        nearest = sorted(zip(cosines, model.labels))[-model.neighbours :]
        weights = [1 / (1.01 - cosine) for cosine, _ in nearest]
        expected = np.average([label for _, label in nearest], weights=weights)
        assert score == pytest.approx(expected, abs=1e-6)


def test_knn_includes_ties_and_ignores_invalid_labels(spark):
    docs = [
        *[(doc_id, generate_text(1)) for doc_id in range(12)],
        (0, generate_text(1)),
        (12, None),
    ]
    labels = [(0, 0), (0, 1), (1, 0), *[(doc_id, 1) for doc_id in range(2, 10)]]
    labels += [(10, None), (11, 5), (12, 0), (99, 0), (None, 0)]
    model = fit_classifier(spark, docs, labels, neighbours=3)
    assert model.score_batch(pa.array([generate_text(1)])).to_pylist() == [0.85]


def test_subsampled_classifier_detects_junk_and_handles_edge_cases(spark):
    model = fit_classifier(spark, GOOD_DOCS + BAD_DOCS, LABELS, max_examples=40)
    docs = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (9, generate_junk_text(9))]
    )
    scored = docs.select("text", model.score()).collect()
    assert len(model.labels) == 40 and len(scored) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(0 <= score <= bool(words_of(text)) for text, score in scored)
    assert (dict(scored)[generate_text(1)], dict(scored)[generate_junk_text(9)]) == (
        1,
        0,
    )


def test_classifier_without_examples_accepts_all_non_blank_texts(spark):
    model = fit_classifier(spark, [], [])
    assert model.score_batch(pa.array(["", " ", "word"])).to_pylist() == [0, 0, 1]
    assert create_documents_df(spark, []).select(model.score()).collect() == []


def test_term_vectors_are_independent_of_batching():
    texts = [
        text or ""
        for text in (*EDGE_CASE_TEXTS, generate_text(1), generate_text(1), "")
    ]
    unbatched = np.vstack([compute_term_vectors(pa.array([text])) for text in texts])
    assert (compute_term_vectors(pa.array(texts)) == unbatched).all()


def test_predicts_holdout_labels_without_leakage(spark, medium_sample, tmp_path):
    labels = read_table(spark, medium_sample, "labels")
    scores = materialize(jobs.quality_scores(spark, medium_sample))
    holdout_df = scores.filter("held_out").join(labels, "doc_id")
    recalls = (
        holdout_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert min(dict(recalls).values()) >= 0.9

    read_table(spark, medium_sample, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.filter(~is_held_out()).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def reference_base_metrics(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_base_rules_at_boundary_values(spark):
    def build_repetitive_text(num_filler_words):
        return " ".join(["a b c d e", *map(str, range(num_filler_words)), "a b c d e"])

    texts = [
        build_repetitive_text(39),
        build_repetitive_text(40),
        "x " * 5,
        "x " * 6,
        "a\n \n \na\r\na\n#<|",
    ]
    texts += [" ".join("abcdefghij"[:size]) for size in (9, 10)]
    rows = [*EDGE_CASE_DOCUMENTS, *enumerate(texts)]
    empty_df = create_documents_df(spark, [])
    result_df = QualityRules.fit(empty_df, empty_df, bucket_bits=4).judge(
        create_documents_df(spark, rows)
    )
    expected_metrics = [
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    ]
    assert_same_rows(result_df, [(*row, not row[-1], 0.0) for row in expected_metrics])


def test_log_ratio_matches_trusted_and_raw_ngram_counts(spark):
    def extract_ngrams(text):
        words = words_of(text)
        return [*words, *zip(words, [*words[1:], None])]

    trusted = ["a b a b c", "b c"]
    raw = ["a b a b c", "b c", "x x x a", None]
    trusted_counts, raw_counts = (
        Counter(chain(*map(extract_ngrams, corpus))) for corpus in (trusted, raw)
    )
    scale = trusted_counts.total() / raw_counts.total()
    corpora = [
        create_documents_df(spark, enumerate(corpus)) for corpus in (raw, trusted)
    ]
    for row in QualityRules.fit(*corpora, smoothing=1).judge(corpora[0]).collect():
        ngrams = extract_ngrams(raw[row.doc_id])
        nats = sum(
            math.log((trusted_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in ngrams
        )
        assert row.log_ratio == pytest.approx(nats / max(len(ngrams), 1), abs=1e-3)


def test_rules_keep_prose_and_preserve_columns_without_udf_or_shuffle(spark, capsys):
    docs = materialize(create_documents_df(spark, GOOD_DOCS + BAD_DOCS))
    filtered_df = QualityRules.fit(
        docs, create_documents_df(spark, GOOD_DOCS[:40])
    ).keep(docs)
    assert_same_rows(filtered_df, create_documents_df(spark, GOOD_DOCS))
    filtered_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_rule_results_match_sql_definition_and_labels(spark, medium_sample):
    result_df = materialize(jobs.rule_verdicts(spark, medium_sample))
    assert_matches_sql(
        result_df.drop("kept", "log_ratio"), BASE_RULES_SQL, medium_sample
    )
    labeled_df = result_df.join(read_table(spark, medium_sample, "labels"), "doc_id")
    rates_df = (
        labeled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.3


def test_rules_generalize_to_holdout_documents(spark, medium_sample):
    docs, labels = (
        read_table(spark, medium_sample, name) for name in ("documents", "labels")
    )
    trusted = docs.join(
        labels.filter(~is_held_out()).filter("quality = 1"), "doc_id", "left_semi"
    )
    holdout_df = (
        QualityRules.fit(docs, trusted)
        .judge(docs.filter(is_held_out()))
        .join(labels, "doc_id")
    )
    rates_df = (
        holdout_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
