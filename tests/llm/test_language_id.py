"""Tests for language identification against a reference PPM implementation and holdout data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
)
from tests.made_up_feeds import frame
from tillbook.llm import jobs, language_id
from tillbook.llm.context_tree import SYMBOL_BITS, extract_ngrams
from tillbook.llm.language_id import NGRAMS_PER_PASS, LanguageModel
from tillbook.llm.stages import read_table

OTHER_SYLLABLES = ("öz", "gry", "wä", "chen", "bü")
TRAINING = [
    *[("aa", generate_text(seed)) for seed in range(4)],
    *[("bb", generate_text(seed, syllables=OTHER_SYLLABLES)) for seed in range(4)],
    *[("aa", None), ("bb", "w"), ("cc", ""), (None, "qqq qqq")],
]


def reference_code_length(training_texts, text, order):
    counts_by_context = defaultdict(Counter)
    for data in (sample.encode() for sample in training_texts):
        for pos, byte in enumerate(data):
            for length in range(min(order, pos) + 1):
                counts_by_context[data[pos - length : pos]][byte] += 1
    bits, data = 0.0, text.encode()
    for pos, byte in enumerate(data):
        excluded = set()
        for length in range(min(order, pos), -1, -1):
            if counts := counts_by_context.get(data[pos - length : pos]):
                total = len(counts) + sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                if byte in counts:
                    break
                excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit(spark, rows, **options):
    return LanguageModel.fit(frame(spark, "lang string, text string", rows), **options)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_ppm_method_c_with_exclusion(spark, order):
    model = fit(spark, TRAINING, order=order)
    texts = [
        "",
        "\x00",
        generate_text(9),
        generate_text(9, syllables=OTHER_SYLLABLES),
        "the 東京 qq!",
    ]
    corpora = [
        [text for lang, text in TRAINING if lang == target and text]
        for target in ("aa", "bb")
    ]
    expected = [
        [reference_code_length(corpus, text, order) for corpus in corpora]
        for text in texts
    ]
    assert model.passes(NGRAMS_PER_PASS) == [["aa", "bb"]]
    actual = model.forest(["aa", "bb"]).code_lengths(pa.array(texts))
    assert actual == pytest.approx(np.array(expected))


def test_probabilities_sum_to_one_with_rare_ngrams(spark):
    tree = fit(spark, TRAINING, min_share=0.005).forest(["aa"]).trees["aa"]
    for ngram in extract_ngrams(pa.array(["the tamo ?x"]), 4)[0]:
        continuations = (ngram >> SYMBOL_BITS << SYMBOL_BITS) + np.arange(1, 257)
        assert np.exp2(-tree.bits(continuations)).sum() == pytest.approx(1)


def assert_predictions_match_reference(predictions, training, docs, order):
    languages = sorted({lang for lang, text in training if lang and text})
    corpora = [
        [text for lang, text in training if lang == target and text]
        for target in languages
    ]
    for row, (doc_id, text) in zip(sorted(predictions.collect()), docs, strict=True):
        bits = np.array(
            [reference_code_length(corpus, text, order) for corpus in corpora]
        )
        assert (row.doc_id, row.lang_pred) == (doc_id, languages[bits.argmin()])
        assert row.bits == pytest.approx(bits.min(), rel=1e-9)
        assert row.score == pytest.approx(1 / np.exp2(bits.min() - bits).sum())


def test_predictions_are_robust_to_duplicate_training_texts(spark):
    aa_rows = [("aa", "quick jumping foxes"), ("aa", generate_text(1))]
    bb_rows = [("bb", "quiet jungle boxes"), ("bb", "muffins in pink cups")]
    training = [*aa_rows, *bb_rows, *[("aa", generate_text(2, 3000))] * 2]
    docs = [
        (1, "quick jumping foxes"),
        (2, "quiet jungle boxes"),
        (3, generate_text(2, 50)),
    ]
    predictions = fit(spark, training, min_share=0.001).predict(
        create_documents_df(spark, docs)
    )
    assert [row.lang_pred for row in sorted(predictions.collect())] == [
        "aa",
        "bb",
        "aa",
    ]
    assert_predictions_match_reference(predictions, training, docs, 4)


@pytest.mark.parametrize(("order", "min_share"), [(0, 0.05), (4, 0.005), (6, 1.0)])
def test_rare_ngram_code_lengths_are_exact_across_shards(
    spark, monkeypatch, order, min_share
):
    monkeypatch.setattr(language_id, "GRAMS_PER_SHARD", 1000)
    monkeypatch.setattr(language_id, "GRAMS_PER_LANE", 100)
    docs = list(
        enumerate(
            [
                "w",
                generate_text(9),
                generate_text(9, syllables=OTHER_SYLLABLES),
                "the 東京 qq!",
            ]
        )
    )
    predictions = fit(spark, TRAINING, order=order, min_share=min_share).predict(
        create_documents_df(spark, docs)
    )
    assert_predictions_match_reference(predictions, TRAINING, docs, order)


def test_broadcast_threshold_does_not_change_predictions(spark):
    relabeled_rows = [("zz", text) for language, text in TRAINING if language == "aa"]
    model = fit(spark, TRAINING + relabeled_rows)
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    sharded_model = LanguageModel(model.counts, model.order, 0.005)
    expected = model.predict(docs).collect()
    assert_same_rows(sharded_model.predict(docs), expected)
    assert_same_rows(
        sharded_model.predict(docs.coalesce(1), grams_per_pass=10), expected
    )
    assert sharded_model.predict(create_documents_df(spark, [])).collect() == []


def test_texts_without_letters_are_undetermined_and_ties_go_to_the_first_language(
    spark,
):
    model = fit(spark, [("bb", generate_text(1)), ("aa", generate_text(1))])
    actual = (
        model.predict(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
        .drop("bits")
        .collect()
    )
    expected = [
        (
            (doc_id, "aa", 0.5)
            if any(map(str.isalpha, text or ""))
            else (doc_id, "und", 0.0)
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_multi_pass_prediction_matches_single_pass(spark):
    relabeled_rows = [("zz", text) for language, text in TRAINING if language == "aa"]
    model = fit(spark, TRAINING + relabeled_rows)
    docs = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (7, generate_text(9, syllables=OTHER_SYLLABLES))]
    )
    single_pass_rows = model.predict(docs).collect()
    assert {row.lang_pred for row in single_pass_rows} == {"aa", "bb", "und"}
    two_pass_limit = model.counts.count() - 1
    for limit, passes in (
        (1, [["aa"], ["bb"], ["zz"]]),
        (two_pass_limit, [["aa", "bb"], ["zz"]]),
    ):
        assert model.passes(limit) == passes
        assert_same_rows(model.predict(docs, limit), single_pass_rows)
    assert model.predict(create_documents_df(spark, []), two_pass_limit).collect() == []


def test_model_loaded_from_saved_counts_gives_same_predictions(spark, tmp_path):
    model = fit(spark, TRAINING)
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    model.counts.write.parquet(str(tmp_path / "counts"))
    loaded_model = LanguageModel(
        spark.read.parquet(str(tmp_path / "counts")), model.order
    )
    assert_same_rows(loaded_model.predict(docs), model.predict(docs))


def test_empty_training_set_predicts_undetermined(spark):
    model = fit(spark, [])
    assert model.predict(create_documents_df(spark, [(1, "words")])).collect() == [
        (1, "und", 0.0, None)
    ]
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_holdout_accuracy_meets_threshold(spark, medium_sample):
    holdout_df = jobs.languages(spark, medium_sample).filter("held_out")
    labeled_df = holdout_df.join(
        read_table(spark, medium_sample, "documents"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
