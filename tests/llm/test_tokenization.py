"""Tests that splitting, caching and BPE merging produce the same token IDs as the reference libraries."""

import base64
import json
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    library_ids,
    generate_text,
)
from tillbook.llm import byte_bpe
from tillbook.llm.batches import slice_by_bytes
from tillbook.llm.boundaries import SplitBoundaries
from tillbook.llm.hashing import IntegerHashTable
from tillbook.llm.settings import CODEC_RANKS, COUNTING_TOKENIZER, TRAINING_TOKENIZER
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.tokenization import (
    IdFormat,
    JsonEncoder,
    load_encoder,
    resolve_vocabulary_path,
)
from tillbook.llm.word_memo import WordCache

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = (
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        ".",
        ",",
        "'",
        "s",
        "'re",
        "the",
        "A",
        "7",
        "<",
        "é",
        "Σ",
    ),
    *(" ", "\u0085", " ", "　", "́", "▁", "\x1c", "語", "🙂"),
    *("<|endoftext|>", "<s>", "İ", "!", "*", " a", " Ab"),
)
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


@cache
def ours_and_theirs(name):
    path = resolve_vocabulary_path(name)
    if name == CODEC_RANKS:
        lines = map(bytes.split, path.read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        reference_tokenizer = tiktoken.Encoding(
            name,
            pat_str=byte_bpe.SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return byte_bpe.ByteBpe.load(name), reference_tokenizer.encode_ordinary
    if name == SENTENCEPIECE_MODEL:
        return (
            load_encoder(name),
            sentencepiece.SentencePieceProcessor(str(path)).encode,
        )
    return load_encoder(name), partial(library_ids, name)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER, SENTENCEPIECE_MODEL, CODEC_RANKS]
)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_token_ids_match_reference_encoding_of_unsplit_text(name, texts):
    encoder, reference_encode = ours_and_theirs(name)
    expected = [reference_encode(text) for text in texts]
    assert encoder.boundaries.separators
    assert IdFormat.LIST.column(*encoder.ids(pa.array(texts))).to_pylist() == expected
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_splitting_is_disabled_when_normalizer_joins_words():
    config = json.loads(resolve_vocabulary_path(COUNTING_TOKENIZER).read_bytes())
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": " "},
        "content": "",
    }
    assert JsonEncoder(json.dumps(config).encode()).boundaries == SplitBoundaries()


def test_added_token_is_not_split():
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_vocabulary_path(COUNTING_TOKENIZER))
    )
    reference_tokenizer.add_tokens(["two words"])
    token_ids, _ = JsonEncoder(reference_tokenizer.to_str().encode()).ids(
        pa.array(["just two words here"])
    )
    assert token_ids.tolist() == reference_tokenizer.encode("just two words here").ids


@settings(deadline=None, derandomize=True)
@given(st.lists(st.sets(st.text("abc", min_size=1, max_size=30), max_size=6)))
def test_word_cache_is_correct_under_collisions_and_eviction(batches):
    def encode(words):
        return pc.ascii_upper(words).cast(pa.binary())

    word_cache = WordCache(entries=5)
    for words in (pa.array(list(batch), pa.string()) for batch in batches * 2):
        assert word_cache.ids_of(words, encode) == encode(words)


def test_batches_are_balanced_by_bytes_and_long_texts_are_split():
    texts = pa.array(["x" * size for size in (3000, 3000, 3000, 50_000, 0, 0)])
    assert [batch_slice.stop for batch_slice in slice_by_bytes(texts, 9000)] == [
        2,
        3,
        4,
        6,
    ]
    chunks, offsets = SplitBoundaries(b" ").split(
        pa.array(["stays whole", generate_text(1, 2000)]), spacing=500
    )
    assert offsets[1] == 1 and "".join(chunks.to_pylist()[1:]) == generate_text(1, 2000)
    assert max(map(len, chunks.to_pylist())) < 550


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, SENTENCEPIECE_MODEL])
def test_token_counts_are_independent_of_batch_size(spark, name):
    reference_encode = ours_and_theirs(name)[1]
    documents = [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected = [
        (doc_id, len(text.encode()), len(reference_encode(text)))
        for doc_id, text in documents
    ]
    for batch_bytes in (2048, 1 << 20):
        assert_same_rows(
            count_tokens(
                create_documents_df(spark, EDGE_CASE_DOCUMENTS), name, batch_bytes
            ),
            expected,
        )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    expected = (1, 4, len(library_ids(COUNTING_TOKENIZER, "a�")))
    assert count_tokens(invalid_utf8_df, COUNTING_TOKENIZER).first() == expected


def test_byte_bpe_matches_reference_and_round_trips(spark):
    reference_encode = ours_and_theirs(CODEC_RANKS)[1]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), CODEC_RANKS
    )
    decoded_df = encoded_df.withColumn(
        "decoded", byte_bpe.decode(F.col("token_ids"), CODEC_RANKS)
    )
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(decoded_df, expected)


def test_byte_bpe_matches_reference_across_unicode():
    codec, reference_encode = ours_and_theirs(CODEC_RANKS)
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    # The apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    texts = [f"a{chr(code_point)}'s" for code_point in code_points]
    actual = IdFormat.LIST.column(*codec.ids(pa.array(texts))).to_pylist()
    assert [
        text
        for text, token_ids in zip(texts, actual)
        if token_ids != reference_encode(text)
    ] == []


def test_heap_and_matrix_bpe_implementations_match(monkeypatch):
    codec = ours_and_theirs(CODEC_RANKS)[0]
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "a" * 37,
        generate_text(5).replace(" ", ""),
    ]
    results = []
    for max_width in (0, 10_000):
        monkeypatch.setattr(byte_bpe, "WIDEST_MATRIX", max_width)
        results.append(codec.encode_each(texts))
    assert results[0] == results[1]


def test_decode_raises_on_unknown_token_id():
    with pytest.raises(IndexError):
        ours_and_theirs(CODEC_RANKS)[0].decode(pa.array([[1, 60_000]]))


def test_empty_input_returns_no_counts_or_token_ids(spark):
    empty_df = create_documents_df(spark, [])
    assert count_tokens(empty_df, COUNTING_TOKENIZER).collect() == []
    assert byte_bpe.encode(empty_df, CODEC_RANKS).collect() == []


@settings(deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 2**63 - 1), st.integers(0, 9)),
    st.lists(st.integers(0, 50)),
)
def test_integer_hash_table_matches_dict_lookup(mapping, extra_keys):
    keys, values = (
        np.array(list(items), np.int64) for items in (mapping, mapping.values())
    )
    lookup_keys = [*mapping, *extra_keys]
    actual = IntegerHashTable(keys, values, default=-7)[np.array(lookup_keys, np.int64)]
    assert actual.tolist() == [mapping.get(key, -7) for key in lookup_keys]
