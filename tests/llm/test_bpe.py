import base64
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterfold.llm import bpe, queries, token_cache
from rosterfold.llm.perfect_hash import PerfectHash
from tests.build import df_from_tuples
from tests.compare import rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(token_cache.tokenizer_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(token_cache.tokenizer_file(queries.BYTE_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("count", [1, 2, 3, 17, 5000])
def test_perfect_hash_finds_all_keys_without_false_positives(count):
    keys = [b"key%d" % i for i in range(count)]
    table = PerfectHash(pa.array(keys))
    assert table.find(pa.array(keys)).tolist() == list(range(count))
    assert set(table.find(pa.array([b"", *(key + b"\0" for key in keys)]))) == {-1}


def test_encoder_matches_tiktoken(vocabulary, expected_ids):
    encoder = bpe.Encoder(vocabulary)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.text() | st.text(" \n\t\u00a0\u2003'stlrea1.é"), min_size=1))
    def check_encoding(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(expected_ids, texts)
        )

    check_encoding()


def test_full_cache_matches_uncached_encoding(vocabulary):
    cache = token_cache.TokenCache(capacity=40)
    rng = random.Random(1)
    for _ in range(30):
        words = pa.array(
            [*corpus.random_words(rng, 12, vocabulary=100), ""], pa.binary()
        )
        assert cache.encode(words, vocabulary.encode) == vocabulary.encode(words)


def test_exact_vocabulary_match_is_used_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"aa": 257}
    encoded = bpe.Vocabulary(ranks).encode(pa.array([b"abc", b"abcd", b"aaa"]))
    assert encoded.to_pylist() == [[256], [97, 98, 99, 100], [257, 97]]


def test_round_trips_edge_case_and_long_texts(spark, vocabulary, expected_ids):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "ab" * 20_000,
        " " * 9_000,
        "some words, " * 300_000,
        "a",
        "a",
    ]
    input_df = corpus.make_documents(spark, texts, [None] * len(texts))
    encoded_df = bpe.encode(corpus.with_clashing_columns(input_df), vocabulary)
    result = rows(bpe.decode(encoded_df, vocabulary))
    assert len(result) == len(texts)
    for row in result:
        assert row["token_ids"] == expected_ids(row["text"])
        assert row["decoded"] == (row["text"] or "").encode()
    corpus.assert_keeps_clashing_columns(result, {"token_ids"})
    assert (
        rows(bpe.round_trip(corpus.with_clashing_columns(input_df), vocabulary))
        == result
    )


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    input_rows = [([0, 1],), (None,), ([0, None],), ([-1],), ([10**6, 0],), ([],)]
    decoded_df = bpe.decode(
        df_from_tuples(spark, "token_ids array<int>", input_rows), vocabulary
    )
    assert [row["decoded"] for row in rows(decoded_df)] == [
        b'!"',
        None,
        None,
        None,
        None,
        b"",
    ]


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, data_dir, expected_ids
):
    documents_df = queries.read_table(spark, data_dir, "documents")
    texts_by_id = dict(documents_df.select("doc_id", "text").collect())
    result = rows(queries.bpe_round_trip(spark, data_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(texts_by_id)
    for row in result:
        text = texts_by_id[row["doc_id"]]
        ids = expected_ids(text)
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
