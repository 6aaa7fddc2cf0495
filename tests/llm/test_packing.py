import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterfold.llm import packing, packing_plan, queries
from rosterfold.llm.token_cache import tokenizer_file
from rosterfold.llm.word_tokenizer import WordTokenizer
from tests.compare import assert_same_rows, rows
from tests.llm import corpus


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def id_bytes(path):
    tokenizer = Tokenizer.from_file(path)

    def encode(text: str | None) -> bytes:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, queries.END_ID], "<u4").tobytes()

    return encode


def check_contiguous_totals(
    pieces: list[dict], group_col: str, offset_col: str
) -> dict[int, int]:
    totals = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == totals[piece[group_col]] and piece["length"] > 0
        totals[piece[group_col]] += piece["length"]
    return totals


def assert_tightly_packed(pieces: list[dict], window: int) -> None:
    lengths = check_contiguous_totals(pieces, "sequence_id", "offset")
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    assert all(
        lengths[sequence_id] >= 0.99 * window for sequence_id in range(len(lengths) - 1)
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_tokenizer_matches_reference_tokenizer(name):
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    cached = WordTokenizer(definition)
    reference = Tokenizer.from_str(definition)

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(st.text() | st.text(" \n\x0b\u00a0\u0301'staAΣ1."), min_size=1))
    def assert_same_token_ids(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert cached.encode(pa.array(texts)).to_pylist() == expected

    assert_same_token_ids()


def test_integer_partitions_respect_max_parts():
    partitions = list(packing_plan.integer_partitions(6, 3, 6))
    assert partitions == [(6,), (5, 1), (4, 2), (4, 1, 1), (3, 3), (3, 2, 1), (2, 2, 2)]


@pytest.mark.parametrize("shape", [(30, 8), (8, 30), (20, 20)])
def test_nnls_solution_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(16)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    solution = packing_plan.solve_nnls(matrix, target)
    gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-7
        and abs(gradient @ solution) < 1e-7
    )


def test_nnls_packs_most_of_large_corpus_with_small_plan():
    lengths = np.random.default_rng(17).lognormal(6.5, 1, 10**6).astype(int) % 4096 + 1
    histogram = np.bincount(lengths, minlength=4097) * 30_000
    runs = packing_plan.plan_runs(histogram, max_padding=40)
    assigned_counts = np.zeros_like(histogram)
    tokens_by_method = Counter()
    for run in runs:
        assert run.first == assigned_counts[run.length]
        assigned_counts[run.length] += run.pieces
        tokens_by_method[run.method] += run.pieces * run.length
    assert (assigned_counts == histogram).all() and len(runs) < 50_000
    assert tokens_by_method[packing_plan.SOLVED] > 0.8 * tokens_by_method.total()
    assert tokens_by_method[packing_plan.END_TO_END] < 0.05 * tokens_by_method.total()


@pytest.mark.parametrize("window", [1, 50, 4096])
def test_packs_each_token_once_and_fills_sequences(spark, path, id_bytes, window):
    # No two of the repeated texts fit in one sequence, so they must be split to avoid padding.
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a " * (3 * window - 1),
        *["b " * (window * 3 // 5)] * 30,
    ]
    texts.append("so long, " * 50 * window)
    input_df = corpus.with_clashing_columns(corpus.make_documents(spark, texts))
    packed_df = packing.pack(
        packing.split_into_pieces(input_df, path, queries.END_ID, window), window
    )
    pieces = rows(packed_df.sort("doc_id", "start"))
    assert_tightly_packed(pieces, window)
    tokens_by_doc = check_contiguous_totals(pieces, "doc_id", "start")
    assert all(
        piece["doc_tokens"] == tokens_by_doc[piece["doc_id"]] for piece in pieces
    )
    for doc_id, text in enumerate(texts):
        assert b"".join(p["ids"] for p in pieces if p["doc_id"] == doc_id) == id_bytes(
            text
        )

    pieces.sort(key=lambda piece: piece["offset"])
    for sequence in rows(packing.assemble_sequences(packed_df, window)):
        seq_pieces = [
            piece for piece in pieces if piece["sequence_id"] == sequence["sequence_id"]
        ]
        assert sequence["ids"] == b"".join(piece["ids"] for piece in seq_pieces).ljust(
            4 * window, b"\0"
        )
        assert sequence["lengths"] == [piece["length"] for piece in seq_pieces]


def test_packing_is_deterministic_with_null_ids_and_duplicate_rows(
    spark, path, configure
):
    input_df = corpus.make_documents(
        spark, ["a b", "c d", "a b", "a b", None], [None, None, 1, 1, 2]
    )
    pieces_df = packing.split_into_pieces(input_df, path, queries.END_ID, 4)
    baseline = rows(packing.pack(pieces_df, 4))
    assert sum(piece["length"] for piece in baseline) == 13
    assert_tightly_packed(baseline, 4)
    configure({"spark.sql.shuffle.partitions": 2})
    assert_same_rows(rows(packing.pack(pieces_df.repartition(2), 4)), baseline)


def test_packed_sequences_query_checksums_every_piece(spark, data_dir, id_bytes):
    documents_df = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    ids = {doc_id: id_bytes(text) for doc_id, text in documents_df.collect()}
    pieces = rows(queries.packed_sequences(spark, data_dir))
    assert_tightly_packed(pieces, queries.SEQUENCE_TOKENS)
    assert check_contiguous_totals(pieces, "doc_id", "start") == {
        key: len(ids[key]) // 4 for key in ids
    }
    for piece in pieces:
        piece_bytes = ids[piece["doc_id"]][4 * piece["start"] :][: 4 * piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(piece_bytes)
