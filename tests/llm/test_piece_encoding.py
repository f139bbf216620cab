from __future__ import annotations

import tracemalloc
from collections import Counter
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from paysieve.llm import queries, word_cache
from paysieve.llm.piece_encoding import (
    find_best_state_path,
    decode_pieces,
    encode_pieces,
    max_plus,
    transfer_matrix,
)
from paysieve.llm.piece_lattice import Vocabulary
from paysieve.llm.tables import read_tokenizer_file
from paysieve.session import create_small_dataframe
from tests.llm import corpus

# Appending this protobuf field to a model file makes its pieces and scores load as a unigram model.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"
CHUNKING_EDGE_CASES = [
    corpus.generate_text(1, 80),
    corpus.generate_text(2, 80, "fr").replace(" ", ""),
    "a" * 301,
    "x" + " " * 130 + "y" + "=" * 99,
    "梦😀𝔘\0" * 40,
    "internationalization responsibilities " * 9,
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def vocabulary(model) -> Vocabulary:
    return Vocabulary(model)


@settings(max_examples=150)
@given(st.lists(st.text() | st.text(" \n\r▁aeint=<s>é"), min_size=1, max_size=4))
def test_lattice_encode_and_decode_match_sentencepiece(vocabulary, library, texts):
    ids = vocabulary.encode([vocabulary.normalise(text) for text in texts])
    assert ids.to_pylist() == library.encode(texts)
    assert vocabulary.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("count", range(1, 8))
def test_best_state_path_matches_brute_force(count):
    rng = np.random.default_rng(count)
    sizes = [1, *[3] * (count - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(matrix[a, b] for matrix, a, b in zip(matrices, states, states[1:]))

    best_path = max(product(*map(range, sizes)), key=score_path)
    assert tuple(find_best_state_path(matrices)) == best_path
    assert reduce(max_plus, matrices).item() == pytest.approx(score_path(best_path))


@pytest.mark.parametrize("chunk_characters", [16, 75])
def test_chunked_encoding_matches_full_text_encoding(
    strained, model, library, chunk_characters
):
    texts = [*CHUNKING_EDGE_CASES, *CHUNKING_EDGE_CASES[:1], "short", None]
    docs = corpus.documents(strained, enumerate(texts))
    rows = corpus.collect_and_check_passthrough(
        encode_pieces(docs, model, chunk_characters=chunk_characters)
    )
    assert len(rows) == len(texts)
    assert all(
        r["ids"] == library.encode(r["text"] or "") and r["round_trip"] for r in rows
    )


def test_transfer_matrix_memory_is_bounded_for_long_whitespace_run(vocabulary):
    tracemalloc.start()
    matrix, _ = transfer_matrix(vocabulary, " " * 16, " " * 2000, " " * 16)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(matrix) > 100 and peak_bytes < 20_000_000


def test_unigram_encoding_selects_highest_scoring_path(spark, model, library):
    texts = [
        f"the{corpus.generate_text(seed, 60).replace(' ', '')} of the"
        for seed in range(4)
    ]
    docs = corpus.documents(spark, enumerate(texts))
    scores = {library.id_to_piece(i): library.get_score(i) for i in range(len(library))}

    for row in encode_pieces(
        docs, model + UNIGRAM_MODEL_TYPE_PROTO, chunk_characters=20
    ).collect():
        text, best_scores = library.normalize(row.text), [0.0]
        for end in range(1, len(text) + 1):
            best_scores.append(
                max(
                    best_scores[start] + scores.get(text[start:end], -np.inf)
                    for start in range(end)
                )
            )
        assert sum(library.get_score(row.ids)) == best_scores[-1]
        assert row.round_trip and row.ids != library.encode(row.text)


def test_encodes_edge_case_and_sample_documents(spark, tmp_path, sample_dir, library):
    rows = [*corpus.edge_case_documents(), (7, "a word mark: ▁")]
    rows += corpus.sample_rows(sample_dir, "documents", "doc_id", "text")
    result = queries.piece_ids(
        spark, corpus.write_tables(tmp_path, documents=rows)
    ).collect()

    texts = [(row[0], row[1] or "") for row in rows]
    expected = Counter(
        (i, tuple(library.encode(text)), "▁" not in text) for i, text in texts
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), row.round_trip) for row in result)
        == expected
    )


def test_decode_handles_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    sequences = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, 10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded = decode_pieces(
        create_small_dataframe(spark, [(ids,) for ids in sequences], "ids array<int>"),
        model,
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "word",
        "word ⁇  ⁇ ",
        "�",
    ]


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHE_BYTES", 60)
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [[len(word)] for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = word_cache.WordCache(encode_as_lengths)
    assert cache.encode(pa.array([["a", "bb", "a"], []])).to_pylist() == [[1, 2, 1], []]
    assert cache.encode(pa.array([["c" * 50, "bb"]])).to_pylist() == [[50, 2]]
    assert cache.encode(pa.array([["bb"]])).to_pylist() == [[2]]
    assert cache_misses == ["a", "bb", "c" * 50, "bb"]


def test_empty_input(spark, tmp_path):
    assert (
        queries.piece_ids(spark, corpus.write_tables(tmp_path, documents=[])).collect()
        == []
    )
