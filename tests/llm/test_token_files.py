from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from paysieve.errors import SourceNotFoundError
from paysieve.llm import bit_packing, queries
from paysieve.llm.tables import read_tokenizer_file
from paysieve.llm.token_files import TokenFiles, write_token_files
from tests.llm import corpus


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(tokenizer_file))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_matches_integer_reference_and_unpacks_any_range(width):
    ids = np.append(
        np.random.default_rng(width).integers(0, 1 << width, 20), (1 << width) - 1
    )
    packed = bit_packing.pack(ids, width)

    expected_int = sum(
        value << (index * width) for index, value in enumerate(ids.tolist())
    )
    assert packed == expected_int.to_bytes(-(-len(ids) * width // 8), "little")
    for start in range(len(ids)):
        for stop in range(start, len(ids) + 1):
            assert np.array_equal(
                bit_packing.unpack(packed, width, start, stop), ids[start:stop]
            )


def test_bit_widths_are_minimal_and_enforced():
    assert [bit_packing.bits_needed(n) for n in (1, 2, 32_768, 32_769)] == [
        1,
        1,
        15,
        16,
    ]
    assert bit_packing.pack(np.array([], int), 5) == b""
    with pytest.raises(ValueError):
        bit_packing.pack(np.array([32]), 5)


def test_token_files_match_tokenizer_output(strained, tmp_path, sample_dir):
    rows = corpus.edge_case_documents() + corpus.sample_rows(
        sample_dir, "documents", "doc_id", "text"
    )
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    result = sorted(
        queries.packed_token_ids(strained, data_dir).collect(), key=lambda r: r.start
    )

    sequences = reference_token_ids(queries.WORD_TOKENIZER, [row[1] for row in rows], 2)
    expected = [
        (r[0], len(ids), zlib.crc32(np.array(ids, "<u4")))
        for r, ids in zip(rows, sequences)
    ]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in result) == Counter(
        expected
    )
    assert [r.start for r in result] == [
        0,
        *accumulate(r.n_tokens for r in result[:-1]),
    ]
    doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [r.doc_id for r in result] == [None, None, *doc_ids]


def test_random_access_across_blocks_and_parts_with_17_bit_ids(strained, tmp_path):
    texts = [corpus.generate_text(seed, 4000) + "  two  spaces\n" for seed in range(24)]
    tokenizer = read_tokenizer_file("byte_bpe_50k.json").decode()
    docs = corpus.documents(strained, enumerate(texts))
    write_token_files(docs, str(tmp_path), tokenizer, end_id=70_000)

    files = TokenFiles.open(strained, str(tmp_path))
    expected_ids = [
        i
        for ids in reference_token_ids("byte_bpe_50k.json", texts, 70_000)
        for i in ids
    ]
    assert (files.bits_per_id, files.n_ids) == (17, len(expected_ids))
    boundary = files.part_starts[1]
    for start, stop in [
        (0, 10**9),
        (boundary - 3, boundary + 5),
        (40_001, 40_002),
        (9, 9),
    ]:
        assert files.read(start, stop).tolist() == expected_ids[start:stop]


def test_empty_input_and_incomplete_output_directory(spark, tmp_path):
    assert (
        queries.packed_token_ids(
            spark, corpus.write_tables(tmp_path, documents=[])
        ).count()
        == 0
    )
    with pytest.raises(SourceNotFoundError):
        TokenFiles.open(spark, str(tmp_path))
