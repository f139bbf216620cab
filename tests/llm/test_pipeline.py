from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysieve.llm.piece_encoding import decode_pieces
from paysieve.llm.queries import PIECE_MODEL
from paysieve.llm.tables import read_tokenizer_file
from tests.llm import corpus

BENCHMARK_TEXT = corpus.generate_text(50, 20)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_text = corpus.generate_text(51, 200, "de")
    long_text = corpus.generate_text(52, 600)
    stage_cases = [
        (10, clean_text, None),
        (11, corpus.edit_words(clean_text, 100), "de"),
        (12, "Чужой язык " * 30, None),
        (13, f"{corpus.generate_text(53, 50)} {BENCHMARK_TEXT}", "en"),
        (14, f"{BENCHMARK_TEXT} {long_text}", "en"),
        # Fake credential, used only for this test.
        (15, f"{corpus.generate_text(54, 50)} pwd=k#8Vq!2x%Lr9", "en"),
    ]
    edge_cases = [row for row in corpus.edge_case_documents() if row[0] != -8]
    rows = [
        (i, text, lang, "made up", len(text or ""))
        for i, text, lang in edge_cases + stage_cases
    ]
    data_dir = corpus.write_tables(
        tmp_path, documents=rows, benchmark=[(1, BENCHMARK_TEXT)]
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    result = decode_pieces(encoded_df, read_tokenizer_file(PIECE_MODEL)).collect()

    expected = {row for row in edge_cases if row[1] and row[1].strip()} | {
        (10, clean_text, "de"),
        (14, long_text, "en"),
        (15, f"{corpus.generate_text(54, 50)} pwd=[SECRET]", "en"),
    }
    assert len(result) == len(expected)
    assert {(row.doc_id, row.text, row.lang) for row in result} == expected
    assert all(row.n_chars == len(row.text) and row.round_trip for row in result)
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )


@pytest.mark.parametrize(
    "rows", [[], [(1, corpus.generate_text(1, 30), "en"), (None, None, None)]]
)
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_nulls_column_collisions_and_empty_input(
    spark, tmp_path, name, stage, rows
):
    extra_columns = dict.fromkeys(
        ["score", "languages", "n_hit", "contaminated", "secrets"], F.lit("mine")
    )
    docs = corpus.documents(spark, rows).withColumns(extra_columns)
    result = stage(
        spark, docs, corpus.write_tables(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])
    )

    output_rows = corpus.collect_and_check_passthrough(result)
    assert len(output_rows) == (len(rows[:1]) if name == "language_id" else len(rows))
    assert all(row[column] == "mine" for row in output_rows for column in extra_columns)
    assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_n_chars_is_recomputed_only_for_modified_text(spark, tmp_path):
    clean_text = corpus.generate_text(52, 600)
    texts = [clean_text, f"{BENCHMARK_TEXT} {clean_text}", None]
    docs = corpus.documents(
        spark, [(i, text, "en", "made up", -1) for i, text in enumerate(texts)]
    )
    data_dir = corpus.write_tables(tmp_path, benchmark=[(1, BENCHMARK_TEXT)])

    output_rows = corpus.collect_and_check_passthrough(
        corpus_pipeline.decontaminate(spark, docs, data_dir)
    )
    actual = {row["doc_id"]: (row["text"], row["n_chars"]) for row in output_rows}
    assert actual == {
        0: (clean_text, -1),
        1: (clean_text, len(clean_text)),
        2: (None, -1),
    }


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = corpus.documents(spark, enumerate(["some words", "12 + 3", None]))
    output_rows = corpus.collect_and_check_passthrough(
        corpus_pipeline.keep_known_languages(spark, docs, "")
    )
    assert [(row["text"], row["lang"]) for row in output_rows] == [("some words", None)]
