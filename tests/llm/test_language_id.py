from __future__ import annotations

import zlib

import numpy as np
import pytest

from paysieve.llm import queries
from paysieve.llm.language_id import LanguageModel, estimate_shares
from tests.llm import corpus

LABELLED_DOCUMENTS = [
    (n, corpus.generate_text(n, 300, lang), lang)
    for n, lang in enumerate(["en", "de", "fr"] * 8, 100)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(0)
    likelihoods = rng.dirichlet(np.full(50, 0.3), 2) + 1e-9
    counts = rng.poisson(5000 * np.array([0.3, 0.7]) @ likelihoods).astype(float)
    grid = np.linspace(0, 1, 2001)
    grid_log_likelihoods = [
        np.log(np.array([share, 1 - share]) @ likelihoods) @ counts for share in grid
    ]

    shares, log_likelihood = estimate_shares(likelihoods, counts)
    assert shares[0] == pytest.approx(grid[np.argmax(grid_log_likelihoods)], abs=0.002)
    assert log_likelihood == pytest.approx(max(grid_log_likelihoods), abs=0.05)


def test_detects_language_mixtures_and_ignores_single_foreign_word(spark):
    english = corpus.generate_text(1, 700)
    german = corpus.generate_text(2, 300, "de")
    french = corpus.generate_text(3, 150, "fr")
    unknown_language_text = "Чужой язык " * 9
    texts = [
        f"{english} {german}",
        f"{french} {german} {english}",
        f"{english} pfau",
        unknown_language_text,
    ]
    model = LanguageModel.fit(corpus.documents(spark, LABELLED_DOCUMENTS))
    rows = corpus.collect_and_check_passthrough(
        model.identify(corpus.documents(spark, enumerate(texts)))
    )

    detected = [[language["lang"] for language in row["languages"]] for row in rows]
    assert detected == [["en", "de"], ["en", "de", "fr"], ["en"], []]
    english_share = len(english.replace(" ", "").encode()) / len(
        texts[0].replace(" ", "").encode()
    )
    assert rows[0]["score"] == pytest.approx(english_share, abs=0.02)
    assert rows[3]["score"] == 0 and rows[3]["lang_pred"] in model.languages


def test_held_out_accuracy(spark, larger_dir):
    labels = dict(corpus.sample_rows(larger_dir, "documents", "doc_id", "lang"))
    result = queries.language_mixtures(spark, larger_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        i: is_held_out(i) for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )


def test_handles_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    rows = [
        (i, text, "never" if is_held_out(i) else lang)
        for i, text, lang in LABELLED_DOCUMENTS
    ]
    rows += [*corpus.edge_case_documents(), (9, "12 + 3 = 15 😀", "signs")]
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    result = queries.language_mixtures(spark, data_dir).collect()

    assert [row.lang_pred for row in result] == [
        *(lang for _, _, lang in LABELLED_DOCUMENTS),
        *"en en und und und fr de en und en en und".split(),
    ]
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result)
    assert [row.held_out for row in result if row.doc_id is None] == [False, False]


@pytest.mark.parametrize("rows", [[], [(1, "no label at all", None)]])
def test_predicts_undetermined_without_training_data(spark, tmp_path, rows):
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    result = queries.language_mixtures(spark, data_dir).collect()
    assert [(row.lang_pred, row.score) for row in result] == [("und", 0)] * len(rows)
