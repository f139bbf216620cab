from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from paysieve.llm import queries
from paysieve.llm.decontamination import find_contamination, remove_contamination
from tests.llm import corpus

BENCHMARK_TEXT = " ".join(f"w{n}" for n in range(20))
BENCHMARK = [
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (9, f"{BENCHMARK_TEXT} tail"),
    (2, "Été brûlant"),
    (None, "nobody owns this"),
    (3, None),
    (4, "?!"),
]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_matches(rows: list[tuple], benchmark: list[tuple]) -> Counter:
    ngram_index = {}
    for item_id, text in benchmark:
        words = tokenize_words(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)

    expected = Counter()
    for doc_id, text, *_ in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_ids),
            digest,
            contaminated,
        ] += 1
    return expected


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_contamination_report_matches_brute_force(
    request, tmp_path, sample_dir, session
):
    first_ngram = " ".join(BENCHMARK_TEXT.split()[:13])
    overlap_cases = [
        BENCHMARK_TEXT.upper().replace(" ", "_, "),
        " ".join(BENCHMARK_TEXT.split()[:12]),
        f"{corpus.generate_text(1, 247)} {first_ngram}",
        f"{first_ngram} {corpus.generate_text(1, 248)}",
        "été brûlant, Été BRûLANT Été",
        "Nobody owns this",
        f"{BENCHMARK_TEXT} " * 2000,
    ]
    rows = [
        *corpus.edge_case_documents(),
        *enumerate(overlap_cases),
        (None, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
    ]
    rows += corpus.sample_rows(sample_dir, "documents", "doc_id", "text")
    benchmark = BENCHMARK + corpus.sample_rows(
        sample_dir, "benchmark", "item_id", "text"
    )

    data_dir = corpus.write_tables(tmp_path, documents=rows, benchmark=benchmark)
    result = queries.benchmark_contamination(request.getfixturevalue(session), data_dir)
    assert Counter(map(tuple, result.collect())) == brute_force_matches(rows, benchmark)


def test_removal_drops_contaminated_documents_and_strips_matches_from_others(spark):
    before = corpus.generate_text(1, 300)
    after = corpus.generate_text(2, 300)
    matches_at_both_ends = f"«( Été brûlant) {after} (Été brûlant"
    texts = [
        BENCHMARK_TEXT,
        f"{before}.\n{BENCHMARK_TEXT}! {after}",
        matches_at_both_ends,
        None,
        after,
    ]
    benchmark = spark.createDataFrame(corpus.table("benchmark", BENCHMARK))
    annotated_df = find_contamination(
        corpus.documents(spark, enumerate(texts)), benchmark
    )

    actual = {
        r["doc_id"]: r["text"]
        for r in corpus.collect_and_check_passthrough(
            remove_contamination(annotated_df)
        )
    }
    assert actual == {1: f"{before}.\n{after}", 2: f"«( {after} (", 3: None, 4: after}


@pytest.mark.parametrize(
    ("rows", "benchmark"), [([], BENCHMARK), ([(1, BENCHMARK_TEXT)], [])]
)
def test_empty_tables(spark, tmp_path, rows, benchmark):
    data_dir = corpus.write_tables(tmp_path, documents=rows, benchmark=benchmark)
    result = queries.benchmark_contamination(spark, data_dir).collect()
    assert Counter(map(tuple, result)) == brute_force_matches(rows, benchmark)
