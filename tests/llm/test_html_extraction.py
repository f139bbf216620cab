from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import queries
from paysieve.llm.html_extraction import ContentModel, find_max_subarray
from tests.llm import corpus

LONG_TEXT = corpus.generate_text(1, 40)


def make_site_page(seed: int, article_tag: str) -> tuple[str, str]:
    """Return a synthetic page and its article text. The comment section has an opaque class name."""
    seeds_and_sizes = enumerate((6, 30, 1, 60), seed)
    title, first, second, comment = (
        corpus.generate_text(text_seed, size) for text_seed, size in seeds_and_sizes
    )
    markup = (
        f'<body><div class="t1"><a href="/">Home</a> <a href="/a">About</a></div>'
        f'<{article_tag} class="t2"><h1>{title}</h1><p>{first}</p><p>{second}</p></{article_tag}>'
        f'<div class="t3"><p>{comment}</p></div></body>'
    )
    return markup, f"{title} {first} {second}"


@settings(max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    start, stop, score = find_max_subarray(scores)
    sums = [
        sum(scores[a:b])
        for a in range(len(scores) + 1)
        for b in range(a, len(scores) + 1)
    ]
    assert score == sum(scores[start:stop]) == max(sums)


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("<nav><a>only</a> a menu</nav><footer>and a footer</footer>", ""),
        ("no  markup,\n1 < 2", "no markup, 1 < 2"),
        (
            "<p>a&amp;b &lt;p&gt; &#233;&eacute; o<b>n</b>e<br>two<p>3",
            "a&b <p> éé one two 3",
        ),
        (
            '<script>x="<p>no</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            "yes",
        ),
        (
            f'<p>{LONG_TEXT}</p><div class="ad-slot">buy now</div><p>{LONG_TEXT}',
            f"{LONG_TEXT} {LONG_TEXT}",
        ),
        (
            f'<p>{LONG_TEXT} <a href="x">see</a> <a href="y">also</a></p>',
            f"{LONG_TEXT} see also",
        ),
        (
            f'<p class="notice">we use cookies<p>{LONG_TEXT}<p hidden>{LONG_TEXT}',
            LONG_TEXT,
        ),
        (
            f'<main><p>short</main><div id="comments"><article><p>{LONG_TEXT}</article></div>',
            "short",
        ),
        (
            f"<form><header>site</header><main><header><h1>{LONG_TEXT}</h1></header></main></form>",
            LONG_TEXT,
        ),
        (
            f'<div class="c3ad9f"><p>{LONG_TEXT}</p></div><div id="cookieBar">{LONG_TEXT}</div>',
            LONG_TEXT,
        ),
        (
            f"<article><h1>news</h1><p>short</p><article>{LONG_TEXT}</article></article>",
            "news short",
        ),
        ("<p>cut short <a hre", "cut short"),
        (f"<p>wide &#{'9' * 5000};", "wide �"),
    ],
    ids=range(14),
)
def test_untrained_model_extracts_main_text(markup, text):
    assert ContentModel().main_texts([markup]) == [text]


def test_trained_model_generalises_to_unlabelled_pages(spark):
    labelled_df = corpus.documents(
        spark, [(n, make_site_page(10 * n, "article")[0]) for n in range(20)]
    )
    markups, articles = zip(*(make_site_page(1000 + 10 * n, "div") for n in range(20)))
    model = ContentModel.fit(labelled_df, html="text")

    extracted_df = model.extract(
        corpus.documents(spark, enumerate(markups)), html="text"
    )
    assert (
        tuple(row["text"] for row in corpus.collect_and_check_passthrough(extracted_df))
        == articles
    )
    assert not set(ContentModel().main_texts(markups)) & set(articles)


def test_extracts_sample_articles_with_and_without_article_tag(spark, sample_dir):
    pages = dict(corpus.sample_rows(sample_dir, "pages", "page_id", "html"))
    articles = {}
    for page_id, markup in pages.items():
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        articles[page_id] = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", inner_html)).split()
        )
    assert {
        r.page_id: r.text for r in queries.main_text(spark, sample_dir).collect()
    } == articles

    train_df = spark.read.parquet(f"{sample_dir}/pages.parquet").filter(
        "page_id % 2 = 0"
    )
    held_out_ids = [page_id for page_id in pages if page_id % 2]
    unlabelled_pages = [
        pages[page_id].replace("article>", "div>") for page_id in held_out_ids
    ]
    assert ContentModel.fit(train_df).main_texts(unlabelled_pages) == [
        articles[i] for i in held_out_ids
    ]


def test_edge_case_pages(spark, tmp_path):
    nested_html = "<article>" + "<div><p>word 😀" * 20_000
    rows = [
        *[(1, "u", "<p>a b")] * 2,
        (None, None, None),
        (2, "u", ""),
        (3, None, nested_html),
    ]
    result = queries.main_text(
        spark, corpus.write_tables(tmp_path, pages=rows)
    ).collect()

    full_text = " ".join(["word 😀"] * 20_000)
    expected = [*[(1, "u", "a b", 3)] * 2, (None, None, "", 0), (2, "u", "", 0)]
    assert Counter(map(tuple, result)) == Counter(
        [*expected, (3, None, full_text, len(full_text))]
    )


def test_empty_input(spark, tmp_path):
    assert (
        queries.main_text(spark, corpus.write_tables(tmp_path, pages=[])).collect()
        == []
    )


def test_extracts_article_from_tag_learned_as_boilerplate():
    model = ContentModel({"td": (0, 10_000), "<td>": (0, 1000), "</td>": (0, 1000)})
    markup = (
        f'<table><tr><td><a href="/">Home</a><td>{LONG_TEXT}<br><br>{LONG_TEXT}</table>'
    )
    assert model.main_texts([markup]) == [f"{LONG_TEXT} {LONG_TEXT}"]
