"""Extract a page's main text as a maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Each word scores its probability of being content, and each tag is penalized by ``TAG_COST`` times
its probability of not being content. A single linear scan finds the span with the highest sum.

The probabilities are learned from labelled pages. Pages that mark their article with ``<article>``
or ``<main>`` supply their own labels, so any crawl has plenty of training data. The statistics
learned for tags and site-specific class names generalize to unmarked pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.frames import map_texts, collect_top_k, prepare_workers, text_or_empty
from paysieve.llm.html_tokens import BLOCK_TAGS, BOILERPLATE, PARAGRAPH_TAGS, Page

TAG_COST = 3.25
# The model keeps only the most frequent features; the rest back off to a more general feature.
MODEL_FEATURES = 100_000

# Pseudo-count given to the more general estimate.
_SMOOTHING = 2
# Any block tag may contain the article on some site, even if it never does in the training data.
_MIN_WORD_PROBABILITY = 0.5
_MIN_SCORE = 0.5
_UNMARKED = ""
_INSIDE = "inside"
_OUTSIDE = "outside"


@dataclass(frozen=True)
class ContentModel:
    """Stores (content count, total count) per feature. An empty model uses only the priors."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame, html: str = "html") -> ContentModel:
        """Fit the model by counting token features in all pages that mark their article."""
        prepare_workers(pages.sparkSession)
        totals = (
            pages.select(text_or_empty(html))
            .mapInArrow(
                _count_features, "feature string, in_content bigint, seen bigint"
            )
            .groupBy("feature")
            .agg(F.sum("in_content").alias("in_content"), F.sum("seen").alias("seen"))
        )
        features = collect_top_k(totals, "feature", "seen", MODEL_FEATURES)
        return cls(
            {name: (content_count, total) for name, content_count, total in features}
        )

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add a ``text`` column: the main text with HTML entities decoded and whitespace collapsed.

        Null pages and pages without content produce an empty string. Ties go to the first span.
        No shuffle is required.
        """
        spark = pages.sparkSession
        model = spark.sparkContext.broadcast(self)

        def extract_batch(html_docs: pa.Array) -> pa.Array:
            return pa.array(model.value.main_texts(html_docs.to_pylist()), pa.string())

        return pages.withColumn(
            "text", map_texts(spark, extract_batch, "string", text_or_empty(html))
        )

    def main_texts(self, html_docs: Sequence[str]) -> list[str]:
        probability, texts = cache(self.probability), []
        for page in map(Page, html_docs):
            tokens, scores = page.tokens, []
            for token, zone in zip(tokens, _label_zones(page)):
                content_prob = probability(token.kind, token.container, zone)
                scores.append(
                    token.words * content_prob or TAG_COST * (content_prob - 1)
                )
            start, stop, score = find_max_subarray(scores)

            # Extend to block boundaries so a leading or trailing link cannot truncate a paragraph.
            while start and not tokens[start - 1].parts_blocks:
                start -= 1
            while stop < len(tokens) and not tokens[stop].parts_blocks:
                stop += 1
            content_tokens = tokens[start:stop] if score >= _MIN_SCORE else ()
            texts.append(
                " ".join("".join(token.text for token in content_tokens).split())
            )
        return texts

    def probability(self, kind: str, container: str, zone: str = _UNMARKED) -> float:
        """Estimate P(content | token) by refining the prior with increasingly specific features."""
        estimate = _prior(kind)
        for feature in _extract_features(kind, container, zone):
            content_count, total = self.counts.get(feature, (0, 0))
            estimate = (content_count + _SMOOTHING * estimate) / (total + _SMOOTHING)
            if feature in BLOCK_TAGS:
                estimate = max(estimate, _MIN_WORD_PROBABILITY)
        return estimate


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int, float]:
    """Return (start, end, sum) of the first maximum-sum subarray, which may be empty."""
    best, start, running_sum = (0, 0, 0.0), 0, 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best[2]:
            best = start, i + 1, running_sum
    return best


def _prior(kind: str) -> float:
    tag = kind.strip("</>")
    is_layout = kind == BOILERPLATE or (
        kind != tag and tag in BLOCK_TAGS - PARAGRAPH_TAGS
    )
    return 0.1 if is_layout else 0.4 if tag == "a" else 0.9


def _extract_features(kind: str, container: str, zone: str) -> list[str]:
    """Return a token's features, ordered from most general to most specific."""
    qualifiers = (container and f".{container}", zone)
    return [kind, *(f"{kind} {qualifier}" for qualifier in qualifiers if qualifier)]


def _label_zones(page: Page) -> list[str]:
    if page.marked is None:
        return [_UNMARKED] * len(page.tokens)
    return [_INSIDE if i in page.marked else _OUTSIDE for i in range(len(page.tokens))]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts: Counter[tuple[str, str, str]] = Counter()
        for page in (Page(markup.as_py()) for markup in batch[0]):
            if page.marked is not None:
                for token, zone in zip(page.tokens, _label_zones(page)):
                    token_counts[token.kind, token.container, zone] += token.words or 1
        feature_counts = [
            {"feature": feature, "in_content": count * (zone == _INSIDE), "seen": count}
            for (kind, container, zone), count in token_counts.items()
            for feature in _extract_features(kind, container, zone)
        ]
        if feature_counts:
            yield pa.RecordBatch.from_pylist(feature_counts)
