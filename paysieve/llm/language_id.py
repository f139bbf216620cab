"""Identify the languages of a text and their shares (based on Lui, Lau and Baldwin, TACL 2014).

Each language is modelled as a distribution over hashed byte trigrams, and each text as a mixture
of languages. Expectation-maximisation estimates the mixture, and a language is kept only if its
likelihood gain exceeds a penalty. A uniform distribution acts as an extra component, so that text
in an unknown script is not attributed to a known language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm.arrays import run_starts, iter_slices
from paysieve.llm.frames import (
    map_texts,
    prepare_workers,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER = r"\pL"
SLOT_BITS = 16
# Together with SLOT_BITS, this caps the model at 128 MB regardless of corpus size.
MAX_LANGUAGES = 512

_NGRAM_BYTES = 3
_SLOTS = 1 << SLOT_BITS
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
# Log-likelihood gain per n-gram required to add a language, on top of the information criterion.
_MIN_GAIN_PER_NGRAM = 0.005
# Maps ASCII punctuation, digits and whitespace to a space.
_BYTE_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang:string,share:double>>"
)
_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """``likelihoods[slot, i]`` is P(slot | languages[i]); the last column is uniform."""

    languages: tuple[str, ...]
    likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, text: str = "text", lang: str = "lang"
    ) -> LanguageModel:
        """Fit the model by counting n-grams in all rows that have text and a language label."""
        prepare_workers(train_df.sparkSession)
        train_df = train_df.select(
            text_or_empty(text).alias("text"), F.col(lang).alias("lang")
        )
        train_df = train_df.filter(F.col("lang").isNotNull())
        if train_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"{lang} has more than {MAX_LANGUAGES} different values")
        totals = (
            train_df.mapInArrow(_count_ngrams, "lang string, slot int, count bigint")
            .groupBy("lang", "slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        languages = pc.unique(totals["lang"]).sort()
        counts = np.zeros((_SLOTS, len(languages)))
        lang_indices = pc.index_in(totals["lang"], value_set=languages).to_numpy()
        counts[totals["slot"].to_numpy(), lang_indices] = totals["count"].to_numpy()

        # Witten-Bell smoothing: weight unseen n-grams by how often new ones appeared in training.
        num_distinct = np.count_nonzero(counts, axis=0)
        smoothed = (counts + num_distinct / _SLOTS) / (
            counts.sum(axis=0) + num_distinct
        )
        likelihoods = np.column_stack([smoothed, np.full(_SLOTS, 1 / _SLOTS)])
        return cls(tuple(languages.to_pylist()), likelihoods.astype(np.float32))

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, its share as ``score``, and all ``languages`` by descending share.

        Shares sum to less than 1 if part of the text matches no known language. If none of the
        text matches, the most likely known language is returned with a score of 0. Null texts and
        texts without letters get ``und`` with a score of 0, as does every text if the model has no
        languages. Ties are broken alphabetically. No shuffle is required.
        """
        spark = docs.sparkSession
        model = spark.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            letter_mask = pc.match_substring_regex(texts, LETTER).to_pylist()
            return pa.array(
                [
                    model.value.verdict(_hash_ngrams(utf8) if has_letters else None)
                    for utf8, has_letters in zip(
                        _to_lowercase_bytes(texts), letter_mask
                    )
                ],
                _PREDICTION_ARROW_TYPE,
            )

        return with_struct_fields(
            docs,
            map_texts(spark, predict_batch, _PREDICTION_SCHEMA, text_or_empty(text)),
        )

    def verdict(
        self, slots: np.ndarray | None
    ) -> tuple[str, float, list[tuple[str, float]]]:
        if slots is None or not self.languages:
            return UNDETERMINED, 0.0, []
        slots.sort()
        starts = run_starts(slots)
        counts = np.diff(starts, append=len(slots)).astype(np.float64)
        likelihoods = self.likelihoods.take(slots[starts], axis=0).T.astype(
            np.float64, order="C"
        )

        shares = select_mixture(likelihoods, counts)
        shares.pop(len(self.languages), None)
        if not shares:
            return self.languages[np.argmax(np.log(likelihoods[:-1]) @ counts)], 0.0, []
        ranked = sorted(shares, key=lambda language: (-shares[language], language))
        predictions = [
            (self.languages[language], shares[language]) for language in ranked
        ]
        return *predictions[0], predictions


def select_mixture(likelihoods: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """Select languages by penalized likelihood and return their shares, keyed by row index.

    The greedy search starts from the best single language and tries the others by descending share
    in the full mixture. That mixture's likelihood is an upper bound, which lets most searches stop
    immediately.
    """
    total = counts.sum()
    # Overlapping n-grams count each byte several times, so scale the penalty to match.
    penalty = _NGRAM_BYTES * math.log(total + 1) / 2 + _MIN_GAIN_PER_NGRAM * total
    lang_logliks = np.log(likelihoods) @ counts
    selected = [int(lang_logliks.argmax())]
    shares = np.ones(1)
    loglik = lang_logliks.max()

    all_shares, upper_bound = estimate_shares(likelihoods, counts)
    for language in np.argsort(-all_shares, kind="stable").tolist():
        if upper_bound - loglik <= penalty:
            break
        if language not in selected:
            new_shares, new_loglik = estimate_shares(
                likelihoods[[*selected, language]], counts
            )
            if new_loglik - loglik > penalty:
                selected = [*selected, language]
                shares = new_shares
                loglik = new_loglik
    return dict(zip(selected, shares.tolist()))


def estimate_shares(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a mixture of the rows by expectation-maximisation; return (shares, log-likelihood)."""
    frequencies = counts / counts.sum()
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_ITERATIONS):
        update_factors = likelihoods @ (frequencies / (shares @ likelihoods))
        shares *= update_factors
        # The remaining log-likelihood gain per n-gram is at most log(max(update_factors)).
        if max(update_factors.tolist()) < 1 + _TOLERANCE:
            break
    return shares / shares.sum(), np.log(shares @ likelihoods) @ counts


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            rows = batch[chunk]
            rows = rows.filter(pc.match_substring_regex(rows["text"], LETTER))
            for lang in pc.unique(rows["lang"]):
                texts = _to_lowercase_bytes(
                    rows["text"].filter(pc.equal(rows["lang"], lang))
                )
                slot_counts = np.bincount(
                    _hash_ngrams(b" ".join(texts)), minlength=_SLOTS
                )
                counts[lang.as_py()] = counts.get(lang.as_py(), 0) + slot_counts
    for lang, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts).astype(np.int32)
        langs = pa.repeat(pa.scalar(lang), len(slots))
        yield pa.record_batch(
            {"lang": langs, "slot": slots, "count": slot_counts[slots]}
        )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _hash_ngrams(utf8: bytes) -> np.ndarray:
    """Return the hash slot of every n-gram, padding each word with a space on both sides."""
    byte_values = np.frombuffer(
        b" %b " % utf8.translate(_BYTE_TRANSLATION_TABLE), np.uint8
    ).astype(np.uint32)
    ngrams = ((byte_values[:-2] << 16) | (byte_values[1:-1] << 8) | byte_values[2:])[
        byte_values[1:-1] != ord(" ")
    ]
    ngrams *= np.uint32(0x9E3779B1)
    return ngrams >> (32 - SLOT_BITS)
