"""Deterministic train/test splits and cross-validation folds.

Rows are ordered by a seeded digest of their id, so rows with the same id and label stay together
and neither row order nor partitioning matters. A fitted split is just one cutoff digest per label:
applying it needs no shuffle, and it can be saved with a model.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
TEST_SHARE = 0.20

_DIGEST_LENGTH = 32
_DIGITS_PER_PASS = 3
# The final pass collects full digests, once a prefix is expected to match at most this many.
_LISTABLE_DIGESTS = 16**_DIGITS_PER_PASS


def id_digest(seed: int = SEED) -> Column:
    """Return the hexadecimal MD5 of ``<seed>:<transaction_id>``, with the id in decimal."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("transaction_id").cast("string")))


@dataclass(frozen=True)
class StratifiedSplit:
    """A train/test split that holds out the ``test_share`` of each label with the lowest digests.

    The test size is rounded to the nearest row. Rows tied at the cutoff are also held out.
    """

    seed: int
    test_share: float
    legitimate_cutoff: str
    fraud_cutoff: str

    @classmethod
    def fit(
        cls, rows: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED
    ) -> StratifiedSplit:
        if not 0 < test_share < 1:
            raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
        share = Fraction(str(test_share))
        cutoffs = find_digests_at_ranks(
            rows, lambda n: [math.floor(n * share + Fraction(1, 2))], seed
        )
        (legitimate_cutoff,), (fraud_cutoff,) = cutoffs.get(0, [""]), cutoffs.get(
            1, [""]
        )
        return cls(seed, test_share, legitimate_cutoff, fraud_cutoff)

    def is_test(self) -> Column:
        cutoff = F.when(F.col("is_fraud") == 1, self.fraud_cutoff).otherwise(
            self.legitimate_cutoff
        )
        return id_digest(self.seed) <= cutoff

    def mark(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("is_test", self.is_test())

    def train(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~self.is_test())

    def test(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.is_test())


def stratified_fold(rows: DataFrame, num_folds: int, seed: int = SEED) -> Column:
    """Return an expression that assigns each row to a fold, stratified by label.

    The fold is floor(num_folds * g / n), where g of the label's n rows have a lower digest.
    """
    if num_folds < 2:
        raise ValueError(f"at least two folds are needed, not {num_folds}")

    def get_fold_boundaries(n: int) -> list[int]:
        return [
            math.ceil(Fraction(n * fold, num_folds)) for fold in range(1, num_folds)
        ]

    cutoffs = find_digests_at_ranks(rows, get_fold_boundaries, seed)
    defaults = [""] * (num_folds - 1)
    digest = id_digest(seed)
    is_fraud = F.col("is_fraud") == 1
    return sum(
        (digest > F.when(is_fraud, fraud_cutoff).otherwise(legitimate_cutoff)).cast(
            "int"
        )
        for legitimate_cutoff, fraud_cutoff in zip(
            cutoffs.get(0, defaults), cutoffs.get(1, defaults)
        )
    )


def stable_hold_out(test_share: float = TEST_SHARE, seed: int = SEED) -> Column:
    """Flag about ``test_share`` of all ids by hashing each id, independently of other rows."""
    return F.xxhash64(F.lit(seed), "transaction_id") / 2.0**64 + 0.5 < test_share


def find_digests_at_ranks(
    rows: DataFrame, get_ranks: Callable[[int], Sequence[int]], seed: int = SEED
) -> dict[int, list[str]]:
    """Return the digests at the 1-based ranks ``get_ranks(n)`` for each label with n rows.

    Rank 0 gives the empty string, which sorts before every digest. To avoid sorting the data, each
    pass counts rows by a longer digest prefix and keeps the prefix containing the rank. Distinct
    digests are uniformly distributed however skewed the ids are, so a pass returns a few thousand
    counts per rank and a trillion rows take four passes.
    """
    digests = rows.select("is_fraud", id_digest(seed).alias("digest"))
    prefix_length = _DIGITS_PER_PASS
    counts = _count_by_prefix(digests, prefix_length)
    label_counts = {
        label: sum(by_prefix.values()) for label, by_prefix in counts.items()
    }
    targets = {
        label: [
            _refine_prefix(counts[label], "", rank) for rank in get_ranks(row_count)
        ]
        for label, row_count in label_counts.items()
    }

    while label_counts and prefix_length < _DIGEST_LENGTH:
        prefixes = [prefix for matches in targets.values() for prefix, _ in matches]
        candidates = digests.filter(
            F.substring("digest", 1, prefix_length).isin(prefixes)
        )
        can_collect = (
            max(label_counts.values()) <= _LISTABLE_DIGESTS * 16**prefix_length
        )
        prefix_length = (
            _DIGEST_LENGTH if can_collect else prefix_length + _DIGITS_PER_PASS
        )
        counts = _count_by_prefix(candidates, prefix_length)
        targets = {
            label: [
                _refine_prefix(counts[label], prefix, rank) for prefix, rank in matches
            ]
            for label, matches in targets.items()
        }
    return {
        label: [digest for digest, _ in matches] for label, matches in targets.items()
    }


def _count_by_prefix(digests: DataFrame, length: int) -> dict[int, dict[str, int]]:
    counts = defaultdict(dict)
    grouped = digests.groupBy("is_fraud", F.substring("digest", 1, length)).count()
    for label, prefix, count in grouped.collect():
        counts[label][prefix] = count
    return counts


def _refine_prefix(
    counts: Mapping[str, int], prefix: str, rank: int
) -> tuple[str, int]:
    """Return the longer prefix containing ``rank`` within ``prefix``, and the rank within it."""
    if rank > 0:
        for child_prefix in sorted(key for key in counts if key.startswith(prefix)):
            if rank <= counts[child_prefix]:
                return child_prefix, rank
            rank -= counts[child_prefix]
        raise RuntimeError("the rows changed while they were being split")
    return "", 0
