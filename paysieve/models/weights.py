"""Class weights that correct for class imbalance. Both schemes give each class equal total weight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.errors import SingleClassError
from paysieve.functions.literals import number


@dataclass(frozen=True)
class ClassCounts:
    """Training row counts per class. A derived weight is null if its denominator is 0."""

    legitimate: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        label = F.col("is_fraud")
        return cls(*df.agg(F.count_if(label == 0), F.count_if(label == 1)).first())

    @property
    def rows(self) -> int:
        return self.legitimate + self.frauds

    @property
    def has_both(self) -> bool:
        return self.legitimate > 0 and self.frauds > 0

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(
            self.legitimate + other.legitimate, self.frauds + other.frauds
        )

    def require_both(self) -> None:
        if not self.has_both:
            raise SingleClassError(
                "cannot train on one class only: the training rows hold "
                f"{self.legitimate} with is_fraud 0 and {self.frauds} with is_fraud 1"
            )

    @property
    def balanced(self) -> tuple[float | None, float | None]:
        return _safe_divide(self.rows, 2 * self.legitimate), _safe_divide(
            self.rows, 2 * self.frauds
        )

    @property
    def ratio(self) -> tuple[float, float | None]:
        return 1.0, _safe_divide(self.legitimate, self.frauds)

    def balanced_weight(self) -> Column:
        """Return each row's weight as the total row count divided by twice its class count."""
        return _weight_by_label(*self.balanced)

    def ratio_weight(self) -> Column:
        """Return weight 1 for legitimate rows and the legitimate-to-fraud ratio for fraud rows."""
        return _weight_by_label(*self.ratio)


def count_classes_by(df: DataFrame, group_col: str) -> dict[object, ClassCounts]:
    """Return class counts grouped by a low-cardinality column, such as fold or quarter."""
    label = F.col("is_fraud")
    counts_df = df.groupBy(group_col).agg(
        F.count_if(label == 0), F.count_if(label == 1)
    )
    return {key: ClassCounts(*counts) for key, *counts in sorted(counts_df.collect())}


def _safe_divide(numerator: int, denominator: int) -> float | None:
    return numerator / denominator if denominator else None


def _weight_by_label(
    legitimate_weight: float | None, fraud_weight: float | None
) -> Column:
    return F.when(F.col("is_fraud") == 1, number(fraud_weight)).otherwise(
        number(legitimate_weight)
    )
