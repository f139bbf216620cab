"""Brute-force reference implementations for verifying the distributed metrics and model fits."""

from __future__ import annotations

import hashlib

import numpy as np


def digest(transaction_id: int, seed: int = 42) -> str:
    return hashlib.md5(f"{seed}:{transaction_id}".encode()).hexdigest()


def parse_csv_fields(line: str) -> list[str] | None:
    """Split a CSV line on unquoted commas, or return None if any field has malformed quoting."""
    tokens = [""]
    for character in line:
        if character == "," and tokens[-1].count('"') % 2 == 0:
            tokens.append("")
        else:
            tokens[-1] += character

    fields = [
        token[1:-1].replace('""', '"') if '"' in token else token for token in tokens
    ]
    for token, field in zip(tokens, fields):
        if '"' in token and token != '"' + field.replace('"', '""') + '"':
            return None
    return fields


def roc_auc(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    negatives = scores[labels == 0]
    concordance = [
        (s > negatives).mean() + (s == negatives).mean() / 2
        for s in scores[labels == 1]
    ]
    return float(np.mean(concordance))


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def confusion(labels, scores, threshold: float) -> list[list[int]]:
    labels, predictions = np.asarray(labels), np.asarray(scores) >= threshold
    return [
        [int(((labels == y) & (predictions == p)).sum()) for p in (0, 1)]
        for y in (0, 1)
    ]


def f1_score(labels, scores, threshold: float) -> float:
    (_, fp), (fn, tp) = confusion(labels, scores, threshold)
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def best_threshold(labels, scores) -> float:
    return max(
        sorted(set(scores)), key=lambda threshold: f1_score(labels, scores, threshold)
    )


def isotonic(fraud_counts, row_counts) -> list[float]:
    """Fit isotonic regression using the min-max formula over weighted interval means."""
    indices = range(len(row_counts))
    return [
        max(
            min(
                sum(fraud_counts[a : b + 1]) / sum(row_counts[a : b + 1])
                for b in indices[i:]
            )
            for a in indices[: i + 1]
        )
        for i in indices
    ]


class LogisticProblem:
    """Class-balanced, L2-penalised log loss. The last coefficient is the unpenalised intercept."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, c: float = 1.0
    ) -> None:
        self.design = np.column_stack([features, np.ones(len(labels))])
        self.labels = labels
        self.weights = c * len(labels) / (2 * np.bincount(labels)[labels])
        self.penalised = np.append(np.ones(features.shape[1]), 0.0)

    def objective(self, coefficients: np.ndarray) -> float:
        log_odds = self.design @ coefficients
        losses = np.logaddexp(0, log_odds) - self.labels * log_odds
        return float(self.penalised @ coefficients**2 / 2 + self.weights @ losses)

    def optimum(self) -> np.ndarray:
        coefficients = np.zeros(self.design.shape[1])
        for _ in range(25):
            probs = 1 / (1 + np.exp(-self.design @ coefficients))
            gradient = self.design.T @ (self.weights * (probs - self.labels))
            hessian = self.design.T * (self.weights * probs * (1 - probs)) @ self.design
            coefficients -= np.linalg.solve(
                hessian + np.diag(self.penalised),
                gradient + self.penalised * coefficients,
            )
        return coefficients
