"""Improved consistent weighted sampling (Ioffe, ICDM 2010).

Two weighted sets produce the same sample with probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximum weights.
"""

from __future__ import annotations

import numpy as np

from paysieve.llm.arrays import HASH_MULTIPLIER, splitmix64

# Elements per batch, small enough for their random draws to fit in the CPU cache.
_STEP = 256


def weighted_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return ``n_samples`` independent sample hashes of 64-bit elements with positive weights."""
    seeds = splitmix64(np.arange(1, n_samples + 1, dtype=np.uint64))[:, None]
    log_weights = np.log(weights.astype(np.float32))
    sample_idx = np.arange(n_samples)

    min_log_a = np.full(n_samples, np.inf, np.float32)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(elements), _STEP):
        bits = splitmix64(elements[start : start + _STEP].view(np.uint64) + seeds)
        beta_bits = bits * HASH_MULTIPLIER
        r = -np.log(_uniform(bits, 0) * _uniform(bits, 1))
        c = -np.log(_uniform(bits, 2) * _uniform(bits, 3))
        beta = _uniform(beta_bits, 3)

        t = np.floor(log_weights[start : start + _STEP] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = sample_idx, log_a.argmin(axis=1)
        candidates = bits[min_idx] + t[min_idx].astype(np.int64).view(np.uint64)
        samples = np.where(log_a[min_idx] < min_log_a, candidates, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_idx])
    return splitmix64(samples)


def _uniform(bits: np.ndarray, lane: int) -> np.ndarray:
    """A number strictly between 0 and 1 from one quarter of each 64 bits."""
    return (bits.view(np.uint16)[:, lane::4].astype(np.float32) + 0.5) * 2.0**-16
