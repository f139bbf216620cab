"""Suffix arrays by induced sorting (SA-IS) and permuted longest common prefix (PLCP) arrays.

Based on Nong, Zhang and Chan (DCC 2009), and Kärkkäinen, Manzini and Puglisi (CPM 2009). A text is
an array of non-negative integers terminated by a unique 0 sentinel.
"""

from __future__ import annotations

import numpy as np

from paysieve.llm.arrays import sizes_to_offsets

_PENDING_SLOT = -1
_MAX_SCAN_BATCH = 1 << 15


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``text`` in sorted order, in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = buckets.induce(
        lms_starts[np.argsort(text[lms_starts], kind="stable")]
    )
    lms_order = (
        np.cumsum(is_lms, dtype=np.int32)[partially_sorted[is_lms[partially_sorted]]]
        - 1
    )
    ranks = np.empty(len(lms_starts), np.int32)
    lengths = np.diff(lms_starts, append=lms_starts[-1]) + 1
    ranks[lms_order] = _rank_sorted_substrings(
        text, lms_starts[lms_order], lengths[lms_order]
    )
    if ranks[lms_order[-1]] < len(ranks) - 1:
        lms_order = suffix_array(ranks)
    return buckets.induce(lms_starts[lms_order])


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in the suffix array and the LCP length of the pair.

    If the symbols preceding both suffixes match, the LCP is one less than at the previous position.
    Only the remaining (irreducible) positions are compared symbol by symbol.
    """
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[predecessors]).astype(
        np.int32
    )

    positions = np.arange(len(text), dtype=np.int32)
    ends = positions.copy()
    left = irreducible
    right = predecessors[irreducible]
    length = 0
    while len(left):
        ends[left] = left + length
        matches = text[length:][left] == text[length:][right]
        left = left[matches]
        right = right[matches]
        length = length + 1
    return predecessors, np.maximum.accumulate(ends) - positions


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols has the type of its last suffix."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_type = text[run_ends] < text[1:][run_ends]
    return np.append(np.repeat(is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_sorted_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to already sorted substrings; equal substrings share a rank."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    pending, depth = np.flatnonzero(~differs)[1:], 0
    while len(pending):
        mismatch = text[depth:][starts[pending]] != text[depth:][starts[pending - 1]]
        differs[pending[mismatch]] = True
        depth += 1
        pending = pending[~mismatch & (lengths[pending] > depth)]
    return np.cumsum(differs, dtype=np.int32)


class _Buckets:
    """Suffixes bucketed by first symbol, with L-type before S-type within each bucket."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        sizes = np.bincount(
            2 * text.astype(np.int32) + is_s_type, minlength=2 * int(text.max()) + 2
        )
        self._bounds = sizes_to_offsets(sizes)[::2]
        self._for_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        # The preceding symbol if it starts an L-type (larger) or S-type (smaller) suffix; else 0.
        self._larger_before = np.roll(np.where(is_s_type, 0, text), 1)
        self._smaller_before = np.roll(np.where(is_s_type, text, 0), 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from LMS suffixes sorted at least by first symbol."""
        size = len(self._text)
        symbols = self._text[lms_suffixes]
        suffixes = np.where(self._for_smaller, np.int32(0), np.int32(_PENDING_SLOT))
        suffixes[
            self._bounds[1:][symbols] - 1 - _positions_in_runs(symbols[::-1])[::-1]
        ] = lms_suffixes
        _induce_sort(suffixes, self._larger_before, self._bounds[:-1].copy())

        suffixes[1:][self._for_smaller[1:]] = _PENDING_SLOT
        reversed_suffixes = suffixes[::-1].copy()
        _induce_sort(reversed_suffixes, self._smaller_before, size - self._bounds[1:])
        return reversed_suffixes[::-1]


def _induce_sort(
    suffixes: np.ndarray, prev_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan left to right, inserting each entry's preceding suffix at the head of its bucket.

    Entries before the first pending slot are independent of one another, so each such batch is
    processed in one vectorised step.
    """
    cursor, scan_size = 0, _MAX_SCAN_BATCH
    while cursor < len(suffixes):
        batch = suffixes[cursor : cursor + scan_size]
        batch = batch[: (batch == _PENDING_SLOT).argmax() or None]
        cursor = cursor + len(batch)
        scan_size = min(8 * len(batch) + 64, _MAX_SCAN_BATCH)

        symbols = prev_symbols.take(batch)
        (inducing_idx,) = symbols.nonzero()
        keys = symbols.take(inducing_idx).astype(np.int64) << 32 | inducing_idx
        keys.sort()
        symbols = keys >> 32
        suffixes[heads.take(symbols) + _positions_in_runs(symbols)] = (
            batch.take(keys & 0xFFFFFFFF) - 1
        )
        np.add.at(heads, symbols, 1)


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    positions = np.arange(len(values))
    starts = positions.copy()
    starts[1:] *= values[1:] != values[:-1]
    return positions - np.maximum.accumulate(starts)
