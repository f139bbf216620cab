"""Per-worker cache of token ids by word, for tokenizers that encode words independently."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysieve.llm.arrays import to_list_array, sizes_to_offsets

CACHE_BYTES = 48 * 1024 * 1024


class WordCache:
    """Caches the token ids returned by ``encode_words``, evicting all entries when full."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        words = texts.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = sizes_to_offsets(pc.list_value_length(texts).to_numpy())
        return to_list_array(ids.offsets.to_numpy()[word_offsets], ids.values)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        # Build the hash table on the small side (this batch) and probe it with the cached words.
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[matches[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_idx)
