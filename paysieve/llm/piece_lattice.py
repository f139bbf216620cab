"""SentencePiece segmentation as a best-path (Viterbi) search in the max-plus semiring.

A text's lattice has one edge per piece occurrence. For a unigram model, the highest-scoring path is
the model's segmentation. A BPE model merges greedily instead, but its output is the only path in
which every adjacent pair of pieces is also the encoding of that pair's concatenated text
(Berglund and van der Merwe, 2023). Assigning a weight of negative infinity to all other transitions
lets the same recurrence reproduce the BPE ids exactly.

Texts in this module are normalised, with the word boundary marker replaced by a plain space.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from paysieve.llm.arrays import to_list_array, sizes_to_offsets, run_starts, iter_slices
from paysieve.llm.word_cache import WordCache

_WORD_BOUNDARY_MARKER = "▁"
_CODE_BITS = 21
_SEPARATOR_CODE = (1 << _CODE_BITS) - 1
_LATTICE_BYTES = 1 << 18
_PAIR_CACHE_SIZE = 1 << 21
# Appending this protobuf field to a serialized model disables its normaliser: no character
# mapping, leading space or whitespace collapsing.
_WITHOUT_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class Vocabulary:
    """A model's vocabulary. SentencePiece provides the pieces, valid pairs and normaliser."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._bare = SentencePieceProcessor(model_proto=model + _WITHOUT_NORMALISER)
        self._merges = not _is_unigram_model(self._model)
        self._adds_space = self.normalise("a").startswith(" ")
        self.unknown = self._model.unk_id()

        ids = list(range(self._model.get_piece_size()))
        self._pieces = [
            piece.replace(_WORD_BOUNDARY_MARKER, " ")
            for piece in self._model.id_to_piece(ids)
        ]
        piece_encodings = self._segment(self._pieces)
        usable_ids = [i for i in ids if piece_encodings[i] == [i] and i != self.unknown]
        if any(" " in self._pieces[i].lstrip(" ") for i in usable_ids):
            raise ValueError(
                "pieces that reach from one word into the next are not supported"
            )
        self.lengths = np.ones(len(ids), np.int64)
        self.lengths[usable_ids] = [len(self._pieces[i]) for i in usable_ids]
        self.longest = int(self.lengths.max())
        self._scores = np.array(self._model.get_score(ids))
        self._scores[self.unknown] = self._scores[usable_ids].min() - 10

        self._build_trie(usable_ids)
        self._surfaces = pa.array(map(self._surface, ids), pa.binary())
        self._byte_ids = [i for i in ids if self._model.is_byte(i)]
        self._forget_pairs()
        self._cache = WordCache(self._encode_words)

    def normalise(self, text: str) -> str:
        return self._model.normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")

    def encode(self, normalised_texts: Sequence[str]) -> pa.ListArray:
        """Return token ids per text. Words are encoded independently, as no piece spans two."""
        encoded = [text.encode() for text in normalised_texts]
        content = b"".join(encoded)
        offsets = sizes_to_offsets([len(text) for text in encoded])
        is_space = np.frombuffer(content, np.uint8) == ord(" ")
        is_start = np.zeros(len(content) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[offsets] = True

        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, content))
        )
        return self._cache.encode(
            to_list_array(np.searchsorted(starts, offsets), words)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, replacing invalid UTF-8 with U+FFFD."""
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self._pieces))
        surfaces = self._surfaces.take(
            np.where(is_valid, flat_ids, self.unknown).astype(np.int32)
        )
        joined = pc.binary_join(to_list_array(offsets, surfaces), b"").to_pylist()
        prefix = b" " * self._adds_space
        texts = [
            text_bytes.removeprefix(prefix).decode(errors="replace")
            for text_bytes in joined
        ]
        return pa.array(texts, pa.string())

    def weights(self, previous_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return each piece's transition score given the corresponding previous piece."""
        if not self._merges:
            return self._scores[pieces]
        pair_keys = previous_pieces.astype(np.int64) * len(self._pieces) + pieces
        indices = np.searchsorted(self._pairs, pair_keys)
        if (is_new := self._pairs[indices] != pair_keys).any():
            self._learn_pairs(np.unique(pair_keys[is_new]))
            indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._may_follow[indices], self._scores[pieces], -np.inf)

    def occurrences(
        self, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match. The input must end in a separator."""
        starts = np.flatnonzero(code_points != _SEPARATOR_CODE)
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for length in range(1, self.longest + 1):
            branch_keys = nodes << _CODE_BITS | code_points[starts + length - 1]
            indices = np.searchsorted(self._branches, branch_keys)
            nodes = np.where(
                self._branches[indices] == branch_keys, self._children[indices], 0
            )
            pieces = self._piece_at[nodes]
            is_edge = (pieces != self.unknown) | (length == 1)
            matches.append([starts[is_edge], starts[is_edge] + length, pieces[is_edge]])
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
        return tuple(np.concatenate(matches, axis=1))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if len(self._pairs) > _PAIR_CACHE_SIZE:
            self._forget_pairs()
        lattices = (
            Lattice(self, words[s].to_pylist())
            for s in iter_slices(words, _LATTICE_BYTES)
        )
        return pa.concat_arrays(
            [self._ids_on_best_paths(lattice) for lattice in lattices]
        )

    def _ids_on_best_paths(self, lattice: Lattice) -> pa.ListArray:
        ids, ends = lattice.best_paths()
        offsets = np.searchsorted(ends, lattice.offsets)
        unknown_indices = np.flatnonzero(ids == self.unknown)
        if self._byte_ids and len(unknown_indices):
            fallback_bytes = [
                chr(code).encode()
                for code in lattice.characters[ends[unknown_indices] - 1]
            ]
            counts = np.ones(len(ids), np.int64)
            counts[unknown_indices] = [len(char_bytes) for char_bytes in fallback_bytes]
            ids = np.repeat(ids, counts)
            offsets = sizes_to_offsets(counts)[offsets]
            ids[ids == self.unknown] = [
                self._byte_ids[byte] for byte in b"".join(fallback_bytes)
            ]
        return to_list_array(offsets, ids)

    def _build_trie(self, usable_ids: list[int]) -> None:
        children, piece_by_node = {}, [self.unknown]
        for piece_id in usable_ids:
            node = 0
            for character in self._pieces[piece_id]:
                node = children.setdefault(
                    node << _CODE_BITS | ord(character), len(piece_by_node)
                )
                if node == len(piece_by_node):
                    piece_by_node.append(self.unknown)
            piece_by_node[node] = piece_id
        children[np.iinfo(np.int64).max] = 0
        self._branches, self._children = np.array(sorted(children.items())).T.copy()
        self._piece_at = np.array(piece_by_node)

    def _forget_pairs(self) -> None:
        self._pairs, self._may_follow = np.array([np.iinfo(np.int64).max]), np.array(
            [False]
        )

    def _learn_pairs(self, new_keys: np.ndarray) -> None:
        pairs = np.column_stack(np.divmod(new_keys, len(self._pieces))).tolist()
        encodings = self._segment(
            [self._pieces[left] + self._pieces[right] for left, right in pairs]
        )
        is_valid = [
            pair == ids or self.unknown in pair for pair, ids in zip(pairs, encodings)
        ]
        indices = np.searchsorted(self._pairs, new_keys)
        self._pairs = np.insert(self._pairs, indices, new_keys)
        self._may_follow = np.insert(self._may_follow, indices, is_valid)

    def _segment(self, texts: list[str]) -> list[list[int]]:
        return self._bare.encode(texts, num_threads=1)

    def _surface(self, piece_id: int) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes([int(self._pieces[piece_id].strip("<>"), 16)])
        if self._model.is_control(piece_id) or piece_id == self.unknown:
            return self._model.decode([piece_id]).encode()
        return self._pieces[piece_id].encode()


class Lattice:
    """A segmentation lattice over a batch of texts, concatenated with a separator after each."""

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[str]) -> None:
        self._vocabulary = vocabulary
        sizes = [len(text) + 1 for text in texts]
        self.offsets = sizes_to_offsets(sizes)
        self.characters = to_code_points("\0".join(texts))
        self.characters[self.offsets[1:] - 1] = _SEPARATOR_CODE

        # Each step processes all edges that start at the same offset within their text.
        starts, ends, pieces = vocabulary.occurrences(self.characters)
        steps = starts - np.repeat(self.offsets[:-1], sizes)[starts]
        order = np.argsort(steps.astype(np.min_scalar_type(max(sizes))), kind="stable")
        self._edges = starts[order], ends[order], pieces[order]
        self._steps = [*run_starts(steps[order]).tolist(), len(order)]

    def forward(self, best_scores: np.ndarray, last_pieces: np.ndarray) -> None:
        """Compute the score and last piece of the best path to each position, in place.

        Both arrays must be initialised at the path start positions. If they are 2-D, each column
        is an independent search over the same edges.
        """
        for step_start, step_end in pairwise(self._steps):
            start, end, piece = (edges[step_start:step_end] for edges in self._edges)
            piece = piece[:, None] if best_scores.ndim > 1 else piece
            scores = best_scores[start] + self._vocabulary.weights(
                last_pieces[start], piece
            )
            last_pieces[end] = np.where(
                scores > best_scores[end], piece, last_pieces[end]
            )
            best_scores[end] = np.maximum(scores, best_scores[end])

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece ids on the best path through each text, and their end positions."""
        starts = self.offsets[:-1]
        positions = self.offsets[1:] - 1
        best_scores = np.full(len(self.characters), -np.inf)
        last_pieces = np.full(len(self.characters), self._vocabulary.unknown, np.int32)
        best_scores[starts] = 0
        self.forward(best_scores, last_pieces)

        on_path = np.zeros(len(self.characters), bool)
        while (is_active := positions > starts).any():
            starts = starts[is_active]
            positions = positions[is_active]
            on_path[positions] = True
            positions = positions - self._vocabulary.lengths[last_pieces[positions]]
        return last_pieces[on_path], np.flatnonzero(on_path)


def to_code_points(text: str) -> np.ndarray:
    """Return the code points of ``text``, followed by a separator."""
    return np.append(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), np.int32(_SEPARATOR_CODE)
    )


def _is_unigram_model(model: SentencePieceProcessor) -> bool:
    """Return whether ``model`` is a unigram model, the only type that supports n-best encoding."""
    try:
        return bool(model.nbest_encode("a", nbest_size=1))
    except RuntimeError:
        return False
