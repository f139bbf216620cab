"""Fixed-width bit packing for unsigned integers.

Value ``i`` starts at bit ``i * width``, counting from the least significant bit of the first byte.
A group of eight values fills exactly ``width`` bytes, so every eighth value has the same offset
within its group, and each of the eight lanes takes one strided NumPy operation.
"""

from __future__ import annotations

import numpy as np

_LANES = 8
_WORD_BYTES = 8


def bits_needed(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    """Pack ``ids`` at ``width`` bits each into the fewest bytes, zero-padding the last byte."""
    if not 1 <= width <= 32:
        raise ValueError("the width must be from 1 to 32 bits")
    if len(ids) and not 0 <= ids.min() <= int(ids.max()) < 1 << width:
        raise ValueError(f"an id does not fit in {width} bits")
    num_groups = -(-len(ids) // _LANES)
    padded = np.zeros(num_groups * _LANES, np.uint64)
    padded[: len(ids)] = ids

    words = np.zeros((num_groups, width // _WORD_BYTES + 1), "<u8")
    for lane in range(_LANES):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= padded[lane::_LANES] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= padded[lane::_LANES] >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values at indices ``[start, stop)``, reading only the groups that contain them."""
    if stop <= start:
        return np.empty(0, np.uint32)
    first_group, num_skipped = divmod(start, _LANES)
    num_groups = -(-stop // _LANES) - first_group
    group_bytes = memoryview(packed)[
        first_group * width : (first_group + num_groups) * width
    ]
    padded = bytes(group_bytes).ljust(num_groups * width + _WORD_BYTES, b"\0")

    ids = np.empty((num_groups, _LANES), "<u4")
    for lane in range(_LANES):
        offset, shift = divmod(lane * width, 8)
        words = np.ndarray(num_groups, "<u8", padded, offset, (width,))
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return ids.ravel()[num_skipped : num_skipped + stop - start]
