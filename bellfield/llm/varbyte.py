"""Byte-aligned variable-length encoding of 32-bit integers, with the lengths in separate control bytes.

The layout follows Lemire, Kurz and Rupp, "Stream VByte" (2018). A value takes one to four little-endian data
bytes. Each control byte stores ``length - 1`` for four values, with the first in its two lowest bits.
"""

import numpy as np

# Lookup tables by control byte: the lengths of its four values, and which of their sixteen bytes are stored.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(n_values: int) -> int:
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    padded = np.zeros(4 * control_size(len(values)), dtype="<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode ``n_values`` integers, using one table lookup per control byte to position its data bytes."""
    unpacked = np.zeros(16 * len(control), dtype=np.uint8)
    unpacked[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return unpacked.view("<u4")[:n_values]
