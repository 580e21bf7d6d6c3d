"""Fuzzy hash keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, so a fingerprint segment decodes to a 12-bit
index. Words at distance 1 from it decode to the same index or to one of five others. Two words that differ in one bit
have opposite parity, so only odd-parity words need to emit all these indices; even-parity words emit just their own.

With three differing bits across three segments, either each segment has one, or one segment has none and another has
at most one. Two fingerprints within distance 3 therefore share a key built from either three indices or an exact
segment and an index. Each fingerprint has about 50 keys of at least 33 bits each.
"""

from itertools import combinations, permutations

import numpy as np

from bellfield.llm.batches import lengths_to_offsets, concat_ranges

MAX_DISTANCE = 3
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
# (bit offset, width) of each segment. Segments are zero-padded to 23 bits.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_BIT_MASKS = 1 << np.arange(_LENGTH, dtype=np.int32)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: its remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> (_CHECK_BITS + shift) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(_BIT_MASKS, weight)],
        dtype=np.int32,
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to the index (top 12 bits) of its nearest codeword."""
    return (words ^ _SYNDROME_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def _find_nearby_codeword_indices(
    words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each word's distinct codeword indices, and the index count per word."""
    parity = np.bitwise_count(words)[:, None] & 1
    indices = np.sort(
        decode(words[:, None] ^ np.append(_BIT_MASKS[:width], np.int32(0)) * parity),
        axis=1,
    )
    is_distinct = np.diff(indices, axis=1, prepend=-1) != 0
    return indices[is_distinct], is_distinct.sum(axis=1)


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the fuzzy keys of signed 64-bit fingerprints, and the input row index of each key."""
    segments = [
        (fingerprints >> offset & (1 << width) - 1).astype(np.int32)
        for offset, width in _SEGMENTS
    ]
    exact = [
        (words, np.ones(len(words), dtype=np.int64), _LENGTH) for words in segments
    ]
    fuzzy = [
        (*_find_nearby_codeword_indices(words, width), _INDEX_BITS)
        for words, (_, width) in zip(segments, _SEGMENTS)
    ]
    layouts = [
        fuzzy,
        *([exact[i], fuzzy[j]] for i, j in permutations(range(len(segments)), 2)),
    ]
    all_keys, all_rows = [], []
    for layout_id, layout in enumerate(layouts):
        keys = np.full(len(fingerprints), layout_id)
        rows = np.arange(len(fingerprints))
        for values, counts, n_bits in layout:
            key_parts = values[
                concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
            ]
            keys = np.repeat(keys, counts[rows]) << n_bits | key_parts
            rows = np.repeat(rows, counts[rows])
        all_keys.append(keys)
        all_rows.append(rows)
    return np.concatenate(all_keys), np.concatenate(all_rows)
