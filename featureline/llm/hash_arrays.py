"""Build, sort and search arrays of 64-bit hashes. Their uniform distribution makes sorting and searching cheap."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from featureline.llm.tasks import utf8_bytes

# The multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 48
_INTERPOLATIONS = 3
_WINDOW_STEPS = (16, 8, 4, 2, 1)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order and without truncation, and the word count of each text.

    Short words are hashed in vectorized passes of eight bytes each. The few long words are hashed individually.
    """
    # Pad with spaces to separate the texts and allow the last word to be read in full 8-byte blocks.
    data, offsets = utf8_bytes(
        pc.binary_replace_slice(texts, 2**31 - 1, 2**31 - 1, " " * 8)
    )
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    hashes = lengths.view(np.uint64) * GOLDEN_RATIO
    pending = slice(None)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        block = blocks[byte_offset:][starts[pending]] & _LOW_BYTE_MASKS.take(
            remaining_bytes, mode="clip"
        )
        hashes[pending] = _mix_bits(block ^ hashes[pending])
        pending = (
            pending[remaining_bytes > 8]
            if byte_offset
            else np.flatnonzero(remaining_bytes > 8)
        )
    for word_idx in pending:
        hashes[word_idx] = xxh3_64_intdigest(
            data[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash in that array.

    Sorting values is many times faster than argsort, so each original index is packed into its hash's low bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order.take(np.argsort(sorted_hashes, kind="stable"))
        sorted_hashes.sort(kind="stable")

    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    inverse_indexes = np.empty(len(hashes), np.int32)
    inverse_indexes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes.take(np.flatnonzero(is_first)), inverse_indexes.astype(np.intp)


def find_hashes(sorted_hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in the distinct, ascending `sorted_hashes`, or a neighbour's index if it is absent.

    Interpolation search lands within a few positions of the target, touching three memory pages where binary search
    touches a dozen. Targets that it misses fall back to binary search.
    """
    last_idx = len(sorted_hashes) - 1
    density = last_idx / (float(sorted_hashes[-1] - sorted_hashes[0]) + 1)
    indexes = last_idx // 2
    for _ in range(_INTERPOLATIONS):
        indexes = (
            (indexes + (targets - sorted_hashes.take(indexes)).view(np.int64) * density)
            .clip(0, last_idx)
            .astype(np.intp)
        )
    indexes -= _WINDOW_STEPS[0]
    for step in _WINDOW_STEPS:
        indexes += step * (sorted_hashes.take(indexes + step, mode="clip") <= targets)
    is_missed = (sorted_hashes.take(indexes, mode="clip") > targets) | (
        sorted_hashes.take(indexes + 1, mode="clip") <= targets
    )
    indexes[is_missed] = np.searchsorted(sorted_hashes, targets[is_missed])
    return indexes.clip(0, last_idx)


def _mix_bits(bits: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer in place."""
    for shift, multiplier in ((30, _MIX_FIRST), (27, _MIX_SECOND)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits
