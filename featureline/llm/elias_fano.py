"""Elias-Fano encoding of sorted integers, with random access that does not decode the whole sequence.

n values spanning a range of u take about n * (2 + log2(u / n)) bits. The low bits of each value are packed verbatim.
For the high bits, the i-th value sets bit (high part + i) of a bit vector, so selecting the i-th set bit recovers them.
Select uses a rank index with a 32-bit cumulative popcount per 512-bit block, which adds 1/16 to the vector's size.
"""

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BYTES = 64
# Little-endian header: value count, first value, low-bit width and block count.
_HEADER = struct.Struct("<IqBI")
# Lookup table for the position of the k-th set bit in a byte, indexed by [byte, k].
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of signed 64-bit integers. Index it with an array of indexes."""

    count: int
    first: int
    low_width: int
    ones_before: np.ndarray
    high_blocks: np.ndarray
    low_bytes: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("the numbers must not decrease")
        first, last = (int(values[0]), int(values[-1])) if len(values) else (0, 0)
        low_width = max(((last - first) // max(len(values), 1)).bit_length() - 1, 0)
        offsets = (values - first).view(np.uint64)

        bit_positions = (offsets >> low_width).astype(np.int64) + np.arange(len(values))
        high_bits = np.zeros(
            (bit_positions.max(initial=0) // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES),
            bool,
        )
        high_bits.flat[bit_positions] = True
        block_popcounts = high_bits.sum(axis=1)
        low_bits = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(-1, 8), 1, low_width, "little"
        )
        return cls(
            len(values),
            first,
            low_width,
            (np.cumsum(block_popcounts) - block_popcounts).astype("<u4"),
            np.packbits(high_bits, axis=1, bitorder="little"),
            np.packbits(low_bits, bitorder="little"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, first, low_width, num_blocks = _HEADER.unpack_from(data)
        ones_before = np.frombuffer(data, "<u4", num_blocks, _HEADER.size)
        payload = np.frombuffer(
            data, np.uint8, offset=_HEADER.size + ones_before.nbytes
        )
        high_bytes, low_bytes = np.split(payload, [num_blocks * _BLOCK_BYTES])
        return cls(
            count,
            first,
            low_width,
            ones_before,
            high_bytes.reshape(num_blocks, _BLOCK_BYTES),
            low_bytes,
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            self.count, self.first, self.low_width, len(self.ones_before)
        )
        return (
            header
            + self.ones_before.tobytes()
            + self.high_blocks.tobytes()
            + self.low_bytes.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"the sequence holds {self.count} numbers")
        offsets = (self._select(indexes) - indexes).astype(np.uint64) << self.low_width
        for bit in range(self.low_width):
            bit_positions = indexes * self.low_width + bit
            offsets |= (
                self.low_bytes[bit_positions >> 3] >> (bit_positions & 7) & 1
            ).astype(np.uint64) << bit
        return offsets.view(np.int64) + self.first

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, locating the block, then byte, then bit."""
        block_idx = np.searchsorted(self.ones_before, ranks, side="right") - 1
        rank_in_block = ranks - self.ones_before[block_idx]
        blocks = self.high_blocks[block_idx]
        cum_popcounts = np.cumsum(np.bitwise_count(blocks), axis=1, dtype=np.int16)
        row_idx = np.arange(len(ranks))
        byte_idx = (cum_popcounts <= rank_in_block[:, None]).sum(axis=1)
        rank_in_byte = (
            rank_in_block
            - cum_popcounts[row_idx, byte_idx]
            + np.bitwise_count(blocks[row_idx, byte_idx])
        )
        return (block_idx * _BLOCK_BYTES + byte_idx) * 8 + _SELECT_IN_BYTE[
            blocks[row_idx, byte_idx], rank_in_byte
        ]
