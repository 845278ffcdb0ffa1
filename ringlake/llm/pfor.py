"""Token shard file format, using patched frame-of-reference (PFOR) compression (Zukowski et al., 2006).

The token IDs of a shard's documents are concatenated and split into blocks of 256. Each block stores its minimum and
the deltas from that minimum, bit-packed at the width needed for a given percentile of them. The high bits of the
remaining outliers are stored in an exception list. An index of block offsets allows random access to any range.

All numbers are little-endian. A file contains these sections, in order:

| Section | Contents |
| --- | --- |
| header | `RLPFOR01`; document count; block count; bytes per exception value |
| documents | per document: `doc_id` and token count |
| index | per block, plus an end sentinel: minimum, first bit plane, first exception |
| planes | per block and bit position, least significant first: that bit of each of the 256 deltas |
| places | per exception: its position within the block |
| excess | per exception: the high bits beyond the block's bit width |
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from ringlake.llm.arrays import lengths_to_offsets

BLOCK = 256

_MAGIC = b"RLPFOR01"
_HEADER = struct.Struct("<8sQQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4")])
_INDEX_ENTRY_DTYPE = np.dtype(
    [("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")]
)
_PLANE_DTYPE = np.dtype((np.uint8, BLOCK // 8))
_BLOCKS_PER_STEP = 512


@dataclass(frozen=True)
class Shard:
    """The sections of a shard file. Parsed sections are views of the input buffer, which may be memory-mapped."""

    documents: np.ndarray
    index: np.ndarray
    planes: np.ndarray
    places: np.ndarray
    excess: np.ndarray

    @classmethod
    def compress(
        cls,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        token_ids: np.ndarray,
        percentile: float = 0.9,
    ) -> Shard:
        """Compress a non-empty array of uint32 `token_ids` into a shard."""
        blocks = np.pad(token_ids, (0, -len(token_ids) % BLOCK), mode="edge").reshape(
            -1, BLOCK
        )
        batches = (
            blocks[start : start + _BLOCKS_PER_STEP]
            for start in range(0, len(blocks), _BLOCKS_PER_STEP)
        )
        compressed = zip(*(_compress_blocks(batch, percentile) for batch in batches))
        minimums, widths, exception_counts, planes, positions, high_bits = map(
            np.concatenate, compressed
        )
        documents = np.rec.fromarrays([doc_ids, lengths], _DOCUMENT_DTYPE)
        index = np.rec.fromarrays(
            [
                np.append(minimums, 0),
                lengths_to_offsets(widths),
                lengths_to_offsets(exception_counts),
            ],
            _INDEX_ENTRY_DTYPE,
        )
        bytes_per_exception = np.min_scalar_type(high_bits.max(initial=0)).itemsize
        return cls(
            documents,
            index,
            planes,
            positions,
            high_bits.astype(f"<u{bytes_per_exception}"),
        )

    @classmethod
    def parse(cls, buffer: bytes) -> Shard:
        """Deserialize a shard. Raises ValueError if the buffer is not a complete shard."""
        if len(buffer) < _HEADER.size or bytes(buffer[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("Not a token shard")
        _, n_documents, n_blocks, bytes_per_exception = _HEADER.unpack_from(buffer)
        offset = _HEADER.size

        def read_section(dtype: np.dtype | str, count: int) -> np.ndarray:
            nonlocal offset
            values = np.frombuffer(buffer, dtype, count, offset)
            offset += values.nbytes
            return values

        documents, index = read_section(_DOCUMENT_DTYPE, n_documents), read_section(
            _INDEX_ENTRY_DTYPE, n_blocks + 1
        )
        _, n_planes, n_exceptions = index[-1].tolist()
        planes, positions = read_section(_PLANE_DTYPE, n_planes), read_section(
            "u1", n_exceptions
        )
        return cls(
            documents,
            index,
            planes,
            positions,
            read_section(f"<u{bytes_per_exception}", n_exceptions),
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(
            _MAGIC, len(self.documents), len(self.index) - 1, self.excess.itemsize
        )
        sections = (self.documents, self.index, self.planes, self.places, self.excess)
        return b"".join([header, *(section.tobytes() for section in sections)])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token IDs in [`start`, `end`), decoding only the blocks that contain them."""
        start_block = start // BLOCK
        end_block = -(-end // BLOCK)
        token_ids = np.empty((end_block - start_block, BLOCK), "<u4")
        for low in range(start_block, end_block, _BLOCKS_PER_STEP):
            high = min(low + _BLOCKS_PER_STEP, end_block)
            token_ids[low - start_block : high - start_block] = self._expand_blocks(
                self.index[low : high + 1]
            )
        return token_ids.reshape(-1)[
            start - start_block * BLOCK : end - start_block * BLOCK
        ]

    def _expand_blocks(self, index: np.ndarray) -> np.ndarray:
        widths = np.diff(index["plane"])
        planes = np.zeros((len(widths), widths.max()), _PLANE_DTYPE)
        planes[np.arange(widths.max()) < widths[:, None]] = self.planes[
            index["plane"][0] : index["plane"][-1]
        ]
        byte_lanes = np.zeros((4, len(widths), BLOCK), np.uint8)
        for bit in range(widths.max()):
            byte_lanes[bit // 8] |= np.unpackbits(planes[:, bit], axis=1) * np.uint8(
                1 << bit % 8
            )
        deltas = np.stack(byte_lanes, axis=2).view("<u4")[:, :, 0]
        exceptions = slice(index["exception"][0], index["exception"][-1])
        block_ids = np.repeat(np.arange(len(widths)), np.diff(index["exception"]))
        deltas[block_ids, self.places[exceptions]] |= (
            self.excess[exceptions].astype(np.uint32) << widths[block_ids]
        )
        return deltas + index["minimum"][:-1, None]


def _compress_blocks(blocks: np.ndarray, percentile: float) -> tuple[np.ndarray, ...]:
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = round(percentile * (BLOCK - 1))
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.uint32)
    byte_lanes = [
        (deltas >> shift).astype(np.uint8) for shift in range(0, widths.max(), 8)
    ]
    planes = np.empty((len(blocks), widths.max()), _PLANE_DTYPE)
    for bit in range(widths.max()):
        planes[:, bit] = np.packbits(
            byte_lanes[bit // 8] & np.uint8(1 << bit % 8), axis=1
        )
    high_bits = deltas >> widths[:, None]
    exception_indices = np.flatnonzero(high_bits > 0)
    return (
        minimums,
        widths,
        np.bincount(exception_indices // BLOCK, minlength=len(blocks)),
        planes[np.arange(widths.max()) < widths[:, None]],
        (exception_indices % BLOCK).astype(np.uint8),
        high_bits.reshape(-1)[exception_indices],
    )
