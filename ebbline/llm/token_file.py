"""File format for token ids using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are ranked by their frequency in the file, and each rank is split into bytes. Level 0 stores every
token's least significant byte and a continuation bitmap marking the tokens that have more bytes. Level 1
stores the next byte of only those tokens, and so on. A token's index in the next level is the number of
set bits before it, computed from a rank directory plus a popcount of at most 511 bits. Random access
therefore takes three small reads per level, with no block decoding.

All numbers are little-endian. The file layout is:

    magic                8 bytes
    counts               3 x int64: documents, distinct ids, levels
    level sizes          int64 per level
    document table       per document: int64 id, int64 end token offset, and a 1-byte flag set if the id is null
    ids by rank          uint32 per distinct id
    per level            data bytes; then, except on the last level, the bitmap and an int64 rank per 512 bits
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbline.llm.batches import sizes_to_offsets

MAGIC = b"EBBDAC01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("unnamed", "?")])

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def _count_blocks(size: int) -> int:
    """Return the number of blocks needed to support a rank query at every position, including the end."""
    return size // _BLOCK_BITS + 1


def write_tokens(
    stream: pa.NativeFile, documents: np.ndarray, token_batches: Sequence[np.ndarray]
) -> None:
    """Write a ``DOCUMENT_DTYPE`` table and its token ids, which must be given as non-empty batches."""
    vocab_size = int(max(batch.max() for batch in token_batches)) + 1
    frequencies = sum(
        np.bincount(batch, minlength=vocab_size) for batch in token_batches
    )
    rank_to_id = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ]
    id_to_rank = np.zeros(vocab_size, np.min_scalar_type(len(rank_to_id)))
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    remaining = np.concatenate([id_to_rank.take(batch) for batch in token_batches])
    level_sizes = []
    sections = []
    while len(remaining):
        level_sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        if has_next_byte.any():
            bitmap = np.packbits(has_next_byte, bitorder="little")
            bitmap = np.pad(
                bitmap, (0, _count_blocks(len(remaining)) * _BLOCK_BYTES - len(bitmap))
            )
            rank_directory = sizes_to_offsets(
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            )[:-1]
            sections += [bitmap, rank_directory.astype("<i8")]
        remaining = remaining.compress(has_next_byte) >> 8
    counts = np.array(
        [len(documents), len(rank_to_id), len(level_sizes), *level_sizes], "<i8"
    )
    for section in (
        MAGIC,
        counts,
        documents.tobytes(),
        rank_to_id.astype("<u4"),
        *sections,
    ):
        stream.write(section)


class _LevelOffsets(NamedTuple):
    """File offsets of a level's data bytes, continuation bitmap and rank directory."""

    chunks: int
    bitmap: int
    ranks: int


class TokenFile:
    """Random-access reader for an open token file that reads only the bytes needed for the requested tokens."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._n_documents, n_distinct, n_levels = self._array("<i8", 3, 8).tolist()
        self._documents_at = 32 + 8 * n_levels
        offset = self._documents_at + DOCUMENT_DTYPE.itemsize * self._n_documents
        self._by_rank = self._array("<u4", n_distinct, offset)
        offset += self._by_rank.nbytes
        level_sizes = self._array("<i8", n_levels, 32).tolist()
        self.n_tokens, self._levels = level_sizes[0], []
        for size in level_sizes:
            self._levels.append(
                _LevelOffsets(
                    offset,
                    offset + size,
                    offset + size + _count_blocks(size) * _BLOCK_BYTES,
                )
            )
            offset = self._levels[-1].ranks + 8 * _count_blocks(size)

    def _array(self, dtype: np.dtype | str, count: int, offset: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype, count
        )

    def documents(self) -> np.ndarray:
        """Return the document table as a ``DOCUMENT_DTYPE`` array."""
        return self._array(DOCUMENT_DTYPE, self._n_documents, self._documents_at)

    def read(self, start: int, count: int = 1) -> np.ndarray:
        """Return ``count`` token ids starting at position ``start``."""
        if not 0 <= start <= start + count <= self.n_tokens:
            raise IndexError(f"tokens {start} to {start + count} of {self.n_tokens}")
        return self._by_rank.take(self._ranks(0, start, count))

    def _ranks(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._array("u1", count, level.chunks + start).astype(np.uint32)
        if count and depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, _BLOCK_BITS)
            bitmap = self._array(
                "u1", (bit_offset + count + 7) // 8, level.bitmap + block * _BLOCK_BYTES
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            continuation_indices = np.flatnonzero(bits[bit_offset : bit_offset + count])
            next_level_start = self._array("<i8", 1, level.ranks + 8 * block)[
                0
            ] + np.count_nonzero(bits[:bit_offset])
            values[continuation_indices] |= (
                self._ranks(depth + 1, int(next_level_start), len(continuation_indices))
                << 8
            )
        return values
