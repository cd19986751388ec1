"""A bit-packed file format for token ids, using only as many bits per id as the vocabulary requires.

All integers are little-endian. The file layout is:

- blocks with a fixed number of ids (the last may be shorter); ids are packed least significant bit first, and
  each block is zero-padded to a multiple of 64 ids
- the byte offset of each block, followed by the end offset of the last block (int64)
- the token offset of each document, followed by the total token count (int64)
- each document's ``doc_id`` (int64), then a null mask with one byte per document (1 means null)
- a trailer: block count and document count (uint64), ids per block and bits per id (uint32), and the signature
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from veilflow.llm.arrays import lengths_to_offsets
from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_IDS = 1 << 16

_SIGNATURE = b"TOKBITS1"
_TRAILER = "<QQII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack each group of 64 ids into ``bits`` words, so each lane has the same word index and shift in all groups."""
    lanes = (
        np.pad(ids, (0, -len(ids) % 64)).reshape(-1, 64).T.astype(np.uint64, order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), dtype="<u8")
    for lane, values in enumerate(lanes):
        word_index, shift = divmod(lane * bits, 64)
        words[word_index] |= values << np.uint64(shift)
        if shift + bits > 64:
            words[word_index + 1] |= values >> np.uint64(64 - shift)
    return words.T.tobytes()


def unpack(block: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Unpack ids ``[start, stop)`` from a block, extracting each from the 64-bit word at its byte offset."""
    unaligned_words = np.ndarray(
        len(block), dtype="<u8", buffer=block + bytes(8), strides=(1,)
    )
    bit_offsets = np.arange(start * bits, stop * bits, bits)
    words = unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return words.astype("<u4") & np.uint32((1 << bits) - 1)


class TokenWriter:
    """Writes documents to a stream block by block. Only their lengths and ``doc_id`` stay in memory."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._waiting = np.empty(0, dtype=np.uint32)
        self._block_sizes: list[int] = []
        self._lengths = [np.empty(0, dtype=np.int64)]
        self._doc_ids = [pa.array([], pa.int64())]
        self.n_docs = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        # Copy the ids, since a slice would keep the texts of the same batch in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_docs += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        doc_ids = pa.concat_arrays(self._doc_ids)
        index = [
            lengths_to_offsets(self._block_sizes),
            lengths_to_offsets(np.concatenate(self._lengths)),
            doc_ids.fill_null(0),
        ]
        self._stream.write(np.concatenate(index).astype("<i8").tobytes())
        self._stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
        sizes = len(self._block_sizes), self.n_docs, self._block_ids, self._bits
        self._stream.write(struct.pack(_TRAILER, *sizes, _SIGNATURE))

    def _write_block(self) -> None:
        block = pack(self._waiting[: self._block_ids], self._bits)
        self._waiting = self._waiting[self._block_ids :]
        self._stream.write(block)
        self._block_sizes.append(len(block))


class TokenReader:
    """Provides random access to the token ids in an open file, reading only the required blocks."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        index_end = stream.seek(0, 2) - _TRAILER_BYTES
        trailer = self._bytes(max(index_end, 0), index_end + _TRAILER_BYTES)
        if index_end < 0 or not trailer.endswith(_SIGNATURE):
            raise ValueError("This is not a complete token file")
        n_blocks, n_docs, self._block_ids, self.bits, _ = struct.unpack(
            _TRAILER, trailer
        )
        n_entries = n_blocks + 2 * n_docs + 2
        index = self._bytes(index_end - 8 * n_entries - n_docs, index_end)
        entries = np.frombuffer(index, "<i8", n_entries)
        self._block_offsets, self.bounds, doc_ids = np.split(
            entries, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index[8 * n_entries :], bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        token_ids = np.empty(stop - start, dtype="<u4")
        pos = start
        while pos < stop:
            block_index, offset = divmod(pos, self._block_ids)
            count = min(stop - pos, self._block_ids - offset)
            block = self._bytes(*self._block_offsets[block_index : block_index + 2])
            token_ids[pos - start :][:count] = unpack(
                block, self.bits, offset, offset + count
            )
            pos += count
        return token_ids

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index."""
        return self.ids(self.bounds[doc_index], self.bounds[doc_index + 1])

    def _bytes(self, start: int, stop: int) -> bytes:
        self._stream.seek(int(start))
        return self._stream.read(int(stop - start))
