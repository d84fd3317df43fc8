"""Reader and writer for the token shard file format.

    chunks     for each chunk of `chunk_ids` token ids (the last may be shorter), one zstandard frame per byte plane
    index      an Arrow stream with each chunk's file `offset` and `plane_sizes`
    documents  an Arrow stream with each document's `doc_id` and `n_tokens`, in order
    trailer    the index offset, the documents offset and `chunk_ids` (little-endian, 64 bits each), then `MAGIC`

The token at position i is in chunk `i // chunk_ids`, so any range can be read without scanning the whole file.
"""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa

from musterbook.llm.arrays import sizes_to_offsets
from musterbook.llm.planes import compress_byte_planes, expand_planes

MAGIC = b"PLANES01"
_TRAILER_FORMAT = "<QQQ8s"


class ShardWriter:
    """Streams documents to a shard file, buffering less than one chunk of token ids plus 16 bytes per document."""

    def __init__(self, file: pa.NativeFile, chunk_ids: int, level: int):
        self._file = file
        self._chunk_ids = chunk_ids
        self._level = level
        self._pending = np.empty(0, np.uint8)
        self._index: list[dict] = []
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents, given their token counts and their concatenated token ids."""
        # Copy `doc_ids`, since a slice would keep the whole batch of texts in memory.
        self._documents.append(
            pa.record_batch(
                {"doc_id": pa.concat_arrays([doc_ids]), "n_tokens": lengths}
            )
        )
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the last chunk, then write the tables and trailer. At least one document must have been added."""
        if len(self._pending):
            self._write_chunk()
        index_offset = self._write_table(pa.Table.from_pylist(self._index))
        documents_offset = self._write_table(
            pa.Table.from_batches(self._documents).combine_chunks()
        )
        self._file.write(
            struct.pack(
                _TRAILER_FORMAT, index_offset, documents_offset, self._chunk_ids, MAGIC
            )
        )

    def _write_chunk(self) -> None:
        frames = compress_byte_planes(self._pending[: self._chunk_ids], self._level)
        self._index.append(
            {"offset": self._file.tell(), "plane_sizes": list(map(len, frames))}
        )
        self._file.write(b"".join(frames))
        self._pending = self._pending[self._chunk_ids :]

    def _write_table(self, table: pa.Table) -> int:
        offset = self._file.tell()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        self._file.write(sink.getvalue())
        return offset


class ShardReader:
    """Random-access reader for one shard. Raises ValueError if the file is incomplete."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(file.size() - struct.calcsize(_TRAILER_FORMAT), 0)
        trailer = self._read(trailer_offset, file.size())
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        index_offset, documents_offset, self.chunk_ids, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self.index = (
            pa.ipc.open_stream(self._read(index_offset, documents_offset))
            .read_all()
            .to_pylist()
        )
        self.documents = pa.ipc.open_stream(
            self._read(documents_offset, trailer_offset)
        ).read_next_batch()

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the non-empty range [start, end), reading only the chunks that overlap it."""
        first_chunk, start_in_chunk = divmod(start, self.chunk_ids)
        chunks = [
            self._chunk(**entry)
            for entry in self.index[first_chunk : (end - 1) // self.chunk_ids + 1]
        ]
        return np.concatenate(chunks)[start_in_chunk : start_in_chunk + end - start]

    def _chunk(self, offset: int, plane_sizes: list[int]) -> np.ndarray:
        frames = self._read(offset, offset + sum(plane_sizes))
        return expand_planes(
            [
                frames[start:end]
                for start, end in pairwise(sizes_to_offsets(plane_sizes))
            ]
        )

    def _read(self, start: int, end: int) -> bytes:
        return self._file.read_at(end - start, start)
