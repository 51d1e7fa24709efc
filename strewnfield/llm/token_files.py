"""Token-id files that give single documents without decompressing the rest.

A file holds one zstandard frame per document, in ascending ``doc_id`` order,
then a skippable frame with the document ids, then the seek table of the
public zstandard seekable format: compressed size, content size and XXH64
checksum of every frame. Any zstandard tool can decompress the file as a whole.

Index frame: unsigned 32-bit id width in bytes, unsigned 64-bit number of
documents with a null id (they come first), then every ``doc_id`` as a signed
64-bit integer. All numbers are little-endian.
"""

from __future__ import annotations

import functools
import operator
import struct
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewnfield.llm.token_ids import share_tokenizer, worker_encoder
from strewnfield.session import require_checkpoint_dir

#: Magic numbers of the public format: skippable frames and the seek table's end.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_ENTRY = np.dtype([("compressed", "<u4"), ("content", "<u4"), ("checksum", "<u4")])
_READ_BYTES = 8 << 20

_MANIFEST = "path string, documents long, tokens long, first_id long, last_id long"
_DOCUMENT = "doc_id long, start long, ids binary"


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; ``file:/x`` is how Hadoop writes local ones."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Appends documents to an open binary stream; ``close`` adds index and seek table."""

    def __init__(self, stream, id_bytes: int) -> None:
        import zstandard

        self._stream, self._width = stream, id_bytes
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._entries: list[tuple[int, int, int]] = []
        self._doc_ids: list[int] = []
        self._nulls = 0
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        import xxhash

        content = ids.astype(f"<u{self._width}").tobytes()
        frame = self._compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self._doc_ids.append(0 if doc_id is None else doc_id)
        self._nulls += doc_id is None
        self.tokens += len(ids)

    def close(self) -> None:
        index = struct.pack("<IQ", self._width, self._nulls) + np.array(self._doc_ids, "<i8").tobytes()
        table = np.array(self._entries, _ENTRY).tobytes()
        end = struct.pack("<IBI", len(self._entries), _HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._stream.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self._stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(end)) + table + end)


class TokenFile:
    """Reads documents of one file by seeking to their frames."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, size = file, file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("the file does not end in a seek table")
        table_at = size - 9 - frames * _ENTRY.itemsize
        self.entries = np.frombuffer(file.read_at(frames * _ENTRY.itemsize, table_at), _ENTRY)
        index_at = table_at - 8 - 12 - 8 * frames
        index = file.read_at(12 + 8 * frames, index_at)
        self._width, self._nulls = struct.unpack("<IQ", index[:12])
        self._doc_ids = np.frombuffer(index, "<i8", offset=12)
        sizes = self.entries["compressed"].astype("i8")
        self._frame_ends = np.cumsum(sizes)
        self._frame_starts = self._frame_ends - sizes
        lengths = self.entries["content"].astype("i8") // self._width
        self.starts = np.cumsum(lengths) - lengths

    def positions(self, wanted: Sequence[int] | None) -> np.ndarray:
        """Frames of the wanted documents, or all."""
        if wanted is None:
            return np.arange(len(self._doc_ids))
        found = np.isin(self._doc_ids, np.asarray(wanted, "i8"))
        found[: self._nulls] = False
        return np.flatnonzero(found)

    def read(self, frames: np.ndarray) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in the file, its ids as unsigned 32-bit integers) per frame.

        Neighbouring frames are fetched together. A frame whose checksum
        differs from the seek table's raises ``ValueError``.
        """
        import xxhash
        import zstandard

        decompress = zstandard.ZstdDecompressor().decompress
        at = 0
        while at < len(frames):
            begin, stop = self._frame_starts[frames[at]], at + 1
            while stop < len(frames) and frames[stop] == frames[stop - 1] + 1 and self._frame_ends[frames[stop]] - begin <= _READ_BYTES:
                stop += 1
            block = self._file.read_at(int(self._frame_ends[frames[stop - 1]] - begin), int(begin))
            for frame in frames[at:stop]:
                content = decompress(block[self._frame_starts[frame] - begin : self._frame_ends[frame] - begin])
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.entries["checksum"][frame]:
                    raise ValueError(f"frame {frame} is damaged")
                ids = np.frombuffer(content, f"<u{self._width}").astype("<u4").tobytes()
                yield None if frame < self._nulls else int(self._doc_ids[frame]), int(self.starts[frame]), ids
            at = stop


def write_token_files(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Tokenize ``doc_id, text`` and write the ids to files in a shared folder.

    Every document ends in ``end_id``; a null or empty text is that id alone.
    Null ids come first, repeated ids stay next to each other. Returns the list
    of files in document order, one row each: ``path, documents, tokens,
    first_id, last_id``. A task that runs again writes a file of its own, and
    only files in this list count. An empty table gives an empty list.
    """
    require_checkpoint_dir(documents.sparkSession)
    specification = share_tokenizer(documents.sparkSession, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = worker_encoder(specification.value)
        end = np.array([end_id], "u4")
        system, root = _open_folder(folder)
        system.create_dir(root, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}.zst"
        doc_ids, n_documents, last_id = first.column(0), 0, None
        with system.open_output_stream(f"{root}/{name}", compression=None) as stream:
            writer = TokenFileWriter(stream, 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4)
            batch = first
            while batch is not None:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    writer.add(doc_id, np.concatenate([np.frombuffer(encoder.ids(text.as_py()), "u4"), end]))
                    last_id = doc_id
                n_documents += batch.num_rows
                batch = next(batches, None)
            writer.close()
        row = {"path": f"{folder}/{name}", "documents": n_documents, "tokens": writer.tokens, "first_id": doc_ids[0].as_py(), "last_id": last_id}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("path", pa.string()), *((c, pa.int64()) for c in list(row)[1:])]))

    in_order = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return in_order.mapInArrow(write, _MANIFEST).checkpoint()


def read_token_files(files: DataFrame, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Read documents back: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it, over all files. With
    ``doc_ids`` (a short list) only files that can hold them are opened and only
    their frames are decompressed.
    """
    # One row per file, so that one task can number them.
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), F.col("last_id").asc_nulls_first(), "path")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.withColumn("before", before)
    if doc_ids is not None:
        first_id = F.coalesce("first_id", F.lit(-(1 << 63)))
        holds = (F.lit(i).between(first_id, F.col("last_id")) for i in doc_ids)
        placed = placed.where(functools.reduce(operator.or_, holds, F.lit(False)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                system, name = _open_folder(path)
                with system.open_input_file(name) as stream:
                    file, rows, size = TokenFile(stream), [], 0
                    for doc_id, start, ids in file.read(file.positions(doc_ids)):
                        rows.append((doc_id, before + start, ids))
                        size += len(ids)
                        if size > _READ_BYTES:
                            yield _batch(rows)
                            rows, size = [], 0
                    if rows:
                        yield _batch(rows)

    return placed.select("path", "before").repartition(max(1, files.count())).mapInArrow(read, _DOCUMENT)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "ids"])
