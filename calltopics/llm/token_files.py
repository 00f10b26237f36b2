"""Files of token ids with one independent Zstandard frame for each document.

A file holds, in this order:

* a frame for each document: its ids as little-endian unsigned 32-bit integers;
* a frame with the documents' ids and token counts, as an Arrow stream;
* a skippable frame with the seek table: for each frame its stored size, its
  content size and the low 32 bits of the content's XXH64, as in Zstandard's
  seekable format. Any Zstandard tool can decompress such a file.

A reader takes the table from the end of the file, then only the frames it needs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.llm.storage import stored
from calltopics.llm.token_ids import text_encoder
from calltopics.session import fresh_dir
from calltopics.shipping import ship_package

_SKIPPABLE, _SEEKABLE, _HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY, _HEAD, _FOOT = "<III", "<II", "<IBI"
_ENTRY_SIZE, _FOOT_SIZE = struct.calcsize(_ENTRY), struct.calcsize(_FOOT)
_ROWS = 2_000


def write_frames(out, documents: Iterable[tuple[object, bytes]], id_type: pa.DataType) -> tuple[int, int]:
    """Write a file to the open stream ``out``; returns its documents and tokens."""
    packer = zstandard.ZstdCompressor(level=1)
    table, ids, counts = [], [], []

    def add(content: bytes) -> None:
        frame = packer.compress(content)
        out.write(frame)
        table.append(struct.pack(_ENTRY, len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))

    for doc_id, tokens in documents:
        add(tokens)
        ids.append(doc_id)
        counts.append(len(tokens) // 4)
    index = pa.record_batch([pa.array(ids, id_type), pa.array(counts, pa.int64())], names=["doc_id", "n_tokens"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_batch(index)
    add(sink.getvalue().to_pybytes())
    out.write(struct.pack(_HEAD, _SKIPPABLE, _ENTRY_SIZE * len(table) + _FOOT_SIZE))
    out.write(b"".join(table) + struct.pack(_FOOT, len(table), _HAS_CHECKSUMS, _SEEKABLE))
    return len(ids), sum(counts)


class FrameReader:
    """Random access to the documents of one file."""

    def __init__(self, source):
        self._source, size = source, source.size()
        frames, flags, magic = struct.unpack(_FOOT, self._read(size - _FOOT_SIZE, _FOOT_SIZE))
        if magic != _SEEKABLE or flags != _HAS_CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        length = frames * _ENTRY_SIZE
        table = np.frombuffer(self._read(size - _FOOT_SIZE - length, length), "<u4").reshape(-1, 3).astype(np.int64)
        self._sizes, self._checksums = table[:, :2], table[:, 2]
        self._starts = np.concatenate([[0], np.cumsum(table[:, 0])])
        with pa.ipc.open_stream(self.frame(frames - 1)) as stream:
            self.index = stream.read_all()

    def _read(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)

    def frame(self, i: int) -> bytes:
        """The checked content of frame ``i``, which is document ``i`` of ``index``."""
        stored_size, size = self._sizes[i]
        content = zstandard.ZstdDecompressor().decompress(self._read(int(self._starts[i]), int(stored_size)), int(size))
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self._checksums[i]:
            raise ValueError(f"frame {i} is damaged")
        return content


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending id order.

    ``end_id`` follows each document; a NULL or empty text is that id alone.
    Rows without an id come first, rows with equal ids stand side by side.
    Other columns are ignored. ``tokenizer`` is the path of a tokenizers file.

    Returns the stored list of files: ``part`` (their order), ``path``,
    ``n_docs`` and ``n_tokens``. Only listed files count: a task that is
    repeated writes a new file, and the list names the one that was completed.
    ``folder`` needs a scheme that pyarrow.fs knows; it defaults to a new
    folder below the session's shared one. An empty table gives no file.
    """
    ship_package()
    folder = folder or fresh_dir(docs.sparkSession, "token-files")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first = next(batches, None)
        if first is None:
            return

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in _chain(first, batches):
                for doc_id, ids in zip(batch.column("doc_id"), encoder.encode_all(batch.column("text"))):
                    yield doc_id.as_py(), ids + end

        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            n_docs, n_tokens = write_frames(out, documents(), first.schema.field("doc_id").type)
        yield pa.record_batch(
            [pa.array([x]) for x in (task.partitionId(), f"{folder}/{name}", n_docs, n_tokens)],
            names=["part", "path", "n_docs", "n_tokens"],
        )

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_tokens bigint"), "token-file-list")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def read_token_files(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    ship_package()
    # One row for each file goes through the window.
    before = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    placed = files.select("path", before.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    reader = FrameReader(source)
                    counts = reader.index.column("n_tokens").to_numpy()
                    starts = start + np.cumsum(counts) - counts
                    for at in range(0, len(counts), _ROWS):
                        part = range(at, min(at + _ROWS, len(counts)))
                        yield pa.record_batch(
                            [
                                reader.index.column("doc_id").slice(at, len(part)).combine_chunks(),
                                pa.array(starts[at : at + len(part)], pa.int64()),
                                pa.array(counts[at : at + len(part)], pa.int64()),
                                pa.array([reader.frame(i) for i in part], pa.binary()),
                            ],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    count = max(1, files.count())
    return placed.repartition(count, "path").mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")
