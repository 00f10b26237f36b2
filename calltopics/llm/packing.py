"""Packing token ids of several sources into training sequences.

Every sequence holds the sources in the proportions of the whole table.
Documents wait in one queue for each source. Deficit round-robin serves the
queues: for each sequence a source earns its share of the tokens, gives as many
as it has earned, and carries the rest on to the next sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from calltopics.llm.storage import stored
from calltopics.llm.token_ids import text_encoder
from calltopics.shipping import ship_package

# Tokens packed by one group of work. Each holds its part of every queue, so a
# source with most of the rows is spread like any other.
_PART_TOKENS = 1 << 20
_PART_SEQUENCES = 1 << 20
_ROWS = 4_000
_ENCODED_ROWS = 2_000


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids, and its place in its source within the writing task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, so_far = TaskContext.get().partitionId(), {}
        # Small parts, as the ids take as much memory as the texts.
        for batch in (whole.slice(at, _ENCODED_ROWS) for whole in batches for at in range(0, whole.num_rows, _ENCODED_ROWS)):
            ids = [x + end for x in encoder.encode_all(batch.column("text"))]
            places = []
            for source, x in zip(batch.column("source").to_pylist(), ids):
                places.append(so_far.get(source, 0))
                so_far[source] = places[-1] + len(x) // 4
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("source"),
                    pa.array([task] * len(ids), pa.int64()),
                    pa.array(places, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=["doc_id", "source", "task", "place", "doc_tokens", "ids"],
            )

    id_type, source_type = (docs.schema[c].dataType.simpleString() for c in ("doc_id", "source"))
    return docs.mapInArrow(
        encode, f"doc_id {id_type}, source {source_type}, task bigint, place bigint, doc_tokens bigint, ids binary"
    )


def fill_sequences(tokens: np.ndarray, earned: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """What each queue gives to each sequence, until the queues are empty.

    ``tokens`` waits in the queues; ``earned`` is carried over from before. The
    last tokens fill sequences whose lengths are powers of two.
    """
    left, earned, share = tokens.copy(), earned.copy(), tokens / max(1, tokens.sum())
    rest = int(left.sum())
    while rest:
        size = min(length, 1 << (rest.bit_length() - 1))
        earned += share * size
        given = np.clip(np.floor(earned).astype(np.int64), 0, left)
        missing = size - int(given.sum())
        while missing:
            # Whoever has earned most beyond what it gives adds a token, or
            # whoever has earned least of what it gives keeps one.
            step = 1 if missing > 0 else -1
            able = np.flatnonzero(given < left if step > 0 else given > 0)
            owed = step * (earned - given)[able]
            chosen = able[np.argsort(-owed, kind="stable")[: abs(missing)]]
            given[chosen] += step
            missing -= step * len(chosen)
        earned -= given
        left -= given
        rest -= size
        yield given


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). ``end_id`` follows
    every document, and every id lies in exactly one piece. Sequences hold
    ``length`` tokens, or a smaller power of two where a part of the table ends, so
    none needs padding. ``length`` must be a power of two.

    * A NULL or empty text is its end id alone. A NULL source has its own queue.
    * Rows that repeat an id are packed as documents of their own.
    * Other columns are ignored; an empty table gives no row.
    """
    ship_package()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    encoded = stored(_encoded(rows, tokenizer, end_id), "encoded")
    by_task = encoded.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"))
    queue = Window.partitionBy("source")
    # Small tables: a row for each task and source, not for each document.
    places = by_task.select(
        F.struct(
            "source",
            "task",
            (F.sum("tokens").over(queue.orderBy("task")) - F.col("tokens")).alias("before"),
            F.sum("tokens").over(queue).alias("total"),
        ).alias("queue")
    )
    places = stored(places, "queues")
    all_tokens = encoded.agg(F.sum("doc_tokens")).first()[0] or 0
    parts = -(-all_tokens // _PART_TOKENS) or 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut documents where the parts of their source begin."""
        for batch in batches:
            rows = []
            for doc_id, source, at, total, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "source", "at", "total", "ids"))):
                n, start = len(ids) // 4, 0
                part = ((at + 1) * parts - 1) // total
                while start < n:
                    end = min(n, (part + 1) * total // parts - at)
                    if end > start:
                        rows.append((part, doc_id, source, total, at + start, start, n, ids[4 * start : 4 * end]))
                        start = end
                    part += 1
            columns = list(zip(*rows)) or [()] * len(schema)
            for i in range(0, len(rows), _ROWS):
                yield pa.record_batch([pa.array(c[i : i + _ROWS], f.type) for c, f in zip(columns, schema)], schema=schema)

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        table = table.sort_by([("source", "ascending"), ("at", "ascending")])
        ids, starts, doc_ids, doc_tokens = (table.column(c).to_pylist() for c in ("ids", "start", "doc_id", "doc_tokens"))
        sources, totals = table.column("source").to_pylist(), table.column("total").to_pylist()
        sizes = np.array([len(x) // 4 for x in ids])
        heads = [i for i in range(len(ids)) if i == 0 or sources[i] != sources[i - 1]]
        # What each source had earned when the part before this one ended.
        earned = np.array([totals[i] * part % parts / parts for i in heads])
        next_row, used, out, window = list(heads), [0] * len(heads), [], part * _PART_SEQUENCES
        for given in fill_sequences(np.add.reduceat(sizes, heads), earned, length):
            offset = 0
            for q in np.flatnonzero(given):
                wanted = int(given[q])
                while wanted:
                    row, begin = next_row[q], used[q]
                    take = min(wanted, int(sizes[row]) - begin)
                    out.append((doc_ids[row], starts[row] + begin, take, ids[row][4 * begin : 4 * (begin + take)], doc_tokens[row], window, offset))
                    offset += take
                    wanted -= take
                    next_row[q], used[q] = (row + 1, 0) if begin + take == sizes[row] else (row, begin + take)
            window += 1
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [table.schema.field("doc_id").type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    kinds = {c: to_arrow_type(encoded.schema[c].dataType) for c in ("doc_id", "source")}
    id_type, source_type = (encoded.schema[c].dataType.simpleString() for c in ("doc_id", "source"))
    schema = pa.schema(
        [("part", pa.int64()), *kinds.items()]
        + [(c, pa.int64()) for c in ("total", "at", "start", "doc_tokens")]
        + [("ids", pa.binary())]
    )
    same = F.col("source").eqNullSafe(F.col("queue.source")) & (F.col("task") == F.col("queue.task"))
    placed = encoded.join(places, same).select(
        "doc_id", "source", (F.col("queue.before") + F.col("place")).alias("at"), F.col("queue.total").alias("total"), "ids"
    )
    pieces = placed.mapInArrow(
        cut, f"part bigint, doc_id {id_type}, source {source_type}, total bigint, at bigint, start bigint, doc_tokens bigint, ids binary"
    )
    return pieces.groupBy("part").applyInArrow(
        fill,
        f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
