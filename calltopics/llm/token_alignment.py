"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the
same byte, a group ends; tokens of one group cover the same bytes and are linked.

The ends of both sides are merged along diagonals: a binary search on every
``_PIECE``-th diagonal finds where a merge would stand there, so all pieces are
merged side by side with equal work, however long a text is. Each piece numbers
the groups it sees from 0, and the pieces are then stitched by adding up.

How many documents link a pair of ids is counted over the whole corpus. To look
these counts up, documents are dealt into blocks: a block asks once for each pair
that it holds, so common pairs travel once a block and not once a document.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltopics.llm.storage import stored
from calltopics.llm.worker import kept_in_worker
from calltopics.shipping import ship_package

# Ends that one piece merges.
_PIECE = 64
# Documents are aligned together up to about this many bytes of text: a block.
_BLOCK_BYTES = 1 << 20
# Both tokenizers start a new token at a single space between two other characters.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
# A pair of ids is kept as one number, b's id in the lower bits.
_ID_BITS = 20
# Words remembered before the memory is emptied, about 100 MB.
_MOST_WORDS = 250_000


def merge_positions(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each diagonal d, how many of the first d ends of a merge come from ``a``.

    ``a`` and ``b`` are ascending; of equal ends, that of ``a`` comes first.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        open_ = low < high
        mid = (low + high) // 2
        # a[mid] is among the first d ends unless b's end on this diagonal is smaller.
        taken = open_ & (a[np.minimum(mid, len(a) - 1)] <= b[np.maximum(diagonals - mid - 1, 0)])
        low = np.where(taken, mid + 1, low)
        high = np.where(open_ & ~taken, mid, high)
    return low


def group_numbers(a: np.ndarray, b: np.ndarray, piece: int = _PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, given the ascending ends of both sides.

    Both sides must end at the same byte.
    """
    diagonals = np.arange(0, len(a) + len(b), piece)
    i = merge_positions(a, b, diagonals)
    j = diagonals - i
    # An end behind all others stops each side.
    behind = a[-1:] + 1
    a_ends, b_ends = np.append(a, behind), np.append(b, behind)
    # Pieces that are done write to a place behind the last token.
    of_a, of_b = np.zeros(len(a) + 1, np.int64), np.zeros(len(b) + 1, np.int64)
    first = np.arange(len(diagonals)) * piece
    closed = np.zeros(len(diagonals), np.int64)
    for _ in range(piece):
        from_a = a_ends[i] <= b_ends[j]
        of_a[np.where(from_a, i, len(a))] = first + closed
        of_b[np.where(from_a, len(b), j)] = first + closed
        # A token of b closes a group where the last token of a ended too.
        closed += ~from_a & (i > 0) & (a_ends[i - 1] == b_ends[j])
        i = np.minimum(i + from_a, len(a))
        j = np.minimum(j + ~from_a, len(b))
    # Stitch the pieces: groups closed before a piece come before its own.
    before = np.cumsum(closed) - closed

    def stitched(local: np.ndarray) -> np.ndarray:
        return before[local // piece] + local % piece

    return stitched(of_a[:-1]), stitched(of_b[:-1])


_TOKEN = np.dtype([("id", "<u4"), ("size", "<u4")])


class _Words(dict):
    """The tokens of words by both tokenizers, each as bytes of ``_TOKEN``.

    Texts are looked up word by word, as both tokenizers start anew at single
    spaces. ``unfit`` holds words whose tokens don't give the word back.
    """

    def __init__(self, bytes_path: str, pieces_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer, pre_tokenizers

        self._a, self._b = Tokenizer.from_file(bytes_path), SentencePieceProcessor(model_file=pieces_path)
        self._a.encode_special_tokens = True
        # The byte-level alphabet shows bytes as letters: those of Latin-1 that
        # are printed as themselves, and the others as letters from U+0100 on.
        letters = set(pre_tokenizers.ByteLevel.alphabet())
        own = {c for c in letters if ord(c) < 256}
        others = sorted(letters - own)
        shown = {c: ord(c) for c in own} | dict(zip(others, sorted(set(range(256)) - {ord(c) for c in own})))
        entries = self._a.get_vocab(False)
        self.a_bytes = [b""] * (max(entries.values()) + 1)
        for entry, i in entries.items():
            self.a_bytes[i] = bytes(shown.get(c, 0) for c in entry)
        self.b_bytes = [self._piece_bytes(self._b.id_to_piece(i)) for i in range(self._b.get_piece_size())]
        largest = max(len(self.a_bytes), len(self.b_bytes))
        if largest > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary of {largest} entries is too large")
        # Each id as text, followed by each of the signs between ids.
        self.texts = [b"%d%c" % (i, sign) for i in range(largest) for sign in b",|;"]
        self.unfit: set[str] = set()

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("\u2581", " ").encode()

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet; forget all others if there are too many."""
        if len(self) > _MOST_WORDS:
            self.clear()
            self.unfit.clear()
        new = [w for w in words if w not in self]
        wanted = [b" " + w.encode() for w in new]
        by_a = [e.ids for e in self._a.encode_batch_fast([" " + w for w in new], add_special_tokens=False)]
        by_b = self._b.encode(new, num_threads=1)
        self.update(zip(new, zip(self._tokens(new, wanted, by_a, self.a_bytes), self._tokens(new, wanted, by_b, self.b_bytes))))

    def _tokens(self, new: list[str], wanted: list[bytes], ids: list[list[int]], table: list[bytes]) -> list[bytes]:
        """The tokens of each new word; words that the table doesn't give back are marked as unfit."""
        flat = list(chain.from_iterable(ids))
        found = list(map(table.__getitem__, flat))
        tokens = np.empty(len(flat), _TOKEN)
        tokens["id"], tokens["size"] = flat, list(map(len, found))
        stops = np.cumsum(list(map(len, ids)), dtype=np.int64)
        sizes = np.diff(np.append(0, np.cumsum(tokens["size"], dtype=np.int64))[stops], prepend=0)
        if not np.array_equal(sizes, list(map(len, wanted))) or b"".join(found) != b"".join(wanted):
            stop = 0
            for word, want, word_ids in zip(new, wanted, ids):
                start, stop = stop, stop + len(word_ids)
                if b"".join(found[start:stop]) != want:
                    self.unfit.add(word)
        data, cuts = tokens.tobytes(), (stops * _TOKEN.itemsize).tolist()
        return [data[i:j] for i, j in zip([0, *cuts], cuts)]


def _linked_pairs(a_ids, b_ids, a_groups, b_groups, a_docs) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, a id, b id) of linked tokens as ascending numbers, and how often each occurs."""
    in_a, in_b = np.bincount(a_groups), np.bincount(b_groups)
    start_b = np.cumsum(in_b) - in_b
    # Long groups repeat few ids many times, so their ids are counted first.
    long_ = in_a * in_b > 1 << 12
    key = (a_docs << 2 * _ID_BITS) + (a_ids << _ID_BITS)
    short = ~long_[a_groups]
    partners = in_b[a_groups[short]]
    first = np.repeat(start_b[a_groups[short]] - (np.cumsum(partners) - partners), partners)
    found = np.repeat(key[short], partners) + b_ids[first + np.arange(len(first))]
    keys, times = np.unique(found, return_counts=True)
    if not long_.any():
        return keys, times
    all_keys, all_times = [keys], [times]
    start_a = np.cumsum(in_a) - in_a
    for g in np.flatnonzero(long_):
        a, a_times = np.unique(key[start_a[g] : start_a[g] + in_a[g]], return_counts=True)
        b, b_times = np.unique(b_ids[start_b[g] : start_b[g] + in_b[g]], return_counts=True)
        all_keys.append(np.add.outer(a, b).ravel())
        all_times.append(np.multiply.outer(a_times, b_times).ravel())
    keys, place = np.unique(np.concatenate(all_keys), return_inverse=True)
    total = np.zeros(len(keys), np.int64)
    np.add.at(total, place, np.concatenate(all_times))
    return keys, total


def align_texts(words: _Words, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Aligns the tokens of several texts.

    Returns the numbers of ``_NUMBERS`` for each text, the groups written as
    ``a1,a2|b1;a3|b2``, and the linked pairs as ``_linked_pairs`` gives them.
    """
    split = [_SINGLE_SPACE.split(t) if t else [] for t in texts]
    words.learn(set().union(*split))
    if words.unfit:
        split = [s if words.unfit.isdisjoint(s) else [] for s in split]
    found = [list(map(words.__getitem__, s)) for s in split]
    sides = []
    for side in (0, 1):
        parts = [b"".join(map(itemgetter(side), f)) for f in found]
        tokens = np.frombuffer(b"".join(parts), _TOKEN)
        counts = np.array([len(p) for p in parts], np.int64) // _TOKEN.itemsize
        sides.append((tokens["id"].astype(np.int64), np.cumsum(tokens["size"], dtype=np.int64), counts))
    (a_ids, a_ends, n_a), (b_ids, b_ends, n_b) = sides
    numbers = np.zeros((len(texts), len(_NUMBERS)), np.int64)
    if not len(a_ids):
        return numbers, [""] * len(texts), np.empty(0, np.int64), np.empty(0, np.int64)
    a_groups, b_groups = group_numbers(a_ends, b_ends)
    a_docs = np.repeat(np.arange(len(texts)), n_a)
    in_a, in_b = np.bincount(a_groups), np.bincount(b_groups)
    doc_of_group = a_docs[np.cumsum(in_a) - 1]
    numbers[:, 0], numbers[:, 1] = n_a, n_b
    numbers[:, 2] = np.bincount(doc_of_group, minlength=len(texts))
    np.add.at(numbers[:, 3], doc_of_group, in_a * in_b)
    # Ids in the order of the text, those of a before those of b in each group.
    a_signs, b_signs = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_signs[np.cumsum(in_a) - 1], b_signs[np.cumsum(in_b) - 1] = 1, 2
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    order[np.arange(len(a_ids)) + (np.cumsum(in_b) - in_b)[a_groups]] = a_ids * 3 + a_signs
    order[np.arange(len(b_ids)) + np.cumsum(in_a)[b_groups]] = b_ids * 3 + b_signs
    written, stop = [], np.cumsum(n_a + n_b).tolist()
    for start, end in zip([0, *stop], stop):
        ids = b"".join(map(words.texts.__getitem__, order[start:end].tolist()))
        written.append(ids[:-1].decode())
    return numbers, written, *_linked_pairs(a_ids, b_ids, a_groups, b_groups, a_docs)


def _blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about ``_BLOCK_BYTES`` together, as first place and count."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // _BLOCK_BYTES, prepend=0))
    starts = np.unique(np.append(0, cuts))
    yield from zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist())


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def align_documents(
    docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text", hashed: bool = False
) -> DataFrame:
    """How the tokens of two tokenizers align in every text of ``docs``.

    ``bytes_path`` names a byte-level tokenizer file, whose tokens are side a;
    ``pieces_path`` a sentencepiece model, side b. Both read the text behind one
    space; names of special tokens in a text are plain text.

    Returns for each row: its id; ``n_a`` and ``n_b`` tokens; ``n_groups``, the
    smallest runs of tokens that cover the same bytes; ``n_links``, pairs of an a
    and a b token in one group; ``count_sum``, the sum over links of how many
    texts link the same two ids; ``n_best``, the links whose count is the highest
    of their a id; and ``groups``, the ids as ``a1,a2|b1;a3|b2``, or with
    ``hashed`` its SHA-256. Texts that are NULL, empty, or changed by a tokenizer
    have no tokens: their numbers are 0 and ``groups`` is empty. Repeated rows and
    ids are rows of their own.
    """
    ship_package()
    id_type = docs.schema[id_col].dataType
    numbers = [T.StructField(c, T.LongType()) for c in _NUMBERS]
    pairs = [T.StructField(c, T.ArrayType(T.LongType())) for c in ("pairs", "times")]
    head = [T.StructField("id", id_type), T.StructField("block", T.LongType()), T.StructField("groups", T.StringType())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("aligned_words", bytes_path, pieces_path), lambda: _Words(bytes_path, pieces_path))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, count in _blocks(batch.column(1)):
                found, groups, keys, times = align_texts(words, batch.column(1).slice(start, count).to_pylist())
                if hashed:
                    groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in groups]
                of_doc, pair = keys >> 2 * _ID_BITS, keys & ((1 << 2 * _ID_BITS) - 1)
                offsets = np.searchsorted(of_doc, np.arange(count + 1))
                columns = [batch.column(0).slice(start, count), pa.array(np.full(count, block)), pa.array(groups, pa.string())]
                columns += [pa.array(found[:, i].copy()) for i in range(len(_NUMBERS))]
                yield pa.record_batch([*columns, _lists(pair, offsets), _lists(times, offsets)], names=names)
                # One more row for the block: its pairs and how many of its texts hold each.
                held, texts = np.unique(pair, return_counts=True)
                columns = [pa.nulls(1, c.type) for c in columns]
                columns[1] = pa.array([block])
                yield pa.record_batch([*columns, _lists(held, [0, len(held)]), _lists(texts, [0, len(held)])], names=names)
                block += 1

    schema = T.StructType([*head, *numbers, *pairs])
    names = schema.names
    aligned = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, schema), "aligned")
    asked = aligned.where("groups IS NULL").select(F.col("block").alias("asker"), F.inline(F.arrays_zip("pairs", "times")).alias("pair", "texts"))
    counts = asked.groupBy("pair").agg(F.sum("texts").alias("texts"))
    a_id = F.shiftright("pair", _ID_BITS)
    # One row for each entry of a vocabulary of at most 2**20.
    highest = F.broadcast(counts.groupBy(a_id.alias("a")).agg(F.max("texts").alias("highest")))
    rated = counts.join(highest, a_id == F.col("a")).select("pair", "texts", (F.col("texts") == F.col("highest")).alias("best"))
    answers = asked.select("asker", "pair").join(rated, "pair")

    def look_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = answers.sort_by("pair")
        pairs, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks()
        place = np.searchsorted(known["pair"].to_numpy(), pairs.flatten().to_numpy())
        times, ends = times.flatten().to_numpy(), np.cumsum(pairs.value_lengths().to_numpy())
        table = texts.select(["id", *_NUMBERS])
        for name, column in (("n_best", "best"), ("count_sum", "texts")):
            values = known[column].to_numpy()[place].astype(np.int64) * times
            sums = np.append(0, np.cumsum(values))[ends]
            table = table.append_column(name, pa.array(np.diff(sums, prepend=0)))
        return table.append_column("groups", texts["groups"])

    added = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    result = T.StructType([T.StructField("id", id_type), *numbers, *added, T.StructField("groups", T.StringType())])
    texts = aligned.where("groups IS NOT NULL")
    found = texts.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(look_up, result)
    return found.withColumnRenamed("id", id_col)
