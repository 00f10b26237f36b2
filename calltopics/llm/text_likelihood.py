"""Probability of texts under prediction by partial matching (PPM).

A trie of byte contexts is learned from the training texts. A byte is predicted
from the longest context that the trie knows. If it never followed there, the
context escapes to its next shorter one, which leaves out the bytes already
ruled out. A plain word-frequency score is computed beside it.

The counts are never held in one place. Documents form blocks; each block asks
for the words and byte sequences that it contains. Questions meet by key, are
answered from the counts of all blocks, and the answers return to their blocks.
Answers are values only: a block finds its keys again, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.llm.storage import stored
from calltopics.llm.words import mix, word_hashes
from calltopics.shipping import ship_package

_ORDER = 5
_BLOCK_BITS = 12
_CHUNK = 1 << 20
_END_WORD = np.uint64(1)
_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LENGTH_MASKS = [np.uint64((1 << 8 * (k + 1)) - 1) for k in range(_ORDER + 1)]
_LOG10 = np.log(10)


def cleaned(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The words of each text, lower-cased (A-Z) and joined by one space.

    The model and the word score both read this, so they predict the same thing.
    """
    return [b" ".join((text.as_py() or b"").translate(_FOLD).split()) for text in texts]


def sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of one or more cleaned texts, and an end byte, behind its five-byte context.

    The second array has the number of sequences of each text.
    """
    sizes, blank = np.array([len(text) + 1 for text in texts]), bytes(_ORDER)
    data = blank + (b"\0" + blank).join(texts) + b"\0" + bytes(7 - _ORDER)
    # The eight bytes from each place on are one number, of which the first six count.
    out = np.ndarray(len(data) - 7, ">u8", data, strides=1).astype(np.uint64) >> np.uint64(8 * (7 - _ORDER))
    ends = np.cumsum(sizes + _ORDER)[:-1]
    return np.delete(out, (ends[:, None] - np.arange(1, _ORDER + 1)).reshape(-1)), sizes


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of cleaned texts, with an end after each text, and their number in each text."""
    sizes = np.array([text.count(b" ") + 1 if text else 0 for text in texts])
    return np.insert(word_hashes(b" ".join(texts)), np.cumsum(sizes), _END_WORD), sizes + 1


def _chunks(texts: list[bytes]) -> Iterator[range]:
    """Consecutive texts of about a megabyte together."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHUNK:
            yield range(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield range(start, len(texts))


def _distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct ``keys``. With counts asked for, numpy sorts, which is far faster than its hash table."""
    return np.unique(keys, return_counts=True)[0]


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([k for k, _ in parts])
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, np.concatenate([c for _, c in parts]), len(found)).astype(np.int64)


def _counted(keys: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys of training texts with how often they occur, and those of other texts with zeros."""
    other = _distinct(keys[~weights])
    return [np.unique(keys[weights], return_counts=True), (other, np.zeros(len(other), np.int64))]


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether they are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def packed(values: np.ndarray) -> bytes:
    """Eight-byte ``values``, compressed. All first bytes come first, as sorted keys share them."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(kind).reshape(-1)


def _dealt(keys: np.ndarray, grams: bool, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the sorted ``keys`` in bucket order, and where each bucket ends."""
    # Grams meet by the end of their context, which all orders share.
    owner = (mix((keys >> np.uint64(8)) & np.uint64(0xFFFF)) if grams else keys >> np.uint64(20)) % np.uint64(buckets)
    owner = owner.astype(np.min_scalar_type(buckets))  # short numbers are sorted by their digits
    return np.argsort(owner, kind="stable"), np.append(0, np.cumsum(np.bincount(owner, minlength=buckets)))


class _Places:
    """Places in sorted distinct keys, for many more lookups than keys."""

    def __init__(self, keys: np.ndarray):
        self._keys, self._shift = keys, np.uint64(64 - max(10, (4 * len(keys)).bit_length()))
        self._table = np.zeros(1 << int(64 - int(self._shift)), np.int32)
        self._table[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self._shift

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        at = self._table[self._slot(wanted)]
        lost = np.flatnonzero(self._keys[at] != wanted)
        at[lost] = np.searchsorted(self._keys, wanted[lost])
        return at


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each gram after the bytes before it.

    ``grams`` are sorted and distinct, ``counts`` their occurrences in training.
    They must include every trained gram whose context ends in the same two
    bytes. ``pairs`` counts each two-byte sequence of the training texts.
    """
    result, going = np.zeros(len(grams)), np.ones(len(grams), bool)
    ruled_out, ruled_out_kinds = np.zeros(len(grams)), np.zeros(len(grams))
    single = pairs.sum(axis=0)
    trained = counts > 0

    def seen(order: int) -> tuple[np.ndarray, np.ndarray]:
        """Trained sequences with a context of ``order`` bytes, and their counts."""
        if order >= 2:
            return _merged([(grams[trained] & _LENGTH_MASKS[order], counts[trained])])
        table = pairs.reshape(-1) if order else single
        keys = np.flatnonzero(table)
        return keys.astype(np.uint64), table[keys]

    levels = [seen(order) for order in range(_ORDER + 1)]
    for order in range(_ORDER, -1, -1):
        keys, times = levels[order]
        contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
        total = np.bincount(place, times, len(contexts))
        kinds = np.bincount(place, minlength=len(contexts))
        below = np.zeros(len(contexts))
        if order:
            at, _ = _lookup(levels[order - 1][0], keys & _LENGTH_MASKS[order - 1])
            below = np.bincount(place, levels[order - 1][1][at], len(contexts))
        wanted = grams & _LENGTH_MASKS[order]
        context, known = _lookup(contexts, wanted >> np.uint64(8))
        key, follows = _lookup(keys, wanted)
        if not len(contexts):
            continue
        left = np.maximum(total[context] - ruled_out, 0)
        left_kinds = kinds[context] - ruled_out_kinds
        whole = np.maximum(left + left_kinds, 1)
        hit, miss = going & known & follows, going & known & ~follows & (left_kinds > 0)
        result[hit] += np.log(times[key[hit]] / whole[hit])
        result[miss] += np.log(left_kinds[miss] / whole[miss])
        going &= ~hit
        ruled_out = np.where(known, below[context], ruled_out)
        ruled_out_kinds = np.where(known, kinds[context], ruled_out_kinds)
    result[going] -= np.log(np.maximum(256 - ruled_out_kinds[going], 1))
    return result / _LOG10


def _pair_counts(docs: DataFrame) -> np.ndarray:
    """How often each byte follows each other one in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            texts = cleaned(batch.column(0))
            for part in _chunks(texts):
                grams, _ = sequences(texts[part.start : part.stop])
                total += np.bincount(grams.astype(np.uint16), minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["pair", "times"])

    rows = docs.where("train").select("text").mapInArrow(count, "pair bigint, times bigint")
    out = np.zeros(1 << 16, np.int64)
    for r in rows.groupBy("pair").agg(F.sum("times").alias("times")).collect():  # at most 65,536 rows
        out[r["pair"]] = r["times"]
    return out.reshape(256, 256)


_QUESTION = "bucket bigint, block bigint, grams boolean, keys binary, counts binary"
_ANSWER = "block bigint, grams boolean, bucket bigint, values binary, tokens bigint, vocabulary bigint"


def _ask(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The distinct words and grams of each block, dealt out by key."""
        block, found = None, {True: [], False: []}

        def questions() -> Iterator[pa.RecordBatch]:
            for grams, parts in found.items():
                if not parts:
                    continue
                keys, counts = _merged(parts)
                order, ends = _dealt(keys, grams, buckets)
                rows = [(b, order[ends[b] : ends[b + 1]]) for b in range(buckets) if ends[b] < ends[b + 1]]
                yield pa.record_batch(
                    [
                        pa.array([b for b, _ in rows], pa.int64()),
                        pa.array([block] * len(rows), pa.int64()),
                        pa.array([grams] * len(rows), pa.bool_()),
                        pa.array([packed(keys[i]) for _, i in rows], pa.binary()),
                        pa.array([packed(counts[i]) for _, i in rows], pa.binary()),
                    ],
                    names=["bucket", "block", "grams", "keys", "counts"],
                )
                parts.clear()

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            texts, train = cleaned(batch.column("text")), batch.column("train").to_numpy(zero_copy_only=False)
            for start in np.flatnonzero(np.diff(blocks, prepend=-1)):
                if blocks[start] != block:
                    yield from questions()
                    block = int(blocks[start])
                own = range(start, start + int((blocks[start:] == block).argmin() or len(blocks) - start))
                for part in _chunks(texts[own.start : own.stop]):
                    rows = slice(own.start + part.start, own.start + part.stop)
                    for grams, cut in ((True, sequences), (False, _words)):
                        keys, sizes = cut(texts[rows])
                        found[grams] += _counted(keys, np.repeat(train[rows], sizes))
        yield from questions()

    return ask


def _answer(pairs: np.ndarray):
    def answer(key: tuple, table: pa.Table) -> pa.Table:
        """The counts of words, or the probabilities of grams, for each block that asked."""
        out = []
        for grams in (False, True):
            rows = [r for r in table.to_pylist() if r["grams"] == grams]
            if not rows:
                continue
            asked = [unpacked(r["keys"], np.uint64) for r in rows]
            keys, counts = _merged([(k, unpacked(r["counts"], np.int64)) for k, r in zip(asked, rows)])
            values = log_probabilities(keys, counts, pairs) if grams else counts.astype(float)
            # A block that two tasks read asks twice, and gets one answer to both.
            blocks: dict[int, np.ndarray] = {}
            for r, k in zip(rows, asked):
                blocks[r["block"]] = np.union1d(blocks[r["block"]], k) if r["block"] in blocks else k
            for block, k in blocks.items():
                out.append((block, grams, key[0].as_py(), packed(values[np.searchsorted(keys, k)]), None, None))
            if not grams:
                out.append((-1, False, None, None, int(counts.sum()), int((counts > 0).sum())))
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
        names = ["block", "grams", "bucket", "values", "tokens", "vocabulary"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return answer


def _score(buckets: int):
    def score(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        return _scored(key, docs, answers, buckets)

    return score


def _scored(key: tuple, docs: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    """Add up each document of a block from the answers that the block got."""
    names = ["doc_id", "train", "n_tokens", "n_known", "word_score", "score", "tokens", "vocabulary"]
    id_type = docs.schema.field("doc_id").type
    types = [id_type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    out = []
    if key[0].as_py() == -1:
        out = [(None, None, None, None, None, None, r["tokens"], r["vocabulary"]) for r in answers.to_pylist()]
    else:
        known, texts = {}, cleaned(docs.column("text"))
        parts = [texts[part.start : part.stop] for part in _chunks(texts)]
        for grams, cut in ((False, _words), (True, sequences)):
            keys = _distinct(np.concatenate([_distinct(cut(part)[0]) for part in parts]))
            order, _ = _dealt(keys, grams, buckets)
            rows = sorted((r for r in answers.to_pylist() if r["grams"] == grams), key=lambda r: r["bucket"])
            values = np.empty(len(keys))
            values[order] = np.concatenate([unpacked(r["values"], np.float64) for r in rows])
            known[grams] = _Places(keys), values
        (word_place, counts), (gram_place, chances) = known[False], known[True]
        logs, rows = np.log10(counts + 1), zip(docs.column("doc_id").to_pylist(), docs.column("train").to_pylist())
        for part in parts:
            (words, n_words), (grams, n_grams) = _words(part), sequences(part)
            words, chance = word_place(words), chances[gram_place(grams)]
            word_ends, gram_ends = np.cumsum(n_words), np.cumsum(n_grams)
            for word_end, n, gram_end, size in zip(word_ends.tolist(), n_words.tolist(), gram_ends.tolist(), n_grams.tolist()):
                own = words[word_end - n : word_end]
                n_known, score = np.count_nonzero(counts[own]), float(chance[gram_end - size : gram_end].sum())
                out.append((*next(rows), n, n_known, float(logs[own].sum()), score, None, None))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def score_texts(docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``train_col`` is true.

    Columns: ``doc_id``, ``train``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training), ``train_tokens``, ``base_score`` (each token's
    smoothed frequency) and ``score`` (the PPM model).

    * A NULL or empty text is its end alone. A NULL in ``train_col`` is false.
    * Rows that repeat an id are scored one by one. Other columns are ignored.
    * Without training rows every byte is equally likely.
    """
    ship_package()
    # Blocks are runs of 4,096 rows of a partition, fixed by storing them.
    blocks = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(text_col).cast("binary").alias("text"),
            F.coalesce(F.col(train_col), F.lit(False)).alias("train"),
            F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS).alias("block"),
        ),
        "text-blocks",
    )
    buckets = max(16, blocks.select("block").distinct().count() // 4)
    answers = (
        blocks.mapInArrow(_ask(buckets), _QUESTION)
        .groupBy("bucket")
        .applyInArrow(_answer(_pair_counts(blocks)), _ANSWER)
    )
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    scored = stored(
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(buckets),
            f"doc_id {id_type}, train boolean, n_tokens bigint, n_known bigint, word_score double, score double,"
            " tokens bigint, vocabulary bigint",
        ),
        "text-scores",
    )
    totals = scored.where("tokens IS NOT NULL").agg(F.sum("tokens").alias("train_tokens"), F.sum("vocabulary").alias("distinct_tokens"))
    base = F.col("word_score") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("distinct_tokens") + 1)
    return (
        scored.where("n_tokens IS NOT NULL")
        .join(F.broadcast(totals))  # one row
        .select("doc_id", "train", "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score")
    )
