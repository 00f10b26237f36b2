"""Passages that documents share, word for word or with small edits.

Sampled runs of words (seeds) that occur in an earlier document anchor a
comparison. Anchors that follow each other in both documents are chained, with
a cost for the gaps between them. A chain that runs over unrelated words is cut
there. Each part is then aligned word by word and extended at both ends, which
gives the whole passage.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.llm.selection import occupied, slot_of, texts_of
from calltopics.llm.storage import discard, stored
from calltopics.llm.words import mix, sequence_hashes, word_hashes
from calltopics.shipping import ship_package

# Short and dense seeds, so that a passage with every fifth word changed keeps one.
_SEED_WORDS = 6
# Every stretch of this many runs of words, a power of two, holds at least one seed.
_STRETCH = 4
# Anchors in step with each other are thinned to about one in so many words.
_ANCHOR_STEP = 16
_ANCHOR_SCORE = 8
_GAP_COST = 0.05
# Seeds so many words apart are also looked up together.
_PAIR_FROM, _PAIR_TO = 12, 44
# Seeds meet in so many groups.
_BUCKET_BITS = 10
# Most pairs are settled by so many words around their anchors; the others are compared whole.
_MARGIN, _WHOLE = 48, 1 << 28
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the lowest-hashed run in each stretch of runs, in order."""
    if len(words) < _SEED_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    runs = sequence_hashes(words, _SEED_WORDS)
    lowest = np.arange(len(runs))
    for step in (1 << k for k in range(_STRETCH.bit_length() - 1)):
        # Of two neighbouring stretches the lower run; the earlier one if they are equal.
        if len(lowest) > step:
            one, other = lowest[:-step], lowest[step:]
            lowest = np.where(runs[other] < runs[one], other, one)
        else:
            lowest = np.array([runs.argmin()])
    places = lowest[np.append(True, np.diff(lowest) != 0)]
    return runs[places], places


def thinned(anchors: np.ndarray) -> np.ndarray:
    """``anchors`` (two columns) without most of those that only continue another."""
    if len(anchors) == 1:
        return anchors
    anchors = np.unique(anchors, axis=0)
    offset = anchors[:, 0] - anchors[:, 1]
    anchors = anchors[np.lexsort((anchors[:, 0], offset))]
    offset = anchors[:, 0] - anchors[:, 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (np.diff(offset) != 0) | (np.diff(anchors[:, 0]) > _SEED_WORDS)
    begin = anchors[np.maximum.accumulate(np.where(new, np.arange(len(anchors)), 0)), 0]
    step = (anchors[:, 0] - begin) // _ANCHOR_STEP
    keep = new.copy()
    keep[1:] |= np.diff(step) != 0
    keep[:-1] |= new[1:]
    keep[-1:] = True
    return anchors[keep]


def seed_pairs(found: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each seed with the lowest-hashed one a little after it: a hash, and both places."""
    best, after = np.full(len(found), np.iinfo(np.uint64).max), np.full(len(found), -1)
    for step in range(1, len(found)):
        apart = places[step:] - places[:-step]
        if apart.min() > _PAIR_TO:
            break
        better = (apart >= _PAIR_FROM) & (apart <= _PAIR_TO) & (found[step:] < best[:-step])
        at = np.flatnonzero(better)
        best[at], after[at] = found[at + step], places[at + step]
    held = after >= 0
    return mix(found[held] * np.uint64(3) + best[held]), places[held], after[held]


def chains(anchors: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Best chains of anchors that rise in both documents; each anchor is in one.

    A Fenwick tree over the second document's places gives the best chain that
    an anchor can continue. Gap costs are linear, so they split into one share for
    each end, and the tree holds scores with the share of the chain's end.
    """
    anchors = sorted(anchors, key=lambda x: (x[0], -x[1]))
    ranks = {y: r for r, y in enumerate(sorted({y for _, y in anchors}), 1)}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    scores, before = [], []
    for i, (x, y) in enumerate(anchors):
        best, r = (0.0, -1), ranks[y] - 1
        while r:
            best = max(best, tree[r])
            r &= r - 1
        own = _GAP_COST * (x + y)
        gain = best[0] - own if best[1] >= 0 else 0.0
        scores.append(_ANCHOR_SCORE + max(0.0, gain))
        before.append(best[1] if gain > 0 else -1)
        entry, r = (scores[i] + own, i), ranks[y]
        while r <= len(ranks):
            tree[r] = max(tree[r], entry)
            r += r & -r
    used, out = [False] * len(anchors), []
    for i in sorted(range(len(anchors)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(anchors[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _reach(a: list[int], b: list[int], cost: int) -> tuple[tuple[int, int, int], bool, bool]:
    """As ``_extend``, and whether more words of ``a`` or of ``b`` could change the result."""
    n, m = len(a), len(b)
    a, b = [*a, -1, -1, -1], [*b, -2, -2, -2]
    i = j = equal = score = top = 0
    best = (0, 0, 0)
    while i < n and j < m and score > top - 10:
        if a[i] == b[j]:
            i, j, equal, score = i + 1, j + 1, equal + 1, score + 1
            if score > top:
                top, best = score, (i, j, equal)
            continue
        score -= cost
        # One changed, added or missing word: go on where the next two agree.
        if a[i + 1] == b[j + 1] and a[i + 2] == b[j + 2]:
            i, j = i + 1, j + 1
        elif a[i + 1] == b[j] and a[i + 2] == b[j + 1]:
            i += 1
        elif a[i] == b[j + 1] and a[i + 1] == b[j + 2]:
            j += 1
        else:
            i, j = i + 1, j + 1
    return best, i + 3 > n, j + 3 > m


def _extend(a: np.ndarray, b: np.ndarray, cost: int) -> tuple[tuple[int, int, int], bool, bool]:
    """Words of ``a`` and ``b`` that still belong together, and how many are equal.

    A changed word costs as much as ``cost`` equal ones gain. Two flags tell whether
    the end of ``a`` or of ``b`` was reached.
    """
    size = 48
    while True:
        found = _reach(a[:size].tolist(), b[:size].tolist(), cost)
        if size >= max(len(a), len(b)) or not (found[1] or found[2]):
            return found
        size *= 4


def _equal_between(a: np.ndarray, b: np.ndarray, at: tuple[int, int], to: tuple[int, int]) -> int:
    """Equal words from one anchor to the next.

    Where words were added or lost, this keeps the first offset, then takes the
    next one, with the change where most words agree.
    """
    (x, y), (nx, ny) = at, to
    n = min(nx - x, ny - y)
    here = a[x : x + n] == b[y : y + n]
    if nx - x == ny - y:
        return int(np.count_nonzero(here))
    there = (a[nx - n : nx] == b[ny - n : ny])[::-1]
    return int((np.concatenate([[0], np.cumsum(here)]) + np.concatenate([[0], np.cumsum(there)])[::-1]).max())


def parts(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], likeness: float) -> list[list[tuple[int, int]]]:
    """``chain`` cut where it runs over unrelated words.

    Two neighbours stay together if they are alike as a whole, and each has at
    least as many equal words as there are different ones between them.
    """
    done: list[tuple[list[tuple[int, int]], int]] = []  # anchors, and equal words before the last one
    for anchor in chain:
        part, equal = [anchor], 0
        while done:
            before, before_equal = done[-1]
            between = _equal_between(a, b, before[-1], part[0])
            apart = max(part[0][0] - before[-1][0], part[0][1] - before[-1][1]) - between
            both = before_equal + between + equal
            span = max(part[-1][0] - before[0][0], part[-1][1] - before[0][1])
            if apart > min(before_equal + between, equal + _SEED_WORDS) or both + _SEED_WORDS < likeness * (span + _SEED_WORDS):
                break
            done.pop()
            part, equal = before + part, both
        done.append((part, equal))
    return [part for part, _ in done]


def _align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], cost: int) -> tuple[tuple[int, int, int, int, int], list[bool]]:
    """As ``align``, and whether it came to the start of ``a`` and ``b``, and to their end."""
    (x, y), equal = chain[0], 0
    left, *starts = _extend(a[:x][::-1], b[:y][::-1], cost)
    at, other = x, y
    for nx, ny in chain[1:]:
        if nx - at != ny - other:
            equal += _equal_between(a, b, (at, other), (nx, ny))
            at, other = nx, ny
    end = chain[-1][0] + _SEED_WORDS
    equal += int((a[at:end] == b[other : other + end - at]).sum())
    stop = other + end - at
    right, *ends = _extend(a[end:], b[stop:], cost)
    return (x - left[0], end + right[0], y - left[1], stop + right[1], equal + left[2] + right[2]), [*starts, *ends]


def align(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]], cost: int = 2) -> tuple[int, int, int, int, int]:
    """From and to in ``a``, from and to in ``b``, and the number of equal words."""
    return _align(a, b, chain, cost)[0]


def matches(
    a: np.ndarray, b: np.ndarray, steps: list[list[tuple[int, int]]], min_words: int, likeness: float, cut: list[bool]
) -> list[tuple[int, int, int, int]] | None:
    """Passages along the chains ``steps``: start and end in ``a``, start in ``b``, equal words.

    ``cut`` tells where words are left out: before ``a`` and ``b``, and after them.
    None if these words could matter.
    """
    found: list[tuple[int, int, int, int]] = []
    for chain in steps:
        # A text under a repeated id may be shorter than the one with the seeds.
        if chain[-1][0] + _SEED_WORDS > len(a) or chain[-1][1] + _SEED_WORDS > len(b):
            continue
        for part in parts(a, b, chain, likeness):
            if any(s <= part[0][0] and part[-1][0] < e for s, e, *_ in found):
                continue
            # The widest ends first; closer ones if they are not alike enough.
            for cost in (1, 2, 4):
                (start, end, first, stop, equal), reached = _align(a, b, part, cost)
                if any(c and r for c, r in zip(cut, reached)):
                    return None
                if end - start < min_words:
                    break
                if equal >= likeness * max(end - start, stop - first):
                    found.append((start, end, first, equal))
                    break
    return found


def _slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what is unpacked at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of many documents, packed by bucket."""
    for batch in _slices(batches, 4096):
        lists, places = batch.column("seeds"), batch.column("places")
        seed = lists.flatten().to_numpy()
        if not len(seed):
            continue
        owner = seed.view(np.uint64) >> np.uint64(64 - _BUCKET_BITS)
        order = np.argsort(owner.astype(np.uint16), kind="stable")
        ends = np.searchsorted(owner[order], np.arange((1 << _BUCKET_BITS) + 1, dtype=np.uint64))
        docs = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy())
        dealt = pa.record_batch(
            [batch.column("doc").take(pa.array(docs[order])), pa.array(seed[order]), pa.array(places.flatten().to_numpy()[order])],
            names=["doc", "seed", "at"],
        )
        held = np.flatnonzero(np.diff(ends))
        entries = [_packed(dealt.slice(ends[k], ends[k + 1] - ends[k])) for k in held]
        yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(entries, pa.binary())], names=["bucket", "entries"])


def _meet(group: pa.Table) -> pa.Table:
    """Each place of a seed that several documents hold, with its first place in the first of them."""
    held = pa.concat_tables([pa.ipc.open_stream(e.as_buffer()).read_all() for e in group.column("entries")]).combine_chunks()
    seed = held.column("seed").to_numpy()
    order = np.argsort(seed)
    same = np.diff(seed[order]) == 0
    again = np.append(same, False) | np.append(False, same)
    held = held.take(pa.array(order[again])).sort_by([("seed", "ascending"), ("doc", "ascending"), ("at", "ascending")]).combine_chunks()
    n, seed = len(held), held.column("seed").to_numpy()
    new = np.append(True, np.diff(seed) != 0)[:n]
    begin = pa.array(np.maximum.accumulate(np.where(new, np.arange(n), 0)))
    doc = held.column("doc")
    first, following = doc.take(begin), doc.take(pa.array(np.minimum(np.arange(n) + 1, max(0, n - 1))))
    last = np.append(new[1:], True)[:n]
    keep = pc.not_equal(first, doc).to_numpy() | (pc.not_equal(following, doc).to_numpy() & ~last)
    found = held.append_column("first_doc", first).append_column("first_at", held.column("at").take(begin))
    return found.filter(pa.array(keep))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, likeness: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    One row for each passage: ``doc_id``, ``start`` and ``end`` (words of the
    document, the end excluded), ``first_doc_id`` (a document with a smaller id
    that holds the passage), ``first_start`` and ``equal_words``. At least
    ``likeness`` of the words are equal, with A-Z lower-cased.

    * Equal texts are compared once; each copy gets a row for its whole text.
    * NULL, empty and short texts, and rows without an id, give no row.
    * Rows that repeat an id and a text are one document. Other columns are ignored.

    Each place of a seed links a document with the first one that has the seed, so
    a passage in thousands of documents costs one comparison for each. That one
    may hold only a piece of the passage, so pairs of nearby seeds link a document
    with the first one that has both.
    """
    ship_package()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")).where("doc_id IS NOT NULL")
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, hashes, places = [], [], [], []
            for text in batch.column("text"):
                words = word_hashes(text.as_py())
                found, at = seeds(words) if len(words) >= min_words else ([], [])
                sizes.append(len(words))
                digests.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest())
                hashes.append(np.asarray(found, np.uint64).view(np.int64))
                places.append(np.asarray(at, np.int32))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(hashes, pa.list_(pa.int64())),
                    pa.array(places, pa.list_(pa.int32())),
                ],
                names=["doc_id", "n_words", "digest", "seeds", "places"],
            )

    rows = stored(
        texts.mapInArrow(describe, f"doc_id {id_type}, n_words bigint, digest binary, seeds array<bigint>, places array<int>")
        .where(F.col("n_words") >= min_words),
        "seeds",
    )
    known = stored(rows.select("doc_id", "n_words", "digest"), "digests")
    # One row for each seed would take several times the room of the texts, so seeds travel packed.
    # Those of a text that occurs once are packed where they lie; only the others are grouped by text first.
    repeated = occupied(known.groupBy("digest").count().where("count > 1"), "digest")
    described = rows.select(F.col("doc_id").alias("doc"), "digest", "seeds", "places", slot_of("digest"))

    def deal_single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deal(b.filter(pc.invert(repeated(b))) for b in batches)

    def pick_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (b.filter(repeated(b)) for b in batches)

    classes = described.mapInArrow(pick_repeated, described.schema).groupBy("digest").agg(
        F.min("doc").alias("doc"), F.first("seeds").alias("seeds"), F.first("places").alias("places")
    )
    packed = "bucket int, entries binary"
    dealt = described.mapInArrow(deal_single, packed).union(classes.select("doc", "seeds", "places").mapInArrow(_deal, packed))
    shared = stored(
        dealt.groupBy("bucket").applyInArrow(_meet, f"doc {id_type}, seed bigint, at int, first_doc {id_type}, first_at int"),
        "shared-seeds",
    )
    discard(rows)

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, pairs = [], []
            for i, held in enumerate(batch.column("held")):
                at, seed = (held.values.field(n).to_numpy() for n in ("at", "seed"))
                pairs.append(seed_pairs(seed.view(np.uint64), at.astype(np.int64)))
                docs.append(np.full(len(pairs[-1][0]), i))
            if docs:
                keys, at, after = (np.concatenate(c) for c in zip(*pairs))
                columns = [batch.column("doc").take(pa.array(np.concatenate(docs))), pa.array(keys.view(np.int64)), pa.array(at), pa.array(after)]
                yield pa.record_batch(columns, names=["doc", "seed", "at", "after"])

    held = shared.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "seed"))).alias("held"))
    so_far = Window.partitionBy("seed").orderBy("doc", "at").rowsBetween(Window.unboundedPreceding, 0)
    pairs = (
        held.mapInArrow(pair_up, f"doc {id_type}, seed bigint, at bigint, after bigint")
        .withColumn("first", F.first(F.struct("doc", "at", "after")).over(so_far))
        .where("first.doc != doc")
    )
    anchors = (
        shared.where("first_doc != doc").selectExpr("doc", "first_doc", "CAST(at AS bigint) AS at", "CAST(first_at AS bigint) AS first_at")
        .union(pairs.selectExpr("doc", "first.doc AS first_doc", "inline(array(named_struct('at', at, 'first_at', first.at), named_struct('at', after, 'first_at', first.after)))"))
        .groupBy("doc", "first_doc")
        .agg(F.collect_list("at").alias("at"), F.collect_list("first_at").alias("first_at"))
    )

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, first_at in zip(batch.column("at"), batch.column("first_at")):
                if len(at) == 1:
                    found.append([[at.values[0].as_py(), first_at.values[0].as_py()]])
                    continue
                pair = np.stack([at.values.to_numpy(), first_at.values.to_numpy()], axis=1).astype(np.int64)
                good = chains([(x, y) for x, y in thinned(pair).tolist()])
                found.append([[x for anchor in c for x in anchor] for c in good])
            yield pa.record_batch(
                [batch.column("doc"), batch.column("first_doc"), pa.array(found, pa.list_(pa.list_(pa.int64())))],
                names=["doc", "first_doc", "chains"],
            )

    chained = stored(
        anchors.mapInArrow(chain, f"doc {id_type}, first_doc {id_type}, chains array<array<bigint>>"),
        "chains",
    )
    discard(shared)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t.as_py()).astype(np.uint32).tobytes() for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(words, pa.binary())], names=["id", "words"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 512):
            out = []
            for r in batch.to_pylist():
                (x, n), (y, m) = r["span"], r["first_span"]
                steps = [[(i - x, j - y) for i, j in zip(flat[::2], flat[1::2])] for flat in r["chains"]]
                for mine, other in product(r["words"], r["first_words"]):
                    a, b = np.frombuffer(mine, np.uint32), np.frombuffer(other, np.uint32)
                    found = matches(a, b, steps, min_words, likeness, [x > 0, y > 0, len(a) == n, len(b) == m])
                    if found is None:
                        out.append((r["doc"], None, None, r["first_doc"], None, None))
                    else:
                        out += [(r["doc"], x + start, x + end, r["first_doc"], y + first, equal) for start, end, first, equal in found]
            types = [batch.schema.field("doc").type, pa.int64(), pa.int64(), batch.schema.field("doc").type, pa.int64(), pa.int64()]
            names = ["doc_id", "start", "end", "first_doc_id", "first_start", "equal_words"]
            columns = list(zip(*out)) or [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    def compared(pairs: DataFrame, margin: int) -> DataFrame:
        """Matches of ``pairs``, judged by the words up to ``margin`` around their chains.

        A pair for which that is too little gets a row without a place.
        """
        places = F.flatten("chains")

        def span(side: int) -> Column:
            own = F.filter(places, lambda _, i: i % 2 == side)
            start = F.greatest(F.array_min(own) - margin, F.lit(0))
            return F.array(start, F.array_max(own) + _SEED_WORDS + margin - start)

        spans = pairs.select("doc", "first_doc", "chains", span(0).alias("span"), span(1).alias("first_span"))
        sides = F.array(
            F.struct(F.col("doc").alias("id"), F.col("span").alias("of"), F.lit(True).alias("mine")),
            F.struct(F.col("first_doc").alias("id"), F.col("first_span").alias("of"), F.lit(False).alias("mine")),
        )
        wanted = spans.select("doc", "first_doc", F.inline(sides))
        words = texts_of(texts, wanted.select(F.col("id").alias("doc_id")), hashed, f"id {id_type}, words binary")
        piece = F.expr("substring(words, CAST(4 * of[0] + 1 AS int), CAST(4 * of[1] AS int))")
        pieces = wanted.join(words, "id").select("doc", "first_doc", "mine", piece.alias("piece"))
        both = pieces.groupBy("doc", "first_doc").agg(
            F.collect_set(F.when(F.col("mine"), F.col("piece"))).alias("words"),
            F.collect_set(F.when(~F.col("mine"), F.col("piece"))).alias("first_words"),
        )
        schema = f"doc_id {id_type}, start bigint, end bigint, first_doc_id {id_type}, first_start bigint, equal_words bigint"
        return stored(spans.join(both, ["doc", "first_doc"]).mapInArrow(compare, schema), "matches")

    near = compared(chained, _MARGIN)
    unsettled = near.where("start IS NULL").select(F.col("doc_id").alias("doc"), F.col("first_doc_id").alias("first_doc")).distinct()
    far = compared(chained.join(unsettled, ["doc", "first_doc"]), _WHOLE)
    found = near.join(unsettled, (F.col("doc_id") == F.col("doc")) & (F.col("first_doc_id") == F.col("first_doc")), "left_anti").union(far)
    discard(chained)
    # Several earlier documents may hold a passage: the widest match is kept, of equal ones that with the first.
    widest = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_doc_id", "first_start")
    reach = F.max("end").over(widest.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("reach", reach).where("reach IS NULL OR end > reach").drop("reach")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("doc"))
    copies = known.join(first, "digest").where("doc_id != doc")
    whole = copies.select(
        "doc_id", F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("end"),
        F.col("doc").alias("first_doc_id"), F.lit(0).cast("bigint").alias("first_start"), F.col("n_words").alias("equal_words"),
    )
    return found.union(whole.distinct())


def _without(text: bytes, spans: list[dict]) -> str:
    """``text`` without the given ranges of words."""
    words = list(_WORD.finditer(text))
    kept, at = [], 0
    for span in sorted((s["start"], s["end"]) for s in spans):
        start, end = words[min(span[0], len(words) - 1)].start(), words[min(span[1], len(words)) - 1].end()
        if end > at:
            kept.append(text[at : max(at, start)])
            at = end
    return b"".join([*kept, text[at:]]).decode("utf-8").strip()


def remove_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each shared passage left only in the document that has it first.

    A document that loses all its words is dropped. All others keep their row
    and columns; texts without such a passage stay as they are. Options are
    those of ``shared_passages``.
    """
    found = shared_passages(docs, id_col, text_col, **options)
    spans = stored(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "passages")
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*rest).alias("doc"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    joined = rows.join(spans, F.col("id") == F.col("doc_id"), "left").select("doc", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()))
            texts = [t if not s or not t else _without(t.encode("utf-8"), s) for t, s in pairs]
            gone = pa.array([bool(s) and not t for t, (_, s) in zip(texts, pairs)], pa.bool_())
            yield pa.record_batch([batch.column("doc"), pa.array(texts, pa.string())], names=["doc", "text"]).filter(pc.invert(gone))

    left = joined.mapInArrow(cut, joined.select("doc", "text").schema)
    return left.select(*[F.col("text").alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
