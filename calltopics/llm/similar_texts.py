"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

Two texts link when their sets of word shingles overlap by at least a given
percentage. The shingles of each set are ordered from rare to frequent. Texts
that link must then share a shingle in a short prefix of that order, so only
prefixes are shuffled and joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.llm.components import connected_components
from calltopics.llm.selection import texts_of
from calltopics.llm.storage import discard, stored
from calltopics.llm.words import shingle_set
from calltopics.shipping import ship_package

# Size of the frequency table that orders the shingles. Shingles that share a
# slot share a frequency; this changes their order, never the result.
_SLOTS = 1 << 20
_SLOT_BLOCK = 1 << 14
# A sketch holds one bit for each of 1,024 cells of the hash range.
_SKETCH_BITS = 10


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(_SLOTS - 1)).astype(np.int64)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """For each cell of the hash range, whether it holds an odd number of shingles."""
    cells = (shingles >> np.uint64(64 - _SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(cells, minlength=1 << _SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _shingle_frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """In how many texts the shingles of each slot occur, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _slots(shingle_set(text.as_py(), words)), 1)
        blocks = total.reshape(-1, _SLOT_BLOCK)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            [pa.array(used, pa.int64()), pa.array([blocks[i].tobytes() for i in used], pa.binary())],
            names=["block", "counts"],
        )

    def total_of(key: tuple, table: pa.Table) -> pa.Table:
        total = np.zeros(_SLOT_BLOCK, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int64)
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block bigint, counts binary"
    out = np.zeros((_SLOTS // _SLOT_BLOCK, _SLOT_BLOCK), np.int64)
    parts = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(total_of, schema)
    for row in parts.collect():  # at most _SLOTS counts in all
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return np.minimum(out.reshape(-1), np.iinfo(np.int32).max).astype(np.int32)


def _prefixes(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """For each text the size, digest and sketch of its shingle set, and its prefix."""
    spark: SparkSession = texts.sparkSession
    frequency = spark.sparkContext.broadcast(_shingle_frequencies(texts, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = frequency.value
        for batch in batches:
            sizes, digests, prefixes, sketches = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), words)
                n = len(shingles)
                sizes.append(n)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                order = np.lexsort((shingles, often[_slots(shingles)]))
                prefixes.append(shingles[order[: n - (percent * n + 99) // 100 + 1]].view(np.int64) if n else [])
                sketches.append(_sketch(shingles))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(sketches, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "digest", "prefix", "sketch"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        describe, f"doc_id {id_type}, n_shingles bigint, digest binary, prefix array<bigint>, sketch array<bigint>"
    )


def _may_overlap(percent: int, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Length and position filters for two sets that share a shingle.

    Of the shingles ordered after the shared one, at most the shorter rest can
    be shared as well; before it, at most the shorter prefix.
    """
    most = F.least(at, other_at) + 1 + F.least(n - at, other_n - other_at) - 1
    return (
        (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))
        & ((100 + percent) * most >= percent * (n + other_n))
    )


def _may_agree(percent: int, n: Column, sketch: Column, other_n: Column, other_sketch: Column) -> Column:
    """Suffix filter: each bit in which two sketches differ is a shingle that only one set has."""
    words = range((1 << _SKETCH_BITS) // 64)
    apart = reduce(add, [F.bit_count(sketch[i].bitwiseXOR(other_sketch[i])) for i in words])
    return (100 + percent) * apart <= (100 - percent) * (n + other_n)


def _verified(close: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that really overlap enough; each pair is compared once."""

    def side(name: str) -> DataFrame:
        return found.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    close = stored(close.distinct(), "close-pairs")
    found = stored(texts_of(texts, close.select(F.explode(F.array("a", "b")).alias("doc_id"))), "close-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, x = [], None, None
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if a != last:
                    last, x = a, shingle_set(a, words)
                y = shingle_set(b, words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    full = close.join(side("b"), "b").join(side("a"), "a")
    links = stored(full.select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {id_type}, b {id_type}"), "links")
    discard(close, found)
    return links


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A-Z are lower-cased and the text is cut at white space. A text with fewer
    than ``words`` words is one shingle. ``component_id`` is the smallest id
    that links reach, the row's own id included.

    * Texts that are NULL, empty or without words have no shingles and link
      with nothing. A row without an id gets the component of its equal texts,
      but links nothing itself.
    * Equal sets are compared once, through their smallest id. Rows that repeat
      an id are one node of the link graph.
    * Other columns of ``docs`` are ignored.

    First every text is compared with the first text that shares a shingle of
    its prefix, which joins large groups at the cost of one comparison a text.
    Then all remaining pairs between different groups are compared, so no link
    is lost and no group is expanded into all its pairs.
    """
    ship_package()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows = stored(_prefixes(texts, words, percent), "shingles")
    known = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(known.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    # Copies leave here. An id that also stands for a text of its own stays.
    copies = known.select("doc_id", "digest").join(classes, "digest").where("doc_id != first_id").select("doc_id").distinct()
    copies = stored(copies.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_anti"), "copies")
    entries = known.join(copies, "doc_id", "left_anti").select(
        F.col("doc_id").alias("first_id"), F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "shingle")
    )
    in_order = Window.partitionBy("shingle").orderBy("first_id")
    first = F.first(F.struct("first_id", "n", "at")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    shared = stored(
        entries.withColumns({"head": first, "next_id": F.lead("first_id").over(in_order)})
        .where("head.first_id != first_id OR next_id != first_id")
        .drop("next_id"),
        "shared-shingles",
    )

    near_head = _may_overlap(percent, F.col("n"), F.col("at"), F.col("head.n"), F.col("head.at"))
    heads = (
        shared.where(F.col("head.first_id") != F.col("first_id"))
        .where(near_head)
        .groupBy(F.col("first_id").alias("b"))
        .agg(F.min("head.first_id").alias("a"))
    )
    sketches = known.select("doc_id", "n_shingles", "sketch").distinct()
    heads = (
        heads.join(sketches.toDF("a", "n_a", "sketch_a"), "a")
        .join(sketches.toDF("b", "n_b", "sketch_b"), "b")
        .where(_may_agree(percent, F.col("n_a"), F.col("sketch_a"), F.col("n_b"), F.col("sketch_b")))
    )
    near = _verified(heads.select("a", "b"), texts, words, percent)

    groups = stored(connected_components(near, "a", "b"), "groups")
    rest = shared.drop("head").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    rest = rest.withColumn("component", F.coalesce("component", "first_id"))
    # The largest group of a shingle is never joined with itself.
    sizes = rest.groupBy("shingle", "component").agg(F.count("*").alias("members"))
    main = (
        sizes.groupBy("shingle")
        .agg(F.max_by("component", "members").alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("shingle", "main")
    )
    # The sketches travel with the shingles, so that pairs too far apart never leave the join.
    own = sketches.toDF("first_id", "n", "sketch")
    mixed = stored(rest.join(main, "shingle").join(own, ["first_id", "n"]), "mixed-shingles")
    discard(copies, shared, groups)
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    across = (
        x.join(y, F.col("x.shingle") == F.col("y.shingle"))
        .where("x.component != y.component AND (y.component = y.main OR x.first_id < y.first_id)")
        .where(_may_overlap(percent, F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at")))
        .where(_may_agree(percent, F.col("x.n"), F.col("x.sketch"), F.col("y.n"), F.col("y.sketch")))
        .select(F.least("x.first_id", "y.first_id").alias("a"), F.greatest("x.first_id", "y.first_id").alias("b"))
    )
    far = _verified(across, texts, words, percent)
    discard(mixed)

    found = connected_components(near.union(far), "a", "b").withColumnRenamed("node", "first_id")
    labelled = classes.select("digest", "first_id").join(found, "first_id", "left")
    labelled = labelled.select("digest", F.coalesce("component", "first_id").alias("component_id"))
    result = rows.select("doc_id", "n_shingles", "digest").join(labelled, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
    # Only this narrow table stays on disk; the shingles take as much room as the texts.
    result = stored(result, "text-groups")
    discard(rows, classes, near, far)
    return result
