"""Groups of near-duplicate vectors, found through a pivot-permutation index.

Every vector is described by the set of its nearest reference points (pivots).
Their order of closeness is not used. Inverted lists hold the vectors by pivot pairs, so two vectors
meet in a list exactly when they share at least two of their nearest pivots.
Vectors that meet are then compared exactly, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.llm.components import connected_components
from calltopics.llm.storage import stored
from calltopics.shipping import ship_package

# A longer inverted list is compared block by block, in separate groups.
_BLOCK = 500
# About as many list entries are compared together in one group.
_BATCH = 20_000


def reference_points(pivots: int, size: int, seed: int = 1) -> np.ndarray:
    """``pivots`` random directions for vectors with ``size`` components."""
    return np.random.default_rng([seed, size]).normal(size=(pivots, size))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, points: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` closest pivots of each unit vector, closest first."""
    points = points / np.linalg.norm(points, axis=1, keepdims=True)
    return np.argsort(-(vectors @ points.T), axis=1, kind="stable")[:, :nearest]


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that links reach, for each of ``n`` positions."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _linked_pairs(group: np.ndarray, side: np.ndarray, crossing: np.ndarray, near: np.ndarray, list_key: np.ndarray, vectors: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs to count here; entries are sorted by ``group``."""
    left, right = [], []
    for step in range(1, len(group)):
        a = np.flatnonzero(group[step:] == group[:-step])
        if not len(a):
            break
        b = a + step
        fits = ~crossing[a] | (side[a] != side[b])
        a, b = a[fits], b[fits]
        close = np.einsum("ij,ij->i", vectors[a], vectors[b]) >= cosine
        a, b = a[close], b[close]
        # A pair that meets in several lists counts in the first of them only.
        shared = np.where((near[a][:, :, None] == near[b][:, None, :]).any(axis=2), near[a], np.iinfo(np.int64).max)
        shared.sort(axis=1)
        first = (shared[:, 0] << 20) + shared[:, 1] == list_key[a]
        left.append(a[first])
        right.append(b[first])
    none = np.empty(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    pivots: int = 1024,
    nearest: int = 8,
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts the other vectors with a cosine of at least ``cosine``.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks
    that row. All links returned are exact; the index finds about 98 in 100
    of the pairs right at a cosine of 0.9 in 64 dimensions, and more of the
    closer ones. More ``pivots`` shorten the lists; a larger ``nearest`` finds
    more pairs.

    * A vector that is NULL, empty, all zero, or holds NULL, NaN or infinite
      components links with nothing; so do vectors of different lengths.
    * Equal vectors are indexed once and counted as often as they occur.
    * A row without an id links with nothing and is not kept.
    * Other columns are ignored.
    """
    ship_package()
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    classes = rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("members"))
    id_type = rows.schema["vec_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                matrix = unit(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
                near = np.sort(nearest_pivots(matrix, reference_points(pivots, int(size)), nearest), axis=1)
                i, j = np.triu_indices(near.shape[1], 1)
                keys = (near[:, i] << 20) + near[:, j]
                yield pa.record_batch(
                    [
                        part.column("first_id"),
                        part.column("members"),
                        pa.array(np.full(len(matrix), size), pa.int64()),
                        pa.array([v.tobytes() for v in matrix], pa.binary()),
                        pa.array(list(near.astype(np.int64)), pa.list_(pa.int64())),
                        pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64())),
                    ],
                    names=["first_id", "members", "size", "unit", "near", "keys"],
                )

    points = stored(
        classes.mapInArrow(
            describe,
            f"first_id {id_type}, members bigint, size bigint, unit binary, near array<bigint>, keys array<bigint>",
        ),
        "pivot-index",
    )
    lists = points.select("first_id", "size", F.explode("keys").alias("key"))
    lengths = lists.groupBy("size", "key").agg(F.count("*").alias("entries")).where("entries > 1")
    lengths = stored(lengths.withColumn("blocks", F.ceil(F.col("entries") / _BLOCK)), "pivot-lists")
    total = lengths.agg(F.sum(F.col("entries") * F.col("blocks"))).first()[0] or 0
    units = (
        lists.join(lengths, ["size", "key"])
        .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .withColumn("part", F.pmod(F.xxhash64("size", "key", "low", "high"), F.lit(total // _BATCH + 1)))
        .select("part", "size", "key", "low", "high", "block", "first_id")
        .join(points.select("first_id", "members", "unit", "near", F.col("size").alias("own_size")), "first_id")
        .where("size = own_size")
    )

    def link(table: pa.Table) -> pa.Table:
        order = [(c, "ascending") for c in ("size", "key", "low", "high")]
        table = table.sort_by(order).combine_chunks()
        size, key, low, high, block, members = (
            table.column(c).to_numpy() for c in ("size", "key", "low", "high", "block", "members")
        )
        ids = table.column("first_id")
        changes = np.zeros(len(key), np.int64)
        for column in (size, key, low, high):
            changes[1:] |= column[1:] != column[:-1]
        group = np.cumsum(changes)
        near = np.array(table.column("near").to_pylist(), np.int64)
        links, root = np.zeros(len(key), np.int64), np.arange(len(key))
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            matrix = np.frombuffer(b"".join(table.column("unit").take(own).to_pylist())).reshape(-1, n)
            a, b = _linked_pairs(group[own], block[own], (low != high)[own], near[own], key[own], matrix, cosine)
            a, b = own[a], own[b]
            np.add.at(links, a, members[b])
            np.add.at(links, b, members[a])
            root = np.minimum(root, _local_roots(len(key), a, b))
        found = np.flatnonzero(links)
        return pa.table({"first_id": ids.take(found), "links": links[found], "linked_id": ids.take(root[found])})

    schema = f"first_id {id_type}, links bigint, linked_id {id_type}"
    links = stored(units.groupBy("part").applyInArrow(link, schema), "vector-links")
    counts = links.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "first_id", "linked_id").withColumnRenamed("node", "first_id")
    labelled = (
        classes.join(counts, "first_id", "left")
        .join(groups, "first_id", "left")
        .select(
            "vector",
            (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    keyed = rows.withColumn("key", F.when(usable, F.col("vector")))
    return (
        keyed.join(labelled.withColumnRenamed("vector", "key"), "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
