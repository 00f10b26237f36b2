"""Picking the texts of some documents out of a large table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# Keys are known by one of so many slots, which bounds what is broadcast.
_SLOTS = 1 << 22


def slot_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_SLOTS)).alias("slot")


def occupied(keys: DataFrame, key: str) -> Callable[[pa.RecordBatch], pa.Array]:
    """For batches with a ``slot``: is it the slot of one of ``keys``?

    It is for each of them, and for a few other keys that share a slot.
    """
    taken = np.zeros(_SLOTS, bool)
    taken[keys.select(slot_of(key)).distinct().toArrow().column("slot").to_numpy()] = True
    shared = keys.sparkSession.sparkContext.broadcast(np.packbits(taken))

    def among(batch: pa.RecordBatch) -> pa.Array:
        slots = batch.column("slot").to_numpy()
        return pa.array((shared.value[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool))

    return among


def texts_of(texts: DataFrame, ids: DataFrame, change: Callable[[Batches], Batches] | None = None, schema: str | None = None) -> DataFrame:
    """The rows of ``texts`` (``doc_id``, ``text``) whose id is in ``ids``, and a few others.

    A join would shuffle every text to keep a small part of them. Here a table
    of occupied slots, of fixed size, filters the texts where they are read. An
    id that shares a slot with a wanted one passes too, so join the result.
    ``change``, if given, turns the batches into rows of ``schema`` in the same
    Python process.
    """
    among = occupied(ids, "doc_id")

    def pick(batches: Batches) -> Batches:
        wanted = (b.filter(among(b)).select(["doc_id", "text"]) for b in batches)
        return change(wanted) if change else wanted

    return texts.select("doc_id", "text", slot_of("doc_id")).mapInArrow(pick, schema or texts.select("doc_id", "text").schema)
