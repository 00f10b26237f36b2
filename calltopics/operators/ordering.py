"""Order-dependent operators that stay distributed.

``first_rows`` takes the first ``n`` rows in a key order without carrying
wide rows through a single task, and ``number_rows`` gives consecutive row
numbers without a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.session import fresh_dir
from calltopics.sources.stages import store

# Bits of monotonically_increasing_id() that hold the row position within a
# partition; the partition index sits above them.
_POSITION_BITS = 33


def _key_struct(order_cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def first_rows(df: DataFrame, order_cols: Sequence[str], n: int, keys: DataFrame | None = None) -> DataFrame:
    """The first ``n`` rows of ``df`` in ascending ``order_cols`` order.

    Only the narrow sort key goes through the top-n: each task keeps at most
    ``n + 1`` keys, and one aggregate row holding them (so bounded by ``n``)
    yields the cut. The wide rows are then selected by a filter on the cut
    key, which reaches the scans. ``keys``, if given, is a stored copy of the
    key columns of ``df`` (one row per row of ``df``), so the cut is found
    without reading ``df`` again. With at most ``n`` rows the input is
    returned whole; when the cut falls between two different keys it is a
    single filter; only a tie group straddling the cut is cut to the exact
    count, so the result always holds ``min(n, rows)`` rows. Sort keys must
    not be NULL.
    """
    key = _key_struct(order_cols)
    source = keys if keys is not None else df
    top = source.select(key.alias("k")).orderBy("k").limit(n + 1)
    ks = F.array_sort(F.collect_list("k"))
    cut = (
        top.agg(ks.alias("ks"))
        .select(
            F.size("ks").alias("rows"),
            F.get("ks", n - 1).alias("last"),
            F.get("ks", n).alias("next"),
            F.size(F.filter(F.slice("ks", 1, n), lambda x: x == F.get("ks", n - 1))).alias("at_last"),
        )
        .first()
    )
    if cut is None or cut["rows"] <= n:
        return df
    last, at_last = cut["last"], cut["at_last"]
    last_key = F.struct(*[F.lit(last[c]).cast(df.schema[c].dataType) for c in order_cols])
    if cut["next"] != last:
        return df.where(key <= last_key)
    before = df.where(key < last_key)
    tied = df.where(key == last_key).limit(int(at_last))
    return before.unionByName(tied)


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    name: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Adds consecutive numbers from 1 in ``order_cols`` order within ``partition_cols``.

    The rows are range-partitioned and sorted by (partition_cols, order_cols);
    each row takes its position in its sorted partition. Per (range partition,
    group) the row count and first position form a small table (at most one
    row per group plus one per range partition, since every range partition
    holds a contiguous key range); a running sum over it gives each group's
    offset in each range partition. No step moves all rows, or all rows of a
    group, to one task, however large or skewed a group is.
    ``order_cols`` together with ``partition_cols`` must identify a row.
    """
    keys = [*partition_cols, *order_cols]
    spark = df.sparkSession
    n_parts = partitions or spark.sparkContext.defaultParallelism
    ranked = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    # Spark samples the range boundaries each time it partitions the rows, so the
    # rows and their partitions' sizes must come from one stored copy.
    ranked = store(ranked, fresh_dir(spark, "numbered"))
    groups = [F.col(c) for c in partition_cols]
    sizes = ranked.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_size"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in partition_cols],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        "_first",
    )
    cond = F.col("_part") == F.col("_o_part")
    for c in partition_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    # Without groups the offsets hold one row per range partition, a proven
    # bound, so they are broadcast. With groups their size follows the number
    # of groups; adaptive execution broadcasts them when they turn out small.
    side = offsets if partition_cols else F.broadcast(offsets)
    numbered = ranked.join(side, cond).withColumn(
        name, F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)
    )
    helper = ["_mid", "_part", "_pos", "_offset", "_first", "_o_part", *[f"_o_{c}" for c in partition_cols]]
    return numbered.drop(*helper)
