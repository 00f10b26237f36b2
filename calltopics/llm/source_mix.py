"""Mixing documents of several sources to target weights.

Every document draws a fixed number (a hash). A source takes its documents
below a threshold, so a selection needs one filter and no sort. Thresholds
come from histograms of words by source and hash range. Only the range in which a
source reaches its target is split further, until single documents remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.llm.storage import stored

# The hash is read in steps of so many bits, one histogram for each step.
_STEP_BITS = 12
_STEPS = 4
_HASH_BITS = _STEP_BITS * _STEPS


def document_hash(id_col: str = "doc_id", text_col: str = "text") -> Column:
    return F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << _HASH_BITS))


def word_count(text_col: str = "text") -> Column:
    words = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    return F.size(words).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from ``source`` and ``size``.

    Sources in code point order, NULL last, get ``weights`` in turn and share
    all words by weight. A target stops at ``most`` times the source's words;
    the rest is shared again. The windows hold one row for each source.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    listed = total.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))
    listed = listed.withColumn("limit", most * F.col("source_size"))
    # In this order the sources that reach their limit come first. Behind them,
    # the words left for each unit of weight are the highest they ever are.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    share = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return listed.withColumn("share", share).select(
        "source",
        "source_size",
        F.least(F.col("limit").cast("double"), F.max("share").over(everything) * F.col("weight")).alias("target"),
    )


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``repeats`` and ``threshold``.

    All documents are taken ``repeats`` times and those with a hash below
    ``threshold`` once more.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("repeats", whole)
    state = targets.select(
        F.col("source").alias("of"),
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("wanted"),
        F.lit(0).cast("bigint").alias("range"),
    )
    so_far = Window.partitionBy("of").orderBy("part")
    for step in range(1, _STEPS + 1):
        known, split = _HASH_BITS - _STEP_BITS * (step - 1), _HASH_BITS - _STEP_BITS * step
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", known) == F.col("range"))
        state = (
            sizes.join(state, inside)
            .groupBy("of", "wanted", F.shiftright("hash", split).alias("part"))
            .agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .where("before <= wanted AND before + words > wanted")
            .select("of", (F.col("wanted") - F.col("before")).alias("wanted"), F.col("part").alias("range"), "words")
        )
    # The document at the threshold goes in if that comes nearer to the target.
    last = state.select("of", (F.col("range") + F.when(2 * F.col("wanted") > F.col("words"), 1).otherwise(0)).alias("threshold"))
    return targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0, ["threshold"])


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents and, for each source, what the mix takes of it."""
    sizes = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(text_col).alias("size"),
            document_hash(id_col, text_col).alias("hash"),
        ),
        "sizes",
    )
    return sizes, stored(_thresholds(sizes, source_targets(sizes, weights, most)), "mix")


def _copies() -> Column:
    return (F.col("repeats") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)).cast("bigint")


def mix_shares(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for each row.

    ``taken`` counts the words that the mix takes of a document, repeats
    included. See ``mix_sources``.
    """
    sizes, mix = plan_mix(docs, **options)
    joined = sizes.join(mix.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it (0 to ``most`` times).

    * A NULL text has no words; documents without words follow their source.
    * A NULL source is a source of its own, the last.
    * Rows with equal id and text draw the same hash and are taken alike.
    * The result has the columns of ``docs``, and the same rows on every run.
    """
    _, mix = plan_mix(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source_col).alias("of"), document_hash(id_col, text_col).alias("hash"))
    joined = rows.join(mix, F.col("of").eqNullSafe(F.col("source")))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), _copies().cast("int")))).select("doc.*")
