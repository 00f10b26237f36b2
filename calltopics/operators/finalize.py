"""Stage 6: one row per final topic name, then a count threshold.

The threshold is the smallest value in 1..max_threshold that leaves at most
``max_topics`` topics. It follows in closed form from the
(max_topics + 1)-th largest count, so a single top-k over the count column
replaces a search that would run one query per candidate threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.functions.topics import split_topic_path

FINAL_COLUMNS = ["language", "level1", "level2", "level3", "topic", "description", "n", "threshold", "cap_met"]


def distinct_topics(labelled: DataFrame, merge: str = "keep") -> DataFrame:
    """One row per (language, topic).

    ``keep``: the row with the highest count wins, ties to the smallest
    description (NULL last); other counts are discarded. ``sum``: the winner's
    description with the counts of all rows added up.
    """
    best = F.min(
        F.struct(
            (-F.col("n")).alias("k1"),
            F.col("description").isNull().alias("k2"),
            F.col("description").alias("description"),
            F.col("n").alias("n"),
        )
    ).alias("best")
    aggs = [best]
    if merge == "sum":
        aggs.append(F.sum("n").cast("long").alias("_total"))
    elif merge != "keep":
        raise ValueError(f"unknown merge {merge!r}")
    out = labelled.groupBy("language", "topic").agg(*aggs)
    n = F.col("_total") if merge == "sum" else F.col("best.n")
    return out.select("language", "topic", F.col("best.description").alias("description"), n.cast("long").alias("n"))


def cap_topics(topics: DataFrame, max_topics: int = 300, max_threshold: int = 100) -> DataFrame:
    """Rows whose count reaches the smallest threshold leaving at most ``max_topics``.

    Let c be the (max_topics + 1)-th largest count. The threshold is 1 when
    there are at most max_topics rows, else min(c + 1, max_threshold). Tied
    counts are kept or dropped together; at the ceiling more than max_topics
    rows may remain, which ``cap_met`` reports. Adds ``threshold`` and ``cap_met``.
    """
    k = max_topics
    # At most k + 1 counts, so the one-row summary below has a fixed size.
    top = topics.select("n").orderBy(F.col("n").desc()).limit(k + 1)
    summary = top.agg(F.count(F.lit(1)).alias("_rows"), F.min("n").alias("_c"), F.collect_list("n").alias("_ns"))
    threshold = F.when(F.col("_rows") <= k, F.lit(1)).otherwise(F.least(F.col("_c") + 1, F.lit(max_threshold)))
    summary = summary.select(threshold.cast("int").alias("threshold"), "_ns")
    summary = summary.select(
        "threshold", (F.size(F.filter("_ns", lambda x: x >= F.col("threshold"))) <= k).alias("cap_met")
    )
    joined = topics.withColumn("_one", F.lit(1)).join(F.broadcast(summary.withColumn("_one", F.lit(1))), "_one")
    return joined.where(F.col("n") >= F.col("threshold")).drop("_one")


def finalize_topics(
    labelled: DataFrame, max_topics: int = 300, max_threshold: int = 100, merge: str = "keep"
) -> DataFrame:
    """Final taxonomy: distinct names, split levels, capped by the threshold."""
    distinct = distinct_topics(labelled, merge)
    levels = distinct.select("*", *split_topic_path(F.col("topic")))
    return cap_topics(levels, max_topics, max_threshold).select(*FINAL_COLUMNS)
