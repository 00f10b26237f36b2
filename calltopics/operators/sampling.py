"""How much of the topics a sample of the calls finds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.functions.text import md5_key
from calltopics.operators.ordering import number_rows
from calltopics.operators.topics import filter_candidates


def sample_sizes(n_rows: int, smallest: int = 100) -> list[int]:
    """1, 2 and 5 times each power of ten from ``smallest`` up to ``n_rows``, and ``n_rows`` itself."""
    sizes, step = [], smallest
    while step < n_rows:
        sizes += [size for size in (step, 2 * step, 5 * step) if size < n_rows]
        step *= 10
    return [*sizes, n_rows]


def sample_size_curve(extracted: DataFrame, level1: Sequence[str], min_support: int = 2, seed: int = 1234) -> DataFrame:
    """Candidate topics found by samples of rising size, and their share of all candidates' mentions.

    The samples are the first rows in the order of the hashed sample, so each holds
    the smaller ones. Every topic is counted once, by the smallest sample that each
    mention is in; the size at which it becomes a candidate follows from that.
    Columns: n_calls, n_candidates, covered (NULL if there are no candidates).
    """
    calls = extracted.select(
        md5_key(seed, F.col("contact_id")).alias("sample_key"), "data_date", "contact_id", "language", "topics"
    )
    numbered = number_rows(calls, ["sample_key", "data_date", "contact_id"], name="place")
    sizes = sample_sizes(numbered.count())
    first_in = F.array_min(F.filter(F.array(*[F.lit(s).cast("long") for s in sizes]), lambda s: s >= F.col("place")))
    # At most one row for each topic and size, however often a topic is mentioned.
    counts = (
        numbered.select("language", first_in.alias("n_calls"), F.explode("topics").alias("topic"))
        .where("topic IS NOT NULL")
        .groupBy("language", "topic", "n_calls")
        .agg(F.count("*").alias("n"))
    )
    so_far = F.sum("n").over(Window.partitionBy("language", "topic").orderBy("n_calls"))
    reached = counts.withColumn("so_far", so_far).where((F.col("so_far") >= min_support) & (F.col("so_far") - F.col("n") < min_support))
    whole = filter_candidates(counts.groupBy("language", "topic").agg(F.sum("n").alias("n")), level1, min_support)
    found = reached.select("language", "topic", "n_calls").join(whole.select("language", "topic", "n"), ["language", "topic"])
    per_size = found.groupBy("n_calls").agg(F.count("*").alias("new"), F.sum("n").alias("mentions"))
    rows = extracted.sparkSession.createDataFrame([(s,) for s in sizes], "n_calls bigint").join(per_size, "n_calls", "left")
    # These windows see one row for each size.
    rising, all_sizes = Window.orderBy("n_calls"), Window.partitionBy()
    return rows.select(
        "n_calls",
        F.coalesce(F.sum("new").over(rising), F.lit(0)).cast("long").alias("n_candidates"),
        (F.coalesce(F.sum("mentions").over(rising), F.lit(0)) / F.sum("mentions").over(all_sizes)).alias("covered"),
    )
