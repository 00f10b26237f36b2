"""Reports over topic mentions and candidates.

They answer the questions a team asks of the extraction stage: which topics
come up, how often, when, together with what, and in which spellings. The
hot topic (a tenth of all mentions) only ever meets partially aggregated
counts, never a task that holds all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from calltopics.functions.dates import is_real_day, month_key, parse_day_key, week_start
from calltopics.functions.topics import normal_form, topic_level


def _scalar_join(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attaches the columns of a one-row aggregate to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def named_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions with a non-NULL topic, with its level 1."""
    return mentions.where(F.col("topic").isNotNull()).withColumn("level1", topic_level(F.col("topic"), 1))


def on_list_mentions(mentions: DataFrame, level1: Sequence[str]) -> DataFrame:
    """Mentions whose level 1 is exactly a name of the closed list."""
    return named_mentions(mentions).where(F.col("level1").isin(list(level1)))


def calls_per_topic(mentions: DataFrame) -> DataFrame:
    """Mentions and distinct calls per (language, topic)."""
    return (
        mentions.where(F.col("topic").isNotNull())
        .groupBy("language", "topic")
        .agg(F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("contact_id").alias("n_calls"))
    )


def level1_distribution(mentions: DataFrame, level1: Sequence[str]) -> DataFrame:
    """Share of all named mentions per level-1 name, and whether it is on the list."""
    per = named_mentions(mentions).groupBy("level1").agg(F.count(F.lit(1)).alias("n_mentions"))
    total = per.agg(F.sum("n_mentions").alias("_total"))
    return _scalar_join(per, total).select(
        "level1",
        "n_mentions",
        (F.col("n_mentions") / F.col("_total")).alias("share"),
        F.col("level1").isin(list(level1)).alias("on_list"),
    )


def topic_variants(freq: DataFrame) -> DataFrame:
    """Topic strings that differ only in case or white space, grouped by normal form."""
    return (
        freq.where(F.col("topic").isNotNull())
        .withColumn("normal_form", normal_form(F.col("topic")))
        .groupBy("language", "normal_form")
        .agg(
            F.array_sort(F.collect_list("topic")).alias("variants"),
            F.sum("n").cast("long").alias("n"),
        )
        .where(F.size("variants") >= 2)
    )


def top_topics_per_day(mentions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most mentioned topics of each day, ties at the last place kept."""
    from pyspark.sql.window import Window

    per_day = mentions.where(F.col("topic").isNotNull()).groupBy("data_date", "topic").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_day.withColumn("rank", F.rank().over(Window.partitionBy("data_date").orderBy(F.col("n").desc())))
    return ranked.where(F.col("rank") <= k).select("data_date", "topic", "n", F.col("rank").cast("int"))


def topic_cooccurrence(mentions: DataFrame, level1: Sequence[str]) -> DataFrame:
    """Calls that raise both of two different on-list level-1 names.

    A call's set holds at most one entry per name of the closed list, so the
    pairs per call are bounded by the list's size.
    """
    sets = on_list_mentions(mentions, level1).groupBy("contact_id").agg(F.array_sort(F.collect_set("level1")).alias("s"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(F.slice("s", i + 2, len(level1) + 1), lambda b: F.struct(a.alias("a"), b.alias("b"))),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("level1_a"), F.col("p.b").alias("level1_b")).agg(
        F.count(F.lit(1)).alias("n_calls")
    )


def topic_first_seen(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """First and last day each candidate was mentioned, and on how many days."""
    spans = (
        mentions.where(F.col("topic").isNotNull())
        .groupBy("language", "topic")
        .agg(
            F.min("data_date").alias("first_day"),
            F.max("data_date").alias("last_day"),
            F.count_distinct("data_date").alias("n_days"),
        )
    )
    return candidates.select("language", "topic").join(spans, ["language", "topic"], "inner")


def tag_calls_with_candidates(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each call linked once to every candidate topic it mentions."""
    return (
        mentions.select("contact_id", "language", "topic")
        .join(candidates.select("language", "topic", "topic_id"), ["language", "topic"], "inner")
        .select("contact_id", "topic_id", "topic")
        .distinct()
    )


def taxonomy_tree_counts(candidates: DataFrame) -> DataFrame:
    """Candidate counts per language at depth 1, 2 and 3 of the taxonomy, in one pass."""
    rolled = candidates.rollup("language", "level1", "level2", "level3").agg(
        F.sum("n").cast("long").alias("n"),
        F.count(F.lit(1)).alias("n_topics"),
        F.grouping_id().alias("_g"),
    )
    # grouping_id bits, highest first: language, level1, level2, level3.
    depth = F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1)
    return rolled.select(
        "language", depth.cast("int").alias("depth"), "level1", "level2", "level3", "n", "n_topics"
    ).where(F.col("depth").isNotNull())


def monthly_level1_rollup(mentions: DataFrame, level1: Sequence[str]) -> DataFrame:
    """On-list mentions per month and level 1, with monthly subtotals and a grand total."""
    rows = on_list_mentions(mentions, level1).withColumn("month", month_key(F.col("data_date")))
    rolled = rows.rollup("month", "level1").agg(F.count(F.lit(1)).alias("n_mentions"), F.grouping_id().alias("_g"))
    grain = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "month").otherwise("total")
    return rolled.select(grain.alias("grain"), "month", "level1", "n_mentions")


def topic_trend_weekly(mentions: DataFrame, level1: Sequence[str]) -> DataFrame:
    """Mentions and distinct calls per week (starting Monday) and on-list level 1."""
    rows = on_list_mentions(mentions, level1).where(is_real_day(F.col("data_date")))
    return (
        rows.withColumn("week_start", week_start(parse_day_key(F.col("data_date"))))
        .groupBy("week_start", "level1")
        .agg(F.count(F.lit(1)).alias("n_mentions"), F.count_distinct("contact_id").alias("n_calls"))
    )


HEAVY_HITTER_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("n_est", T.LongType())])


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of at most ``counters`` topics.

    After each batch all counts are reduced by the (counters + 1)-th largest, so
    a task holds one batch's topics and the summary. Each topic's undercount is at
    most the partition's mentions divided by counters + 1.
    """

    def summarize(batches):
        total = None
        for pdf in batches:
            vc = pdf["topic"].value_counts()
            total = vc if total is None else total.add(vc, fill_value=0)
            if len(total) > counters:
                total = total.sort_values(ascending=False)
                total = total.iloc[:counters] - total.iloc[counters]
                total = total[total > 0]
        if total is None or total.empty:
            return
        yield pd.DataFrame({"topic": total.index.astype(object), "n_est": total.values.astype("int64")})

    return summarize


def approx_topic_heavy_hitters(mentions: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Topics holding at least ``support`` of all mentions, with counts within ``error``.

    Every partition keeps a Misra-Gries summary of ``1 / error`` counters, so
    memory per task is fixed whatever the number of distinct topics. Summing
    the summaries keeps the total undercount within ``error`` of all mentions;
    topics whose estimate reaches ``support - error`` are reported.
    """
    from calltopics.shipping import ship_package

    ship_package()
    counters = int(round(1.0 / error))
    topics = mentions.select("topic").where(F.col("topic").isNotNull())
    summaries = topics.mapInPandas(_misra_gries(counters), HEAVY_HITTER_SCHEMA)
    est = summaries.groupBy("topic").agg(F.sum("n_est").cast("long").alias("n_est"))
    total = topics.agg(F.count(F.lit(1)).alias("_m"))
    return _scalar_join(est, total).where(F.col("n_est") >= F.lit(support - error) * F.col("_m")).select("topic", "n_est")


def topic_share_by_language_weekly(mentions: DataFrame, level1: Sequence[str]) -> DataFrame:
    """Share of each on-list level-1 name among a language's mentions in a week.

    Columns: week_start, language, level1, n_mentions, share. The share's
    denominator is a sum over the already aggregated rows of one
    (week, language), so no window sees raw mentions.
    """
    from pyspark.sql.window import Window

    rows = on_list_mentions(mentions, level1).where(is_real_day(F.col("data_date")))
    counts = (
        rows.withColumn("week_start", week_start(parse_day_key(F.col("data_date"))))
        .groupBy("week_start", "language", "level1")
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )
    total = F.sum("n_mentions").over(Window.partitionBy("week_start", "language"))
    return counts.withColumn("share", F.col("n_mentions") / total)


def candidate_coverage_by_day(extracted: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per call day: extracted calls, calls that mention a candidate, and their share.

    A call counts as covered when one of its mentions, with its language and
    exact topic string, is a candidate. Mentions are reduced to distinct
    (day, call) pairs before anything meets the call counts.
    """
    # Failed calls have no topics. Counting with a condition keeps Spark from
    # filtering on the parsed replies, which would parse them once more.
    done = F.when(F.col("succeeded"), F.col("contact_id"))
    calls = extracted.groupBy("data_date").agg(F.count_distinct(done).alias("n_calls")).where("n_calls > 0")
    mentions = extracted.select("contact_id", "data_date", "language", F.explode_outer("topics").alias("topic"))
    covered = (
        mentions.join(candidates.select("language", "topic"), ["language", "topic"], "left_semi")
        .groupBy("data_date")
        .agg(F.count_distinct("contact_id").alias("n_covered"))
    )
    return (
        calls.join(covered, "data_date", "left")
        .select(
            "data_date",
            "n_calls",
            F.coalesce(F.col("n_covered"), F.lit(0)).alias("n_covered"),
        )
        .withColumn("share", F.col("n_covered") / F.col("n_calls"))
    )


def topic_depth_profile(mentions: DataFrame) -> DataFrame:
    """Named mentions per language by path depth (levels split on '|'), with their share.

    Depth 4 stands for four or more levels. Watches how well the model keeps
    to three-level paths.
    """
    from pyspark.sql.window import Window

    from calltopics.functions.topics import topic_parts

    depth = F.least(F.size(topic_parts(F.col("topic"))), F.lit(4)).cast("int")
    counts = (
        mentions.where(F.col("topic").isNotNull())
        .groupBy("language", depth.alias("depth"))
        .agg(F.count(F.lit(1)).alias("n_mentions"))
    )
    return counts.withColumn("share", F.col("n_mentions") / F.sum("n_mentions").over(Window.partitionBy("language")))
