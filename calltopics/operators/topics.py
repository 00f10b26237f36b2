"""Stage 3: counting extracted topic strings and choosing candidates.

Topic strings are counted exactly as the model wrote them; case and spacing
variants stay apart until consolidation merges them. A candidate is a topic
mentioned at least ``min_support`` times whose level 1 is on the closed list
and which has three levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.functions.topics import split_topic_path, topic_level, topic_parts
from calltopics.operators.ordering import number_rows

CANDIDATE_COLUMNS = ["topic_id", "language", "level1", "level2", "level3", "topic", "n"]


def explode_topics(extracted: DataFrame) -> DataFrame:
    """One row per element of each call's topic list, NULL elements included.

    Rows without topics, failed extractions among them, give no row. They are
    removed after the outer explode: a plain one makes Spark filter on
    ``topics`` first, and that filter repeats the JSON parsing behind it.
    """
    exploded = extracted.select(
        "contact_id",
        "data_date",
        "language",
        F.posexplode_outer("topics").alias("pos", "topic"),
    )
    return exploded.where("pos IS NOT NULL").select(
        "contact_id", "data_date", "language", F.col("pos").cast("int").alias("pos"), "topic"
    )


def topic_frequency(mentions: DataFrame) -> DataFrame:
    """Mentions per (language, exact topic string); NULL topics count 0."""
    return mentions.groupBy("language", "topic").agg(F.count("topic").alias("n"))


def split_topic_paths(mentions: DataFrame) -> DataFrame:
    """Each distinct non-NULL topic string split into its levels."""
    topics = mentions.where(F.col("topic").isNotNull()).select("topic").distinct()
    return topics.select(
        "topic",
        *split_topic_path(F.col("topic")),
        F.size(topic_parts(F.col("topic"))).cast("int").alias("n_parts"),
    )


def _with_levels(freq: DataFrame) -> DataFrame:
    return freq.where(F.col("topic").isNotNull()).select("language", "topic", "n", *split_topic_path(F.col("topic")))


def _rules(level1: Sequence[str], min_support: int):
    rare = F.col("n") < min_support
    off_list = ~F.coalesce(F.col("level1").isin(list(level1)), F.lit(False))
    shallow = F.col("level2").isNull() | F.col("level3").isNull()
    return rare, off_list, shallow


def filter_candidates(freq: DataFrame, level1: Sequence[str], min_support: int = 2) -> DataFrame:
    """Frequent, on-list, three-level topics with their levels, not yet numbered."""
    rare, off_list, shallow = _rules(level1, min_support)
    return _with_levels(freq).where(~rare & ~off_list & ~shallow)


def candidate_topics(freq: DataFrame, level1: Sequence[str], min_support: int = 2) -> DataFrame:
    """Candidates numbered from 1 by (topic, language) in byte order, across all rows."""
    kept = filter_candidates(freq, level1, min_support)
    return number_rows(kept, ["topic", "language"], name="topic_id").select(*CANDIDATE_COLUMNS)


def candidate_rejections(freq: DataFrame, level1: Sequence[str], min_support: int = 2) -> DataFrame:
    """Topic strings that are not candidates, with every reason that applies."""
    rare, off_list, shallow = _rules(level1, min_support)
    reasons = F.filter(
        F.array(
            F.when(rare, F.lit("rare")),
            F.when(off_list, F.lit("off_list")),
            F.when(shallow, F.lit("shallow")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        _with_levels(freq)
        .select("language", "topic", "n", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def index_topics_by_category(candidates: DataFrame) -> DataFrame:
    """Numbers candidates from 1 by topic within each (language, level1)."""
    return number_rows(
        candidates.select("language", "level1", "topic"),
        ["topic"],
        partition_cols=["language", "level1"],
        name="topic_id",
    ).select("language", "level1", "topic", "topic_id")


def level1_of(topic_col: str = "topic"):
    return topic_level(F.col(topic_col), 1)
