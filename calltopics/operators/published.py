"""Using and renewing a published taxonomy: its spellings, call tags and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.functions.topics import normal_form, ordered_join
from calltopics.operators.finalize import cap_topics
from calltopics.operators.topics import explode_topics

# Copies of the spellings that calls are dealt to, so that a topic in a third of
# all mentions is matched by this many tasks.
_SHARES = 32


def topic_spellings(labelled: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every topic string behind a labelled cluster: language, source_level1, member_ids, topic, spelling."""
    members = labelled.select(
        "language", "source_level1", "member_ids", "topic", F.explode(F.array_distinct("member_ids")).alias("topic_id")
    )
    strings = candidates.select("language", F.col("level1").alias("source_level1"), "topic_id", F.col("topic").alias("spelling"))
    return members.join(strings, ["language", "source_level1", "topic_id"]).drop("topic_id")


def whole_clusters(clusters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Clusters known by their ``members`` (topic strings) in the form that labelling takes.

    Members get the ids of ``candidates`` back, and are listed in id order.
    """
    members = clusters.select("language", "level1", F.col("topic").alias("cluster"), F.explode("members").alias("topic"))
    rows = members.join(candidates, ["language", "level1", "topic"])
    return rows.groupBy("language", F.col("level1").alias("source_level1"), "cluster").agg(
        F.lit(0).alias("chunk"),
        F.sort_array(F.collect_list("topic_id")).alias("member_ids"),
        ordered_join(F.col("topic_id"), F.col("topic")).alias("topic_list"),
        F.sum("n").cast("long").alias("n"),
    ).drop("cluster")


def tag_calls(extracted: DataFrame, published: DataFrame, spellings: DataFrame) -> DataFrame:
    """Each call with every published topic that it mentions, in any case and spacing.

    Calls that mention none, failed ones included, have one row without a topic.
    Columns: contact_id, topic, description.
    """
    forms = (
        spellings.select("language", "topic", normal_form(F.col("spelling")).alias("form"))
        .distinct()
        .join(published.select("language", "topic", "description"), ["language", "topic"])
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    )
    mentions = explode_topics(extracted).where("topic IS NOT NULL").select(
        "contact_id", "language", normal_form(F.col("topic")).alias("form"),
        F.pmod(F.xxhash64("contact_id"), F.lit(_SHARES)).cast("int").alias("share"),
    )
    tags = mentions.join(forms, ["language", "form", "share"]).groupBy("contact_id", "topic").agg(F.min("description").alias("description"))
    return extracted.select("contact_id").distinct().join(tags, "contact_id", "left")


def refresh_topics(
    published: DataFrame, labelled: DataFrame, spellings: DataFrame, max_topics: int = 300, max_threshold: int = 100
) -> DataFrame:
    """The published topics carried over to newly grouped and labelled clusters.

    A cluster that holds the name of a published topic among its topic strings
    keeps it; of several, that with the highest count. Others are named by their
    label. The count threshold then decides which clusters stay. ``status`` is
    'kept' or 'new' for them, and 'retired' for every published topic without a
    cluster that stays under its name. Columns: language, topic, description, n (of
    the cluster now), n_before (as published), status, threshold, cap_met.
    """
    keys = ["language", "source_level1", "member_ids"]
    old = published.select("language", F.col("topic").alias("spelling"), F.col("n").alias("n_before"))
    matched = spellings.join(old, ["language", "spelling"])
    held = matched.groupBy(*keys).agg(F.max_by("spelling", F.struct("n_before", "spelling")).alias("old_name"))
    found = labelled.select(*keys, F.col("topic").alias("label"), "description", "n").join(held, keys, "left")
    is_new = F.col("old_name").isNull()
    best = F.struct(is_new, -F.col("n"), F.col("description").isNull(), "description", "n")
    named = found.groupBy("language", F.coalesce("old_name", "label").alias("topic")).agg(
        F.min_by(F.struct("description", "n", is_new.alias("is_new")), best).alias("c")
    )
    staying = cap_topics(named.select("language", "topic", "c.*"), max_topics, max_threshold)
    # Where a published topic is now, whether its cluster stays or not.
    now = matched.join(labelled.select(*keys, "description", "n"), keys).select("language", F.col("spelling").alias("topic"), "description", "n")
    before = published.select("language", "topic", F.col("n").alias("n_before"), F.col("description").alias("old_description"))
    rows = staying.join(before, ["language", "topic"], "left").select(
        "language", "topic", "description", "n", "n_before", F.when(F.col("is_new"), "new").otherwise("kept").alias("status"),
        "threshold", "cap_met",
    )
    gone = before.join(staying.where("NOT is_new"), ["language", "topic"], "left_anti").join(now, ["language", "topic"], "left")
    retired = gone.select(
        "language", "topic", F.coalesce("description", "old_description").alias("description"), F.coalesce("n", "n_before").alias("n"),
        "n_before", F.lit("retired").alias("status"), F.lit(None).cast("int").alias("threshold"), F.lit(None).cast("boolean").alias("cap_met"),
    )
    return rows.unionByName(retired)
