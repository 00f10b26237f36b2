"""Merging the topics of earlier runs, and matching new candidates to them.

Every run groups and labels the topic lists of one sample of calls. The same
topic comes back in other runs under other names and spellings. Clusters that share
a spelling are taken for one topic, whatever run they come from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.functions.topics import normal_form, split_topic_path

Save = Callable[[DataFrame, str], DataFrame]


def linked_groups(pairs: DataFrame, save: Save) -> DataFrame:
    """Items that share a key, directly or through others: ``item`` and its group's smallest item, ``root``.

    ``pairs`` has the columns ``item`` and ``key``. Each round takes the smallest
    root over every key, then that root's own root, so long chains shorten fast.
    Rounds are joins and grouped minima; a key with very many items is never held
    in one task. ``save(df, name)`` stores each round.
    """
    roots, rounds = pairs.select("item", F.col("item").alias("root")).distinct(), 0
    while True:
        rounds += 1
        lowest = pairs.join(roots, "item").groupBy("key").agg(F.min("root").alias("root"))
        reached = pairs.join(lowest, "key").groupBy("item").agg(F.min("root").alias("root"))
        onward = reached.select(F.col("item").alias("root"), F.col("root").alias("next"))
        found = save(reached.join(onward, "root").select("item", F.col("next").alias("root")), f"roots_{rounds}")
        if found.join(roots.withColumnRenamed("root", "before"), "item").where("root != before").isEmpty():
            return found
        roots = found


def cluster_spellings(groups: DataFrame, lists: DataFrame) -> DataFrame:
    """Normal forms of the topics in each cluster: list_id, cluster_no, spelling.

    ``groups`` holds the ``clusters`` replied for each list, as numbers that count
    its ``topics`` from 1. Numbers that a reply repeats don't say where their topic
    belongs, and numbers outside the list name none; both are left out.
    """
    numbers = groups.select("list_id", F.posexplode("clusters").alias("place", "ids")).select(
        "list_id", (F.col("place") + 1).alias("cluster_no"), F.explode("ids").alias("number")
    )
    once = numbers.groupBy("list_id", "number").agg(F.count("*").alias("times"), F.min("cluster_no").alias("cluster_no"))
    topics = lists.select("list_id", F.posexplode("topics").alias("place", "t")).select(
        "list_id", (F.col("place") + 1).cast("long").alias("number"), normal_form(F.col("t.topic")).alias("spelling")
    )
    found = once.where("times = 1").join(topics.where("spelling IS NOT NULL"), ["list_id", "number"])
    return found.select("list_id", "cluster_no", "spelling").distinct()


def merge_clusters(clusters: DataFrame, spellings: DataFrame, save: Save) -> DataFrame:
    """One row for each topic that the labelled ``clusters`` of all runs stand for.

    Clusters of one language that share a spelling form a group, named by the label
    with the highest total count. Groups with the same name are one topic. Clusters
    without a label are left out; those without a spelling join by name only.
    Columns: language, level1 to level3, topic, description (of the largest cluster
    with that label), n, n_lists, spellings.
    """
    item = F.struct("list_id", "cluster_no").alias("item")
    rows = save(
        clusters.where("topic IS NOT NULL").select(item, "language", "topic", "description", "n"), "clusters"
    )
    known = save(
        spellings.select(item, "spelling").join(rows.select("item", "language"), "item"), "spellings"
    )
    roots = linked_groups(known.select("item", F.struct("language", "spelling").alias("key")), save)
    grouped = rows.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))
    labels = grouped.groupBy("root", "topic").agg(F.sum("n").alias("total"))
    names = labels.groupBy("root").agg(F.min_by("topic", F.struct(-F.col("total"), "topic")).alias("name"))
    named = save(grouped.join(names, "root").drop("root"), "named")
    forms = known.join(named.select("item", "name"), "item").groupBy("language", "name").agg(
        F.array_sort(F.collect_set("spelling")).alias("spellings")
    )
    best = F.struct(F.col("topic") != F.col("name"), -F.col("n"), F.col("description").isNull(), "description")
    merged = named.groupBy("language", "name").agg(
        F.min_by("description", best).alias("description"),
        F.sum("n").cast("long").alias("n"),
        F.count_distinct("item.list_id").alias("n_lists"),
    )
    return merged.join(forms, ["language", "name"], "left").select(
        "language", *split_topic_path(F.col("name")), F.col("name").alias("topic"), "description", "n", "n_lists",
        F.coalesce("spellings", F.array().cast("array<string>")).alias("spellings"),
    )


def match_saved(candidates: DataFrame, saved: DataFrame) -> DataFrame:
    """``candidates`` with ``saved_topic``, the merged topic that has their spelling or else their name; NULL if none."""
    forms = saved.select("language", F.explode("spellings").alias("form"), F.col("topic").alias("by_form"))
    names = saved.select("language", "topic", F.col("topic").alias("by_name"))
    found = candidates.withColumn("form", normal_form(F.col("topic"))).join(forms, ["language", "form"], "left")
    found = found.join(names, ["language", "topic"], "left")
    return found.select(*candidates.columns, F.coalesce("by_form", "by_name").alias("saved_topic"))


def with_saved_topics(matched: DataFrame, saved: DataFrame, labelled: DataFrame, spellings: DataFrame) -> DataFrame:
    """One row for each topic that has a candidate: language, topic, description, origin, n, members.

    ``matched`` comes from ``match_saved``; ``labelled`` and ``spellings`` are the new
    clusters of the other candidates. A candidate in several of them counts for
    the largest, one in none is a topic of its own. A new cluster with the name of
    a saved topic joins it.
    """
    old = saved.select("language", F.col("topic").alias("saved_topic"), "description")
    known = matched.where("saved_topic IS NOT NULL").join(old, ["language", "saved_topic"], "left").select(
        "language", F.col("saved_topic").alias("name"), "description", F.lit("saved").alias("origin"), "n", "topic",
        F.lit(0).cast("long").alias("size"),
    )
    keys = ["language", "source_level1", "member_ids"]
    clusters = spellings.drop("topic").join(labelled.select(*keys, F.col("topic").alias("name"), "description", F.col("n").alias("size")), keys)
    largest = clusters.groupBy("language", F.col("spelling").alias("topic")).agg(
        F.min_by(F.struct("name", "description", "size"), F.struct(-F.col("size"), "member_ids")).alias("c")
    )
    new = matched.where("saved_topic IS NULL").join(largest, ["language", "topic"], "left").select(
        "language", F.coalesce("c.name", "topic").alias("name"), "c.description", F.lit("new").alias("origin"), "n", "topic",
        F.coalesce("c.size", "n").alias("size"),
    )
    # Joined by name, a new cluster takes over the saved topic's description too.
    named = new.join(old.withColumnRenamed("saved_topic", "name").withColumnRenamed("description", "old").withColumn("is_old", F.lit(True)), ["language", "name"], "left")
    new = named.select(
        "language", "name", F.when(F.col("is_old"), F.col("old")).otherwise(F.col("description")).alias("description"),
        F.when(F.col("is_old"), "saved").otherwise("new").alias("origin"), "n", "topic", "size",
    )
    best = F.struct(-F.col("size"), F.col("description").isNull(), "description")
    return known.unionByName(new).groupBy("language", F.col("name").alias("topic"), "origin").agg(
        F.min_by("description", best).alias("description"),
        F.sum("n").cast("long").alias("n"),
        F.array_sort(F.collect_list("topic")).alias("members"),
    ).select("language", "topic", "description", "origin", "n", "members")
