"""Tagging with a hot topic, refreshing names, and sorted published files."""

import os

from pyspark.sql import functions as F

from calltopics.operators.published import refresh_topics, tag_calls
from calltopics.sources import exports

CALL = "contact_id bigint, data_date int, language string, topics array<string>"


def test_a_topic_in_a_third_of_all_mentions(spark):
    calls = spark.range(30_000).select(
        F.col("id").alias("contact_id"), F.lit(20251001).alias("data_date"), F.lit("English").alias("language"),
        F.when(F.col("id") % 3 == 0, F.array(F.lit("a|B  | c"), F.lit("A | b | C"))).when(F.col("id") % 3 == 1, F.array(F.lit("x"), F.lit(None))).alias("topics"),
    )
    published = spark.createDataFrame([("English", "A | B | C", "d", 5), ("English", "A | B | D", None, 4)], "language string, topic string, description string, n bigint")
    # One spelling belongs to two published topics.
    spellings = spark.createDataFrame([("English", "A | B | C", "A | B | C"), ("English", "A | B | D", "A |B | C"), ("English", "A | B | D", "A | B | D")], "language string, topic string, spelling string")
    got = tag_calls(calls, published, spellings)
    counts = {(r["topic"], r["description"]): r["n"] for r in got.groupBy("topic", "description").agg(F.count_distinct("contact_id").alias("n")).collect()}
    assert counts == {("A | B | C", "d"): 10_000, ("A | B | D", None): 10_000, (None, None): 20_000}
    assert got.count() == 40_000


def test_published_names_are_kept(spark):
    names = "language string, topic string, description string, n bigint"
    published = spark.createDataFrame([("E", "old", "d1", 9), ("E", "rare", "d2", 2), ("E", "also old", "d3", 3), ("E", "lost", "d4", 2)], names)
    clusters = [([1, 2, 3], "better", "now", 20), ([4], "rare", "r", 2), ([5], "fresh", "f", 8)]
    labelled = spark.createDataFrame([("E", "L", *c) for c in clusters], "language string, source_level1 string, member_ids array<bigint>, topic string, description string, n bigint")
    members = {(1, 2, 3): ["old", "also old", "better"], (4,): ["rare"], (5,): ["fresh"]}
    spellings = spark.createDataFrame([("E", "L", list(k), s) for k, v in members.items() for s in v], "language string, source_level1 string, member_ids array<bigint>, spelling string")
    got = refresh_topics(published, labelled, spellings, max_topics=2).select("topic", "description", "n", "n_before", "status")
    assert sorted(map(tuple, got.collect())) == [
        ("also old", "now", 20, 3, "retired"), ("fresh", "f", 8, None, "new"), ("lost", "d4", 2, 2, "retired"), ("old", "now", 20, 9, "kept"), ("rare", "r", 2, 2, "retired"),
    ]


def test_files_read_in_name_order_are_sorted(spark, tmp_path):
    topics = spark.range(3_000).select(
        F.lit("English").alias("language"), *[F.lit("x").alias(c) for c in ("level1", "level2", "level3")],
        F.md5(F.col("id").cast("string")).alias("topic"), F.lit("d").alias("description"), F.col("id").alias("n"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        exports.export_report(topics.repartition(5), str(tmp_path / "report"))
        exports.export_tags(topics.repartition(5), str(tmp_path / "tags"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = sorted(r["topic"] for r in topics.collect())
    files = sorted(f for f in os.listdir(tmp_path / "report") if f.endswith(".csv"))
    lines = [line.split(",")[4] for f in files for line in (tmp_path / "report" / f).read_text().splitlines()[1:]]
    assert len(files) > 1 and lines == want
    files = sorted(f for f in os.listdir(tmp_path / "tags") if f.endswith(".json"))
    tags = [line.split('"')[3] for f in files for line in (tmp_path / "tags" / f).read_text().splitlines()]
    assert len(files) > 1 and tags == want
