"""Streams over files that land in batches, with a restart in between."""

import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from calltopics.operators.calls import prepare_calls
from calltopics.operators.profiles import daily_volume
from calltopics.operators.replies import extract_from_log, usable_mentions
from calltopics.sources.tables import read_call_meta, read_call_text, read_extract_replies
from calltopics.streaming import jobs
from tests.compare import exact


def land(df, folder, order_col, parts):
    """Appends ``df`` to ``folder`` as ``parts`` files, earliest ``order_col`` first."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def multiset(rows):
    return sorted((tuple(exact(v) for v in r) for r in rows), key=repr)


def test_daily_volume_survives_restart(spark, sf001, tmp_path):
    text = read_call_text(spark, sf001)
    meta = read_call_meta(spark, sf001)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    first, second = text.where("masked_at < '2025-11-20'"), text.where("masked_at >= '2025-11-20'")
    land(first, landing, "masked_at", 2)
    jobs.daily_volume_stream(spark, landing, meta, out, ck, max_files=1)
    land(second, landing, "masked_at", 2)
    jobs.daily_volume_stream(spark, landing, meta, out, ck, max_files=1)
    jobs.daily_volume_stream(spark, landing, meta, out, ck, max_files=1)
    got = jobs.read_daily_volume(spark, out)
    want = daily_volume(prepare_calls(meta, text))
    assert multiset(got.collect()) == multiset(want.select(*got.columns).collect())


def test_topic_counts_count_copies_once(spark, sf001, tmp_path):
    replies = read_extract_replies(spark, sf001)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(replies, landing, "received_at", 3)
    # The same log rows delivered again later, as a copy.
    replies.limit(200).coalesce(1).write.mode("append").parquet(landing)
    jobs.topic_counts_stream(spark, landing, out, ck, max_files=1)
    got = spark.read.parquet(out)
    want = usable_mentions(replies).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    assert multiset(got.collect()) == multiset(want.collect())


def test_extraction_stream_appends_each_row_once(spark, sf001, tmp_path):
    text, meta = read_call_text(spark, sf001), read_call_meta(spark, sf001)
    replies = read_extract_replies(spark, sf001)
    landing, stage, ck = str(tmp_path / "in"), str(tmp_path / "stage"), str(tmp_path / "ck")
    outcomes = jobs.store_outcomes(spark, replies, str(tmp_path / "outcomes"))
    land(text.where("masked_at < '2025-11-20'"), landing, "masked_at", 2)
    jobs.extraction_stream(spark, landing, meta, outcomes, stage, ck, max_files=1)
    land(text.where("masked_at >= '2025-11-20'"), landing, "masked_at", 2)
    jobs.extraction_stream(spark, landing, meta, outcomes, stage, ck, max_files=1)
    jobs.extraction_stream(spark, landing, meta, outcomes, stage, ck)
    got = spark.read.parquet(stage)
    want = extract_from_log(prepare_calls(meta, text), replies)
    assert multiset(got.collect()) == multiset(want.select(*got.columns).collect())
    assert os.path.isdir(os.path.join(stage, "_spark_metadata"))
