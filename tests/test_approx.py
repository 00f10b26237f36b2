"""Approximate queries within their stated error of the exact answers."""

from pyspark.sql import functions as F

from calltopics.plans import calls, topics
from calltopics.operators.replies import usable_mentions
from calltopics.sources.tables import read_call_meta, read_call_text, read_extract_replies


def test_distinct_calls_per_day(spark, sf001):
    est = {r["data_date"]: r["n_calls_est"] for r in calls.approx_distinct_calls_per_day(spark, sf001).collect()}
    meta = read_call_meta(spark, sf001)
    exact = {r[0]: r[1] for r in meta.groupBy("data_date").agg(F.count_distinct("contact_id")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= (5 if n < 100 else 0.05 * n)


def test_length_quantiles_rank_error(spark, sf001):
    got = {r["data_date"]: r for r in calls.approx_transcript_length_quantiles(spark, sf001).collect()}
    text = read_call_text(spark, sf001).where("transcript IS NOT NULL")
    lengths = {}
    for r in text.select("data_date", F.char_length("transcript").alias("n")).collect():
        lengths.setdefault(r["data_date"], []).append(r["n"])
    for day, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[day]["n_transcripts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[day][col]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters(spark, sf001):
    got = {r["topic"]: r["n_est"] for r in topics.approx_topic_heavy_hitters(spark, sf001).collect()}
    mentions = usable_mentions(read_extract_replies(spark, sf001))
    exact = {r["topic"]: r["n"] for r in mentions.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    for topic, n in exact.items():
        if n >= 0.01 * total:
            assert topic in got
        if n < 0.009 * total:
            assert topic not in got
    for topic, est in got.items():
        assert abs(est - exact[topic]) <= 0.001 * total


def test_heavy_hitters_with_small_summaries(spark):
    from calltopics.operators.topic_reports import approx_topic_heavy_hitters

    # Made-up skewed mentions: one topic holds a third, a long tail of one-offs.
    rows = [("hot",)] * 3000 + [("warm",)] * 900 + [(f"tail{i}",) for i in range(5100)]
    mentions = spark.createDataFrame(rows, "topic string").repartition(6)
    got = {r["topic"]: r["n_est"] for r in approx_topic_heavy_hitters(mentions, support=0.05, error=0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 90 and abs(got["warm"] - 900) <= 90
