"""Plan shape: filters reach the scans, samples ignore partitioning, model output is read once."""

from pyspark.sql import functions as F

from calltopics.operators.calls import sample_calls
from calltopics.plans import calls


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_and_language_filters_reach_both_scans(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = plan_of(calls.prepare_calls(spark, sf001))
    assert plan.count("GreaterThanOrEqual(data_date,20251001)") == 2
    assert "EqualTo(language,English)" in plan
    assert "IsNotNull(transcript)" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_of(calls.scan_call_text(spark, sf001))
    assert "masked_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hash_sample_ignores_row_order_and_partitioning(spark, sf001):
    prepared = calls.prepare_calls(spark, sf001)
    a = sample_calls(prepared, 50, "hash")
    b = sample_calls(prepared.repartition(7, "transcript").orderBy(F.rand(3)), 50, "hash")
    key = lambda r: (r["contact_id"], r["data_date"], r["transcript"])
    assert sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


def test_stored_stage_is_read_from_storage(spark, sf001):
    from calltopics.plans.replies import extract_topics_all_calls

    stage = extract_topics_all_calls(spark, sf001)
    plan = plan_of(stage)
    assert "FileScan parquet" in plan and "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_replies_are_parsed_once(spark, sf001):
    from calltopics.plans.topics import candidate_coverage_by_day, candidate_topics, topic_frequency

    for job, replies_read in ((topic_frequency, 1), (candidate_topics, 1), (candidate_coverage_by_day, 3)):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") <= 8 * replies_read, job.__name__
