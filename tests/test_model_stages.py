"""Model stages through Spark with plain-function clients; no model is called."""

import json

import pytest
from pyspark.sql import functions as F

from calltopics.config import TaxonomyConfig
from calltopics.operators.consolidate import group_topics, label_clusters, rollup_clusters
from calltopics.operators.extraction import extract_topics
from calltopics.operators.inference import FunctionClient

# Made-up calls and replies for the tests.
CALLS = [
    (20251001, 1, "English", "CUSTOMER: my claim is late\nAGENT: checking"),
    (20251001, 1, "English", "CUSTOMER: my claim is late\nAGENT: checking"),
    (20251002, 2, "English", "CUSTOMER: pay premium\nAGENT: done"),
    (20251003, 3, "English", ""),
]
CALL_SCHEMA = "data_date int, contact_id bigint, language string, transcript string"


def chat(content: dict) -> str:
    return json.dumps({"choices": [{"message": {"content": json.dumps(content)}}]})


def extract_reply(request):
    text = request["messages"][1]["content"]
    topic = "Claim | Status | Delay" if "claim" in text else "Premium | Payment | Due Date Inquiry"
    return 200, chat({"short_summary": text[:10], "topics_generated": [topic]})


def extractor():
    return FunctionClient(extract_reply)


def test_extraction_sends_each_distinct_call_once(spark):
    calls = spark.createDataFrame(CALLS, CALL_SCHEMA)
    stage, log = extract_topics(calls, extractor, TaxonomyConfig(request_parallelism=2))
    rows = stage.collect()
    assert len(rows) == 4 and all(r["succeeded"] and r["attempts"] == 1 for r in rows)
    assert log.count() == 3
    assert {r["contact_id"]: r["topics"][0] for r in rows}[1] == "Claim | Status | Delay"


def test_each_version_of_a_call_gets_its_own_answer(spark):
    calls = spark.createDataFrame([*CALLS, (20251001, 1, "English", "CUSTOMER: about my premium")], CALL_SCHEMA)
    stage, log = extract_topics(calls, extractor, TaxonomyConfig(request_parallelism=2))
    assert log.count() == 4
    topics = {r["transcript"]: r["topics"][0] for r in stage.where("contact_id = 1").collect()}
    assert topics == {
        CALLS[0][3]: "Claim | Status | Delay",
        "CUSTOMER: about my premium": "Premium | Payment | Due Date Inquiry",
    }


def failing():
    return FunctionClient(lambda request: (500, '{"error": "down"}'))


CANDIDATES = [(1, "English", "Claim", "Status", "Delay", "Claim | Status | Delay", 5),
              (2, "English", "Claim", "Status", "Delay Reason", "Claim | Status | Delay Reason", 3)]
CAND_SCHEMA = "topic_id bigint, language string, level1 string, level2 string, level3 string, topic string, n bigint"


def grouper():
    def reply(request):
        ids = [int(line[1:line.index("]")]) for line in request["messages"][1]["content"].split("\n")]
        return 200, chat({"index_consolidated": [sorted(ids)]})

    return FunctionClient(reply)


def labeller():
    def reply(request):
        members = request["messages"][1]["content"].split("\n")
        return 200, chat({"topic_consolidated": min(members), "topics_description": "x"})

    return FunctionClient(reply)


def test_group_and_label(spark):
    cands = spark.createDataFrame(CANDIDATES, CAND_SCHEMA)
    config = TaxonomyConfig(request_parallelism=2)
    groups = group_topics(cands, grouper, config).persist()
    assert [r["clusters"] for r in groups.collect()] == [[[1, 2]]]
    labels = label_clusters(rollup_clusters(groups, cands), labeller, config).collect()
    assert len(labels) == 1 and labels[0]["n"] == 8 and labels[0]["description"] == "x"
    assert labels[0]["topic"] == "Claim | Status | Delay"


def test_failed_label_is_kept_with_error(spark):
    cands = spark.createDataFrame(CANDIDATES, CAND_SCHEMA)
    config = TaxonomyConfig(request_parallelism=1)
    groups = group_topics(cands, grouper, config).persist()
    rows = label_clusters(rollup_clusters(groups, cands), failing, config, sleep=lambda s: None).collect()
    assert rows[0]["status_code"] is None and rows[0]["n_attempts"] == 10 and "500" in rows[0]["error"]


def test_failed_grouping_fails_the_stage(spark, tmp_path):
    from calltopics.plans.taxonomy import store_checked

    from calltopics.sources.stages import stage_exists

    cands = spark.createDataFrame(CANDIDATES, CAND_SCHEMA)
    config = TaxonomyConfig(request_parallelism=1)
    groups = group_topics(cands, failing, config, sleep=lambda s: None, replies_at=str(tmp_path / "replies"))
    with pytest.raises(RuntimeError):
        store_checked(groups, str(tmp_path / "groups"), "grouping", "raise")
    # A failing stage is kept for inspection beside the stage, never as the stage itself.
    assert not stage_exists(spark, str(tmp_path / "groups"))
    assert spark.read.parquet(str(tmp_path / "groups_failed")).where(F.col("status_code").isNull()).count() == 1
    kept, rows = store_checked(groups, str(tmp_path / "kept"), "grouping", "keep")
    assert rows == 1 and kept.count() == 1


def test_requests_carry_language_vocabulary_and_examples(spark):
    from calltopics.operators.extraction import build_extract_requests

    calls = spark.createDataFrame([(20251001, 9, "Malay", "CUSTOMER: hai")], CALL_SCHEMA)
    config = TaxonomyConfig(level1=("Claim", "Premium"), extract_examples=("Claim | Documentation Requirement",))
    row = build_extract_requests(calls, config).first()
    request = json.loads(row["request_json"])
    assert [m["role"] for m in request["messages"]] == ["system", "user"]
    system = request["messages"][0]["content"]
    assert "Malay" in system and "- Claim\n- Premium" in system and "Claim | Documentation Requirement" in system
    assert request["messages"][1]["content"] == "CUSTOMER: hai"
    assert (request["temperature"], request["seed"], request["max_tokens"]) == (0.0, 42, 1000)


def test_generate_topics_with_a_client_stores_replies_and_log(spark, sf001, tmp_path):
    from calltopics.plans.inputs import config_for
    from calltopics.plans.taxonomy import generate_topics
    from calltopics.sources.stages import stage_exists

    config = TaxonomyConfig(sample_size=25, request_parallelism=3).with_level1(config_for(spark, sf001).level1)
    path = str(tmp_path / "extraction")
    stage = generate_topics(spark, sf001, config, path, extract_client=extractor)
    rows = stage.collect()
    assert len(rows) == 25 and all(r["succeeded"] for r in rows)
    for suffix in ("", "_replies", "_log", "_keys"):
        assert stage_exists(spark, path + suffix)
    assert spark.read.parquet(path + "_log").count() == stage.select("contact_id", "transcript").distinct().count()


def test_every_prepared_call_gets_a_request_that_parses_back(spark, sf001):
    from calltopics.plans import calls, replies
    from calltopics.sources.tables import load_level1

    level1 = load_level1(spark, sf001)
    requests = replies.build_extract_requests(spark, sf001).collect()
    prepared = calls.prepare_calls(spark, sf001).collect()
    assert len(requests) == len(prepared)
    languages = {r["contact_id"]: r["language"] for r in prepared}
    for r in requests:
        request = json.loads(r["request_json"])
        system, user = request["messages"][0]["content"], request["messages"][1]["content"]
        assert [m["role"] for m in request["messages"]] == ["system", "user"]
        assert system == r["system_prompt"] and user == r["user_content"]
        assert languages[r["contact_id"]] in system and all(name in system for name in level1)
        assert "short_summary" in system and "topics_generated" in system
        assert (request["temperature"], request["seed"], request["max_tokens"]) == (0.0, 42, 1000)
    assert sorted(r["user_content"] for r in requests) == sorted(r["transcript"] for r in prepared)


def test_restart_reuses_stored_replies(spark, sf001, tmp_path):
    from calltopics.plans.inputs import config_for
    from calltopics.plans.taxonomy import generate_topics

    config = TaxonomyConfig(sample_size=10, request_parallelism=2).with_level1(config_for(spark, sf001).level1)
    path = str(tmp_path / "extraction")
    first = sorted(map(repr, generate_topics(spark, sf001, config, path, extract_client=extractor).collect()))
    # A client that fails every request: a restart must not need it.
    second = sorted(map(repr, generate_topics(spark, sf001, config, path, extract_client=failing).collect()))
    assert first == second


def test_only_requests_without_a_usable_reply_are_sent(spark, tmp_path):
    from calltopics.config import RetryPolicy
    from calltopics.operators.inference import run_requests

    sent = str(tmp_path / "sent")

    def recorder(status, body):
        def client():
            def reply(request):
                with open(sent, "a") as f:
                    f.write(request["ask"] + "\n")
                return status, body
            return FunctionClient(reply)
        return client

    def run(asks, status=200, body=chat({})):
        open(sent, "w").close()
        requests = spark.createDataFrame([(k, json.dumps({"ask": a})) for k, a in asks], "k int, request_json string")
        rows = run_requests(
            requests, ["k"], recorder(status, body), RetryPolicy(max_attempts=1), 2, sleep=lambda s: None,
            replies_at=str(tmp_path / "replies"), batch_size=2,
        ).collect()
        return sorted(open(sent).read().split()), {r["k"]: r["usable"] for r in rows}

    assert run([(1, "a"), (2, "b"), (3, "c")]) == (["a", "b", "c"], {1: True, 2: True, 3: True})
    # A new text under a known key and a new key are sent; an answered one is not.
    assert run([(1, "a"), (2, "x"), (4, "d")], 500, "down") == (["d", "x"], {1: True, 2: False, 4: False})
    assert run([(1, "a"), (2, "x"), (4, "d")]) == (["d", "x"], {1: True, 2: True, 4: True})
    assert run([]) == ([], {})


def test_default_stages_follow_the_input_files(spark, tmp_path):
    from calltopics.plans.taxonomy import default_stages
    from calltopics.sources.tables import SCHEMAS

    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    before = default_stages(spark, str(tmp_path), TaxonomyConfig(), "test")
    assert default_stages(spark, str(tmp_path), TaxonomyConfig(), "test") == before
    spark.createDataFrame([(1, "English", 20251001)], SCHEMAS["call_meta"]).write.mode("append").parquet(
        f"{tmp_path}/call_meta.parquet"
    )
    after = default_stages(spark, str(tmp_path), TaxonomyConfig(), "test")
    assert after.root != before.root and after.replies == before.replies
