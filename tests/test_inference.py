"""The retry loop and the distributed request runner, with scripted clients."""

import json
import random

from calltopics.config import RetryPolicy
from calltopics.operators.inference import FunctionClient, request_with_retries, run_requests
from pyspark.sql import functions as F

# Replies below are made up for the tests: a minimal chat-completion body.


def reply(content) -> str:
    text = content if isinstance(content, str) else json.dumps(content)
    return json.dumps({"choices": [{"message": {"content": text}}]})


VALID = reply({"short_summary": "s", "topics_generated": ["Claim | Status | Delay"]})
KEYS = ("short_summary", "topics_generated")


class Scripted:
    def __init__(self, responses):
        self.responses = list(responses)
        self.seeds = []
        self.refreshes = 0

    def send(self, request):
        self.seeds.append(request["seed"])
        r = self.responses.pop(0)
        if isinstance(r, Exception):
            raise r
        return r

    def refresh(self):
        self.refreshes += 1


def run(responses, policy=RetryPolicy()):
    client, waits = Scripted(responses), []
    log = request_with_retries(client, {"model": "m"}, policy, KEYS, sleep=waits.append, rng=random.Random(1))
    return client, waits, log


def test_valid_reply_with_or_without_fence():
    for body in (VALID, "```json\n" + VALID + "\n```"):
        client, waits, log = run([(200, body)])
        assert len(log) == 1 and waits == [] and client.seeds == [42]


def test_malformed_then_valid_raises_seed_without_wait():
    client, waits, log = run([(200, VALID[:40]), (200, VALID)])
    assert client.seeds == [42, 43] and waits == [] and len(log) == 2


def test_rate_limits_back_off_with_jitter():
    client, waits, log = run([(429, '{"error": {}}'), (429, "<html>busy</html>"), (200, VALID)])
    assert len(waits) == 2 and 60 <= waits[0] <= 66 and 180 <= waits[1] <= 198
    assert client.seeds == [42, 42, 42]


def test_unauthorized_refreshes_once():
    client, waits, log = run([(401, '{"error": {}}'), (200, VALID)])
    assert client.refreshes == 1 and len(log) == 2


def test_bad_request_three_times_keeps_status():
    client, waits, log = run([(400, '{"error": {}}')] * 3)
    assert waits == [3.0, 3.0] and [a["http_status"] for a in log] == [400, 400, 400]


def test_dropped_connection_is_retried():
    client, waits, log = run([ConnectionError("reset"), (200, VALID)])
    assert log[0]["http_status"] is None and log[0]["body"] is None and len(log) == 2


def test_missing_keys_are_retried_as_malformed():
    client, waits, log = run([(200, reply({})), (200, VALID)])
    assert client.seeds == [42, 43]


def test_backoff_is_capped():
    policy = RetryPolicy(max_attempts=10)
    client, waits, log = run([(429, "x")] * 10, policy)
    assert max(waits) <= policy.backoff_cap_s * (1 + policy.jitter)


def _always_valid():
    return FunctionClient(lambda request: (200, VALID))


def test_runner_sends_one_request_per_row(spark):
    requests = spark.range(40).select(F.col("id").alias("k"), F.lit('{"model": "m"}').alias("request_json"))
    sent = run_requests(requests, ["k"], _always_valid, RetryPolicy(), parallelism=4)
    rows = sent.collect()
    assert len(rows) == 40 and all(len(r["attempts"]) == 1 for r in rows)
    assert sorted(r["k"] for r in rows) == list(range(40))


def test_runner_with_several_requests_per_partition(spark):
    requests = spark.range(30).select(F.col("id").alias("k"), F.lit('{"model": "m"}').alias("request_json"))
    sent = run_requests(requests, ["k"], _always_valid, RetryPolicy(), parallelism=2, per_partition=4)
    rows = sent.collect()
    assert sorted(r["k"] for r in rows) == list(range(30)) and all(len(r["attempts"]) == 1 for r in rows)


def _echo_context():
    return FunctionClient(lambda request: (200, reply({"short_summary": str(request["_context"]["x"]), "topics_generated": []})))


def test_runner_passes_row_context_to_the_client(spark):
    requests = spark.range(6).select(
        F.col("id").alias("k"),
        F.lit('{"model": "m"}').alias("request_json"),
        F.to_json(F.struct((F.col("id") * 10).alias("x"))).alias("ctx"),
    )
    sent = run_requests(requests, ["k"], _echo_context, RetryPolicy(), parallelism=2, required_keys=KEYS, context_col="ctx")
    bodies = {r["k"]: json.loads(json.loads(r["last_body"])["choices"][0]["message"]["content"]) for r in sent.collect()}
    assert {k: v["short_summary"] for k, v in bodies.items()} == {k: str(k * 10) for k in range(6)}
