"""Which model replies count as usable, in the JVM and in Python."""

import json

import pytest
from pyspark.sql import functions as F

from calltopics.functions.text import has_phone
from calltopics.operators.consolidate import group_lists, label_clusters
from calltopics.operators.inference import reply_is_usable
from calltopics.operators.quality import audit_replies, summary_keyword_search
from calltopics.operators.replies import call_outcomes, parse_extract_replies, reply_attempt_summary

# Made-up replies, some of them broken on purpose.
CONTENT = '{"short_summary": "s", "topics_generated": ["A | B | C"]}'


def chat(content) -> str:
    return json.dumps({"choices": [{"message": {"content": content}}]})


REPLIES = {
    "plain": (chat(CONTENT), True),
    "fenced": (f"```json\n{chat(CONTENT)}\n```", True),
    "fields of another type": (chat('{"short_summary": "s", "topics_generated": "A"}'), True),
    "empty content": (chat("{}"), True),
    "text behind the body": (chat(CONTENT) + " done", False),
    "text behind the content": (chat(CONTENT + " done"), False),
    "single quotes": (chat("{'short_summary': 's'}"), False),
    "content is an object": (chat({"short_summary": "s"}), False),
    "content is a list": (chat("[]"), False),
    "cut off": (chat(CONTENT)[:-3], False),
    "not a number": (chat('{"short_summary": NaN}'), False),
    "a list": ("[]", False),
    "null": ("null", False),
    "a string": ('"busy"', False),
    "html": ("<html>busy</html>", False),
    "empty": ("", False),
}
SCHEMA = "contact_id bigint, attempt int, http_status int, body string, received_at timestamp"


@pytest.fixture(scope="module")
def replies(spark):
    return spark.createDataFrame([(i, 1, 200, body, None) for i, (body, _) in enumerate(REPLIES.values())], SCHEMA)


def test_both_checks_agree(replies):
    found = {r["contact_id"]: r for r in parse_extract_replies(replies).collect()}
    for i, (name, (body, usable)) in enumerate(REPLIES.items()):
        assert found[i]["usable"] == reply_is_usable(body) == usable, name
    assert found[0]["topics"] == ["A | B | C"] and found[0]["short_summary"] == "s"
    assert found[2]["topics"] is None


def test_malformed_means_not_json_at_all(replies):
    found = {r["contact_id"]: r["n_malformed"] for r in reply_attempt_summary(replies).collect()}
    malformed = {name for i, name in enumerate(REPLIES) if found[i]}
    assert malformed == {"text behind the body", "cut off", "html", "empty"}


class NeverAsked:
    """A client for plans that are not run."""


def parses(df) -> int:
    """How often the plan reads JSON text into fields."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_audit_parses_each_reply_once(replies):
    # The body and the content inside it.
    assert parses(audit_replies(replies, ["A"])) == 2


def test_summary_search_parses_each_reply_once(replies):
    outcomes = call_outcomes(replies).withColumn("data_date", F.lit(20250101))
    assert parses(summary_keyword_search(outcomes)) == 2


def test_grouping_and_labelling_replies_are_parsed_once(spark):
    lists = spark.createDataFrame([(1, "English", "[1] A | B | C")], "list_id bigint, language string, topic_list string")
    # The log of attempts, the body and the content inside it.
    assert parses(group_lists(lists, ["list_id"], NeverAsked).where("status_code IS NOT NULL")) == 3
    assert parses(label_clusters(lists, NeverAsked, keys=["list_id"]).where("topic IS NOT NULL")) == 3


def test_very_long_digit_runs(spark):
    texts = spark.createDataFrame([("1" * 20_000,), ("1234 567",), ("+12 3 4 5678",)], "t string")
    assert [r[0] for r in texts.select(has_phone(texts.t)).collect()] == [True, False, True]
