"""Re-extraction and purging: stages that are replaced, and transcripts that stay where they are."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from calltopics.operators import upkeep
from calltopics.operators.prefilter import keep_likely
from calltopics.session import fresh_dir
from calltopics.sources import stages
from calltopics.sources.tables import CALL_TEXT_SCHEMA, EXTRACT_REPLIES_SCHEMA, REQUEST_TEXTS_SCHEMA

DAY = dt.datetime(2025, 10, 1)


def reply(usable=True):
    """A model reply made up for this test."""
    content = json.dumps({"short_summary": "s", "topics_generated": []}) if usable else "broken"
    return json.dumps({"choices": [{"message": {"content": content}}]})


def test_filter_loses_no_wanted_key(spark):
    rows = spark.range(200_000).select(F.when(F.col("id") % 7 > 0, F.col("id")).alias("contact_id"), F.lit("t").alias("transcript"))
    wanted = spark.range(0, 200_000, 997).withColumnRenamed("id", "contact_id")
    kept = keep_likely(rows, wanted, "contact_id", wanted.count())
    assert kept.columns == rows.columns
    assert kept.join(wanted, "contact_id").count() == sum(i % 7 > 0 for i in range(0, 200_000, 997))
    assert kept.count() < 20_000
    assert keep_likely(rows, wanted.limit(0), "contact_id", 0).count() == 0


def test_texts_are_compared_with_what_was_answered(spark):
    # Transcripts made up for this test.
    text = [
        (1, "same", 0), (1, "same", 5),            # delivered again: still up to date
        (2, "old", 0), (2, "new", 5),              # masked again
        (3, "sent", 0),                            # every reply failed
        (4, "never", 0),
        (5, "text", 0), (5, None, 9),              # nothing current
        (6, "b", 3), (6, "a", 3), (7, "b", 3), (7, "a", 3),  # two texts at one time: the smaller counts
        (8, "", 0), (9, "x", 0),                   # unknown request text
    ]
    rows = [(i, t, 20251001, DAY + dt.timedelta(hours=h)) for i, t, h in text]
    answered = {1: "same", 2: "old", 3: "sent", 5: "text", 6: "a", 7: "b", 9: None}
    log = [(i, 1, 42, 200, reply(i != 3), DAY) for i in answered]
    asked = [(i, 1, hashlib.md5(t.encode()).hexdigest()) for i, t in answered.items() if t is not None]
    got = upkeep.calls_to_reextract(
        spark.createDataFrame(rows, CALL_TEXT_SCHEMA),
        spark.createDataFrame(log * 2, EXTRACT_REPLIES_SCHEMA),
        spark.createDataFrame(asked * 2, REQUEST_TEXTS_SCHEMA),
    )
    assert sorted(map(tuple, got.collect())) == [
        (2, "stale", "new"), (3, "unanswered", "sent"), (4, "unanswered", "never"), (7, "stale", "a"), (8, "unanswered", ""), (9, "stale", "x"),
    ]


def test_a_stop_while_replacing_leaves_the_old_stage(spark):
    path = fresh_dir(spark, "versions")
    assert stages.current_version(spark, path) is None
    stages.replace_version(spark.range(5), path)

    def fail(batches):
        yield from batches
        raise RuntimeError("stopped")

    old = stages.read_stage(spark, stages.current_version(spark, path))
    with pytest.raises(Exception, match="stopped"):
        stages.replace_version(old.where("id > 1").mapInArrow(fail, "id bigint"), path, forget=True)
    assert stages.read_stage(spark, stages.current_version(spark, path)).count() == 5
    new = stages.replace_version(old.where("id > 1"), path, forget=True)
    assert new.count() == 3 == stages.read_stage(spark, stages.current_version(spark, path)).count()
    # The rows left out are gone from the version before, too.
    assert stages.read_stage(spark, f"{path}/v1").count() == 0


def test_purging_again_changes_nothing(spark):
    path = fresh_dir(spark, "purged")
    stage = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e"), (3, "e")], "contact_id bigint, transcript string")
    withdrawn = spark.createDataFrame([(1,), (9,)], "contact_id bigint")
    stages.replace_version(stage, path)
    for _ in range(2):
        left = upkeep.purge_calls(spark, path, withdrawn)
        assert sorted(map(repr, left.collect())) == sorted(map(repr, stage.where("contact_id > 1 OR contact_id IS NULL").collect()))
