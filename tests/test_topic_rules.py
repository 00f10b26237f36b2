"""Candidate rules on hand-written topic strings."""

from calltopics.operators.topics import candidate_rejections, candidate_topics

FREQ = [
    ("English", "Claim | Status | Delay", 2),
    ("English", "Claim | Status | Appeal", 1),
    ("English", "Claim|Status|Delay", 2),
    ("English", "claim | Status | Delay", 2),
    ("English", "Claim | Status", 2),
    ("English", "Claim | Status |", 2),
    ("English", "Claim | A | B | C", 2),
    # A no-break space after the level-1 name is not trimmed, so it is off the list.
    ("English", "Claim\u00a0| Status | Delay", 2),
    ("English", None, 0),
]


def test_candidates_and_rejections_cover_everything(spark):
    freq = spark.createDataFrame(FREQ, "language string, topic string, n bigint")
    cands = {r["topic"]: r for r in candidate_topics(freq, ["Claim"]).collect()}
    assert set(cands) == {"Claim | Status | Delay", "Claim|Status|Delay", "Claim | Status |", "Claim | A | B | C"}
    assert cands["Claim | Status |"]["level3"] == ""
    assert cands["Claim | A | B | C"]["level3"] == "B"
    assert sorted(r["topic_id"] for r in cands.values()) == [1, 2, 3, 4]
    rejected = {r["topic"]: r["reasons"] for r in candidate_rejections(freq, ["Claim"]).collect()}
    assert rejected == {
        "Claim | Status | Appeal": ["rare"],
        "claim | Status | Delay": ["off_list"],
        "Claim | Status": ["shallow"],
        "Claim\u00a0| Status | Delay": ["off_list"],
    }


def test_numbering_does_not_depend_on_partitioning(spark):
    from pyspark.sql import functions as F

    # Made-up topic counts across two languages.
    rows = [(lang, f"Claim | S{i % 7} | L{i}", 2 + i % 3) for i in range(60) for lang in ("English", "Malay")]
    freq = spark.createDataFrame(rows, "language string, topic string, n bigint")
    a = {(r["language"], r["topic"]): r["topic_id"] for r in candidate_topics(freq, ["Claim"]).collect()}
    shuffled = freq.repartition(5).orderBy(F.rand(7)).repartition(3)
    b = {(r["language"], r["topic"]): r["topic_id"] for r in candidate_topics(shuffled, ["Claim"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 121))
