"""Resolving and auditing grouping replies over ids 1, 2, 3 with counts 5, 3, 2."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from calltopics.operators.consolidate import audit_clusters, rollup_clusters

CANDIDATES = [(1, "English", "Claim", "S", "A", "Claim | S | A", 5),
              (2, "English", "Claim", "S", "B", "Claim | S | B", 3),
              (3, "English", "Claim", "T", "C", "Claim | T | C", 2)]
SCHEMA = "topic_id bigint, language string, level1 string, level2 string, level3 string, topic string, n bigint"

CASES = [
    ([[1, 2], [3]], [8, 2], set()),
    ([[1, 2]], [8], {(3, "omitted")}),
    ([[1, 2], [2, 3]], [8, 5], {(2, "repeated")}),
    ([[1, 2], [3, 99]], [8, 2], {(99, "unknown")}),
    ([[1, 2], [1, 2], [3]], [16, 2], {(1, "repeated"), (2, "repeated")}),
    ([], [], {(1, "omitted"), (2, "omitted"), (3, "omitted")}),
]


@pytest.mark.parametrize("clusters,counts,issues", CASES)
def test_rollup_and_audit(spark, clusters, counts, issues):
    cands = spark.createDataFrame(CANDIDATES, SCHEMA)
    groups = spark.createDataFrame(
        [("English", "Claim", 0, clusters, "200")],
        "language string, level1 string, chunk int, clusters array<array<bigint>>, status_code string",
    )
    rolled = rollup_clusters(groups, cands).collect()
    assert sorted(r["n"] for r in rolled) == sorted(counts)
    found = {(r["topic_id"], r["issue"]) for r in audit_clusters(groups, cands).collect()}
    assert found == issues


def test_ids_resolve_only_in_their_category(spark):
    cands = spark.createDataFrame(CANDIDATES + [(4, "English", "Giro", "S", "A", "Giro | S | A", 9)], SCHEMA)
    groups = spark.createDataFrame(
        [("English", "Claim", 0, [[1, 4]], "200")],
        "language string, level1 string, chunk int, clusters array<array<bigint>>, status_code string",
    )
    assert [r["n"] for r in rollup_clusters(groups, cands).collect()] == [5]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=3, max_size=3))
def test_any_partition_of_ids_keeps_total_count(spark, labels):
    cands = spark.createDataFrame(CANDIDATES, SCHEMA)
    clusters = {}
    for topic_id, label in zip([1, 2, 3], labels):
        clusters.setdefault(label, []).append(topic_id)
    groups = spark.createDataFrame(
        [("English", "Claim", 0, list(clusters.values()), "200")],
        "language string, level1 string, chunk int, clusters array<array<bigint>>, status_code string",
    )
    rolled = rollup_clusters(groups, cands).collect()
    assert sum(r["n"] for r in rolled) == 10 and len(rolled) == len(clusters)
    assert audit_clusters(groups, cands).count() == 0
