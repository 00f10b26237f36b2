"""The count threshold and the distinct-name rule on hand-written counts."""

import itertools

import pytest

from calltopics.operators.finalize import cap_topics, distinct_topics


def brute_force(counts, k, ceiling):
    for threshold in range(1, ceiling + 1):
        kept = [c for c in counts if c >= threshold]
        if len(kept) <= k:
            return threshold, kept
    return ceiling, [c for c in counts if c >= ceiling]


CASES = [
    ([], 1, 0, True),
    ([5, 4, 3], 1, 3, True),
    ([5, 4, 3, 3], 4, 2, True),
    ([2, 2, 2, 2], 3, 0, True),
    ([150, 140, 130, 120], 100, 4, False),
]


@pytest.mark.parametrize("counts,threshold,kept,cap_met", CASES)
def test_cap_with_three_topics(spark, counts, threshold, kept, cap_met):
    df = spark.createDataFrame([(f"t{i}", c) for i, c in enumerate(counts)], "topic string, n bigint")
    rows = cap_topics(df, max_topics=3, max_threshold=100).collect()
    assert len(rows) == kept
    assert all(r["threshold"] == threshold and r["cap_met"] == cap_met for r in rows)


def test_cap_equals_search_on_many_cases(spark):
    cases = [list(c) for c in itertools.product([1, 2, 3, 5, 8], repeat=4)][::7]
    rows = [(i, f"t{j}", c) for i, counts in enumerate(cases) for j, c in enumerate(counts)]
    df = spark.createDataFrame(rows, "case int, topic string, n bigint")
    for i, counts in enumerate(cases[:12]):
        got = cap_topics(df.where(f"case = {i}"), max_topics=2, max_threshold=4).collect()
        threshold, kept = brute_force(counts, 2, 4)
        assert sorted(r["n"] for r in got) == sorted(kept)
        assert all(r["threshold"] == threshold for r in got)


def test_same_name_keeps_highest_or_sums(spark):
    df = spark.createDataFrame(
        [("English", "A | B | C", "second", 4), ("English", "A | B | C", "first", 7), ("Malay", "A | B | C", None, 1)],
        "language string, topic string, description string, n bigint",
    )
    keep = {(r["language"], r["n"], r["description"]) for r in distinct_topics(df).collect()}
    assert keep == {("English", 7, "first"), ("Malay", 1, None)}
    summed = {(r["language"], r["n"]) for r in distinct_topics(df, "sum").collect()}
    assert summed == {("English", 11), ("Malay", 1)}


def test_ties_go_to_smallest_description(spark):
    df = spark.createDataFrame(
        [("E", "T", None, 5), ("E", "T", "b", 5), ("E", "T", "a", 5)],
        "language string, topic string, description string, n bigint",
    )
    assert distinct_topics(df).first()["description"] == "a"
