"""Merging saved runs against a plain union-find, and matching candidates to the result."""

import random
from collections import defaultdict

import pytest

from calltopics.operators import saved_runs as runs
from calltopics.session import fresh_dir
from calltopics.sources.stages import store

CLUSTERS = "list_id long, cluster_no int, language string, topic string, description string, n long"
SPELLINGS = "list_id long, cluster_no int, spelling string"
CANDIDATES = "topic_id long, language string, level1 string, level2 string, level3 string, topic string, n long"
SAVED = "language string, topic string, description string, spellings array<string>"


@pytest.fixture
def save(spark):
    root = fresh_dir(spark, "saved-runs-test")
    return lambda df, name: store(df, f"{root}/{name}")


def merged_plainly(clusters, spellings):
    labelled = {(c[0], c[1]): c for c in clusters if c[3] is not None}
    forms, holders, root = defaultdict(set), defaultdict(list), {k: k for k in labelled}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for list_id, no, form in spellings:
        if (list_id, no) in labelled:
            forms[list_id, no].add(form)
            holders[labelled[list_id, no][2], form].append((list_id, no))
    for first, *rest in holders.values():
        for other in rest:
            root[find(other)] = find(first)
    groups, topics = defaultdict(list), defaultdict(list)
    for k in labelled:
        groups[find(k)].append(k)
    for members in groups.values():
        totals = defaultdict(int)
        for k in members:
            totals[labelled[k][3]] += labelled[k][5]
        name = min(totals, key=lambda t: (-totals[t], t.encode()))
        topics[labelled[members[0]][2], name] += members
    out = []
    for (language, name), members in topics.items():
        named = [labelled[k] for k in members if labelled[k][3] == name]
        best = min(named, key=lambda c: (-c[5], c[4] is None, (c[4] or "").encode()))
        all_forms = sorted({f for k in members for f in forms[k]}, key=str.encode)
        out.append((language, name, best[4], sum(labelled[k][5] for k in members), len({k[0] for k in members}), all_forms))
    return sorted(out)


def test_merging_equals_union_find(spark, save):
    rng = random.Random(5)
    clusters, spellings = [], []
    for list_id in range(40):  # made-up runs
        language = rng.choice(["English", "Spanish"])
        for no in range(1, 5):
            label = rng.choice([None, *[f"A | b | {i}" for i in range(30)]])
            clusters.append((list_id, no, language, label, rng.choice([None, "x", "é"]), rng.randint(0, 5)))
            # Half of the clusters form one long chain of shared spellings; some have none.
            forms = {f"s{list_id}", f"s{list_id + 1}"} if no == 1 else {f"t{rng.randint(0, 150)}" for _ in range(rng.randint(0, 2))}
            spellings += [(list_id, no, f) for f in forms]
    got = runs.merge_clusters(spark.createDataFrame(clusters, CLUSTERS), spark.createDataFrame(spellings, SPELLINGS), save).collect()
    rows = sorted((r["language"], r["topic"], r["description"], r["n"], r["n_lists"], r["spellings"]) for r in got)
    assert rows == merged_plainly(clusters, spellings)
    assert all((r["level1"], r["level2"]) == ("A", "b") for r in got)


def test_merging_nothing(spark, save):
    empty = runs.merge_clusters(spark.createDataFrame([], CLUSTERS), spark.createDataFrame([], SPELLINGS), save)
    assert empty.collect() == []


def test_repeated_and_unknown_numbers_give_no_spelling(spark):
    lists = spark.createDataFrame([(1, [("A | b | C", 3), ("a|B|d", 2), ("A | b | e", 1)])], "list_id long, topics array<struct<topic string, n long>>")
    groups = spark.createDataFrame([(1, [[1, 2], [2, 3, 9]]), (2, None)], "list_id long, clusters array<array<long>>")
    got = {tuple(r) for r in runs.cluster_spellings(groups, lists).collect()}
    assert got == {(1, 1, "a | b | c"), (1, 2, "a | b | e")}


def test_every_candidate_has_one_topic(spark):
    saved = spark.createDataFrame(
        [("English", "A | b | c", "old", ["a | b | c", "a | b | cc"]), ("English", "A | b | D", "named", []), ("Spanish", "A | b | e", "es", ["a | b | e"])],
        SAVED,
    )
    topics = ["A|b|CC", "A | b | c", "A | b | D", "A | b | e", "A | b | f", "A | b | g", "A | b | h"]
    candidates = spark.createDataFrame([(i, "English", "A", "b", "x", t, 2 + i) for i, t in enumerate(topics)], CANDIDATES)
    matched = runs.match_saved(candidates, saved)
    assert {r["topic"]: r["saved_topic"] for r in matched.collect()} == dict(
        zip(topics, ["A | b | c", "A | b | c", "A | b | D", None, None, None, None])
    )
    # The made-up replies put f into two clusters, give g the name of a saved topic, and leave h out.
    labelled = spark.createDataFrame(
        [("English", "A", [3, 4], "A | b | e", "new", 13), ("English", "A", [4], "A | b | f", "small", 6), ("English", "A", [5], "A | b | D", "other", 7)],
        "language string, source_level1 string, member_ids array<long>, topic string, description string, n long",
    )
    spellings = spark.createDataFrame(
        [("English", "A", [3, 4], "A | b | e", "A | b | e"), ("English", "A", [3, 4], "A | b | e", "A | b | f"),
         ("English", "A", [4], "A | b | f", "A | b | f"), ("English", "A", [5], "A | b | D", "A | b | g")],
        "language string, source_level1 string, member_ids array<long>, topic string, spelling string",
    )
    got = sorted(tuple(r)[1:] for r in runs.with_saved_topics(matched, saved, labelled, spellings).collect())
    assert got == [
        ("A | b | D", "named", "saved", 11, ["A | b | D", "A | b | g"]),
        ("A | b | c", "old", "saved", 5, ["A | b | c", "A|b|CC"]),
        ("A | b | e", "new", "new", 11, ["A | b | e", "A | b | f"]),
        ("A | b | h", None, "new", 8, ["A | b | h"]),
    ]
