import random

import numpy as np

from calltopics.llm.shared_passages import align, chains, matches, remove_shared_passages, shared_passages

SCHEMA = "doc_id bigint, text string, start int, source string"


def best_chain_score(anchors, k=8, cost=0.05):
    anchors = sorted(anchors)
    score = []
    for i, (x, y) in enumerate(anchors):
        before = [score[j] - cost * (x - a + y - b) for j, (a, b) in enumerate(anchors[:i]) if a < x and b < y]
        score.append(k + max([0, *before]))
    return max(score)


def chain_score(chain, k=8, cost=0.05):
    return k * len(chain) - cost * (chain[-1][0] - chain[0][0] + chain[-1][1] - chain[0][1])


def test_chains_are_the_best_ones():
    rng = random.Random(2)
    for _ in range(300):
        anchors = list({(rng.randrange(60), rng.randrange(200)) for _ in range(rng.randrange(1, 25))})
        found = chains(anchors)
        assert sorted(a for c in found for a in c) == sorted(anchors)
        assert abs(chain_score(found[0]) - best_chain_score(anchors)) < 1e-9


def test_alignment_over_changed_words():
    a = np.arange(200)
    b = np.concatenate([[900] * 7, a[20:60], [901], a[61:100], a[103:180], [902] * 30])
    start, end, first, stop, equal = align(a, b, [(30, 17), (70, 57), (110, 94)])
    assert (start, end, first, stop, equal) == (20, 180, 7, 164, 156)


def test_words_near_the_anchors_settle_a_match_or_leave_it_open():
    rng, settled = np.random.default_rng(3), 0
    for i in range(200):
        a, b = rng.integers(0, 9000, 600), rng.integers(0, 9000, 600)
        n = int(rng.integers(10, 160))
        b[200 : 200 + n] = a[300 : 300 + n]
        whole = matches(a, b, [[(302, 202)]], 50, 0.8, [False] * 4)
        near = matches(a[254:356], b[154:256], [[(48, 48)]], 50, 0.8, [True] * 4)
        assert [m[1] - m[0] >= n for m in whole] == [True] * (n >= 50)
        if near is not None:
            settled += 1
            assert [(start + 254, end + 254, first + 154, equal) for start, end, first, equal in near] == whole
    assert settled > 20


def words(rng, n):
    return ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]


def test_finds_planted_passages_only(spark):
    rng = random.Random(9)
    passage, line = words(rng, 70), " ".join(words(rng, 20))
    rows, holders = [], set()
    for i in range(120):
        text = words(rng, rng.randrange(60, 300))
        if i % 4 == 0:
            copy = list(passage)
            for _ in range(i % 3):
                copy[rng.randrange(70)] = "changed"
            at = rng.randrange(len(text))
            text[at:at] = copy
            holders.add(i)
        rows.append((i, line + "\n" + " ".join(text), 1, "s"))
    copy_of_clean = rows[5][1]
    rows += [(200, copy_of_clean.upper(), 1, "s"), (200, copy_of_clean.upper(), 1, "s"), (201, None, 1, "s"), (202, "", 1, None), (203, "x " * 900, 1, "s"), (None, copy_of_clean, 1, "s")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = shared_passages(docs).collect()
    assert {r["doc_id"] for r in found} == holders - {0} | {200}
    assert all(r["end"] - r["start"] >= 60 and r["first_doc_id"] < r["doc_id"] for r in found)

    kept = {r["doc_id"]: r for r in remove_shared_passages(docs).where("doc_id IS NOT NULL").collect()}
    assert set(kept) == {r[0] for r in rows if r[0] is not None} - {200}
    for doc_id, text, *_ in rows:
        if doc_id in kept and (doc_id not in holders or doc_id == 0):
            assert kept[doc_id]["text"] == text
    assert all(passage[30] not in (kept[i]["text"]) for i in holders - {0})
    assert len(kept[4]["text"].split()) <= len(dict((r[0], r[1]) for r in rows)[4].split()) - 60


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert shared_passages(docs).collect() == [] and remove_shared_passages(docs).collect() == []


def test_passages_apart_from_each_other(spark):
    rng, rows, expected = random.Random(4), [], set()
    for i, apart in enumerate([30, 50, 100, 200] * 5):
        one, two, line = words(rng, 60), words(rng, 60), words(rng, 20)
        for doc_id in (4 * i, 4 * i + 1):
            rows.append((doc_id, " ".join(words(rng, 30) + one + words(rng, apart) + two + words(rng, 30)), 1, "s"))
        for doc_id in (4 * i + 2, 4 * i + 3):
            rows.append((doc_id, " ".join(words(rng, 30) + line + words(rng, apart + 10) + one[::-1] + words(rng, 30)), 1, "s"))
        expected |= {(4 * i + 1, 30, 90), (4 * i + 1, 90 + apart, 150 + apart), (4 * i + 3, 60 + apart, 120 + apart)}
    found = {(r["doc_id"], r["start"], r["end"]) for r in shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    joined = {(4 * i + 1, 30, 180) for i in range(0, 20, 4)}  # 30 words between two passages leave 80 % equal
    assert found - joined == {e for e in expected if (e[0], 30, 180) not in found}


def test_passage_that_a_document_holds_twice(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    rows = [(1, " ".join(words(rng, 40) + passage), 1, "s"), (2, " ".join(passage + words(rng, 100) + passage + words(rng, 9)), 1, "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert {(r["start"], r["end"]) for r in shared_passages(docs).collect()} == {(0, 60), (160, 220)}
    assert len(remove_shared_passages(docs).where("doc_id = 2").first()["text"].split()) == 109


def test_passages_with_changed_words(spark):
    rng, rows = random.Random(6), []
    shares = [(n, n * percent // 100) for n in (60, 80, 120) for percent in (5, 10, 15, 20)] * 20
    for i, (n, changes) in enumerate(shares):
        passage = words(rng, n)
        copy = list(passage)
        for at in rng.sample(range(1, n - 1), changes):
            copy[at] = words(rng, 1)[0]
        rows += [(2 * i + k, " ".join(words(rng, 40) + p + words(rng, 40)), 1, "s") for k, p in enumerate((passage, copy))]
    found = {r["doc_id"] // 2 for r in shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for kind in range(12):
        held = [i in found for i in range(kind, len(shares), 12)]
        assert sum(held) >= (20 if kind % 4 < 2 else 18), (shares[kind], sum(held))


def test_passages_of_which_earlier_documents_hold_pieces(spark):
    rng, rows = random.Random(5), []
    for i in range(0, 200, 4):
        passage = words(rng, 55)
        pieces = [passage[:40], passage[:0]] if i % 8 else [passage[:32], passage[20:]]
        for k, piece in enumerate([*pieces, passage, passage]):
            rows.append((i + k, " ".join(words(rng, 40) + piece + words(rng, 40)), 1, "s"))
    found = shared_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["start"], r["end"], r["first_doc_id"]) for r in found) == [(i + 3, 40, 95, i + 2) for i in range(0, 200, 4)]
