import random
import re

from calltopics.llm.license_notices import NOTICES, PHRASES, find_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    parts = ["Under the", "MIT", "License", "apache", "license,", "Version 2", "2.0", "CC", "BY-NC", "by", "nc", "é", "\n", "the", "x_y"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", "cc", "...", "CC-BY-NC " * 500, "cc by", "İ under the mit license", "CC BY NC"]
    # The ids repeat, and one of them is missing.
    rows = [(i // 2 if i else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row int").repartition(4)
    want = []
    for doc_id, text, _ in rows:
        words = words_of(text)
        places = [
            (i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        want.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))))
    got = find_notices(docs).collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)[:6]) for r in got)
    assert all(set(filter(None, r["phrase_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in got)


def test_changed_notices(spark):
    long_ = [n for n in NOTICES if len(words_of(n[1])) >= 20]
    texts, want = [], []
    for label, notice in long_:
        words = notice.split()
        added = [*words[:9], "really", *words[9:]]
        without = [*words[:12], *words[13:]]
        for kept in (words, added, without):
            texts.append("Some words first. " + " ".join(kept).upper() + " and more.")
            want.append(label)
        texts.append(" ".join(words[: len(words) // 2]))
        want.append("")
        texts.append(" ".join(random.Random(1).sample(words, len(words))))
        want.append("")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r["labels"] for r in sorted(find_notices(docs).collect())] == want


def test_no_rows(spark):
    assert find_notices(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
