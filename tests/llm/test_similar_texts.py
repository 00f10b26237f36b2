import random
import re

from calltopics.llm.components import connected_components
from calltopics.llm.similar_texts import similar_texts
from tests.llm.groups import components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    found = components(sets, links)
    return sorted((i, len(s), found[i]) for i, s in sets.items())


def made_up_texts():
    """Families of edited copies, with odd rows; all texts are made up."""
    rng = random.Random(7)
    words = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "io", "ou")]
    texts = []
    for size in (1, 2, 3, 40):
        base = [rng.choice(words) for _ in range(rng.choice([30, 90]))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    common = " ".join(rng.choice(words) for _ in range(12))
    texts += [common + "\n" + " ".join(rng.choice(words) for _ in range(rng.randrange(1, 9))) for _ in range(30)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\x0btwo ", "Été  x", "été  x", "a " * 3000]
    texts += texts[:9]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_matches_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, digest string, n int")
    assert sorted(map(tuple, similar_texts(docs).collect())) == expected(rows)


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert similar_texts(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, None)], "doc_id bigint, text string")
    found = sorted(map(tuple, similar_texts(docs).collect()), key=str)
    assert found == [(3, 1, 3), (3, 1, 3), (None, 0, None), (None, 1, 3)]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(170, 165), (165, 170), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "x bigint, y bigint"), "x", "y").collect()
    assert len(found) == len({r["node"] for r in found})
    want = components({n for link in links for n in link}, links)
    assert {r["node"]: r["component"] for r in found} == want
