import numpy as np

from calltopics.llm.similar_vectors import similar_vectors
from tests.llm.groups import components

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows, cosine=0.9):
    ok = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and np.any(v):
            ok[i] = np.array(v, np.float32).astype(float)
    links = [
        (a, b)
        for a in ok
        for b in ok
        if a < b and len(ok[a]) == len(ok[b]) and ok[a] @ ok[b] >= cosine * np.linalg.norm(ok[a]) * np.linalg.norm(ok[b])
    ]
    found = components([i for i, _ in rows], links)
    n = {i: sum(i in link for link in links) for i, _ in rows}
    return links, {i: (i, n[i], found[i], found[i] == i) for i, _ in rows}


def cluster(rng, base, size, spread):
    return [(base + spread * rng.normal(size=len(base))).astype(np.float32).tolist() for _ in range(size)]


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = []
    for size in (1, 2, 5, 700):
        vectors += cluster(rng, rng.normal(size=64), size, 0.12)
    vectors += [vectors[0]] * 30 + rng.normal(size=(200, 64)).astype(np.float32).tolist()
    vectors += [None, [], [0.0] * 64, [float("nan")] * 64, [1.0, None], [float("inf"), 1.0], [1.0, 2.0], [2.0, 4.0], [1.0]]
    rows = list(enumerate(vectors, 10))
    docs = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    _, want = expected(rows)
    assert {r[0]: tuple(r) for r in similar_vectors(docs).collect()} == want


def test_recall_at_the_limit(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1500):
        x, z = rng.normal(size=(2, 64))
        x /= np.linalg.norm(x)
        z -= (z @ x) * x
        z /= np.linalg.norm(z)
        rows += [(2 * i, x.tolist()), (2 * i + 1, (0.901 * x + (1 - 0.901**2) ** 0.5 * z).tolist())]
    found = similar_vectors(spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)).collect()
    links = sum(r["n_links"] for r in found) / 2
    assert 0.95 * 1500 <= links <= 1500
    assert all(r["component_id"] in (r["vec_id"], r["vec_id"] - 1) for r in found)


def test_empty_and_missing_ids(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    docs = spark.createDataFrame([(None, [1.0, 1.0], 0), (4, [1.0, 1.0], 0)], SCHEMA)
    assert sorted(map(tuple, similar_vectors(docs).collect()), key=str) == [(4, 0, 4, True), (None, 0, None, False)]
