import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from calltopics.llm.text_likelihood import score_texts, sequences

SCHEMA = "doc_id bigint, text string, train boolean, score int"


def cleaned(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", folded)


def trie_score(train, text, order=5):
    """The same model, byte by byte over a plain trie."""
    trie = defaultdict(Counter)
    for t in train:
        data = bytes(order) + " ".join(cleaned(t)).encode() + b"\0"
        for i in range(order, len(data)):
            for k in range(order + 1):
                trie[data[i - k : i]][data[i]] += 1
    data, total = bytes(order) + " ".join(cleaned(text)).encode() + b"\0", 0.0
    for i in range(order, len(data)):
        excluded = set()
        for k in range(order, -1, -1):
            if data[i - k : i] not in trie:
                continue
            left = {s: n for s, n in trie[data[i - k : i]].items() if s not in excluded}
            if data[i] in left:
                total += math.log10(left[data[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                total += math.log10(len(left) / (sum(left.values()) + len(left)))
            excluded |= set(left)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_many_texts_are_cut_at_once():
    texts = [b"ab", b"", b"\0 abcdef", b""]
    keys, sizes = sequences(texts)
    assert sizes.tolist() == [3, 1, 9, 1]
    padded = [bytes(5) + t + b"\0" for t in texts]
    assert keys.tolist() == [int.from_bytes(p[i : i + 6]) for p in padded for i in range(len(p) - 5)]


def test_matches_a_plain_trie(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abAé \n") for _ in range(rng.randrange(80))) for _ in range(60)] + [None, "", "zzz qqq", "a"]
    rows = [(i, t, i % 3 != 0 if i != 5 else None, 1) for i, t in enumerate(texts)]
    train = [r[1] for r in rows if r[2]]
    counts = Counter(w for t in train for w in [*cleaned(t), None])
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(5), "train").collect()
    assert len(found) == len(rows)
    for r in found:
        tokens = [*cleaned(texts[r["doc_id"]]), None]
        n, v = sum(counts.values()), len(counts)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        assert r["score"] == pytest.approx(trie_score(train, texts[r["doc_id"]])), texts[r["doc_id"]]


def test_without_training_rows_and_empty(spark):
    found = score_texts(spark.createDataFrame([(1, "ab", False, 1)], SCHEMA), "train").first()
    assert found["score"] == pytest.approx(-3 * np.log10(256)) and found["base_score"] == 0
    assert score_texts(spark.createDataFrame([], SCHEMA), "train").collect() == []
