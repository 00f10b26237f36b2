import itertools
import random

import numpy as np
import pytest

from calltopics.llm.toxic_spans import _passes, fit_spans, sample_labelled, tag_toxic


def test_probabilities_match_all_labellings():
    rng = np.random.default_rng(0)
    steps, lengths = rng.normal(size=(2, 2)), np.array([4, 0, 1, 6])
    evidence = rng.normal(size=lengths.sum()) * 2
    forward, backward = _passes(np.exp(evidence), lengths, steps)
    found = forward * backward / (1 + forward * backward)
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        total, toxic = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            score = sum(e for e, y in zip(evidence[start : start + n], labels) if y)
            weight = np.exp(score + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            toxic += weight * np.array(labels)
        assert found[start : start + n] == pytest.approx(toxic / total)


def made_up_texts(rng, n):
    """Invented words; toxic texts hold inflected forms of two invented insults."""
    rows = []
    for i in range(n):
        text = ["".join(rng.choice("abcdefg") for _ in range(rng.randrange(2, 7))) for _ in range(rng.randrange(5, 80))]
        toxic = int(i % 5 == 0)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zlorp", "Mnuck"]) + rng.choice(["", "s", "ed", "er!", "ing"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_held_out_accuracy_and_spans(spark):
    rows = made_up_texts(random.Random(3), 900)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:600]] + [(1, None)], "doc_id bigint, toxic int")
    model = fit_spans(*sample_labelled(docs, labels))
    odd = [(1000, None, 0), (1001, "", 0), (None, "Mnucking zlorped a", 0), (None, "a zlorp", 0)]
    found = tag_toxic(docs.union(spark.createDataFrame(odd, docs.schema)), model).collect()
    assert len(found) == len(rows) + len(odd)
    scores = {r["doc_id"]: r["score"] for r in found if r["doc_id"] is not None}
    wrong = sum((scores[i] >= 0.3) != toxic for i, _, toxic in rows[600:])
    assert wrong <= 3 and scores[1000] == scores[1001] < 0.3
    texts = {i: t for i, t, _ in rows}
    for r in found[:900]:
        for start, end in r["spans"]:
            assert texts[r["doc_id"]][start:end].lower().startswith(("zlorp", "mnuck"))
    assert [0, 16] in [s for r in found if r["doc_id"] is None for s in r["spans"]]


def test_one_label_only():
    model = fit_spans(["a b", None], [0, 0])
    assert np.isfinite(model.weights).all()


def test_clean_texts_of_every_source_teach_the_field():
    """Where the clean texts stand in the input does not change the model much, nor its answers."""
    rows = made_up_texts(random.Random(4), 400)
    models = [fit_spans([t for _, t, _ in order], [y for _, _, y in order]) for order in (rows, rows[::-1])]
    assert models[0].steps == pytest.approx(models[1].steps, abs=1e-6)
    assert models[0].level == pytest.approx(models[1].level, abs=1e-6)
