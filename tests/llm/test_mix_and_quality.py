import random
import re
from collections import Counter

import pytest

from calltopics.llm.quality_rules import POLICIES, RULES, ablation, passes, quality_ledger
from calltopics.llm.source_mix import mix_shares, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size int, n_words string"


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements_match_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "é 中\x0b#x#| \n\na\n a\na", "x " * 400, "!" * 50]
    texts += ["".join(rng.choice(["a", "b", "C", "\n", " ", " ", "  ", "$"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    for r in quality_ledger(docs).collect():
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert got == measured(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert bool(r["failed"] & 3) == (got[0] < 10 or 100 * got[4] > 20 * got[0])


def test_policies_and_ablation_agree(spark):
    texts = ["one", "a b c d e f g h i j k", "$$$ " * 20, "Go!! Stop!! " + " ".join(f"w{i}!!" for i in range(20))]
    ledger = quality_ledger(spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(texts)], SCHEMA)).cache()
    assert [r[0] for r in ledger.where(passes("v1")).select("doc_id").collect()] == [1]
    counts = {r["rule"]: (r["fail"], r["fail_only_this"]) for r in ablation(ledger, "v1").collect()}
    assert set(counts) == set(POLICIES["v1"]) <= set(RULES)
    assert counts["few_words"] == (1, 1) and counts["shouting"] == (1, 1) and counts["repeated_words"] == (1, 0)


def targets(sizes, weights=(1, 2, 3), most=3):
    """Share again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    done, left, total = {}, set(order), sum(sizes.values())
    while True:
        share = (total - sum(done.values())) / max(1, sum(weight[s] for s in left))
        over = {s for s in left if weight[s] * share > most * sizes[s]}
        if not over:
            return done | {s: weight[s] * share for s in left}
        done |= {s: most * sizes[s] for s in over}
        left -= over


def test_mix_reaches_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a"] * 60 + ["b", "c", "d", "é", "Z", None]), 0, "x") for i in range(6000)]
    rows += [(9000, None, "empty", 0, "x"), (9001, "w", None, 0, "x"), (9001, "w", None, 0, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mix_shares(docs).collect()
    assert len(found) == len(rows)
    source = {r[0]: r[2] for r in rows}
    sizes, taken = Counter({s: 0 for s in source.values()}), Counter()
    for r in found:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 3 * r["size"] and (not r["size"] or r["taken"] % r["size"] == 0)
    want = targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[source[r["doc_id"]]] and r["target"] == pytest.approx(want[source[r["doc_id"]]])
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    assert +words == +taken
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_shares(docs.repartition(3)).collect()), key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mix_shares(docs).collect() == [] and quality_ledger(docs).collect() == [] and mix_sources(docs).collect() == []
