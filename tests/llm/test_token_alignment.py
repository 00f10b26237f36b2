import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from calltopics.llm.token_alignment import align_documents, group_numbers

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("piece", [2, 3, 8, 64])
def test_pieces_give_the_groups_of_a_whole_merge(piece):
    rng = random.Random(piece)
    for n in [1, 2, 5, 40, 600] * 8:
        a, b = (np.array(sorted({rng.randrange(1, 2 * n) for _ in range(n)} | {2 * n})) for _ in range(2))
        cuts = np.intersect1d(a, b)
        got = group_numbers(a, b, piece)
        assert [g.tolist() for g in got] == [np.searchsorted(cuts, a).tolist(), np.searchsorted(cuts, b).tolist()]


def made_up_texts():
    rng = random.Random(5)
    signs = ["the", "The", "é", "’s", "<|endoftext|>", "</s>", "<0x41>", "12", "...", " ", " ", " ", "  ", "\n", "\t", "\xa0", "中文", "🙂", "a-b,"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 50))) for _ in range(120)]
    texts += [None, "", " ", "  x", "x ", "▁ is changed", "a" * 3000, "word " * 2_000, "ab " * 9, "ab " * 9]
    return texts


def expected(texts, paths):
    """Plain loops over whole texts."""
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    groups, counts = [], Counter()
    for text in texts:
        want = b" " + (text or "").encode()
        sides = []
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            # Byte-level entries have one letter for each byte.
            ends = np.cumsum([len(t) for t in encoded.tokens])
            sides.append(dict(zip(ends.tolist(), encoded.ids)))
            pieces = [b.id_to_piece(i) for i in b.encode(text)]
            data = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in pieces]
            sides.append(dict(zip(np.cumsum([len(d) for d in data]).tolist(), b.encode(text))))
            if b"".join(data) != want:
                sides = []
        found, at = [], 0
        for end in sorted(set(sides[0]) & set(sides[1])) if sides else []:
            found.append([[i for e, i in side.items() if at < e <= end] for side in sides])
            at = end
        groups.append(found)
        counts.update({(x, y) for g in found for x in g[0] for y in g[1]})
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for doc_id, found in enumerate(groups):
        links = [(x, y) for g in found for x in g[0] for y in g[1]]
        yield (
            doc_id, sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links),
            sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
            ";".join("|".join(",".join(map(str, side)) for side in g) for g in found),
        )


def test_alignment_equals_plain_loops(spark, paths):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, block string")
    docs = docs.repartition(3)
    got = align_documents(docs, *paths)
    assert got.columns == COLUMNS
    rows = sorted(map(tuple, got.collect()))
    assert rows == list(expected(texts, paths))
    hashed = {r["doc_id"]: r["groups"] for r in align_documents(docs, *paths, hashed=True).collect()}
    assert hashed == {r[0]: r[-1] and hashlib.sha256(r[-1].encode()).hexdigest() for r in rows}


def test_no_rows(spark, paths):
    assert align_documents(spark.createDataFrame([], "doc_id bigint, text string"), *paths).collect() == []
