import io
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from calltopics.llm import token_ids
from calltopics.llm.packing import fill_sequences, pack_documents
from calltopics.llm.token_files import FrameReader, read_token_files, write_frames, write_token_files
from calltopics.llm.token_ids import TextEncoder

SCHEMA = "doc_id bigint, text string, source string, ids int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(tokenizer, text, end):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()


def made_up_docs():
    rng = random.Random(1)
    signs = ["Ab", "é", "É", "'s", "<|endoftext|>", "9", "...", " ", "\n", "\x1c", "\xa0", "中", "µ", "a-b,"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "word " * 30_000]
    rows = [(i, t, rng.choice(["a", "b", "b", "b", None]), 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer = TextEncoder(path), Tokenizer.from_file(path)
    for _, text, *_ in made_up_docs():
        assert encoder.encode(text) == ids_of(tokenizer, text, 0)[:-4]


@pytest.mark.parametrize("chunk", [50, 4 << 20])
def test_texts_encoded_together_equal_each_alone(path, monkeypatch, chunk):
    monkeypatch.setattr(token_ids, "_CHUNK", chunk)
    tokenizer, texts = Tokenizer.from_file(path), [text for _, text, *_ in made_up_docs()]
    together = TextEncoder(path).encode_all(pa.array(["left out", *texts], pa.string())[1:])
    assert list(together) == [ids_of(tokenizer, text, 0)[:-4] for text in texts]
    assert list(TextEncoder(path).encode_all(pa.array([], pa.string()))) == []


def test_frequent_words_stay_remembered(path, monkeypatch):
    monkeypatch.setattr(token_ids, "_MOST_WORDS", 20)
    encoder, encoded = TextEncoder(path), []
    part = encoder._words._part
    monkeypatch.setattr(encoder._words, "_part", lambda text: encoded.append(text) or part(text))
    for n in range(1, 60):
        encoder.encode("often " + n * "a")
    assert encoded.count("often") == 1 and len(encoder._words) <= 20


def test_frames_are_read_one_by_one():
    documents = [(7, b"\x01\0\0\0" * 50), (None, b"\x02\0\0\0"), (9, b"")]
    out = io.BytesIO()
    assert write_frames(out, documents, pa.int64()) == (3, 51)
    reader = FrameReader(pa.BufferReader(out.getvalue()))
    assert reader.index.column("doc_id").to_pylist() == [7, None, 9]
    assert [reader.frame(i) for i in (2, 0, 1)] == [b"", documents[0][1], documents[1][1]]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(out.getvalue()), read_across_frames=True).read()
    assert whole.startswith(documents[0][1] + documents[1][1])
    damaged = bytearray(out.getvalue())
    damaged[12] ^= 1
    with pytest.raises(Exception):
        FrameReader(pa.BufferReader(bytes(damaged))).frame(0)


def test_token_files_round_trip(spark, path):
    rows, tokenizer, start = made_up_docs(), Tokenizer.from_file(path), 0
    files = write_token_files(spark.createDataFrame(rows + [(None, "no id", "a", 0)], SCHEMA), path, 1)
    found = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    for r, (doc_id, text, *_) in zip(found, [(None, "no id")] + sorted(rows, key=lambda r: r[0]), strict=True):
        ids = ids_of(tokenizer, text, 1)
        assert (r["doc_id"], r["start"], r["n_tokens"], bytes(r["ids"])) == (doc_id, start, len(ids) // 4, ids)
        start += len(ids) // 4
    assert read_token_files(write_token_files(spark.createDataFrame([], SCHEMA), path, 1)).collect() == []


def test_packing_keeps_every_token(spark, path):
    rows, tokenizer = made_up_docs(), Tokenizer.from_file(path)
    rows.append(rows[0])
    pieces = pack_documents(spark.createDataFrame(rows, SCHEMA), path, 2, length=256).collect()
    sequences, sources = defaultdict(list), {r[0]: r[2] for r in rows}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] > 0
        sequences[p["sequence_id"]].append(p)
    full = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in parts] == np.cumsum([0] + [p["length"] for p in parts])[:-1].tolist()
        size = sum(p["length"] for p in parts)
        assert size <= 256 and size & (size - 1) == 0
        if size == 256:
            full.append(Counter())
            for p in parts:
                full[-1][sources[p["doc_id"]]] += p["length"]
    got = defaultdict(dict)
    for p in pieces:
        if p["doc_id"] != rows[0][0]:
            got[p["doc_id"]][p["start"]] = bytes(p["ids"])
    assert {i: b"".join(x[k] for k in sorted(x)) for i, x in got.items()} == {
        r[0]: ids_of(tokenizer, r[1], 2) for r in rows[1:-1]
    }
    # Every full sequence has the sources in the same proportions.
    for source in full[0]:
        assert max(c[source] for c in full) - min(c[source] for c in full) <= 3
    assert pack_documents(spark.createDataFrame([], SCHEMA), path, 2).collect() == []


def test_queues_carry_what_they_have_earned():
    tokens = np.array([1, 3000, 0, 70_123])
    given = np.array(list(fill_sequences(tokens, np.array([0.5, 0.2, 0, 0.9]), 1024)))
    assert given.sum(axis=0).tolist() == tokens.tolist()
    assert set(given.sum(axis=1)) <= {1 << i for i in range(11)}
    assert np.abs(given[:60, 1] - 1024 * 3000 / tokens.sum()).max() < 2
