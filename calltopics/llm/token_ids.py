"""Token ids of texts, with a memory for words."""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from calltopics.llm.worker import kept_in_worker

# Tokenizers with these rules drop white space and never join words across it,
# so the ids of a text are those of its words, one after the other.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
# Letters of which each is one code point in both cases, then ASCII punctuation
# other than the apostrophe and the signs that enclose special tokens.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-þ]+)([!-&(-/:;=?@^_`{}~]*)")
# White space where words are split, but not to the tokenizer.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# Bytes of text whose words are looked up together.
_CHUNK = 4 << 20
# Words remembered, and those of one chunk more; some 150 MB.
_MOST_WORDS = 600_000
_TOKEN_ID = attrgetter("id")


def _splits_into_words(rules: dict) -> bool:
    before = (rules.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    return (
        (rules.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and before[0].get("pattern") == {"Regex": _WORDWISE_SPLIT}
        and [x.get("type") for x in before] == ["Split", "ByteLevel"]
    )


def _letter_symbols() -> str:
    """The byte-level symbol of each byte that occurs in plain words."""
    level, symbols = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), [chr(i) for i in range(256)]
    for letter in map(chr, range(0xC0, 0x100)):
        for byte, symbol in zip(letter.encode(), level.pre_tokenize_str(letter)[0][0]):
            symbols[byte] = symbol
    return "".join(symbols)


def _word_model(tokenizer: Tokenizer, rules: dict) -> models.Model:
    """The tokenizer's model without its own memory, which only costs time where each word is asked for once."""
    if rules["type"] != "BPE":
        return tokenizer.model
    options = {k: v for k, v in rules.items() if k not in ("type", "merges") and v is not None}
    return models.BPE(merges=[tuple(pair) for pair in rules["merges"]], cache_capacity=0, **options)


class _Words(dict):
    """Ids by word, as little-endian bytes; a missing word is encoded.

    When half the memory is full, its words become the older half, and those
    that still occur move back from there. So frequent words are never lost.
    """

    def __init__(self, tokenizer: Tokenizer, model: models.Model):
        self._tokenizer, self._model, self._symbols, self._older = tokenizer, model, _letter_symbols(), {}

    def _part(self, text: str) -> bytes:
        symbols = text if text.isascii() else codecs.charmap_decode(text.encode(), "strict", self._symbols)[0]
        tokens = self._model.tokenize(symbols)
        return struct.pack(f"<{len(tokens)}I", *map(_TOKEN_ID, tokens))

    def __missing__(self, word: str) -> bytes:
        ids = self._older.pop(word, None)
        if ids is None:
            plain = _PLAIN.fullmatch(word)
            if plain:
                letters, signs = plain[1].lower(), plain[2]
                # Lower-case letters are a word of their own, remembered once for all its forms.
                ids = self._part(letters) if letters == word else self[letters]
                if signs:
                    ids += self[signs]
            else:
                ids = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def trim(self) -> None:
        if len(self) > _MOST_WORDS // 2:
            self._older = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts exactly as the tokenizer in ``path`` does, without special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self._tokenizer.to_str())
        self._words = _Words(self._tokenizer, _word_model(self._tokenizer, rules["model"])) if _splits_into_words(rules) else None

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; NULL has none."""
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` returns for each text, with each distinct word of a few megabytes looked up once."""
        size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(size // _CHUNK, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            part = texts.slice(start, end - start).fill_null("")
            if self._words is None:
                yield from map(self._whole, part.to_pylist())
                continue
            self._words.trim()
            apart = pc.match_substring_regex(part, f"[{_SEPARATORS}]")
            words = pc.utf8_split_whitespace(pc.if_else(apart, "", part))
            coded = words.values.dictionary_encode()
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            known = pa.array(list(map(self._words.__getitem__, distinct)), pa.binary())
            ids = pc.binary_join(pa.ListArray.from_arrays(words.offsets, known.take(coded.indices)), b"")
            for i, is_apart in enumerate(apart.to_numpy(zero_copy_only=False).tolist()):
                yield self._whole(part[i].as_py()) if is_apart else ids[i].as_py()

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, shared by the tasks that run in it."""
    return kept_in_worker(("text_encoder", path), lambda: TextEncoder(path))
