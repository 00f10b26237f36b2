"""Toxic passages and document scores from a linear-chain random field.

Each word is toxic or clean. Its evidence is the sum of learned weights for the
word and for its beginnings, so inflected forms of an insult count too. A
transition weight ties neighbours together. Forward-backward passes give the
probability that a word is toxic, given the whole text.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.llm.worker import kept_in_worker
from calltopics.shipping import ship_package

_BITS = 18
_BEGINNINGS = (3, 4, 5, 6)
# The slot, always of weight 0, for features that a short word does not have.
_NONE = 1 << _BITS
_WORD = re.compile(r"\S+")
_MARKS = " .,;:!?\"'()[]{}*#$%&|<>-_/\\…«»“”„‘’¿¡"
_MOST_WORDS = 1_500_000


def word_features(word: str) -> list[int]:
    """Slots of the weights that apply to ``word``; slot 0 always does."""
    word = word.lower().strip(_MARKS)
    parts = [f"{word}$"] + [word[:n] for n in _BEGINNINGS if len(word) >= n]
    return [0] + [zlib.crc32(p.encode("utf-8", "replace")) % ((1 << _BITS) - 1) + 1 for p in parts]


@dataclass(frozen=True)
class SpanModel:
    weights: np.ndarray
    # Log weights of going from clean (0) or toxic (1) to clean or toxic.
    steps: np.ndarray
    # Log odds of a document: intercept, and slope on the log odds of its words.
    level: tuple[float, float]


def _passes(odds: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds that each word is toxic, for many texts at once."""
    (cc, ct), (tc, tt) = np.exp(steps)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    longest = int(sizes[0]) if len(sizes) else 0
    # At step t only texts with more than t words are left, in front.
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(longest), side="right")
    before = None
    for t in range(longest):
        at = starts[: active[t]] + t
        if t:
            r = before[: active[t]]
            before = odds[at] * (r * tt + ct) / (r * tc + cc)
        else:
            before = odds[at]
        forward[at] = before
    ends = starts + sizes - 1
    after = None
    for t in range(1, longest):
        at = ends[: active[t]] - t
        b = odds[at + 1] * (after[: active[t]] if after is not None else 1.0)
        after = (b * tt + tc) / (b * ct + cc)
        backward[at] = after
    return forward, backward


def _clipped_odds(evidence: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(evidence, -30, 30))


def _marking_words(texts: Sequence[np.ndarray], toxic: Sequence[int], features: np.ndarray) -> np.ndarray:
    """For each word, whether it marks toxic texts.

    It does if one of its features is found in toxic texts so much more often
    than in others that chance does not explain it, with as many features as
    there are.
    """
    counts = np.zeros((2, (1 << _BITS) + 1))
    for words, label in zip(texts, toxic):
        counts[int(label), np.unique(features[np.unique(words)])] += 1
    outside, inside = counts
    share, found = sum(toxic) / max(1, len(toxic)), inside + outside
    rate = np.clip(inside / np.maximum(found, 1), 1e-12, 1 - 1e-12)
    gain = inside * np.log(rate / share) + outside * np.log((1 - rate) / (1 - share))
    marks = (rate > max(0.8, share)) & (gain > math.log(np.count_nonzero(found) + 1) + 1)
    marks[[0, _NONE]] = False
    return marks[features].any(axis=1)


def _document_evidence(p: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Log odds of each text's most toxic word; many doubtful words don't add up."""
    best = np.full(len(lengths), 1e-9)
    filled = np.flatnonzero(lengths)
    if len(filled):
        best[filled] = np.maximum.reduceat(p, (np.cumsum(lengths) - lengths)[filled])
    best = np.clip(best, 1e-9, 1 - 1e-9)
    return np.log(best / (1 - best))


def fit_spans(texts: Sequence[str | None], toxic: Sequence[int], rounds: int = 40, decay: float = 1e-5, clean_share: float = 1.0) -> SpanModel:
    """Learn from labelled texts: first which of their words are toxic, then the field.

    All texts teach the words and the final scale. The field learns from all toxic
    texts and ``clean_share`` times as many clean ones, at least 20, chosen by a
    hash of the text, so that their order does not matter.
    """
    # Texts are kept as numbers of words, which take little of the driver's memory.
    place: dict[str, int] = {}
    cut = [np.array([place.setdefault(w, len(place)) for w in (t or "").split()], np.int64) for t in texts]
    features = np.full((len(place), len(_BEGINNINGS) + 2), _NONE, np.int32)
    for i, word in enumerate(place):
        slots = word_features(word)
        features[i, : len(slots)] = slots
    weights, steps = np.zeros((1 << _BITS) + 1), np.array([[0.0, -3.0], [-1.0, 0.0]])
    weights[0] = -6.0
    one_kind = not 0 < sum(toxic) < len(toxic)
    marked = np.zeros(len(place), bool) if one_kind else _marking_words(cut, toxic, features)
    if not marked.any():
        return SpanModel(weights, steps, (-2.0, 0.0))
    clean = sorted((i for i, label in enumerate(toxic) if not label), key=lambda i: (zlib.crc32((texts[i] or "").encode()), i))
    chosen = [i for i, label in enumerate(toxic) if label] + clean[: max(20, round(clean_share * sum(toxic)))]
    words = np.concatenate([cut[i] for i in chosen])
    lengths = np.array([len(cut[i]) for i in chosen])
    y = (marked[words] & np.repeat([bool(toxic[i]) for i in chosen], lengths)).astype(float)
    last = np.zeros(len(words), bool)
    last[np.cumsum(lengths[lengths > 0]) - 1] = True
    pairs = np.flatnonzero(~last)
    pairs = pairs[pairs + 1 < len(words)]
    seen_steps = np.array([[((1 - y[pairs]) * (1 - y[pairs + 1])).sum(), ((1 - y[pairs]) * y[pairs + 1]).sum()], [(y[pairs] * (1 - y[pairs + 1])).sum(), (y[pairs] * y[pairs + 1]).sum()]])
    moved = [np.full_like(weights, 1e-8), np.full_like(steps, 1e-8)]
    for _ in range(rounds):
        odds = _clipped_odds(weights[features].sum(axis=1)[words])
        forward, backward = _passes(odds, lengths, steps)
        p = forward * backward / (1 + forward * backward)
        missing = np.repeat(np.bincount(words, y - p, len(features)), features.shape[1])
        slope = np.bincount(features.reshape(-1), missing, len(weights)) - decay * len(words) * weights
        slope[_NONE] = 0
        r, b = forward[pairs], odds[pairs + 1] * backward[pairs + 1]
        joint = np.array([np.ones_like(r), b, r, r * b]) * np.exp(steps).reshape(-1, 1)
        step_slope = seen_steps - (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
        for value, s, total in ((weights, slope, moved[0]), (steps, step_slope, moved[1])):
            total += s * s
            value += 0.5 * s / np.sqrt(total)
    model = SpanModel(weights, steps, (0.0, 1.0))
    # Scale the evidence of a text to its label, over all given texts.
    words, lengths = np.concatenate(cut), np.array([len(c) for c in cut])
    forward, backward = _passes(_clipped_odds(weights[features].sum(axis=1)[words]), lengths, steps)
    x = np.clip(_document_evidence(forward * backward / (1 + forward * backward), lengths), -20, 20)
    level, label = np.array([0.0, 0.5]), np.array(toxic, float)
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ level))
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        change = np.linalg.solve(curve, design.T @ (label - p) - level)
        level = level + change / max(1.0, np.abs(change).max())
    return SpanModel(model.weights, steps, (float(level[0]), float(max(0.0, level[1]))))


class _Evidence(dict):
    """The evidence of each word, computed at its first use."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights

    def __missing__(self, word: str) -> float:
        value = self[word] = float(self._weights[word_features(word)].sum())
        return value


def sample_labelled(
    docs: DataFrame, labels: DataFrame, most: int = 6_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> tuple[list, list]:
    """Texts and labels of at most ``most`` labelled documents, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = known.distinct().orderBy(F.xxhash64("id"), "id", "toxic").limit(most)
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("id")).select("id", F.col(text_col).alias("text"), "toxic")
    found = sorted(rows.collect(), key=lambda r: (r["id"], r["toxic"], r["text"] or ""))
    return [r["text"] for r in found], [r["toxic"] for r in found]


def tag_toxic(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score``, ``n_toxic_words`` and ``spans`` for each row of ``docs``.

    ``score`` is the probability that the text is toxic. ``spans`` holds the
    character offsets (from, to) of passages whose words are toxic with a
    probability of at least one half.

    * NULL and empty texts have no words and get the lowest score.
    * Only the text is read; other columns are ignored. Every row gives one row.
    """
    ship_package()
    shared, version = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        evidence = kept_in_worker(("toxic_evidence", version), lambda: _Evidence(model.weights))
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column("text")]
            if len(evidence) > _MOST_WORDS:
                evidence.clear()
            parts = [np.fromiter(map(evidence.__getitem__, t.split()), np.float64) for t in texts]
            lengths = np.array([len(p) for p in parts])
            forward, backward = _passes(_clipped_odds(np.concatenate(parts)), lengths, model.steps)
            p = forward * backward / (1 + forward * backward)
            x = np.clip(_document_evidence(p, lengths), -20, 20)
            score = 1 / (1 + np.exp(-(model.level[0] + model.level[1] * x)))
            ends = np.cumsum(lengths)
            toxic = np.concatenate([[0], np.cumsum(p >= 0.5)])
            counts = toxic[ends] - toxic[ends - lengths]
            spans = [_spans(texts[i], p[ends[i] - lengths[i] : ends[i]] >= 0.5) if counts[i] else [] for i in range(len(texts))]
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(score, pa.float64()),
                    pa.array(counts, pa.int64()),
                    pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                ],
                names=["doc_id", "score", "n_toxic_words", "spans"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tag, f"doc_id {id_type}, score double, n_toxic_words bigint, spans array<array<bigint>>")


def _spans(text: str, toxic: np.ndarray) -> list[list[int]]:
    found: list[list[int]] = []
    before = False
    for word, marked in zip(_WORD.finditer(text), toxic):
        if marked and before:
            found[-1][1] = word.end()
        elif marked:
            found.append([word.start(), word.end()])
        before = marked
    return found
