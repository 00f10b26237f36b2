"""Repairs the turn structure of conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Turns can be kept, given another role, deleted or
inserted. The cheapest edits are found by parsing: the grammar has a symbol
``(p, q)`` for what leads from state p of a conversation to state q, and rules
``(p, q) -> (p, r) (r, q)`` only. A cell holds, for each symbol, the least cost
and the edits of a span of turns, with insertions at both of its ends closed in.

Cells are combined bottom-up by span length. As every symbol splits at any turn,
one split of a span gives its whole cell, so long conversations take a time in
proportion to their turns, and only their edits are held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from calltopics.llm.worker import kept_in_worker
from calltopics.shipping import ship_package

_SPACES = " \t\n\x0b\f\r"
# States: nothing yet, after the system turn, after a user turn, after a pair.
_STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_COMPLETE = (0, 3)
# The role of a turn that is inserted or given a new role in each state.
_NEXT_ROLE = ["user", "user", "assistant", "user"]
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
_COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
_CUT_OFF_COST = 3
# Spans of up to this many turns are remembered, as most conversations are alike.
_SHORT = 8
_MOST_SPANS = 50_000

Cell = dict[tuple[int, int], tuple[int, str]]


def _combine(left: Cell, right: Cell) -> Cell:
    """Applies the rules to two neighbouring spans; of equal costs, the smaller edits win."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (start, q), (more, further) in right.items():
            if start == r:
                found = cost + more, edits + further
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """Symbols without any turn: only insertions, or nothing."""
    single: Cell = {(p, p): (0, "") for p in range(4)}
    single |= {(p, q): (_COST[INSERT], INSERT) for (p, role), q in _STEPS.items() if role in "ua"}
    return _combine(single, _combine(single, single))


def _turn(code: str) -> Cell:
    """The cell of one turn: 'x' must go; else its role's initial, upper case if the text is cut off."""
    cell: Cell = {(p, p): (_COST[DELETE], DELETE) for p in range(4)}
    if code != "x":
        extra = _CUT_OFF_COST if code.isupper() else 0
        for (p, role), q in _STEPS.items():
            if role == code.lower():
                cell[p, q] = extra + _COST[KEEP], KEEP
            elif role in "ua":
                cell[p, q] = extra + _COST[REROLE], REROLE
    return _combine(_insertions(), _combine(cell, _insertions()))


def _short_span(codes: str, known: dict[str, Cell]) -> Cell:
    if codes not in known:
        half = len(codes) // 2
        known[codes] = _combine(_short_span(codes[:half], known), _short_span(codes[half:], known)) if half else _turn(codes)
    return known[codes]


def cheapest_edits(codes: str) -> tuple[int, str]:
    """The least cost of repairing turns, and the edits in order; of several, the smallest by ASCII."""
    known = kept_in_worker(("short_spans",), dict)
    if len(known) > _MOST_SPANS:
        known.clear()
    spans = [_short_span(codes[i : i + _SHORT], known) for i in range(0, len(codes), _SHORT)] or [_insertions()]
    while len(spans) > 1:
        pairs = [_combine(*spans[i : i + 2]) for i in range(0, len(spans) - 1, 2)]
        spans = pairs + spans[2 * len(pairs) :]
    return min(spans[0][0, q] for q in _COMPLETE if (0, q) in spans[0])


def _ordered(turns: DataFrame, names: tuple[str, str, str, str]) -> DataFrame:
    """The turns of each conversation together and in order, each conversation twice.

    The first time (``again`` is 0) rows have no text, so that the edits are known
    when the texts come.
    """
    conv, turn, role, text = (F.col(n) for n in names)
    blank = F.lit(" ")
    rows = turns.select(
        conv.alias("conv"), turn.alias("turn"), F.coalesce(role, blank).alias("role"), F.coalesce(text, blank).alias("text")
    ).repartition("conv")
    seen = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(_SPACES)), F.lit(1))
    fault = F.when(end == "", "blank").when(seen, "duplicate").when(~end.isin(".", "!", "?"), "truncated").otherwise("")
    place = F.row_number().over(Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    passes = F.array(
        F.struct(F.lit(0).alias("again"), F.lit(None).cast("string").alias("text")), F.struct(F.lit(1).alias("again"), "text")
    )
    placed = rows.withColumn("fault", fault).withColumn("place", place)
    return placed.select("conv", "turn", "role", "fault", "place", F.inline(passes)).sortWithinPartitions("conv", "again", "place")


class _Repair:
    """Edits and faults of one conversation, from its rows in order."""

    def __init__(self, rows: Iterator[tuple]):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
        self.illegal, codes, before, numbers, distinct = 0, [], None, [], 0
        for _, turn, role, fault, *_ in rows:
            self.faults[fault] += 1
            initial = role[:1]
            self.illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            code = initial if initial and initial in "sua" else "o"
            codes.append("x" if fault in ("blank", "duplicate") else code.upper() if fault else code)
            if turn is not None and turn not in numbers[-1:]:
                numbers, distinct = [*numbers[:1], turn], distinct + 1
        self.gaps = numbers[-1] - numbers[0] + 1 - distinct if numbers else 0
        self.cost, self.edits = cheapest_edits("".join(codes))

    def turns(self, rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        """Role and text of the repaired turns."""
        state = 0
        for edit in self.edits:
            role, text = _NEXT_ROLE[state], ""
            if edit != INSERT:
                _, _, old_role, *_, text = next(rows)
                role = old_role if edit == KEEP else role
            if edit != DELETE:
                state = _STEPS[state, role[0]]
                yield role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, _Repair, Iterator[tuple[str, str]]]]:
    """Each conversation's id, its repair and its repaired turns, which must be read before going on."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    groups = groupby(rows, key=lambda r: (r[0], r[5]))
    for (conv, _), first in groups:
        repair = _Repair(first)
        _, again = next(groups)
        yield conv, repair, repair.turns(again)


_NAMES = ("conv_id", "turn", "role", "text")
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_ROWS_AT_ONCE = 1_000


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repair_conversations(turns: DataFrame, names: tuple[str, str, str, str] = _NAMES) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``names`` are the columns of the conversation's id, the turn's number, its role
    and its text. Turns are ordered by number (NULL first), then role and text. A
    NULL role or text is one space; a NULL id is a conversation of its own.

    Each turn has one fault at most: it is ``blank``; a ``duplicate``, as role and
    text occurred before; or ``truncated``, as it ends in none of ``.!?``. Blank and
    duplicate turns must be deleted, and keeping a truncated one costs 3.

    Returns for each conversation: its id; ``gaps``, missing numbers between the
    first and the last turn; how many turns have each fault; ``illegal``, neighbours
    whose roles don't follow each other; ``cost``; ``audit``, the initials of the
    edits Keep, Rerole, Delete and Insert in order; and ``repaired_sha256``, the
    SHA-256 of the repaired turns written as lines ``role:text``. One task reads a
    conversation from start to end, without keeping its texts.
    """
    ship_package()
    id_type = turns.schema[names[0]].dataType
    texts = [T.StructField(c, T.StringType()) for c in ("audit", "repaired_sha256")]
    schema = T.StructType([T.StructField(names[0], id_type), *[T.StructField(c, T.LongType()) for c in _COUNTS], *texts])
    arrow = to_arrow_schema(schema)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, repair, repaired in _conversations(batches):
            digest = hashlib.sha256()
            for i, (role, text) in enumerate(repaired):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            faults = [repair.faults[c] for c in _COUNTS[1:4]]
            yield conv, repair.gaps, *faults, repair.illegal, repair.cost, repair.edits, digest.hexdigest()

    return _ordered(turns, names).mapInArrow(lambda batches: _batches(report(batches), arrow), schema)


def repaired_turns(turns: DataFrame, names: tuple[str, str, str, str] = _NAMES) -> DataFrame:
    """The turns of all repaired conversations, numbered from 0.

    Columns have the ``names`` given. Inserted turns have an empty text. A
    conversation of which nothing is left has no rows. See ``repair_conversations``.
    """
    ship_package()
    types = [turns.schema[names[0]].dataType, T.LongType(), T.StringType(), T.StringType()]
    schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    arrow = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv, _, repaired in _conversations(batches):
            for i, (role, text) in enumerate(repaired):
                yield conv, i, role, text

    return _ordered(turns, names).mapInArrow(lambda batches: _batches(rows(batches), arrow), schema)
