import hashlib
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from calltopics.llm.conversation_repair import cheapest_edits, repair_conversations, repaired_turns

COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def every_repair(codes):
    """All ways to edit the turns, with up to two insertions at each place."""
    inserted = [[("I", r) for r in roles] for n in range(3) for roles in product("ua", repeat=n)]
    choices = [inserted]
    for code in codes:
        edits = [[("D", "")]]
        if code != "x":
            edits += [[("K", code.lower())], [("R", "u")], [("R", "a")]]
        choices += [edits, inserted]
    for parts in product(*choices):
        edits = [e for part in parts for e in part]
        if re.fullmatch("(s?(ua)+)?", "".join(role for _, role in edits)):
            kept = iter("".join(e for e, _ in edits if e != "I"))
            cut_off = sum(3 for code, edit in zip(codes, kept) if code.isupper() and edit != "D")
            yield sum(COST[e] for e, _ in edits) + cut_off, "".join(e for e, _ in edits)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_parsing_finds_the_cheapest_of_all_repairs(length):
    codes = ["".join(c) for c in product("suaxUAo", repeat=length)]
    for code in random.Random(length).sample(codes, min(len(codes), 60)):
        assert cheapest_edits(code) == min(every_repair(code)), code


def forward(codes):
    """The same costs and edits, found from the first turn to the last."""
    steps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

    def insert(best):
        for _ in range(3):
            for (p, role), q in steps.items():
                if role != "s" and p in best:
                    best[q] = min(best.get(q, (1 << 60, "")), (best[p][0] + 3, best[p][1] + "I"))
        return best

    best = insert({0: (0, "")})
    for code in codes:
        found = {p: (c + 4, e + "D") for p, (c, e) in best.items()}
        for (p, role), q in steps.items() if code != "x" else ():
            if p in best and (role == code.lower() or role != "s"):
                cost, edit = (0, "K") if role == code.lower() else (3, "R")
                new = best[p][0] + cost + 3 * code.isupper(), best[p][1] + edit
                found[q] = min(found.get(q, (1 << 60, "")), new)
        best = insert(found)
    return min(best[q] for q in (0, 3) if q in best)


def test_long_conversations():
    rng = random.Random(4)
    for n in [7, 8, 9, 16, 17, 100, 1001]:
        codes = "".join(rng.choice("suaxSUAo") for _ in range(n))
        assert cheapest_edits(codes) == forward(codes)


# Chat turns made up for this test.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"),
    (2, 5, "system", "Be kind."), (2, 7, "user", "Why"), (2, 7, "user", "Why"), (2, 9, "assistant", "So.\n"),
    (3, None, None, None), (3, 2, "assistant", " \t"),
    (None, 1, "user", "No id?"), (4, 1, "tool", "Ran."), (4, None, "user", "First?"), (4, 1, "tool", None),
]


def lines_hash(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id int, turn int, role string, text string, place int").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", lines_hash("user:Hello.", "assistant:Good day!")),
        2: (2, 0, 1, 1, 1, 7, "KKDK", lines_hash("system:Be kind.", "user:Why", "assistant:So.\n")),
        3: (0, 2, 0, 0, 1, 8, "DD", lines_hash()),
        None: (0, 0, 0, 0, 0, 3, "KI", lines_hash("user:No id?", "assistant:")),
        4: (0, 1, 0, 0, 2, 7, "KDR", lines_hash("user:First?", "assistant:Ran.")),
    }
    lines = defaultdict(list)
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r["turn"]):
        assert r["turn"] == len(lines[r["conv_id"]])
        lines[r["conv_id"]].append(f"{r['role']}:{r['text']}")
    assert {c: lines_hash(*lines[c]) for c in got} == {c: r[-1] for c, r in got.items()}


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert repair_conversations(none).collect() == repaired_turns(none).collect() == []
