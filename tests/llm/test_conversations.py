"""Conversation repair against a search through all edits, and on small made-up conversations."""

import heapq
import random
import re
from hashlib import sha256

from terrabrick.llm.conversations import (FAULTS, ROLES, Costs, cheapest_edits, conversation_hashes,
                                          repair_conversations)

IN_ORDER, BEGUN = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def letter(role: str, fault: str = "") -> str:
    return chr(ord("A") + ROLES.index(role) * 4 + FAULTS.index(fault))


def searched(turns: list[tuple[str, str]], costs: Costs) -> tuple[int, str]:
    """The least cost and then the first names among all ways to edit, by trying them in that order."""
    seen, heap = set(), [(0, "", 0, "")]
    while True:
        cost, names, i, made = heapq.heappop(heap)
        if i == len(turns) and IN_ORDER.fullmatch(made):
            return cost, names
        if (i, made) in seen or len(made) > len(turns) + 4:
            continue
        seen.add((i, made))
        tried = [(costs.insert, "I", i, r) for r in "ua"]
        if i < len(turns):
            role, fault = turns[i]
            tried.append((costs.delete, "D", i + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = costs.truncated * (fault == "truncated")
                tried += [(extra, "K", i + 1, role), *[(extra + costs.rerole, "R", i + 1, r) for r in "ua"]]
        for c, name, at, role in tried:
            if BEGUN.fullmatch(made + role):
                heapq.heappush(heap, (cost + c, names + name, at, made + role))


def test_edits_equal_a_search_through_all():
    r = random.Random(5)
    for k in range(1500):
        costs = Costs() if k % 2 else Costs(*[r.randint(1, 6) for _ in range(4)])
        turns = [(r.choice("suauaua?"), r.choice(("", "", "", *FAULTS))) for _ in range(r.randint(0, 7))]
        cost, moves = cheapest_edits("".join(letter(*t) for t in turns), costs)
        assert (cost, "".join(moves).translate(str.maketrans("uaUA", "RRII"))) == searched(turns, costs)


def test_repairs_small_conversations(spark):
    # Made-up turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
            (2, None, "user", "Hm?"), (2, 4, "user", "Hm?"), (2, 4, "user", "\t "), (2, 7, "user", "No."),
            (3, 0, None, None), (4, 0, "tool", "Ready."), (4, 1, "assistant", "cut off"), (4, 1, "assistant", "Ok."),
            (None, 0, "user", "Lost.")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, at string")
    found = repair_conversations(turns)
    report = {r.conv_id: tuple(r)[1:] for r in found.report.collect()}
    assert report == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 3, 5, "KDDR"), 3: (0, 1, 0, 0, 0, 2, "D"),
                      4: (0, 0, 0, 1, 2, 3, "RKD")}
    texts = {}
    for r in sorted(found.turns.collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert texts == {1: ["system:Be kind.", "user:Why?", "assistant:So."], 2: ["user:Hm?", "assistant:No."],
                     4: ["user:Ready.", "assistant:Ok."]}
    assert {r.conv_id: r.sha256 for r in conversation_hashes(found.turns).collect()} == {
        k: sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}


def test_inserts_turns_when_that_is_cheapest(spark):
    turns = spark.createDataFrame([("a", 0, "user", "One."), ("a", 1, "user", "Two.")],
                                  "conv_id string, turn long, role string, text string")
    found = repair_conversations(turns, Costs(rerole=9, delete=9, insert=1))
    assert [r.audit for r in found.report.collect()] == ["KIKI"]
    assert [(r.role, r.text) for r in found.turns.orderBy("place").collect()] == [
        ("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "")]


def test_long_conversation_spans_runs(spark):
    n = 20_000
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                      "if(id % 100 = 99, 'Same.', concat('Turn ', id, '.')) AS text")
    found = repair_conversations(turns)
    row = found.report.first()
    assert (row.gaps, row.duplicate, row.illegal, len(row.audit)) == (0, n // 100 - 1, 0, n)
    assert set(row.audit[199::100]) == {"D"} and row.cost == 2 * row.audit.count("D") + row.audit.count("R")
    assert found.turns.count() == row.audit.count("K") + row.audit.count("R")


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = repair_conversations(turns)
    assert found.report.count() == found.turns.count() == conversation_hashes(found.turns).count() == 0
