"""Repair the structure of conversations with the cheapest edits.

A conversation is in order if it is empty, or an optional system turn and
then pairs of a user's and an assistant's turn.  A turn may be kept, given
another role, deleted or preceded by a new empty turn, each at its cost;
blank and repeated turns must go, and keeping a truncated one costs extra.

The cheapest edits follow from a table of what is still to pay at each turn
for each role before it, filled from the last turn to the first.  Only every
root-of-n-th row of the table is stored.  Walking forward, a block of rows is
computed again from the next stored one, and the first of the equally cheap
edits is taken.  Memory so grows with the square root of a conversation.

Turns are put in order by a range sort that spreads a long conversation over
many tasks.  What the search needs of a turn is one letter; texts are only
joined to the turns that stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import materialize

WHITE_SPACE = " \t\n\v\f\r"
# A turn's letter tells the first letter of its role and its fault, by their places here.
ROLES = "sua?"
FAULTS = ("", "blank", "duplicate", "truncated")
FIRST_LETTER = ord("A")
# Bits of a turn's number within a run of turns that are stored together.
RUN_BITS = 12

# What was kept last: nothing, a system turn, a user's or an assistant's; and whether a conversation may end there.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = (True, False, False, True)
# Who speaks next.
NEXT = (USER, USER, ASSISTANT, USER)


@dataclass(frozen=True)
class Costs:
    """What each edit costs; ``truncated`` is paid for each truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@lru_cache(maxsize=None)
def _edits(letter: str, costs: Costs) -> tuple[tuple[tuple[str, int, int], ...], ...]:
    """For each state the edits of a turn, in the order of their names: move, cost, next state.

    A move is D for delete, K for keep, and u or a for a turn that gets the role of a user or an assistant.
    """
    role, fault = ROLES[(ord(letter) - FIRST_LETTER) // 4], FAULTS[(ord(letter) - FIRST_LETTER) % 4]
    extra = costs.truncated if fault == "truncated" else 0
    found = []
    for state in range(4):
        edits = [("D", costs.delete, state)]
        if fault not in ("blank", "duplicate"):
            to = NEXT[state]
            if role == " sua"[to]:
                edits.append(("K", extra, to))
            elif role == "s" and state == START:
                edits.append(("K", extra, SYSTEM))
            edits.append((" sua"[to], costs.rerole + extra, to))
        found.append(tuple(edits))
    return tuple(found)


def _with_inserts(to_pay: list[float], costs: Costs) -> tuple[float, ...]:
    """What is to pay for each state if new turns may come first."""
    for _ in range(3):
        to_pay = [min(p, costs.insert + to_pay[NEXT[s]]) for s, p in enumerate(to_pay)]
    return tuple(to_pay)


@lru_cache(maxsize=100_000)
def _step(letter: str, after: tuple[float, ...], costs: Costs) -> tuple[int, tuple[float, ...], tuple[tuple[str, int], ...]]:
    """A table row for a turn from the one after it: the least entry, all of them above it, and each state's way on.

    A way on is the moves at this turn, equally cheap ones by the order of their names, and the next state.
    """
    edits = _edits(letter, costs)
    row = _with_inserts([min(c + after[to] for _, c, to in found) for found in edits], costs)
    ways = []
    for state in range(4):
        made = ""
        while True:
            move, to = next(((m, to) for m, c, to in edits[state] if c + after[to] == row[state]), ("", state))
            if move == "D" or row[state] != costs.insert + row[NEXT[state]]:
                break
            state = NEXT[state]
            made += " sua"[state].upper()
        ways.append((made + move, to))
    least = min(row)
    return least, tuple(p - least for p in row), tuple(ways)


def cheapest_edits(turns: str, costs: Costs = Costs()) -> tuple[int, list[str]]:
    """The least cost and the moves at each turn: new turns before it (U, A), then the move itself.

    New turns at the end are a further entry.  ``turns`` has a letter for each turn.
    """
    n, block = len(turns), isqrt(len(turns)) + 1
    row = _with_inserts([0 if ok else float("inf") for ok in MAY_END], costs)
    stored, total = {n: row}, 0
    for i in range(n - 1, -1, -1):
        least, row, _ = _step(turns[i], row, costs)
        total += least
        if i % block == 0:
            stored[i] = row
    total, state, moves = total + row[START], START, []
    for first in range(0, n, block):
        last = min(first + block, n)
        row, ways = stored[last], []
        for i in range(last - 1, first - 1, -1):
            _, row, found = _step(turns[i], row, costs)
            ways.append(found)
        for found in reversed(ways):
            made, state = found[state]
            moves.append(made)
    made = ""
    while not MAY_END[state]:
        state = NEXT[state]
        made += " sua"[state].upper()
    return int(total), moves + [made]


_FOUND = ("blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "moves array<array<string>>")
# Pairs of neighbours that are in order.
IN_ORDER = {"su", "ua", "au"}
AS_NAMES = str.maketrans("uaUA", "RRII")


def _examined(runs: list[str], costs: Costs) -> dict:
    """Faults, cheapest edits and their cost of the turns in ``runs``, and the moves at each turn of each run."""
    turns = "".join(runs)
    cost, moves = cheapest_edits(turns, costs)
    end = moves.pop()
    moves[-1] += end
    speakers = [ROLES[(ord(t) - FIRST_LETTER) // 4] for t in turns]
    faults = [(ord(t) - FIRST_LETTER) % 4 for t in turns]
    cuts = [0]
    for run in runs:
        cuts.append(cuts[-1] + len(run))
    return {**{name: faults.count(k) for k, name in enumerate(FAULTS) if name},
            "illegal": sum(a + b not in IN_ORDER for a, b in pairwise(speakers)), "cost": cost,
            "audit": "".join(moves).translate(AS_NAMES), "moves": [moves[a:b] for a, b in pairwise(cuts)]}


def _said(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and ``said``, the same for equal roles and texts."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("said"))


def _runs(said: DataFrame) -> DataFrame:
    """Turns in order, up to 4,096 of a conversation in a row: conv_id, run, and an array of at, letter, turn and said."""
    end, first = F.rtrim("text", F.lit(WHITE_SPACE)), F.substring("role", 1, 1)
    facts = said.select("conv_id", "turn", "role", "said", (end == "").alias("blank"),
                        (~F.right(end, F.lit(1)).isin(*".!?")).alias("truncated"),
                        F.when(first.isin(*ROLES[:3]), F.instr(F.lit(ROLES), first) - 1).otherwise(3).alias("speaker"),
                        # Parts a large group of copies, whose order does not matter.
                        F.monotonically_increasing_id().alias("copy"))
    order = ["conv_id", "turn", "role", "said", "copy"]
    placed = materialize(facts.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select("conv_id", "turn", "said", "blank", "truncated", "speaker",
                                 F.monotonically_increasing_id().alias("at")))
    firsts = placed.groupBy("conv_id", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), 1).when(F.col("first").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    return (placed.join(firsts, "at", "left")
            .withColumn("letter", F.char(F.col("speaker") * len(FAULTS) + fault + FIRST_LETTER))
            .groupBy("conv_id", F.shiftright("at", RUN_BITS).alias("run"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "letter", "turn", "said"))).alias("found")))


@dataclass
class Repaired:
    """``report`` has a row for each conversation, ``turns`` those of the repaired ones in the order of ``place``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> Repaired:
    """Find the cheapest edits that put each conversation in order, and apply them.

    ``turns`` has conv_id, turn, role and text.  The turns of a conversation
    are taken by turn, nulls first, then by role and text.  A null role or
    text counts as one space; rows without conv_id are left out.  Repeated
    rows are duplicates of each other.

    The report has conv_id, gaps (missing numbers between the least and the
    greatest turn), blank, duplicate and truncated (turns by their first
    fault), illegal (neighbours that are out of order), cost and audit, the
    first letters of the edits.  Of equally cheap edits the first in
    alphabetical order are made.  The repaired turns have conv_id, place,
    role and text.
    """
    said = _said(turns)
    runs = materialize(_runs(said))

    @F.pandas_udf(_FOUND)
    def examined(letters: pd.Series) -> pd.DataFrame:
        found = [_examined(list(runs), costs) for runs in letters]
        return pd.DataFrame(found, columns=[f.split()[0] for f in _FOUND.split(", ")])

    numbers = runs.select("conv_id", F.explode("found.turn").alias("turn")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"))
    letters = F.struct("run", F.array_join("found.letter", "").alias("letters"))
    found = materialize(runs.groupBy("conv_id").agg(F.sort_array(F.collect_list(letters)).alias("runs"))
                        .select("conv_id", "runs.run", examined("runs.letters").alias("e")).select("conv_id", "run", "e.*"))
    report = found.drop("run", "moves").join(numbers, "conv_id").select(
        "conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit")

    moves = (found.select("conv_id", F.explode(F.arrays_zip("run", "moves")).alias("r"))
             .select("conv_id", "r.run", "r.moves").join(runs, ["conv_id", "run"])
             .select("conv_id", F.explode(F.arrays_zip("found", "moves")).alias("t"))
             .select("conv_id", "t.found.*", F.posexplode(F.split("t.moves", "")).alias("nth", "move"))
             .where("move in ('K', 'u', 'a', 'U', 'A')")
             .select("conv_id", "turn", "said", (F.col("at") * 8 + F.col("nth")).alias("place"), "move"))
    speaker = F.when(F.lower("move") == "u", "user").when(F.lower("move") == "a", "assistant")
    new = moves.where("move in ('U', 'A')").select("conv_id", "place", speaker.alias("role"), F.lit("").alias("text"))
    texts = said.dropDuplicates(["conv_id", "turn", "said"]).alias("s")
    kept = moves.where("move in ('K', 'u', 'a')").alias("m").join(
        texts, (F.col("m.conv_id") == F.col("s.conv_id")) & (F.col("m.said") == F.col("s.said"))
        & F.col("m.turn").eqNullSafe(F.col("s.turn"))).select(
        "m.conv_id", "place", F.coalesce(speaker, "role").alias("role"), "text")
    return Repaired(report, kept.unionByName(new))


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and sha256, the hash of a conversation's turns as ``role:text`` lines in the order of ``place``.

    Lines are hashed as they come, so a long conversation needs no more
    memory than a short one.  It takes one task, as each step of the hash
    needs the one before it.
    """
    schema = turns.select("conv_id", F.lit("").alias("sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, ids, found = None, None, [], []
        for batch in batches:
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conversation == last:
                    state.update(b"\n")
                else:
                    if state:
                        ids.append(last)
                        found.append(state.hexdigest())
                    last, state = conversation, sha256()
                state.update(line)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(found, pa.string())],
                                             names=schema.names)
            ids, found = [], []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch.column(0).type), pa.array([state.hexdigest()])],
                                             names=schema.names)

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", F.concat("role", F.lit(":"), "text").cast("binary")).mapInArrow(run, schema))
