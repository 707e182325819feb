"""Pack texts into training sequences of a few permitted lengths, best fit first.

A sequence may have any of several lengths.  Texts are placed from long to
short, each into the open sequence that it fills best.  If none has room, a
new one opens.  For every permitted length a plan fills it with texts that
are still to be placed and that no earlier plan has claimed; the length with
the least cost for each byte in its plan is taken.  In the end every sequence
shrinks to the shortest length that holds its contents.  Lengths are UTF-8
bytes, the tokens of a byte-level model.

Each task packs the rows it reads, a bounded number at a time, so nothing
is shuffled, no task gathers a key, and only the last sequences of each
batch stay less than full.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

LENGTHS = (2048, 4096, 8192, 16384)
# Texts that are packed together.
ROWS_AT_ONCE = 4000


def training_cost(length: int) -> float:
    """What a sequence costs, in units of one token without attention.

    Attention grows with the square of the length and equals the rest at
    24,576 tokens, as in a model 4,096 wide; 64 stands for a sequence's start.
    """
    return 64 + length + length * length / 24_576


def pieces(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of the pieces that a text is cut into: full ones and a rest."""
    return [(i, min(most, length - i)) for i in range(0, length, most)] or [(0, 0)]


def _plan(free: list[int], size: int, length: int) -> tuple[int, list[int]]:
    """Bytes in a sequence of ``length`` that starts with ``size``, and the places in ``free`` of what follows.

    ``free`` is in ascending order.  The largest size that still fits comes next.
    """
    room, taken, end = length - size, [], len(free)
    while room and (end := bisect_right(free, room, 0, end)):
        end -= 1
        taken.append(end)
        room -= free[end]
    return length - room, taken


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = training_cost) -> tuple[list[int], list[int], list[int]]:
    """Sequence and offset of each item, and the length of each sequence.

    ``sizes`` are at most the largest of ``lengths``.  Equal sizes are placed
    in their order, and equal gaps are filled in the order they arose.
    """
    lengths = sorted(lengths)
    place, offset = [0] * len(sizes), [0] * len(sizes)
    filled: list[int] = []
    gaps: list[tuple[int, int]] = []  # free room and sequence, in order
    # Sizes still to be placed: those in no plan, in order, and how many of each are in one.
    free, claimed = sorted(n for n in sizes if n), Counter()
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        if claimed[size]:
            claimed[size] -= 1
        elif size:
            free.pop()  # sizes come in descending order
        at = bisect_left(gaps, (size, -1))
        if at < len(gaps):
            room, k = gaps.pop(at)
        else:
            plans = [(c, *_plan(free, size, c)) for c in lengths if c >= size]
            room, _, taken = min(plans, key=lambda p: cost(lengths[bisect_left(lengths, p[1])]) / max(p[1], 1))
            for t in taken:
                claimed[free.pop(t)] += 1
            k = len(filled)
            filled.append(0)
        place[i], offset[i] = k, filled[k]
        filled[k] += size
        if room > size:
            insort(gaps, (room - size, k))
    return place, offset, [lengths[bisect_left(lengths, n)] for n in filled]


def pack_documents(documents: DataFrame, lengths: Sequence[int] = LENGTHS,
                   cost: Callable[[int], float] = training_cost) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Columns: sequence_id, sequence_length, position (byte offset in the
    sequence), doc_id, start (byte offset in the text), n_bytes, and piece,
    the bytes themselves.  A text longer than the largest length is cut into
    full pieces and a rest.  Null and empty texts are pieces of no bytes, so
    every row of ``documents`` is there, repeated rows as often as they are.
    """
    most = max(lengths)
    schema = T._parse_datatype_string("sequence_id bigint, sequence_length int, position int, "
                                      "doc_id bigint, start bigint, n_bytes int, piece binary")
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbers of one task follow each other; tasks are 2**40 apart.
        next_id = TaskContext.get().partitionId() << 40
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = [(i, a, n) for i, t in enumerate(texts) for a, n in pieces(len(t or b""), most)]
            place, offset, made = pack([n for _, _, n in found], lengths, cost)
            columns = ([next_id + k for k in place], [made[k] for k in place], offset,
                       [ids[i] for i, _, _ in found], [a for _, a, _ in found], [n for _, _, n in found],
                       [(texts[i] or b"")[a:a + n] for i, a, n in found])
            next_id += len(made)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, schema)
