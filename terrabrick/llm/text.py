"""Shared helpers: whole texts into Arrow batches, words and lines as numpy arrays.

Python operators read texts as UTF-8 bytes, a block of documents at a time,
and work on all words of a block at once.  Blocks hold whole documents and
about half a megabyte, so memory stays bounded by the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_BYTES = 1 << 19
# Rows that a Python task turns into Python objects at a time.
ROWS_AT_ONCE = 256
# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_RANDOM = np.random.Generator(np.random.PCG64(7))
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def map_texts(df: DataFrame, text: Column, columns: str, compute: Callable,
              keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and new ``columns`` (DDL) computed from whole texts.

    ``compute`` gets a list of texts as UTF-8 bytes (None for null) and
    returns one sequence of values for each new column.
    """
    added = T._parse_datatype_string(columns)
    schema = T.StructType([df.schema[c] for c in keep] + added.fields)
    types = [to_arrow_type(f.dataType) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = compute(part.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    part.columns[1:] + [pa.array(v, type=t) for v, t in zip(made, types, strict=True)],
                    names=schema.names)

    source = df.select(text.cast("binary").alias("_text"), *[F.col(f"`{c}`") for c in keep])
    return source.mapInArrow(run, schema)


def blocks(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Joined bytes and document offsets of about half a megabyte of whole texts at a time."""
    part: list[bytes] = []
    size = 0
    for t in texts:
        part.append(t or b"")
        size += len(part[-1])
        if size >= BLOCK_BYTES:
            yield _joined(part)
            part, size = [], 0
    if part:
        yield _joined(part)


def _joined(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.zeros(len(part) + 1, np.int64)
    np.cumsum([len(t) for t in part], out=offsets[1:])
    return np.frombuffer(b"".join(part), np.uint8), offsets


def by_block(texts: list[bytes | None], compute: Callable) -> list[np.ndarray]:
    """``compute(data, offsets)`` over blocks; its arrays (one value per text) joined."""
    return [np.concatenate(x) for x in zip(*(compute(*b) for b in blocks(texts)), strict=True)]


def spans(data: np.ndarray, offsets: np.ndarray,
          separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of each run of bytes that are no ``separators``."""
    inside = ~separators[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    starts_document = np.zeros(len(data) + 1, bool)
    starts_document[offsets] = True
    begins = inside & (~before[:-1] | starts_document[:-1])
    ends = inside & (~np.append(inside[1:], False) | starts_document[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(offsets, starts, "right") - 1


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are disjoint and in order."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    # Positions in a span, by counting up from each start over the covered bytes.
    step = np.ones(int(lengths.sum()), np.int64)
    first = np.cumsum(lengths) - lengths
    where = np.arange(len(step)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    values = _BYTE_CODES[data[np.repeat(starts, lengths) + where]] * powers[where]
    return mixed(np.add.reduceat(values, first))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def sums(values: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values`` for each of ``n`` groups."""
    return np.bincount(group, weights=values, minlength=n)


def repeated_windows(words: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a window of ``size`` words that its document has twice or more."""
    n = len(words) - size + 1
    if n <= 1:
        return np.zeros(len(words), bool)
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * _BASE + words[i:i + n]
    h = mixed(h ^ mixed(document[:n].astype(np.uint64) + _BASE))
    whole = document[:n] == document[size - 1:]
    ordered = np.sort(h[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words), bool)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, h), len(twice) - 1)
        begins = np.cumsum((twice[at] == h) & whole)
        begins = np.append(begins, np.full(size - 1, begins[-1]))
        earlier = np.append(np.zeros(size, begins.dtype), begins[:-size])
        covered = begins > earlier
    return covered


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, most: int,
                   seed: int = 0) -> DataFrame:
    """A sample of labelled texts to learn from: columns doc_id, text and label.

    Draws about ``most`` of the labelled ids by a hash of the id, or takes
    all if there are fewer.  An id counts once, with its highest label and
    its first text in sort order; null ids and labels are left out.
    """
    y = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
         .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    share = most / max(most, y.count())
    y = y.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    return (documents.select("doc_id", "text").join(F.broadcast(y), "doc_id")
            .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("label").alias("label")))


def fit_in_one_task(examples: DataFrame, fit: Callable, columns: str) -> pa.Table:
    """The model that ``fit`` returns for a bounded sample, made in one task.

    ``examples`` has doc_id, label and terms (an array of slots).  ``fit``
    gets the terms of each example, as views of the received memory, and the
    labels, both in the order of doc_id.  It returns a sequence for each of
    ``columns`` (DDL).
    """
    schema = T._parse_datatype_string(columns)
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, terms = [], [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
            flat, cuts = batch.column(2).values.to_numpy(), batch.column(2).offsets.to_numpy()
            terms += [flat[a:b] for a, b in zip(cuts, cuts[1:])]
        if ids:
            order = sorted(range(len(ids)), key=ids.__getitem__)
            made = fit([terms[i] for i in order], np.array(labels)[order])
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, type=t) for v, t in zip(made, types, strict=True)], names=schema.names)

    return examples.select("doc_id", "label", "terms").repartition(1).mapInArrow(run, schema).toArrow()
