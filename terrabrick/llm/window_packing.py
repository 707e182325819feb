"""Pack token ids into windows of one size by the sum of squares rule.

A window is filled to a level, and an array counts the windows at each level
that are neither empty nor full.  A document goes where the sum of the squared
counts grows least or shrinks most, which keeps windows of many levels at hand
and leaves few unfinished.  Documents longer than a window fill whole windows
first, and the rule places the rest.

Each task packs the rows it reads.  Windows that are left over, at the end or
when too many are open, are topped up by cutting the documents of the
emptiest ones.  A last one is cut into lengths that are powers of two, which
need no padding either.  So nothing is shuffled and a task holds a bounded
number of windows beside the longest single text.
"""

from __future__ import annotations

import hashlib
import json
import re
import struct
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

WINDOW = 2048
# Unfinished windows that a task keeps, at most; each holds up to 4 bytes for a token.
MOST_OPEN = 4096
# Bytes of finished pieces that a task sends on at a time.
BATCH_BYTES = 8 << 20
# Bytes of texts that are encoded at a time, about; the more there are, the more words repeat.
TEXT_BYTES = 4 << 20
# A word table this large, in characters and bytes of ids, is emptied; longer words are not kept.
TABLE_BYTES = 96 << 20
LONGEST_WORD = 64
# Stands between words that are encoded together; it makes one token that no other text makes.
BETWEEN = "\x01"

# Settings of word-level BPE: lower case, parts of words, and the end of each part's last piece.
LOWERED = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = [{"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
          "behavior": "Removed", "invert": True},
         {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]
PART_END = "</w>"
# Printable ASCII without the apostrophe, which may belong to the letters after it, and those Latin, Greek and
# Cyrillic letters whose lower case does not depend on their neighbours.
PLAIN = "!-&(-~À-ÖØ-öø-įı-žΆΈ-ΊΌΎ-ΡΤ-ώЀ-џ"

# A piece of a document: its id, all tokens of the document, the first one here, and the ids as bytes.
Piece = tuple[object, int, int, bytes]


class WordIds:
    """Ids of texts, 4 bytes each, from a table of distinct words.

    The tokenizer must treat white space as a border, as word-level BPE
    does; each word is then encoded once and joined from the table.  Many
    words differ only by capitals and punctuation.  If the tokenizer has the
    usual settings, the table has the parts of plain words in their place.
    """

    def __init__(self, tokenizer: bytes):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        (self.between,) = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.table: dict[str, bytes] = {"": b""}
        self.size = 0
        settings = json.loads(tokenizer)
        self.has_parts = (((settings["normalizer"] or {}).get("normalizers"),
                           (settings["pre_tokenizer"] or {}).get("pretokenizers"),
                           settings["model"].get("end_of_word_suffix")) == (LOWERED, SPLIT, PART_END))
        # Tokens that are looked for before a text is split.
        self.added = "|".join(re.escape(t["content"]) for t in settings["added_tokens"])
        # For parts, which are in lower case and split already.
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        pieces = self.model.get_vocab()
        self.ends_part = np.zeros(max(pieces.values()) + 1, bool)
        self.ends_part[[i for piece, i in pieces.items() if piece.endswith(PART_END)]] = True

    def _plain(self, words: pa.Array) -> pa.Array:
        """Which words have the ids of their parts in lower case."""
        if not self.has_parts:
            return pa.repeat(False, len(words))
        plain = pc.match_substring_regex(words, f"^[{PLAIN}]*$")
        if self.added:
            plain = pc.and_not(plain, pc.match_substring_regex(words, self.added, ignore_case=True))
        return plain

    def _encode(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, encoded as one text with a control character between them."""
        if any(BETWEEN in w for w in words):
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]
        ids = np.array(self.tokenizer.encode_batch_fast([f" {BETWEEN} ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(ids == self.between)
        data, cuts = ids.tobytes(), [0, *(4 * ends + 4).tolist(), 4 * len(ids) + 4]
        return [data[a:b - 4] for a, b in zip(cuts, cuts[1:])]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of distinct parts of plain words, encoded as one text and cut where parts end."""
        ids = np.array(self.model.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids, "<u4")
        data, ends = ids.tobytes(), 4 * np.flatnonzero(self.ends_part[ids]) + 4
        return [data[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.size > TABLE_BYTES:
            self.table, self.size = {"": b""}, 0
        words, words_of_texts = distinct(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "))
        # Spaces around the digits and signs of plain words; other words stay whole.
        spaced = pc.replace_substring_regex(pc.utf8_lower(words), r"([0-9]|[^\p{L}0-9]+)", r" \1 ")
        parts, parts_of_words = distinct(pc.if_else(self._plain(words), spaced, words))
        names = parts.to_numpy(zero_copy_only=False).tolist()
        new = [p for p in names if p not in self.table]
        found: dict[str, bytes] = {}
        if new:
            plain = self._plain(pa.array(new, pa.large_string())).to_numpy(zero_copy_only=False).tolist()
            for wanted, encode in ((True, self._encode_parts), (False, self._encode)):
                if some := [p for p, x in zip(new, plain) if x == wanted]:
                    found |= zip(some, encode(some), strict=True)
            self.table |= found
        ids = joined(joined([self.table[p] for p in names], *parts_of_words), *words_of_texts)
        for p in [p for p in new if len(p) > LONGEST_WORD]:
            del self.table[p], found[p]
        self.size += sum(4 * len(p) + len(x) + 150 for p, x in found.items())
        return ids


def distinct(texts: pa.Array) -> tuple[pa.Array, tuple[np.ndarray, np.ndarray]]:
    """The distinct words between spaces; each word's place among them, and where each text's words begin and end."""
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    return coded.dictionary, (coded.indices.to_numpy(), words.offsets.to_numpy())


def joined(ids: list[bytes], places: np.ndarray, borders: np.ndarray) -> list[bytes]:
    """The ids at the places between each two borders, one after another."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    length = sizes[places]
    ends = np.concatenate([[0], np.cumsum(length)])
    first = (np.cumsum(sizes) - sizes)[places]
    found = np.frombuffer(b"".join(ids), "<u4")[np.repeat(first - ends[:-1], length) + np.arange(ends[-1])].tobytes()
    return [found[a:b] for a, b in pairwise((4 * ends[borders]).tolist())]


_TABLES: dict[str, WordIds] = {}


def word_ids(tokenizer: bytes) -> WordIds:
    """The process's table for a tokenizer, so that it serves all batches and tasks."""
    key = hashlib.sha256(tokenizer).hexdigest()
    if key not in _TABLES:
        _TABLES[key] = WordIds(tokenizer)
    return _TABLES[key]


def best_level(counts: np.ndarray, size: int) -> int:
    """The level that an item of ``size`` goes to, 0 for a new window.

    ``counts`` has the number of windows at each level below a full one.  Of
    equally good levels the highest is taken.
    """
    room = len(counts) - size
    # Change in the sum of squares when a window moves from each level up by the size.
    change = -2 * counts[:room + 1] + 2
    change[:room] += 2 * counts[size:]
    change[room:] -= 1  # a full window is no longer counted
    change[1:][counts[1:room + 1] == 0] = np.iinfo(np.int64).max
    change[0] += 0 if room == 0 else -1  # an empty one never was
    return int(room - change[::-1].argmin())


class WindowPacker:
    """Places documents into windows; ``done`` gets the pieces of each finished one."""

    def __init__(self, window: int, most_open: int, done: Callable[[list[Piece]], None]):
        self.window, self.most_open, self.done = window, most_open, done
        self.counts = np.zeros(window, np.int64)
        self.levels: dict[int, list[list[Piece]]] = {}

    def add(self, doc: object, ids: bytes) -> None:
        n = len(ids) // 4
        whole = n - n % self.window
        for start in range(0, whole, self.window):
            self.done([(doc, n, start, ids[4 * start:4 * (start + self.window)])])
        size = n - whole
        if not size:
            return
        level = best_level(self.counts, size)
        pieces = self.levels[level].pop() if level else []
        pieces.append((doc, n, whole, ids[4 * whole:]))
        self.counts[level] -= level > 0
        if level + size == self.window:
            self.done(pieces)
            return
        self.counts[level + size] += 1
        self.levels.setdefault(level + size, []).append(pieces)
        if self.counts.sum() > self.most_open:
            self.settle()

    def settle(self) -> None:
        """Finish every open window: full, or as long as a power of two."""
        left = [w for level in sorted(self.levels) for w in self.levels[level]]
        self.levels.clear()
        self.counts[:] = 0
        spare: list[Piece] = []  # pieces of the emptiest windows, the next one last
        while left:
            pieces = left.pop()
            room = self.window - sum(len(p[3]) for p in pieces) // 4
            while room and (spare or left):
                spare = spare or left.pop(0)[::-1]
                first, rest = cut(spare.pop(), room)
                pieces.append(first)
                room -= len(first[3]) // 4
                spare += rest
            if room:
                spare = pieces[::-1]
            else:
                self.done(pieces)
        while spare:  # less than a window
            room = 1 << (sum(len(p[3]) for p in spare) // 4).bit_length() - 1
            pieces = []
            while room:
                first, rest = cut(spare.pop(), room)
                pieces.append(first)
                room -= len(first[3]) // 4
                spare += rest
            self.done(pieces)


def cut(piece: Piece, room: int) -> tuple[Piece, list[Piece]]:
    """The first ``room`` tokens of a piece, and what is left of it, if anything."""
    doc, n, start, ids = piece
    if len(ids) <= 4 * room:
        return piece, []
    return (doc, n, start, ids[:4 * room]), [(doc, n, start + room, ids[4 * room:])]


def pack_windows(documents: DataFrame, tokenizer: bytes, end_id: int = 1, window: int = WINDOW,
                 most_open: int = MOST_OPEN) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Columns: doc_id, start (tokens of the document before it), length, ids
    (little-endian, 4 bytes each), doc_tokens, sequence_id and offset (tokens
    of the sequence before it).  Every document ends with ``end_id``; null
    and empty texts have nothing else.  Invalid UTF-8 is read as replacement
    characters.  Repeated rows are packed as often as they are there.

    A sequence holds ``window`` tokens, or fewer by a power of two.
    """
    schema = T._parse_datatype_string("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                                      "sequence_id bigint, offset bigint")
    types = [to_arrow_type(f.dataType) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = word_ids(tokenizer), struct.pack("<I", end_id)
        # Numbers of one task follow each other; tasks are 2**40 apart.
        next_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held = 0

        def done(pieces: list[Piece]) -> None:
            nonlocal next_id, held
            offset = 0
            for doc, n, start, ids in pieces:
                rows.append((doc, start, len(ids) // 4, ids, n, next_id, offset))
                offset += len(ids) // 4
            next_id += 1
            held += 4 * offset

        def made() -> pa.RecordBatch:
            nonlocal held
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(zip(*rows), types, strict=True)], names=schema.names)
            rows.clear()
            held = 0
            return batch

        packer = WindowPacker(window, most_open, done)
        for batch in batches:
            at_once = 1 + TEXT_BYTES * batch.num_rows // (1 + batch.column(1).nbytes)
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                texts = [(t or b"").decode(errors="replace") for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), table.encode(texts), strict=True):
                    packer.add(doc, ids + end)
                    if held > BATCH_BYTES:
                        yield made()
        packer.settle()
        if rows:
            yield made()

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, schema)
