"""SentencePiece encoding and decoding with a table of distinct chunks.

A chunk is a run of white space markers and the characters up to the next
marker.  If no piece of the vocabulary has a marker after another
character, no piece can cross a chunk's start.  A text's ids are then its
chunks' ids in order, so each task segments every distinct chunk once and
joins the rest from its table.  Each task keeps its own table: sent through
a shuffle, the words of a corpus take several times the room of its texts.
"""

from __future__ import annotations

import hashlib
import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx

MARKER = "▁"
# A table about this large is emptied before it grows further; results do not depend on it.
TABLE_BYTES = 160 << 20
# Longer chunks, which rarely come again, leave the table after the texts that they are in.
LONGEST_CHUNK = 64
_CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")


class ChunkCodec:
    """Encodes and decodes whole texts as the model itself does, with an end id last."""

    def __init__(self, model: bytes):
        self.sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.sp.id_to_piece(i) for i in range(self.sp.get_piece_size())]
        self.separable = (not any(re.search(f"[^{MARKER}]{MARKER}", x) for x in names)
                          and self.sp.encode(" a  b ") == self.sp.encode(" a") + self.sp.encode(" b ")
                          and self.sp.decode(self.sp.encode(" a  b ")) == " a  b ")
        self.end = str(self.sp.eos_id())
        # What an id stands for by itself: a byte above 127 needs its neighbours.
        self.shown = [n.replace(MARKER, " ") for n in names]
        self.numbers = [str(i) for i in range(len(names))]
        self.joint = {i for i in range(len(names)) if self.sp.is_control(i) or self.sp.is_unknown(i)}
        for i in filter(self.sp.is_byte, range(len(names))):
            self.shown[i] = chr(int(names[i][3:5], 16))
            if self.shown[i] > "\x7f":
                self.joint.add(i)
        self.ids: dict[str, str] = {}
        self.texts: dict[str, str] = {}
        self.size = 0

    def _learn(self, chunks: list[str]) -> list[str]:
        """Put chunks into the tables: their ids as text, and what these decode to after other text.

        Returns those that were not there before.
        """
        if self.size > TABLE_BYTES:
            self.ids.clear()
            self.texts.clear()
            self.size = 0
        new = list(set(chunks).difference(self.ids))
        # The model puts one marker before a text, so a chunk is encoded without its first one.
        found = self.sp.encode([c[1:].replace(MARKER, " ") for c in new], num_threads=1)
        for c, ids in zip(new, found, strict=True):
            if c == MARKER:
                ids = [self.sp.piece_to_id(MARKER)]
            self.ids[c] = " ".join([self.numbers[i] for i in ids])
            if self.joint.isdisjoint(ids):
                self.texts[c] = "".join([self.shown[i] for i in ids])
            else:
                self.texts[c] = " " + self.sp.decode(ids)
        return new

    def _forget_long(self, new: list[str]) -> None:
        """Count what new chunks take in the tables, without the long ones, which leave them."""
        for c in new:
            if len(c) > LONGEST_CHUNK:
                del self.ids[c], self.texts[c]
            else:
                # Three strings and their places in the two tables.
                self.size += 8 * len(c) + len(self.ids[c]) + 350

    def chunks(self, text: str) -> list[str]:
        return _CHUNK.findall(MARKER + text.replace(" ", MARKER)) if text else []

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in self.digests([text])[0][1].split()]

    def digests(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of ids, the ids joined by spaces, and the text decoded from them."""
        if not self.separable:
            found = [[*self.sp.encode(t), int(self.end)] for t in texts]
            return [(len(ids), " ".join(map(str, ids)), self.sp.decode(ids)) for ids in found]
        split = [self.chunks(t) for t in texts]
        new = self._learn([c for chunks in split for c in chunks])
        rows = []
        for chunks in split:
            ids = " ".join([*map(self.ids.__getitem__, chunks), self.end])
            rows.append((ids.count(" ") + 1, ids, "".join(map(self.texts.__getitem__, chunks))[1:]))
        self._forget_long(new)
        return rows


_CODECS: dict[str, ChunkCodec] = {}


def _codec(model: bytes) -> ChunkCodec:
    """The process's codec for a model, so that its table serves all batches and tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = ChunkCodec(model)
    return _CODECS[key]


def encode_documents(documents: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``ids``, its token ids with the end id last.

    Null and empty texts have the end id alone.  Invalid UTF-8 is read as
    replacement characters.
    """
    return tx.map_texts(documents, F.col(f"`{text}`"), "ids array<int>",
                        lambda texts: ([_codec(model).encode((t or b"").decode(errors="replace")) for t in texts],), keep)


def decode_documents(encoded: DataFrame, model: bytes, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``decoded``, the text that each row's ``ids`` stand for."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def decoded(ids):
        import pandas as pd

        return pd.Series([_codec(model).sp.decode([int(i) for i in x]) if x is not None else None for x in ids])

    return encoded.select(*[F.col(f"`{c}`") for c in keep], decoded("ids").alias("decoded"))


def token_digests(documents: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, n_tokens, and the SHA-256 of the ids and of the text decoded from them."""
    def compute(texts):
        found = _codec(model).digests([(t or b"").decode(errors="replace") for t in texts])
        return list(zip(*[(n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(back.encode()).hexdigest())
                          for n, ids, back in found]))

    return tx.map_texts(documents, F.col(f"`{text}`"), "n_tokens bigint, ids_sha256 string, decoded_sha256 string",
                        compute, keep)
