"""Near duplicates by SimHash fingerprints and deletion-variant signatures.

A fingerprint holds the majority of each bit over the hashes of a text's
word shingles.  Two fingerprints that differ in at most ``2 m - 1`` bits,
cut into ``m`` segments, have a segment that differs in at most one bit.  So
every segment is indexed under one key for each bit position, with that
position left out; fingerprints that share a key are compared in full.

Equal fingerprints are one entry of the index, however many texts have
them.  A key that many different fingerprints share is not paired off:
each of its members is indexed under itself and its one-bit neighbours.
Two fingerprints differ in at most two bits exactly if they have such a
neighbour in common, so the members link up through shared neighbours and
the work grows with their number, not with its square.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import text as tx
from .components import least_reachable
from ..operators.sizing import materialize

BITS = 64
MOST_DIFFERENT = 2
SHINGLE_WORDS = 3
# Keys with more fingerprints than this link through one-bit neighbours.
PAIRED_OFF = 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the XXH64 (seed 42) of all word shingles, as a signed integer.

    Only A-Z are lowered and only ASCII white space parts words.  A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1).tolist()
    ends = ends.tolist()
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    h = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, ends[last:])])
    bits = np.unpackbits(np.frombuffer(h, np.uint8).reshape(-1, 8), axis=1)
    over_half = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(over_half).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, keep: list[str], text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every document and its ``fingerprint`` (bigint)."""
    return tx.map_texts(documents, F.col(f"`{text}`"), "fingerprint bigint",
                        lambda texts: ([fingerprint(t, shingle_words) for t in texts],), keep)


def _variants(prints: DataFrame) -> DataFrame:
    """Each fingerprint under the key of every half and left-out bit position."""
    keys = []
    for half in range(2):
        part = F.shiftrightunsigned("fingerprint", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        for i in range(32):
            # The segment without bit i, marked by half and position in the upper bits.
            keys.append(part.bitwiseAND(F.lit(0xFFFFFFFF & ~(1 << i)))
                        .bitwiseOR(F.lit((half * 32 + i) << 32)))
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))


def linked_fingerprints(prints: DataFrame, paired_off: int = PAIRED_OFF) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within two bits of each other.

    ``prints`` has distinct fingerprints.  Edges run between fingerprints
    that differ in at most two bits; where many meet, each links to the
    least one that shares a neighbour with it, which connects the same sets.
    """
    variants = _variants(prints)
    shared = variants.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = materialize(variants.join(shared, "key"))

    few = members.where(F.col("n") <= paired_off)
    pairs = (few.select("key", F.col("fingerprint").alias("a"))
             .join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where("a < b and bit_count(a ^ b) <= 2").select("a", "b"))

    near = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(
        F.lit((1 << i) - (1 << 64) * (i == 63))) for i in range(BITS)])
    many = members.where(F.col("n") > paired_off).select("fingerprint").distinct()
    neighbours = materialize(many.select("fingerprint", F.explode(near).alias("near")))
    centres = neighbours.groupBy("near").agg(F.min("fingerprint").alias("b"), F.count(F.lit(1)).alias("n"))
    stars = (neighbours.join(centres.where("n > 1"), "near")
             .select(F.col("fingerprint").alias("a"), "b").where("a <> b"))
    return pairs.unionByName(stars).distinct()


def _groups(documents: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every document, and its group's name and first document by fingerprint.

    ``row_key`` stands for a document's id and text together.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    prints = materialize(fingerprints(keyed, ["doc_id", "row_key"], shingle_words=shingle_words))
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key"))
    classes = materialize(prints.groupBy("fingerprint").agg(first.alias("first")))
    reached = least_reachable(linked_fingerprints(classes.select("fingerprint")))
    groups = (classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    heads = groups.groupBy("component").agg(F.min("first").alias("head"))
    return prints, groups.select("fingerprint", "component").join(heads, "component")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Texts link if their fingerprints differ in at most two bits.
    ``component_id`` is the least doc_id that a chain of links reaches.
    Null and empty texts have fingerprint zero and link like any other.
    Rows with a null id stay; a group of such rows alone has a null name.
    """
    prints, groups = _groups(documents, shingle_words)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("head.doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that of the least doc_id.

    Repeated rows count as one document.  If several texts share the least
    id, the one with the least hash stays; null ids come last.
    """
    _, groups = _groups(documents, shingle_words)
    heads = groups.select(F.col("head.row_key").alias("row_key")).distinct()
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.struct("*").alias("row"))
    return rows.dropDuplicates(["row_key"]).join(heads, "row_key", "left_semi").select("row.*")
