"""Document fingerprints by consistent weighted sampling.

A text is a set of passages, each weighing as many characters as it has in
all its places.  For each of 64 samples every passage draws gamma and
uniform variates from its hash, and the passage with the least resulting
value is the sample.  Two texts pick the same sample with a chance equal to
their generalised Jaccard similarity: the weight they share over the weight
they have together.  The share of equal samples estimates it.

Passages hold up to eight words and end early after a word that ends in a
fixed letter or mark, so that an edit changes the passages around it only.
Long runs without spaces, as in Chinese or Thai, are cut after certain
characters, and after 32 characters without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 64
# Samples drawn in one pass over the passages; more would make the compiled code too long.
AT_ONCE = 16
# Characters that end a passage inside a run of more than 32 characters without a space: marks, a few letters of
# scripts written without spaces, and a sixteenth of the Chinese and Korean ones.
ENDS = ("s048AQgw.,;:!?|/&\u3000-\u3002\uff01\uff0c\uff1f\u0e32\u0e2d\u0eb2\u17b6\u102c\u0f0b\u306b\u306e\u306f\u3092\u30f3\u30fc"
        + "".join(f"{chr(c)}-{chr(c + 127)}" for c in range(0x3600, 0xD800, 0x800)))
PASSAGE = (r"(?s)(?:\S{1,32}\s+){0,7}?\S{0,31}[s.,;:!?|](?:\s+|$)|(?:\S{1,32}\s+){1,8}|\S{1,32}$|^\s*$|^\s+"
           rf"|\S{{0,31}}?(?=\S\S)[{ENDS}]|\S{{32}}")


def passages(text: Column) -> Column:
    """The passages of a text in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(PASSAGE), F.lit(0))


def _uniform(hashed: Column, shift: int, bits: int) -> Column:
    """A number strictly between 0 and 1 from ``bits`` bits of a hash."""
    part = F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit((1 << bits) - 1))
    return (part + F.lit(0.5)) / F.lit(float(1 << bits))


def _sample(log_weight: Column, first: Column, second: Column) -> Column:
    """A passage's bid for one sample as a long: its value above, its identity in the low 16 bits.

    With r and c from the gamma distribution of shape 2 and b uniform, the
    bid is ln c - r (t - b + 1) at t = floor(ln weight / r + b), and the
    identity is the passage's hash together with t.
    """
    r = -F.log(_uniform(first, 0, 24) * _uniform(first, 24, 24))
    b = _uniform(first, 48, 16)
    c = -F.log(_uniform(second, 0, 32) * _uniform(second, 32, 32))
    t = F.floor(log_weight / r + b)
    value = F.log(c) - r * (t - b + 1)
    # Values lie well within -60 and 60.
    order = F.least(F.greatest((value + 64) * float(1 << 39), F.lit(0.0)), F.lit(float((1 << 46) - 1))).cast("bigint")
    return F.shiftleft(order, 16).bitwiseOR(first.bitwiseXOR(t).bitwiseAND(F.lit(0xFFFF)))


def sampled(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, edited and ``samples``, the 64 sample identities of each text.

    ``texts`` has a text and, under the same keys, possibly an ``edited``
    version.  A passage that weighs the same in both bids once for both.  If
    ``texts`` is partitioned by some of the keys, nothing is shuffled.
    """
    weight = [F.sum(F.when(F.col("edited") == e, F.length("passage")).otherwise(0)) for e in (False, True)]
    terms = (texts.select(*keys, "edited", F.explode(passages(F.col("text"))).alias("passage"))
             .select(*keys, "edited", "passage", F.xxhash64("passage").alias("term"))
             .groupBy(*keys, "term").agg(weight[0].alias("w0"), weight[1].alias("w1"),
                                         F.max(F.when(~F.col("edited"), 1).otherwise(0)).alias("in0"),
                                         F.max(F.when(F.col("edited"), 1).otherwise(0)).alias("in1")))

    def bids(w: str, versions: Column) -> Column:
        return F.struct(F.log(F.greatest(w, F.lit(1))).alias("log_weight"), versions.alias("versions"))

    apart = F.array(bids("w0", F.col("in0")), bids("w1", 2 * F.col("in1")))
    alike = (F.col("w0") == F.col("w1")) & (F.col("in0") == F.col("in1"))
    bidding = F.when(alike, F.array(bids("w0", F.lit(3)))).otherwise(apart)
    batches = F.array(*[F.lit(p) for p in range(SAMPLES // AT_ONCE)])
    drawn = (terms.select(*keys, "term", F.explode(bidding).alias("x")).where("x.versions > 0")
             .select(*keys, "term", "x.log_weight", "x.versions", F.explode(batches).alias("batch")))
    hashed = drawn.select("*", *[F.xxhash64("term", "batch", F.lit(i)).alias(f"h{i}") for i in range(2 * AT_ONCE)])
    names = [f"s{i}" for i in range(AT_ONCE)]
    least = hashed.groupBy(*keys, "versions", "batch").agg(*[
        F.min(_sample(F.col("log_weight"), F.col(f"h{2 * i}"), F.col(f"h{2 * i + 1}"))).alias(s)
        for i, s in enumerate(names)])
    both = F.filter(F.array(F.lit(1), F.lit(2)), lambda v: v.bitwiseAND(F.col("versions")) > 0)
    least = (least.select(*keys, (F.explode(both)).alias("version"), "batch", *names)
             .groupBy(*keys, "version", "batch").agg(*[F.min(s).alias(s) for s in names]))
    own = F.array(*[F.col(s).bitwiseAND(F.lit(0xFFFF)).cast("int") for s in names])
    return (least.groupBy(*keys, "version")
            .agg(F.sort_array(F.collect_list(F.struct("batch", own.alias("own")))).alias("all"))
            .select(*keys, (F.col("version") == 2).alias("edited"), F.flatten("all.own").alias("samples")))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples of two fingerprints."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.lit(float(SAMPLES))


def as_text(samples: Column) -> Column:
    """A fingerprint as 256 hex digits."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 4, "0")), ""))


def in_sequence(documents: DataFrame, parts: int) -> DataFrame:
    """Documents in descending order of doc_id, each with the text of the next one.

    Columns: part, place, visitor, doc_id, text, next_text.  Parts are
    stretches of the order.  Each part also has the first document of the
    part after it as a ``visitor``, the last part that of the first one, so
    that each text crosses the network once.  Rows with the same id follow
    each other by the hash of their text, and null ids come last.
    """
    rows = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.struct(F.bitwise_not(F.coalesce("doc_id", F.lit(-(1 << 63)))).alias("a"),
                 F.xxhash64("text").alias("b")).alias("order"))
    firsts = (rows.select("order").repartitionByRange(parts, "order").groupBy(F.spark_partition_id())
              .agg(F.min("order").alias("order")).orderBy("order").collect())
    if not firsts:
        return rows.select(F.lit(0).alias("part"), F.lit(0).alias("place"), F.lit(False).alias("visitor"),
                           "doc_id", "text", F.col("text").alias("next_text"))
    starts = F.array(*[F.struct(F.lit(r["order"]["a"]).cast("bigint").alias("a"), F.lit(r["order"]["b"]).cast("bigint").alias("b"))
                       for r in firsts])
    part = F.size(F.filter(starts, lambda s: s <= F.col("order")))
    before = F.when(F.col("part") == 1, len(firsts)).otherwise(F.col("part") - 1)
    own = F.struct(F.col("part"), F.lit(False).alias("visitor"))
    visit = F.struct(before.alias("part"), F.lit(True).alias("visitor"))
    placed = rows.withColumn("part", part).select("doc_id", "text", "order", F.explode(
        F.when(F.array_contains(starts, F.col("order")), F.array(own, visit)).otherwise(F.array(own))).alias("at"))
    order = Window.partitionBy("part").orderBy("visitor", "order.a", "order.b")
    return (placed.select("at.part", "at.visitor", "order", "doc_id", "text")
            .select("part", F.row_number().over(order).alias("place"), "visitor", "doc_id", "text",
                    F.lead("text").over(order).alias("next_text")))


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next
    document in descending order of doc_id.  Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    Null texts count as empty ones; empty texts have a fingerprint like any
    other and are alike.  Repeated rows stay, each next to the other.
    """
    parts = 3 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = in_sequence(documents, parts)
    replaced = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), replaced))
    keys = ["part", "place", "visitor", "doc_id", "n_chars", "edited_sha256"]
    both = (rows.withColumn("changed", edited)
            .select("part", "place", "visitor", "doc_id", F.length("text").cast("bigint").alias("n_chars"),
                    F.sha2("changed", 256).alias("edited_sha256"),
                    F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"),
                                      F.struct(F.lit(True).alias("edited"), F.col("changed").alias("text")))).alias("x"))
            .select(*keys, "x.edited", "x.text"))
    # A copy's samples follow the original's, and the next document's come two rows later.
    order = Window.partitionBy("part").orderBy("place", "edited")
    return (sampled(both, keys)
            .withColumn("edited_samples", F.lead("samples", 1).over(order))
            .withColumn("next_samples", F.lead("samples", 2).over(order))
            .where(~F.col("edited") & ~F.col("visitor"))
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("samples")).alias("fingerprint"),
                    as_text(F.col("edited_samples")).alias("edited_fingerprint"),
                    likeness(F.col("samples"), F.col("edited_samples")).alias("near_edited"),
                    likeness(F.col("samples"), F.col("next_samples")).alias("near_next")))
