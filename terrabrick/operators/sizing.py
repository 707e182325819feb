"""Size checks that guard every broadcast, and materialisation of small derived tables.

A side is broadcast only after a count of its rows and bytes proves it small; beyond
the bounds the join stays a shuffle join (sort-merge, with adaptive skew
handling when the session enables it).  Derived tables that are counted
and then joined are first materialised with a reliable checkpoint, so the
count and the join read the same stored rows instead of computing them
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir

# Largest row count broadcast to every executor for a join side.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest size of such a side, in bytes.
DEFAULT_BROADCAST_BYTES = 256 << 20
# Largest key list pushed into a Parquet scan as an IN filter.
MAX_PUSHED_KEYS = 10_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage (checkpoint in the session's folder)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: nested values count as long as their JSON text."""
    sizes = [F.lit(8 * len(df.columns))]
    for field in df.schema:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(column), F.lit(0)))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.length(F.to_json(F.struct(column))), F.lit(0)))
    return sum(sizes[1:], sizes[0])


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``."""
    n, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(_row_bytes(df).cast("bigint"))).first()
    return F.broadcast(df) if n <= max_rows and (size or 0) <= max_bytes else df


def small_key_list(df: DataFrame, col: str, max_keys: int = MAX_PUSHED_KEYS) -> list | None:
    """The distinct values of ``col`` when there are at most ``max_keys``, else None."""
    keys = df.select(col).distinct().limit(max_keys + 1).collect()
    return None if len(keys) > max_keys else [r[0] for r in keys]


def join_splitting_hot_keys(many: DataFrame, one: DataFrame, key: str, hot_keys: list,
                            how: str = "left") -> DataFrame:
    """Many-to-one join on ``key`` with the given hot keys split off the shuffle.

    Rows of ``one`` for the hot keys are broadcast and joined map-side;
    every other key takes a shuffle join, in which no task receives a hot
    key.  ``one`` must hold one row per key; ``hot_keys`` must be short.
    """
    if not hot_keys:
        return many.join(one, key, how)
    spark = many.sparkSession
    key_type = many.schema[key].dataType
    hot_df = F.broadcast(spark.createDataFrame([(k,) for k in hot_keys],
                                               T.StructType([T.StructField(key, key_type)])))
    hot_one = F.broadcast(one.join(hot_df, key, "left_semi"))
    part_hot = many.join(hot_df, key, "left_semi").join(hot_one, key, how)
    part_cold = many.join(hot_df, key, "left_anti").join(one, key, how)
    return part_hot.unionByName(part_cold)


def hot_keys_of(counts: DataFrame, key: str, n: str = "n", hot_share: float = 0.001,
                min_hot_rows: int = 100_000) -> tuple[int, list]:
    """Total rows and the keys holding more than ``hot_share`` of them.

    ``counts`` has one row per key with its row count ``n``.  The total is
    found first; only keys above the bound ``max(total * hot_share,
    min_hot_rows)`` reach the driver, and there are at most ``1 / hot_share``
    of those.
    """
    total = int(counts.agg(F.sum(n)).first()[0] or 0)
    bound = max(int(total * hot_share), min_hot_rows)
    if total <= bound:
        return total, []
    hot = counts.where(F.col(n) > bound).select(key).collect()
    return total, [r[0] for r in hot]


def skew_safe_join(many: DataFrame, one: DataFrame, key: str, how: str = "left",
                   hot_share: float = 0.001, min_hot_rows: int = 100_000) -> DataFrame:
    """Many-to-one join on ``key`` that finds hot keys and splits them off the shuffle."""
    counts = many.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    _, hot = hot_keys_of(counts, key, "n", hot_share, min_hot_rows)
    return join_splitting_hot_keys(many, one, key, hot, how)
