"""Splitting games into n output shards of near-equal total weight.

Weight is the declared number of plies clamped at 0, or 65 plies when unknown
(0.001 s of work at 65,000 plies per second).

Snake order: rows sorted by weight, heaviest first, are dealt to shards
0, 1, …, n-1, n-1, …, 0, 0, 1, …; shard totals then differ by at most the
largest single weight. The global position each row needs comes from counting,
not from a global sort: rows are counted per (weight, salt) bucket, the small
table of counts gives each bucket its offset, and rows are numbered within their
bucket only. A weight shared by a third of all rows is thus numbered by many
tasks at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscrub.functions.notation import ply_count
from plyscrub.operators.shape import shuffled_joined, unpack_turns
from plyscrub.session import materialize, ship_package

UNKNOWN_WEIGHT = 65
SALTS = 64


def ply_weight(raw: Column) -> Column:
    n = ply_count(raw)
    return F.when(n.isNull(), F.lit(UNKNOWN_WEIGHT).cast("bigint")).otherwise(F.greatest(n, F.lit(0)))


def snake_shard(index: Column, n: int) -> Column:
    """Shard of the index-th heaviest row in snake order over n shards."""
    rnd = F.floor(index / F.lit(n))
    pos = F.pmod(index, F.lit(n))
    return F.when(F.pmod(rnd, F.lit(2)) == 0, pos).otherwise(F.lit(n - 1) - pos).cast("int")


def balanced_shards(df: DataFrame, weight: Column, n: int) -> DataFrame:
    """``df`` plus ``weight`` and ``shard`` (0..n-1), balanced by total weight."""
    # The random numbers are written once: both uses below have to see the same, and
    # copies of one row are spread over all salts.
    keyed = materialize(df.withColumn("weight", weight).withColumn("_id", F.rand(7))
                        .withColumn("_salt", F.floor(F.col("_id") * SALTS)), "weights")
    counts = keyed.groupBy("weight", "_salt").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.orderBy(F.col("weight").desc(), F.col("_salt")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(order), F.lit(0))).drop("_c")
    index = F.col("_off") + F.row_number().over(Window.partitionBy("weight", "_salt").orderBy("_id")) - 1
    numbered = shuffled_joined(keyed, lambda rows: rows.join(offsets, ["weight", "_salt"]).withColumn("_idx", index))
    return numbered.withColumn("shard", snake_shard(F.col("_idx"), n)).drop("_id", "_salt", "_off", "_idx")


def shard_totals(sharded: DataFrame) -> DataFrame:
    return sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n_games"),
                                       F.sum("weight").cast("bigint").alias("total_weight"))


def write_shards(sharded: DataFrame, n: int, dst: str) -> None:
    """Write one file per shard (``shard=<k>/``), each holding that shard's rows; games may be packed."""
    # Sorted before they are unpacked: the writer wants order by shard, and wide rows take several times the memory.
    rows = shuffled_joined(sharded, lambda packed: packed.repartitionById(n, "shard").sortWithinPartitions("shard"))
    unpack_turns(rows).write.mode("overwrite").partitionBy("shard").parquet(dst)


# ----- longest-first greedy ------------------------------------------------------
# Greedy assignment takes rows heaviest first and puts each on the shard with the
# smallest running total (ties to the lowest shard number). It looks sequential,
# but within a block of rows of one weight w the picks follow a fixed rule: with
# shard totals T_s at the start of the block, the j-th row of the block (0-based)
# goes to the shard of the j-th smallest pair (T_s + c·w, s) over all shards s and
# c = 0, 1, 2, …. So only the per-weight row counts are needed to carry the shard
# totals from block to block (a table with one row per distinct weight), and each
# row's shard follows from its rank inside its block, computed in parallel.

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _block_start_totals(weight_counts: list[tuple[int, int]], n: int) -> dict[int, list[int]]:
    """Shard totals at the start of each weight block, blocks heaviest first."""
    totals = np.zeros(n, dtype=np.int64)
    starts = {}
    for w, m in weight_counts:
        starts[w] = totals.tolist()
        if w == 0:
            continue  # weightless rows never change a total
        totals += _picks_per_shard(totals, w, m) * w
    return starts


def _picks_per_shard(totals, w: int, m: int):
    """How many of the m rows of weight w > 0 each shard receives."""
    if m == 0:
        return np.zeros_like(totals)
    v = _value_of_rank(totals[None, :], np.array([w]), np.array([m - 1]))[0]
    below = np.where(v > totals, (v - 1 - totals) // w + 1, 0)       # pairs with value < v
    at = ((v >= totals) & ((v - totals) % w == 0)).astype(np.int64)  # pairs with value == v, by shard
    rest = m - below.sum()
    take = np.cumsum(at) <= rest
    return below + (at * take)


def _value_of_rank(totals, w, j):
    """Vectorised: the value of the j-th smallest (T_s + c·w) per row (w > 0)."""
    lo = totals.min(axis=1)
    hi = lo + (j + 1) * w
    while True:
        active = lo < hi
        if not active.any():
            return lo
        mid = (lo + hi) // 2
        count = np.where(mid[:, None] >= totals, (mid[:, None] - totals) // w[:, None] + 1, 0).sum(axis=1)
        ok = count > j
        hi = np.where(active & ok, mid, hi)
        lo = np.where(active & ~ok, mid + 1, lo)


def _shard_of_rank(totals, w, j):
    """Vectorised: shard of the j-th pick (0-based) in a block of weight w starting from ``totals``."""
    out = np.zeros(len(j), dtype=np.int64)
    zero = w == 0
    if zero.any():
        # Totals never move: every pick goes to the lightest shard, lowest number first.
        out[zero] = np.argmin(totals[zero], axis=1)
    pos = ~zero
    if pos.any():
        t, wp, jp = totals[pos], w[pos], j[pos]
        v = _value_of_rank(t, wp, jp)
        below = np.where(v[:, None] > t, (v[:, None] - 1 - t) // wp[:, None] + 1, 0).sum(axis=1)
        at = (v[:, None] >= t) & ((v[:, None] - t) % wp[:, None] == 0)
        k = jp - below  # rank among the shards whose sequence hits v, lowest shard first
        out[pos] = np.argmax(np.cumsum(at, axis=1) > k[:, None], axis=1)
    return out


def greedy_shards(df: DataFrame, weight: Column, n: int, order: list[Column]) -> DataFrame:
    """``df`` plus ``weight`` and ``shard`` by longest-first greedy assignment over n shards.

    Rows are taken by weight descending, then by ``order``; rows equal in all of
    these are interchangeable. The global order is a range-partitioned sort (a
    random last key spreads rows that tie on every key, such as one repeated row,
    over many tasks); each row's rank is its sorted task's offset plus its index
    in the task. The sorted, numbered rows are checkpointed so the ranks stay
    fixed however often later stages read them.
    """
    spark = df.sparkSession
    ship_package(spark)
    weighted = df.withColumn("weight", weight)
    ranked = (weighted.orderBy(F.col("weight").desc(), *order, F.rand(17))
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    per_task = ranked.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    task_offset = per_task.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))).drop("_n")
    per_weight = ranked.groupBy("weight").agg(F.count(F.lit(1)).alias("_m"))
    # One row per distinct weight: declared lengths, so a small table.
    counts = [(int(r["weight"]), int(r["_m"])) for r in per_weight.orderBy(F.col("weight").desc()).collect()]
    starts = _block_start_totals(counts, n)
    heavier, before = {}, 0
    for w, m in counts:
        heavier[w] = before
        before += m
    blocks = spark.createDataFrame(
        [(w, heavier[w], starts[w]) for w, _ in counts], "weight bigint, _heavier bigint, _totals array<bigint>")
    # Spark knows no size of the blocks and takes a few columns of a wide table for small,
    # so without a hint it would send all rows to every executor.
    numbered = (ranked.join(F.broadcast(blocks), "weight").join(F.broadcast(task_offset), "_task")
                .withColumn("_j", F.col("_off") + F.expr(f"_mid & {(1 << _INDEX_BITS) - 1}") - F.col("_heavier")))

    @F.pandas_udf("int")
    def shard_of(totals: pd.Series, w: pd.Series, j: pd.Series) -> pd.Series:
        t = np.stack(totals.to_numpy()).astype(np.int64)
        return pd.Series(_shard_of_rank(t, w.to_numpy(np.int64), j.to_numpy(np.int64)).astype(np.int32))

    return numbered.withColumn("shard", shard_of("_totals", "weight", "_j")).drop(
        "_task", "_mid", "_off", "_heavier", "_totals", "_j")
