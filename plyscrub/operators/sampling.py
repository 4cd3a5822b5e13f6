"""Samples, sketches and top-k reports.

Random choices are seeded, so a recomputed task (for example after a lost
executor) draws the same numbers for its rows again. Per-group samples are taken in two rounds — first per
(group, salt) sub-group, then per group over the few survivors — so a group that
holds a third of the table is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plyscrub.operators.reports import pct, top_k

SALTS = 64


def sample_per_group(df: DataFrame, group: list[str], k: int, seed: int = 7) -> DataFrame:
    """Up to k rows per group, chosen uniformly without replacement; copies are candidates of their own."""
    keyed = df.withColumn("_r", F.rand(seed)).withColumn("_salt", F.floor(F.col("_r") * SALTS))
    first = Window.partitionBy(*group, "_salt").orderBy("_r")
    survivors = keyed.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k)
    second = Window.partitionBy(*group).orderBy("_r")
    chosen = survivors.withColumn("_n", F.row_number().over(second)).where(F.col("_n") <= k)
    return chosen.drop("_r", "_salt", "_n")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 7) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Spark's seeded sampler)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values plus the exact non-NULL row count."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"),
                  F.count(column).alias("exact_rows"))


def approx_quantiles(df: DataFrame, column: str, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles (rank error 1/accuracy), one row per q."""
    est = df.where(F.col(column).isNotNull()).agg(
        F.percentile_approx(column, list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def top_values(df: DataFrame, column: str, k: int, name: str = "n_games") -> DataFrame:
    """The k most frequent values (ties by value ascending) with counts and share of all rows."""
    # Checkpointed so the input (often a replay) is computed once for both uses below.
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name)).checkpoint()
    total = counts.agg(F.sum(name).alias("_total"))
    top = top_k(counts, [F.col(name).desc(), F.col(column).asc()], k)
    return top.crossJoin(total).select("rank", column, name, pct(F.col(name), F.col("_total"), 2).alias("share_pct"))


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01) -> DataFrame:
    """Values that make up at least ``support`` of the rows, with counts, from bounded memory.

    Pass 1 keeps a frequent-items summary of at most 2/support candidates per task
    (Karp-Schenker-Papadimitriou), merged across tasks, which contains every value
    above half the support. Pass 2 counts only those candidates exactly, so the
    counts carry no sketch error, and reports those at or above three quarters of
    the support: every value at the support is reported, none below half of it.
    """
    candidates = df.stat.freqItems([column], support / 2).collect()[0][0]
    spark = df.sparkSession
    cand = spark.createDataFrame([(c,) for c in candidates if c is not None], f"{column} string")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    counts = (df.join(F.broadcast(cand), column, "left_semi").groupBy(column)
              .agg(F.count(F.lit(1)).alias("est_games")))
    return (counts.crossJoin(total).where(F.col("est_games") >= F.col("_n") * F.lit(0.75 * support))
            .select(column, "est_games"))
