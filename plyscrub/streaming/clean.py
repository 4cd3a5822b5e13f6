"""Cleaning and reporting while dataset files are still arriving (Structured Streaming).

Both jobs read the game table as a file stream, judge each row on arrival with the
same Arrow replay as the batch jobs (a row's verdict depends on that row alone, so
it needs no state), and keep their outputs restartable:

* :func:`start_streaming_clean` writes every micro-batch once to a staging folder
  and derives the clean and reject sinks from it. Each batch lands in its own
  ``batch_id=<n>`` folder written in overwrite mode, so a batch replayed after a
  restart replaces its own earlier output instead of adding to it; together with
  the checkpoint this neither drops nor repeats rows.
* :func:`start_streaming_part_report` keeps per-file counts in the aggregation
  state (checkpointed) and, after each micro-batch, overwrites the report rows
  of the files that changed (``outputMode("update")`` plus a dynamic partition
  overwrite), so the report table is always current and never double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyscrub.operators import replay, reports
from plyscrub.operators.shape import unpack_turns
from plyscrub.plans.clean import original_columns


def judge_stream(games: DataFrame, ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """Rows of a streaming game table with ``ply_count`` and the verdict columns."""
    return replay.judge_games(games, ply_limit, spread_rows=False)


def start_streaming_clean(games: DataFrame, dst: str, checkpoint: str, trigger: dict | None = None,
                          ply_limit: int | None = replay.PLY_LIMIT) -> StreamingQuery:
    """Start routing every arriving row to ``dst/clean`` (valid) or ``dst/rejects`` (with reason).

    Clean rows keep all their original columns; rejects add ``reason, fail_ply,
    fail_turn, fail_token``. Both sinks are Parquet folders partitioned by the
    micro-batch that produced them. ``trigger`` is passed to ``DataStreamWriter.trigger``
    (for example ``{"availableNow": True}`` to drain what has landed and stop).
    """
    judged = judge_stream(games, ply_limit)
    keep = original_columns(judged)

    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = os.path.join(dst, "_staged", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(staged)
        rows = spark.read.schema(batch.schema).parquet(staged)
        (unpack_turns(rows.where(F.col("is_valid")).select(*[F.col(f"`{c}`") for c in keep]))
         .write.mode("overwrite").parquet(os.path.join(dst, "clean", f"batch_id={batch_id}")))
        (reports.quarantine(rows).write.mode("overwrite")
         .parquet(os.path.join(dst, "rejects", f"batch_id={batch_id}")))

    writer = judged.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def routed_counts(spark: SparkSession, dst: str) -> DataFrame:
    """Per file: rows in the clean sink and in the reject sink of a streaming clean."""
    def per_part(name: str, alias: str) -> DataFrame:
        path = os.path.join(dst, name)
        if not _exists(spark, path):
            return spark.createDataFrame([], f"part int, {alias} bigint")
        return spark.read.parquet(path).groupBy("part").agg(F.count(F.lit(1)).alias(alias))

    both = per_part("clean", "n_clean").join(per_part("rejects", "n_rejected"), "part", "full")
    return both.select("part", F.coalesce("n_clean", F.lit(0)).cast("bigint").alias("n_clean"),
                       F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_streaming_part_report(games: DataFrame, report: str, checkpoint: str, trigger: dict | None = None,
                                ply_limit: int | None = replay.PLY_LIMIT) -> StreamingQuery:
    """Start keeping the per-file report table at ``report`` up to date as rows arrive."""
    judged = judge_stream(games, ply_limit)
    counts = judged.groupBy("part").agg(*reports.part_counts())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(report))

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_part_report(spark: SparkSession, report: str) -> DataFrame:
    """The current report table with the corruption rate."""
    return reports.part_report_from_counts(spark.read.parquet(report))
