"""Greedy sharding moves the small table of weights to the rows, never the rows to every executor."""

from pyspark.sql import functions as F

from plyscrub.operators import shards


def test_rows_are_not_broadcast(spark, tmp_path):
    path = str(tmp_path / "games")
    spark.range(200).select(F.lit(1).alias("part"), F.col("id").cast("string").alias("game_id"),
                            (F.col("id") % 9).cast("string").alias("PlyCount")).write.parquet(path)
    sharded = shards.greedy_shards(spark.read.parquet(path), shards.ply_weight(F.col("PlyCount")), 4, [F.col("game_id")])
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    totals = [r.total_weight for r in shards.shard_totals(sharded).collect()]
    assert sum(totals) == sum(k % 9 for k in range(200)) and max(totals) - min(totals) <= 8
