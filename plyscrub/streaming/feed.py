"""The live broadcast feed as streams: messages kept once, and games judged as they end.

Delivery is at least once, so one message can arrive several times, in any order. The
table of messages holds each once, as it was received first. A micro-batch is merged
into it: messages lie in buckets of neighbouring ids, and only the buckets with new
messages are replaced, from a staged copy that survives a stop. The table itself is
all the stream needs to remember, so no state grows beside it.

Hourly counts take two steps. The first keeps the messages that are on time, by the
latest move seen before each; the second counts them in windows, whose state Spark drops
once the watermark has passed and the window is written.

Games are judged by a stream of their own. Its state holds the plies of every open game; the
end message releases the game once, and what arrives for it later is ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plyscrub.operators.feed import (FEED_COLUMNS, LATE_AFTER, archive_rows, dedupe_messages, hourly_move_counts, is_end,
                                     is_move, judge_finished, late_messages)
from plyscrub.session import discard, exists, materialize, ship_package

#: An open game: per message its ply, token and arrival. ``ended`` marks a game already released.
OPEN_GAME = "ended boolean, plies array<int>, sans array<string>, arrivals array<bigint>, msg_ids array<bigint>"
FINISHED_GAME = "game_id string, max_ply int, moves array<string>, result string, finished_us bigint"


#: Message ids in one bucket of the message table.
BUCKET_IDS = 1 << 20
BUCKET = f"msg_id div {BUCKET_IDS}"


def merge_messages(batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge a micro-batch into the message table at ``out``; repeating it changes nothing."""
    spark = batch.sparkSession
    batch = materialize(dedupe_messages(batch).withColumn("bucket", F.expr(BUCKET)), "feed-batch")
    # Ids rise with time, so the messages of a batch lie in few buckets.
    buckets = [r.bucket for r in batch.select("bucket").distinct().collect()]
    if not buckets:
        return
    # Replacing a bucket removes it first. After a stop in between, the staged copy still has its rows.
    staged = os.path.join(out, "_staged", str(batch_id))
    made_here = not exists(spark, os.path.join(staged, "_SUCCESS"))
    if made_here:
        rows = batch
        if exists(spark, out):
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(out).where(F.col("bucket").isin(buckets)))
        dedupe_messages(rows).withColumn("bucket", F.expr(BUCKET)).write.mode("overwrite").parquet(staged)
    (spark.read.schema(batch.schema).parquet(staged).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(out))
    if made_here:
        discard(spark, staged)


def start_feed_dedupe(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the first-received copy of every message of a streaming feed in the table at ``out``."""
    return _start(feed.writeStream.foreachBatch(lambda batch, batch_id: merge_messages(batch, batch_id, out)), checkpoint, trigger)


def read_deduped(spark: SparkSession, out: str) -> DataFrame:
    """The message table: one row per message."""
    return spark.read.parquet(out).select(FEED_COLUMNS)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_keeping_on_time(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start writing the moves that arrive on time to ``out/on_time``; the feed must come in order of arrival.

    ``out/latest`` keeps the latest ``sent_at`` of each micro-batch, from which the next
    ones go on. A repeated micro-batch replaces its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, seen = batch.sparkSession, os.path.join(out, "latest")
        latest = None
        if exists(spark, seen):
            latest = spark.read.parquet(seen).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        messages = materialize(dedupe_messages(batch), "feed-batch")
        on_time = messages.join(late_messages(messages, latest=latest).select("msg_id"), "msg_id", "left_anti").where(is_move())
        on_time.select("msg_id", "game_id", "sent_at").write.mode("overwrite").parquet(os.path.join(out, "on_time", f"batch_id={batch_id}"))
        messages.agg(F.max("sent_at").alias("latest")).write.mode("overwrite").parquet(os.path.join(seen, f"batch_id={batch_id}"))

    return _start(feed.writeStream.foreachBatch(write), checkpoint, trigger)


def start_hourly_counts(moves: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start writing the moves and games of each hour to ``out``, once, when the watermark passes the hour's end.

    A game's moves are counted before its hour is, so no task holds all games of an hour.
    """
    hour = F.window("sent_at", "1 hour")
    once = moves.withWatermark("sent_at", LATE_AFTER).dropDuplicatesWithinWatermark(["msg_id"])
    of_game = once.groupBy(hour.alias("hour"), "game_id").agg(F.count(F.lit(1)).alias("n"))
    counts = of_game.groupBy(F.window("hour", "1 hour").alias("w")).agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_games"))
    counts = counts.select(F.col("w.start").alias("window_start"), "n_moves", "n_games")
    return _start(counts.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def read_hourly_counts(spark: SparkSession, on_time: str, counts: str) -> DataFrame:
    """Counts of all hours: those written, and those still open as they stand."""
    written = spark.read.schema("window_start timestamp, n_moves long, n_games long").parquet(counts)
    closed = written.agg(F.max("window_start") + F.expr("interval 1 hour")).first()[0]
    moves = spark.read.parquet(on_time)
    if closed:
        moves = moves.where(F.col("sent_at") >= F.lit(closed))
    return written.unionByName(hourly_move_counts(moves.dropDuplicates(["msg_id"])))


def release_finished(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add a game's new messages to its state; return the game when its first end message arrives.

    Of several messages for one ply the one received first counts, then the smaller
    ``msg_id``. Plies received later than the end message are left out.
    """
    ended, *columns = state.get if state.exists else (False, [], [], [], [])
    if ended:
        return
    # Of each message the copy received first, whatever else differs in the others.
    first = {msg_id: (arrival, ply, san) for ply, san, arrival, msg_id in zip(*columns)}
    end = None
    for rows in batches:
        for kind, ply, san, result, sent, arrival, msg_id in zip(*(rows[c] for c in (
                "kind", "ply", "san", "result", "sent_us", "received_us", "msg_id"))):
            if kind == "end":
                end = min(end or (arrival, msg_id, result, sent), (arrival, msg_id, result, sent), key=lambda m: m[:2])
            elif msg_id not in first or arrival < first[msg_id][0]:
                first[msg_id] = (arrival, ply, san)
    if end is None:
        arrivals, plies, sans = zip(*first.values()) if first else ((), (), ())
        state.update((False, [int(p) for p in plies], list(sans), [int(a) for a in arrivals], [int(m) for m in first]))
        return
    state.update((True, [], [], [], []))
    in_time = {}
    for msg_id, (arrival, ply, san) in sorted(first.items(), key=lambda m: (m[1][0], m[0])):
        if ply >= 1 and arrival <= end[0]:
            in_time.setdefault(ply, san)
    last = int(max(in_time, default=0))
    yield pd.DataFrame({"game_id": [key[0]], "max_ply": [last], "moves": [[in_time.get(p) for p in range(1, last + 1)]],
                        "result": [end[2]], "finished_us": [end[3]]})


def start_judging_games(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start judging every broadcast game once, when its end message arrives.

    Messages may come several times; of each, the copy received first counts.
    ``out/judged`` receives all finished games with their verdict, ``out/archive`` the
    playable ones in archive form and ``out/quarantine`` the others. A micro-batch that
    is repeated after a stop replaces its own output, so no game is written twice.
    """
    ship_package(feed.sparkSession)
    useful = feed.where(is_end() | is_move()).select(
        "game_id", "kind", F.coalesce("ply", F.lit(0)).alias("ply"), "san", "result",
        F.unix_micros("sent_at").alias("sent_us"), F.unix_micros("received_at").alias("received_us"), "msg_id")
    games = useful.groupBy("game_id").applyInPandasWithState(
        release_finished, FINISHED_GAME, OPEN_GAME, "append", "NoTimeout")

    def write(batch: DataFrame, batch_id: int) -> None:
        finished = batch.select("game_id", "max_ply", "moves", "result", F.lit(True).alias("finished"),
                                F.timestamp_micros("finished_us").alias("finished_at"))
        judged = judge_finished(finished)
        path = lambda name: os.path.join(out, name, f"batch_id={batch_id}")
        judged.write.mode("overwrite").parquet(path("judged"))
        judged = batch.sparkSession.read.schema(judged.schema).parquet(path("judged"))
        archive_rows(judged).write.mode("overwrite").parquet(path("archive"))
        judged.where(~F.col("is_valid")).write.mode("overwrite").parquet(path("quarantine"))

    return _start(games.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)
