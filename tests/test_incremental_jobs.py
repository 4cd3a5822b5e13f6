"""Sharding, run-log reports, incremental cleaning, archive upsert, streaming and UCI
replay, each checked against a brute-force or independent version of the same result.
"""

import collections
import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from plyscrub.operators import replay, reports, runlog, shards
from plyscrub.operators.shape import CELLS
from plyscrub.operators.shape import pack_turns
from plyscrub.sources.tables import read_table, stream_table
from plyscrub.streaming import clean as streaming

CUTOFF = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def _scratch():
    return tempfile.mkdtemp(prefix="plyscrub-case-")


def _rows(df, cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_greedy_shards_match_a_sequential_loop(spark, base):
    games = read_table(spark, base, "game_moves").select("part", "game_id", "PlyCount")
    order = [F.col("part").asc(), F.col("game_id").asc_nulls_last(), F.col("PlyCount").asc_nulls_last()]
    got = shards.greedy_shards(games, shards.ply_weight(F.col("PlyCount")), 16, order)
    rows = got.select("part", "game_id", "PlyCount", "weight", "shard").collect()
    # Brute force: the literal longest-first loop over the same order.
    ordered = sorted(rows, key=lambda r: (-r.weight, r.part, r.game_id is None, r.game_id or "",
                                          r.PlyCount is None, r.PlyCount or ""))
    totals = [0] * 16
    want = collections.Counter()
    for r in ordered:
        s = min(range(16), key=lambda i: (totals[i], i))
        totals[s] += r.weight
        want[(r.part, r.game_id, r.weight, s)] += 1
    assert collections.Counter((r.part, r.game_id, r.weight, r.shard) for r in rows) == want


def test_snake_shards_stay_within_one_weight(spark, base):
    games = read_table(spark, base, "game_moves").select("part", "game_id", "PlyCount")
    got = shards.balanced_shards(games, shards.ply_weight(F.col("PlyCount")), 16)
    assert got.count() == games.count()
    totals = [r.t for r in got.groupBy("shard").agg(F.sum("weight").alias("t")).collect()]
    heaviest = got.agg(F.max("weight")).first()[0]
    assert max(totals) - (min(totals) if len(totals) == 16 else 0) <= heaviest


def test_run_history_matches_sql(spark, base):
    got = runlog.run_history(read_table(spark, base, "run_log"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW run_log AS SELECT * FROM read_parquet('{base}/run_log.parquet')")
    want = con.execute("""
        WITH e AS (SELECT DISTINCT * FROM run_log)
        SELECT part, count(DISTINCT run_id), count(*), count(*) FILTER (WHERE status = 'failed'),
               sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE finished_at IS NOT NULL) / 1e6,
               arg_max(status, (run_id, attempt, started_at)),
               count(*) FILTER (WHERE finished_at IS NULL)
        FROM e GROUP BY part""").fetchall()
    norm = lambda rows: sorted((r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 3), r[5], r[6])
                               for r in rows)
    assert norm([tuple(r) for r in got.collect()]) == norm(want)


def test_unfinished_parts_match_sql(spark, base):
    log = read_table(spark, base, "run_log")
    games = read_table(spark, base, "game_moves")
    got = sorted(tuple(r) for r in runlog.unfinished_parts(log, games).collect())
    con = duckdb.connect()
    con.execute(f"CREATE VIEW run_log AS SELECT * FROM read_parquet('{base}/run_log.parquet')")
    con.execute(f"CREATE VIEW game_moves AS SELECT part FROM read_parquet('{base}/game_moves.parquet')")
    want = con.execute("""
        WITH e AS (SELECT DISTINCT * FROM run_log WHERE run_id = (SELECT max(run_id) FROM run_log)),
             p AS (SELECT DISTINCT part FROM game_moves)
        SELECT p.part, (SELECT arg_max(status, (attempt, started_at)) FROM e WHERE e.part = p.part)
        FROM p WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.part = p.part AND e.status IN ('done', 'empty'))
        """).fetchall()
    assert got == sorted(want)


def _fingerprints(df):
    cols = sorted(c for c in df.columns if c != "batch_id")
    return collections.Counter(r[0] for r in df.select(F.xxhash64(*[F.col(f"`{c}`") for c in cols])).collect())


def test_streaming_report_equals_the_batch_report(spark, base):
    out = _scratch()
    q = streaming.start_streaming_part_report(stream_table(spark, base, "game_moves"), f"{out}/report",
                                              f"{out}/cp", {"availableNow": True})
    q.awaitTermination()
    got = sorted(tuple(r) for r in streaming.read_part_report(spark, f"{out}/report")
                 .select("part", "n_games", "n_corrupt", "corrupt_pct", "declared_plies", "plies_applied").collect())
    want = sorted(tuple(r) for r in reports.part_report(replay.judge_games(read_table(spark, base, "game_moves")))
                  .collect())
    assert got == want


def test_streaming_clean_routes_every_row_once(spark, base):
    out = _scratch()
    q = streaming.start_streaming_clean(stream_table(spark, base, "game_moves"), f"{out}/sinks", f"{out}/cp",
                                        {"availableNow": True})
    q.awaitTermination()
    got = {r.part: (r.n_clean, r.n_rejected) for r in streaming.routed_counts(spark, f"{out}/sinks").collect()}
    judged = replay.judge_games(read_table(spark, base, "game_moves"))
    want = {r.part: (r.v, r.n - r.v) for r in judged.groupBy("part").agg(
        F.count_if("is_valid").alias("v"), F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_coordinate_replay_agrees_with_san(spark, base):
    games = read_table(spark, base, "game_moves")
    converted = replay.with_uci_moves(games)
    meta = converted.schema[CELLS].metadata
    cells = F.transform(CELLS, lambda x, i: F.coalesce(F.try_element_at("uci_moves", i + 1), x))
    uci = converted.withColumn(CELLS, cells.alias(CELLS, metadata=meta)).drop("uci_moves", "is_valid")
    a = _rows(replay.validate_games(games), ["is_valid", "plies_applied", "ending"])
    b = _rows(replay.validate_games(uci, notation="uci"), ["is_valid", "plies_applied", "ending"])
    assert a == b


def test_throughput_counts(spark, base):
    games = read_table(spark, base, "game_moves")
    row = reports.throughput_metrics(pack_turns(games), replay.judge_games).first()
    assert row.n_games == games.count()
    assert row.n_parts == games.select("part").distinct().count()
    assert row.elapsed_s > 0 and row.games_per_s > 0
