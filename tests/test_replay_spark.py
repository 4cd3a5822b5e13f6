"""Replay as a Spark job: verdicts, table-level cases and the plan it runs as."""

import os

import pytest
from pyspark.sql import functions as F

from plyscrub import jobs
from plyscrub.operators import replay, reports
from plyscrub.plans import clean
from tests.games import CATALOGUE, long_game_without_draws, wide_rows, wide_schema


@pytest.fixture(scope="module")
def catalogue(spark):
    rows, cols = wide_rows(CATALOGUE)
    return spark.createDataFrame(rows, cols)


def test_catalogue_verdicts(catalogue):
    got = {r.game_id: r for r in replay.validate_games(catalogue).collect()}
    for name, n, cells, reason, fail_ply, applied, ending in CATALOGUE:
        r = got[name]
        assert (r.reason, r.fail_ply, r.plies_applied, r.ending) == (reason, fail_ply, applied, ending), name
        assert r.is_valid == (reason is None)


def test_fail_token_is_the_cell_as_stored(catalogue):
    got = {r.game_id: r for r in reports.reject_log(replay.judge_games(catalogue)).collect()}
    assert got["empty_cell"].fail_token == "" and got["empty_cell"].fail_turn == "W2"
    assert got["null_cell"].fail_token is None and got["null_cell"].fail_turn == "B1"
    assert got["garbage"].fail_token == "XYZ123"
    assert got["null_count"].fail_ply is None and got["null_count"].fail_turn is None


def test_column_order_and_partitioning_do_not_matter(catalogue):
    base = {r.game_id: tuple(r) for r in replay.validate_games(catalogue).collect()}
    shuffled = catalogue.select(*reversed(catalogue.columns)).repartition(5)
    assert {r.game_id: tuple(r) for r in replay.validate_games(shuffled).collect()} == base


def _table(spark, rows, width=6):
    fixed = [(g, 1, n, *(list(c) + [""] * (width - len(c)))) for g, n, c in rows]
    return spark.createDataFrame(fixed, wide_schema(width))


def _corrupt(df):
    return {r.game_id for r in reports.corrupted_ids(replay.judge_games(df)).collect()}


def test_table_level_cases(spark):
    assert _corrupt(_table(spark, [])) == set()
    assert _corrupt(_table(spark, [("Game1", "4", "e4 e5 Nf3 Nc6".split()), ("Game2", "4", "d4 d5 Nf3 Nf6".split()),
                                   ("Game3", "6", "Nf3 Nf6 d4 e6 c4 Bb4+".split())])) == set()
    assert _corrupt(_table(spark, [("Bad1", "2", ["e5", "e5"]), ("Bad2", "2", ["XYZ", "e5"]),
                                   ("Bad3", "2", ["e4", ""])])) == {"Bad1", "Bad2", "Bad3"}
    assert _corrupt(_table(spark, [("Good1", "4", "e4 e5 Nf3 Nc6".split()), ("Bad1", "2", ["e5", "e5"]),
                                   ("Bad2", "4", ["e4", "", "Nf3", "Nc6"]),
                                   ("Good2", "2", "d4 d5 Nf3 Nf6".split())])) == {"Bad1", "Bad2"}


def test_missing_length_column_rejects_every_row(spark):
    df = spark.createDataFrame([("Game1", 1, "e4", "e5"), ("Game2", 1, "d4", "d5")],
                               "game_id string, part int, W1 string, B1 string")
    got = replay.judge_games(df).select("game_id", "reason").collect()
    assert {(r.game_id, r.reason) for r in got} == {("Game1", "missing_ply_count_column"),
                                                    ("Game2", "missing_ply_count_column")}


def test_ply_limit_and_unlimited(spark):
    moves = long_game_without_draws()
    rows, cols = wide_rows([("at399", 399, moves), ("at400", 400, moves), ("after", 4, ["e4", "e5", "Nf3", "Nc6"])])
    df = spark.createDataFrame(rows, cols)
    got = {r.game_id: r for r in replay.validate_games(df).collect()}
    assert got["at399"].is_valid and got["at399"].plies_applied == 399
    assert (got["at400"].reason, got["at400"].fail_ply, got["at400"].plies_applied) == ("too_long", 400, 400)
    assert got["after"].is_valid
    free = {r.game_id: r for r in replay.validate_games(df, ply_limit=None).collect()}
    assert free["at400"].is_valid and free["at400"].plies_applied == 400


def test_cleaning_partitions_the_input_and_is_idempotent(spark, catalogue):
    dup = catalogue.unionByName(catalogue.where(F.col("game_id") == "short").withColumn("PlyCount", F.lit("3")))
    judged = replay.judge_games(dup)
    kept = clean.drop_corrupted(judged)
    assert kept.count() + judged.where(F.col("reason").isNotNull()).count() <= dup.count()
    again = clean.drop_corrupted(replay.judge_games(kept))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, kept.collect()))
    assert kept.where(F.col("game_id") == "mate").count() == 1


def test_replay_plan_has_one_python_node_and_no_shuffle(spark, data_dir):
    games = spark.read.parquet(os.path.join(data_dir, "sf0.001", "game_moves.parquet"))
    # Parts are selected before the replay, so the filter reaches the Parquet scan;
    # filtering on the verdict afterwards must not replay the rows a second time.
    judged = replay.judge_games(games.where(F.col("part") == 2), spread_rows=False)
    bad = judged.where(~F.col("is_valid")).select("game_id", "reason")
    plan = bad._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(part), EqualTo(part,2)]" in plan


def test_catalogue_joined_to_orders_matches_published_totals(spark, data_dir):
    """Each order gets the catalogue case o_orderkey % 35; the totals are known per scale."""
    rows, _ = wide_rows(CATALOGUE, width=200)
    cases = spark.createDataFrame([(i, *r[2:]) for i, r in enumerate(rows)], wide_schema(200, ("case int",)))
    orders = spark.read.parquet(os.path.join(data_dir, "sf0.001", "orders.parquet"))
    games = (orders.select((F.col("o_orderkey") % 35).alias("case"),
                           F.concat(F.lit("g"), F.col("o_orderkey").cast("string")).alias("game_id"),
                           (F.col("o_custkey") % 10 + 1).cast("int").alias("part"), "o_orderdate")
             .join(F.broadcast(cases), "case").drop("case"))
    totals = replay.judge_games(games).agg(
        F.count(F.lit(1)), F.count_if(F.col("reason").isNotNull()), F.sum("plies_applied")).collect()[0]
    assert tuple(totals) == (1500, 728, 11476)


def test_jobs_read_whole_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    n = spark.read.parquet(os.path.join(base, "game_moves.parquet")).count()
    assert jobs.validate_games(spark, base).count() == n
    report = jobs.part_report(spark, base).agg(F.sum("n_games")).collect()[0][0]
    assert report == n
