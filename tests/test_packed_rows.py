"""Games travel packed: without empty slots, dealt without a sort, and joined only where keys need it."""

from pyspark.sql import types as T

from plyscrub import jobs
from plyscrub.functions.notation import TURN_KEYS
from plyscrub.operators import dedupe, replay, reports, shape
from plyscrub.plans import clean


def wide(spark, *games):
    """Games (id, length, cells) as the wide table."""
    schema = T.StructType([T.StructField("game_id", T.StringType()), T.StructField("part", T.IntegerType()), T.StructField("PlyCount", T.StringType()),
                           *(T.StructField(k, T.StringType()) for k in TURN_KEYS)])
    return spark.createDataFrame([(i, 1, n, *cells, *[None] * (len(TURN_KEYS) - len(cells))) for i, n, cells in games], schema)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_empty_slots_after_the_last_cell_are_cut(spark):
    games = wide(spark, ("a", "2", ["e4", None, "", None]), ("b", "0", []), ("c", "400", ["e4"] * 400))
    packed = shape.pack_turns(games)
    assert {r.game_id: len(r._cells) for r in packed.collect()} == {"a": 3, "b": 0, "c": 400}
    back = shape.unpack_turns(packed)
    assert back.columns == games.columns and back.exceptAll(games).isEmpty() and games.exceptAll(back).isEmpty()


def test_games_are_dealt_once_and_unsorted(spark):
    text = plan(replay.judge_games(wide(spark, ("a", "1", ["e4"]))))
    assert "RoundRobin" not in text and text.count("REPARTITION_BY_NUM") == 1 and "_replay" not in text


def test_games_are_sorted_by_part_while_packed(spark, tmp_path):
    judged = clean.stage(replay.judge_games(wide(spark, ("a", "1", ["e4"]), ("a", "1", ["e5"]), ("b", "1", ["d4"]), (None, "1", ["c4"]))),
                         str(tmp_path / "verdicts"))
    kept = clean.kept_rows(judged)
    assert "SortMergeJoin" not in plan(kept)
    stored = clean.stage_by_part(kept, str(tmp_path / "clean"))
    assert {(r.game_id, r.W1) for r in stored.collect()} == {("b", "d4"), (None, "c4")}
    assert {r.W1 for r in clean.stage_by_part(reports.rejected(judged), str(tmp_path / "rejects")).collect()} == {"e5"}


def test_whole_table_jobs_carry_packed_rows(spark, tmp_path, monkeypatch):
    wide(spark, ("a", "1", ["e4!"]), ("b", "1", ["e4"])).coalesce(1).write.parquet(str(tmp_path / "game_moves.parquet"))
    base = str(tmp_path)
    # The report on respelled games reads the stored rows, not the wide table once more.
    repaired = jobs.repair_notation(spark, base, str(tmp_path / "out"))
    assert "W200" not in plan(repaired)
    assert [tuple(r) for r in repaired.collect()] == [(1, "a", 1, False, True)]
    # Rows are chosen while packed.
    chosen = jobs.stratified_sample_by_part(spark, base)
    assert "element_at" in plan(chosen) and chosen.count() == 2
    # Games are dealt over tasks before they are held in memory.
    monkeypatch.setattr(reports, "throughput_metrics", lambda games, judge: games)
    assert jobs.throughput_metrics(spark, base).rdd.getNumPartitions() >= 8


def test_rows_of_shared_ids_are_joined_packed(spark):
    found = dedupe.duplicate_game_ids(wide(spark, ("a", "1", ["e4"]), ("a", "1", ["e5"]), ("b", "1", ["d4"])))
    assert "element_at" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("a", 2, 2, 1, 1)]


def test_parts_are_replaced_from_packed_games(spark, tmp_path):
    dataset, games = str(tmp_path / "games"), wide(spark, ("a", "1", ["e4"]), ("b", "1", ["d4"]))
    clean.import_dataset(games, dataset)
    clean.replace_parts(shape.pack_turns(games.where("game_id = 'b'")), dataset, [])
    stored = spark.read.parquet(dataset)
    assert sorted(stored.columns) == sorted(games.columns) and [r.W1 for r in stored.collect()] == ["d4"]


def test_only_wanted_columns_of_a_trace(spark):
    games = wide(spark, ("a", "2", ["e4", "e5"]), ("b", "2", ["e4", "c5"]))
    fens = replay.position_trace(games, columns=["fen"])
    assert fens.columns == ["fen"] and sorted(fens.collect()) == sorted(replay.position_trace(games).select("fen").collect())


def test_joined_cells_come_back_as_they_were(spark):
    # Made-up cells: the last lists hold the marks between joined cells and for NULL.
    lists = [["e4", None, "", "e5"], [None], [""], [], None, ["a\x1fb", "c"], ["\x1e", None]]
    games = spark.createDataFrame([(k, cells) for k, cells in enumerate(lists)], "game_id int, _cells array<string>")
    seen = []

    def shuffle(df):
        seen.extend(r._cells.text for r in df.orderBy("game_id").collect())
        return df.repartition(3)

    back = {r.game_id: r._cells for r in shape.shuffled_joined(games, shuffle).collect()}
    assert back == dict(enumerate(lists)) and [t is None for t in seen] == [False] * 3 + [True] * 4


def test_verdicts_are_written_without_a_sort(spark, tmp_path):
    clean.clean_dataset(spark, wide(spark, ("a", "1", ["e4"]), ("b", "1", ["e5"])), str(tmp_path))
    assert not list((tmp_path / "verdicts").glob("part=*")) and list((tmp_path / "clean").glob("part=*"))


def test_shards_are_written_from_packed_games(spark, tmp_path):
    wide(spark, ("a", "1", ["e4"]), ("b", "1", ["e5"]), ("c", "1", ["d4"])).write.parquet(str(tmp_path / "game_moves.parquet"))
    report = jobs.write_balanced_shards(spark, str(tmp_path), dst=str(tmp_path / "out")).collect()
    assert sum(r.n_games for r in report) == 2
    # The verdicts, packed, and the shards: no further copy with a column for each ply.
    assert {p.name for p in (tmp_path / "out").iterdir()} == {"verdicts", "shards"}
    assert {r.W1 for r in spark.read.parquet(str(tmp_path / "out" / "shards")).collect()} == {"e4", "d4"}
