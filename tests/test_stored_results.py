"""Checks of what was stored: recorded results and an earlier clean output."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from plyscrub import jobs
from plyscrub.operators import replay
from plyscrub.plans import clean
from plyscrub.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_result_conflicts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    want = []
    for r in replay.judge_games(read_table(spark, base, "game_moves")).select("game_id", "Result", *replay.VERDICT_COLUMNS).collect():
        if r.is_valid and r.ending:
            right = ("0-1", "1-0")[r.plies_applied % 2] if r.ending == "checkmate" else "1/2-1/2"
            if r.Result != right:
                want.append((str(r.game_id), right))
    assert sorted((str(r.game_id), r.expected) for r in jobs.find_result_conflicts(spark, base).collect()) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaning_again_changes_nothing_more(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    judged = replay.judge_packed(read_table(spark, base, "clean_games"))
    lost = {r.part: r for r in jobs.clean_idempotence_check(spark, base).collect()}
    kept = clean.clean_rows(judged).drop(*replay.VERDICT_COLUMNS).cache()
    assert clean.rows_lost_again(replay.judge_packed(kept)).count() == 0
    left = {r.part: r["count"] for r in kept.groupBy("part").count().collect()}
    for r in judged.groupBy("part").agg(F.count("*").alias("n"), F.count("reason").alias("bad")).collect():
        assert (r.part in lost) == (r.bad > 0)
        if r.bad:
            assert (lost[r.part].n_rows, lost[r.part].n_corrupt, lost[r.part].n_kept) == (r.n, r.bad, left.get(r.part, 0))


def test_file_damaged_in_the_middle(spark, data_dir):
    """The bytes are overwritten for the test; the file's footer stays readable."""
    games = read_table(spark, os.path.join(data_dir, "sf0.001"), "game_moves")
    dataset = os.path.join(tempfile.mkdtemp(prefix="plyscrub-case-"), "game_moves")
    games.repartition("part").write.partitionBy("part").parquet(dataset)
    part = games.agg(F.min("part")).first()[0]
    [file] = glob.glob(f"{dataset}/part={part}/*.parquet")
    with open(file, "r+b") as f:
        f.seek(4)
        f.write(b"\xff" * 2000)
    os.remove(os.path.join(os.path.dirname(file), f".{os.path.basename(file)}.crc"))
    rows = {r.part: r for r in clean.clean_readable_files(spark, dataset, games.schema, games.select("part")).collect()}
    assert rows[part].status == "unreadable" and rows[part].error and rows[part].n_games == 0
    assert all(r.status == "ok" for p, r in rows.items() if p != part)
    assert sum(r.n_games for r in rows.values()) == games.where(F.col("part") != part).count()
