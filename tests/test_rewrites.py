"""In-place rewrites that stop half-way lose no row."""

import os
import shutil
from collections import Counter

import pytest

from plyscrub.plans import clean
from plyscrub.sources.tables import read_table


def test_stopped_rewrite_is_finished(spark, data_dir, tmp_path, monkeypatch):
    games = read_table(spark, os.path.join(data_dir, "sf0.001"), "game_moves")
    dataset = str(tmp_path / "games")
    clean.import_dataset(games, dataset)
    replace = clean.replace_parts
    want = Counter(r[:3] for r in clean.drop_corrupted(clean.replay.judge_games(games)).select("part", "game_id", "W1").collect())

    def stop_after_one_part(staged, dataset, emptied):
        first, second = sorted(r.part for r in staged.select("part").distinct().collect())[:2]
        replace(staged.where(f"part = {first}"), dataset, [])
        shutil.rmtree(os.path.join(dataset, f"part={second}"))  # gone, and its new rows not yet in place
        raise InterruptedError

    monkeypatch.setattr(clean, "replace_parts", stop_after_one_part)
    with pytest.raises(InterruptedError):
        clean.rewrite_dirty_parts(spark, dataset)
    monkeypatch.setattr(clean, "replace_parts", replace)
    held = lambda: Counter(tuple(r) for r in spark.read.schema(games.schema).parquet(dataset).select("part", "game_id", "W1").collect())
    assert held() != want
    finished = clean.rewrite_dirty_parts(spark, dataset)
    assert held() == want and finished.where("action = 'rewritten'").count() > 1
    assert clean.rewrite_dirty_parts(spark, dataset).where("action <> 'unchanged'").count() == 0
    assert held() == want
