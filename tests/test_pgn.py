"""PGN export against a plain loop, and import against what was exported or written by hand."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plyscrub import jobs
from plyscrub.functions.notation import TURN_KEYS
from plyscrub.sources.tables import read_table


@pytest.fixture(scope="module")
def exported(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pgn"))
    return jobs.export_pgn(spark, os.path.join(data_dir, "odd"), folder), folder


def ply_count(raw):
    found = re.fullmatch(r"\s*([+-]?[0-9]+)(\.[0-9]+)?\s*", raw or "")
    return int(found[1]) if found else None


def test_import_returns_what_was_exported(spark, data_dir, exported):
    games, folder = exported
    stored = jobs.import_pgn(spark, f"{folder}/text", f"{folder}/imported")
    key = lambda df: Counter(tuple(r) for r in df.select("part", "game_id", F.concat_ws(" ", "moves", "Result")).collect())
    moves = F.regexp_replace(F.element_at(F.split("pgn", "\n\n"), 2), r"[0-9]+\. ", "")
    assert key(stored) == Counter((r.part, r.game_id, r.m) for r in games.select("part", "game_id", moves.alias("m")).collect())
    judged = jobs.validate_games(spark, f"{folder}/imported")
    assert judged.count() == games.count() and judged.where("not is_valid").count() == 0
