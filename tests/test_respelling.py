"""Respelling of moves, against a plain loop and as a table that can be cleaned."""

import collections
import os
import re

from plyscrub import jobs
from plyscrub.functions.notation import SAN_FORM
from plyscrub.operators import replay, respelling
from plyscrub.sources.tables import read_table
from tests.games import wide_schema

ACCEPTED = re.compile(SAN_FORM.replace(r"\z", r"\Z"))


def by_hand(token):
    token = re.sub(r"^[0-9]+\.+", "", "".join(token.split()))
    token = token.rstrip("+#!?").removesuffix("e.p.")
    return token.translate(str.maketrans("♔♚♕♛♖♜♗♝♘♞", "KKQQRRBBNN", "♙♟"))


def test_spellings(spark):
    cells = ["1.e4", " e5!?", "♘f3", "2...♞c6", "♙d4 ", "exd6 e.p.", "nf3", "1.", "Qxf7++", "O-O", None, "", "XYZ", "e4!"]
    games = spark.createDataFrame([("a", 1, "13", *cells)], wide_schema(len(cells)))
    [r] = respelling.respell(games).collect()
    assert r._cells[:len(cells)] == ["e4", "e5", "Nf3", "Nc6", "d4", "exd6", "nf3", "1.", "Qxf7", "O-O", None, "", "XYZ", "e4!"]
    assert r.n_replaced == 7


def test_repaired_table(spark, data_dir, tmp_path):
    base, dst = os.path.join(data_dir, "odd"), str(tmp_path)
    found = collections.defaultdict(collections.Counter)
    for r in jobs.find_malformed_moves(spark, base).collect():
        new = by_hand(r.token)
        found[r.part, r.game_id][bool(new and ACCEPTED.match(new))] += 1
    want = collections.Counter({key: n[True] for key, n in found.items() if n[True]})
    rows, got = jobs.repair_notation(spark, base, dst).collect(), collections.Counter()
    for r in rows:
        got[r.part, r.game_id] += r.n_replaced
        assert r.is_valid or not r.was_valid
    assert got == want and any(r.is_valid and not r.was_valid for r in rows)
    before, after = read_table(spark, base, "game_moves"), read_table(spark, dst, "game_moves")
    assert after.columns == before.columns and after.count() == before.count()
    valid = [replay.judge_games(games).where("is_valid").count() for games in (before, after)]
    assert valid[1] - valid[0] == sum(r.is_valid and not r.was_valid for r in rows)
    assert respelling.respell(after).where("n_replaced > 0").count() == 0
