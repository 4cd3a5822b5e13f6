"""The opening book against the position trace, with en-passant squares checked by the listed legal moves."""

import collections
import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plyscrub.operators import replay
from plyscrub.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_book_adds_up_the_traces(spark, data_dir, folder):
    games = read_table(spark, os.path.join(data_dir, folder), "game_moves").limit(150)
    games = spark.createDataFrame(games.collect(), games.schema).withColumn("game_id", F.monotonically_increasing_id().cast("string"))
    games = games.cache()
    result = {r.game_id: r.Result for r in games.select("game_id", "Result").collect()}
    valid = {r.game_id for r in replay.validate_games(games).where("is_valid").collect()}
    played = set()
    for r in replay.position_trace(games).collect():
        if r.game_id in valid:
            board, side, castling, ep = r.fen.split()[:4]
            squares = {}
            for rank, row in zip("87654321", board.split("/")):
                cells = "".join("." * int(c) if c.isdigit() else c for c in row)
                squares |= {f + rank: c for f, c in zip("abcdefgh", cells)}
            legal = any(m[2:4] == ep and squares[m[:2]] in "Pp" and m[0] != ep[0] for m in r.legal_moves)
            played.add((r.game_id, " ".join([board, side, castling, ep if legal else "-"]), r.uci))
    want = collections.defaultdict(lambda: [0, 0, 0, 0])
    for game, position, uci in played:
        want[position, uci][0] += 1
        if result[game] in ("1-0", "1/2-1/2", "0-1"):
            want[position, uci][("1-0", "1/2-1/2", "0-1").index(result[game]) + 1] += 1
    assert want and {(r[0], r[1]): list(r[2:]) for r in replay.opening_book(games).collect()} == dict(want)


def test_moves_are_counted_before_the_shuffle():
    games = pa.RecordBatch.from_pydict({"Result": ["1-0", "0-1", None, "1-0"], "ply_count": [1, 1, 1, 2], "cells": [["e4"], ["e4"], ["e4"], ["e4"]]})
    (counted,) = replay._count_moves(replay.PLY_LIMIT)([games])
    # The last game lacks a move, so it is not playable.
    assert [[*row.values()][1:] for row in counted.to_pylist()] == [["e2e4", 3, 1, 0, 1]]
