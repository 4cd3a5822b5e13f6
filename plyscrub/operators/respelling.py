"""Winning back moves that are only spelled differently: with marks, move numbers or figurines.

Only cells within the declared length that fit no accepted notation are looked at, and
only those that fit one afterwards are replaced, so a playable game stays playable and a
second pass replaces nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscrub.functions.notation import is_well_formed_san
from plyscrub.operators import replay
from plyscrub.operators.shape import CELLS, clip, pack_turns, with_ply_count
from plyscrub.session import ship_package

# White and black figurines and the letters they stand for; pawns have none.
FIGURINES, LETTERS = "♔♚♕♛♖♜♗♝♘♞♙♟", "KKQQRRBBNN"


def plain_spelling(token: Column) -> Column:
    """A move without white space, its number, closing marks and ``e.p.``, and with letters for figurines."""
    for extra in (r"(?U)\s+", r"\A[0-9]+\.+", r"[+#!?]+\z", r"e\.p\.\z"):
        token = F.regexp_replace(token, extra, "")
    return F.translate(token, FIGURINES, LETTERS)


def respell(wide: DataFrame) -> DataFrame:
    """The game table, packed, with ``ply_count``, its respelled cells and their number ``n_replaced``.

    ``before`` holds the cells as they were.
    """
    games = pack_turns(with_ply_count(wide))
    # Few games have an odd cell; all others are left after one look at each cell.
    read = clip(F.slice(CELLS, 1, replay.PLY_LIMIT), F.col("ply_count"))
    suspect = F.exists(read, lambda cell: (cell != "") & ~is_well_formed_san(cell))

    def better(cell: Column, at: Column) -> Column:
        new = plain_spelling(cell)
        odd = (at < F.col("ply_count")) & (at < replay.PLY_LIMIT) & (cell != "") & ~is_well_formed_san(cell)
        return F.when(odd & is_well_formed_san(new), new).otherwise(cell)

    others = [F.col(f"`{c}`") for c in games.columns if c != CELLS]
    after = games.select(*others, F.col(CELLS).alias("before"),
                         F.when(suspect, F.transform(CELLS, better)).otherwise(F.col(CELLS))
                         .alias(CELLS, metadata=games.schema[CELLS].metadata))
    changed = F.zip_with("before", CELLS, lambda a, b: ~a.eqNullSafe(b))
    n_replaced = F.when(F.col("before") == F.col(CELLS), 0).otherwise(F.size(F.filter(changed, lambda x: x)))
    return after.withColumn("n_replaced", n_replaced.cast("bigint"))


def respelling_report(respelled: DataFrame) -> DataFrame:
    """Games with a replaced cell, and whether they can be played out before and after."""
    ship_package(respelled.sparkSession)
    n = F.col("ply_count")
    changed = replay.spread(respelled.where("n_replaced > 0").select(
        "part", "game_id", "n_replaced", n, clip(F.col("before"), n).alias("before"), clip(F.col(CELLS), n).alias("after")))
    return changed.select("part", "game_id", "n_replaced", replay.verdict(n, F.col("before"))["is_valid"].alias("was_valid"),
                          replay.verdict(n, F.col("after"))["is_valid"].alias("is_valid"))
