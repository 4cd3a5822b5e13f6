"""Cheap checks that need no replay: gaps and malformed tokens within the declared length.

These give candidates, not verdicts: a game can end (for example by checkmate)
before the gap or the bad token is ever reached. They are pure expressions, so
they run inside the scan stage with no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyscrub.functions.notation import SAN_FORM, turn_key
from plyscrub.operators.replay import PLY_LIMIT
from plyscrub.operators.shape import raw_cells, with_ply_count


def _declared_prefix(wide: DataFrame, limit: int = PLY_LIMIT):
    cells = raw_cells(wide)
    n = F.col("ply_count")
    length = F.least(F.greatest(n, F.lit(0)), F.lit(limit), F.size(cells)).cast("int")
    return F.slice(cells, 1, length)


def find_missing_moves(wide: DataFrame, limit: int = PLY_LIMIT) -> DataFrame:
    """First empty or NULL cell within min(declared length, limit); rows without one give nothing."""
    df = with_ply_count(wide).where(F.col("ply_count") >= 1)
    gap = F.array_position(F.transform(_declared_prefix(wide, limit), lambda x: F.coalesce(x, F.lit(""))), "")
    return (df.select("part", "game_id", gap.cast("int").alias("ply"))
            .where(F.col("ply") > 0)
            .select("part", "game_id", "ply", turn_key(F.col("ply")).alias("turn_key")))


def find_malformed_moves(wide: DataFrame, limit: int = PLY_LIMIT) -> DataFrame:
    """Every non-empty token within the declared length that fits no accepted notation."""
    df = with_ply_count(wide).where(F.col("ply_count").isNotNull())
    exploded = df.select("part", "game_id", F.posexplode(_declared_prefix(wide, limit)).alias("pos", "token"))
    bad = F.col("token").isNotNull() & (F.col("token") != "") & ~F.col("token").rlike(SAN_FORM)
    return exploded.where(bad).select("part", "game_id", (F.col("pos") + 1).cast("int").alias("ply"), "token")
