"""Reshaping the wide game table: declared lengths, packed move lists, long form.

A wide row has one column per ply (``W1, B1 … W200, B200``). Jobs pack those cells
into one ordered array straight after the scan, so later stages carry one column
instead of four hundred and the replay receives one list per game.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscrub.functions.notation import TURN_KEYS, move_number, ply_count, turn_key

PLY_COUNT_COLUMN = "PlyCount"

# What coerce_ply_count returns, stated in SQL (DuckDB) over the game_moves table.
COERCE_PLY_COUNT_SQL = r"""
WITH t AS (
    SELECT part, game_id, PlyCount AS raw,
           CASE WHEN regexp_full_match(PlyCount, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
                THEN TRY_CAST(regexp_extract(PlyCount, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS ply_count
    FROM game_moves)
SELECT part, game_id, raw, ply_count, CASE WHEN ply_count IS NULL THEN 'bad_ply_count' END AS reason FROM t
"""


def turn_cells(wide: DataFrame, keys=TURN_KEYS) -> list[Column]:
    """The turn columns in playing order; a key the table lacks gives a NULL slot.

    Names are matched exactly (case included), whatever the physical column order.
    """
    present = set(wide.columns)
    return [F.col(f"`{k}`") if k in present else F.lit(None).cast("string") for k in keys]


def raw_cells(wide: DataFrame) -> Column:
    """All turn cells in playing order, exactly as stored ('' and NULL kept).

    On a table packed by :func:`pack_turns` this is the packed column itself.
    """
    if CELLS in wide.columns:
        return F.col(CELLS)
    return F.array(*turn_cells(wide))


# The packed turn cells of a wide table. Spark compiles a stage into one Java
# function only up to ``spark.sql.codegen.maxFields`` (100) columns, so a table
# with four hundred turn columns runs interpreted and shuffles four hundred
# fields per row. Jobs that carry whole rows through replay, joins and staging
# therefore pack the turn columns into this one array right after the scan and
# unpack them only when writing rows that must keep their original columns. The
# original column order travels in the column's metadata (kept by Parquet).
CELLS = "_cells"
TURN_SET = frozenset(TURN_KEYS)
_TURN_INDEX = {k: i for i, k in enumerate(TURN_KEYS)}


def pack_turns(wide: DataFrame) -> DataFrame:
    """The table with its turn columns replaced by one ``_cells`` array in playing order.

    Every other column passes through unchanged; a table that is already packed
    is returned as it is. :func:`unpack_turns` restores the original columns.
    """
    if CELLS in wide.columns:
        return wide
    order = list(wide.columns)
    # A slot's position is its ply. The NULLs after the last cell are cut: most games are
    # far shorter than 400 plies, and an empty slot takes as much memory as a full one.
    present = set(wide.columns)
    last = [f"if(`{key}` is null, null, {k})" for k, key in reversed([*enumerate(TURN_KEYS, 1)]) if key in present]
    cells = F.slice(F.array(*turn_cells(wide)), 1, F.expr(f"coalesce({', '.join([*last, '0'])})"))
    others = [F.col(f"`{c}`") for c in wide.columns if c not in TURN_SET]
    return wide.select(*others, cells.alias(CELLS, metadata={"columns": order}))


def unpack_turns(df: DataFrame) -> DataFrame:
    """Undo :func:`pack_turns`: the original columns in their original order, then
    any columns added since. A table that is not packed is returned as it is."""
    if CELLS not in df.columns:
        return df
    order = df.schema[CELLS].metadata.get("columns") or (
        [c for c in df.columns if c != CELLS] + list(TURN_KEYS))
    present = set(df.columns)
    cols = []
    for c in order:
        if c in TURN_SET:
            cols.append(F.try_element_at(F.col(CELLS), F.lit(_TURN_INDEX[c] + 1)).alias(c))
        elif c in present:
            cols.append(F.col(f"`{c}`"))
    done = set(order)
    rest = [F.col(f"`{c}`") for c in df.columns if c not in done and c != CELLS]
    return df.select(*cols, *rest)


# What stands between the cells of a joined game, and in place of a NULL cell.
_BETWEEN, _NULL_CELL = "\x1f", "\x1e"


def shuffled_joined(df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``shuffle(df)``, with the cells of each game joined into one text on the way.

    In a list every cell takes sixteen bytes or more, in a text about four. Lists that a
    text cannot give back (empty ones, or cells with one of the two marks) travel as they are.
    """
    lists = {name for name, kind in df.dtypes if kind == "array<string>"}

    def joined(name: str) -> Column:
        cells = F.col(f"`{name}`")
        every = F.array_join(cells, "")
        plain = (F.size(cells) > 0) & ~F.contains(every, F.lit(_BETWEEN)) & ~F.contains(every, F.lit(_NULL_CELL))
        return F.struct(F.when(plain, F.array_join(cells, _BETWEEN, _NULL_CELL)).alias("text"),
                        F.when(plain, None).otherwise(cells).alias("cells")).alias(name)

    def parted(name: str) -> Column:
        text = F.col(f"`{name}`.text")
        cells = F.split(text, _BETWEEN)
        cells = F.when(F.contains(text, F.lit(_NULL_CELL)), F.transform(cells, lambda cell: F.nullif(cell, F.lit(_NULL_CELL)))).otherwise(cells)
        return F.when(text.isNotNull(), cells).otherwise(F.col(f"`{name}`.cells")).alias(name, metadata=df.schema[name].metadata)

    moved = shuffle(df.select(*[joined(c) if c in lists else F.col(f"`{c}`") for c in df.columns]))
    return moved.select(*[parted(c) if c in lists else F.col(f"`{c}`") for c in moved.columns])


def lead_with(df: DataFrame, first: list[str]) -> DataFrame:
    """The same rows with the named columns (those present) moved to the front."""
    lead = [c for c in first if c in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in lead + [c for c in df.columns if c not in lead]])


def packed_columns(df: DataFrame) -> list[str]:
    """The original column names of a packed (or plain) table, in order."""
    if CELLS not in df.columns:
        return list(df.columns)
    return df.schema[CELLS].metadata.get("columns") or list(df.columns)


def packed(cells: Column) -> Column:
    """'' cells become NULL and trailing NULLs are cut; interior NULLs keep their slot."""
    arr = F.transform(cells, lambda x: F.nullif(x, F.lit("")))
    from_end = F.array_position(F.reverse(F.transform(arr, lambda x: x.isNotNull())), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(arr) - from_end + 1)
    return F.slice(arr, 1, keep)


def has_ply_count(wide: DataFrame) -> bool:
    return PLY_COUNT_COLUMN in wide.columns


def schema_gate(wide: DataFrame) -> DataFrame:
    """Rows that must be rejected before replay because the table has no declared length.

    A table without a ``PlyCount`` column (matched exactly) has every row rejected
    with reason ``missing_ply_count_column``; otherwise, and for an empty table,
    there is nothing to reject. The decision is made while planning.
    """
    gid = F.col("game_id") if "game_id" in wide.columns else F.lit(None).cast("string")
    out = wide.select(gid.alias("game_id"), F.lit("missing_ply_count_column").alias("reason"))
    return out if not has_ply_count(wide) else out.limit(0)


def coerce_ply_count(wide: DataFrame) -> DataFrame:
    """Read the declared length: ``ply_count`` (BIGINT) and ``reason`` 'bad_ply_count' when unreadable."""
    n = ply_count(F.col(PLY_COUNT_COLUMN))
    return wide.select(
        "part", "game_id", F.col(PLY_COUNT_COLUMN).alias("raw"), n.alias("ply_count"),
        F.when(n.isNull(), F.lit("bad_ply_count")).alias("reason"),
    )


def with_ply_count(wide: DataFrame) -> DataFrame:
    """Add ``ply_count``; NULL for every row of a table without a declared-length column."""
    n = ply_count(F.col(PLY_COUNT_COLUMN)) if has_ply_count(wide) else F.lit(None).cast("bigint")
    return wide.withColumn("ply_count", n)


def pack_moves(wide: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The storage form: ``part, game_id, ply_count, moves`` plus any ``keep`` columns.

    With ``keep=None`` every non-turn column passes through unchanged.
    """
    if keep is None:
        turn = set(TURN_KEYS)
        keep = [c for c in wide.columns if c not in turn and c not in ("part", "game_id", "ply_count")]
    w = with_ply_count(wide)
    return w.select("part", "game_id", "ply_count", packed(raw_cells(wide)).alias("moves"),
                    *[F.col(f"`{c}`") for c in keep])


def clip(moves: Column, n: Column) -> Column:
    """The first min(max(n, 0), size) slots; NULL when n is NULL."""
    return F.when(n.isNotNull(), F.slice(moves, 1, F.least(F.greatest(n, F.lit(0)), F.size(moves)).cast("int")))


def clip_to_ply_count(games: DataFrame) -> DataFrame:
    """The declared prefix of each packed list, the only cells replay may read."""
    return games.select("part", "game_id", "ply_count", clip(F.col("moves"), F.col("ply_count")).alias("clipped"))


def explode_plies(games: DataFrame) -> DataFrame:
    """Long form: one row per slot of the packed list, NULL slots included."""
    exploded = games.select("part", "game_id", F.posexplode("moves").alias("pos", "token"))
    ply = F.col("pos") + 1
    return exploded.select(
        "part", "game_id", ply.cast("int").alias("ply"), turn_key(ply).alias("turn_key"),
        F.when(ply % 2 == 1, F.lit("white")).otherwise(F.lit("black")).alias("side"),
        move_number(ply).alias("move_no"), "token",
    )
