"""Replaying recorded games on executors.

Each game is a sequential fold over its moves, so the replay runs as an
Arrow-batched scalar UDF: Spark ships one Arrow batch of ``(ply_count, cells)`` to a
Python worker, every row is replayed with the private rules in ``_board``, and
a struct column comes back. Games of a batch that start alike share the replay of
their common plies. Rows are dealt evenly over tasks first, because a replay costs far
more than moving its game; filters and column pruning still reach the Parquet reader.

Verdict columns: ``is_valid, reason, fail_ply, fail_token, plies_applied, ending``.
``reason`` is NULL for a valid game; otherwise ``bad_ply_count``, ``too_long``,
``missing_move``, ``malformed_move``, ``illegal_move``, ``ambiguous_move``,
``missing_ply_count_column`` or ``row_error``.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyscrub.functions.notation import TURN_KEYS
from plyscrub.operators import _board, _legal
from plyscrub.operators.shape import CELLS, has_ply_count, pack_turns, raw_cells, shuffled_joined, with_ply_count
from plyscrub.session import input_bytes, ship_package

_TURN_SET = frozenset(TURN_KEYS)

# Stored bytes of games that one task replays, about 50,000 games.
TASK_BYTES = 32 << 20

# Replay stops with reason too_long once this many plies have been applied.
PLY_LIMIT = 400

VERDICT_COLUMNS = ["is_valid", "reason", "fail_ply", "fail_token", "plies_applied", "ending"]
VERDICT_TYPE = ("struct<is_valid:boolean,reason:string,fail_ply:int,fail_token:string,"
                "plies_applied:int,ending:string>")
_VERDICT_ARROW = pa.struct([("is_valid", pa.bool_()), ("reason", pa.string()), ("fail_ply", pa.int32()),
                            ("fail_token", pa.string()), ("plies_applied", pa.int32()), ("ending", pa.string())])

# Plies in one batch of a trace; with all legal moves, a ply takes about a kilobyte.
TRACE_ROWS = 8192
TRACE_COLUMNS = {
    "ply": "int", "turn_key": "string", "token": "string", "uci": "string", "fen": "string", "white_to_move": "boolean",
    "castling_rights": "string", "en_passant_square": "string", "halfmove_clock": "int", "fullmove_number": "int",
    "legal_moves": "array<string>"}
_STATE_ARROW = {"uci": pa.string(), "fen": pa.string(), "white_to_move": pa.bool_(), "castling_rights": pa.string(),
                "en_passant_square": pa.string(), "halfmove_clock": pa.int32(), "fullmove_number": pa.int32()}
_BOOK_COUNTS = ["n_games", "white_wins", "draws", "black_wins"]


@functools.lru_cache(maxsize=None)
def _verdict_udf(ply_limit, coordinate):
    def replay_batch(counts: pa.Array, cells: pa.Array) -> pa.Array:
        judged = _board.judge_many(_games(counts, cells), ply_limit, coordinate)
        reasons, fails, tokens, applied, endings = ([r[k] for r in judged] for k in range(5))
        return pa.StructArray.from_arrays(
            [pa.array([r is None for r in reasons], pa.bool_()), pa.array(reasons, pa.string()),
             pa.array(fails, pa.int32()), pa.array(tokens, pa.string()), pa.array(applied, pa.int32()),
             pa.array(endings, pa.string())],
            fields=list(_VERDICT_ARROW))

    # Nondeterministic so that Catalyst never evaluates the replay twice for one row
    # (e.g. once for a filter on the verdict and once for the projected columns).
    return F.arrow_udf(replay_batch, VERDICT_TYPE).asNondeterministic()


@functools.lru_cache(maxsize=None)
def _moves_udf(ply_limit, notation):
    def moves_batch(counts: pa.Array, cells: pa.Array) -> pa.Array:
        judged = _board.judge_many(_games(counts, cells), ply_limit, want_moves=notation)
        return pa.StructArray.from_arrays([pa.array([r[0] is None for r in judged], pa.bool_()),
                                           pa.array([r[5] for r in judged], pa.list_(pa.string()))], ["is_valid", "moves"])

    return F.arrow_udf(moves_batch, "struct<is_valid:boolean,moves:array<string>>").asNondeterministic()


def _games(counts: pa.Array, cells: pa.ListArray) -> list[tuple]:
    """Games as ``_board`` takes them. Each spelling becomes a Python string once, not once a ply."""
    spelled = cells.flatten().dictionary_encode()
    texts = np.array([*spelled.dictionary.to_pylist(), None], object)
    tokens = texts[spelled.indices.fill_null(len(texts) - 1).to_numpy(zero_copy_only=False)].tolist()
    ends = np.cumsum(pc.list_value_length(cells).fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    return [(n, tokens[start:end]) for n, start, end in zip(counts.to_pylist(), [0, *ends], ends)]


def _trace_batches(ply_limit, columns, legal):
    """Replays batches of (part, game_id, ply_count, cells) into rows of positions, a bounded number at a time.

    A position that games share is described once and then copied to the rows of all.
    """
    def trace(batches):
        for batch in batches:
            states = []

            def number(pos, move):
                states.append((_board.uci_of(move), pos.fen(), pos.white, pos.castling_text(), pos.ep_text(), pos.halfmove, pos.fullmove,
                               "".join(pos.board), pos.castling, pos.ep))
                return len(states) - 1

            traces = [r[6] for r in _board.judge_many(_games(*batch.columns[2:]), ply_limit, note=number)]
            # In the order of their replay, games that start alike come together.
            chosen, plies = [], 0
            for at in sorted((at for at, steps in enumerate(traces) if steps), key=lambda at: traces[at][-1]):
                chosen.append(at)
                plies += len(traces[at])
                if plies >= TRACE_ROWS:
                    yield _trace_rows(batch, chosen, traces, states, columns, legal)
                    chosen, plies = [], 0
            if chosen:
                yield _trace_rows(batch, chosen, traces, states, columns, legal)

    return trace


def _trace_rows(batch, chosen, traces, states, columns, legal):
    """One row for each ply of the ``chosen`` games of a batch."""
    lengths = [len(traces[at]) for at in chosen]
    game = np.repeat(chosen, lengths)
    ply = np.arange(len(game)) - np.repeat(np.cumsum([0, *lengths[:-1]]), lengths)
    used, row = np.unique(np.concatenate([traces[at] for at in chosen]), return_inverse=True)
    state = [*zip(*[states[k] for k in used])]
    keys = pa.array([("B" if k % 2 else "W") + str(k // 2 + 1) for k in range(max(lengths))])
    cells = batch.column(3)
    values = {"part": lambda: batch.column(0).take(pa.array(game)), "game_id": lambda: batch.column(1).take(pa.array(game)),
              "ply": lambda: pa.array(ply + 1, pa.int32()), "turn_key": lambda: keys.take(pa.array(ply)),
              "token": lambda: cells.values.take(pa.array(cells.offsets.to_numpy()[game] + ply)),
              "legal_moves": lambda: _legal.legal_moves(state[7], state[2], *state[8:]).take(pa.array(row)) if legal else pa.nulls(len(row), pa.list_(pa.string()))}
    for k, name in enumerate(_STATE_ARROW):
        values[name] = lambda k=k, name=name: pa.array(state[k], _STATE_ARROW[name]).take(pa.array(row))
    return pa.RecordBatch.from_arrays([values[name]() for name in columns], columns)


def _count_moves(ply_limit):
    """Counts the moves of each batch of (Result, ply_count, cells) by position, so that few rows are shuffled."""
    def count(batches):
        for batch in batches:
            numbers = {}
            games = _board.judge_many(_games(*batch.columns[1:]), ply_limit, note=lambda pos, move: numbers.setdefault(
                (pos.key(), _board.uci_of(move)), len(numbers)))
            steps = [[] if r[0] else [*set(r[6])] for r in games]
            played = np.array([number for game in steps for number in game], np.int64)
            result = np.repeat(np.array(batch.column(0).to_pylist(), object), [len(game) for game in steps])
            counts = [np.bincount(chosen, minlength=len(numbers)) for chosen in (
                played, *[played[result == wanted] for wanted in ("1-0", "1/2-1/2", "0-1")])]
            seen = np.flatnonzero(counts[0])
            moves = [*numbers]
            yield pa.RecordBatch.from_arrays(
                [*[pa.array([moves[k][field] for k in seen], pa.string()) for field in (0, 1)], *[pa.array(c[seen], pa.int64()) for c in counts]],
                ["position", "uci", *_BOOK_COUNTS])

    return count


def verdict(n: Column, cells: Column, ply_limit: int | None = PLY_LIMIT, notation: str = "san") -> Column:
    """Struct column with the replay verdict of one game.

    ``n`` is the declared number of plies (NULL gives bad_ply_count), ``cells`` the
    recorded tokens in playing order (NULL or '' for an empty cell). ``notation`` is
    ``"san"`` or ``"uci"`` (coordinate moves such as ``e2e4``, ``e7e8q``).
    """
    if notation not in ("san", "uci"):
        raise ValueError("notation must be 'san' or 'uci'")
    return _verdict_udf(ply_limit, notation == "uci")(n, cells)


def replay_cells(wide: DataFrame) -> Column:
    """The recorded cells replay may read: the declared prefix of the turn columns.

    Cells past the declared length are never read, so they are not shipped to Python.
    """
    cells = raw_cells(wide)
    n = F.col("ply_count")
    return F.when(n.isNotNull(), F.slice(cells, 1, F.least(F.greatest(n, F.lit(0)), F.size(cells)).cast("int")))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over tasks before the CPU-bound replay.

    Shuffling a game costs little beside replaying it, and files, row groups and
    filters leave some tasks with far more games than others. There are
    ``spark.sql.shuffle.partitions`` tasks, and more once they would read over
    ``TASK_BYTES`` each. Rows are dealt by a seeded random number: dealing them in turn
    would first sort every task's games, which spills once they outgrow its memory.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, input_bytes(df) // TASK_BYTES)
    return shuffled_joined(df, lambda games: games.repartition(tasks, F.rand(11)))


def judge_games(wide: DataFrame, ply_limit: int | None = PLY_LIMIT, notation: str = "san",
                spread_rows: bool = True) -> DataFrame:
    """Every row of a game table with ``ply_count`` and the verdict columns added.

    The turn columns come back packed into one ``_cells`` array
    (:func:`plyscrub.operators.shape.pack_turns`); ``unpack_turns`` restores them.
    Repeated rows and repeated ids are judged one by one. A table without a
    ``PlyCount`` column is not replayed: every row gets ``missing_ply_count_column``.
    """
    ship_package(wide.sparkSession)
    df = pack_turns(with_ply_count(wide))
    if not has_ply_count(wide):
        return df.select(
            "*", F.lit(False).alias("is_valid"), F.lit("missing_ply_count_column").alias("reason"),
            F.lit(None).cast("int").alias("fail_ply"), F.lit(None).cast("string").alias("fail_token"),
            F.lit(0).alias("plies_applied"), F.lit(None).cast("string").alias("ending"))
    if spread_rows:
        df = spread(df)
    v = verdict(F.col("ply_count"), replay_cells(df), ply_limit, notation)
    return df.withColumn("_verdict", v).select(
        *[F.col(f"`{c}`") for c in df.columns], *[F.col("_verdict." + c).alias(c) for c in VERDICT_COLUMNS])


def judge_packed(games: DataFrame, ply_limit: int | None = PLY_LIMIT, notation: str = "san",
                 moves: str = "moves", n: str = "ply_count") -> DataFrame:
    """The verdict columns added to games already in packed form (``ply_count``, ``moves``)."""
    ship_package(games.sparkSession)
    v = verdict(F.col(n), F.col(moves), ply_limit, notation)
    return games.withColumn("_verdict", v).select(
        *[F.col(f"`{c}`") for c in games.columns], *[F.col("_verdict." + c).alias(c) for c in VERDICT_COLUMNS])


def validate_games(wide: DataFrame, ply_limit: int | None = PLY_LIMIT, notation: str = "san",
                   spread_rows: bool = True) -> DataFrame:
    """Flagship: one verdict per row — validity, first fault, how far play got and how it ended."""
    return judge_games(wide, ply_limit, notation, spread_rows).select(
        "part", "game_id", "ply_count", *VERDICT_COLUMNS)


def with_uci_moves(wide: DataFrame, ply_limit: int | None = PLY_LIMIT, spread_rows: bool = True) -> DataFrame:
    """Rows of a game table (turn columns packed) plus ``is_valid`` and ``uci_moves``: the
    playable prefix as coordinate moves (``e2e4``, promotion ``e7e8q``, castling ``e1g1``)."""
    return _with_moves(wide, "uci", ply_limit, spread_rows).drop("ply_count")


def with_export_moves(wide: DataFrame, ply_limit: int | None = PLY_LIMIT) -> DataFrame:
    """Rows of a game table (turn columns packed) plus ``ply_count``, ``is_valid`` and ``san_moves``: the
    playable prefix in the shortest unambiguous notation, with marks for check and mate."""
    return _with_moves(wide, "san", ply_limit)


def _with_moves(wide: DataFrame, notation: str, ply_limit: int | None, spread_rows: bool = True) -> DataFrame:
    ship_package(wide.sparkSession)
    df = pack_turns(with_ply_count(wide))
    if spread_rows:
        df = spread(df)
    return df.withColumn("_r", _moves_udf(ply_limit, notation)(F.col("ply_count"), replay_cells(df))).select(
        *[F.col(f"`{c}`") for c in df.columns], F.col("_r.is_valid").alias("is_valid"), F.col("_r.moves").alias(f"{notation}_moves"))


def playable_packed(games: DataFrame, ply_limit: int | None = PLY_LIMIT) -> DataFrame:
    """``game_id`` and ``uci_moves`` of the playable games among packed ones (``ply_count``, ``moves``)."""
    ship_package(games.sparkSession)
    played = spread(games.select("game_id", "ply_count", "moves"))
    return played.select("game_id", _moves_udf(ply_limit, "uci")("ply_count", "moves").alias("r")).where("r.is_valid").select(
        "game_id", F.col("r.moves").alias("uci_moves"))


def canonicalize_moves(wide: DataFrame, ply_limit: int | None = PLY_LIMIT) -> DataFrame:
    """Each game's playable prefix rewritten as coordinate moves (``e2e4``, castling ``e1g1``)."""
    return with_uci_moves(wide.select("part", "game_id", *[c for c in wide.columns if c in _TURN_SET
                                                           or c == "PlyCount"]), ply_limit) \
        .select("part", "game_id", "is_valid", "uci_moves")


def _replay_input(wide: DataFrame, *others: str) -> DataFrame:
    """The columns ``others``, ``ply_count`` and the cells that replay may read, dealt evenly over tasks."""
    ship_package(wide.sparkSession)
    df = spread(pack_turns(with_ply_count(wide.select(*others, *[c for c in wide.columns if c in _TURN_SET or c == "PlyCount"]))))
    return df.select(*others, "ply_count", replay_cells(df).alias("cells"))


def position_trace(wide: DataFrame, legal_moves: bool = True, ply_limit: int | None = PLY_LIMIT,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per applied ply with the board state before the move; only ``columns``, if given, are worked out.

    Without ``legal_moves``, that column is NULL.
    """
    df = _replay_input(wide, "part", "game_id")
    kinds = dict(df.select("part", "game_id").dtypes) | TRACE_COLUMNS
    columns = columns or [*kinds]
    return df.mapInArrow(_trace_batches(ply_limit, columns, legal_moves), ", ".join(f"{c} {kinds[c]}" for c in columns))


def opening_book(wide: DataFrame, ply_limit: int | None = PLY_LIMIT) -> DataFrame:
    """Per position and move: the playable games in which it was played, and their results.

    Positions reached by different move orders are one. A game counts once for a move
    that it repeats. Counts are combined before the shuffle, so the first position,
    which every game shares, is no hot key.
    """
    counted = _replay_input(wide, "Result").mapInArrow(
        _count_moves(ply_limit), "position string, uci string, " + ", ".join(f"{c} bigint" for c in _BOOK_COUNTS))
    return counted.groupBy("position", "uci").agg(*[F.sum(c).alias(c) for c in _BOOK_COUNTS])
