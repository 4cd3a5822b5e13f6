"""Reports over judged games: quarantine tables, per-file and per-key counts.

Every function takes the output of :func:`plyscrub.operators.replay.judge_games`
(wide rows plus ``ply_count`` and the verdict columns) and uses only built-in
aggregations, so each report is one partial (map-side) aggregation plus one
shuffle of already-combined rows. Hot keys such as one bot account that plays a
tenth of all games are therefore combined before they are shuffled.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyscrub.functions.notation import player_handle, turn_key
from plyscrub.operators.shape import raw_cells, unpack_turns

# The ten busiest normalised handles (what top_players returns), in SQL (DuckDB)
# over game_moves: trimmed, lower-cased, empty ignored, once per row.
TOP_PLAYERS_SQL = r"""
WITH h AS (
    SELECT nullif(lower(regexp_replace(White, '^\s+|\s+$', '', 'g')), '') AS w,
           nullif(lower(regexp_replace(Black, '^\s+|\s+$', '', 'g')), '') AS b
    FROM game_moves),
p AS (SELECT w AS handle FROM h WHERE w IS NOT NULL
      UNION ALL SELECT b FROM h WHERE b IS NOT NULL AND b IS DISTINCT FROM w),
c AS (SELECT handle, count(*) AS n_games FROM p GROUP BY handle)
SELECT CAST(row_number() OVER (ORDER BY n_games DESC, handle) AS INTEGER) AS rank, handle, n_games
FROM c ORDER BY n_games DESC, handle LIMIT 10
"""

def corrupt() -> Column:
    """True for rows whose verdict has a reason."""
    return F.col("reason").isNotNull()


def pct(part: Column, whole: Column, digits: int) -> Column:
    """100 · part / whole rounded half away from zero; NULL when whole is 0."""
    return F.round(F.try_divide(part * F.lit(100.0), whole), digits)


def reject_log(judged: DataFrame) -> DataFrame:
    """Every corrupt row with where and why it failed."""
    return judged.where(corrupt()).select(
        "part", "game_id", "reason", "fail_ply", turn_key(F.col("fail_ply")).alias("fail_turn"), "fail_token")


def quarantine(judged: DataFrame) -> DataFrame:
    """Corrupt rows with every original column plus reason, fail_ply, fail_turn and fail_token."""
    return unpack_turns(rejected(judged))


def rejected(judged: DataFrame) -> DataFrame:
    """The rows of :func:`quarantine` with packed turn columns."""
    drop = {"is_valid", "plies_applied", "ending"}
    return judged.where(corrupt()).select(
        *[F.col(f"`{c}`") for c in judged.columns if c not in drop],
        turn_key(F.col("fail_ply")).alias("fail_turn"))


def corrupted_ids(judged: DataFrame) -> DataFrame:
    """Distinct (part, game_id) keys with at least one corrupt row."""
    return judged.where(corrupt()).select("part", "game_id").distinct()


def find_illegal_moves(judged: DataFrame) -> DataFrame:
    """Rows whose first fault is a well-formed move that is impossible or ambiguous there."""
    return judged.where(F.col("reason").isin("illegal_move", "ambiguous_move")).select(
        "part", "game_id", F.col("fail_ply").alias("ply"), F.col("fail_token").alias("token"), "reason")


def game_endings(judged: DataFrame) -> DataFrame:
    """Valid games that reached a terminal position, and whether before their declared length."""
    return judged.where(F.col("is_valid") & F.col("ending").isNotNull()).select(
        "part", "game_id", "ending", "plies_applied",
        (F.col("plies_applied") < F.col("ply_count")).alias("ended_early"))


def recorded_cells(wide: DataFrame) -> Column:
    """How many turn cells hold text (neither NULL nor '')."""
    return F.size(F.filter(raw_cells(wide), lambda x: x.isNotNull() & (x != ""))).cast("int")


def audit_status(recorded: Column) -> Column:
    n = F.col("ply_count")
    return (F.when(n.isNull(), F.lit("unknown"))
            .when(recorded == n, F.lit("match"))
            .when(recorded > n, F.lit("extra_moves"))
            .when(F.col("is_valid") & F.col("ending").isNotNull(), F.lit("short_but_ended"))
            .otherwise(F.lit("short")))


def ply_count_audit(judged: DataFrame, recorded: Column) -> DataFrame:
    """Declared length against recorded cells and replayed plies, for rows with a known length."""
    return judged.where(F.col("ply_count").isNotNull()).select(
        "part", "game_id", F.col("ply_count").alias("declared"), recorded.alias("recorded"),
        F.col("plies_applied").alias("applied"), audit_status(recorded).alias("status"))


def ply_count_audit_summary(judged: DataFrame, recorded: Column) -> DataFrame:
    """Rows per (part, audit status), with how many are valid; 'unknown' for unreadable lengths."""
    return judged.groupBy("part", audit_status(recorded).alias("status")).agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("is_valid")).alias("n_valid"))


def total(column: str) -> Column:
    """Sum of whole numbers, 0 without any; NULL if it exceeds 64 bits, as absurd declared lengths can make it."""
    return F.coalesce(F.sum(F.col(column).cast("decimal(38,0)")), F.lit(0)).try_cast("bigint")


def part_counts() -> list[Column]:
    """The additive per-file counts behind the report (so batch and streaming share them)."""
    return [F.count(F.lit(1)).alias("n_games"), F.count_if(corrupt()).alias("n_corrupt"),
            total("ply_count").alias("declared_plies"),
            total("plies_applied").alias("plies_applied")]


def part_report_from_counts(counts: DataFrame) -> DataFrame:
    """The report columns from per-file counts, with the rate to one decimal."""
    return counts.select("part", "n_games", "n_corrupt",
                         pct(F.col("n_corrupt"), F.col("n_games"), 1).alias("corrupt_pct"),
                         "declared_plies", "plies_applied")


def part_report(judged: DataFrame) -> DataFrame:
    """Per dataset file: games, corrupt games, rate to one decimal, declared and applied plies."""
    return part_report_from_counts(judged.groupBy("part").agg(*part_counts()))


def result_conflicts(judged: DataFrame) -> DataFrame:
    """Valid games that end on the board with a recorded result other than the one on the board."""
    winner = F.when(F.col("plies_applied") % 2 == 1, "1-0").otherwise("0-1")
    expected = F.when(F.col("ending") == "checkmate", winner).otherwise("1/2-1/2")
    return (judged.where(F.col("is_valid") & F.col("ending").isNotNull()).withColumn("expected", expected)
            .where(~F.col("Result").eqNullSafe(F.col("expected")))
            .select("part", "game_id", "ending", "Result", "expected"))


def throughput_metrics(packed: DataFrame, judge) -> DataFrame:
    """Time one replay pass (``judge`` applied to ``packed`` games) and report its speed.

    The games are read and held by the executors first, so the elapsed time is that of
    the pass itself. The pass counts as it goes, one row per dataset file.
    """
    spark = packed.sparkSession
    held = packed.persist()
    held.count()
    t0 = time.perf_counter()
    parts = judge(held).groupBy("part").agg(*part_counts()).collect()
    elapsed = max(time.perf_counter() - t0, 1e-9)
    held.unpersist()
    sums = [sum(r[c] or 0 for r in parts) for c in ("n_games", "declared_plies", "plies_applied")]
    row = spark.createDataFrame([(*sums, len(parts), elapsed)], "n_games bigint, declared_plies bigint, "
                                "applied_plies bigint, n_parts bigint, elapsed_s double")
    return row.select(
        "*", (F.col("n_games") / F.col("elapsed_s")).alias("games_per_s"),
        (F.col("declared_plies") / F.col("elapsed_s")).alias("declared_plies_per_s"),
        (F.col("applied_plies") / F.col("elapsed_s")).alias("applied_plies_per_s"),
        F.try_divide(F.col("elapsed_s"), F.col("n_parts")).alias("mean_s_per_part"))


def run_summary(judged: DataFrame, start: int | None, end: int | None) -> DataFrame:
    """One row for a run over files start..end: files requested and loaded, games and corruption."""
    requested = (F.lit(end - start + 1) if start is not None else F.lit(None)).cast("bigint")
    agg = judged.agg(
        F.count_distinct("part").alias("parts_loaded"), F.count(F.lit(1)).alias("n_games"),
        F.count_if(corrupt()).alias("n_corrupt"),
        total("ply_count").alias("declared_plies"),
        total("plies_applied").alias("plies_applied"))
    return agg.select(
        F.lit(start).cast("int").alias("start_part"), F.lit(end).cast("int").alias("end_part"),
        requested.alias("parts_requested"), "parts_loaded", "n_games", "n_corrupt",
        F.when(F.col("n_games") > 0, pct(F.col("n_corrupt"), F.col("n_games"), 2)).alias("corrupt_pct"),
        "declared_plies", "plies_applied")


def reason_breakdown(judged: DataFrame) -> DataFrame:
    """Corrupt rows per (part, reason), with their share of all rows of that part."""
    by = judged.groupBy("part", "reason").agg(F.count(F.lit(1)).alias("n_games"))
    total = F.sum("n_games").over(Window.partitionBy("part"))
    return (by.withColumn("share_pct", pct(F.col("n_games"), total, 2))
            .where(corrupt()).select("part", "reason", "n_games", "share_pct"))


def fail_ply_histogram(judged: DataFrame) -> DataFrame:
    """How many first faults fall at each (reason, ply)."""
    return (judged.where(F.col("fail_ply").isNotNull()).groupBy("reason", "fail_ply")
            .agg(F.count(F.lit(1)).alias("n_games"))
            .select("reason", "fail_ply", turn_key(F.col("fail_ply")).alias("turn_key"), "n_games"))


def corruption_by(judged: DataFrame, key: Column, name: str) -> DataFrame:
    """Games, corrupt games, rate to two decimals and mean plies applied per value of ``key``."""
    agg = judged.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(corrupt()).alias("n_corrupt"),
        F.avg("plies_applied").alias("mean_plies_applied"))
    return agg.select(name, "n_games", "n_corrupt", pct(F.col("n_corrupt"), F.col("n_games"), 2).alias("corrupt_pct"),
                      "mean_plies_applied")


def player_rows(games: DataFrame) -> DataFrame:
    """One row per (game row, normalized handle) — a handle on both sides counts once."""
    w, b = player_handle(F.col("White")), player_handle(F.col("Black"))
    handles = F.array_distinct(F.filter(F.array(w, b), lambda x: x.isNotNull()))
    return games.select("*", w.alias("_white"), F.explode(handles).alias("handle"))


def corruption_by_player(judged: DataFrame) -> DataFrame:
    """Games, games as White and corrupt games per normalized player handle."""
    rows = player_rows(judged)
    return rows.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(F.col("_white") == F.col("handle")).alias("n_as_white"),
        F.count_if(corrupt()).alias("n_corrupt"))


def top_players(games: DataFrame, k: int = 10) -> DataFrame:
    """The k handles with the most games, ties by handle in code-point order."""
    counts = player_rows(games).groupBy("handle").agg(F.count(F.lit(1)).alias("n_games"))
    return top_k(counts, [F.col("n_games").desc(), F.col("handle").asc()], k).select("rank", "handle", "n_games")


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only
    k rows per partition ever move; ranking the k survivors is then trivial.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def ply_length_histogram(judged: DataFrame) -> DataFrame:
    """Declared lengths in buckets of ten plies, with playable games and mean plies applied."""
    n = F.col("ply_count")
    return (judged.where(n.isNotNull()).groupBy((n - F.pmod(n, F.lit(10))).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("is_valid")).alias("n_valid"),
                 F.avg("plies_applied").alias("mean_plies_applied")))


MICROS_PER_DAY = 86_400_000_000


def utc_day(column: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(column) / F.lit(MICROS_PER_DAY)).cast("int"))


def reject_trend(judged: DataFrame) -> DataFrame:
    """Corrupt rows per UTC day of ingestion and reason, with their share of the day's rows."""
    counts = judged.groupBy(utc_day("IngestedAt").alias("ingest_day"), "reason").agg(F.count(F.lit(1)).alias("n_corrupt"))
    day = Window.partitionBy("ingest_day")
    return (counts.withColumn("n_ingested", F.sum("n_corrupt").over(day)).where(corrupt())
            .withColumn("corrupt_pct", 100 * F.col("n_corrupt") / F.col("n_ingested")))


def ingest_lag_report(judged: DataFrame) -> DataFrame:
    """Per month of play: games, games ingested more than seven days late, largest lag, corrupt games."""
    lag = F.unix_micros("IngestedAt") - F.unix_micros("UTCStart")
    rows = judged.where(F.col("UTCStart").isNotNull() & F.col("IngestedAt").isNotNull())
    return rows.groupBy(F.date_format(utc_day("UTCStart"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(lag > F.lit(7 * MICROS_PER_DAY)).alias("n_late"),
        F.floor(F.max(lag) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"),
        F.count_if(corrupt()).alias("n_invalid"))


def turn_column_coverage(wide: DataFrame) -> DataFrame:
    """Per file: how far rows reach into the turn columns and how many cells are ''."""
    cells = raw_cells(wide)
    from_end = F.array_position(F.reverse(F.transform(cells, lambda x: x.isNotNull() & (x != ""))), True)
    last = F.when(from_end == 0, F.lit(0)).otherwise(F.size(cells) - from_end + 1)
    empties = F.size(F.filter(cells, lambda x: x == ""))
    rows = wide.select("part", last.alias("last_cell"), empties.alias("empties"), F.size(cells).alias("width"))
    agg = rows.groupBy("part").agg(
        F.count(F.lit(1)).alias("n_games"), F.max("last_cell").cast("int").alias("max_last_cell"),
        F.count_if(F.col("last_cell") == F.col("width")).alias("n_full_width"),
        F.coalesce(F.sum("empties"), F.lit(0)).cast("bigint").alias("n_empty_text_cells"))
    return agg.select("part", "n_games", "max_last_cell",
                      F.when(F.col("max_last_cell") > 0, turn_key(F.col("max_last_cell"))).alias("max_turn_key"),
                      "n_full_width", "n_empty_text_cells")
