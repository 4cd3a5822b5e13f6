"""Ready-to-run jobs over a dataset folder.

Each job takes ``(spark, base)`` — a session and the folder holding the
``<table>.parquet`` tables — reads what it needs and returns a DataFrame. Jobs
that write (clean output, quarantine, shards, archives) write under the
session's shared checkpoint folder unless given a destination.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscrub.operators import checks, dedupe, feed, replay, reports, respelling, runlog, sampling, sequences, shape, shards
from plyscrub.plans import clean, incremental
from plyscrub.streaming import clean as streaming
from plyscrub.streaming import feed as feed_stream
from plyscrub.session import shared_dir
from plyscrub.sources import pgn
from plyscrub.sources.tables import check_part_range, read_table, select_parts, stream_table

GAMES = "game_moves"

# The rows of files 2..3 (what scan_part_range returns with its default bounds), in
# SQL (DuckDB) over game_moves.
SCAN_PART_RANGE_SQL = """
SELECT part, game_id, PlyCount, * EXCLUDE (part, game_id, PlyCount) FROM game_moves WHERE part BETWEEN 2 AND 3
"""

# Per requested file 1..12 (what part_load_status returns with its default bounds),
# in SQL over game_moves.
PART_LOAD_STATUS_SQL = """
SELECT CAST(r.part AS INTEGER) AS part,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'ok' ELSE 'missing' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_games, CAST(NULL AS VARCHAR) AS error
FROM range(1, 13) AS r(part)
LEFT JOIN (SELECT part, count(*) AS n FROM game_moves GROUP BY part) AS c ON c.part = r.part
"""


def _games(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, GAMES)


def _judged(spark: SparkSession, base: str, ply_limit=replay.PLY_LIMIT) -> DataFrame:
    return replay.judge_games(_games(spark, base), ply_limit)


# ----- shaping and cheap checks ------------------------------------------------
def coerce_ply_count(spark: SparkSession, base: str) -> DataFrame:
    """Declared lengths read as integers, with 'bad_ply_count' where unreadable."""
    return shape.coerce_ply_count(_games(spark, base))


def pack_moves(spark: SparkSession, base: str) -> DataFrame:
    """Wide turn columns packed into one ordered move list per game."""
    return shape.pack_moves(_games(spark, base))


def explode_plies(spark: SparkSession, base: str) -> DataFrame:
    """One row per recorded ply slot with turn key, side and move number."""
    return shape.explode_plies(shape.pack_moves(_games(spark, base), keep=[]))


def clip_to_ply_count(spark: SparkSession, base: str) -> DataFrame:
    """The declared prefix of each packed move list."""
    return shape.clip_to_ply_count(shape.pack_moves(_games(spark, base), keep=[]))


def find_missing_moves(spark: SparkSession, base: str) -> DataFrame:
    """First gap within each game's declared length (a candidate, not a verdict)."""
    return checks.find_missing_moves(_games(spark, base))


def find_malformed_moves(spark: SparkSession, base: str) -> DataFrame:
    """Tokens within the declared length that fit no accepted notation."""
    return checks.find_malformed_moves(_games(spark, base))


def turn_column_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per file: reach into the turn columns and count of '' cells."""
    return reports.turn_column_coverage(_games(spark, base))


def schema_gate(spark: SparkSession, base: str) -> DataFrame:
    """Rows rejected before replay because the table lacks a declared-length column."""
    return shape.schema_gate(_games(spark, base))


# ----- replay verdicts -----------------------------------------------------------
def validate_games(spark: SparkSession, base: str) -> DataFrame:
    """Flagship: the replay verdict of every game row."""
    return replay.validate_games(_games(spark, base))


def validate_games_unlimited(spark: SparkSession, base: str) -> DataFrame:
    """The replay verdict with no ply limit."""
    return replay.validate_games(_games(spark, base), ply_limit=None)


def corrupted_ids(spark: SparkSession, base: str) -> DataFrame:
    """(part, game_id) keys of games that cannot be played out."""
    return reports.corrupted_ids(_judged(spark, base))


def reject_log(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Every corrupt game with where and why it failed; all its columns are written to ``dst``."""
    rejects = clean.stage(reports.quarantine(_judged(spark, base)), dst or shared_dir(spark, "rejects"), None)
    return rejects.select("part", "game_id", "reason", "fail_ply", "fail_turn", "fail_token")


def find_illegal_moves(spark: SparkSession, base: str) -> DataFrame:
    """Games whose first fault is an impossible or ambiguous well-formed move."""
    return reports.find_illegal_moves(_judged(spark, base))


def game_endings(spark: SparkSession, base: str) -> DataFrame:
    """Valid games that reached a terminal position."""
    return reports.game_endings(_judged(spark, base))


def ply_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Declared length against recorded cells and replayed plies."""
    judged = replay.judge_games(_games(spark, base))
    return reports.ply_count_audit(judged, reports.recorded_cells(judged))


def ply_count_audit_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per file and audit status: rows and valid rows."""
    judged = replay.judge_games(_games(spark, base))
    return reports.ply_count_audit_summary(judged, reports.recorded_cells(judged))


def canonicalize_moves(spark: SparkSession, base: str) -> DataFrame:
    """Playable prefixes rewritten as coordinate moves."""
    return replay.canonicalize_moves(_games(spark, base))


def position_trace(spark: SparkSession, base: str) -> DataFrame:
    """One row per applied ply with the board state before it."""
    return replay.position_trace(_games(spark, base))


def throughput_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Games and plies per second of one replay pass over the whole table."""
    packed = shape.pack_turns(_games(spark, base))
    return reports.throughput_metrics(replay.spread(packed), functools.partial(replay.judge_games, spread_rows=False))


# ----- reports ---------------------------------------------------------------------
def part_report(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset file: games, corrupt games, corruption rate and plies."""
    return reports.part_report(_judged(spark, base))


def run_summary(spark: SparkSession, base: str, start: int = 2, end: int = 3) -> DataFrame:
    """One-row summary of a cleaning run over files start..end."""
    games = select_parts(_games(spark, base), start, end)
    return reports.run_summary(replay.judge_games(games), start, end)


def reason_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Corrupt games per file and reason, with their share of the file."""
    return reports.reason_breakdown(_judged(spark, base))


def fail_ply_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Counts of first faults by reason and ply."""
    return reports.fail_ply_histogram(_judged(spark, base))


def corruption_by_time_control(spark: SparkSession, base: str) -> DataFrame:
    """Corruption rate per time control."""
    return reports.corruption_by(_judged(spark, base), F.col("TimeControl"), "time_control") \
        .select("time_control", "n_games", "n_corrupt", "corrupt_pct", "mean_plies_applied")


def corruption_by_player(spark: SparkSession, base: str) -> DataFrame:
    """Games, games as White and corrupt games per normalized handle."""
    return reports.corruption_by_player(_judged(spark, base))


def top_players(spark: SparkSession, base: str) -> DataFrame:
    """The ten handles with the most games."""
    return reports.top_players(_games(spark, base))


def ply_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Declared lengths in buckets of ten plies."""
    return reports.ply_length_histogram(_judged(spark, base))


def ingest_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """Per month of play: late ingestion and corruption."""
    return reports.ingest_lag_report(_judged(spark, base))


def reject_trend_by_ingest_day(spark: SparkSession, base: str) -> DataFrame:
    """Corrupt rows per day of ingestion and reason, to spot a bad upstream export as it lands."""
    return reports.reject_trend(_judged(spark, base))


def find_result_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Playable games whose recorded result contradicts the final position."""
    return reports.result_conflicts(_judged(spark, base))


def opening_book(spark: SparkSession, base: str) -> DataFrame:
    """Which moves were played in each position, how often and with what results."""
    games = _games(spark, base)
    return replay.opening_book(games.select("Result", *[c for c in games.columns if c == "PlyCount" or c in shape.TURN_KEYS]))


# ----- cleaning ----------------------------------------------------------------------
def scan_part_range(spark: SparkSession, base: str, start: int | None = 2, end: int | None = 3) -> DataFrame:
    """The rows of dataset files start..end (both None for all)."""
    return shape.lead_with(select_parts(_games(spark, base), start, end), ["part", "game_id", "PlyCount"])


def part_load_status(spark: SparkSession, base: str, start: int = 1, end: int = 12) -> DataFrame:
    """Per requested file number: 'ok' with its games, or 'missing'."""
    check_part_range(start, end)
    counts = (select_parts(_games(spark, base), start, end).groupBy("part")
              .agg(F.count(F.lit(1)).alias("n_games")))
    wanted = spark.range(start, end + 1).select(F.col("id").cast("int").alias("part"))
    n = F.coalesce(F.col("n_games"), F.lit(0)).cast("bigint")
    return wanted.join(counts, "part", "left").select(
        "part", F.when(n > 0, F.lit("ok")).otherwise(F.lit("missing")).alias("status"),
        n.alias("n_games"), F.lit(None).cast("string").alias("error"))


def drop_corrupted(spark: SparkSession, base: str) -> DataFrame:
    """The table without its corrupt games (dropped by key), every column unchanged."""
    judged = clean.stage(_judged(spark, base), shared_dir(spark, "verdicts"), None)
    return shape.lead_with(clean.drop_corrupted(judged), ["part", "game_id", "PlyCount"])


def clean_dataset(spark: SparkSession, base: str, start: int | None = None, end: int | None = None,
                  dst: str | None = None) -> DataFrame:
    """Replay, write clean rows, rejects and report; return the run summary."""
    return clean.clean_dataset(spark, _games(spark, base), dst, start, end)


def repair_notation(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Respell moves written with marks, numbers or figurines; the whole table goes to ``dst``, ready for cleaning."""
    dst = dst or shared_dir(spark, "respelled")
    respelled = respelling.respell(_games(spark, base))
    # Stored packed first: the table and the report would each look at every cell again.
    before = F.when(F.col("n_replaced") > 0, F.col("before"))
    respelled = clean.stage(respelled.withColumn("before", before), f"{dst}/packed", None)
    shape.unpack_turns(respelled.drop("ply_count", "before", "n_replaced")).write.mode("overwrite").parquet(f"{dst}/{GAMES}.parquet")
    return respelling.respelling_report(respelled)


def clean_idempotence_check(spark: SparkSession, base: str) -> DataFrame:
    """Files of the stored clean output (``clean_games``) that today's rules would change."""
    stored = replay.spread(read_table(spark, base, "clean_games"))
    judged = clean.stage(replay.judge_packed(stored).drop("moves"), shared_dir(spark, "clean-again"), None)
    return clean.rows_lost_again(judged)


def verify_clean_output(spark: SparkSession, base: str) -> DataFrame:
    """Clean the whole table, then replay the clean rows again and account for every row."""
    dst = shared_dir(spark, "verify")
    games = _games(spark, base)
    clean.clean_dataset(spark, games, dst)
    judged = spark.read.parquet(f"{dst}/verdicts")
    cleaned = spark.read.schema(games.schema).parquet(f"{dst}/clean")
    return clean.verify_clean_output(judged, cleaned)


def null_id_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows without a usable game id, written aside with their verdict."""
    return clean.null_id_quarantine(spark, _games(spark, base))


# ----- duplicates -------------------------------------------------------------------------
def dedupe_exact_rows(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each fully identical row, with its number of copies."""
    return dedupe.dedupe_exact_rows(_games(spark, base))


def duplicate_game_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids carried by more than one different row."""
    return dedupe.duplicate_game_ids(_games(spark, base))


def identical_move_games(spark: SparkSession, base: str) -> DataFrame:
    """Long move lists recorded under several game ids."""
    return dedupe.identical_move_games(_games(spark, base))


def duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Ids linked transitively through shared long move lists."""
    return dedupe.duplicate_clusters(_games(spark, base))


def normalize_player_handles(spark: SparkSession, base: str) -> DataFrame:
    """Every raw handle spelling mapped to one normalized handle."""
    return dedupe.normalize_player_handles(_games(spark, base))


def merge_game_sources(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """One database of the archive, the stored clean output and the finished broadcasts, every game once; written to ``dst``."""
    merged = dedupe.merge_sources({
        "archive": replay.canonicalize_moves(_games(spark, base)).where("is_valid"),
        "stored": replay.playable_packed(read_table(spark, base, "clean_games")),
        "broadcast": replay.playable_packed(feed_archive_append(spark, base))})
    return clean.stage(merged, dst or shared_dir(spark, "merged-games"), None)


# ----- samples and sketches ---------------------------------------------------------------
def approx_distinct_game_ids(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct game ids (HyperLogLog++) and exact non-NULL id rows."""
    return sampling.approx_distinct(_games(spark, base), "game_id")


def approx_ply_count_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of the declared length."""
    return sampling.approx_quantiles(shape.with_ply_count(_games(spark, base)), "ply_count")


def estimate_corrupt_rate(spark: SparkSession, base: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Corruption rate estimated by replaying a random tenth of the rows."""
    judged = replay.judge_games(sampling.bernoulli_sample(_games(spark, base), fraction, seed))
    return judged.agg(F.count(F.lit(1)).alias("sampled"),
                      reports.pct(F.count_if(F.col("reason").isNotNull()), F.count(F.lit(1)), 10)
                      .alias("corrupt_pct_est"))


def sample_rejects_per_reason(spark: SparkSession, base: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to k random rejects per reason for review by hand."""
    rejects = _judged(spark, base).where(F.col("reason").isNotNull()).select(
        "reason", "part", "game_id", "fail_ply", "fail_token", "PlyCount")
    return sampling.sample_per_group(rejects, ["reason"], k, seed).drop("PlyCount")


def stratified_sample_by_part(spark: SparkSession, base: str, k: int = 100, seed: int = 7) -> DataFrame:
    """k random rows from every dataset file."""
    chosen = sampling.sample_per_group(shape.pack_turns(_games(spark, base)), ["part"], k, seed)
    return shape.lead_with(shape.unpack_turns(chosen), ["part", "game_id", "PlyCount"])


def _openings(spark: SparkSession, base: str) -> DataFrame:
    games = _games(spark, base)
    judged = replay.judge_games(games)
    playable = judged.where(F.col("is_valid") & (F.col("plies_applied") >= 4))
    return playable.select(F.concat_ws(" ", F.slice(shape.raw_cells(playable), 1, 4)).alias("opening"))


def top_openings(spark: SparkSession, base: str) -> DataFrame:
    """The twenty most common four-ply openings among playable games."""
    return sampling.top_values(_openings(spark, base), "opening", 20)


def approx_top_openings(spark: SparkSession, base: str) -> DataFrame:
    """Openings that start at least 1% of playable games."""
    openings = clean.stage(_openings(spark, base), shared_dir(spark, "openings"), None)
    return sampling.heavy_hitters(openings, "opening", 0.01)


def approx_distinct_positions(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct positions reached in the playable parts of all games."""
    trace = replay.position_trace(_games(spark, base), columns=["fen"])
    return trace.agg(F.approx_count_distinct("fen", 0.01).cast("double").alias("est_positions"),
                     F.count(F.lit(1)).alias("plies"))


# ----- shards --------------------------------------------------------------------------------
SHARDS = 16


def balanced_shards(spark: SparkSession, base: str, n: int = SHARDS) -> DataFrame:
    """Every game assigned to one of n shards of near-equal total declared plies."""
    games = _games(spark, base).select("part", "game_id", "PlyCount")
    return shards.balanced_shards(games, shards.ply_weight(F.col("PlyCount")), n).select(
        "part", "game_id", "weight", "shard")


def write_balanced_shards(spark: SparkSession, base: str, n: int = SHARDS, dst: str | None = None) -> DataFrame:
    """Write the clean games into n files of near-equal total plies; report each shard."""
    dst = dst or shared_dir(spark, "shards")
    judged = clean.stage(_judged(spark, base), f"{dst}/verdicts", None)
    sharded = shards.balanced_shards(clean.kept_rows(judged), shards.ply_weight(F.col("PlyCount")), n)
    shards.write_shards(sharded, n, f"{dst}/shards")
    totals = shards.shard_totals(spark.read.schema("weight bigint, shard int").parquet(f"{dst}/shards"))
    every = spark.range(n).select(F.col("id").cast("int").alias("shard"))
    return every.join(totals, "shard", "left").select(
        "shard", F.coalesce("n_games", F.lit(0)).cast("bigint").alias("n_games"),
        F.coalesce("total_weight", F.lit(0)).cast("bigint").alias("total_weight"))


def balanced_shards_greedy(spark: SparkSession, base: str, n: int = SHARDS) -> DataFrame:
    """Longest-first greedy sharding: each game to the currently lightest of n shards."""
    games = _games(spark, base).select("part", "game_id", "PlyCount")
    order = [F.col("part").asc(), F.col("game_id").asc_nulls_last(), F.col("PlyCount").asc_nulls_last()]
    return shards.greedy_shards(games, shards.ply_weight(F.col("PlyCount")), n, order).select(
        "part", "game_id", "weight", "shard")


# ----- run log and restarts ---------------------------------------------------------------------
def run_history(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset file: runs, attempts, failures, busy time and latest outcome."""
    return runlog.run_history(read_table(spark, base, "run_log"))


def resume_cleaning(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Files the latest run left unfinished; cleans just those and logs the attempts."""
    dst = dst or shared_dir(spark, "resume")
    return clean.resume_cleaning(spark, _games(spark, base), read_table(spark, base, "run_log"), dst)


# ----- archives ------------------------------------------------------------------------------------
def upsert_clean_archive(spark: SparkSession, base: str, archive: str | None = None) -> DataFrame:
    """Merge the playable games into an archive keyed by game id; return its current rows."""
    archive = archive or shared_dir(spark, "archive")
    incremental.upsert_archive(spark, incremental.playable_rows(_games(spark, base)), archive)
    return incremental.read_archive(spark, archive).select("game_id", "part", "IngestedAt", "PlyCount", "n_versions")


# ----- exchange with other programs ------------------------------------------------------------------
def export_pgn(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Every clean game as PGN text, written to one folder of text files for each dataset file."""
    dst = dst or shared_dir(spark, "pgn")
    games = clean.stage(clean.export_rows(_games(spark, base)), f"{dst}/games", None)
    pgn.write_pgn(games, f"{dst}/text")
    return games


def import_pgn(spark: SparkSession, path: str, dst: str | None = None) -> DataFrame:
    """Games of the PGN files at ``path``, also written to ``dst`` as the wide table that cleaning reads."""
    dst = dst or shared_dir(spark, "imported")
    games = clean.stage(pgn.read_pgn(spark, path), f"{dst}/games", None)
    pgn.wide_games(games).write.mode("overwrite").parquet(f"{dst}/{GAMES}.parquet")
    return games


# ----- streaming ------------------------------------------------------------------------------------
def streaming_clean(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Route game rows to clean and reject sinks as files land; per-file counts of what was routed."""
    dst = dst or shared_dir(spark, "stream-clean")
    source = stream_table(spark, base, GAMES)
    q = streaming.start_streaming_clean(source, f"{dst}/out", f"{dst}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return streaming.routed_counts(spark, f"{dst}/out")


def streaming_part_report(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """The per-file corruption report kept current as rows arrive."""
    dst = dst or shared_dir(spark, "stream-report")
    source = stream_table(spark, base, GAMES)
    q = streaming.start_streaming_part_report(source, f"{dst}/report", f"{dst}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    return streaming.read_part_report(spark, f"{dst}/report")


# ----- keyed sequences -----------------------------------------------------------------------
def _rules(spark: SparkSession, base: str, name: str) -> DataFrame:
    return sequences.rule_set(read_table(spark, base, "sequence_rules"), name)


def validate_chat_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Conversation roles checked against the chat transition rules."""
    conv = read_table(spark, base, "conversations").dropDuplicates()
    v = sequences.validate_sequences(conv, "conv_id", [F.col("turn"), F.col("role"), F.col("text")], "role",
                                     _rules(spark, base, "chat"))
    return v.select("conv_id", "is_valid", "reason", "fail_pos", "steps_applied", "final_state")


def validate_funnel_sequences(spark: SparkSession, base: str) -> DataFrame:
    """User event logs checked against the funnel rules; a purchase completes a sequence."""
    events = read_table(spark, base, "events").where(F.col("user_id").isNotNull()).dropDuplicates()
    return sequences.validate_sequences(
        events, "user_id", [F.col("ts"), F.col("event_id"), F.col("event_type"), F.col("value"), F.col("props")],
        "event_type", _rules(spark, base, "funnel"))


def validate_feed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Broadcast message kinds checked against the feed rules."""
    messages = feed.dedupe_messages(read_table(spark, base, "ply_feed"))
    return sequences.validate_sequences(messages, "game_id", [F.col("sent_at"), F.col("msg_id")], "kind",
                                        _rules(spark, base, "feed"))


def sequence_rule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Repeated or contradictory rules in the transition table."""
    return sequences.sequence_rule_conflicts(read_table(spark, base, "sequence_rules"))


# ----- broadcast feed ------------------------------------------------------------------------
def _messages(spark: SparkSession, base: str) -> DataFrame:
    return feed.dedupe_messages(read_table(spark, base, "ply_feed"))


def _games_of_feed(spark: SparkSession, base: str) -> DataFrame:
    """Assembled broadcast games; the deduplicated messages are checkpointed because
    assembly reads them three times (moves, end messages, game ids)."""
    return feed.assemble_games(_messages(spark, base).checkpoint())


def _judge_feed(spark: SparkSession, base: str, dst: str | None) -> str:
    """Judge the games that ended since the last call with the same ``dst``; returns ``dst``."""
    dst = dst or shared_dir(spark, "feed-games")
    feed_stream.start_judging_games(stream_table(spark, base, "ply_feed"), dst, f"{dst}/checkpoint",
                                    {"availableNow": True}).awaitTermination()
    return dst


def feed_clock_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Broadcast moves after which the mover's clock rose by more than the increment."""
    return feed.clock_anomalies(_messages(spark, base), read_table(spark, base, "broadcasts"))


def feed_dedupe_messages(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Each broadcast message once, the earliest received copy, kept by a restartable stream."""
    dst = dst or shared_dir(spark, "feed-dedupe")
    q = feed_stream.start_feed_dedupe(stream_table(spark, base, "ply_feed"), f"{dst}/out", f"{dst}/checkpoint",
                                      {"availableNow": True})
    q.awaitTermination()
    return feed_stream.read_deduped(spark, f"{dst}/out")


def feed_assemble_games(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """One ordered move list per broadcast game, from the messages that the stream has kept so far."""
    return feed.assembled_view(feed.assemble_games(feed_dedupe_messages(spark, base, dst).checkpoint()))


def feed_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Broadcast games with ply messages missing before their latest ply."""
    return feed.gap_report(_games_of_feed(spark, base))


def feed_late_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages behind a ten-minute event-time watermark on arrival."""
    return feed.late_messages(_messages(spark, base))


def feed_hourly_move_counts(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Moves per hour of play without late ones; each hour is written once, when the watermark passes its end."""
    dst, now = dst or shared_dir(spark, "feed-hours"), {"availableNow": True}
    feed_stream.start_keeping_on_time(stream_table(spark, base, "ply_feed"), dst, f"{dst}/checkpoint", now).awaitTermination()
    moves = spark.readStream.schema("msg_id long, game_id string, sent_at timestamp").option("recursiveFileLookup", "true") \
        .parquet(f"{dst}/on_time")
    feed_stream.start_hourly_counts(moves, f"{dst}/hours", f"{dst}/hours-checkpoint", now).awaitTermination()
    return feed_stream.read_hourly_counts(spark, f"{dst}/on_time", f"{dst}/hours")


def feed_game_status(spark: SparkSession, base: str) -> DataFrame:
    """Live status per broadcast game."""
    return feed.game_status(_messages(spark, base))


def feed_invalid_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Move messages with missing or malformed tokens."""
    return feed.invalid_tokens(_messages(spark, base))


def feed_validate_games(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Replay verdict of every finished broadcast game, given once, when its end message arrives."""
    dst = _judge_feed(spark, base, dst)
    return spark.read.parquet(f"{dst}/judged").select("game_id", *replay.VERDICT_COLUMNS)


def feed_archive_append(spark: SparkSession, base: str, dst: str | None = None) -> DataFrame:
    """Finished, playable broadcast games in packed archive form, each appended once."""
    dst = _judge_feed(spark, base, dst)
    return spark.read.parquet(f"{dst}/archive").drop("batch_id")
