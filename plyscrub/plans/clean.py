"""Cleaning jobs: drop corrupt games, write clean and quarantined rows, rewrite parts.

The verdicts of a run are written once to a staging table in the shared
checkpoint folder and every output (clean rows, rejects, per-file report,
summary) is derived from that table. Staging cuts the lineage, so a lost
executor never forces a second replay, and each output reads only the columns
it needs.

Dropping is by key, as the archive is keyed: a row is clean when it is valid and
no row with the same (part, game_id) is corrupt. A row without a game_id cannot
be addressed by key, so it is clean exactly when it is valid itself.
"""

from __future__ import annotations

import datetime
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyscrub.functions.notation import trimmed
from plyscrub.operators import replay, reports, runlog
from plyscrub.operators.replay import VERDICT_COLUMNS
from plyscrub.operators.shape import CELLS, TURN_SET, pack_turns, shuffled_joined, unpack_turns
from plyscrub.session import exists, materialize, shared_dir
from plyscrub.sources.pgn import pgn_text
from plyscrub.sources.tables import check_part_range, select_parts


def corrupt():
    return F.col("reason").isNotNull()


def corrupt_keys(judged: DataFrame) -> DataFrame:
    """Distinct (part, game_id) keys that carry a corrupt row (NULL ids excluded).

    The distinct is a partial aggregation, so even a key repeated across a third of
    all rows reaches the join as one row.
    """
    return judged.where(corrupt() & F.col("game_id").isNotNull()).select("part", "game_id").distinct()


def clean_rows(judged: DataFrame) -> DataFrame:
    """Valid rows whose (part, game_id) has no corrupt row; NULL-id rows when valid themselves.

    Only keys that carry both valid and corrupt rows drop a valid one. They are found on
    the two key columns and stored, so where they are few the games need no shuffle.
    """
    valid = judged.where(F.col("is_valid"))
    keys = valid.select("part", "game_id").distinct()
    mixed = materialize(corrupt_keys(judged).join(keys, ["part", "game_id"], "left_semi"), "mixed-keys")
    return valid.join(mixed, ["part", "game_id"], "left_anti")


def original_columns(judged: DataFrame) -> list[str]:
    extra = set(VERDICT_COLUMNS) | {"ply_count"}
    return [c for c in judged.columns if c not in extra]


def kept_rows(judged: DataFrame) -> DataFrame:
    """The input rows that survive cleaning, with packed turn columns."""
    return clean_rows(judged).select(*[F.col(f"`{c}`") for c in original_columns(judged)])


def drop_corrupted(judged: DataFrame) -> DataFrame:
    """The input rows that survive cleaning, with every original column unchanged."""
    return unpack_turns(kept_rows(judged))


def in_part_order(games: DataFrame) -> DataFrame:
    """Games with their original columns, to be written in few files for each part.

    They are shuffled and sorted by part while packed: with four hundred columns a row takes
    several times the memory. Large parts are split over several tasks.
    """
    return unpack_turns(shuffled_joined(pack_turns(games), lambda packed: packed.hint("rebalance", "part").sortWithinPartitions("part")))


def stage_by_part(games: DataFrame, path: str) -> DataFrame:
    """Write games with their original columns, in few files for each part."""
    return stage(in_part_order(games), path)


def export_rows(games: DataFrame, ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """The rows that survive cleaning, as (part, game_id, pgn)."""
    tags = ["part", "game_id", "PlyCount", "Event", "Site", "White", "Black", "Result", "UTCStart"]
    played = replay.with_export_moves(games.select(*(c for c in games.columns if c in tags or c in TURN_SET)), ply_limit).drop(CELLS)
    played = materialize(played.withColumn("reason", F.when(~F.col("is_valid"), "corrupt")), "export-moves")
    return clean_rows(played).select("part", "game_id", pgn_text(played).alias("pgn"))


def stage(df: DataFrame, path: str, partition_by: str | None = "part") -> DataFrame:
    """Write a table once and read it back, cutting the lineage behind it."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    # Reading with the written schema also works when no row was written.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_dataset(spark: SparkSession, games: DataFrame, dst: str | None = None,
                  start: int | None = None, end: int | None = None,
                  ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """Clean dataset files ``start..end`` (all when both are None) of a wide game table.

    Writes under ``dst`` (a fresh folder in the shared checkpoint folder by default):
    ``verdicts/`` every selected row with its verdict, ``clean/`` the clean rows with
    all original columns, partitioned by part, ``rejects/`` the quarantined rows with
    reason, fail_ply and fail_token, and ``report/`` the per-file report. The source
    is never modified. Returns the one-row run summary.
    """
    check_part_range(start, end)
    dst = dst or shared_dir(spark, "clean")
    # Not split by part: that would sort all games of a task first, which spills once they outgrow its memory.
    judged = stage(replay.judge_games(select_parts(games, start, end), ply_limit), os.path.join(dst, "verdicts"), None)
    clean = stage_by_part(kept_rows(judged), os.path.join(dst, "clean"))
    stage_by_part(reports.rejected(judged), os.path.join(dst, "rejects"))
    reports.part_report(judged).write.mode("overwrite").parquet(os.path.join(dst, "report"))
    n_clean = clean.agg(F.count(F.lit(1)).alias("n_clean"))
    summary = reports.run_summary(judged, start, end).crossJoin(n_clean)
    return summary.select("start_part", "end_part", "parts_loaded", "n_games", "n_corrupt", "n_clean",
                          "corrupt_pct", "declared_plies", "plies_applied")


def clean_readable_files(spark: SparkSession, dataset: str, schema: StructType, parts: DataFrame,
                         dst: str | None = None, ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """Clean the files of a part-partitioned dataset that load, and report on all of ``parts``.

    A missing, empty or damaged file changes nothing for the others. One row per part:
    ``status`` (ok, missing, empty or unreadable), ``n_games``, ``n_corrupt``, ``n_clean``
    and the ``error`` of an unreadable file, also written to ``dst/outcomes``. The other
    outputs are those of :func:`clean_dataset`. A file damaged in part counts as
    unreadable as a whole.
    """
    dst = dst or shared_dir(spark, "clean-files")
    games = spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(dataset)
    wanted = parts.select("part").distinct()
    present = spark.read.format("binaryFile").load(dataset).select(F.col("part").cast("int").alias("part")).distinct()
    # Without columns to read, a count comes from the file footers alone.
    footers = games.groupBy("part").agg(F.count(F.lit(1)).alias("n_stored"))
    files = stage(wanted.join(present.withColumn("present", F.lit(True)), "part", "left").join(footers, "part", "left"),
                  os.path.join(dst, "files"), None)
    errors = {r.part: read_error(spark, dataset, schema, r.part)
              for r in files.where("present and n_stored is null").select("part").collect()}
    while True:
        broken = [p for p, error in errors.items() if error]
        clean_dataset(spark, games.join(wanted, "part", "left_semi").where(~F.col("part").isin(broken)), dst, ply_limit=ply_limit)
        report = spark.read.parquet(os.path.join(dst, "report")).select("part", "n_games", "n_corrupt")
        short = (files.where("n_stored > 0").where(~F.col("part").isin(broken)).join(report, "part", "left")
                 .where("n_games is null or n_games < n_stored").select("part").collect())
        if not short:
            break
        # Rows behind a damaged place were skipped: clean again without these files.
        errors |= {r.part: read_error(spark, dataset, schema, r.part) or "rows are missing" for r in short}
    kept = (spark.read.schema("part int").parquet(os.path.join(dst, "clean"))
            .groupBy("part").agg(F.count(F.lit(1)).alias("n_clean")))
    causes = spark.createDataFrame([(p, e) for p, e in errors.items() if e], "part int, error string")
    status = (F.when(F.col("error").isNotNull(), "unreadable").when(F.col("present").isNull(), "missing")
              .when(F.col("n_games") > 0, "ok").otherwise("empty"))
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    outcomes = (files.join(report, "part", "left").join(kept, "part", "left").join(causes, "part", "left")
                .select("part", status.alias("status"), number("n_games"), number("n_corrupt"), number("n_clean"), "error"))
    return stage(outcomes, os.path.join(dst, "outcomes"), None)


def read_error(spark: SparkSession, dataset: str, schema: StructType, part: int) -> str | None:
    """Why the files of one part cannot be read, or None if they can."""
    try:
        (spark.read.schema(schema).option("ignoreCorruptFiles", "false").parquet(dataset)
         .where(F.col("part") == part).write.format("noop").mode("overwrite").save())
    except Exception as error:  # whatever the reader raises is the answer
        return str(error)
    return None


def rows_lost_again(judged: DataFrame) -> DataFrame:
    """Files of a stored clean output that would lose rows if it were cleaned again."""
    return (part_actions(judged).where(F.col("n_bad") > 0)
            .select("part", "n_rows", F.col("n_bad").alias("n_corrupt"), "n_kept"))


def resume_cleaning(spark: SparkSession, games: DataFrame, log: DataFrame, dst: str,
                    ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """Continue a stopped run: clean only the files its latest run has not finished.

    The unfinished files (see :func:`plyscrub.operators.runlog.unfinished_parts`)
    are cleaned exactly as :func:`clean_dataset` would clean them, into ``dst``.
    Each attempt is logged under the latest run id in ``dst/run_log`` with the next
    attempt number for its file: as ``running`` at first, which its outcome (``done`` or
    ``empty``) replaces. A later call with the same ``dst`` reads that log too. Returns the list of files that were unfinished, with their last status.
    """
    if exists(spark, os.path.join(dst, "run_log")):
        log = log.unionByName(spark.read.schema(log.schema).parquet(os.path.join(dst, "run_log", "*")))
    todo = stage(runlog.unfinished_parts(log, games), os.path.join(dst, "todo"), None)
    parts = [r.part for r in todo.collect()]  # one row per dataset file: a short list
    if not parts:
        return todo
    run_id = log.agg(F.max("run_id")).first()[0]
    latest = log.where(F.col("run_id") == run_id).groupBy("part").agg(F.max("attempt").alias("_last"))
    attempts = (todo.select("part").join(latest, "part", "left")
                .select("part", (F.coalesce("_last", F.lit(0)) + 1).alias("attempt")))
    started = datetime.datetime.now(datetime.timezone.utc)
    own = os.path.join(dst, "run_log", started.strftime("%Y%m%dT%H%M%S%f"))
    attempts = stage(attempts, os.path.join(dst, "attempts"), None)
    runlog.attempt_entries(run_id, attempts, started, None, "running") \
        .write.mode("overwrite").parquet(own)
    clean_dataset(spark, games.where(F.col("part").isin(parts)), dst, ply_limit=ply_limit)
    finished = datetime.datetime.now(datetime.timezone.utc)
    loaded = spark.read.parquet(os.path.join(dst, "report")).select("part")
    done = runlog.attempt_entries(run_id, attempts.join(loaded, "part", "left_semi"), started, finished, "done")
    empty = runlog.attempt_entries(run_id, attempts.join(loaded, "part", "left_anti"), started, finished, "empty")
    done.unionByName(empty).write.mode("overwrite").parquet(own)
    return todo


def part_actions(judged: DataFrame) -> DataFrame:
    """Per part: 'rewritten', 'emptied' or 'unchanged', and how many rows are kept."""
    kept = clean_rows(judged).groupBy("part").agg(F.count(F.lit(1)).alias("n_kept"))
    per_part = judged.groupBy("part").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(corrupt()).alias("n_bad"))
    j = per_part.join(kept, "part", "left")
    n_kept = F.coalesce(F.col("n_kept"), F.lit(0)).cast("bigint")
    action = (F.when(F.col("n_bad") == 0, F.lit("unchanged"))
              .when(n_kept > 0, F.lit("rewritten")).otherwise(F.lit("emptied")))
    return j.select("part", "n_rows", "n_bad", action.alias("action"), F.when(F.col("n_bad") == 0, F.col("n_rows"))
                    .otherwise(n_kept).alias("n_kept"))


def rewrite_dirty_parts(spark: SparkSession, dataset: str, ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """Clean a part-partitioned Parquet dataset in place, touching only parts that lose rows.

    1. Verdicts and the kept rows of dirty parts are staged in the shared folder.
    2. Dirty parts that keep rows are replaced from the staged copy with a dynamic
       partition overwrite, which leaves every other part's files as they were.
    3. Dirty parts that keep nothing are overwritten with an empty file, so they
       hold no rows rather than their old ones.
    Returns the per-part actions.

    A journal in the dataset (``_rewrites``, which readers skip) notes when the staged
    copy is complete and when all parts are replaced. If a run stops in between, parts
    may be missing; the next run then only finishes it from the staged copy and returns
    its actions. Nothing may be added to the dataset before that.
    """
    journal = os.path.join(dataset, "_rewrites")
    stopped = _stopped_rewrite(spark, journal)
    scratch = stopped["staged"] if stopped else shared_dir(spark, "rewrite")
    if stopped:
        schema = StructType.fromJson(json.loads(stopped["schema"]))
        actions = spark.read.parquet(os.path.join(scratch, "actions"))
    else:
        judged = stage(replay.judge_games(spark.read.parquet(dataset), ply_limit), os.path.join(scratch, "verdicts"))
        actions = stage(part_actions(judged).select("part", "action", "n_kept"), os.path.join(scratch, "actions"), None)
        dirty = actions.where(F.col("action") != "unchanged").select("part")
        schema = stage(kept_rows(judged).join(dirty, "part", "left_semi"), os.path.join(scratch, "kept"), None).schema
        _note(spark, journal, scratch, "staged", schema)
    emptied = [r.part for r in actions.where(F.col("action") == "emptied").select("part").collect()]
    replace_parts(spark.read.schema(schema).parquet(os.path.join(scratch, "kept")), dataset, emptied)
    _note(spark, journal, scratch, "replaced", schema)
    return actions


def _note(spark: SparkSession, journal: str, staged: str, step: str, schema: StructType) -> None:
    entry = spark.createDataFrame([(staged, step, schema.json())], "staged string, step string, schema string")
    entry.coalesce(1).write.mode("append").parquet(journal)


def _stopped_rewrite(spark: SparkSession, journal: str):
    """The journal entry of a run that has staged its rows but not replaced all parts, or None."""
    if not exists(spark, journal):
        return None
    entries = spark.read.parquet(journal)
    return entries.where("step = 'staged'").join(entries.where("step = 'replaced'").select("staged"), "staged", "left_anti").first()


def replace_parts(staged: DataFrame, dataset: str, emptied: list[int]) -> None:
    """Replace the parts present in ``staged`` and clear the ``emptied`` ones.

    A dynamic partition overwrite replaces only the parts that receive rows and
    leaves every other part's files as they were. A part that keeps no rows
    receives none, so it is overwritten explicitly with an empty file; otherwise
    it would keep its old rows. ``staged`` must not be read from ``dataset``
    itself; its games may be packed. ``emptied`` lists part numbers, one per dataset file, so it is small.
    """
    (in_part_order(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("part").parquet(dataset))
    schema_only = unpack_turns(staged).drop("part").limit(0)
    for part in emptied:
        schema_only.coalesce(1).write.mode("overwrite").parquet(os.path.join(dataset, f"part={part}"))


def import_dataset(games: DataFrame, dataset: str) -> None:
    """Write a wide game table as a Parquet dataset partitioned by ``part``."""
    in_part_order(games).write.mode("overwrite").partitionBy("part").parquet(dataset)


def verify_clean_output(judged_input: DataFrame, clean: DataFrame,
                        ply_limit: int | None = replay.PLY_LIMIT) -> DataFrame:
    """Check a cleaning result: the clean rows replay without a single reject, and clean
    plus dropped rows account for the input."""
    again = replay.judge_games(clean, ply_limit)
    n_input = judged_input.agg(F.count(F.lit(1)).alias("n_input"),
                               F.count_if(F.col("is_valid")).alias("n_valid_input"))
    n_clean = again.agg(F.count(F.lit(1)).alias("n_clean"), F.count_if(corrupt()).alias("n_rejected_again"))
    return n_input.crossJoin(n_clean).select(
        "n_input", "n_clean", (F.col("n_input") - F.col("n_clean")).alias("n_dropped"), "n_rejected_again",
        (F.col("n_valid_input") - F.col("n_clean")).alias("n_dropped_valid"))


def null_id_rows(games: DataFrame) -> DataFrame:
    """Rows whose game_id is NULL or blank: they can be neither dropped nor updated by key."""
    gid = F.col("game_id")
    return games.where(gid.isNull() | (trimmed(gid) == ""))


def null_id_quarantine(spark: SparkSession, games: DataFrame, dst: str | None = None) -> DataFrame:
    """Set aside rows without a usable id: write them with all columns and their verdict."""
    dst = dst or shared_dir(spark, "null-ids")
    judged = stage(unpack_turns(replay.judge_games(null_id_rows(games))), dst)
    return judged.select("part", "PlyCount", "White", "Black", "UTCStart", "is_valid")
