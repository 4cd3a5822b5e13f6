"""The run log of the cleaning job: one row per attempt on one dataset file.

Columns: ``entry_id, run_id, part, attempt, started_at, finished_at, status, error``.
Entries can be logged twice (identical rows), so every report first keeps one copy
of each entry; that is a partial aggregation, so repeated copies are combined
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_COLUMNS = ["entry_id", "run_id", "part", "attempt", "started_at", "finished_at", "status", "error"]
FINISHED = ("done", "empty")

# What run_history returns, stated in SQL (DuckDB) over the run_log table.
RUN_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_log)
SELECT part,
       count(DISTINCT run_id) AS n_runs,
       count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       (sum(epoch_us(finished_at) - epoch_us(started_at)) FILTER (WHERE finished_at IS NOT NULL)) / 1e6 AS busy_s,
       arg_max(status, (run_id, attempt, started_at)) AS last_status,
       count(*) FILTER (WHERE finished_at IS NULL) AS open_attempts
FROM e GROUP BY part
"""

# The files a stopped run left unfinished (what resume_cleaning lists), in SQL over
# run_log and game_moves.
UNFINISHED_PARTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM run_log WHERE run_id = (SELECT max(run_id) FROM run_log)),
     p AS (SELECT DISTINCT part FROM game_moves)
SELECT p.part,
       (SELECT arg_max(status, (attempt, started_at)) FROM e WHERE e.part = p.part) AS last_status
FROM p
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.part = p.part AND e.status IN ('done', 'empty'))
"""


def distinct_entries(log: DataFrame) -> DataFrame:
    """The log with exact repeated rows counted once."""
    return log.select(*LOG_COLUMNS).dropDuplicates()


def _latest(*order: str) -> F.Column:
    """The status of the entry that is greatest by ``order`` (a struct comparison, so one pass)."""
    return F.max(F.struct(*[F.col(c) for c in order], F.col("status"))).getField("status")


def run_history(log: DataFrame) -> DataFrame:
    """Per dataset file: runs, attempts, failures, busy seconds, latest outcome and open attempts."""
    entries = distinct_entries(log)
    busy = F.when(F.col("finished_at").isNotNull(),
                  F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return entries.groupBy("part").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.sum(busy).cast("double").alias("busy_s"),
        _latest("run_id", "attempt", "started_at").alias("last_status"),
        F.count_if(F.col("finished_at").isNull()).alias("open_attempts"),
    ).select("part", "n_runs", "n_attempts", "n_failed", "busy_s", "last_status", "open_attempts")


def latest_run_id(log: DataFrame) -> DataFrame:
    """One row holding the largest run id."""
    return log.agg(F.max("run_id").alias("run_id"))


def unfinished_parts(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidate files that the latest run has not finished, with their latest status there.

    ``candidates`` holds the ``part`` values to consider (repeats allowed). A file
    is finished when the latest run logged it ``done`` or ``empty``. The last
    status is that of the latest-run entry with the greatest attempt, then the
    later start; NULL when the latest run never reached the file.
    """
    entries = distinct_entries(log)
    latest = entries.join(F.broadcast(latest_run_id(log)), "run_id")
    per_part = latest.groupBy("part").agg(
        F.max(F.col("status").isin(*FINISHED)).alias("finished"),
        _latest("attempt", "started_at").alias("last_status"))
    parts = candidates.select("part").distinct()
    return (parts.join(per_part, "part", "left")
            .where(F.coalesce(F.col("finished"), F.lit(False)) == F.lit(False))
            .select("part", "last_status"))


def attempt_entries(run_id: int, parts: DataFrame, started_at, finished_at, status: str) -> DataFrame:
    """Log rows for one attempt of ``run_id`` on each listed part.

    Entry ids are derived from (run id, part, attempt), so logging the same
    attempt twice gives identical rows, which every report counts once.
    """
    return parts.select(
        (F.lit(run_id).cast("bigint") * F.lit(1_000_000_000) + F.col("part").cast("bigint") * 10
         + F.col("attempt")).alias("entry_id"),
        F.lit(run_id).cast("bigint").alias("run_id"), F.col("part").cast("int").alias("part"),
        F.col("attempt").cast("int").alias("attempt"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(finished_at).cast("timestamp").alias("finished_at"),
        F.lit(status).alias("status"), F.lit(None).cast("string").alias("error"))
