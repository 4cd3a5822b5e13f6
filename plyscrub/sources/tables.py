"""Reading the dataset tables.

A dataset is a folder of Parquet tables named ``<table>.parquet``. The game table
(``game_moves``) is wide: one row per recorded game with ``part`` (the number of
the source file), ``PlyCount`` and one column per ply (``W1, B1 … W200, B200``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a dataset folder."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a dataset folder as a stream: the same files as :func:`read_table`.

    A table stored as a folder is followed as files arrive in it. The schema is taken
    from the files already present, as a file stream needs one up front.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may be a folder or a single file; otherwise only folders are followed.
    return reader.parquet(os.path.join(base, f"[{name[0]}]{name[1:]}.parquet"))


def check_part_range(start: int | None, end: int | None) -> None:
    """Both bounds or neither; a range must not run backwards."""
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")


def select_parts(games: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Keep the rows of dataset files ``start`` to ``end`` inclusive (all when both are None).

    The filter is on ``part`` so a table partitioned by ``part`` is pruned at the scan.
    """
    check_part_range(start, end)
    if start is None:
        return games
    return games.where(F.col("part").between(start, end))


def scan_part_range(spark: SparkSession, base: str, start: int | None = None, end: int | None = None,
                    table: str = "game_moves") -> DataFrame:
    """Read all dataset files, one (start == end), or an inclusive range of them."""
    return select_parts(read_table(spark, base, table), start, end)
