"""Runs that stop, empty results, repeated rows and tables of several files."""

import datetime
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plyscrub import jobs
from plyscrub.operators import sampling
from plyscrub.plans import clean
from plyscrub.session import exists
from plyscrub.sources.tables import read_table


def folder():
    return tempfile.mkdtemp(prefix="plyscrub-case-")


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def late_by_loop(messages):
    """Message id and seconds behind, by going through the messages in order of arrival."""
    found, latest = {}, None
    by_time = {}
    for m in messages:
        by_time.setdefault(m.received_at, []).append(m)
    for at in sorted(by_time):
        for m in by_time[at]:
            if latest and m.sent_at < latest - datetime.timedelta(minutes=10):
                found[m.msg_id] = (latest - datetime.timedelta(minutes=10) - m.sent_at) // datetime.timedelta(seconds=1)
        latest = max([latest or datetime.datetime.min, *(m.sent_at for m in by_time[at])])
    return found


def test_reject_trend_adds_up(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    trend = jobs.reject_trend_by_ingest_day(spark, base)
    assert trend.agg(F.sum("n_corrupt")).first()[0] == jobs.reject_log(spark, base).count()
    days = Counter(r.IngestedAt.date() for r in read_table(spark, base, "game_moves").select("IngestedAt").collect())
    assert all(r.n_ingested == days[r.ingest_day] for r in trend.collect())


def test_cleaning_without_any_clean_row(spark, data_dir):
    games = read_table(spark, os.path.join(data_dir, "sf0.001"), "game_moves")
    empty = clean.clean_dataset(spark, games, start=5000, end=5001).first()
    assert (empty.n_games, empty.n_clean, empty.corrupt_pct) == (0, 0, None)
    unreadable = clean.clean_dataset(spark, games.drop("PlyCount")).first()
    assert (unreadable.n_clean, unreadable.n_corrupt) == (0, games.count())


def test_storage_errors_are_not_an_empty_archive(spark):
    assert not exists(spark, os.path.join(folder(), "nothing"))
    with pytest.raises(Exception):
        exists(spark, "no-such-store://bucket/archive")


def test_copies_are_candidates_of_their_own(spark):
    rows = spark.range(1000).selectExpr("1 as part", "if(id < 500, -1, id) as x")
    drawn = [sampling.sample_per_group(rows, ["part"], 100, seed).where("x = -1").count() for seed in range(4)]
    assert all(25 <= n <= 75 for n in drawn)
