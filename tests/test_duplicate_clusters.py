"""Duplicate clusters against a union-find over the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from plyscrub.functions.notation import TURN_KEYS
from plyscrub.operators import dedupe
from plyscrub.sources.tables import read_table


def _packed(row, keys):
    cells = [row[k] if row[k] != "" else None for k in keys]
    while cells and cells[-1] is None:
        cells.pop()
    return tuple(cells)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_dir, folder):
    games = read_table(spark, os.path.join(data_dir, folder), "game_moves")
    keys = [k for k in TURN_KEYS if k in games.columns]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holder = {}
    for r in games.select("game_id", *keys).collect():
        if r.game_id is None:
            continue
        moves = _packed(r, keys)
        if sum(m is not None for m in moves) < dedupe.MIN_SHARED_TOKENS:
            continue
        parent.setdefault(r.game_id, r.game_id)
        if moves in holder:
            a, b = find(holder[moves]), find(r.game_id)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            holder[moves] = r.game_id
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    want = {x: (min(m), len(m)) for m in members.values() if len(m) >= 2 for x in m}
    got = {r.game_id: (r.cluster, r.cluster_size) for r in dedupe.duplicate_clusters(games).collect()}
    assert got == want


def test_merging_works_out_each_source_once(spark):
    """Short games without an id are told apart from the others, and neither kind needs a second replay."""
    replayed = spark.sparkContext.accumulator(0)

    def replay(game_id):
        replayed.add(1)
        return ["e2e4"] * (30 if game_id == "long" else 1)

    games = spark.createDataFrame([("long",), ("short",), (None,), (None,)], "game_id string")
    games = games.withColumn("uci_moves", F.udf(replay, "array<string>").asNondeterministic()("game_id"))
    merged = dedupe.merge_sources({"archive": games}).collect()
    assert sorted((r.game_id or "", len(r.uci_moves), r.n_archive) for r in merged) == [("", 1, 1), ("", 1, 1), ("long", 30, 1), ("short", 1, 1)]
    assert replayed.value == 4
