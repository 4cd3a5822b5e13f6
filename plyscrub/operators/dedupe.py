"""Finding the same game twice: exact copies, shared ids, shared move lists, player spellings.

Everything here is grouping and joining on exact values. Groups are always
reduced with partial aggregation before they are shuffled, so a value repeated
across a third of the table still travels as one combined row per task.
"""

from __future__ import annotations

import functools

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plyscrub.operators.replay import judge_games, spread
from plyscrub.operators.shape import TURN_SET, lead_with, pack_turns, packed, raw_cells, unpack_turns
from plyscrub.session import materialize

MIN_SHARED_TOKENS = 20


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def dedupe_exact_rows(games: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL), with how often it occurred.

    The turn columns are grouped as one packed array, so the shuffle carries a
    narrow row; the original columns are restored afterwards, the identifying
    ones first.
    """
    return lead_with(unpack_turns(_distinct_packed(games)), ["part", "game_id", "PlyCount", "n_copies"])


def _distinct_packed(games: DataFrame) -> DataFrame:
    """Distinct rows with ``n_copies``, their turn columns packed."""
    packed_rows = pack_turns(games)
    return packed_rows.groupBy(*_cols(packed_rows)).agg(F.count(F.lit(1)).alias("n_copies"))


def duplicate_game_ids(games: DataFrame) -> DataFrame:
    """Ids carried by at least two different rows, with copies, parts and corrupt rows counted.

    Only the rows of such ids are replayed, and each distinct row only once (its
    verdict is weighted by its number of copies). Rows stay packed: with four hundred
    columns, joining them by id takes several times the memory.
    """
    distinct = _distinct_packed(games.where(F.col("game_id").isNotNull()))
    ids = (distinct.groupBy("game_id").agg(F.count(F.lit(1)).alias("n_distinct"))
           .where(F.col("n_distinct") >= 2))
    rows = distinct.join(ids.select("game_id"), "game_id", "left_semi")
    judged = judge_games(rows)
    return judged.groupBy("game_id").agg(
        F.sum("n_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct("part").alias("n_parts"),
        F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("n_copies"))), F.lit(0)).cast("bigint")
        .alias("n_invalid"))


def long_move_lists(games: DataFrame, min_tokens: int = MIN_SHARED_TOKENS) -> DataFrame:
    """(moves, game_id) for rows whose packed list holds at least ``min_tokens`` tokens.

    The turn columns are gathered into one plain array in the scan stage and the
    rows spread over all cores before the per-element work ('' to NULL, cutting
    trailing NULLs, counting tokens) runs.
    """
    narrow = spread(pack_turns(games.select("game_id", *[c for c in games.columns if c in TURN_SET])))
    moves = packed(raw_cells(narrow))
    return (narrow.select("game_id", moves.alias("moves"))
            .where(F.size(F.filter("moves", lambda x: x.isNotNull())) >= min_tokens))


def identical_move_games(games: DataFrame, min_tokens: int = MIN_SHARED_TOKENS) -> DataFrame:
    """Long move lists recorded under at least two distinct game ids."""
    return (long_move_lists(games, min_tokens).groupBy("moves").agg(
        F.count_distinct("game_id").alias("n_ids"), F.count(F.lit(1)).alias("n_rows"),
        F.min("game_id").alias("first_id"))
        .where(F.col("n_ids") >= 2))


def connected_ids(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Connected components of a bipartite graph given as (group, id) edges.

    Label propagation: every id starts labelled with itself; each round, a group
    takes the smallest label of its ids and each id the smallest label of its
    groups. Rounds repeat until no label falls, which takes about as many rounds
    as the widest component is long. Labels are written out each round so the
    plan does not grow. Returns (id, label) where label is the smallest id of the
    component.
    """
    labels = edges.select(F.col("id"), F.col("id").alias("label")).distinct()
    while True:
        group_label = edges.join(labels, "id").groupBy("group").agg(F.min("label").alias("label"))
        fresh = edges.join(group_label, "group").groupBy("id").agg(F.min("label").alias("label"))
        if checkpoint:
            fresh = materialize(fresh, "labels")
        changed = (fresh.alias("n").join(labels.alias("o"), "id")
                   .where(F.col("n.label") < F.col("o.label")).limit(1).count())
        labels = fresh
        if changed == 0:
            return labels


def shared_list_edges(games: DataFrame, min_tokens: int = MIN_SHARED_TOKENS) -> DataFrame:
    """(group, id) edges: one numeric group per distinct long move list held by two or
    more distinct non-NULL ids, and each of those ids.

    The move lists are compared exactly, once: (list, id) pairs are made distinct
    with a partial aggregation (so a list repeated by a third of all rows is
    combined before it moves), lists held by one id are dropped, and each
    remaining list gets a number. The edges are checkpointed, so the
    label propagation that follows reads narrow numeric edges instead of
    re-scanning the games and joining on arrays every round.
    """
    pairs = materialize(long_move_lists(games, min_tokens).where(F.col("game_id").isNotNull())
                        .select("moves", "game_id").distinct(), "list-pairs")
    shared = (pairs.groupBy("moves").agg(F.count(F.lit(1)).alias("n_ids")).where(F.col("n_ids") >= 2)
              .select("moves", F.monotonically_increasing_id().alias("group")))
    shared = materialize(shared, "shared-lists")
    return materialize(pairs.join(shared, "moves").select("group", F.col("game_id").alias("id")), "edges")


def duplicate_clusters(games: DataFrame, min_tokens: int = MIN_SHARED_TOKENS) -> DataFrame:
    """Group ids that share long move lists, transitively; one row per id in a cluster of two or more."""
    labels = connected_ids(shared_list_edges(games, min_tokens))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return labels.join(sizes, "label").select(
        F.col("id").alias("game_id"), F.col("label").alias("cluster"), "cluster_size")


@F.pandas_udf(T.StringType())
def _normalized_handle(raw: pd.Series) -> pd.Series:
    def one(x):
        if x is None:
            return None
        h = unicodedata.normalize("NFC", x.strip()).lower()
        return h or None
    return raw.map(one)


def normalize_player_handles(games: DataFrame) -> DataFrame:
    """Every raw handle spelling with its normalized handle (trimmed, NFC, lower-cased).

    Rows are counted per raw value with one partial aggregation; the Python
    normalization then runs once per distinct spelling, not once per game.
    """
    raws = F.array_distinct(F.filter(F.array(F.col("White"), F.col("Black")), lambda x: x.isNotNull()))
    counts = games.select(F.explode(raws).alias("raw")).groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
    mapped = counts.withColumn("handle", _normalized_handle(F.col("raw")))
    return mapped.withColumn("n_spellings", F.count(F.lit(1)).over(Window.partitionBy("handle"))) \
        .select("raw", "handle", "n_rows", "n_spellings")


# Equal move lists of this many plies are one game; shorter ones also need the same id.
TELLING_PLIES = 20


def merge_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per game of several sources (``game_id``, ``uci_moves``), named in order of preference.

    Adds ``n_<name>``, the game's rows in each source. ``game_id`` is the smallest id in
    the first source that has the game. Short games without an id are told apart from all
    others, so they are not grouped and many of them cannot burden one task. The sources are
    stored first, as both kinds of games are taken from them and working them out takes a replay.
    """
    rows = materialize(functools.reduce(DataFrame.unionByName, [
        games.select("game_id", "uci_moves", F.lit(rank).alias("rank")) for rank, games in enumerate(sources.values())]), "playable-games")
    short = F.size("uci_moves") < TELLING_PLIES
    alone = short & F.col("game_id").isNull()
    named = F.element_at(F.array(*map(F.lit, sources)), F.col("rank") + 1).alias("source")
    counts = [F.count_if(F.col("rank") == rank).alias(f"n_{name}") for rank, name in enumerate(sources)]
    first = F.min(F.struct("rank", F.col("game_id").isNull().alias("unnamed"), "game_id")).alias("first")
    merged = (rows.where(~alone).groupBy("uci_moves", F.when(short, F.col("game_id")).alias("short_id")).agg(first, *counts)
              .select("first.game_id", "first.rank", "uci_moves", *[f"n_{name}" for name in sources]))
    single = rows.where(alone).select("game_id", "rank", "uci_moves", *[
        (F.col("rank") == rank).cast("bigint").alias(f"n_{name}") for rank, name in enumerate(sources)])
    return merged.unionByName(single).select("game_id", named, "uci_moves", *[f"n_{name}" for name in sources])
