"""Find documents that contain benchmark passages, in any order, by greedy string tiling.

Words that a text and a benchmark item share in runs are covered by tiles: the longest
common run of words not yet covered is marked first, then the next longest. An item
counts as leaked when its tiles cover enough of it, so a passage whose sentences were
reordered is still caught.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .buffers import U64, map_batches, running, schema_with, spare_name, span_hash, text_slices, words

#: Words are compared without punctuation.
BREAKS = (string.punctuation + string.whitespace).encode() + bytes(range(32))
#: Text bytes of the benchmark that tasks get at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20


def windows(sums: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words, by the running sums of the words."""
    start = np.arange(len(sums) - n) if len(sums) > n else np.arange(0)
    return span_hash(sums, start, start + n)


def free_runs(free: np.ndarray, n: int) -> np.ndarray:
    """Where runs of ``n`` free words start."""
    total = np.concatenate([[0], np.cumsum(free)])
    return np.flatnonzero(total[n:] - total[:-n] == n)


def tiled(text: np.ndarray, item: np.ndarray, least: int) -> int:
    """Number of words of ``item`` that greedy tiling with ``text`` covers, with tiles of ``least`` words or more."""
    text_sums, item_sums = running(text), running(item)
    free_text, free_item = np.ones(len(text), bool), np.ones(len(item), bool)
    length = min(len(text), len(item))
    while length >= least and free_item.sum() >= least:
        places = free_runs(free_item, length)
        there = free_runs(free_text, length)
        in_text = windows(text_sums, length)[there]
        order = np.argsort(in_text, kind="stable")
        in_text, there = in_text[order], there[order]
        for start, key in zip(places, windows(item_sums, length)[places]):
            if not free_item[start:start + length].all():
                continue
            for at in there[np.searchsorted(in_text, key):np.searchsorted(in_text, key, "right")]:
                if free_text[at:at + length].all():
                    free_text[at:at + length] = free_item[start:start + length] = False
                    break
        length -= 1
    return int((~free_item).sum())


class Benchmark:
    """Items of one block, with an index from their seeds (runs of ``least`` words) to places in them."""

    def __init__(self, ids: list, texts: list[str], least: int):
        self.least, self.ids, self.items, self.short = least, [], [], {}
        for part, data, offsets in text_slices(pa.RecordBatch.from_pydict({"text": pa.array([t.lower() for t in texts])}), limit=1 << 40):
            word, row, _, _ = words(data, offsets, BREAKS)
            for k, item in enumerate(np.split(word, np.searchsorted(row, np.arange(1, len(part))))):
                if len(item) >= least:
                    self.ids.append(ids[k])
                    self.items.append(item)
                elif len(item):
                    whole = int(span_hash(running(item), np.array([0]), np.array([len(item)]))[0])
                    self.short.setdefault(len(item), {}).setdefault(whole, []).append(ids[k])
        seeds = [windows(running(item), least) for item in self.items]
        self.seeds = np.concatenate(seeds) if seeds else np.zeros(0, U64)
        self.of = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        self.at = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else self.of
        order = np.argsort(self.seeds, kind="stable")
        self.seeds, self.of, self.at = self.seeds[order], self.of[order], self.at[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds >> U64(44)] = True

    def whole(self, word: np.ndarray, row: np.ndarray):
        """Items too short to have a seed that stand in a text as they are: (row, item)."""
        for n, items in self.short.items():
            if len(word) >= n:
                run = windows(running(word), n)
                hit = np.flatnonzero((row[n - 1:] == row[:len(row) - n + 1]) & np.isin(run, np.array(list(items), U64)))
                for k, key in sorted(set(zip(row[hit].tolist(), run[hit].tolist()))):
                    yield from ((k, item) for item in items[key])

    def leaks(self, text: np.ndarray, seeds: np.ndarray, coverage: float) -> list[dict]:
        """Items of which tiles cover at least ``coverage``; ``seeds`` are those the text may share."""
        seeds = np.unique(seeds)
        first, last = np.searchsorted(self.seeds, seeds), np.searchsorted(self.seeds, seeds, "right")
        shared = np.concatenate([np.arange(a, b) for a, b in zip(first, last)]).astype(int)
        found = []
        for k in np.unique(self.of[shared]):
            item = self.items[k]
            reach = np.zeros(len(item), bool)  # no tile covers more than the shared seeds do
            for at in self.at[shared[self.of[shared] == k]]:
                reach[at:at + self.least] = True
            if reach.sum() >= coverage * len(item):
                share = tiled(text, item, self.least) / len(item)
                if share >= coverage:
                    found.append({"item_id": self.ids[k], "coverage": share})
        return found


def _blocks(benchmark: DataFrame):
    """Items with a text, in blocks of bounded size; the driver holds one at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def with_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least: int = 5) -> DataFrame:
    """Add ``leaks`` to ``docs``: benchmark items contained in ``text``, as (item_id, coverage).

    ``benchmark`` has ``item_id`` and ``text``. Words are compared in lower case and
    without punctuation. Common runs of fewer than ``least`` words do not count, but for
    items shorter than that, which are found where they stand whole. Null and empty texts leak nothing, and
    an empty benchmark leaves every array empty. A column ``leaks`` is replaced.
    """
    docs = docs.drop("leaks")
    names, lower = docs.columns, spare_name(docs, "lower")
    kind = f"array<struct<item_id:{dict(benchmark.dtypes)['item_id']},coverage:double>>"
    found = docs.withColumn("leaks", F.array().cast(kind))
    for block in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches, shared=shared):
            items = Benchmark(*shared.value, least)
            for batch in batches:
                for part, data, offsets in text_slices(batch, lower):
                    word, row, _, _ = words(data, offsets, BREAKS)
                    edge = np.searchsorted(row, np.arange(len(part) + 1))
                    seed = windows(running(word), least)
                    hit = np.flatnonzero(items.maybe[seed >> U64(44)])
                    hit = hit[(row[hit] == row[hit + least - 1]) & np.isin(seed[hit], items.seeds)]
                    found = part.column("leaks").to_pylist()
                    for k, own in zip(*_groups(row[hit], seed[hit])):
                        found[k] += items.leaks(word[edge[k]:edge[k + 1]], own, coverage)
                    for k, item in items.whole(word, row):
                        found[k].append({"item_id": item, "coverage": 1.0})
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(c) for c in names), pa.array(found, part.schema.field("leaks").type)], [*names, "leaks"])

        found = map_batches(found.withColumn(lower, F.lower("text")), search, schema_with(docs, f"leaks {kind}"))
    return found


def _groups(row: np.ndarray, values: np.ndarray):
    """The distinct rows, in order, and the values of each."""
    rows, first = np.unique(row, return_index=True)
    return rows, np.split(values, first[1:]) if len(rows) else []


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item, with the share of the item found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
