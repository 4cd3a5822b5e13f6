"""Ranked word search over all documents, by Block-Max MaxScore.

Documents are indexed in shards. A term's postings lie in blocks of 256 neighbouring
documents, each with the highest count and the shortest document in it, which bound
what the block can add to a score. A search adds up the strongest terms first. As soon
as the other terms together cannot lift a new document into the best, they only serve
to rescore the candidates, and blocks that cannot help any candidate stay packed.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..sources.tables import read_table
from .buffers import map_batches, text_slices, words

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BREAKS = bytes(c for c in range(128) if not TERM.match(chr(c)))
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
#: Text bytes in one shard of the index.
SHARD_BYTES = 16 << 20
#: Item text that tasks get at once; more items take several passes over the index.
BLOCK_BYTES = 4 << 20
INDEX = ("shard long, term string, df long, uses long, docs binary, counts binary, blocks array<int>, "
         "sizes array<int>, most array<int>, shortest array<int>, ids array<long>, lengths array<int>")


def impact(count, norm):
    """What ``count`` occurrences in a document of length norm ``norm`` are worth, before the term's weight."""
    return 1_000_000_000 * count // (1000 * count + 20 * norm)


def norms(length, n_docs: int, n_terms: int):
    """Length norm: 100 for a document of mean length, at least 50."""
    return 50 + 50 * length * n_docs // max(1, n_terms)


class Shard:
    """Collects documents and packs their postings."""

    def __init__(self):
        self.size, self.n, self.parts = 0, 0, []

    def add(self, ids, data: np.ndarray, offsets: np.ndarray) -> None:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        term, row, start, stop = words(data, offsets, BREAKS)
        small = lambda x: x.astype(np.int32)
        self.parts.append((ids, data, term, small(row + self.n), small(start + self.size), small(stop - start)))
        self.size += len(data)
        self.n += len(ids)

    def pack(self, number: int) -> pa.Table:
        """One row for each term, after one row (with an empty term) that lists the documents."""
        ids, data, term, row, start, width = (np.concatenate(x) for x in zip(*self.parts))
        self.parts = []
        length = np.bincount(row, minlength=self.n)
        # Shorter documents come first, so that neighbours have like lengths and a block's bound is tight.
        order = np.argsort(length, kind="stable")
        order = order[length[order] > 0]
        place = np.zeros(self.n, np.int64)
        place[order] = np.arange(len(order))
        _, first, of = np.unique(term, return_index=True, return_inverse=True)
        posting, count = np.unique(of * max(1, len(order)) + place[row], return_counts=True)
        of, doc = np.divmod(posting, max(1, len(order)))
        edge = np.searchsorted(of, np.arange(len(first) + 1))  # where each term's postings start
        uses = np.diff(np.concatenate([[0], np.cumsum(count)])[edge])
        head = np.flatnonzero(np.diff(of * (len(order) // 256 + 1) + doc // 256, prepend=-1))  # first posting of each block
        blocks = np.searchsorted(head, edge)
        wide = np.where(np.maximum.reduceat(count, edge[:-1]) > 255, 4, 1) if len(first) else edge[:-1]
        at = np.concatenate([[0], np.cumsum(wide * np.diff(edge))])
        packed = np.zeros(at[-1], np.uint8)
        where = at[of] + (np.arange(len(of)) - edge[of]) * wide[of]
        for byte in range(4):
            more = (wide[of] == 4) | (byte == 0)
            packed[where[more] + byte] = count[more] >> 8 * byte & 255

        def binary(offsets, values):
            return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])

        def lists(values):
            return pa.ListArray.from_arrays(blocks.astype(np.int32), values.astype(np.int32))

        text = data.tobytes()
        terms = {
            "term": pa.array([text[a:a + n].decode("utf-8", "replace") for a, n in zip(start[first].tolist(), width[first].tolist())], pa.string()),
            "df": np.diff(edge), "uses": uses, "docs": binary(edge, (doc % 256).astype(np.uint8)), "counts": binary(at, packed),
            "blocks": lists(doc[head] // 256), "sizes": lists(np.diff(np.append(head, len(of)))),
            "most": lists(np.maximum.reduceat(count, head) if len(head) else head), "shortest": lists(length[order][doc[head]])}
        schema = _arrow(INDEX)
        of_terms = pa.table({f.name: terms.get(f.name, pa.nulls(len(first), f.type)) for f in schema}).cast(schema)
        listing = {"term": "", "df": len(order), "uses": len(term), "ids": ids[order], "lengths": length[order]}
        whole = pa.concat_tables([pa.Table.from_pylist([listing], schema), of_terms])
        return whole.set_column(0, "shard", pa.array(np.full(len(whole), number))).combine_chunks()


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def index_documents(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The index of all ``docs`` (``doc_id``, ``text``): a row for each shard and term; write it once, search it often.

    Only A-Z are lower-cased. Documents without an id, and those without a term, are
    left out. Repeated rows are documents of their own.
    """
    def pack(batches):
        shard, number = Shard(), TaskContext.get().partitionId() << 24
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                shard.add(part.column("doc_id").to_numpy(zero_copy_only=False), data, offsets)
                if shard.size >= shard_bytes:
                    yield from shard.pack(number).to_batches(4096)
                    shard, number = Shard(), number + 1
        if shard.n:
            yield from shard.pack(number).to_batches(4096)

    return map_batches(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"), pack, INDEX)


class Postings:
    """One term's postings in a shard, scored for one weight."""

    def __init__(self, row: dict, weight: int, norm: np.ndarray, least: np.ndarray):
        self.weight, self.norm = weight, norm
        self.low = np.frombuffer(row["docs"], np.uint8)
        self.count = np.frombuffer(row["counts"], np.uint8 if len(row["counts"]) == len(self.low) else "<u4")
        self.blocks, self.sizes = np.array(row["blocks"]), np.array(row["sizes"])
        self.start = np.cumsum(self.sizes) - self.sizes
        self.bounds = weight * impact(np.array(row["most"], np.int64), least)
        self.bound = int(self.bounds.max())

    def unpack(self, chosen: np.ndarray):
        """Documents in the ``chosen`` blocks and what the term adds to their scores."""
        sizes = self.sizes[chosen]
        at = np.arange(sizes.sum()) + np.repeat(self.start[chosen] - np.cumsum(sizes) + sizes, sizes)
        doc = np.repeat(self.blocks[chosen], sizes) * 256 + self.low[at]
        return doc, self.weight * impact(self.count[at].astype(np.int64), self.norm[doc])


def best_documents(terms: list[Postings], n_docs: int, ids: np.ndarray, k: int):
    """The ``k`` documents of highest score, ties to the smaller id, and their scores."""
    terms = sorted(terms, key=lambda t: -t.bound)
    rest = np.append(np.cumsum([t.bound for t in terms][::-1])[::-1], 0)  # what this term and all after it can add
    score, least, essential = np.zeros(n_docs, np.int64), 1, 0
    while essential < len(terms) and rest[essential] >= least:
        doc, value = terms[essential].unpack(np.arange(len(terms[essential].blocks)))
        score[doc] += value
        essential += 1
        if n_docs > k:
            least = max(1, int(np.partition(score, -k)[-k]))
    # No document that has no score yet can be among the best any more.
    found = np.flatnonzero(score + rest[essential] >= least)
    for term, after in zip(terms[essential:], rest[essential + 1:]):
        at = np.minimum(np.searchsorted(term.blocks, found // 256), len(term.blocks) - 1)
        held = term.blocks[at] == found // 256
        hopeful = score[found] + np.where(held, term.bounds[at], 0) + after >= least
        found, at = found[hopeful], at[hopeful & held]
        doc, value = term.unpack(np.unique(at))
        score[doc] += value
        if len(found) > k:
            least = max(least, int(np.partition(score[found], -k)[-k]))
    found = found[score[found] >= least]
    found = found[np.lexsort((ids[found], -score[found]))][:k]
    return ids[found], score[found]


def _blocks(items: DataFrame):
    """Different items with a text as (id, terms), in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in items.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append((row["item_id"], sorted(set(TERM.findall(row["text"].translate(LOWER))))))
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _searcher(shared, before: int, n_docs: int, n_terms: int, k: int):
    """The search of one shard for a block of items, which are numbered from ``before``."""
    def search_shard(shard: pa.Table) -> pa.Table:
        block, weight = shared.value
        rows = {row["term"]: row for row in shard.to_pylist()}
        listing = rows.pop("")
        ids, norm = np.array(listing["ids"], np.int64), norms(np.array(listing["lengths"], np.int64), n_docs, n_terms)
        lists = {t: Postings(row, weight[t], norm, norms(np.array(row["shortest"], np.int64), n_docs, n_terms)) for t, row in rows.items()}
        best = [best_documents([lists[t] for t in terms if t in lists], len(ids), ids, k) for _, terms in block]
        return pa.table({"item": pa.array(np.repeat(np.arange(before, before + len(block)), [len(found) for found, _ in best])),
                         "doc_id": pa.array(np.concatenate([found for found, _ in best]), pa.int64()),
                         "score": pa.array(np.concatenate([score for _, score in best]), pa.int64())})

    return search_shard


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that best match each item (``item_id``, ``text``), as (item_id, rank, doc_id, score).

    Scores grow with a term's occurrences, level off, and count rare terms and short
    documents higher. Documents with score 0 are left out; ties go to the smaller id.
    Items without a text find nothing. Items that share an id but not the text are
    ranked apart; rows equal in both are one item.
    """
    spark = index.sparkSession
    ship_package(spark)
    kind = dict(items.dtypes)["item_id"]
    n_docs, n_terms = (x or 0 for x in index.where("term = ''").agg(F.sum("df"), F.sum("uses")).first())
    found, before = None, 0
    for block in _blocks(items):
        vocabulary = sorted({t for _, terms in block for t in terms})
        # The words of a block of items are few enough to broadcast.
        wanted = index.join(F.broadcast(spark.createDataFrame([(t,) for t in ["", *vocabulary]], "term string")), "term", "left_semi")
        df = {r["term"]: r["df"] for r in wanted.where("term <> ''").groupBy("term").agg(F.sum("df").alias("df")).collect()}
        weight = {t: int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * n + 1)))) for t, n in df.items()}
        search_shard = _searcher(spark.sparkContext.broadcast((block, weight)), before, n_docs, n_terms, k)
        names = spark.createDataFrame([(before + n, item) for n, (item, _) in enumerate(block)], f"item long, item_id {kind}")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
        best = (wanted.groupBy("shard").applyInArrow(search_shard, "item long, doc_id long, score long")
                .withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
        found = best if found is None else found.union(best)
        before += len(block)
    return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long") if found is None else found


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    index = materialize(index_documents(read_table(spark, folder, "documents")), "word-index")
    return search(index, read_table(spark, folder, "benchmark"))
