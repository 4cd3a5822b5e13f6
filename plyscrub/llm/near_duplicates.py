"""Join documents whose word n-gram sets have a high Jaccard similarity.

MinHash signatures are cut into bands; documents that share a band hash are
candidates, and every candidate pair is verified on the full n-gram sets. The work
is dealt so that no group of copies lands in one task:

* Documents with equal n-gram sets are one member with a count.
* Band buckets with the same members are verified once.
* The members of a bucket are dealt into blocks, and each pair of blocks is a task
  of its own. It returns one row for each member, with its number of links and a
  member it is tied to, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..sources.tables import read_table
from .buffers import U64, map_batches, mix, ngrams, signed, spare_name, text_slices, words
from .components import components

#: Members of a bucket in one block; a task compares two blocks.
BLOCK = 256


def bands_and_rows(similarity: float, recall: float, hashes: int = 128) -> tuple[int, int]:
    """Number of bands and rows in each so that a pair of the given similarity shares a band
    with probability ``recall``: the most selective choice that needs at most ``hashes`` values."""
    best = (hashes, 1)
    for rows in range(1, hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity ** rows)))) if similarity < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int):
    """Hashes and rows of the word n-grams of each text; a text of fewer words has one, of all its words."""
    word, row, _, _ = words(data, offsets)
    gram, of = ngrams(word, row, n)
    count = np.bincount(row, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        first = np.searchsorted(row, short)
        extra = np.array([mix(np.bitwise_xor.reduce(mix(word[a:a + c] + np.arange(c, dtype=U64)), keepdims=True))[0]
                          for a, c in zip(first, count[short])], U64)
        gram, of = np.concatenate([gram, extra]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        gram, of = gram[order], of[order]
    return gram, of


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """For each document its n-gram set's identity (null without words) and its band hashes."""
    factor = np.random.default_rng(11).integers(0, 2**63, (bands * rows, 2), dtype=U64) * U64(2) + U64(1)

    def scan(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                gram, of = ngram_sets(data, offsets, n)
                full, first = np.unique(of, return_index=True)
                keys, found = [None] * len(part), [None] * len(part)
                if len(full):
                    low = np.stack([np.minimum.reduceat(gram * a + b, first) for a, b in factor], 1)
                    band = np.zeros((len(full), bands), U64)
                    for k in range(rows):
                        band = mix(band * U64(31) + low[:, k::rows] + U64(k))
                    for row, a, b, hashes in zip(full, first, [*first[1:], len(gram)], signed(band)):
                        own = np.unique(gram[a:b])
                        keys[row] = np.array([own.sum(), mix(own).sum() + U64(len(own))], U64).tobytes()
                        found[row] = hashes
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(keys, pa.binary()),
                     pa.array(found, pa.list_(pa.int64()))], ["doc_id", "text_key", "member", "bands"])

    return map_batches(docs, scan, f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, member binary, bands array<long>")


def _with_ngrams(members: DataFrame, n: int) -> DataFrame:
    """Replace ``text`` by ``grams``, the sorted hashes of its n-grams as bytes."""
    def scan(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                gram, of = ngram_sets(data, offsets, n)
                at = np.searchsorted(of, np.arange(len(part) + 1))
                sets = [np.unique(gram[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("member"), part.column("copies"), part.column("buckets"), pa.array(sets, pa.binary())],
                    ["member", "copies", "buckets", "grams"])

    return map_batches(members.select("member", "copies", "buckets", "text"), scan,
                       "member binary, copies long, buckets array<struct<band:int,hash:long,blocks:int>>, grams binary")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of each two sets: products of membership matrices, over slices of the elements."""
    sizes = np.array([len(s) for s in sets])
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times > 1  # others add nothing to any pair
    column = np.cumsum(common) - 1
    owner, at = owner[common[at]], column[at[common[at]]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    found = np.zeros((len(sets), len(sets)), np.float32)
    step = 4096
    for first in range(0, int(common.sum()), step):
        a, b = np.searchsorted(at, [first, first + step])
        inside = np.zeros((len(sets), step), np.float32)
        inside[owner[a:b], at[a:b] - first] = 1
        found += inside @ inside.T
    return found.astype(np.int64) + np.diag(sizes - found.diagonal().astype(np.int64))


def linked(block: np.ndarray, bands: np.ndarray, band: int, sets: list[np.ndarray],
           similarity: float, first: int, second: int) -> np.ndarray:
    """Which members of one cell are linked, as a symmetric matrix.

    A pair counts only in the cell of its two blocks and in the first band it shares.
    """
    pairs = (block[:, None] == first) & (block[None, :] == second)
    pairs |= pairs.T
    np.fill_diagonal(pairs, False)
    for k in range(band):
        pairs &= (bands[:, None, k] != bands[None, :, k]) | (bands[:, None, k] == 0)
    if not pairs.any():
        return pairs
    common, sizes = shared_counts(sets), np.array([len(s) for s in sets])
    return pairs & (common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-9)


def _verify(members: DataFrame, similarity: float, bands: int) -> DataFrame:
    """Links of every member and a member it is tied to, from all cells of its buckets."""
    width = F.col("bucket.blocks")
    own = F.pmod(F.xxhash64("member", F.col("bucket.hash")), width).cast("int")
    cells = (members.select("*", F.explode("buckets").alias("bucket")).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), width - 1)))
             .select("member", "copies", "buckets", "grams", "block", F.col("bucket.band").alias("band"),
                     F.col("bucket.hash").alias("hash"), F.least("block", "other").alias("first"),
                     F.greatest("block", "other").alias("second")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names = table.column("member").to_pylist()
        buckets = np.zeros((len(names), bands), np.int64)
        for row, own in enumerate(table.column("buckets").to_pylist()):
            for b in own:
                buckets[row, b["band"]] = b["hash"]
        one = {c: table.column(c)[0].as_py() for c in ("band", "first", "second")}
        sets = [np.frombuffer(x, U64) for x in table.column("grams").to_pylist()]
        links = linked(table.column("block").to_numpy(), buckets, one["band"], sets, similarity,
                       one["first"], one["second"])
        copies = table.column("copies").to_numpy()
        root = np.arange(len(names))
        while True:  # the smallest member reachable over links
            low = np.minimum(root, np.where(links, root[None, :], len(names)).min(1))
            low = low[low]
            if (low == root).all():
                break
            root = low
        seen = np.flatnonzero(links.any(1))
        return pa.table({"member": pa.array([names[i] for i in seen], pa.binary()),
                         "links": pa.array((links[seen] * copies[None, :]).sum(1).astype(np.int64)),
                         "tied": pa.array([names[i] for i in root[seen]], pa.binary())})

    ship_package(members.sparkSession)
    return cells.groupBy("band", "hash", "first", "second").applyInArrow(compare, "member binary, links long, tied binary")


def near_duplicates(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999) -> DataFrame:
    """Classes of documents tied by n-gram Jaccard similarity of at least ``similarity``.

    ``docs`` has ``doc_id`` and ``text``. Returns one row for each row of ``docs``:
    ``doc_id``, ``text_key`` (hash of id and text), ``class_id`` (smallest id among
    all documents tied to it, directly or through others; its own id if none) and
    ``n_links`` (other documents that are similar enough, copies counted). Words are
    separated by white space and compared as they are; a text of fewer than ``n``
    words has one n-gram of all its words. Texts that are null, empty or blank link
    with nothing. A pair just at ``similarity`` is found with probability ``recall``,
    more similar pairs almost surely.
    """
    bands, rows = bands_and_rows(similarity, recall)
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")
    found = materialize(_signatures(keyed, n, bands, rows), "signatures")
    members = (found.where("member is not null").groupBy("member")
               .agg(F.count("*").alias("copies"), F.min("text_key").alias("text_key"), F.min("doc_id").alias("doc_id"),
                    F.any_value("bands").alias("bands")))
    in_band = members.select("member", "text_key", "copies", F.posexplode("bands").alias("band", "hash"))
    buckets = (in_band.groupBy("band", "hash")
               .agg(F.count("*").alias("size"), F.expr("bit_xor(xxhash64(member))").alias("x"),
                    F.expr("bit_xor(xxhash64(member, 1))").alias("y"))
               .where("size > 1").groupBy("size", "x", "y").agg(F.min(F.struct("band", "hash")).alias("at"))
               .select("at.band", "at.hash", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")))
    chosen = (in_band.join(buckets, ["band", "hash"]).groupBy("text_key", "member", "copies")
              .agg(F.collect_list(F.struct("band", "hash", "blocks")).alias("buckets")))
    texts = keyed.select("text_key", "text").join(chosen, "text_key")
    ties = materialize(_verify(_with_ngrams(texts, n), similarity, bands), "ties")
    roots = components(ties.select(F.col("member").alias("a"), F.col("tied").alias("b")))
    links = ties.groupBy("member").agg(F.sum("links").alias("links"))
    classed = (members.select("member", "copies", "doc_id").join(links, "member", "left")
               .join(roots.withColumnRenamed("node", "member"), "member", "left")
               .withColumn("root", F.coalesce("root", "member")))
    least = classed.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    classed = classed.join(least, "root").select(
        "member", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return found.join(classed, "member", "left").select(
        "doc_id", "text_key", F.when(F.col("member").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document left of each class, the one with the smallest id.

    Takes the options of ``near_duplicates`` and keeps all columns. Rows equal in id
    and text count as copies, so one of them stays.
    """
    first = near_duplicates(docs, **options).groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("text_key")).alias("loose")) \
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.text_key")
    key = spare_name(docs, "text_key")
    return (docs.withColumn(key, F.xxhash64("doc_id", "text"))
            .join(first.withColumnRenamed("text_key", key), key).dropDuplicates([key]).select(docs.columns))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of similar documents."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_key")
