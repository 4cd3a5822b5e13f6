"""Remove passages that occur more than once, found by refining suffix buckets.

The start positions of all texts are the suffixes of the corpus. They are put into
buckets by a first q-gram and the buckets are refined until they stand for strings
of the full length: the bucket of a longer string is the pair of the bucket at its
start and the bucket at a later offset, so no level reads more than the identifiers
of the level before. Three things keep the work near the size of the repeats
instead of one row for each byte:

* Neighbouring start positions that share the smallest bucket inside their window
  form one run. Equal windows have equal smallest buckets, so a run whose bucket
  occurs once in the corpus holds no repeat and is dropped.
* A bucket whose runs all have the same content is settled at once: all of its
  starts repeat.
* Only the distinct contents of the other runs go on to the next level, which
  treats them as texts of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .buffers import BYTE_VALUES, U64, map_batches, mix, running, signed, span_hash, text_slices

RUNS = "owner long, start int, n int, bucket long, content long, copies long"


def levels(length: int) -> list[int]:
    """String lengths at which buckets are refined: each reaches further towards ``length``.

    No step is longer than the strings of the level before, so two buckets cover it.
    """
    return sorted({max(1, length // 2), max(1, length * 4 // 5), max(1, length * 19 // 20), length})


def buckets(data: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Bucket of the string of the last of ``lengths`` at each start position.

    The first level hashes q-grams; each later one pairs the bucket at a position
    with the bucket at a later offset.
    """
    q = lengths[0]
    start = np.arange(len(data) - q + 1)
    found = span_hash(running(BYTE_VALUES[data]), start, start + q)
    for longer in lengths[1:]:
        step = longer - q
        found = mix(found[:-step] * U64(3) + mix(found[step:]))
        q = longer
    return found


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Smallest key of every window of ``width`` keys, from running minima of aligned blocks."""
    if width == 1:
        return keys
    pad = np.full(-len(keys) % width, np.iinfo(U64).max, U64)
    blocks = np.concatenate([keys, pad]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(data: np.ndarray, lengths: list[int], length: int):
    """Runs of start positions by their leftmost smallest bucket: start, count, bucket, content hash."""
    found = buckets(data, lengths)
    width = length - lengths[-1] + 1
    if width == 1:
        start = np.arange(len(found))
        return start, np.ones_like(start), found, found
    # The upper half of the bucket decides, then the position, so ties go to the left.
    keys = (found & U64(0xFFFFFFFF00000000)) | np.arange(len(found), dtype=U64)
    at = (smallest(keys, width) & U64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    stop = np.append(start[1:], len(at))
    content = span_hash(running(BYTE_VALUES[data]), start, stop - 1 + length)
    return start, stop - start, found[at[start]], content


def _runs_of(texts: DataFrame, lengths: list[int], length: int) -> DataFrame:
    """Runs of all ``texts`` (owner, copies, data)."""
    def scan(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch, "data"):
                rows = np.flatnonzero(np.diff(offsets) >= length)
                found = [runs(data[offsets[r]:offsets[r + 1]], lengths, length) for r in rows]
                if not found:
                    continue
                start, n, bucket, content = (np.concatenate(x) for x in zip(*found))
                of = pa.array(np.repeat(rows, [len(x[0]) for x in found]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("owner").take(of), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
                     pa.array(signed(bucket)), pa.array(signed(content)), part.column("copies").take(of)],
                    ["owner", "start", "n", "bucket", "content", "copies"])

    return map_batches(texts.select("owner", "copies", "data"), scan, RUNS)


def repeated_starts(texts: DataFrame, length: int, level: int = 0) -> DataFrame:
    """Starts of all strings of ``length`` bytes that start more than once in ``texts``.

    ``texts`` has ``owner`` (long), ``copies`` (how many equal texts the row stands
    for) and ``data`` (binary). Returns owner and ``starts``, arrays of (start, n):
    n neighbouring starts from start on.
    """
    lengths = levels(length)[:level + 1]
    found = _runs_of(texts, lengths, length)
    if level:  # few enough to keep; runs of whole texts cost less to find twice than to store
        found = materialize(found, "passage-runs")
    shared = (found.groupBy("bucket")
              .agg(F.sum("copies").alias("total"), F.min("content").alias("least"), F.max("content").alias("most"))
              .where("total > 1").select("bucket", (F.col("least") == F.col("most")).alias("settled")))
    # Read from a table, this side is dealt anew for the join, which lets Spark split a common bucket;
    # so is the one that common contents are joined with below.
    shared = materialize(shared, "shared-buckets")
    live = found.join(shared, "bucket")
    one = F.array(F.struct("start", "n")).alias("starts")
    if lengths[-1] == length:
        return live.select("owner", one)
    live = materialize(live.select("owner", "start", "n", "content", "copies", "settled"), "passage-runs")
    unsettled = live.where("not settled")
    # One text stands for all runs of the same content; it remembers how many there are.
    parts = (unsettled.groupBy("content")
             .agg(F.min(F.struct("owner", "start", "n")).alias("at"), F.sum("copies").alias("copies"))
             .groupBy("at.owner").agg(F.collect_list(F.struct("content", "copies", "at.start", "at.n")).alias("parts")))
    cut = F.transform("parts", lambda p: F.struct(
        p["content"].alias("owner"), p["copies"].alias("copies"),
        F.substring("data", p["start"] + 1, p["n"] + (length - 1)).alias("data")))
    inner = materialize(texts.select("owner", "data").join(parts, "owner").select(F.inline(cut)), "passage-parts")
    deeper = materialize(repeated_starts(inner, length, level + 1).groupBy(F.col("owner").alias("content"))
                         .agg(F.flatten(F.collect_set("starts")).alias("inner")), "repeated-parts")
    shifted = F.transform("inner", lambda s: F.struct((s["start"] + F.col("start")).alias("start"), s["n"].alias("n")))
    return (live.where("settled").select("owner", one)
            .unionByName(unsettled.join(deeper, "content").select("owner", shifted.alias("starts"))))


def _keep(texts: DataFrame, length: int) -> DataFrame:
    """Cut the strings that begin at ``starts`` out of ``data``; see ``remove_repeated_passages``."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def cut(batches):
        for batch in batches:
            kept, removed = [], []
            for data, groups in zip(batch.column("data"), batch.column("starts")):
                data = data.as_buffer() if data.is_valid else b""
                if not groups.is_valid:
                    kept.append(bytes(data))
                    removed.append([])
                    continue
                flat = groups.values.flatten()
                start = flat.field("start").to_numpy()
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, start + flat.field("n").to_numpy() - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                edge = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                removed.append([{"start": a, "stop": b} for a, b in edge.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                ["doc_id", "n_bytes", "kept", "removed"])

    return map_batches(texts, cut, f"doc_id {dict(texts.dtypes)['doc_id']}, n_bytes long, kept binary, "
                                   "removed array<struct<start:int,stop:int>>")


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out. Returns, for
    each row, ``doc_id``, ``kept`` (the remaining UTF-8 bytes, binary), ``removed``
    (maximal spans of removed bytes, in order) and ``n_bytes``. Strings are judged
    on the input, may overlap and never cross texts. Null and empty texts keep
    nothing and lose nothing; texts shorter than ``length`` are kept whole. Ids may
    be null or repeat: rows equal in id and text are copies of each other.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("data"),
                        F.xxhash64("doc_id", "text").alias("owner"))
    starts = repeated_starts(texts.select("owner", F.lit(1).cast("long").alias("copies"), "data"), length)
    by_text = starts.groupBy("owner").agg(F.collect_set("starts").alias("starts"))
    found = texts.join(by_text, "owner", "left").select(
        "doc_id", F.coalesce(F.octet_length("data"), F.lit(0)).cast("long").alias("n_bytes"), "data", "starts")
    return _keep(found, length)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 400-byte passages leaves of every document, as sizes and a digest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
