"""Likelihood of texts under a subword unigram model that sums over all segmentations.

A word's probability is the sum over all paths through its lattice, from a forward
recursion in log space. One edge spans the whole word if training has it; all other paths
start with a switch to spelling and go on with pieces of an existing vocabulary. Each
word in training gives up the same part of an occurrence to the switch (absolute
discounting). The vocabulary's own scores weigh the segmentations of all distinct words
there, and the expected counts give the probabilities of the pieces. A plain
word-frequency model is returned beside it for comparison.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .buffers import BYTE_VALUES, SPACE, U64, map_batches, running, schema_with, signed, spare_name, span_hash, text_slices, words
from .language_id import held_out

#: Words whose counts every task gets; the counts of all others come by a join.
FREQUENT = 100_000
#: Text bytes taken at once: the more, the fewer words are spelled twice.
SLICE = 4 << 20
#: Stands for the end of a text among the words.
END = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def read_pieces(model: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece model in lower case, and the log of their prior probabilities.

    A leading space marks the begin of a word. Single bytes score lowest; with them
    every text can be spelled.
    """
    from sentencepiece import SentencePieceProcessor

    with open(model, "rb") as file:
        vocabulary = SentencePieceProcessor(model_proto=file.read())
    scores = {}
    for k in range(vocabulary.get_piece_size()):
        piece = vocabulary.id_to_piece(k).replace("▁", " ").encode()
        special = vocabulary.is_control(k) or vocabulary.is_unknown(k) or vocabulary.is_byte(k)
        if not special and b" " not in piece[1:] and piece == piece.translate(LOWER.tobytes()):
            scores[piece] = vocabulary.get_score(k)
    last = min(scores.values(), default=0) - 1
    for byte in range(256):
        scores.setdefault(bytes([byte]), last)
    return list(scores), log_prior(np.array(list(scores.values())))


def log_prior(scores: np.ndarray) -> np.ndarray:
    """Log probabilities that a vocabulary's scores stand for.

    A unigram vocabulary scores pieces by their log probability. One made by merging
    numbers them 0, -1, -2 and so on by frequency, which falls with the rank (Zipf's law).
    """
    log_p = -np.log(10 - scores) if (scores == np.round(scores)).all() else scores
    return log_p - np.logaddexp.reduce(log_p)


class Lattice:
    """All segmentations of words into pieces with given log probabilities."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        stop = np.cumsum([len(p) for p in pieces])
        hashes = span_hash(running(BYTE_VALUES[data]), np.append(0, stop[:-1]), stop)
        self.order = np.argsort(hashes)
        self.hashes, self.log_p = hashes[self.order], log_p
        self.longest = max(map(len, pieces))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> U64(44)] = True

    def edges(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray):
        """Pieces that lie in the words ``start:stop``, by their end in the word: (end, length, words, pieces)."""
        sums, size = running(BYTE_VALUES[data]), stop - start
        by_size = np.argsort(-size, kind="stable")
        alive = np.searchsorted(-size[by_size], -np.arange(1, (size.max() if len(size) else 0) + 1), "right")
        for end, n in enumerate(alive, 1):
            word = by_size[:n]
            for length in range(1, min(end, self.longest) + 1):
                to = start[word] + end
                found = span_hash(sums, to - length, to)
                hit = np.flatnonzero(self.maybe[found >> U64(44)])
                at = np.minimum(np.searchsorted(self.hashes, found[hit]), len(self.hashes) - 1)
                same = self.hashes[at] == found[hit]
                if same.any():
                    yield end, length, word[hit[same]], self.order[at[same]]

    def log_sums(self, edges: list, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations of each prefix of each word, end to end."""
        first = np.cumsum(np.append(0, stop - start + 1))[:-1]
        forward = np.full(int((stop - start + 1).sum()), -np.inf)
        forward[first] = 0
        for end, length, word, piece in edges:
            to = first[word] + end
            forward[to] = np.logaddexp(forward[to], forward[to - length] + self.log_p[piece])
        return forward

    def word_log_p(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        forward = self.log_sums(self.edges(data, start, stop), start, stop)
        return forward[np.cumsum(stop - start + 1) - 1]

    def expected(self, data: np.ndarray, start: np.ndarray, stop: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece in words that occur ``times`` times."""
        edges = list(self.edges(data, start, stop))
        forward = self.log_sums(edges, start, stop)
        last = np.cumsum(stop - start + 1) - 1
        first = last - (stop - start)
        backward = np.full(len(forward), -np.inf)
        backward[last] = 0
        uses = np.zeros(len(self.log_p))
        for end, length, word, piece in reversed(edges):
            to = first[word] + end
            through = backward[to] + self.log_p[piece]
            backward[to - length] = np.logaddexp(backward[to - length], through)
            share = np.exp(forward[to - length] + through - forward[last[word]])
            uses += np.bincount(piece, share * times[word], len(uses))
        return uses


def distinct_words(data: np.ndarray, offsets: np.ndarray):
    """Words of a slice of texts in lower case: hashes and rows of all, and each distinct one
    with its count and its bytes after a space, as (bytes, starts, stops)."""
    data = LOWER[data]
    hashes, row, start, stop = words(data, offsets, SPACE)
    found, where, back, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    size = (stop - start)[where] + 1
    to = np.cumsum(size)
    source = np.arange(to[-1] if len(to) else 0) + np.repeat(start[where] - (to - size) - 1, size)
    spelled = data[np.maximum(source, 0)] if len(source) else data[:0]
    spelled[to - size] = 32
    return found, back, row, times, (spelled, to - size, to)


def learn(training: DataFrame, pieces: list[bytes], prior: np.ndarray) -> tuple[DataFrame, np.ndarray]:
    """Counts of all words of ``training`` (word hash, c), and how often each vocabulary piece is used to spell them once each."""
    def count(batches):
        texts = 0
        for batch in batches:
            for part, data, offsets in text_slices(batch, limit=SLICE):
                found, _, _, times, (spelled, _, stop) = distinct_words(data, offsets)
                texts += len(part)
                spelling = pa.Array.from_buffers(pa.binary(), len(found), [
                    None, pa.py_buffer(np.append(0, stop).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(spelled))])
                yield pa.RecordBatch.from_arrays([pa.array(signed(found)), spelling, pa.array(times)], ["word", "spelling", "c"])
        yield pa.RecordBatch.from_arrays([pa.array([END]), pa.array([b""]), pa.array([texts])], ["word", "spelling", "c"])

    def spell(batches):
        lattice, uses = Lattice(pieces, prior), np.zeros(len(pieces))
        for batch in batches:
            for part, data, offsets in text_slices(batch, "spelling", SLICE):
                uses += lattice.expected(data, offsets[:-1], offsets[1:], np.ones(len(part)))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(uses[used])], ["piece", "uses"])

    found = map_batches(training.select("text"), count, "word long, spelling binary, c long")
    found = materialize(found.groupBy("word", "spelling").agg(F.sum("c").alias("c")).where("c > 0"), "word-counts")
    spelled = map_batches(found.where(F.col("word") != END).select("spelling"), spell, "piece int, uses double")
    uses = np.full(len(pieces), 0.01)  # a piece that never occurred stays possible
    for piece, total in spelled.groupBy("piece").agg(F.sum("uses")).collect():
        uses[piece] += total
    return found.select("word", "c"), uses


def text_likelihoods(docs: DataFrame, training: DataFrame, model: str) -> DataFrame:
    """Log10 probability of every text under models learned from the texts of ``training``.

    ``docs`` has ``text``; its other columns are kept. Adds ``n_tokens`` (words and
    the text's end), ``n_known`` (those that occur in training), ``train_tokens``,
    ``base_score`` (word frequencies with one added to each count) and ``score`` (the
    sum over all spellings). Words are separated by white space, with A to Z in lower
    case. A null text is an empty one. ``model`` is the path of a sentencepiece vocabulary,
    read on the driver.
    """
    pieces, prior = read_pieces(model)
    counts, uses = learn(training, pieces, prior)
    total = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)).first()
    log_floor = np.log10(total[0] + total[1] + 1)
    # The count from which on there are at most FREQUENT words, from the number of words of each count.
    more = F.sum("n").over(Window.orderBy(F.desc("c")))
    least = counts.groupBy("c").agg(F.count("*").alias("n")).withColumn("more", more).where(F.col("more") <= FREQUENT).agg(F.min("c")).first()[0]
    top = counts.where(F.col("c") >= F.lit(least)).toPandas().sort_values("word")
    frequent = docs.sparkSession.sparkContext.broadcast((top["word"].to_numpy(), top["c"].to_numpy()))
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.max("c"), F.lit(0))).first()[0]
    # A token is a word as a whole, a spelled one or the end of a text; the last two stay possible without training.
    log_p, steps = np.log(uses / uses.sum()), total[0] + 1
    discount = (total[2] + 1) / (total[2] + 2 * total[3] + 2)
    switch, end = float(np.log((discount * (total[1] - (ends > 0)) + 0.5) / steps)), float(np.log10((ends + 0.5) / steps))
    names = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]

    number, rest, more = (spare_name(docs, name) for name in ("row", "rare", "more"))

    def score(batches):
        lattice = Lattice(pieces, log_p)
        known, known_c = frequent.value
        for batch in batches:
            for part, data, offsets in text_slices(batch, limit=SLICE):
                found, back, row, _, spelled = distinct_words(data, offsets)
                n = len(part)
                add = lambda values: np.bincount(row, np.where(common, values, 0)[back], n)
                at = np.minimum(np.searchsorted(known, signed(found)), max(0, len(known) - 1))
                common = known[at] == signed(found) if len(known) else np.zeros(len(found), bool)
                c = known_c[at] if len(known) else np.zeros(len(found))
                pieced = switch + lattice.word_log_p(*spelled)
                again = np.log((c - discount) / steps, where=c > 0, out=np.full(len(found), -np.inf))
                whole = np.logaddexp(again, pieced) / np.log(10)
                rare = np.flatnonzero(~common[back])
                pair, times = np.unique(row[rare] * len(found) + back[rare], return_counts=True) if len(rare) else (rare, rare)
                edge = np.searchsorted(pair, np.arange(n + 1) * max(1, len(found)))
                word = pair % max(1, len(found))
                asked = pa.StructArray.from_arrays(
                    [pa.array(signed(found)[word]), pa.array(times.astype(np.int32)), pa.array(pieced[word] / np.log(10))],
                    ["word", "times", "pieced"])
                size = np.bincount(row, minlength=n) + 1
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in names), pa.array(size),
                     pa.array(add(np.ones(len(found))).astype(np.int64) + (ends > 0)),
                     pa.array(add(np.log10(c + 1.0)) + np.log10(ends + 1) - size * log_floor),
                     pa.array(add(whole) + end),
                     pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), asked)],
                    [*names, "n_tokens", "n_known", "base_score", "score", rest])

    kept = docs.select(*names, "text")
    schema = schema_with(docs.select(*names), "n_tokens long, n_known long, base_score double, score double, "
                                              f"{rest} array<struct<word:long,times:int,pieced:double>>")
    scored = map_batches(kept, score, schema).withColumn(number, F.monotonically_increasing_id())
    scored = materialize(scored, "scored-texts")
    whole = F.when(F.col("c") > 0, F.log10((F.col("c") - discount) / steps + F.pow(F.lit(10.0), "pieced")))
    rare = (scored.select(F.col(number).alias("text_row"), F.inline(rest)).join(counts, "word", "left").groupBy(F.col("text_row").alias(number))
            .agg(F.struct(F.sum(F.when(F.col("c") > 0, F.col("times"))).alias("known"),
                          F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("base"),
                          F.sum(F.col("times") * F.coalesce(whole, "pieced")).alias("score")).alias(more)))
    return scored.join(rare, number, "left").select(
        *names, "n_tokens", (F.col("n_known") + F.coalesce(f"{more}.known", F.lit(0))).alias("n_known"),
        F.lit(total[0]).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce(f"{more}.base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce(f"{more}.score", F.lit(0.0))).alias("score"))


def likelihood_report(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Likelihood of every document, learned from six sevenths of them."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", held_out(7).alias("held_out"), "text")
    return text_likelihoods(docs, docs.where("not held_out"), model)
