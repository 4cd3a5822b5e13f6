"""Grade how toxic texts are with cumulative-link ordinal regression.

One weight for each text feature is shared by all grades; ordered thresholds cut the
weighted sum into grades. A text's severity is the expected grade. Features are the
letter 5-grams that a text contains, so inflected and compound insults count as well.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table
from .buffers import BYTE_VALUES, U64, map_batches, running, schema_with, spare_name, text_slices
from .decontamination import BREAKS, windows

GRAM = 5
BITS = 20
#: Labelled texts the model is fitted on, at most: those with the smallest hash of their id.
SAMPLE = 20_000
#: Features with a weight, at most: those most tied to the grade.
FEATURES = 4_096
#: Standard errors by which the mean grade of texts with a feature has to differ from the mean.
#: Among a million features, few get as far by chance.
CERTAIN = 6.0
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[list(BREAKS)] = 32


def features(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None):
    """Rows and features of a slice of lower-case texts, each pair once; ``wanted`` marks the features to keep."""
    # Texts are set apart by a space, which also lets words at the edges have all their 5-grams.
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 2)
    plain = np.full(len(row), 32, np.uint8)
    plain[np.arange(len(data)) + 1 + 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))] = _NORMAL[data]
    slot = (windows(running(BYTE_VALUES[plain]), GRAM) >> U64(64 - BITS)).astype(np.int64)
    keep = row[:len(slot)] == row[len(row) - len(slot):]
    if wanted is not None:
        keep &= wanted[slot]
    pair = np.unique(row[:len(slot)][keep] << BITS | slot[keep])
    return pair >> BITS, pair & ((1 << BITS) - 1)


class Grader(NamedTuple):
    """Weights by feature and ordered thresholds: P(grade > k) = sigmoid(weights of the text - thresholds[k])."""

    weights: np.ndarray
    thresholds: np.ndarray


def fit(row: np.ndarray, column: np.ndarray, grade: np.ndarray, n_features: int, penalty: float = 1e-3, steps: int = 400):
    """Weights and thresholds of greatest penalised likelihood, by gradient steps with momentum.

    ``row`` and ``column`` list the features of each text; ``grade`` is 0, 1, 2, ...
    """
    n, top = len(grade), int(grade.max())
    # Thresholds stay in order: the first is free, the gaps between them are exponentials.
    above = np.clip([(grade > k).mean() for k in range(top)], 1e-6, 1 - 1e-6)
    start = -np.log(above / (1 - above))
    x = np.concatenate([np.zeros(n_features), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        weights, gaps = x[:n_features], np.exp(x[n_features + 1:])
        thresholds = x[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(row, weights[column], n)
        # P(grade > k) for k = -1 ... top; the likelihood of a grade is the difference of two.
        over = np.vstack([np.ones(n), 1 / (1 + np.exp(np.clip(thresholds[:, None] - score, -30, 30))), np.zeros(n)])
        slope = over * (1 - over)
        likely = np.maximum(over[grade, np.arange(n)] - over[grade + 1, np.arange(n)], 1e-12)
        by_score = (slope[grade, np.arange(n)] - slope[grade + 1, np.arange(n)]) / likely
        by_threshold = np.array([((grade == k) * slope[k + 1] / likely - (grade == k + 1) * slope[k + 1] / likely).mean()
                                 for k in range(top)])
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([-np.bincount(column, by_score[row], n_features) / n + penalty * weights,
                                   -later[:1], -later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        x = x - 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:n_features], x[n_features] + np.concatenate([[0], np.cumsum(np.exp(x[n_features + 1:]))])


def train_grader(docs: DataFrame, grades: DataFrame, sample: int = SAMPLE, most: int = FEATURES,
                 certain: float = CERTAIN) -> Grader:
    """Fit the weights on at most ``sample`` documents with a grade.

    ``docs`` has ``doc_id`` and ``text``; ``grades`` has ``doc_id`` and ``grade`` (0 for
    harmless, then 1, 2, ...). Null grades and texts are left out. Without two
    different grades to learn from, every text gets severity 0. At most ``most`` features get
    a weight, and only those whose texts differ in mean grade by ``certain`` standard errors.
    """
    none = Grader(np.zeros(1 << BITS), np.array([30.0]))
    graded = grades.where("grade is not null and doc_id is not null").select("doc_id", "grade", F.xxhash64("doc_id").alias("at"))
    # Little more than the sample has a hash up to this, so no task has to sort more.
    share = min(1.0, 1.2 * sample / max(1, graded.count()) + 1e-6)
    chosen = (graded.where(F.col("at") <= min(int(share * 2**64) - 2**63, 2**63 - 1)).orderBy("at", "doc_id", "grade")
              .limit(sample).drop("at"))

    def scan(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                row, slot = features(data, offsets)
                edge = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("grade"), pa.ListArray.from_arrays(pa.array(edge), pa.array(slot.astype(np.int32)))],
                    ["grade", "slots"])

    texts = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select(F.col("grade").cast("int").alias("grade"), F.lower("text").alias("text")))
    seen = materialize(map_batches(texts, scan, "grade int, slots array<int>"), "graded-features")
    mean, spread, distinct = seen.agg(F.avg("grade"), F.stddev_pop("grade"), F.count_distinct("grade")).first()
    if distinct < 2:
        return none
    tie = F.abs(F.avg("grade") - mean) * F.sqrt(F.count("*")) / spread
    best = [r["slot"] for r in seen.select("grade", F.explode("slots").alias("slot")).groupBy("slot")
            .agg(tie.alias("tie")).where(F.col("tie") >= certain).orderBy(F.desc("tie"), "slot").limit(most).collect()]
    rows = seen.select("grade", F.array_intersect("slots", F.lit(best).cast("array<int>")).alias("slots")).toPandas()
    column = {slot: k for k, slot in enumerate(best)}
    at = np.repeat(np.arange(len(rows)), rows["slots"].map(len))
    found = np.array([column[s] for own in rows["slots"] for s in own], np.int64)
    grade = np.unique(rows["grade"], return_inverse=True)[1]
    own, thresholds = fit(at, found, grade, len(best))
    weights = np.zeros(1 << BITS)
    weights[best] = own
    return Grader(weights, thresholds)


def with_severity(docs: DataFrame, grader: Grader) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic`` (more likely than not above grade 0) to ``docs``.

    Null and empty texts have severity 0 and are not toxic. Columns of these names are
    replaced; every text is graded as a whole, by itself.
    """
    docs = docs.drop("severity", "toxic")
    names, lower = docs.columns, spare_name(docs, "lower")
    shared = docs.sparkSession.sparkContext.broadcast(grader)

    def grade(batches):
        weights, thresholds = shared.value
        wanted = weights != 0
        for batch in batches:
            for part, data, offsets in text_slices(batch, lower):
                row, slot = features(data, offsets, wanted)
                score = np.bincount(row, weights[slot], len(part))
                above = 1 / (1 + np.exp(np.clip(thresholds[:, None] - score, -30, 30))) * (np.diff(offsets) > 0)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(above.sum(0)), pa.array(above[0] > 0.5)],
                                                 [*names, "severity", "toxic"])

    return map_batches(docs.withColumn(lower, F.lower("text")), grade, schema_with(docs, "severity double, toxic boolean"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document. Labelled toxic texts have grade 1, and grade 2 if their quality is low too."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    grader = train_grader(docs, read_table(spark, folder, "labels").select("doc_id", grade.alias("grade")))
    return with_severity(docs, grader).drop("text")
