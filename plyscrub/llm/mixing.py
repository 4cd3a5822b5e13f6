"""Mix sources to target weights along a training curriculum.

Each source gets a share of all words by its weight, at most a fixed multiple of what
it has. While training goes on from 0 to 1, the rate at which a source is read
changes linearly; its integral is the demand up to a point in training. Inverting that
demand gives each document, by the words of its source before it, its training
position, and a range sort by position lays the documents out in training order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Rate of each source at the start of training over its mean rate, repeating with the
#: weights; the rate at the end is two less this. Large sources lead, small ones close.
START_RATES = (1.25, 1.0, 0.5)
#: Times a source may be read.
REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: rows (source, source_size, target, start_rate).

    ``sizes`` has one row for each source, with ``source_size``. Sources are ordered
    by code point, null last. They share the sum of all sizes by weight; a target
    stops at ``repeats`` times the source's size and the excess goes to the others by
    weight. All are then cut at one level of words for each unit of weight: the level
    that spends the sum when sources are filled up in order of their caps.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    pick = lambda values: F.element_at(F.array(*map(F.lit, map(float, values))), F.col("n") % len(values) + 1)
    everything = Window.orderBy("ratio", "n").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("ratio", "n").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("n", F.row_number().over(order) - 1)
            .withColumn("weight", pick(weights)).withColumn("start_rate", pick(START_RATES))
            .withColumn("cap", F.col("source_size") * float(repeats)).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"), "start_rate"))


def word_count(text):
    """Words of a text separated by white space; none for null."""
    # Spark's split would build every word; only the first letter of each is kept here.
    starts = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(starts, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """How many words the mix takes of each document, and when.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words). Returns all documents
    with ``source_size``, ``target`` (of the source), ``taken`` (words taken, repeats
    counted) and ``positions`` (when the document is read, from 0 to 1, in order). A source is read in a fixed random order, again from
    the start when it ends, up to the word where its demand ends. Documents without
    words are taken zero times. Documents equal in all columns are read one after
    another, each by itself.
    """
    # The order of a source is cut into slots by the leading bits of a hash, so that no
    # task needs more than one slot of a large source.
    at = F.xxhash64("doc_id")
    docs = materialize(docs.select("doc_id", "source", "size", at.alias("at"), F.shiftright(at, 52).cast("int").alias("slot")), "sizes")
    slots = docs.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)))
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats)
    slots = slots.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).select(
        F.col("s.source").alias("of_source"), F.col("slot").alias("of_slot"), "slot_start", "source_size", "target", "start_rate")
    placed = docs.join(slots, F.expr("source <=> of_source and slot = of_slot"))
    inside = Window.partitionBy("source", "slot").orderBy("at", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slot_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    words = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), words - whole * F.col("source_size") - F.col("start")))
    # Demand after time t is target * (r t + (1 - r) t^2) with the start rate r; here it is solved for t.
    r = F.col("start_rate")

    def time(read):
        share = F.least(F.lit(1.0), read / F.greatest("target", F.lit(1.0)))
        return F.when(r == 1, share).otherwise((F.sqrt(r * r + 4 * (1 - r) * share) - r) / (2 * (1 - r)))

    passes = whole + F.when(F.col("last") > 0, 1).otherwise(0)
    times = F.transform(F.sequence(F.lit(1), passes), lambda n: time(F.col("start") + (n - 1) * F.col("source_size")))
    return (placed.withColumn("start", start).withColumn("last", last)
            .withColumn("taken", (whole * F.col("size") + F.col("last")).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "taken",
                    F.when(F.col("taken") > 0, times).otherwise(F.array().cast("array<double>")).alias("positions")))


def mixed_documents(docs: DataFrame, weights: tuple = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """The documents of the mix in training order, repeated as often as they are read.

    Keeps the columns of ``docs``. Documents stay whole: where a source's demand ends
    inside a document, it is in if at least half of it is read. Documents without
    words are left out, as they add nothing. Rows equal in id and text are read together.
    """
    # The columns of a document travel in one struct, so none can clash with those used here.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    mix = mix_sources(keyed.groupBy(F.col("key").alias("doc_id"), "source").agg(F.sum("size").alias("size")), weights, repeats)
    passes = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + 0.5).cast("int")
    read = (mix.where("taken > 0").select(F.col("doc_id").alias("of_key"), F.col("source").alias("of_source"), F.slice("positions", 1, passes).alias("positions"))
            .where("size(positions) > 0"))
    found = keyed.join(read, F.expr("key = of_key and source <=> of_source"))
    return found.select("doc", "key", F.explode("positions").alias("position")).orderBy("position", "key").select("doc.*")


def with_position(docs: DataFrame) -> DataFrame:
    """Add ``position`` to stored documents: it rises in the order in which they were written.

    Spark reads the files of a table in any order, so this recovers the training order
    of a stored mix from the numbers of its files and the rows in them. Documents that
    do not come straight from files are numbered as they come. A column ``position``
    is replaced.
    """
    docs = docs.drop("position")
    number = lambda pattern: F.coalesce(F.regexp_extract(F.col("_metadata.file_name"), pattern, 1).try_cast("long"), F.lit(0))
    try:
        return docs.select("*", (F.shiftleft(number("^part-([0-9]+)"), 42) + F.shiftleft(number("-c([0-9]+)[.]"), 32)
                                 + F.col("_metadata.row_index")).alias("position"))
    except AnalysisException:  # no files, no such columns
        return docs.withColumn("position", F.monotonically_increasing_id())


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source: words taken of each and its place in training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).withColumn("position", F.get("positions", F.lit(0))).orderBy(F.col("position").asc_nulls_last(), "doc_id")
