"""From raw documents to training shards: language, near duplicates, benchmark leaks, mix, shards.

Each stage takes the documents that the stage before it kept. Its result is written to
the shared checkpoint folder and read again, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyscrub.llm.decontamination import with_leaks
from plyscrub.llm.language_id import UNKNOWN, language_profiles, with_language
from plyscrub.llm.mixing import mixed_documents, with_position
from plyscrub.llm.near_duplicates import without_near_duplicates
from plyscrub.llm.sharding import with_shard
from plyscrub.session import materialize
from plyscrub.sources.tables import read_table

#: Cosines up to here also occur between a profile and letters drawn at random.
CHANCE = 0.05


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages: without letters, or no closer to any than chance."""
    judged = with_language(docs, language_profiles(docs))
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") > CHANCE)).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return with_leaks(docs, read_table(spark, folder, "benchmark")).where("size(leaks) = 0").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training order, each as often as its source's weight asks for."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of every document, and its position in training order."""
    return with_shard(with_position(docs))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark leaks", without_leaks),
    ("source mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
