"""Place documents on shards by a permutation-filled lookup table.

The shards take turns claiming slots of a table of prime size, each in an order of
preference of its own. Every shard gets an equal share of the slots (or one by its
weight), and when a shard is added or goes, few documents move. The table has a fixed
size, so every task has it and placing a document takes constant time.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .buffers import spare_name

#: A prime well above a hundred times the number of shards keeps shares within a percent.
SLOTS = 65_537
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def _number(text: str) -> int:
    return int.from_bytes(hashlib.sha256(text.encode()).digest()[:8], "big")


def fill_slots(shards: dict[str, float], slots: int = SLOTS) -> np.ndarray:
    """Index of the shard that owns each slot. ``shards`` gives each name's weight.

    ``slots`` has to be prime: then every stride visits all slots.
    """
    if not shards or any(w <= 0 for w in shards.values()):
        raise ValueError("shards need a name and a positive weight each")
    if slots < len(shards) or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number no smaller than the number of shards")
    owner = np.full(slots, -1, np.int32)
    at = [_number(f"{name} offset") % slots for name in shards]
    stride = [1 + _number(f"{name} stride") % (slots - 1) for name in shards]
    rate = [w / max(shards.values()) for w in shards.values()]
    credit, left = [0.0] * len(shards), slots
    while left:
        for k in range(len(shards)):
            credit[k] += rate[k]
            if credit[k] >= 1 and left:
                credit[k] -= 1
                while owner[at[k]] >= 0:
                    at[k] = (at[k] + stride[k]) % slots
                owner[at[k]] = k
                left -= 1
    return owner


def with_shard(docs: DataFrame, shards: dict[str, float] | None = None, slots: int = SLOTS) -> DataFrame:
    """Add ``shard`` to ``docs``, by ``doc_id``; a document without an id is placed by its text.

    ``shards`` maps names to weights (64 equal shards by default). Rows of the same id
    go to the same shard; all columns are kept, and a column ``shard`` is replaced.
    """
    shards = shards or dict.fromkeys(SHARDS, 1.0)
    names, slot = list(shards), spare_name(docs, "slot")
    owners = fill_slots(shards, slots)
    table = docs.sparkSession.createDataFrame(
        [(k, names[o]) for k, o in enumerate(owners.tolist())], f"{slot} int, shard string")
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("text")))
    docs = docs.drop("shard")
    return (docs.withColumn(slot, F.pmod(key, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), slot).select(*docs.columns, "shard"))


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return with_shard(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
