"""Merkle manifest of a document table: one root digest, and a proof for every document.

Each source has a hash tree over its documents, and one more tree joins the sources. A
tree is cut into aligned subtrees of 4,096 leaves; their roots are the leaves of the
next round of subtrees, until one root is left. A subtree is stored in van Emde Boas
order: its upper half first, then the subtrees of its lower half one after another, each
laid out the same way, so that a walk from a leaf to the root touches few places.
"""

from __future__ import annotations

import functools
import hashlib
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, ship_package
from ..sources.tables import read_table
from .buffers import map_batches

#: Nodes that one node joins, and levels of nodes above the leaves of a stored subtree.
FAN, LEVELS = 16, 3
LEAVES = FAN ** LEVELS
#: Fields of a document that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


def size(levels: int) -> int:
    """Nodes of a full tree."""
    return (FAN ** levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` at ``depth`` below the root are stored in a tree of ``levels`` levels."""
    if levels == 1:
        return index
    upper, lower = levels // 2, levels - levels // 2
    if depth < upper:
        return address(depth, index, upper)
    below = FAN ** (depth - upper)  # nodes of this depth in one lower subtree
    return size(upper) + index // below * size(lower) + address(depth - upper, index % below, lower)


class Subtree:
    """A stored subtree over ``n`` leaves, with ``height`` levels above them."""

    def __init__(self, n: int, height: int, nodes: np.ndarray | None = None):
        counts = [-(-n // FAN ** level) for level in range(height + 1)]
        self.places = [address(height - level, np.arange(count), height + 1) for level, count in enumerate(counts)]
        self.height, self.rows = height, {}
        self.nodes = np.zeros(1 + max(int(p.max()) for p in self.places), "S64") if nodes is None else nodes

    @classmethod
    def build(cls, leaves: np.ndarray, height: int) -> "Subtree":
        tree = cls(len(leaves), height)
        tree.nodes[tree.places[0]] = leaves
        for level in range(height):
            below = tree.row(level)
            tree.nodes[tree.places[level + 1]] = [digest(below[k:k + 64 * FAN]) for k in range(0, len(below), 64 * FAN)]
        return tree

    def row(self, level: int) -> bytes:
        """All digests of one level, left to right."""
        if level not in self.rows:
            self.rows[level] = self.nodes[self.places[level]].tobytes()
        return self.rows[level]

    def siblings(self, level: int, index: int) -> tuple[bytes, bytes]:
        """The digests before and after a node among those that are joined with it."""
        row, first = self.row(level), index // FAN * FAN * 64
        return row[first:index * 64], row[index * 64 + 64:first + FAN * 64]

    def path(self, index: int) -> list[tuple[bytes, bytes]]:
        """Siblings of a leaf and of all nodes above it, bottom up."""
        return [self.siblings(level, index // FAN ** level) for level in range(self.height)]


def height_of(n: int) -> int:
    """Levels above ``n`` leaves in a stored subtree; a lone leaf is a root itself."""
    return next((h for h in range(LEVELS) if FAN ** h >= n), LEVELS)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order`` as ``position``, with their count ``n``.

    Rows are sorted by ranges, so a large tree is spread over many tasks.
    """
    by = ["tree", *order, "tie"]
    rows = rows.withColumn("tie", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*by).sortWithinPartitions(*by).drop("tie").withColumn("at", F.monotonically_increasing_id())
    rows = materialize(rows.withColumn("slice", F.shiftright("at", 33)), "leaves")
    slices = rows.groupBy("tree", "slice").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    whole = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("rows").over(whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = slices.select("tree", "slice", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("n"))
    return rows.join(slices, ["tree", "slice"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "slice", "shift")


def subtrees(leaves: DataFrame) -> list[DataFrame]:
    """Stored subtrees over ``leaves`` (tree, position, n, leaf), one table for each round, the roots last."""
    def build(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("position")
        n = leaves["n"][0].as_py()
        tree = Subtree.build(np.array(leaves["leaf"].to_pylist(), "S64"), height_of(n))
        return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1], "n": [n], "leaves": pa.array([len(leaves)], pa.int32()),
                         "nodes": [tree.nodes.tobytes()], "root": [tree.row(tree.height).decode()]})

    ship_package(leaves.sparkSession)
    rounds = []
    while True:
        blocks = leaves.select("tree", F.floor(F.col("position") / LEAVES).alias("block"), "position", "n", "leaf").groupBy("tree", "block")
        rounds.append(materialize(blocks.applyInArrow(build, "tree string, block long, n long, leaves int, nodes binary, root string"), "subtrees"))
        if rounds[-1].where(F.col("n") > LEAVES).isEmpty():
            return rounds
        leaves = rounds[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / LEAVES).alias("n"), F.col("root").alias("leaf"))


def paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings on the way from each leaf of the first of ``rounds`` up to the end of ``above``.

    ``above`` continues from the root of each tree: (tree, subroot, root, before, after).
    The leaf's position is returned as ``block``: leaves of a later round are subtrees of an earlier one.
    """
    def down(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tree = Subtree(row["leaves"], height_of(row["n"]), np.frombuffer(row["nodes"], "S64"))
                found = []
                for k in range(row["leaves"]):
                    before, after = zip(*tree.path(k)) if tree.height else ((), ())
                    found.append({"tree": row["tree"], "block": row["block"] * LEAVES + k, "subroot": row["subroot"], "root": row["root"],
                                  "before": [x.decode() for x in before] + row["before"], "after": [x.decode() for x in after] + row["after"]})
                    if len(found) == 256 or k + 1 == row["leaves"]:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []

    text = pa.list_(pa.string())
    schema = pa.schema({"tree": pa.string(), "block": pa.int64(), "subroot": pa.string(), "root": pa.string(), "before": text, "after": text})
    way = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        way = map_batches(blocks.drop("root").join(way, ["tree", "block"]), down,
                          "tree string, block long, subroot string, root string, before array<string>, after array<string>")
    return way


def check_documents(leaves: DataFrame) -> DataFrame:
    """Manifest of all documents, and whether the copies at hand still agree with it.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest on record) and ``found`` (the
    digest of the copy at hand). Documents of a source are ordered by id, sources by
    name, both with null first; documents equal in both are ordered by their leaf. Returns
    ``doc_id``, ``leaf``, ``subroot`` (of the source), ``root``, ``proof_sha256`` (digest of all siblings
    on the way up), ``folded_root`` (what ``found`` leads to with these siblings) and ``verified``.
    """
    # A null source sorts before all others, also as text.
    leaves = leaves.select("doc_id", "leaf", "found", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"))
    leaves = numbered(leaves, ["doc_id", "leaf"])
    of_sources = subtrees(leaves)
    sources = numbered(of_sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("leaf")), ["source"])
    of_all = subtrees(sources)
    none = F.array().cast("array<string>")
    top = of_all[-1].select("tree", F.lit("").alias("subroot"), "root", none.alias("before"), none.alias("after"))
    way = paths(of_all, top).withColumnRenamed("block", "position").drop("subroot", "tree")
    above = sources.join(way, "position").select(F.col("source").alias("tree"), F.col("leaf").alias("subroot"), "root", "before", "after")
    way = of_sources[0].drop("root").join(paths(of_sources[1:], above), ["tree", "block"])

    def check(docs: pa.Table, block: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        tree = Subtree(row["leaves"], height_of(row["n"]), np.frombuffer(row["nodes"], "S64"))
        above = [(a.encode(), b.encode()) for a, b in zip(row["before"], row["after"])]
        beyond = b"".join(a + b for a, b in above)

        @functools.cache
        def fold(level: int, index: int, node: bytes) -> bytes:
            if level < tree.height:
                before, after = tree.siblings(level, index)
                return fold(level + 1, index // FAN, digest(before + node + after))
            for before, after in above:
                node = digest(before + node + after)
            return node

        at = [p % LEAVES for p in docs["position"].to_pylist()]
        proofs = [digest(b"".join(a + b for a, b in tree.path(k)) + beyond).decode() for k in at]
        folded = [fold(0, k, node.encode()).decode() for k, node in zip(at, docs["found"].to_pylist())]
        return pa.table({"doc_id": docs["doc_id"], "leaf": docs["leaf"], "subroot": [row["subroot"]] * len(at), "root": [row["root"]] * len(at),
                         "proof_sha256": proofs, "folded_root": folded, "verified": [root == row["root"] for root in folded]})

    docs = leaves.withColumn("block", F.floor(F.col("position") / LEAVES))
    return docs.groupBy("tree", "block").cogroup(way.groupBy("tree", "block")).applyInArrow(
        check, f"doc_id {dict(leaves.dtypes)['doc_id']}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def leaf_digest(fields: dict) -> F.Column:
    """Digest of a document: each field as its length in bytes, a colon and its value, or a dash for null."""
    values = [c.cast("string") for c in fields.values()]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)).cast("binary"), 256)


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, checked against a copy in which some texts lost their capitals."""
    docs = read_table(spark, folder, "documents")
    recorded = {c: F.col(c) for c in FIELDS}
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "source", leaf_digest(recorded).alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, leaf_digest(recorded | {"text": changed})).alias("found"))
    return check_documents(leaves.withColumn("found", F.coalesce("found", "leaf")))
