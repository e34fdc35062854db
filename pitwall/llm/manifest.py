"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of each group, in order, are the leaves of a tree that joins three nodes at a time; the
group's roots are the leaves of one more tree. Every task appends the leaves of aligned blocks
one by one. A leaf's proof (its witness) starts with the siblings that are already there and is
extended whenever a later sibling of one of its subtrees is complete. The blocks' roots are then
appended to the next tree up in the same way, so no task ever holds more than a block.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.llm.storage import documents, stored

FANOUT = 3
HEIGHT = 8  # levels of the tree that one block covers: 6,561 nodes
DIGEST = 32


def joined(digests: bytes) -> bytes:
    """The digest of several digests, which are concatenated as hex text."""
    return sha256(digests.hex().encode()).digest()


def field_digest(fields: list[Column]) -> Column:
    """Hex digest of several values; each is null (``-``) or its length in bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """Nodes of one aligned block, appended from left to right, with their witnesses so far."""

    def __init__(self):
        self.witnesses: list[bytearray] = []
        self.runs: list[list[tuple[bytes, int, int]]] = [[]]  # by level: subtrees (digest, first, end) without a parent

    def append(self, digest: bytes) -> None:
        self.witnesses.append(bytearray())
        self.attach(0, digest, len(self.witnesses) - 1, len(self.witnesses))

    def attach(self, level: int, digest: bytes, first: int, end: int) -> None:
        """Add a complete subtree: it and its open siblings go into each other's witnesses."""
        if level == len(self.runs):
            self.runs.append([])
        run = self.runs[level]
        for other, start, stop in run:
            for witness in self.witnesses[start:stop]:
                witness += digest
            for witness in self.witnesses[first:end]:
                witness += other
        run.append((digest, first, end))
        if len(run) == FANOUT:
            self.close(level)

    def close(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        self.attach(level + 1, joined(b"".join(d for d, _, _ in run)), run[0][1], run[-1][2])

    def finish(self, height: int | None) -> bytes:
        """Close what is open up to ``height`` levels, or until one node is left, and return that."""
        level = 0
        while level != height and (height is not None or len(self.runs[level]) != 1 or any(self.runs[level + 1:])):
            if self.runs[level]:
                self.close(level)
            level += 1
        return self.runs[level][0][0]


def append_blocks(batches: Iterator[pa.RecordBatch], height: int) -> Iterator[pa.RecordBatch]:
    """Add to rows sorted by tree and place their witness within their block, and the block's root."""
    waiting, witnesses, tops = deque(), [], []
    size = FANOUT**height
    block, own, levels = Block(), None, None

    def finish():
        if own is not None:
            top = block.finish(levels)
            witnesses.extend(map(bytes, block.witnesses))
            tops.extend([top] * len(block.witnesses))

    def ready():
        while waiting and waiting[0].num_rows <= len(witnesses):
            batch = waiting.popleft()
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(witnesses[:rows], pa.binary()), pa.array(tops[:rows], pa.binary())],
                                             [*batch.schema.names, "witness", "top"])
            del witnesses[:rows], tops[:rows]

    for batch in batches:
        waiting.append(batch)
        for tree, place, total, digest in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if own != (tree, place // size):
                finish()
                block, own, levels = Block(), (tree, place // size), height if total > size else None
            block.append(digest)
        yield from ready()
    finish()
    yield from ready()


def grow(nodes: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Build all trees over ``nodes`` (tree, place, total, digest, more columns) at once.

    Returns the nodes with their whole witness and, as ``top``, the root of their tree. Each pass
    turns a block into one node of the next pass, so their number grows with the logarithm of the rows.
    """
    most = nodes.agg(F.max("total")).first()[0] or 0
    size, passes = FANOUT**height, []
    block = F.expr(f"place div {size}")
    while True:
        schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.BinaryType()), T.StructField("top", T.BinaryType())])
        ordered = nodes.repartition("tree", block).sortWithinPartitions("tree", "place")
        passes.append(stored(ordered.mapInArrow(lambda batches: append_blocks(batches, height), schema), "manifest-pass"))
        if most <= size:
            break
        most = -(-most // size)
        nodes = passes[-1].where(F.col("place") % size == 0).select(
            "tree", block.alias("place"), F.expr(f"(total + {size - 1}) div {size}").alias("total"), F.col("top").alias("digest"))
    whole = passes.pop()
    while passes:
        above = whole.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("witness").alias("_more"), F.col("top").alias("_root"))
        below = passes.pop()
        whole = below.join(above, (F.col("tree") == F.col("_tree")) & (block == F.col("_block"))).select(
            *below.columns[:-2], F.concat("witness", "_more").alias("witness"), F.col("_root").alias("top"))
    return whole


def in_order(rows: DataFrame, order: list[str], out: str) -> DataFrame:
    """Store the rows in order and number them from 0 as ``out``; ``part`` is the range they lie in."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ranged.select("*", F.spark_partition_id().alias("part"), (F.monotonically_increasing_id() % (1 << 33)).alias("_row")), "ordered")
    # One row for each range.
    starts = placed.groupBy("part").agg(F.count("*").alias("_rows")).select(
        "part", F.coalesce(F.sum("_rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    return placed.join(starts, "part").select(*rows.columns, "part", (F.col("_start") + F.col("_row")).alias(out))


def add_proofs(rows: DataFrame, group: str, order: list[str], leaf: str, out: str = "proof", height: int = HEIGHT) -> DataFrame:
    """Add ``out``: place, total, tree, trees, witness, subroot and root of every row.

    ``leaf`` holds the rows' hex digests. Within a group, rows ascend by ``order``, equal ones by
    digest; groups ascend by name. Null comes first everywhere and is a group of its own. ``total``
    counts the group's rows and ``trees`` the groups. The witness holds the siblings' digests, from
    the leaf to the root and from left to right. No range of rows needs more than one task's memory,
    as large groups are spread over many ranges and blocks.
    """
    held = rows.drop(out)
    leaves = in_order(held.select(F.col(group).alias("name"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(order)],
                                  F.unhex(leaf).alias("digest"), F.struct(*[held[c] for c in held.columns]).alias("row")),
                      ["name", *[f"_by{i}" for i in range(len(order))], "digest"], "at")
    spans = leaves.groupBy("part", "name").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    trees = in_order(spans.groupBy("name").agg(F.min("first").alias("first"), F.sum("n").alias("total")), ["first"], "tree").drop("part")
    count = trees.count()
    same = F.col("s.name").eqNullSafe(F.col("t.name"))
    spans = spans.alias("s").join(trees.alias("t"), same).select("s.part", "s.name", "t.first", "t.total", "t.tree")
    nodes = leaves.alias("s").join(spans.alias("t"), same & (F.col("s.part") == F.col("t.part"))).select(
        "tree", (F.col("at") - F.col("first")).alias("place"), "total", "digest", "row")
    grown = grow(nodes, height)
    roots = grow(grown.where("place = 0").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                                 F.lit(count).cast("long").alias("total"), F.col("top").alias("digest")), height)
    roots = roots.select(F.col("place").alias("_tree"), F.col("witness").alias("_more"), F.col("top").alias("_root"))
    return grown.join(roots, F.col("tree") == F.col("_tree")).select("row.*", F.struct(
        "place", "total", "tree", F.lit(count).cast("long").alias("trees"), F.concat("witness", "_more").alias("witness"),
        F.col("top").alias("subroot"), F.col("_root").alias("root")).alias(out))


def folded(leaf: bytes, proof: dict) -> bytes:
    """The root that a leaf and its proof lead to."""
    node, witness, at = leaf, proof["witness"], 0
    for place, total in ((proof["place"], proof["total"]), (proof["tree"], proof["trees"])):
        while total > 1:
            own = place % FANOUT * DIGEST
            end = at + (min(FANOUT, total - place + place % FANOUT) - 1) * DIGEST
            node = joined(witness[at:at + own] + node + witness[at + own:end])
            at, place, total = end, place // FANOUT, -(-total // FANOUT)
    return node


def document_proofs(spark: SparkSession, data_dir: str, height: int = HEIGHT) -> DataFrame:
    """Proof of every document in a manifest by source, and whether it holds after a trial change.

    The trial deletes the line feeds from every text whose id has an even checksum; documents
    that had some no longer lead to the root.
    """
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    original = [F.col(n) for n in names]
    leaves = documents(spark, data_dir).select("doc_id", "source", field_digest(original).alias("leaf"),
                                               field_digest([*original[:-1], changed]).alias("shown"))

    def check(batches):
        for batch in batches:
            rows = batch.to_pylist()
            roots = [folded(bytes.fromhex(r["shown"]), r["proof"]) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("leaf"), *(pa.array(c, t) for c, t in (
                ([r["proof"]["subroot"].hex() for r in rows], pa.string()),
                ([r["proof"]["root"].hex() for r in rows], pa.string()),
                ([joined(r["proof"]["witness"]).hex() for r in rows], pa.string()),
                ([root.hex() for root in roots], pa.string()),
                ([root == r["proof"]["root"] for root, r in zip(roots, rows, strict=True)], pa.bool_())))],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    kind = leaves.schema["doc_id"].dataType.simpleString()
    return add_proofs(leaves, "source", ["doc_id"], "leaf", height=height).mapInArrow(
        check, f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
