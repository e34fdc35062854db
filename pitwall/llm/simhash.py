"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys."""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.components import components
from pitwall.llm.storage import add_from_text, documents, stored, unused

HASH_SEED = 42
MOST_BITS = 2
# A 64-bit fingerprint as (first bit, number of bits) of three segments that fit a 23-bit code.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the binary Golay code of length 23.
GENERATOR = 0b110001110101


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The bits set in over half of the hashes of the text's word shingles; no word: 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]][: max(1, len(words) - shingle + 1)]
    parts = [joined[s:e - 1] for s, e in zip(starts, ends[min(shingle, len(words)) - 1:], strict=True)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(HASH_SEED)), np.uint64, len(parts))
    counts = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), 1 << 15):
        counts += np.unpackbits(hashes[at:at + (1 << 15)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add each document's 64-bit SimHash (long) over word shingles, A-Z in lower case."""
    def make(texts: pa.Array, shingle: int) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return add_from_text(docs, text, out, "long", partial(make, shingle=shingle))


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every 12-bit message, and the error pattern of up to 3 bits of every remainder."""
    remainder = np.zeros(1 << 12, np.int32)
    for message in range(1, 1 << 12):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << bit - 11
        remainder[message] = rest
    errors = np.zeros(1 << 11, np.int32)
    single = [1 << b for b in range(23)]
    for pattern in {a | b | c for a in single for b in single for c in single}:
        errors[remainder[pattern >> 11] ^ pattern & 0x7FF] = pattern
    return remainder, errors


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """The codewords nearest to each 23-bit word and to its 23 neighbours: one or six different ones.

    Rows are sorted, with repeats as -1. Words that differ in at most two bits share a neighbour,
    and so an index.
    """
    remainder, errors = golay_tables()
    near = words[:, None] ^ np.r_[0, 1 << np.arange(23)][None]
    found = np.sort((near ^ errors[remainder[near >> 11] ^ near & 0x7FF]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def fingerprint_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that fingerprints at most two bits apart share one; with each key's row number.

    Of three segments one has no error then, and the next one at most two: a key is the exact
    bits of the one with a codeword index of the next.
    """
    values = fingerprints.astype(np.int64)
    parts = [values >> start & (1 << size) - 1 for start, size in SEGMENTS]
    keys, rows = [], []
    for i, exact in enumerate(parts):
        found = codeword_indices(parts[(i + 1) % 3])
        row, column = np.nonzero(found >= 0)
        keys.append((found[row, column] << 22 | exact[row]) * 3 + i)
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def near_links(nodes: DataFrame, crowd: int = 64) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most two bits.

    ``nodes`` has node and fingerprint, each fingerprint once. Keys with up to ``crowd``
    fingerprints are joined with themselves and every pair verified. A fingerprint with a more
    crowded key is instead filed under all 65 values within one bit of it: two fingerprints are
    at most two bits apart exactly if they share such a value, and at most 65 share one, so no
    group is left out and none gives all its pairs.
    """
    def expand(batches):
        for batch in batches:
            keys, rows = fingerprint_keys(batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(c.take(pa.array(rows)) for c in batch.columns)], ["key", "node", "fingerprint"])

    keys = nodes.select("node", "fingerprint").mapInArrow(expand, "key long, node long, fingerprint long")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, "key"), "fingerprint-keys")
    few = shared.where(F.col("n") <= crowd)
    left, right = few.select("key", "node", "fingerprint"), few.select("key", F.col("node").alias("other"), F.col("fingerprint").alias("near"))
    pairs = left.join(right, "key").where((F.col("node") < F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= MOST_BITS))
    around = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    balls = shared.where(F.col("n") > crowd).select("node", "fingerprint").distinct().select(
        "node", F.explode(F.transform(around, lambda bit: bit.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    stars = balls.select("node", F.min("node").over(Window.partitionBy("value")).alias("other")).where("node <> other")
    return pairs.select(F.col("node").alias("a"), F.col("other").alias("b")).union(stars).distinct()


def group_near_duplicates(prints: DataFrame) -> DataFrame:
    """Add component_id to rows of doc_id and fingerprint: the smallest doc_id reachable over links.

    Documents link if their fingerprints differ in at most two bits. Equal fingerprints are
    taken together first, so copies cost nothing. A row with a null doc_id links others but
    never names a component. ``prints`` is read twice; a column component_id that it has is replaced.
    """
    prints = prints.drop("component_id")
    own = unused(prints, "_print")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    found = components(near_links(nodes.where("node is not null")))
    named = nodes.join(found.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        F.col("fingerprint").alias(own), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col(own)).drop(own)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the group of near copies it belongs to."""
    prints = stored(add_fingerprint(documents(spark, data_dir).select("doc_id", "text")).drop("text"), "simhash")
    return group_near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
