"""Token ids on disk: length-limited canonical Huffman codes in independently readable blocks.

A written table holds one row for each block of whole documents, in ascending order of document
id. Each block carries the packed code words, the bit offset of every ``STRIDE``-th id, and its
documents' ids and lengths. The code lengths of the vocabulary lie in a second small table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.bpe import encoder, vocabulary_path
from pitwall.llm.storage import documents, in_slices, stored
from pitwall.session import work_dir

STRIDE = 64
BLOCK_IDS = 1 << 18
LONGEST_CODE = 16
END_ID = 2


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """The code length of each id (0 where the count is 0) with the fewest bits in all.

    Package-merge: at each of ``longest`` levels the ids and the pairs of the level below are
    sorted together; an id's code is as long as the number of levels in which it is taken.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(longest):
        both = np.r_[weights, packages]
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))
        ordered = both[rank]
        packages = ordered[: len(ordered) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for level in reversed(levels):
        own = int(level[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=0))
    width = 1 << (longest - lengths[order].astype(np.int64))
    codes[order] = (np.cumsum(width) - width) >> (longest - lengths[order].astype(np.int64))
    return codes


def compress(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed code words, and the bit offset of every ``STRIDE``-th id."""
    size = lengths[ids].astype(np.int64)
    offset = np.cumsum(size) - size
    word, inner = offset >> 4, offset & 15
    bits = codes[ids].astype(np.int64) << (32 - size - inner)
    words = int(offset[-1] + size[-1] + 15 >> 4) + 2 if len(ids) else 2
    packed = np.bincount(word, bits >> 16, words) + np.bincount(word + 1, bits & 0xFFFF, words)
    return packed.astype("<u2").tobytes(), offset[::STRIDE]


class Decoder:
    """Reads code words by one table look-up each, at many checkpoints at once."""

    def __init__(self, lengths: np.ndarray):
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.longest = int(lengths.max(initial=0))
        self.ids = np.repeat(order, 1 << (self.longest - lengths[order].astype(np.int64))).astype(np.uint32)
        self.ids = np.r_[self.ids, np.zeros((1 << self.longest) - len(self.ids), np.uint32)]
        self.sizes = np.maximum(lengths, 1)[self.ids].astype(np.int64)

    def __call__(self, packed: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        words = np.r_[np.frombuffer(packed, "<u2"), np.zeros(1, np.uint16)].astype(np.int64)
        pairs = words[:-1] << 16 | words[1:]
        at = checkpoints.astype(np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        for step in range(min(STRIDE, count)):
            code = pairs[np.minimum(at >> 4, len(pairs) - 1)] >> (32 - self.longest - (at & 15)) & (1 << self.longest) - 1
            out[step] = self.ids[code]
            at = at + self.sizes[code]
        return out.T.reshape(-1)[:count]


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """doc_id and ids of every document, an end id included, in as few bytes an id as the vocabulary allows.

    Each task adds one row without ids, whose ``counts`` tell how often it met each id.
    """
    size = encoder(vocabulary).size
    kind = id_type(size)

    def encode(batches):
        bpe, total = encoder(vocabulary), np.zeros(size, np.int64)
        tail = np.array([end_id], kind).tobytes()
        for batch in in_slices(batches):
            ids = [np.frombuffer(x, "<u4").astype(kind).tobytes() + tail for x in bpe.encode(batch.column(1))]
            total += np.bincount(np.frombuffer(b"".join(ids), kind), minlength=size)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.nulls(len(ids), pa.binary())], ["doc_id", "ids", "counts"])
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([total.tobytes()])], ["doc_id", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        encode, "doc_id long, ids binary, counts binary")


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def count_ids(encoded: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs; at most one row for each id reaches the driver."""
    def add(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column(0):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in encoded.where("counts is not null").select("counts").mapInArrow(add, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Write the ids of all documents under ``path``, which must not exist: ``blocks``, ``parts`` and ``codes``.

    Documents lie in ascending order of id, rows with a null id first, in blocks of about
    ``BLOCK_IDS`` ids. A block's ``start`` counts the ids before it in its range of document ids
    (``part``), and ``parts`` those of all earlier ranges.
    """
    spark = docs.sparkSession
    encoded = stored(encode_documents(docs, vocabulary, end_id), "token-ids")
    size = encoder(vocabulary).size
    lengths, kind = code_lengths(count_ids(encoded, size)), id_type(size)
    codes = canonical_codes(lengths)

    def pack(batches):
        part = TaskContext.get().partitionId()
        names, ids, start, total = [], [], 0, 0

        def block():
            packed, checkpoints = compress(np.frombuffer(b"".join(ids), kind), lengths, codes)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "docs": names, "lengths": [len(x) // int(kind[-1]) for x in ids],
                "checkpoints": checkpoints.tolist(), "packed": packed,
            }], pa.schema({"part": pa.int32(), "start": pa.int64(), "docs": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()),
                           "checkpoints": pa.list_(pa.int64()), "packed": pa.binary()}))

        for batch in batches:
            for name, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                names.append(name)
                ids.append(own)
                total += len(own) // int(kind[-1])
                if total - start >= BLOCK_IDS:
                    yield block()
                    names, ids, start = [], [], total
        if names:
            yield block()

    encoded.where("ids is not null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        pack, "part int, start long, docs array<long>, lengths array<long>, checkpoints array<long>, packed binary"
    ).write.parquet(f"{path}/blocks")
    # One row for each range of document ids, so for each partition of the sort.
    own = F.col("start") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.max(own).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{path}/codes")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), ids (binary, little-endian unsigned 32-bit)."""
    row = spark.read.parquet(f"{path}/codes").first()
    lengths = np.frombuffer(row["lengths"], np.uint8)

    def unpack(batches):
        decode = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                own = np.array(row["lengths"], np.int64)
                ends = np.cumsum(own)
                ids = decode(row["packed"], np.array(row["checkpoints"], np.int64), int(ends[-1])).astype("<u4").tobytes()
                starts = (ends - own).tolist()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["docs"], pa.int64()), pa.array([row["start"] + s for s in starts], pa.int64()),
                    pa.array([ids[4 * s:4 * e] for s, e in zip(starts, ends.tolist(), strict=True)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/parts"), "part")
    return blocks.select((F.col("before") + F.col("start")).alias("start"), "docs", "lengths", "checkpoints", "packed").mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and describe what was read."""
    path = work_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), path, vocabulary_path(vocabulary))
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.crc32("ids").alias("ids_crc32"))
