"""Best-fit packing of documents into training sequences, planned on the histogram of lengths."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import map_ids, vocabulary_path
from pitwall.llm.storage import documents, number_rows, stored, unused

END_ID = 0


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: which sequences take the pieces of each length.

    Sequences with the same room left are kept as ranges, so the work depends on the number of
    distinct lengths and not on the number of pieces. Returns runs (length, first rank, last
    rank, first sequence, pieces for each sequence, offset in the sequence).
    """
    room: dict[int, list[tuple[int, int]]] = {}  # room left: ranges (first sequence, number)
    sizes: list[int] = []
    runs, sequences = [], 0

    def leave(left: int, first: int, number: int) -> None:
        if left and number:
            if left not in room:
                insort(sizes, left)
            room.setdefault(left, []).append((first, number))

    for length in sorted(histogram, reverse=True):
        rank, waiting = 0, histogram[length]
        while waiting:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                left = sizes[at]
                first, number = room[left].pop()
                if not room[left]:
                    del room[left], sizes[at]
            else:
                left, first = capacity, sequences
                number = -(-waiting // (capacity // length))
                sequences += number
            each = left // length
            full = min(number, waiting // each)
            if full:
                runs.append((length, rank, rank + full * each - 1, first, each, capacity - left))
                leave(left - each * length, first, full)
                rank, waiting, first, number = rank + full * each, waiting - full * each, first + full, number - full
            if waiting and number:  # fewer pieces than fit in one more sequence
                runs.append((length, rank, rank + waiting - 1, first, waiting, capacity - left))
                leave(left - waiting * length, first, 1)
                waiting, first, number = 0, first + 1, number - 1
            leave(left, first, number)
    return runs


def pack(pieces: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence_id and its offset there; ``length`` is its number of tokens.

    Only the histogram of lengths (at most ``capacity`` rows) reaches the driver. Each run of the
    plan either uses up a length or a range of sequences, whose room more than halves each time,
    so the broadcast plan has at most a few times ``capacity`` x log2(capacity) rows. Pieces take
    their places by their rank within their length. ``pieces`` is read three times; lengths must
    lie between 1 and ``capacity``.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    rank, size, low, high, first, each, used = (unused(pieces, n) for n in ("_rank", "_size", "_low", "_high", "_first", "_each", "_used"))
    plan = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), f"{size} int, {low} long, {high} long, {first} long, {each} int, {used} int")
    ranked = number_rows(pieces, ["length"], order, rank)
    place = F.col(rank) - F.col(low)
    kept = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    return ranked.join(F.broadcast(plan), (F.col("length") == F.col(size)) & F.col(rank).between(F.col(low), F.col(high))
                       ).select(*kept, (F.col(first) + F.floor(place / F.col(each))).alias("sequence_id"),
                                (F.col(used) + place % F.col(each) * F.col("length")).cast("long").alias("offset"))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Cut every document's ids, with an end id, into pieces of at most ``capacity`` ids.

    A null or empty text gives one piece with the end id alone.
    """
    def cut(names: pa.Array, encoded: list[bytes]) -> pa.RecordBatch:
        rows = []
        for doc, ids in enumerate(encoded):
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        doc, *columns = zip(*rows, strict=True)
        kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([names.take(pa.array(doc)), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                          ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_ids(docs, vocabulary, cut, "piece int, start long, length long, ids_crc32 long", end=(END_ID,))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    pieces = stored(token_pieces(documents(spark, data_dir), vocabulary_path(vocabulary)), "token-pieces")
    return pack(pieces, ["doc_id", "piece"])
