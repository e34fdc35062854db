"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import documents, number_rows


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard whose draw for this key is largest.

    Every shard draws -weight / ln(u) with u in (0, 1) hashed from the key and the shard number.
    A shard therefore gets keys in proportion to its weight, and an added shard takes keys only
    into itself: the draws of the others do not change. A null key is one more key value.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a weight above 0")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return F.struct((F.lit(-float(weight)) / F.log((bits + F.lit(0.5)) / F.lit(float(2**53)))).alias("draw"),
                        F.lit(shard).alias("shard"))

    draws = [draw(i, w) for i, w in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_records(df: DataFrame, key: str, weights: list[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each record's shard and its place there, counted from 0 without gaps.

    Records with equal keys share a shard. ``shard`` and ``slot`` replace columns of those names.
    """
    rest = df.drop(shard, slot)
    return number_rows(rest.withColumn(shard, shard_of(F.col(key), weights)), [shard], [key], slot)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents over equal shards: size and checksum of the text, shard, place, and the
    shard each document would have with one shard more. A null text has no bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shard_records(docs, "doc_id", [1.0] * shards)
    return placed.withColumn("grown_shard", shard_of(F.col("doc_id"), [1.0] * (shards + 1)))
