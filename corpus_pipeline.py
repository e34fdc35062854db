"""From raw documents to packed training sequences, in stages that each read the one before.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return whole
rows of ``docs``; what a stage rejects is gone for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import vocabulary_path
from pitwall.llm.host_rules import add_kept, add_measures
from pitwall.llm.language_id import UNKNOWN, add_language, train_on_sample
from pitwall.llm.packing import pack, token_pieces
from pitwall.llm.simhash import add_fingerprint, group_near_duplicates
from pitwall.llm.storage import documents, stored, unused

# A text whose most likely language has a lower mean probability is in none of them. Clean prose
# of a few words already lies well above it.
LEAST_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents teach.

    Documents without a letter go. If none is labelled, nothing can be told and all stay.
    """
    net = train_on_sample(docs, F.lit(True))
    if net is None:
        return docs
    language = unused(docs, "_language")
    found = F.col(language)
    return add_language(docs, net, out=language).where(
        (found["lang"] != UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose source is not rejected."""
    quality, kept = unused(docs, "_quality"), unused(docs, "_kept")
    return add_kept(add_measures(docs, out=quality), "source", quality, kept).where(F.col(kept)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A repeated row counts as a copy. Rows without an id stay, as a group cannot name them.
    """
    prints = stored(add_fingerprint(docs.select("doc_id", "text"), out="fingerprint").drop("text").where("doc_id is not null"), "simhash")
    kept = group_near_duplicates(prints).where("doc_id = component_id").select("doc_id")
    rest = docs.join(kept, "doc_id", "left_semi")
    if not prints.groupBy("doc_id").count().where("count > 1").isEmpty():
        rest = rest.dropDuplicates(["doc_id"])
    return rest.select(*docs.columns).union(docs.where("doc_id is null"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048; one row for each piece of a document."""
    return pack(stored(token_pieces(docs, vocabulary_path()), "token-pieces"), ["doc_id", "piece"])


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over all documents; each stage's rows are written before the next one reads them."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
