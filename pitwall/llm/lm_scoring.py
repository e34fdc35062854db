"""Document probability under a subword model that sums over all segmentations of each word.

The pieces are those of an existing vocabulary, with scores fitted to the distinct training words
by expectation maximisation and of their own for a word's first piece. A log-space forward
recursion sums over all segmentations. A word that training has seen is one more piece by itself,
whose probability is its discounted frequency; what the discount frees goes to the segmentations.
A document's probability is the product over its words and one end of text, and the
probabilities of all possible words and the end sum to 1.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import byte_letters, vocabulary_path
from pitwall.llm.lattice import Pieces, lattice
from pitwall.llm.storage import WordCache, documents, in_slices, stored

WORD_END = b" "
PASSES = 4
DISCOUNT = 0.75
SMOOTHING = 0.01
# Words that make up at least this share of the training tokens are broadcast: at most 2^20 words.
COMMON_SHARE = 2.0**-20
CHUNK_WORDS = 50_000


def subword_pieces(path: str) -> list[bytes]:
    """The vocabulary's pieces in its order, the end of a word written as a space. All single bytes
    are among them, so every word has a segmentation."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)["model"]
    suffix, bytes_of = spec["end_of_word_suffix"], {c: b for b, c in enumerate(byte_letters())}
    pieces = [bytes(map(bytes_of.__getitem__, t.removesuffix(suffix))) + (WORD_END if t.endswith(suffix) else b"")
              for t in sorted(spec["vocab"], key=spec["vocab"].get)]
    return list(dict.fromkeys(pieces))


class SubwordModel:
    """Log probabilities of words; ``scores`` has each piece as a first piece, then as a later one."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.pieces, self.scores = Pieces(pieces), scores
        self.count = len(pieces)

    def edge_scores(self, level) -> np.ndarray:
        return self.scores[level.piece + np.where(level.origin == 0, 0, self.count)]

    def forward(self, words: list[bytes]):
        """Log probability of reaching every tree node, by recursion from the root."""
        levels, last = lattice([w + WORD_END for w in words], self.pieces)
        reach = np.zeros(levels[-1].first + levels[-1].nodes if levels else 1)
        for level in levels:
            score = reach[level.origin] + self.edge_scores(level)
            top = np.maximum.reduceat(score, level.starts)
            reach[level.first:level.first + level.nodes] = top + np.log(np.add.reduceat(np.exp(score - top[level.end]), level.starts))
        return levels, last, reach

    def __call__(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each of the sorted distinct words."""
        out = []
        for at in range(0, len(words), CHUNK_WORDS):
            _, last, reach = self.forward(words[at:at + CHUNK_WORDS])
            out.append(reach[last] / math.log(10))
        return np.concatenate(out) if out else np.zeros(0)

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the given numbers of words, over all segmentations."""
        total = np.zeros(2 * self.count)
        for at in range(0, len(words), CHUNK_WORDS):
            levels, last, reach = self.forward(words[at:at + CHUNK_WORDS])
            passing = np.bincount(last, counts[at:at + CHUNK_WORDS], len(reach))
            for level in reversed(levels):
                end = level.first + level.end
                share = passing[end] * np.exp(reach[level.origin] + self.edge_scores(level) - reach[end])
                total += np.bincount(level.piece + np.where(level.origin == 0, 0, self.count), share, len(total))
                # Origins lie in all levels above; touch only the nodes that are one.
                order = np.argsort(level.origin, kind="stable")
                nodes, first = np.unique(level.origin[order], return_index=True)
                passing[nodes] += np.add.reduceat(share[order], first)
        return total


def normalised(counts: np.ndarray, pieces: int, smoothing: float = SMOOTHING) -> np.ndarray:
    """Log probabilities of first and later pieces, each group summing to 1."""
    rows = counts.reshape(2, pieces) + smoothing
    return np.log(rows / rows.sum(axis=1, keepdims=True)).reshape(-1)


def word_counts(docs: DataFrame, text: str = "text", flush: int = 200_000) -> DataFrame:
    """word (UTF-8, A-Z in lower case) and n over all documents."""
    def count(batches):
        total: dict[bytes, int] = {}

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

        for batch in in_slices(batches):
            for content in batch.column(0).to_pylist():
                for word in (content or b"").lower().split():
                    total[word] = total.get(word, 0) + 1
            if len(total) > flush:
                yield rows()
                total = {}
        yield rows()

    return docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "word binary, n long").groupBy(
        "word").agg(F.sum("n").alias("n"))


def fit(words: DataFrame, pieces: list[bytes], passes: int = PASSES) -> np.ndarray:
    """Fit the piece scores to distinct words; each pass returns one row for each piece at most."""
    scores = normalised(np.ones(2 * len(pieces)), len(pieces))
    for _ in range(passes):
        def expect(batches, scores=scores):
            model, total = SubwordModel(pieces, scores), np.zeros(len(scores))
            for batch in in_slices(batches, CHUNK_WORDS):
                own = sorted(batch.column(0).to_pylist())
                total += model.expected(own, np.ones(len(own)))
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])

        found = np.zeros(len(scores))
        for row in words.select("word").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            found[row["piece"]] = row["n"]
        scores = normalised(found, len(pieces))
    return scores


def score_documents(docs: DataFrame, training: Column, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all documents with a model of those that ``training`` selects.

    Returns key, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram over whole words) and score, both log10. A null text is empty.
    Common words carry their counts along with the model; the others meet theirs in a join.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"), training.alias("training"))
    kind = docs.schema["key"].dataType.simpleString()
    counts = stored(word_counts(docs.where("training")), "word-counts")
    ends = docs.where("training").count()
    totals = counts.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    tokens, words = (totals["n"] or 0) + ends, totals["distinct"]
    pieces = subword_pieces(vocabulary)
    often = counts.where((F.col("n") >= max(1.0, tokens * COMMON_SHARE)) & (F.length("word") <= 64))
    shared = spark.sparkContext.broadcast((pieces, fit(counts, pieces), {r["word"]: r["n"] for r in often.collect()}))
    # One unseen word and one end more than counted keep every probability above 0.
    below, total, new = math.log10(tokens + words + (ends > 0) + 1), math.log10(tokens + 2), DISCOUNT * words + 1

    def score(batches):
        pieces, scores, common = shared.value
        model, known = SubwordModel(pieces, scores), WordCache()
        base = {w: math.log10(n + 1) - below for w, n in common.items()}
        for batch in in_slices(batches):
            split = [(t or b"").lower().split() for t in batch.column(1).to_pylist()]
            found = set().union(*split)
            if fresh := sorted(found.difference(known)):
                known.update((w, math.log10(common[w] - DISCOUNT + new * 10**spelled) - total if w in common else spelled)
                             for w, spelled in zip(fresh, model(fresh).tolist(), strict=True))
            seen = [[w for w in own if w in common] for own in split]
            rare = [[w for w in own if w not in common] for own in split]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(w) + 1 for w in split], pa.int64()),
                pa.array([len(w) + (ends > 0) for w in seen], pa.int64()),
                pa.array([math.fsum(map(base.__getitem__, w)) + math.log10(ends + 1) - below for w in seen], pa.float64()),
                pa.array([math.fsum(map(known.__getitem__, w)) + math.log10(ends + 1) - total for w in seen], pa.float64()),
                pa.array(rare, pa.list_(pa.binary())),
                pa.array([[known[w] for w in own] for own in rare], pa.list_(pa.float64())),
            ], ["key", "n_tokens", "n_known", "base", "own", "rare", "spelled"])
            known.settle(found, fresh)

    rows = stored(docs.select("key", "text").mapInArrow(
        score, f"key {kind}, n_tokens long, n_known long, base double, own double, rare array<binary>, spelled array<double>"
    ).withColumn("row", F.monotonically_increasing_id()), "scored")
    n, spelled = F.col("n"), F.col("w.spelled")
    of_word = F.when(n.isNull(), spelled + math.log10(new)).otherwise(F.log10(n - DISCOUNT + new * F.pow(F.lit(10.0), spelled))) - total
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "spelled")).alias("w")).join(
        counts, F.col("w.rare") == F.col("word"), "left").groupBy(F.col("row").alias("_row")).agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce(n, F.lit(0)) + 1) - below).alias("more"), F.sum(of_word).alias("rest"))
    zero = F.lit(0)
    return rows.join(rare, F.col("row") == F.col("_row"), "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more", zero)).alias("base_score"),
        (F.col("own") + F.coalesce("rest", zero)).alias("score"))


def document_scores(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's probability; one document in seven, by a hash of its id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_documents(documents(spark, data_dir), ~held_out, vocabulary_path(vocabulary))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
