"""Whole results of corpus operators on small made-up tables, against plain Python; and empty tables."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import bpe, language_id, lm_scoring, neighbours, packing, sharding, simhash, token_counts

# Made-up texts with repeats, odd white space, a long word and nothing at all.
TEXTS = [None, "", " \n", "the cat sat", "The cat sat\x0bon é mat", "the dog " * 30, "w" * 90 + " cat", "the " * 2500, "unseen zebra", "\xa0 cat"] * 3


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_shards_describe_every_text(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path), 3).toPandas().set_index("doc_id")
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        assert (rows["size"][i], rows.text_crc32[i]) == (len(raw) + 1, zlib.crc32(raw))
    assert len(rows) == len(TEXTS) and ((rows.grown_shard == rows.shard) | (rows.grown_shard == 3)).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_packed_pieces_fill_their_sequences(docs):
    path = bpe.vocabulary_path()
    pieces = packing.token_pieces(docs, path, 200).withColumn("_rank", F.lit("kept")).withColumn("_Used", F.lit(1)).withColumn("offset", F.lit(-1))
    rows = packing.pack(pieces, ["doc_id", "piece"], 200).toPandas()
    assert len(rows) == pieces.count() and (rows._rank == "kept").all() and (rows._Used == 1).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 200
    encoded = [x + np.array([packing.END_ID], "<u4").tobytes() for x in bpe.WordBpe(path).encode(TEXTS)]
    assert rows.sequence_id.nunique() == math.ceil(sum(map(len, encoded)) / 800)
    for row in rows.itertuples():
        part = encoded[row.doc_id][4 * row.start:4 * (row.start + row.length)]
        assert row.start == 200 * row.piece and row.ids_crc32 == zlib.crc32(part)


def test_scores_of_known_words_match_a_plain_count(docs, monkeypatch):
    path, trained = bpe.vocabulary_path(), F.col("doc_id") % 10 != 8

    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]

    count = Counter(w for i, t in enumerate(TEXTS) if i % 10 != 8 for w in words(t))
    total, different = sum(count.values()), len(count)
    found = []
    for share in (lm_scoring.COMMON_SHARE, 0.01):  # the second leaves most words to the join
        monkeypatch.setattr(lm_scoring, "COMMON_SHARE", share)
        rows = {r["doc_id"]: r for r in lm_scoring.score_documents(docs, trained, path).collect()}
        found.append([rows[i]["score"] for i in range(len(TEXTS))])
        for i, text in enumerate(TEXTS):
            own = words(text)
            assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(w in count for w in own), total)
            assert rows[i]["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (total + different + 1)) for w in own), rel=1e-9)
    assert np.allclose(*found) and max(found[0]) < 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    hidden = language_id.HIDDEN
    weights = [rng.normal(0, 0.3, shape) for _ in range(2) for shape in ((256, 3 * hidden), (hidden, 3 * hidden), (hidden, 3))] + [rng.normal(size=3)]
    rows, target = rng.integers(97, 103, (6, language_id.WINDOW)), rng.integers(0, 3, 6)

    def at(w):
        cells = language_id.Cell(*w[:3]), language_id.Cell(*w[3:6])
        return language_id.gradients(language_id.Network(*cells, w[6], ["a", "b", "c"]), rows, target)

    slopes, _ = at(weights)
    for i, slope in enumerate(slopes):
        way = rng.normal(size=slope.shape)
        ahead, behind = (at([w + (e * way if i == j else 0) for j, w in enumerate(weights)])[1] for e in (1e-5, -1e-5))
        assert (slope * way).sum() == pytest.approx((ahead - behind) / 2e-5, rel=1e-3, abs=1e-6)


def test_unlimited_reach_finds_the_exact_neighbours(spark):
    x = np.random.default_rng(8).normal(size=(1500, 24))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(rows, F.col("vec_id") % 50 == 0, reach=math.inf).toPandas().sort_values(["query_id", "rank"])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for query, own in got.groupby("query_id"):
        assert own.vec_id.tolist() == np.argsort(-np.where(np.arange(1500) == query, -9, x @ x[query]))[:5].tolist()


def test_groups_keep_columns_named_like_helpers(spark):
    prints = spark.createDataFrame([(1, 7, 5, "a"), (2, 6, 5, "b"), (3, -1, 5, "c")], "doc_id long, fingerprint long, component_id int, _print string")
    rows = simhash.group_near_duplicates(prints).select("doc_id", "component_id", "_print").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "a"), (2, 1, "b"), (3, 3, "c")]


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    for query in (token_counts.document_token_counts, sharding.document_shards, lm_scoring.document_scores, bpe.encoding_digests,
                  packing.packed_documents, neighbours.embedding_neighbours, simhash.near_duplicate_groups):
        assert query(spark, str(tmp_path)).count() == 0
