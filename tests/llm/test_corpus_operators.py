"""Corpus operators on small made-up rows, against brute force, round trips and the public libraries."""

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import bpe, host_rules, language_id, lm_scoring, neighbours, packing, sharding, simhash, storage, token_counts, token_files

SCHEMA = "doc_id long, text string, lang string, source string, score string"
# Made-up texts: null, empty, white space, repeats, ties, a very long word and special tokens.
TEXTS = [None, "", " \n\t", "the cat's 12 hats", "the cat's 12 hats", "The  CAT's 12 hats", "é Σας <|endoftext|> x\x1cy",
         "a" * 5000, "one two three four five six seven eight nine ten " * 40, "##% | $$"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "web", "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def test_encoding_matches_the_library_and_round_trips():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    library, own = Tokenizer.from_file(path), bpe.WordBpe(path)
    for text, ids in zip(TEXTS, own.encode(TEXTS), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert own.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_token_counts_match_a_unigram_library():
    import pyarrow as pa
    from tokenizers import Tokenizer, models

    scores = token_counts.unigram_scores(token_counts.vocabulary_path())
    library = Tokenizer(models.Unigram([("<unk>", -100.0), *scores], unk_id=0, byte_fallback=False))
    words = "the thinking unbelievable retitioning Xylophon hats12 a".split()
    got = token_counts.TokenCounter(scores)(pa.array([w.encode() for w in words], pa.binary())).to_pylist()
    assert got == [len(library.encode("▁" + w).ids) for w in words]


def test_added_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).select(F.col("id").alias("k"), sharding.shard_of(F.col("id"), [1.0, 2.0, 1.0]).alias("a"),
                                    sharding.shard_of(F.col("id"), [1.0, 2.0, 1.0, 1.0]).alias("b")).toPandas()
    assert ((rows.a == rows.b) | (rows.b == 3)).all() and abs((rows.a == 1).mean() - 0.5) < 0.05


def test_slots_have_no_gaps(docs):
    rows = sharding.shard_records(docs, "doc_id", [1.0, 1.0]).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def test_packing_plan_fills_sequences_without_overlap():
    histogram = {2048: 3, 1500: 5, 700: 9, 548: 4, 60: 100, 1: 7}
    used, placed = {}, dict.fromkeys(histogram, 0)
    for length, low, high, first, each, offset in packing.plan_slots(histogram, 2048):
        for rank in range(low, high + 1):
            place = offset + (rank - low) % each * length
            used.setdefault(first + (rank - low) // each, []).append((place, length))
            placed[length] += 1
    assert placed == histogram
    for pieces in used.values():
        end = 0
        for place, length in sorted(pieces):
            assert place == end
            end += length
        assert end <= 2048
    assert len(used) <= math.ceil(sum(k * v for k, v in histogram.items()) / 2048) + 2


def test_token_files_round_trip(spark, docs, tmp_path):
    path = bpe.vocabulary_path()
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    rows = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = sorted([*range(len(TEXTS)), 3])
    assert [r["doc_id"] for r in rows] == expected
    ids = [x + b"\2\0\0\0" for x in bpe.WordBpe(path).encode([TEXTS[i] for i in expected])]
    assert [bytes(r["ids"]) for r in rows] == ids
    assert [r["start"] for r in rows] == [sum(map(len, ids[:i])) // 4 for i in range(len(ids))]


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "ids"), bpe.vocabulary_path())
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0


def test_caches_stay_small_on_unspaced_text():
    # Made-up paragraphs without white space, and more different words than the cache may hold.
    from tokenizers import Tokenizer

    path = bpe.vocabulary_path()
    rng, own, library = np.random.default_rng(9), bpe.WordBpe(path), Tokenizer.from_file(path)
    own.cache.most_bytes = 1 << 20
    for _ in range(4):
        texts = ["".join(map(chr, rng.integers(0x4E00, 0x9000, 300))) for _ in range(300)]
        texts += [" ".join(map(str, rng.integers(0, 10**9, 500))) for _ in range(10)]
        expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(x, "<u4").tolist() for x in own.encode(texts)] == expected
        assert own.cache.held <= 1 << 20 and max(map(len, own.cache)) <= own.cache.LONGEST


def test_slices_are_bounded_in_rows_and_bytes():
    batch = storage.pa.record_batch({"t": ["x" * n for n in (10, 5000, 10, 10, 900, 900)]})
    parts = list(storage.in_slices([batch], rows=5, most_bytes=1000))
    assert storage.pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert all(p.num_rows == 1 or p.nbytes <= 1000 for p in parts)


def test_fingerprints_within_two_bits_share_a_key_and_link(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-2**62, 2**62, 40)
    # A crowded group: many fingerprints a bit or two from one another.
    values = sorted({int(b) ^ 1 << i ^ 1 << j for b in base for i in (0, 5, 30) for j in (5, 61)} | {int(base[0]) ^ 1 << i for i in range(60)})
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    got = {r["doc_id"]: r["component_id"] for r in simhash.group_near_duplicates(prints).collect()}
    root = list(range(len(values)))
    for _ in values:
        new = [min(root[j] for j, w in enumerate(values) if ((v ^ w) & 2**64 - 1).bit_count() <= 2) for v in values]
        if new == root:
            break
        root = new
    assert got == dict(enumerate(root))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    assert simhash.fingerprint(b"A b  c\nd", 3) % 2**64 == hashes[0] & hashes[1]
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" ", 3) == 0


def test_hosts_with_few_documents_need_strong_evidence(spark):
    rows = [("good", i < 5) for i in range(100)] + [("bad", i < 95) for i in range(100)] + [("new", True), (None, False)]
    verdicts = {r["host"]: r["rejected"] for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed").collect()}
    assert verdicts["bad"] and not verdicts["good"] and not verdicts[None]


def test_chance_alone_rejects_no_small_host(spark):
    # Made-up hosts that all fail one document in ten: by chance, some of three documents fail two.
    rng = np.random.default_rng(10)
    rows = [(f"h{i}", bool(rng.random() < 0.1)) for i in range(10_000) for _ in range(3 if i < 1000 else 1)]
    verdicts = host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean"), "host", "failed").toPandas()
    assert (verdicts.failures[verdicts.documents == 3] > 1).any() and not verdicts.rejected.any()


def test_prior_recovers_how_much_hosts_differ(spark):
    # Rates drawn from a beta distribution with mean 0.25 and the weight of 8 documents.
    rng = np.random.default_rng(11)
    hosts = [(int(n), int(rng.binomial(n, rng.beta(2, 6)))) for n in rng.integers(1, 12, 4000)]
    n, f = np.array(hosts).T
    alike = host_rules.likeness(len(n), float(n.sum()), float((n * n).sum()), int(f.sum()), float((f * f / n).sum()))
    assert 1 / alike - 1 == pytest.approx(8, rel=0.15)
    rows = [(i, k < f) for i, (n, f) in enumerate(hosts[:1000]) for k in range(n)]
    got = host_rules.host_verdicts(spark.createDataFrame(rows, "host long, failed boolean"), "host", "failed").toPandas().sort_values("host")
    assert np.abs(got.rate - (f[:1000] + 2) / (n[:1000] + 8)).max() < 0.06


def test_measures_match_a_plain_count():
    import re

    # Made-up texts of few words, so that lines and windows repeat.
    rng = np.random.default_rng(12)
    texts = [None, "", "\n \n", "é " * 40] + ["".join(w + str(rng.choice([" ", "\n", "\t", "\r\n"], p=[0.8, 0.1, 0.05, 0.05]))
                                                 for w in rng.choice(["a", "b#", "ü|", "\xa0", "*"], rng.integers(0, 60), p=[0.6, 0.1, 0.1, 0.1, 0.1])) for _ in range(300)]
    got = host_rules.measure(storage.pa.array([t and t.encode() for t in texts], storage.pa.binary())).to_pylist()
    for text, row in zip(texts, got, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert list(row.values()) == [len(words), len("".join(words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)]


def test_probabilities_sum_over_all_segmentations():
    pieces = [bytes([b]) for b in b"ab "] + [b"ab", b"b ", b"ab "]
    scores = lm_scoring.normalised(np.arange(1.0, 13.0), len(pieces), 0)

    def total(rest, first=True):
        return 1.0 if not rest else sum(math.exp(scores[i + (0 if first else len(pieces))]) * total(rest[len(p):], False)
                                        for i, p in enumerate(pieces) if rest.startswith(p))

    got = lm_scoring.SubwordModel(pieces, scores)([b"ab", b"abab", b"b"])
    assert np.allclose(got, [math.log10(total(w + b" ")) for w in (b"ab", b"abab", b"b")])


def test_language_of_held_out_texts():
    # Made-up texts of two alphabets' worth of letters.
    rng = np.random.default_rng(1)
    make = lambda letters: "".join(rng.choice(list(letters + " "), 200)).encode()
    texts, labels = [make("abcde") for _ in range(60)] + [make("vwxyz") for _ in range(60)], ["x"] * 60 + ["y"] * 60
    net = language_id.train(texts, labels, steps=40)
    chances = language_id.probabilities(net, [make("abcde"), make("vwxyz"), b""])
    assert chances[:2].argmax(axis=1).tolist() == [0, 1] and not chances[2].any()


def test_rare_languages_and_those_of_short_texts_are_learned(spark):
    # Made-up texts: one language has nearly all rows, one has three, and one has only short texts.
    rng = np.random.default_rng(6)
    make = lambda letters, size: "".join(rng.choice(list(letters + " "), size)) + letters[0]
    rows = [(i, make("abcde", 150), "common") for i in range(30000)]
    rows += [(30000 + i, make("klmno", 150), "rare") for i in range(3)] + [(40000 + i, make("vwxyz", 30), "short") for i in range(40)]
    net = language_id.train_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    chances = language_id.probabilities(net, [make(x, 60).encode() for x in ("abcde", "klmno", "vwxyz")])
    assert [net.languages[i] for i in chances.argmax(axis=1)] == ["common", "rare", "short"]


def test_nearest_vectors_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows += [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, rows[0][1])]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).toPandas()
    x = np.array([v for _, v in rows[:300]] + [rows[0][1]])
    ids = np.array([*range(300), 303])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = sum(len({*ids[np.argsort(-np.where(ids == q, -9, x @ x[q]))[:5]]} & {*got[got.query_id == q].vec_id}) for q in range(0, 300, 50))
    assert len(got) == 30 and hits >= 27 and got[(got.query_id == 0) & (got["rank"] == 1)].vec_id.item() == 303


def test_nearest_vectors_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 16))
    x[::3] = x[0] + 1e-3 * rng.normal(size=(1000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(rows, F.col("vec_id") % 150 == 0).toPandas()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = sum(len({*np.argsort(-np.where(np.arange(3000) == q, -9, x @ x[q]))[:5]} & {*got[got.query_id == q].vec_id}) for q in range(0, 3000, 150))
    assert len(got) == 100 and hits >= 95


def test_columns_named_like_helpers_keep_their_values(spark):
    # Made-up rows with columns that bear the names of working columns.
    names = ["_language", "_quality", "_kept", "_host", "_rejected", "_block", "_row", "_at", "_start"]
    words = " ".join(f"word{i}" for i in range(40))
    rows = spark.createDataFrame([(i, words, "en", "web") for i in range(5)], "doc_id long, text string, lang string, source string")
    rows = rows.select("*", *[F.lit(n).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:2]:
        assert sorted(stage(spark, rows, "").collect()) == sorted(rows.collect())
    placed = sharding.shard_records(rows, "doc_id", [1.0])
    assert sorted(placed.select(*rows.columns).collect()) == sorted(rows.collect())
    assert sorted(r["slot"] for r in placed.collect()) == list(range(5))


def test_pipeline_stages_keep_columns_and_take_empty_tables(spark, docs):
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, "")
            assert name == "packing" or out.columns == rows.columns
            out.count()
