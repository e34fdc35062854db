"""Byte-pair encoding and decoding in batched numpy merge rounds.

The vocabulary file is that of a word-level BPE tokenizer (lower case, white space dropped, the
last symbol of a word marked). Ids are those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.storage import WordCache, documents, in_slices

VOCABULARY_FILE = "word_bpe_49k.json"
NO_MERGE = np.iinfo(np.int32).max
# What the vocabulary's split pattern matches in lower-case text; a line feed ends a chunk here.
# Only these characters below PLAIN_BELOW are numbers without being digits.
FRACTIONS = "²³¹¼½¾"
WORDS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[^\W\d_{FRACTIONS}]+|[\d{FRACTIONS}]|(?:[^\w\s]|_)+|\n")
# Below this letter no character changes in normal form C, and lower() follows no context.
PLAIN_BELOW = "ɐ"
# White space as the vocabulary's normalizer sees it. Splitting by Unicode's also splits at these four:
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
CHUNKS = re.compile("[^\t-\r \x85\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")

# Texts with one of those, or perhaps a special token, are split by the patterns above.
UNUSUAL = r"<\||[\x1c-\x1f]"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable bytes for themselves, the
    others as letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def in_order(pool: np.ndarray, length: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put pieces of ``pool``, which have these lengths, in the order that ``code`` lists them.

    Also returns how much lies before each listed piece, and at the end.
    """
    size = length[code]
    reached = np.r_[0, np.cumsum(size)]
    start = np.cumsum(length) - length
    return pool[np.repeat(start[code] - reached[:-1], size) + np.arange(reached[-1])], reached


class WordBpe:
    """Encoder and decoder of one vocabulary, with a bounded cache of encoded chunks."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.library = Tokenizer.from_file(path)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        letters = byte_letters()
        self.bytes_of = {ord(c): b for b, c in enumerate(letters)}
        self.inner = np.array([vocabulary[c] for c in letters], np.int32)
        self.final = np.array([vocabulary[c + suffix] for c in letters], np.int32)
        self.size = max([*vocabulary.values(), *self.specials.values()]) + 1
        self.tokens = [""] * self.size
        for token, i in [*vocabulary.items(), *self.specials.items()]:
            self.tokens[i] = token
        left = np.array([vocabulary[a] for a, _ in merges], np.int64)
        right = np.array([vocabulary[b] for _, b in merges], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        made_at = np.full(self.size, -1, np.int64)
        made_at[self.merged] = np.arange(len(merges))
        if len(np.unique(self.merged)) < len(merges) or (np.maximum(made_at[left], made_at[right]) >= np.arange(len(merges))).any():
            raise ValueError("merging all places of a pair at once needs merges that come after those of their parts")
        keys = left * self.size + right
        self.rank_at = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.rank_at]
        self.cache = WordCache({"": b""} | {s: i.to_bytes(4, "little") for s, i in self.specials.items()})

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, by binary search over the sorted pair keys."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_at[at], NO_MERGE)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, which lie one after another, until no pair is known.

        Each round merges every word's lowest-ranked pair at all its places, from the left.
        Finished words leave the arrays. Returns the symbols and their words, in word order.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        if len(symbols) > 1:
            rank[:-1] = np.where(word[1:] == word[:-1], self.ranks(symbols[:-1], symbols[1:]), NO_MERGE)
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(word)]))
            if (over := lowest == NO_MERGE).any():
                done.append((symbols[over], word[over]))
                symbols, word, rank, lowest = (x[~over] for x in (symbols, word, rank, lowest))
                if not len(symbols):
                    break
            places = np.flatnonzero(rank == lowest)
            # In a run such as "aaaa" the pairs overlap: take every second one.
            starts = np.r_[True, np.diff(places) != 1]
            run = places - places[np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))]
            places = places[run % 2 == 0]
            symbols[places] = self.merged[rank[places]]
            keep = np.ones(len(symbols), bool)
            keep[places + 1] = False
            at = places - np.arange(len(places))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.r_[at, at[at > 0] - 1]
            rank[changed] = NO_MERGE
            inner = changed[changed + 1 < len(symbols)]
            inner = inner[word[inner] == word[inner + 1]]
            rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def split(self, chunks: list[str]) -> list[str]:
        """The words of all chunks, with a line feed between two chunks: by one pattern where that is
        exact, else by the library."""
        text = "\n".join(chunks)
        if max(text) < PLAIN_BELOW and not any(s in text for s in SEPARATORS):
            return WORDS.findall(text.lower())
        if len(chunks) == 1:
            words = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
            return [w.translate(self.bytes_of).encode("latin-1").decode() for w, _ in words]
        half = len(chunks) // 2
        return [*self.split(chunks[:half]), "\n", *self.split(chunks[half:])]

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks and put them in the cache."""
        found = self.split(chunks)
        number = {w: i for i, w in enumerate(dict.fromkeys(found))}
        code = np.fromiter(map(number.__getitem__, found), np.int64, len(found))
        words = [w.encode() for w in number]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, last = self.inner[raw], np.cumsum(lengths) - 1
        symbols[last] = self.final[raw[last]]
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(words), dtype=np.int32), lengths))
        length = np.bincount(word, minlength=len(words))
        between = number.get("\n", -1)
        if between >= 0:  # the line feed itself has no ids in the chunks
            symbols, length[between] = symbols[word != between], 0
        flat, reached = in_order(symbols.astype("<u4"), length, code)
        ends = reached[np.r_[np.flatnonzero(code == between), len(code)]] * 4
        flat, begin = flat.tobytes(), 0
        for chunk, end in zip(chunks, ends.tolist(), strict=True):
            self.cache[chunk] = flat[begin:end]
            begin = end

    def chunks(self, text: str) -> list[str]:
        """The text's parts between white space, with special tokens as parts of their own."""
        out = []
        for part in self.special_pattern.split(text):
            out += [part] if part in self.specials else CHUNKS.findall(part)
        return out

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers; null: none.

        Every different chunk of the texts is looked up once.
        """
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        parts = pc.utf8_split_whitespace(texts)
        if unusual := np.flatnonzero(pc.match_substring_regex(texts, UNUSUAL).fill_null(False)).tolist():
            order = np.arange(len(texts))
            order[unusual] = len(texts) + np.arange(len(unusual))
            own = pa.array([self.chunks(t) for t in texts.take(pa.array(unusual)).to_pylist()], parts.type)
            parts = pa.concat_arrays([parts, own]).take(pa.array(order))
        coded = parts.flatten().dictionary_encode()
        chunks = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.cache.get, chunks))
        missing = [i for i, known in enumerate(ids) if known is None]
        new = [chunks[i] for i in missing]
        if new:
            self.learn(new)
            for i, chunk in zip(missing, new, strict=True):
                ids[i] = self.cache[chunk]
        self.cache.settle(chunks, new)
        length = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, reached = in_order(np.frombuffer(b"".join(ids), "<u4"), length, coded.indices.to_numpy())
        ends = reached[np.cumsum(pc.list_value_length(parts).fill_null(0).to_numpy())] * 4
        flat = flat.tobytes()
        return [flat[start:end] for start, end in zip([0, *ends.tolist()], ends.tolist())]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with spaces between, as the library gives them for this vocabulary."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordBpe:
    """One encoder for each worker process and file."""
    return WordBpe(path)


def map_ids(docs: DataFrame, path: str, make: Callable[[pa.Array, list[bytes]], pa.RecordBatch], schema: str,
            end: tuple[int, ...] = ()) -> DataFrame:
    """Encode every document, followed by the ids in ``end``, and turn each slice into rows.

    ``make`` gets the documents' doc_id and their ids (little-endian unsigned 32-bit) and runs in
    the process that encodes. ``schema`` describes the columns after doc_id.
    """
    tail = np.array(end, "<u4").tobytes()

    def encode(batches):
        bpe = encoder(path)
        for batch in in_slices(batches):
            yield make(batch.column(0), [x + tail for x in bpe.encode(batch.column(1))])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")


def encoding_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and the decoded text."""
    path = vocabulary_path(vocabulary)

    def digest(docs: pa.Array, ids: list[bytes]) -> pa.RecordBatch:
        decode = encoder(path).decode
        return pa.RecordBatch.from_arrays([
            docs, pa.array([len(x) // 4 for x in ids], pa.int64()),
            pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
            pa.array([hashlib.sha256(decode(x).encode()).hexdigest() for x in ids], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_ids(documents(spark, data_dir), path, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
