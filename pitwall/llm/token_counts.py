"""Token counts of documents under a unigram vocabulary."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.lattice import Pieces, lattice
from pitwall.llm.storage import WordCache, add_from_text, documents

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def unigram_scores(path: str) -> list[tuple[str, float]]:
    """The pieces of a sentencepiece file with log probabilities.

    The file ranks its pieces by how early they were merged, so by frequency. A piece's
    probability follows Zipf's law on that rank.
    """
    from sentencepiece import SentencePieceProcessor

    file = SentencePieceProcessor(model_file=path)
    kept = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))]
    ranked = sorted(kept, key=lambda i: (-file.get_score(i), i))
    total = np.log(np.sum(1 / np.arange(1, len(ranked) + 1)))
    return [(file.id_to_piece(i), float(-np.log(rank) - total)) for rank, i in enumerate(ranked, 1)]


class TokenCounter:
    """Counts the tokens of each word's most probable segmentation, with a bounded cache."""

    def __init__(self, scores: list[tuple[str, float]]):
        known = {piece.encode(): score for piece, score in scores}
        unknown = min(known.values()) - UNKNOWN_PENALTY
        for byte in range(256):  # bytes of letters that no piece has
            known.setdefault(bytes([byte]), unknown)
        self.pieces, self.scores = Pieces(list(known)), np.array(list(known.values()))
        self.cache = WordCache()

    def learn(self, words: list[bytes]) -> None:
        """Put the counts of distinct words in the cache."""
        marked = sorted(words)
        start = WORD_START.encode()
        levels, last = lattice([start + w for w in marked], self.pieces)
        nodes = levels[-1].first + levels[-1].nodes if levels else 1
        best, count = np.zeros(nodes), np.zeros(nodes, np.int64)
        for level in levels:
            score = best[level.origin] + self.scores[level.piece]
            top = np.maximum.reduceat(score, level.starts)
            tokens = np.where(score == top[level.end], count[level.origin] + 1, np.iinfo(np.int64).max)
            own = slice(level.first, level.first + level.nodes)
            best[own], count[own] = top, np.minimum.reduceat(tokens, level.starts)
        self.cache.update(zip(marked, count[last].tolist(), strict=True))

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The tokens of each whole text; words end at ASCII white space, and null has none."""
        split = [(t or b"").split() for t in texts.to_pylist()]
        seen = set().union(*split)
        if new := list(seen.difference(self.cache)):
            self.learn(new)
        counts = [sum(map(self.cache.__getitem__, words)) for words in split]
        self.cache.settle(seen, new)
        return pa.array(counts, pa.int64())


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter for each worker process and file."""
    return TokenCounter(unigram_scores(path))


def add_token_count(docs: DataFrame, path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add each document's number of tokens; all other columns stay. Equally probable
    segmentations count as the shortest of them."""
    return add_from_text(docs, text, out, "bigint", lambda texts: counter(path)(texts))


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return add_token_count(docs, vocabulary_path(vocabulary)).drop("text")
