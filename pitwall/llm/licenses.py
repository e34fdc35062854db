"""License scan: where texts name licenses, quote them or reserve rights.

Rules are regular expressions over a text's words. A rule is only tried if one of its keywords is
among them, which for most texts leaves none.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.license_rules import Rule, all_rules
from pitwall.llm.storage import add_from_text, documents

# ASCII letters and digits in lower case and every byte of other letters; all else separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
DETECTION = pa.struct({"label": pa.string(), "first": pa.int64(), "words": pa.int64(), "score": pa.float64(),
                       "general": pa.bool_(), "suppressed": pa.bool_()})
SCAN = ("struct<n_words:bigint,found:array<struct<label:string,first:bigint,words:bigint,score:double,"
        "general:boolean,suppressed:boolean>>>")


def suppress(found: list[tuple[int, int, Rule]]) -> list[bool]:
    """For each detection (first word, end, rule): whether a better one covers it.

    A better one has a higher priority or, at the same one, more words; of equals the earlier in
    the list. In order of first words, longer ones first, all that can cover a detection precede
    it, and only those that reach beyond its first word need to be remembered.
    """
    best_first = sorted(range(len(found)), key=lambda i: (-found[i][2].priority, found[i][0] - found[i][1], i))
    rank = {i: place for place, i in enumerate(best_first)}
    result = [False] * len(found)
    open_: list[int] = []
    for i in sorted(range(len(found)), key=lambda i: (found[i][0], -found[i][1], rank[i])):
        first, end, rule = found[i]
        open_ = [j for j in open_ if found[j][1] > first]
        result[i] = not rule.general and any(found[j][1] >= end and rank[j] < rank[i] for j in open_)
        open_.append(i)
    return result


class Scanner:
    """Compiled rules by keyword."""

    def __init__(self, rules: list[Rule]):
        self.rules = [(rule, re.compile(b"(?<= )(?:" + rule.pattern.encode() + b")(?= )")) for rule in rules]
        self.by_keyword: dict[bytes, list[int]] = {}
        for i, rule in enumerate(rules):
            for keyword in rule.keywords:
                self.by_keyword.setdefault(keyword.encode(), []).append(i)
        self.keywords = frozenset(self.by_keyword)

    def __call__(self, text: bytes | None) -> tuple[int, list[tuple]]:
        """The number of words, and every detection in order of its first word."""
        words = (text or b"").translate(WORD_BYTES).split()
        hits = self.keywords.intersection(words)
        if not hits:
            return len(words), []
        line = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        found = []
        for i in sorted(set().union(*map(self.by_keyword.__getitem__, hits))):
            rule, pattern = self.rules[i]
            if ends := [m.span() for m in pattern.finditer(line)]:
                places = np.searchsorted(spaces, np.array(ends) - [1, 0]).tolist()
                found += [(first, end, rule) for first, end in places]
        found.sort(key=lambda d: (d[0], d[1]))
        return len(words), [(rule.label, first, end - first, rule.score, rule.general, hidden)
                            for (first, end, rule), hidden in zip(found, suppress(found), strict=True)]


@lru_cache(maxsize=1)
def scanner() -> Scanner:
    """One scanner for each worker process."""
    return Scanner(all_rules())


def add_licenses(docs: DataFrame, text: str = "text", out: str = "licenses") -> DataFrame:
    """Add ``out`` with n_words and ``found``: label, first word, number of words, score, general, suppressed.

    All other columns stay. Whole texts are scanned; a null text has no words.
    """
    names = [field.name for field in DETECTION]

    def scan(texts: pa.Array) -> pa.Array:
        results = [scanner()(t) for t in texts.to_pylist()]
        found = [[dict(zip(names, d, strict=True)) for d in own] for _, own in results]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in results], pa.int64()), pa.array(found, pa.list_(DETECTION))],
                                          ["n_words", "found"])

    return add_from_text(docs, text, out, SCAN, scan)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, and where the general license names stand."""
    found = F.col("licenses")["found"]
    general = F.filter(found, lambda d: d["general"])
    starts = F.transform(general, lambda d: d["first"])

    def labels(detections):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    kept = F.filter(found, lambda d: ~d["suppressed"])
    return add_licenses(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id", F.col("licenses")["n_words"].alias("n_words"), F.size(general).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(general).alias("base_labels"),
        labels(kept).alias("labels"), F.coalesce(F.array_max(F.transform(kept, lambda d: d["score"])), F.lit(0.0)).alias("score"))
