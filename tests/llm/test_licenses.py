"""License scans on made-up sentences, against a plain search for the phrases."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import licenses
from pitwall.llm.license_rules import FAMILIES, Rule, all_rules, table

PHRASES = {pattern: label for label, _, pattern in table(FAMILIES)}


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", {"apache", "apache-2.0"}),
    ("Released under the MIT License.", {"mit"}),
    ("This work is licensed under the GNU General Public License, version 3.", {"gpl", "gpl-3.0"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc-4.0"}),
    ("Shared under Creative Commons Attribution-ShareAlike 3.0", {"cc-by-sa-3.0"}),
    ("SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
    ("GPLv2 or LGPL-2.1", {"gpl-2.0", "lgpl-2.1"}),
    ("All rights reserved.", {"all-rights-reserved"}),
    ("A driver's license from the general public, made in Apache county", set()),
])
def test_labels_of_single_lines(text, labels):
    _, found = licenses.scanner()(text.encode())
    assert {label for label, *_, hidden in found if not hidden} == labels


@settings(max_examples=400, deadline=None)
@given(st.sampled_from(all_rules()).flatmap(lambda r: st.tuples(st.just(r), st.from_regex(re.compile(r.pattern, re.ASCII), fullmatch=True))))
def test_every_match_of_a_rule_holds_a_keyword(pair):
    rule, match = pair
    assert rule.keywords & set(match.split(" "))


def test_suppression_equals_a_comparison_of_all_pairs():
    rng = random.Random(4)
    for _ in range(300):
        found = []
        for _ in range(rng.randrange(12)):
            first = rng.randrange(10)
            found.append((first, first + rng.randrange(1, 6), Rule("x", frozenset(), "", rng.randrange(3), 1.0, rng.random() < 0.2)))
        rank = {i: r for r, i in enumerate(sorted(range(len(found)), key=lambda i: (-found[i][2].priority, found[i][0] - found[i][1], i)))}
        assert licenses.suppress(found) == [not r.general and any(
            found[j][0] <= a and found[j][1] >= b and rank[j] < rank[i] for j in rank) for i, (a, b, r) in enumerate(found)]


def test_general_names_in_whole_texts(spark, tmp_path):
    rng = random.Random(5)
    pool = "gnu general public license apache cc by mit über x , . \n - é".split(" ")
    texts = [None, "", " \n", "MIT license, mit-LICENSE", "word " * 60000 + "CC BY"] + [
        " ".join(rng.choices([*PHRASES, *pool], k=rng.randrange(40))) for _ in range(150)]
    # The extra column bears the name of the operator's own.
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, n_words string")
    assert docs.columns == licenses.add_licenses(docs).columns[:-1]
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    for i, text in enumerate([*texts, texts[3]]):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        starts = {label: [k for k in range(len(words)) if words[k:k + len(p.split())] == p.split()] for p, label in PHRASES.items()}
        every = sorted(sum(starts.values(), []))
        row = got[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (
            len(words), len(every), every[0] if every else None, every[-1] if every else None)
        base = {label for label, found in starts.items() if found}
        assert row["base_labels"] == ",".join(sorted(base)) and base <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert licenses.document_licenses(spark, str(tmp_path)).count() == 0
