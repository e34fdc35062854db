"""Manifest proofs against a plain construction of the whole tree."""

import zlib
from hashlib import sha256

import pytest

from pitwall.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of all leaves, and for each its (place among its siblings, siblings) from the bottom up."""
    nodes, paths, below = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in below[own]:
                    paths[leaf].append((own - run[0], [nodes[i] for i in run if i != own]))
        nodes, below = [digest("".join(nodes[i] for i in run)) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0], paths


def leaf(row, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text)))


@pytest.mark.parametrize("height", [2, 8])
def test_proofs_match_the_whole_tree(spark, tmp_path, height):
    # Made-up rows: one source with most rows, some with one, a null source and null values.
    sizes = {"hot": 200, None: 5, "é": 1, "b": 9, "c": 10, "": 27}
    rows, names = [], [s for s, n in sizes.items() for _ in range(n)]
    for i, source in enumerate(names):
        text = [None, "", "a\nb", "line\n" * 30, "x" * 100_000][i % 5]
        rows.append((i * 7 % 1009, source, "en" if i % 3 else None, i, text))
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: tuple(r)[1:] for r in manifest.document_proofs(spark, str(tmp_path), height).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    members = [sorted(r for r in rows if r[1] == s) for s in order]
    trees = [tree([leaf(r, r[4]) for r in own]) for own in members]
    root, tops = tree([t[0] for t in trees])
    expected = {}
    for own, (subroot, paths), top in zip(members, trees, tops, strict=True):
        for row, path in zip(own, paths, strict=True):
            even = zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = leaf(row, row[4].replace("\n", "") if row[4] and even else row[4])
            for place, others in path + top:
                node = digest("".join([*others[:place], node, *others[place:]]))
            proof = digest("".join(x for _, others in path + top for x in others))
            expected[row[0]] = leaf(row, row[4]), subroot, root, proof, node, node == root
    assert got == expected and {v[-1] for v in got.values()} == {True, False}


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, digest("a"), "x")] * 4 + [(None, digest("b"), "y")], "part long, tree string, digest string")
    for table, count in ((rows, 5), (rows.limit(0), 0)):
        out = manifest.add_proofs(table.withColumn("name", manifest.F.lit("all")), "name", ["part"], "tree").collect()
        assert len(out) == count and all(manifest.folded(bytes.fromhex(r["tree"]), r["proof"].asDict()) == r["proof"]["root"] for r in out)
        assert sorted(r["proof"]["place"] for r in out) == list(range(count))
