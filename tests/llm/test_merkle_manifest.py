"""Merkle proofs against a plain recursive tree."""

import zlib
from hashlib import sha256

import pytest

from bolspark.llm import merkle_manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """Root, and for each leaf the (left, right) siblings of every level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(digests[run:i]), "".join(digests[i + 1:run + 3])))
        at = [i // 3 for i in at]
        digests = [h(*digests[i:i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    out = []
    for s, top in zip(sources, tops):
        for row, path in zip(own[s], trees[s][1]):
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            digest = leaf((*row[:4], text))
            for left, right in path + top:
                digest = h(left, digest, right)
            beside = "".join(left + right for left, right in path + top)
            out.append((row[0], leaf(row), trees[s][0], root, h(beside), digest, digest == root))
    return sorted(out)


@pytest.mark.parametrize("height", [2, 5])
def test_equals_plain_tree(spark, tmp_path, height):
    rows = [(i, ["hot", "hot", "é", None, f"s{i % 23}", ""][i % 6], "aa", i, f"text\n{i}") for i in range(400)]
    rows += [(500, "lone", None, None, None), (501, "x", None, 0, ""), (502, "x", "aa", 5, "é " * 40_000 + "\n"),
             (503, "twice", "aa", 1, "a\n"), (503, "twice", "aa", 1, "a\n"), (503, "twice", "aa", 1, "b")]
    spark.createDataFrame([(*r, "own", 1) for r in rows], DOCS + ", leaf string, position int").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = merkle_manifest.manifest_report(spark, str(tmp_path), height).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    assert {r.verified for r in got} == {True, False}


def test_one_and_no_document(spark):
    one = merkle_manifest.dataset_manifest(spark.createDataFrame([(7, None, None, None, None)], DOCS)).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in one] == [(leaf((7, None, None, None, None)),) * 3 + ([],)]
    assert merkle_manifest.dataset_manifest(spark.createDataFrame([], DOCS)).count() == 0


def test_layout_keeps_subtrees_together():
    rows = merkle_manifest.tree_addresses(4)
    assert sorted(a for row in rows for a in row.tolist()) == list(range(40))
    # Cut at half height: each lower subtree takes four consecutive cells.
    for top, below in zip(rows[2].tolist(), rows[3].reshape(-1, 3).tolist()):
        assert below == [top + 1, top + 2, top + 3]
