"""Merkle trees against a plain recursive tree over the same rows."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmine.llm.merkle import FIELDS, address, document_proofs, manifest
from tabmine.sources.tables import read_table


def h(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return h(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the (side, sibling) pairs on its way up (side '' without one)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            other = place ^ 1
            paths[leaf].append(("LR"[place % 2 == 0], nodes[other]) if other < len(nodes) else ("", ""))
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], paths


def expected(rows, changed=lambda row: False):
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) of every row."""
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r)))
              for lang in langs]
    trees = [tree([leaf_of(r) for r in g]) for g in groups]
    root, tops = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            claim = dict(row.asDict(), n_chars=row["n_chars"] + 1) if changed(row) and row["n_chars"] is not None else row
            node = leaf_of(claim)
            for side, other in path + top:
                node = h(other, node) if side == "L" else h(node, other)
            out.append((row["doc_id"], leaf_of(row), subroot, root, h(*[o for _, o in path + top]), node, node == root))
    return sorted(out, key=str)


def test_addresses_fill_the_layout():
    for levels in range(1, 10):
        places = [address(levels, d, np.arange(1 << d)) for d in range(levels)]
        assert sorted(np.concatenate(places).tolist()) == list(range((1 << levels) - 1))
    # Four levels: the upper two, then four lower subtrees of two levels.
    assert [address(4, 2, i) for i in range(4)] == [3, 6, 9, 12] and address(4, 3, 5) == 11


def test_whole_table(spark, odd):
    rows = read_table(spark, odd, "documents").collect()
    got = document_proofs(spark, odd)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = sorted((tuple(r) for r in got.collect()), key=str)
    assert found == expected(rows, lambda r: zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0)
    assert 0 < sum(not r[-1] for r in found) < len(found) / 5


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_small_blocks_make_the_same_tree(spark, block_levels):
    # Made-up rows: repeated and null ids, equal rows, empty and null fields, and trees of many sizes.
    rows = [(i // 2 if i % 7 else None, f"t{i % 5}" if i % 3 else None, ["en", "", None, "é", "zz"][min(i % 11, 4)], "s", i % 4)
            for i in range(90)] + [(1, "", "one", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = manifest(docs.withColumn("tree", F.lit("a name used inside")), block_levels=block_levels)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(docs.collect())


def test_one_row_and_none(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    one = manifest(spark.createDataFrame([(1, "a", "en", "s", 1)], schema)).collect()
    assert len(one) == 1 and one[0]["leaf"] == one[0]["subroot"] == one[0]["root"] and one[0]["verified"]
    assert manifest(spark.createDataFrame([], schema)).count() == 0
