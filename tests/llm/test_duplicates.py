"""Copies, near-copies and repeated passages against brute force on small tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabmine.llm import embedding_links, exact_dedup, repeated_passages, simhash
from tabmine.llm.components import components
from tabmine.session import run_dir

DOCS = "doc_id long, text string, lang string, source string, digest string, row int"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: copies, near-copies, shared passages, repeats, nulls and blanks."""
    base, other = words(1, 400), words(2, 300)
    rows = [(1, base), (2, base), (3, base.replace(" ", "\n")), (4, base + " tail"), (5, None), (6, ""), (7, "  \t"),
            (8, other), (9, words(3, 50) + other[200:700] + words(4, 60)), (10, other[200:700]), (8, other),
            (11, "abc " * 200), (None, base), (None, None), (12, words(5, 3000)), (13, "é" * 150 + other[:150])]
    return rows + [(100 + i, base.replace(base.split()[i], "changed", 1)) for i in range(20)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", "clash", 1) for i, t in texts], DOCS)


def reachable(ids, linked):
    """Smallest id of each row's class, by plain search."""
    group = list(range(len(ids)))
    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    best = defaultdict(list)
    for i, g in zip(ids, group):
        best[g].append(i)
    return [min((i for i in best[g] if i is not None), default=None) for g in group]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 91), (91, 90), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**{i: 0 for i in range(61)}, 90: 90, 91: 90}


def test_exact_copies_and_index(spark, docs, texts):
    path = run_dir(spark, "test-index")
    index = exact_dedup.DigestIndex(spark, path, buckets=4)
    got = index.add(docs).collect()
    groups = defaultdict(list)
    for i, t in texts:
        groups["".join((t or "").split(" ")).translate({9: None, 10: None})].append((i, t or ""))
    keep = {hashlib.sha256(k.encode()).hexdigest(): (min(g, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0))[0], len(g))
            for k, g in groups.items()}
    assert len(got) == len(texts)
    assert all((r.keep_id, r.group_size) == keep[r.text_sha256] for r in got)
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(dict.fromkeys(keep, 1))
    reopened = exact_dedup.DigestIndex(spark, path, buckets=4)
    again = reopened.add(docs).collect()
    assert not any(r.kept for r in again) and all(r.keep_id == keep[r.text_sha256][0] for r in again)
    assert reopened.rows().count() == len(keep)


def test_kept_rows_keep_their_columns(spark, docs, texts):
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "test-index"), buckets=4)
    kept = exact_dedup.without_copies(docs, index)
    assert kept.columns == docs.columns
    assert kept.count() == len({"".join((t or "").split()) for _, t in texts})
    assert exact_dedup.without_copies(docs.limit(0), index).count() == 0
    clashing = docs.withColumns({c: F.lit(7) for c in ("row", "text_hash", "picked_id", "picked_hash", "component_id", "print")})
    index = exact_dedup.DigestIndex(spark, run_dir(spark, "test-index"), buckets=4)
    again = exact_dedup.without_copies(clashing, index)
    assert again.columns == clashing.columns and again.filter("row = 7 AND picked_id = 7").count() == kept.count()
    assert simhash.without_near_duplicates(clashing).columns == clashing.columns


def plain_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_classes(docs, texts):
    prints = [plain_simhash(t) for _, t in texts]
    classes = reachable([i for i, _ in texts], lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = Counter((r.doc_id, r["print"] % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter((i, p, c) for (i, _), p, c in zip(texts, prints, classes))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    # Rows with null or repeated ids may belong to several classes, so these are counted by fingerprint.
    by_print = reachable(sorted(set(prints)), lambda a, b: (sorted(set(prints))[a] ^ sorted(set(prints))[b]).bit_count() <= 3)
    assert simhash.without_near_duplicates(docs).count() == len(set(by_print))


@pytest.mark.parametrize("doc_id", [None, 7])
def test_unrelated_texts_with_one_id_all_stay(spark, doc_id):
    unrelated = spark.createDataFrame([(doc_id, words(s, 200)) for s in (21, 22, 23)] * 2, "doc_id long, text string")
    assert {r.text for r in simhash.without_near_duplicates(unrelated).collect()} == {words(s, 200) for s in (21, 22, 23)}


def test_simhash_links_in_tiles(spark):
    """Every pair within three bits is connected, also when key groups are cut into small tiles."""
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for p in list(prints) for _ in range(4)}
    prints = sorted(p - 2 ** 64 if p >> 63 else p for p in prints)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    expected = reachable(prints, lambda a, b: ((prints[a] ^ prints[b]) % 2 ** 64).bit_count() <= 3)
    for tile in (4, 4096):
        got = {r.node: r.component for r in components(simhash.fingerprint_links(frame, tile=tile)).collect()}
        assert [got.get(p, p) for p in prints] == expected


@pytest.mark.parametrize("tile", [16, 8192])
def test_embedding_links(spark, tile):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20, 12))
    rows = [[float(x) for x in b + rng.standard_normal(12) * rng.choice([0.05, 0.2, 0.35])] for b in base for _ in range(4)]
    rows += [rows[0], rows[0], None, [], [0.0] * 12, [float("nan")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, 2.0]]
    ids = list(range(len(rows)))
    good = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]

    def linked(a, b):
        if a not in good or b not in good or len(rows[a]) != len(rows[b]):
            return False
        return np.dot(rows[a], rows[b]) / np.linalg.norm(rows[a]) / np.linalg.norm(rows[b]) >= 0.95

    classes = reachable(ids, linked)
    frame = spark.createDataFrame(list(zip(ids, rows, ids)), "vec_id long, embedding array<double>, links long")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.near_vectors(frame, tile=tile).collect()}
    assert got == {i: (sum(linked(i, j) for j in ids if j != i), classes[i]) for i in ids}


def test_repeated_passages(spark, docs, texts, tmp_path):
    rows = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[a:a + 200] for _, t in rows for a in range(len(t) - 199))
    expected = Counter()
    for i, t in rows:
        gone = bytearray(len(t))
        for a in range(len(t) - 199):
            if seen[t[a:a + 200]] > 1:
                gone[a:a + 200] = b"\1" * 200
        expected[i, len(t), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                 hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()] += 1
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = repeated_passages.document_passages(spark, str(tmp_path)).collect()
    assert Counter(tuple(r) for r in got) == expected


def test_merge_of_runs():
    rng = random.Random(8)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(5)]
    coded = [iter([(repeated_passages.shared_prefix(a, b, 0), b) for a, b in zip([b"", *run], run)]) for run in runs]
    merged = [(runs[r][p], same) for r, p, same in repeated_passages.merge_runs(coded)]
    assert [m[0] for m in merged] == sorted(sum(runs, []))
    assert all(same == repeated_passages.shared_prefix(a, b, 0) for (a, _), (b, same) in zip(merged, merged[1:]))
