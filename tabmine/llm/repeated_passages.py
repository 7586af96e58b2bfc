"""Removes every byte that lies in a passage found elsewhere, by merging sorted suffixes.

A passage is a string of ``LENGTH`` bytes that starts at more than one place in the corpus, in
another document or the same one. Sorting a suffix for every byte would cost hundreds of times
the text. Here every passage has one anchor: the place inside it whose next ``SEED`` bytes have
the smallest hash, the leftmost of equals. Equal passages have equal anchors, so only suffixes at
anchors are sorted, about one in fifty bytes, and of these only those whose seed occurs twice.

Tasks sort their suffixes, drop those whose surroundings are equal to another's in the task
(both are settled at once), front-code the rest (length of the prefix shared with the one
before, and what follows) and exchange these runs by seed. A loser tree merges the runs; it
knows how far each candidate agrees with the last one put out and compares only from there.
The merged order says how far neighbours agree to the right of the anchor, the bytes kept with
them how far to the left; where both add up to a passage, its bytes are marked.

Null texts are empty. Texts shorter than a passage lose nothing. Repeated rows are copies of
each other. Matches never cross documents. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabmine.llm.tables import scratch, stored
from tabmine.sources.tables import read_table

LENGTH, SEED = 200, 100
#: Passages in which one anchor can lie.
REACH = LENGTH - SEED + 1
SEGMENT = 1 << 19
SUFFIXES_PER_TASK = 50_000
BASE = 0x9E3779B97F4A7C15 | 1
RESULT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                     StructField("n_spans", LongType()), StructField("kept_sha256", StringType())])


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value; powers of the base and of its inverse."""
    values = np.random.RandomState(5).randint(0, 2 ** 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    size = SEGMENT + LENGTH + 1
    inverse = pow(BASE, -1, 2 ** 64)
    return values, *(np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64))) for b in (BASE, inverse))


def anchors(text: bytes) -> np.ndarray:
    """Rows (anchor, least, span, seed hash): its passages start ``least`` to ``least + span`` bytes before it."""
    values, power, inverse = _powers()
    found = []
    for at in range(0, max(0, len(text) - LENGTH + 1), SEGMENT):
        part = np.frombuffer(text, np.uint8, min(SEGMENT + LENGTH - 1, len(text) - at), at)
        total = np.concatenate([[np.uint64(0)], np.cumsum(values[part] * power[:len(part)])])
        seed = (total[SEED:] - total[:-SEED]) * inverse[:len(part) - SEED + 1]
        seed ^= seed >> np.uint64(32)
        seed *= np.uint64(0xD6E8FEB86659FD93)
        seed ^= seed >> np.uint64(32)
        # Hash above, place below: the smallest is the leftmost of equal hashes.
        order = (seed & np.uint64(~0xFFFFF & (2 ** 64 - 1))) | np.arange(len(seed), dtype=np.uint64)
        # Minimum of each REACH neighbours, from minima towards both ends of blocks of that size.
        blocks = np.pad(order, (0, -len(order) % REACH), constant_values=np.iinfo(np.uint64).max).reshape(-1, REACH)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(part) - LENGTH + 1
        place = (np.minimum(behind[:n], ahead[REACH - 1:REACH - 1 + n]) & np.uint64(0xFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(first[1:], n) - 1
        found.append(np.column_stack([place[first] + at, place[first] - last, last - first, seed[place[first]].view(np.int64)]))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def _anchored(batches):
    for frame in batches:
        each = [anchors(t.encode("utf-8", "replace")) for t in frame.text]
        rows = np.concatenate(each) if each else np.zeros((0, 4), np.int64)
        yield pd.DataFrame(rows, columns=["anchor", "least", "span", "seed"]).assign(
            text_id=np.repeat(frame.text_id.to_numpy(), [len(e) for e in each]))


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree up to ``known``."""
    size = min(len(a), len(b))
    if a[known:size] == b[known:size]:
        return size
    step = 8
    while a[known:known + step] == b[known:known + step]:
        known, step = known + step, step * 2
    while a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list) -> list[tuple[int, int, int]]:
    """(run, place in it, prefix shared with the one before) of all suffixes in sorted order.

    Each run is an iterator of (prefix shared with its last suffix, suffix). Candidates hold
    their common prefix with the last suffix put out: of two, the longer prefix comes first
    without a comparison, and equals are compared from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    agree, text, place = [0] * size, [None] * size, [-1] * size

    def advance(r: int) -> None:
        agree[r], text[r] = next(runs[r], (0, None)) if r < len(runs) else (0, None)
        place[r] += 1

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser)"""
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if agree[a] != agree[b]:
            return (a, b) if agree[a] > agree[b] else (b, a)
        same = shared_prefix(text[a], text[b], agree[a])
        if text[a][same:same + 1] <= text[b][same:same + 1]:
            agree[b] = same
            return a, b
        agree[a] = same
        return b, a

    for r in range(size):
        advance(r)
    losers, row = [0] * size, list(range(size))
    while len(row) > 1:
        games = [play(row[i], row[i + 1]) for i in range(0, len(row), 2)]
        for i, (_, loser) in enumerate(games):
            losers[len(games) + i] = loser
        row = [winner for winner, _ in games]
    winner, out = row[0], []
    while text[winner] is not None:
        out.append((winner, place[winner], agree[winner]))
        advance(winner)
        node = (size + winner) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return out


def repeated(agree: np.ndarray, left: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Which passages repeat: [i, o] for the passage that starts o bytes before anchor i.

    ``agree`` is the prefix each suffix shares with the one before it, ``left`` the bytes before
    the anchors, nearest first; passages from ``least`` to ``most`` bytes before it belong to an anchor.
    """
    n = len(agree)
    marked, before = np.zeros((n, REACH), bool), np.zeros(n, np.int64)
    for o in range(REACH):
        if o:
            before = np.unique(before << 8 | left[:, o - 1], return_inverse=True)[1]
        own = np.flatnonzero((least <= o) & (o <= most))
        if len(own) > 1:
            both = (np.cumsum(agree < LENGTH - o)[own] * n) + before[own]
            _, at, times = np.unique(both, return_inverse=True, return_counts=True)
            marked[own, o] = times[at] > 1
    return marked


def _spans(text_id, anchor, marked) -> pd.DataFrame:
    """Marked passages as ranges of bytes."""
    edge = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, nearest = np.nonzero(edge == 1)
    _, farthest = np.nonzero(edge == -1)
    return pd.DataFrame({"text_id": text_id[row], "start": anchor[row] - farthest + 1, "end": anchor[row] - nearest + LENGTH})


def _runs(parts: int):
    """Sorted, front-coded runs of the suffixes at anchors, one for each part of the exchange."""
    def run(batches):
        for frame in batches:
            rows = []
            for text_id, text, found in zip(frame.text_id, frame.text, frame.found):
                text = text.encode("utf-8", "replace")
                for a in found:
                    x = a["anchor"]
                    rows.append((a["seed"] % parts, text[x:x + LENGTH], text[max(0, x - REACH + 1):x][::-1].ljust(REACH - 1, b"\0"),
                                 a["span"], a["least"], text_id, x))
            rows.sort()
            by_part, settled, last = {}, set(), None
            for row in rows:
                if last is not None and row[:5] == last[:5]:
                    settled |= {last[3:], row[3:]}
                else:
                    by_part.setdefault(row[0], []).append(row)
                last = row
            for part, own in by_part.items():
                shared = [0] + [shared_prefix(a[1], b[1], 0) for a, b in zip(own, own[1:])]
                yield pd.DataFrame({
                    "part": [part], "shared": [np.array(shared, np.int64)], "sizes": [np.array([len(r[1]) for r in own])],
                    "tails": [b"".join(r[1][s:] for r, s in zip(own, shared))], "left": [b"".join(r[2] for r in own)],
                    "facts": [np.array([r[3:] for r in own], np.int64).ravel()]})
            if settled:
                # Nothing to compare, these passages are known to repeat. They stay apart by task, however common they are.
                yield pd.DataFrame({"part": [-1 - TaskContext.get().partitionId()], "shared": [None], "sizes": [None],
                                    "tails": [None], "left": [None], "facts": [np.array(sorted(settled), np.int64).ravel()]})
    return run


def _decoded(shared: np.ndarray, sizes: np.ndarray, tails: bytes):
    at, last = 0, b""
    for s, n in zip(shared.tolist(), sizes.tolist()):
        last = last[:s] + tails[at:at + n - s]
        at += n - s
        yield s, last


def _merged(frame: pd.DataFrame) -> pd.DataFrame:
    """Repeated passages of one part's runs as ranges of bytes; parts below 0 are settled."""
    if frame["part"].iloc[0] < 0:
        span, least, text_id, anchor = np.concatenate(frame["facts"].tolist()).reshape(-1, 4).T
        return pd.DataFrame({"text_id": text_id, "start": anchor - least - span, "end": anchor - least + LENGTH})
    order = merge_runs([_decoded(*r) for r in zip(frame["shared"], frame["sizes"], frame["tails"])])
    begins = np.cumsum([0, *map(len, frame["sizes"])])
    order = np.array(order, np.int64).reshape(-1, 3)
    at, agree = begins[order[:, 0]] + order[:, 1], order[:, 2]
    near = np.maximum(agree, np.append(agree[1:], 0)) >= SEED
    # A suffix without its seed in common with a neighbour separates those around it.
    agree = np.where(np.diff(np.flatnonzero(near), prepend=-1) > 1, 0, agree[near])
    at = at[near]
    facts = np.concatenate(frame["facts"].tolist()).reshape(-1, 4)[at]
    left = np.frombuffer(b"".join(frame["left"]), np.uint8).reshape(-1, REACH - 1)[at]
    marked = repeated(agree, left, facts[:, 1], facts[:, 0] + facts[:, 1])
    return _spans(facts[:, 2], facts[:, 3], marked)


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_id, start, end): byte ranges of ``texts`` (text_id, text) that hold repeated passages.

    A plan that joins the result to ``texts`` by text_id moves the texts once for both: they are
    joined here by the same column, with all their columns.
    """
    with scratch(texts.select("text_id", "text").mapInPandas(_anchored, "anchor long, least short, span short, seed long, text_id long"), "anchors") as found:
        twice = found.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed")
        kept = found.join(stored(twice, "repeated-seeds"), "seed")
        of_text = stored(kept.groupBy("text_id").agg(F.collect_set(F.struct("anchor", "least", "span", "seed")).alias("found")),
                         "repeated-anchors")
    n = of_text.agg(F.sum(F.size("found"))).first()[0] or 0
    runs = texts.join(of_text, "text_id").mapInPandas(
        _runs(n // SUFFIXES_PER_TASK + 1), "part int, shared array<long>, sizes array<long>, tails binary, left binary, "
        "facts array<long>")
    return runs.groupBy("part").applyInPandas(_merged, "text_id long, start long, end long")


@F.pandas_udf(RESULT)
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """Sizes, number of removed runs and SHA-256 of what stays of each text."""
    out = []
    for text, own in zip(texts, spans):
        text, kept, at, removed, runs = text.encode("utf-8", "replace"), hashlib.sha256(), 0, 0, 0
        stop = -1
        for start, end in sorted((s["start"], s["end"]) for s in own) if own is not None else ():
            runs += start > stop
            kept.update(text[at:start])
            removed += max(0, end - max(start, at))
            at = stop = max(at, end)
        kept.update(text[at:])
        out.append((len(text), removed, runs, kept.hexdigest()))
    return pd.DataFrame(out, columns=[f.name for f in RESULT])


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses and keeps when repeated passages are removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_id", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(docs).groupBy("text_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "text_id", "left").select(
        "doc_id", without_spans("text", "spans").alias("r")).select("doc_id", "r.*")
