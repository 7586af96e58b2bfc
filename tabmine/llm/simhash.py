"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint has 64 bits; a bit is 1 if it is set in over half the XXH64 hashes (seed
42) of the text's word shingles. Documents are linked when their fingerprints differ in
at most three bits, and a class is everything reachable over links.

Finding the links: of two 32-bit halves, one holds at most one of three differing bits.
Each half is 23 bits and 9 bits. The 23 bits are decoded with the perfect binary Golay
code, in which every word has exactly one codeword within distance 3. A word at distance
3 from its codeword also takes the five codewords at distance 4. Two words that differ in
one bit then always share a codeword, so a half's keys are its codewords with the exact 9
bits (error among the 23) and the exact 23 bits (error among the 9). Fingerprints that
share a key are compared bit by bit.

Only distinct fingerprints are keyed, so thousands of equal texts count once, and large
key groups are cut into tiles. A null or blank text has the fingerprint zero and is linked
like any other. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabmine.llm.components import smallest_reachable, spanning_links
from tabmine.llm.tables import in_tiles, picked_rows, stored, text_key
from tabmine.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Largest number of fingerprints with one key that are compared in one task.
TILE = 4096
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as a signed 64-bit integer."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    line = b" ".join(tokens)
    n = max(1, len(tokens) - words + 1)
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[min(words, len(tokens)) - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array([digest(line[i:j], HASH_SEED) for i, j in
                           zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


@F.pandas_udf(LongType())
def fingerprints(texts: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t, w) for t, w in zip(texts, words)], dtype="int64")


def syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator polynomial."""
    word = word.copy()
    for bit in range(22, 10, -1):
        word ^= np.where(word >> bit & 1, GOLAY << (bit - 11), 0)
    return word


@cache
def nearby_errors() -> np.ndarray:
    """For each of the 2,048 syndromes, the bit errors back to the nearby codewords (-1: none)."""
    table, used = np.full((2048, 6), -1, np.int64), np.zeros(2048, int)
    for weight in range(5):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for s, e in zip(syndrome(errors), errors):
            # The sixth place is full only for words at distance 3 from their codeword.
            if weight < 4 or int(table[s, 0]).bit_count() == 3:
                table[s, used[s]] = e
                used[s] += 1
    return table


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) for every key of every fingerprint."""
    prints, at, keys = prints.view(np.uint64), [], []
    for half in (0, 1):
        word = (prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        low, high = word & 0x7FFFFF, word >> 23
        errors = nearby_errors()[syndrome(low)]
        row, place = np.nonzero(errors >= 0)
        codeword = (low[row] ^ errors[row, place]) >> 11
        at += [row, np.arange(len(word))]
        keys += [(half * 2) << 32 | high[row] << 12 | codeword, (half * 2 + 1) << 32 | low]
    return np.concatenate(at), np.concatenate(keys)


def _keyed(batches):
    for batch in batches:
        prints = batch.column(0).to_numpy()
        at, keys = keys_of(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[at])], ["key", "print"])


def _linked(max_bits: int):
    """Compares rows with equal (key, tile_a, tile_b), which arrive sorted; yields links."""
    def close(key, prints):
        left, found = np.arange(len(prints) - 1), []
        shift = 1
        while len(left):
            left = left[left + shift < len(prints)]
            left = left[(key[left] == key[left + shift]).all(axis=1)]
            near = np.bitwise_count(prints[left] ^ prints[left + shift]) <= max_bits
            found.append(np.stack([prints[left[near]], prints[left[near] + shift]]).view(np.int64))
            if sum(x.shape[1] for x in found) > 1 << 18:
                found = [np.stack(spanning_links(*np.concatenate(found, axis=1)))]
            shift += 1
        return spanning_links(*np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 2

    def run(batches):
        rest = np.zeros((0, 4), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            if not len(rows):
                continue
            cut = np.flatnonzero((rows[:, :3] != rows[-1, :3]).any(axis=1))
            cut = cut[-1] + 1 if len(cut) else 0
            rest, rows = rows[cut:], rows[:cut]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in close(rows[:, :3], rows[:, 3].view(np.uint64))], ["a", "b"])
        if len(rest):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in close(rest[:, :3], rest[:, 3].copy().view(np.uint64))], ["a", "b"])
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``print`` within ``max_bits`` (at most 3)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find up to 3 differing bits")
    keyed = stored(prints.mapInArrow(_keyed, "key long, print long"), "golay-keys")
    tiles = in_tiles(keyed, "key", "print", tile).select(
        "key", F.col("tile_a").cast("long"), F.col("tile_b").cast("long"), "print")
    return (tiles.repartition("key", "tile_a", "tile_b").sortWithinPartitions("key", "tile_a", "tile_b")
            .mapInArrow(_linked(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, print, component_id (smallest doc_id reachable), class and text_hash.

    ``class`` is the smallest fingerprint reachable. Unlike component_id it differs between
    classes whose ids are null or repeated.
    """
    rows = stored(docs.select("doc_id", text_key().alias("text_hash"),
                              fingerprints("text", F.lit(words)).alias("print")), "fingerprints")
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    of_print = stored(smallest_reachable(
        distinct.withColumnRenamed("print", "node"), fingerprint_links(distinct.select("print"), max_bits)),
        "fingerprint-classes").withColumnRenamed("node", "print")
    return rows.join(of_print, "print").select("doc_id", "print", "component_id", "class", "text_hash")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each class, that with the smallest doc_id, with all its columns."""
    rows = stored(near_duplicates(docs, words, max_bits), "near-duplicates")
    best = rows.groupBy("class").agg(F.min(F.struct("doc_id", "text_hash")).alias("k"),
                                     F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("k2"))
    return picked_rows(docs, best.select(F.coalesce("k2", "k").alias("k")).select("k.doc_id", "k.text_hash"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint (16 hexadecimal digits) and its class."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
