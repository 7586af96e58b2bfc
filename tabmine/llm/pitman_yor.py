"""Scores texts with a hierarchical Pitman-Yor language model learned from the whole corpus.

A text is its words in lower case (A-Z) and one end token. Each previous word has a restaurant
whose dishes are the words that follow it; a text begins after an end token. All of them share
one parent restaurant, whose dishes come from a spelling model: restaurants for the letter after
three, two, one and no letters, each sharing the parent with the next shorter context, down to a
uniform choice. The ``COMMON`` most frequent words have a restaurant each after them; rarer ones
share ``SHARED`` more, by their hash.

How customers sit follows from Gibbs sampling. In each sweep every dish gets its number of tables
drawn given its parent's current probabilities, and tables are the parent's customers. The
predictive probabilities of the last sweeps are averaged. Draws are keyed, so a recomputed task
repeats them. Customers of a dish join in growing blocks; the expected number of new tables of a
block is rounded at random.

Texts are read twice: once to count words, once to cut them into (previous word, word, text)
triples. These go to buckets as packed arrays, a rare word's to one bucket, a common word's to
one for each word before it. So a bucket has all that its pairs need but totals of restaurants
and of common words, which have a fixed number. Sweeps read counts only; scores return to the
texts as packed sums. The number of buckets grows with the corpus. A pair of common words puts
one row per occurrence into its bucket.

Letters are the 63 commonest bytes and one class for all others, so the spelling model has at
most 2^24 cells however large the corpus is. It learns from each distinct word once.

Null texts are empty: only their end token counts. Rare words are told apart by 64-bit hash.
Repeated rows and null ids are scored like any other. Without training documents every word has
its spelling probability under a uniform model. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.tables import stored
from tabmine.sources.tables import read_table

END = b"\n"
LETTERS, ORDER = 64, 4
#: Words with a restaurant of their own after them, and restaurants that all others share.
COMMON, SHARED = 49_152, 16_384
ROOMS = COMMON + SHARED
STRENGTH = 1.0
DRAWS = 3
SWEEPS = 6
FLUSH_WORDS = 250_000
#: Tokens and texts cut together, and tokens per bucket.
CHUNK_TOKENS, CHUNK_TEXTS, BUCKET_TOKENS = 4_000_000, 65_536, 4_000_000
MIN_BUCKETS = 24


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _counted(batches):
    """(word, n): how often texts hold each word."""
    counts = Counter()
    for frame in batches:
        for text in frame.text:
            counts.update(words_of(text))
            counts[END] += 1
            if len(counts) > FLUSH_WORDS:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def discount(ones: float, twos: float) -> float:
    """Discount from the numbers of dishes with one and with two customers."""
    return float(np.clip(ones / (ones + 2 * twos), 0.1, 0.95)) if ones else 0.5


def tables(customers: np.ndarray, chance: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """A draw of the number of tables of each dish.

    ``chance`` holds, per dish, (strength + discount * tables of the restaurant) *
    P(dish | parent) and the discount; ``keys`` seed the draws.
    """
    weight, less = chance[:, 0], chance[:, 1]
    seated, number = np.minimum(customers, 1).astype(float), np.minimum(customers, 1).astype(float)
    state = keys.astype(np.uint64)
    while len(open_ := np.flatnonzero(seated < customers)):
        n, t = seated[open_], number[open_]
        block = np.minimum(customers[open_] - n, np.maximum(1, n // 8))
        new = weight[open_] / (n - less[open_] * t + weight[open_])
        state[open_] = state[open_] * np.uint64(6364136223846793005) + np.uint64(1442695040888963407)
        draw = (state[open_] >> np.uint64(11)).astype(float) / 2 ** 53
        number[open_] = np.minimum(t + np.floor(block * new + draw), n + block)
        seated[open_] = n + block
    return number


@dataclass
class Spelling:
    """Letter of each byte, and log10 P(letter | letters before) in rows of one context.

    ``row`` has the row of each context of three letters; one never seen has that of its
    last two letters.
    """
    letter: np.ndarray
    row: np.ndarray
    log_p: np.ndarray

    @classmethod
    def uniform(cls, byte_counts: np.ndarray) -> Spelling:
        letter = np.full(256, LETTERS - 1, np.int64)
        letter[np.argsort(-byte_counts, kind="stable")[:LETTERS - 1]] = np.arange(LETTERS - 1)
        return cls(letter, np.zeros(LETTERS ** (ORDER - 1), np.int32), np.full((1, LETTERS), -np.log10(LETTERS), np.float32))

    def cells(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell of every letter of every word (and its end), its word, and bytes without a letter of their own."""
        gap = b" " * (ORDER - 1)
        line = np.frombuffer(gap + gap.join(words) + b" ", np.uint8)
        letter, cell = self.letter[line], np.zeros(len(line), np.int64)
        for back in range(ORDER):
            cell[ORDER - 1:] += letter[ORDER - 1 - back:len(line) - back] * LETTERS ** back
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = (ORDER - 1) + np.cumsum(sizes + ORDER - 1) - sizes - (ORDER - 1)
        word = np.repeat(np.arange(len(words)), sizes + 1)
        at = np.arange(len(word)) + np.repeat(starts - np.cumsum(sizes + 1) + sizes + 1, sizes + 1)
        return cell[at], word, letter[at] == LETTERS - 1

    def log10_p(self, words: list[bytes]) -> np.ndarray:
        cell, word, other = self.cells(words)
        each = self.log_p[self.row[cell // LETTERS], cell % LETTERS] - other * np.log10(256 - LETTERS + 1)
        return np.bincount(word, each, minlength=len(words))

    def learn(self, cell: np.ndarray, count: np.ndarray, sweeps: int = SWEEPS, draws: int = DRAWS) -> Spelling:
        """Gibbs sweeps over the restaurants of all context lengths; the last ``draws`` are averaged."""
        p = [None] * ORDER
        seen = np.unique(cell // LETTERS)  # the longest contexts; only these need rows of their own
        total = np.zeros((len(seen) + LETTERS ** (ORDER - 2), LETTERS))
        seats = None
        for sweep in range(sweeps):
            levels, codes, customers = [], cell, count.astype(float)
            for depth in range(ORDER - 1, -1, -1):
                room, rooms = codes // LETTERS, LETTERS ** depth
                less = discount((customers == 1).sum(), (customers == 2).sum())
                used = seats[depth] if seats else np.bincount(room, minlength=rooms)
                below = p[depth - 1].ravel()[codes % LETTERS ** depth] if sweep and depth else np.full(len(codes), 1 / LETTERS)
                weight = (STRENGTH + less * used[room]) * below
                drawn = tables(customers, np.column_stack([weight, np.full(len(codes), less)]),
                               codes * 2 * sweeps + sweep + 1)
                levels.insert(0, (codes, customers, drawn, less))
                parent = np.bincount(codes % LETTERS ** depth, drawn, minlength=1) if depth else None
                if depth:
                    codes = np.flatnonzero(parent)
                    customers = parent[codes]
            seats = [np.bincount(c // LETTERS, t, minlength=LETTERS ** d) for d, (c, _, t, _) in enumerate(levels)]
            for depth, (codes, customers, drawn, less) in enumerate(levels):
                guests = np.bincount(codes // LETTERS, customers, minlength=LETTERS ** depth)
                rooms = seen if depth == ORDER - 1 else np.arange(LETTERS ** depth)
                base = p[depth - 1][rooms % LETTERS ** (depth - 1)] if depth else np.full((1, LETTERS), 1 / LETTERS)
                now = base * ((STRENGTH + less * seats[depth][rooms]) / (STRENGTH + guests[rooms]))[:, None]
                now[np.searchsorted(rooms, codes // LETTERS), codes % LETTERS] += (
                    customers - less * drawn) / (STRENGTH + guests[codes // LETTERS])
                p[depth] = now
            if sweep >= sweeps - draws:
                total += np.concatenate([p[-1], p[-2]])
        row = len(seen) + np.arange(LETTERS ** (ORDER - 1)) % LETTERS ** (ORDER - 2)
        row[seen] = np.arange(len(seen))
        return Spelling(self.letter, row.astype(np.int32), np.log10(total / draws).astype(np.float32))


def spelling_of(words: DataFrame) -> Spelling:
    """The spelling model of a table of distinct words."""
    def bytes_seen(batches):
        seen = np.zeros(256, np.int64)
        for frame in batches:
            seen += np.bincount(np.frombuffer(b" ".join([*frame.word, b""]), np.uint8), minlength=256)
        yield pd.DataFrame({"byte": np.arange(256), "n": seen})

    seen = words.select("word").mapInPandas(bytes_seen, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    counts = np.zeros(256, np.int64)
    for row in seen.collect():  # 256 rows
        counts[row["byte"]] = row["n"]
    plain = Spelling.uniform(counts)
    shared = words.sparkSession.sparkContext.broadcast(plain)

    def cells_seen(batches):
        for frame in batches:
            cells, n = np.unique(shared.value.cells(frame.word.tolist())[0], return_counts=True)
            yield pd.DataFrame({"cell": cells, "n": n})

    found = words.select("word").mapInPandas(cells_seen, "cell long, n long").groupBy("cell").agg(
        F.sum("n").alias("n")).toPandas().sort_values("cell")
    return plain.learn(found.cell.to_numpy(np.int64), found.n.to_numpy(float)) if len(found) else plain


def packed(values: np.ndarray) -> bytes:
    """An array's bytes by place value, so that small and sorted numbers compress well."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    places = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(places.T).view(kind).ravel()


class WordIds(dict):
    """Ids of common words; any other word gets the next free one from ``ROOMS`` on."""

    def __init__(self, common: dict[bytes, int]):
        super().__init__(common)
        self.rare = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = ROOMS + len(self.rare)
        self.rare.append(word)
        return number


@dataclass
class Vocabulary:
    """Common words by rank, the end token first, with their counts; size of the training texts; spelling."""
    ranks: dict[bytes, int]
    counts: np.ndarray
    n_tokens: int
    n_types: int
    spelling: Spelling

    @classmethod
    def of(cls, words: DataFrame) -> Vocabulary:
        is_end = F.col("word") == F.lit(END)
        n_tokens, n_types, ends = words.agg(F.sum("n"), F.count("*"), F.sum(F.when(is_end, F.col("n")))).first()
        top = words.filter(~is_end).orderBy(F.desc("n"), "word").limit(COMMON - 1).toPandas()
        names = [END, *map(bytes, top.word)]
        return cls({w: i for i, w in enumerate(names)}, np.array([ends or 0, *top.n], float), n_tokens or 0, n_types,
                   spelling_of(words))

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))


TRIPLES = "bucket int, chunk long, learn int, pair binary, text binary, hash binary, spelled binary"
TEXTS = "doc_id array<string>, trains array<boolean>, n_tokens array<long>, known array<long>, base array<double>"


def cut(chunk: int, texts: list[tuple], ids: WordIds, words: Vocabulary, buckets: int) -> pd.DataFrame:
    """Triples of some texts by bucket, and a row with the texts' own figures.

    A pair is word id * 2^16 + restaurant. ``learn`` texts, numbered first, are learned from.
    """
    texts.sort(key=lambda t: not t[1])
    sizes = np.array([len(t[2]) + 1 for t in texts])
    word = np.concatenate([part for t in texts for part in (t[2], np.zeros(1, np.int32))]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, ids.rare), np.uint64, len(ids.rare))
    spelled = np.round(-100 * words.spelling.log10_p(ids.rare)).astype(np.int32) if ids.rare else np.zeros(0, np.int32)
    rooms = np.concatenate([np.arange(ROOMS), COMMON + (hashes % np.uint64(SHARED)).astype(np.int64)])
    pair = word << 16 | rooms[np.roll(word, 1)]  # the last token is an end, so the first text follows one too
    common = word < ROOMS
    spread = pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    spread[~common] = hashes[word[~common] - ROOMS]
    bucket = ((spread >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket << 40 | pair)
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = []
    for at in np.split(order, starts[1:]):
        own = pair[at]
        rare = own >> 16 >= ROOMS
        used, place = np.unique((own[rare] >> 16) - ROOMS, return_inverse=True)
        own[rare] = (ROOMS + place) << 16 | own[rare] & 0xFFFF
        rows.append((bucket[at[0]], packed(np.diff(own, prepend=0)), packed(text[at].astype(np.uint16)),
                     packed(hashes[used]), packed(spelled[used])))
    counts = words.counts[word[common]]
    figures = pd.DataFrame({
        "bucket": [chunk % buckets], "doc_id": [[t[0] for t in texts]], "trains": [[t[1] for t in texts]], "n_tokens": [sizes],
        "known": [np.bincount(text[common], counts > 0, len(texts)).astype(np.int64)],
        "base": [np.bincount(text[common], words.base(counts), len(texts))]})
    triples = pd.DataFrame(rows, columns=["bucket", "pair", "text", "hash", "spelled"])
    return pd.concat([triples, figures]).assign(chunk=chunk, learn=sum(t[1] for t in texts))


PAIRS = "pair binary, n binary, uses binary, spelled binary, texts binary, text binary"


def merged(parts: list[tuple]) -> dict[str, bytes]:
    """One bucket's triples as distinct pairs with training counts, and the texts that use each."""
    hashes = [unpacked(p.hash, np.uint64) for p in parts]
    _, first, place = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    spelled = np.concatenate([unpacked(p.spelled, np.int32) for p in parts])[first]
    pairs, texts, learned = [], [], []
    for part, own in zip(parts, np.split(place, np.cumsum([len(h) for h in hashes])[:-1])):
        pair, text = np.cumsum(unpacked(part.pair, np.int64)), unpacked(part.text, np.uint16).astype(np.int64)
        rare = pair >> 16 >= ROOMS
        pair[rare] = (ROOMS + own[(pair[rare] >> 16) - ROOMS]) << 16 | pair[rare] & 0xFFFF
        pairs.append(pair)
        texts.append(int(part.chunk) << 16 | text)
        learned.append(text < part.learn)
    pair, at = np.unique(np.concatenate(pairs), return_inverse=True)
    names, text = np.unique(np.concatenate(texts), return_inverse=True)
    return {"pair": packed(np.diff(pair, prepend=0)), "n": packed(np.bincount(at, np.concatenate(learned)).astype(np.int64)),
            "uses": packed(np.bincount(at)), "spelled": packed(spelled), "texts": packed(np.diff(names, prepend=0)),
            "text": packed(text[np.argsort(at, kind="stable")].astype(np.int32))}


def bucketed(docs: DataFrame, trains: Column, words: Vocabulary) -> DataFrame:
    """Rows of ``PAIRS``, one per bucket, and of ``TEXTS``, one per chunk of texts."""
    buckets = max(MIN_BUCKETS, words.n_tokens // BUCKET_TOKENS)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        words, chunk = shared.value, TaskContext.get().partitionId() << 20
        ids, texts, size = WordIds(words.ranks), [], 0
        for frame in batches:
            for doc_id, text, learn in zip(frame.doc_id, frame.text, frame.trains):
                tokens = words_of(text)
                texts.append((doc_id, bool(learn), np.fromiter(map(ids.__getitem__, tokens), np.int32, len(tokens))))
                size += len(tokens) + 1
                if size >= CHUNK_TOKENS or len(texts) == CHUNK_TEXTS:
                    yield cut(chunk, texts, ids, words, buckets)
                    ids, texts, size, chunk = WordIds(words.ranks), [], 0, chunk + 1
        if texts:
            yield cut(chunk, texts, ids, words, buckets)

    def gathered(batches):
        parts = defaultdict(list)
        for frame in batches:
            yield frame[frame.pair.isna()]
            for part in frame[frame.pair.notna()].itertuples():
                parts[part.bucket].append(part)
        for bucket in sorted(parts):
            yield pd.DataFrame([merged(parts.pop(bucket))])

    def in_columns(rows, schema):
        names = [c.split()[0] for c in schema.split(", ")]
        def run(batches):
            for frame in rows(batches):
                frame = frame.reindex(columns=names).astype(object)
                yield frame.where(frame.notna(), None)
        return run

    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", trains.alias("trains"))
    cuts, out = f"{TRIPLES}, {TEXTS}", f"{PAIRS}, chunk long, {TEXTS}"
    table = stored(rows.mapInPandas(in_columns(run, cuts), cuts).repartition(buckets, "bucket").mapInPandas(
        in_columns(gathered, out), out), "word-pairs")
    shared.unpersist()
    return table


@dataclass
class Seating:
    """Totals of one sweep: customers and tables per restaurant, and the parent's probabilities.

    ``less`` and ``less_above`` are the discounts of the restaurants and of their parent, ``served``
    is the parent's strength and customers, ``fresh`` its weight of a new table.
    """
    guests: np.ndarray
    tables: np.ndarray
    common: np.ndarray
    less: float
    less_above: float
    served: float
    fresh: float


def seated(pair: np.ndarray, n: np.ndarray, spelled: np.ndarray, last: Seating | None, sweep: int):
    """Draws one bucket's tables: (tables per pair, parent's probability per pair, customers and tables of rare words).

    Probabilities of rare words that no training text holds leave out their spelling.
    """
    word, room, first = pair >> 16, pair & 0xFFFF, np.searchsorted(pair, ROOMS << 16)
    rare, drawn = word[first:] - ROOMS, np.minimum(n, 1).astype(float)
    above = np.bincount(rare, drawn[first:], len(spelled))
    if last is None:  # one table per dish
        return drawn, None, above, np.minimum(above, 1)
    spelling = np.where(above > 0, 10.0 ** (-spelled / 100), 1.0)
    p = np.concatenate([last.common[word[:first]], np.zeros(len(rare))])
    for _ in range(2):
        own = tables(above, np.column_stack([last.fresh * spelling, np.full(len(above), last.less_above)]),
                     np.arange(len(above)) * SWEEPS + sweep)
        p[first:] = ((above - last.less_above * own + last.fresh * spelling) / last.served)[rare]
        weight = (STRENGTH + last.less * last.tables[room]) * p
        drawn = tables(n, np.column_stack([weight, np.full(len(n), last.less)]), pair * SWEEPS + sweep)
        above = np.bincount(rare, drawn[first:], len(spelled))
    return drawn, p, above, own


def sweeps(pairs: DataFrame, words: Vocabulary) -> list[Seating]:
    """Gibbs sweeps over all buckets; the last ``DRAWS`` seatings."""
    context, seatings, last = pairs.sparkSession.sparkContext, [], None
    spelling = np.zeros(COMMON)
    spelling[:len(words.ranks)] = 10 ** words.spelling.log10_p(list(words.ranks))
    for sweep in range(SWEEPS):
        shared = context.broadcast(last)

        def run(batches):
            total = np.zeros(2 * ROOMS + COMMON + 6)
            for frame in batches:
                for row in frame.itertuples():
                    pair, n = np.cumsum(unpacked(row.pair, np.int64)), unpacked(row.n, np.int64)
                    drawn, _, above, own = seated(pair, n, unpacked(row.spelled, np.int32), shared.value, sweep)
                    common = pair < ROOMS << 16
                    total += np.concatenate([
                        np.bincount(pair & 0xFFFF, n, ROOMS), np.bincount(pair & 0xFFFF, drawn, ROOMS),
                        np.bincount(pair[common] >> 16, drawn[common], COMMON),
                        [above.sum(), own.sum(), (n == 1).sum(), (n == 2).sum(), (above == 1).sum(), (above == 2).sum()]])
            yield pd.DataFrame({"total": [packed(total)]})

        def added(batches):
            total = sum(unpacked(t, np.float64) for frame in batches for t in frame.total)
            if np.ndim(total):
                yield pd.DataFrame({"total": [packed(total)]})

        totals = pairs.select("pair", "n", "spelled").mapInPandas(run, "total binary").repartition(8).mapInPandas(
            added, "total binary").collect()  # 8 rows of fixed size
        shared.unpersist()
        total = sum((unpacked(bytes(r.total), np.float64) for r in totals), np.zeros(2 * ROOMS + COMMON + 6))
        guests, taken, above, (rare, rare_own, *few) = np.split(total, [ROOMS, 2 * ROOMS, 2 * ROOMS + COMMON])
        less_above = discount(few[2] + (above == 1).sum(), few[3] + (above == 2).sum())
        own = np.minimum(above, 1) if last is None else tables(
            above, np.column_stack([last.fresh * spelling, np.full(COMMON, less_above)]), np.arange(COMMON) * SWEEPS + sweep)
        fresh, served = STRENGTH + less_above * (own.sum() + rare_own), STRENGTH + above.sum() + rare
        last = Seating(guests, taken, (above - less_above * own + fresh * spelling) / served, discount(*few[:2]),
                       less_above, served, fresh)
        seatings = [*seatings, last][-DRAWS:]
    return seatings


def pair_scores(pair: np.ndarray, n: np.ndarray, spelled: np.ndarray, seatings: list[Seating]) -> np.ndarray:
    """log10 P(word | previous word) of every pair of a bucket, averaged over the seatings."""
    room, first = pair & 0xFFFF, np.searchsorted(pair, ROOMS << 16)
    total = np.zeros(len(pair))
    for sweep, last in enumerate(seatings):
        drawn, p, above, _ = seated(pair, n, spelled, last, sweep)
        total += (n - last.less * drawn + (STRENGTH + last.less * last.tables[room]) * p) / (STRENGTH + last.guests[room])
    score = np.log10(total / len(seatings))
    score[first:] -= np.where(above > 0, 0, spelled / 100)[(pair[first:] >> 16) - ROOMS]
    return score


def scored_texts(docs: DataFrame, trains: Column) -> DataFrame:
    """doc_id, trains, n_tokens, n_known, train_tokens, base_score and score of every row of ``docs``."""
    counts = stored(docs.filter(trains).select("text").mapInPandas(_counted, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    words = Vocabulary.of(counts)
    rows = bucketed(docs, trains, words)
    pairs = rows.filter(F.col("pair").isNotNull())
    shared = docs.sparkSession.sparkContext.broadcast((sweeps(pairs, words), replace(words, ranks={}, spelling=None)))

    def scored(batches):
        seatings, words = shared.value
        for frame in batches:
            for row in frame.itertuples():
                pair, n = np.cumsum(unpacked(row.pair, np.int64)), unpacked(row.n, np.int64)
                spelled, uses = unpacked(row.spelled, np.int32), unpacked(row.uses, np.int64)
                names, text = np.cumsum(unpacked(row.texts, np.int64)), unpacked(row.text, np.int32)
                first = np.searchsorted(pair, ROOMS << 16)
                rare = (pair[first:] >> 16) - ROOMS
                seen = np.bincount(rare, n[first:], len(spelled))[rare]
                score = np.bincount(text, np.repeat(pair_scores(pair, n, spelled, seatings), uses), len(names))
                text = text[uses[:first].sum():]
                known = np.bincount(text, np.repeat(seen > 0, uses[first:]), len(names)).astype(np.int64)
                base = np.bincount(text, np.repeat(words.base(seen), uses[first:]), len(names))
                starts = np.flatnonzero(np.diff(names >> 16, prepend=-1))
                yield pd.DataFrame([
                    (names[at[0]] >> 16, packed((names[at] & 0xFFFF).astype(np.int32)), packed(known[at]), packed(base[at]),
                     packed(score[at].astype(np.float32))) for at in np.split(np.arange(len(names)), starts[1:])],
                    columns=["chunk", "text", "known", "base", "score"])

    def added(texts, sums):
        texts = texts.iloc[0]
        known, base, score = np.array(texts.known), np.array(texts.base), np.zeros(len(texts.known))
        for part in sums.itertuples():
            at = unpacked(part.text, np.int32)
            known[at] += unpacked(part.known, np.int64)
            base[at] += unpacked(part.base, np.float64)
            score[at] += unpacked(part.score, np.float32)
        return pd.DataFrame({"doc_id": texts.doc_id, "trains": texts.trains, "n_tokens": texts.n_tokens,
                             "n_known": known, "base_score": base, "score": score})

    sums = pairs.select(*[c.split()[0] for c in PAIRS.split(", ")]).mapInPandas(
        scored, "chunk long, text binary, known binary, base binary, score binary")
    texts = rows.filter(F.col("n_tokens").isNotNull()).select("chunk", *[c.split()[0] for c in TEXTS.split(", ")])
    return texts.groupBy("chunk").cogroup(sums.groupBy("chunk")).applyInPandas(
        added, "doc_id string, trains boolean, n_tokens long, n_known long, base_score double, score double").select(
        F.col("doc_id").cast("long").alias("doc_id"), "trains", "n_tokens", "n_known",
        F.lit(words.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability; documents in one of seven parts of the ids are held out."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    return scored_texts(read_table(spark, folder, "documents"), part != 2).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
