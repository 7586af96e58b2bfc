"""Merge-type subword encoding with seeded dropout, and lossless decoding.

Works with the vocabulary of a SentencePiece BPE model with byte fallback. Characters are
merged into pieces, best-ranked candidate first. With dropout, a candidate merge is skipped
for good when a hash keyed by seed, variant, word and the merge's place falls below the
dropout rate. Each document uses one of ``variants`` segmentations, chosen by its id, so a
word is split differently across the corpus, yet a repeated or recomputed task gives the
same pieces. With rate 0 the pieces are those of the model itself.

No piece spans a word boundary, so each distinct word of a batch is segmented once, and texts are
put together from their words. Short words are merged all together in array operations, one merge each
in a round. Longer ones, such as text without spaces, have an agenda of candidate merges, best first,
which takes time in proportion to their length. Both make the same pieces.

Decoding returns the text exactly, whatever the dropout: white space, characters outside
the vocabulary (as bytes) and the model's own space mark included. A null text has null
ids, an empty text has none. Other columns are passed by ``encoded`` and never looked at.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
VARIANTS = 4
SEED = 11
SPACE = "▁"
#: A word with the spaces before it; line breaks and tabs stand alone.
UNIT = re.compile(r" *[^ \n\t\r]+| +|[\n\t\r]")
#: Words with more characters are merged by an agenda.
LONG_WORD = 64
#: Characters of text that are segmented together.
SLICE_CHARS = 2_000_000


@dataclass
class Vocabulary:
    """Pieces of a BPE model, and the merges that lead to them."""
    pieces: list[bytes]          # text of each id; byte pieces hold their byte
    letters: np.ndarray          # id by code point; -1 - code point's slot is bytes
    byte_ids: np.ndarray         # id of each byte value
    pairs: np.ndarray            # left id << 32 | right id, sorted
    merged: np.ndarray           # id of the merged piece, by pair
    rank: np.ndarray             # order in which pieces merge, by id (0 first)

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """(rank, merged piece) by pair."""
        return dict(zip(self.pairs.tolist(), zip(self.rank[self.merged].tolist(), self.merged.tolist())))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = {n: i for i, n in enumerate(names)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        pieces, byte_ids = [], np.zeros(256, np.int32)
        for i, name in enumerate(names):
            if model.is_byte(i):
                byte_ids[int(name[3:5], 16)] = i
                pieces.append(bytes([int(name[3:5], 16)]))
            else:
                pieces.append(name.replace(SPACE, " ").encode() if name in plain else b"")
        letters = np.full(0x110000, -1, np.int32)
        for name, i in plain.items():
            if len(name) == 1:
                letters[ord(name)] = i
        letters[ord(" ")], letters[ord(SPACE)] = letters[ord(SPACE)], -1
        merges = {plain[n[:k]] << 32 | plain[n[k:]]: i for n, i in plain.items() for k in range(1, len(n))
                  if n[:k] in plain and n[k:] in plain}
        pairs = np.array(sorted(merges), np.int64)
        rank = np.zeros(len(names), np.int64)
        rank[np.argsort([-model.get_score(i) for i in range(len(names))], kind="stable")] = np.arange(len(names))
        return cls(pieces, letters, byte_ids, pairs, np.array([merges[p] for p in pairs.tolist()], np.int32), rank)


def _mixed_bits(x: np.ndarray | int) -> np.ndarray | int:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
    return x ^ (x >> 31)


def merged_by_agenda(letters: np.ndarray, key: int, vocabulary: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of one word, given the pieces of its letters, and where they start."""
    n, merges = len(letters), vocabulary.merges
    piece, after, before = letters.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    limit = int(dropout * 2 ** 64)

    def candidate(left: int) -> tuple[int, int, int, int, int] | None:
        """The merge of the pieces at ``left`` and after it: rank, place, end and both pieces."""
        right = after[left] if left >= 0 else n
        if right >= n or piece[left] < 0 or piece[right] < 0:
            return None
        found = merges.get(piece[left] << 32 | piece[right])
        return found and (found[0], left, after[right], piece[left], piece[right])

    def kept(found: tuple | None) -> bool:
        return found is not None and (not limit or _mixed_bits(key ^ _mixed_bits(found[1] << 32 | (found[2] - found[1]))) >= limit)

    agenda = list(filter(kept, map(candidate, range(n - 1))))
    heapify(agenda)
    while agenda:
        _, left, end, *pair = heappop(agenda)
        right = after[left]
        if right >= n or after[right] != end or [piece[left], piece[right]] != pair:
            continue  # one of the two has been merged since
        piece[left], after[left], after[right] = merges[pair[0] << 32 | pair[1]][1], end, n
        piece[right] = -2
        if end < n:
            before[end] = left
        for found in filter(kept, (candidate(before[left]), candidate(left))):
            heappush(agenda, found)
    start = np.flatnonzero(np.array(piece) != -2)
    return np.array(piece, np.int32)[start], start


def segmented(words: list[str], keys: np.ndarray, vocabulary: Vocabulary, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all ``words`` in one array, and where each word's pieces start (and the end)."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    start = np.arange(len(points))
    piece = vocabulary.letters[points]
    done_piece, done_start = [], []
    begins = np.cumsum(sizes) - sizes
    for long in np.flatnonzero(sizes > LONG_WORD).tolist():
        own, places = merged_by_agenda(piece[begins[long]:begins[long] + sizes[long]], int(keys[long]), vocabulary, dropout)
        done_piece.append(own)
        done_start.append(places + begins[long])
    short = (sizes <= LONG_WORD)[word]
    piece, start, word = piece[short], start[short], word[short]
    while len(piece):
        # Candidate merges of neighbours in one word.
        pair = piece[:-1].astype(np.int64) << 32 | piece[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, pair), len(vocabulary.pairs) - 1)
        valid = (vocabulary.pairs[at] == pair) & (word[:-1] == word[1:]) & (piece[:-1] >= 0) & (piece[1:] >= 0)
        here = np.flatnonzero(valid)
        if dropout and len(here):
            # The next piece left may belong to a later word.
            end = np.minimum(np.append(start[1:], len(points))[here + 1], (begins + sizes)[word[here]])
            first = start[here] - begins[word[here]]
            place = (first << 32 | (end - start[here])).astype(np.uint64)
            draw = _mixed_bits(keys[word[here]] ^ _mixed_bits(place))
            here = here[draw >= np.uint64(int(dropout * 2 ** 64))]
        if not len(here):
            break
        new = vocabulary.merged[at[here]]
        # The best-ranked candidate of each word, the leftmost of equals.
        order = vocabulary.rank[new] << 32 | np.arange(len(here))
        firsts = np.flatnonzero(np.append(True, word[here[1:]] != word[here[:-1]]))
        best = np.minimum.reduceat(order, firsts) & 0xFFFFFFFF
        piece = piece.copy()
        piece[here[best]] = new[best]
        keep = np.ones(len(piece), bool)
        keep[here[best] + 1] = False
        # Words without candidates are finished.
        active = np.zeros(len(words), bool)
        active[word[here]] = True
        still = active[word]
        done_piece.append(piece[keep & ~still])
        done_start.append(start[keep & ~still])
        piece, start, word = piece[keep & still], start[keep & still], word[keep & still]
    piece, start = np.concatenate([*done_piece, piece]), np.concatenate([*done_start, start])
    order = np.argsort(start)
    piece, start = piece[order], start[order]
    unknown = np.flatnonzero(piece < 0)
    if len(unknown):
        spelled = [vocabulary.byte_ids[list(chr(p).encode("utf-8", "replace"))] for p in points[start[unknown]]]
        counts = np.ones(len(piece), np.int64)
        counts[unknown] = [len(s) for s in spelled]
        begins = np.cumsum(counts) - counts
        piece, start = np.repeat(piece, counts), np.repeat(start, counts)
        flat = np.concatenate(spelled)
        piece[np.repeat(begins[unknown], counts[unknown]) + np.arange(len(flat)) -
              np.repeat(np.cumsum(counts[unknown]) - counts[unknown], counts[unknown])] = flat
    return piece, np.searchsorted(start, np.concatenate([[0], np.cumsum(sizes)]))


def encode(texts: list[str], variants: np.ndarray, vocabulary: Vocabulary, dropout: float = DROPOUT,
           seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and where each text's ids start (and the end)."""
    numbers: dict[int, dict[str, int]] = {}
    words, which, line, ends = [], [], [], [0]
    for text, variant in zip(texts, variants.tolist()):
        known = numbers.setdefault(variant, {})
        # Like the model, a text starts with a space; decoding takes it away again.
        for unit in UNIT.findall(" " + text) if text else ():
            n = known.get(unit)
            if n is None:
                n = known[unit] = len(words)
                words.append(unit)
                which.append(variant)
            line.append(n)
        ends.append(len(line))
    if not words:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    keys = np.zeros(len(words), np.uint64)
    if dropout:
        keys = np.fromiter((xxhash.xxh3_64_intdigest(w, seed * 1_000_003 + v) for w, v in zip(words, which)),
                           np.uint64, len(words))
    pieces, begins = segmented(words, keys, vocabulary, dropout)
    line = np.array(line)
    counts = np.diff(begins)[line]
    stops = np.cumsum(counts)
    ids = pieces[np.arange(stops[-1]) + np.repeat(begins[line] - stops + counts, counts)]
    return ids, np.concatenate([[0], stops])[ends]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that was encoded."""
    pieces = vocabulary.pieces
    return b"".join([pieces[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def _sliced(texts: list[str | None]):
    """Ranges of texts with a bounded number of characters; a longer text is a range of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > SLICE_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text or "")
    if first < len(texts):
        yield first, len(texts)


def encoded(docs: DataFrame, model_path: str | None = None, dropout: float = DROPOUT, variants: int = VARIANTS,
            seed: int = SEED) -> DataFrame:
    """doc_id, ids, n_pieces and lossless (decoding gives the text back) for every row of ``docs``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(path))  # as large as the model file

    def run(batches):
        vocabulary = shared.value
        for batch in batches:
            for first, last in _sliced(batch.column("text").to_pylist()):
                part = batch.slice(first, last - first)
                texts = part.column("text").to_pylist()
                ids, ends = encode([t or "" for t in texts], part.column("variant").to_numpy(), vocabulary, dropout, seed)
                back = [None if t is None else decode(ids[a:b], vocabulary) == t
                        for t, a, b in zip(texts, ends, ends[1:])]
                missing = np.array([t is None for t in texts] + [False])
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32), mask=missing), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(np.diff(ends), mask=missing[:-1]), pa.array(back, pa.bool_())],
                    ["doc_id", "ids", "n_pieces", "lossless"])

    variant = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(variants))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", variant.alias("variant")).mapInArrow(
        run, "doc_id long, ids array<int>, n_pieces long, lossless boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as subword ids, with the check that they decode to its text."""
    return encoded(read_table(spark, folder, "documents"))
