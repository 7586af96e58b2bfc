"""Turns documents into fill-in-the-middle training examples.

A text is cut at two places into prefix, middle and suffix, and the parts are written in another
order between markers, so that a left-to-right model learns to fill gaps:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is. Some texts stay plain to keep ordinary reading in practice; empty
  ones and those that hold a marker always do.

The cuts are drawn in characters (code points) from a hash of the document's id, and texts are UTF-8,
so characters must be counted. A rolling hash divides the bytes into chunks whose bounds
depend on nearby content only: passages that many documents share fall into equal chunks. Each task
keeps what it found in recent chunks, namely the number of characters, whether a marker is inside, and the
bytes at both ends, where a marker may span two chunks. A chunk is recognised by its whole content. The counts
of a text's chunks then lead to the chunk that holds a cut, and only that one is searched.

A null text is an empty one. Documents with one id are cut by the same draw,
and so are those with a null id.
Nothing is shuffled, every text is used whole, and an empty table gives an empty result. Other columns stay;
those named like the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.sources.tables import read_table

MARKERS = (b"<P>", b"<S>", b"<M>")
#: Of 100 texts, those rearranged, and of these, those in the order ``spm``.
REARRANGED, SUFFIX_FIRST = 90, 20
SEED = 1
#: A chunk ends where this many bits of the rolling hash are zero: every 1,024 bytes on average.
CHUNK_BITS = 10
#: Bytes whose hashes are computed at once. No chunk is longer.
STRETCH = 1 << 18
#: Chunks that a task remembers, and the longest that it does: 64 MB at most.
REMEMBERED, LONGEST = 4096, 1 << 14
#: A random number for every byte value.
GEAR = np.random.default_rng(13).integers(0, 1 << 32, 256, np.uint32)


class Summary(NamedTuple):
    characters: int
    marked: bool
    head: bytes
    tail: bytes


def chunks(data: bytes) -> Iterator[bytes]:
    """Divides ``data`` where a hash of the last 32 bytes ends in zeros."""
    for at in range(0, len(data), STRETCH):
        piece = data[at:at + STRETCH]
        rolling = GEAR[np.frombuffer(piece, np.uint8)]
        for span in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
            rolling[span:] += rolling[:-span] << np.uint32(span)
        start = 0
        # The highest bits depend on all 32 bytes.
        for end in (np.flatnonzero(rolling >> np.uint32(32 - CHUNK_BITS) == 0) + 1).tolist():
            yield piece[start:end]
            start = end
        if start < len(piece):
            yield piece[start:]


def first_bytes(chunk: bytes) -> np.ndarray:
    """Where characters start."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)


@lru_cache(REMEMBERED)
def summary(chunk: bytes) -> Summary:
    return Summary(len(first_bytes(chunk)), any(m in chunk for m in MARKERS), chunk[:2], chunk[-2:])


class Text:
    """A text as chunks, with the characters and bytes before each of them."""

    def __init__(self, data: bytes):
        self.data, self.chunks, self.marked, tail = data, list(chunks(data)), False, b""
        counts = []
        for chunk in self.chunks:
            found = summary(chunk) if len(chunk) <= LONGEST else summary.__wrapped__(chunk)
            counts.append(found.characters)
            self.marked = self.marked or found.marked or any(m in tail + found.head for m in MARKERS)
            tail = (tail + found.tail)[-2:]
        self.characters = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        self.bytes = np.concatenate([[0], np.cumsum([len(c) for c in self.chunks], dtype=np.int64)])

    def __len__(self) -> int:
        return int(self.characters[-1])

    def byte_of(self, character: int) -> int:
        """The byte at which a character starts, or the text's end."""
        if character == len(self):
            return len(self.data)
        at = int(np.searchsorted(self.characters, character, "right")) - 1
        return int(self.bytes[at] + first_bytes(self.chunks[at])[character - self.characters[at]])


def rearranged(text: str | None, first: int, second: int, form: str) -> tuple[int, str, int | None, int | None, str]:
    """Characters, form, characters of prefix and middle, and the example; cuts are drawn numbers of any size."""
    data = (text or "").encode("utf-8", "surrogatepass")
    whole = Text(data)
    n = len(whole)
    if form == "plain" or not n or whole.marked:
        return n, "plain", None, None, text or ""
    start, end = sorted((first % (n + 1), second % (n + 1)))
    left, right = whole.byte_of(start), whole.byte_of(end)
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:left], data[left:right], data[right:]))
    example = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, start, end - start, example


def _examples(texts: pd.Series, first: pd.Series, second: pd.Series, forms: pd.Series) -> pd.DataFrame:
    rows = [rearranged(*row) for row in zip(texts, first, second, forms)]
    found = pd.DataFrame(rows, columns=["characters", "form", "prefix_chars", "middle_chars", "example"])
    return found.astype({"characters": "int64", "prefix_chars": "Int64", "middle_chars": "Int64"})


def with_examples(docs: DataFrame, seed: int = SEED, rearranged_percent: int = REARRANGED,
                  suffix_first_percent: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with the training ``example``, its ``form``, and the ``characters`` of text, prefix and middle."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    first, second, third, fourth = (F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    form = F.when(third % 100 >= rearranged_percent, "plain").when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm")
    examples = F.pandas_udf(_examples, "characters long, form string, prefix_chars long, middle_chars long, example string")
    made = examples("text", first, second, form)
    return docs.withColumns({c: made[c] for c in ("characters", "form", "prefix_chars", "middle_chars", "example")})


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(example, "<[PSM]>")
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(example))


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The cuts of every document, with digests of its example and of the text restored from it."""
    made = with_examples(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("characters").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("example", 256).alias("output_sha256"), F.sha2(restored(F.col("example"), F.col("form")), 256).alias("restored_sha256"))
