"""Fill-in-the-middle examples against plain string slicing."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from tabmine.llm import fill_in_middle as fim
from tabmine.sources.tables import read_table


def by_hand(doc_id, text):
    """(n, form, prefix, middle, example) by slicing the text."""
    text, n = text or "", len(text or "")
    drawn = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_whole_table(spark, request, table):
    folder = request.getfixturevalue(table)
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    got = fim.document_examples(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        *cuts, example = by_hand(r.doc_id, texts[r.doc_id])
        digests = [sha256(t.encode()).hexdigest() for t in (example, texts[r.doc_id] or "")]
        assert list(r)[1:] == [*cuts, *digests]
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    # Made-up texts: markers, halves of markers at the cuts, several bytes a character, one letter repeated, null ids.
    texts = ["", None, "a", "<P>", "x<S", "S>x<", "<<M>>", "🙂é\u0000" * 40, "z" * 300_000, "é" * 400_000, "﻿\r\n"]
    rows = [(i if i % 9 else None, t, i) for i, t in enumerate(texts * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form int")
    made = fim.with_examples(docs)
    got = made.select("doc_id", "characters", "form", "prefix_chars", "middle_chars", "example",
                      fim.restored(made["example"], made["form"])).collect()
    assert [tuple(r) for r in got] == [(i, *by_hand(i, t), t or "") for i, t, _ in rows]
    assert fim.with_examples(docs.limit(0)).count() == 0


def test_chunks_follow_content():
    data = np.random.default_rng(1).integers(0, 256, 200_000, np.uint8).tobytes()
    pieces = list(fim.chunks(data))
    assert b"".join(pieces) == data and 100 < len(pieces) < 400
    moved = set(fim.chunks(b"some words before" + data[:150_000]))
    assert len(moved & set(pieces)) > 0.9 * len(moved)


def test_markers_across_chunks(monkeypatch):
    text = "ab<P>cd<S" * 3 + "é<M>"
    for stretch in range(1, 12):
        monkeypatch.setattr(fim, "STRETCH", stretch)
        assert fim.Text(text.encode()).marked and not fim.Text(text.replace(">", "").encode()).marked
        whole = fim.Text(text.encode())
        assert [whole.byte_of(i) for i in range(len(text) + 1)] == [len(text[:i].encode()) for i in range(len(text) + 1)]
