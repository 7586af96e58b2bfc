"""Toxicity, language model, subword pieces, source mix, personal data and archives on small tables."""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabmine.llm import mixing, personal_data, pieces, pitman_yor, toxicity, warc

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng, n):
    return " ".join("".join(rng.choices(["ba", "de", "lo", "mi", "nu", "ra"], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the tests: a third of the documents hold one of three invented insults."""
    rng, rows = random.Random(2), []
    for i in range(300):
        text = sentence(rng, rng.randint(5, 60))
        if i % 3 == 0:
            text += " " + " ".join(rng.choices(["grumpf", "snorkel", "blargh"], k=3)) + " " + sentence(rng, 4)
        rows.append((i, text, rng.choice(["en", "de", None]), f"s{i % 4}"))
    return spark.createDataFrame(rows + [(900, None, None, None), (901, "", "en", "s1"), (None, "ba de", "en", "s1"), rows[0]], DOCS)


def test_toxic_documents_and_spans(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") % 2 == 0)
    rows = toxicity.scored(docs, model).join(docs.select("doc_id", "text").distinct(), "doc_id").collect()
    held_out = [r for r in rows if r.doc_id % 2 and r.doc_id < 300]
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in held_out)
    found = {r.text[a:b] for r in held_out for a, b in zip(r.starts, r.ends)}
    assert found == {"grumpf", "snorkel", "blargh"}
    assert all(r.score < 0.7 for r in rows if not r.text)
    assert toxicity.fit(docs, labels.limit(0), F.lit(True)).curve is None


def test_evidence_does_not_depend_on_the_number_of_tasks(spark):
    """Made up for the test: few toxic documents, so most tasks see a common word in clean ones only."""
    texts = [(i, "plain words" + " grumpf" * (i % 20 == 0)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i, _ in texts], "doc_id long, toxic int")
    counted = docs.join(labels, "doc_id").repartition(50, "doc_id").select("text", "toxic").mapInPandas(
        toxicity._spelling_counts, "spelling string, toxic long, clean long")
    counts = {r.spelling: (r.toxic, r.clean) for r in counted.groupBy("spelling").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()}
    assert counts["plain"] == (10, 190) and counts["grumpf"] == (10, 0)


def test_only_toxic_rows_are_rejected(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    kept = toxicity.without_toxic(docs.unionByName(docs), labels)
    clean = docs.filter("doc_id IS NULL OR doc_id >= 300 OR doc_id % 3 > 0")
    assert kept.columns == docs.columns
    assert Counter(kept.collect()) == Counter(clean.collect() * 2)


def test_marginals_equal_plain_forward_backward():
    model = toxicity.ToxicityModel(emit=np.array([-2.0, 1.0, 2.0, 3.0]), move=np.array([[0.5, -0.3], [0.1, 0.7]]))
    levels = [0, 0, 2, 0, 1, 3, 0, 0, 0]
    at = np.flatnonzero(levels)
    weight = Counter()
    for bits in range(2 ** len(levels)):
        label = [0] + [bits >> i & 1 for i in range(len(levels))]
        p = math.exp(sum(model.move[a, b] + b * model.emit[k] for a, b, k in zip(label, label[1:], levels)))
        weight["all"] += p
        for i in at:
            weight[i] += p * label[i + 1]
    got = model.marginals(at, np.array(levels)[at], len(levels))
    assert got == pytest.approx([weight[i] / weight["all"] for i in at])


def test_language_model(docs):
    rows = docs.collect()
    held_out = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    got = {(r.doc_id, r.n_tokens): r for r in pitman_yor.scored_texts(docs, ~held_out).collect()}
    tokens = {(r.doc_id, r.text): [*(r.text or "").lower().split(), None] for r in rows}
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 5 for t in tokens[r.doc_id, r.text])
    n, v = sum(counts.values()), len(counts)
    for (i, _), line in tokens.items():
        row = got[i, len(line)]
        assert (row.n_known, row.train_tokens) == (sum(counts[t] > 0 for t in line), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in line))
        assert row.score < 0
    known = [r for r in got.values() if r.trains and r.n_tokens > 20]
    assert sum(r.score for r in known) > sum(r.base_score for r in known) * 1.1
    assert pitman_yor.scored_texts(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_knows_word_order(spark):
    line = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(line[i % 10:] + line[:i % 10]) for i in range(40)]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100, " ".join(line), False), (101, " ".join(line[::-1]), False)]
    scored = pitman_yor.scored_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn"))
    got = {r.doc_id: r for r in scored.collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 5
    nothing = pitman_yor.scored_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.lit(False)).collect()
    assert len(nothing) == 42 and all(r.n_known == 0 and r.train_tokens == 0 and -1000 < r.score < 0 for r in nothing)


def test_language_model_pairs_equal_a_plain_count():
    words = pitman_yor.Vocabulary({pitman_yor.END: 0, b"a": 1, b"b": 2}, np.array([3.0, 4.0, 2.0]), 12, 5,
                                  pitman_yor.Spelling.uniform(np.ones(256, np.int64)))
    chunks, want = [["a b rare a", "a b", ""], ["other b a rare"]], Counter()
    frames = []
    for number, texts in enumerate(chunks):
        ids = pitman_yor.WordIds(words.ranks)
        rows = [(str(i), i != 1, np.array([ids[w] for w in t.encode().split()], np.int32)) for i, t in enumerate(texts)]
        frames.append(pitman_yor.cut(number, rows, ids, words, 1))
        for i, text in enumerate(texts):
            line = [None, *text.split(), None]
            want.update(dict.fromkeys(zip(line, line[1:]), 0) if i == 1 else zip(line, line[1:]))
    got = pitman_yor.merged([r for f in frames for r in f[f.pair.notna()].itertuples()])
    assert sorted(pitman_yor.unpacked(got["n"], np.int64)) == sorted(want.values())
    assert pitman_yor.unpacked(got["uses"], np.int64).sum() == 5 + 3 + 1 + 5


def test_spelling_probabilities_sum_to_one():
    model = pitman_yor.Spelling.uniform(np.bincount(np.frombuffer(b"banana bandana ", np.uint8), minlength=256))
    cell, _, _ = model.cells([b"banana", b"bandana"])
    cells, count = np.unique(cell, return_counts=True)
    learned = model.learn(cells, count.astype(float))
    assert (10.0 ** learned.log_p.astype(float)).sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert learned.log10_p([b"banana"])[0] > learned.log10_p([b"xqzvwk"])[0]


def test_pieces_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    from sentencepiece import SentencePieceProcessor
    model, vocabulary = SentencePieceProcessor(model_file=path), pieces.Vocabulary.load(path)
    texts = ["The quick brown fox, and 42 others.", "  two  spaces\tand\r\nbreaks ", "▁mark ▁", "汉字 🙂 \x00 é", " ", "x" * 5000, ""]
    plain, ends = pieces.encode(texts[:1], np.zeros(1, int), vocabulary, 0.0)
    assert plain.tolist() == model.encode(texts[0])
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts * 8)] + [(None, None, "")], "doc_id long, text string, ids string")
    rows = pieces.encoded(docs, path, dropout=0.3).collect()
    assert len(rows) == len(texts) * 8 + 1
    for r in rows:
        if r.doc_id is None:
            assert (r.ids, r.n_pieces, r.lossless) == (None, None, None)
        else:
            assert r.lossless and pieces.decode(np.array(r.ids, int), vocabulary) == texts[r.doc_id % len(texts)]
    assert len({tuple(r.ids) for r in rows if r.doc_id is not None and r.doc_id % len(texts) == 0}) > 1


def test_agenda_makes_the_same_pieces(monkeypatch):
    vocabulary = pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    rng = random.Random(6)
    texts = ["".join(rng.choices(["the", "ing", "a", "b", "汉", "é", "ß", "\0", "tion", "xx"], k=rng.randint(1, 60))) for _ in range(200)]
    for dropout in (0.0, 0.1, 0.6):
        found = []
        for longest in (0, 10_000):
            monkeypatch.setattr(pieces, "LONG_WORD", longest)
            found.append([x.tolist() for x in pieces.encode(texts, np.arange(200) % 4, vocabulary, dropout)])
        assert found[0] == found[1]


def test_a_million_characters_without_a_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    vocabulary = pieces.Vocabulary.load(path)
    text = "".join(random.Random(7).choices("etaoinshrdlu", k=1_000_000))
    began = time.monotonic()
    ids, _ = pieces.encode([text], np.zeros(1, int), vocabulary)
    assert pieces.decode(ids, vocabulary) == text and time.monotonic() - began < 60
    from sentencepiece import SentencePieceProcessor
    assert pieces.encode([text[:3000]], np.zeros(1, int), vocabulary, 0.0)[0].tolist() == SentencePieceProcessor(
        model_file=path).encode(text[:3000])


def test_weight_zero_gives_its_share_to_the_others(spark):
    nodes = spark.createDataFrame([("a", 0.0, 100.0), ("b", 1.0, 10.0), ("c", 1.0, 1000.0)], "_domain string, weight double, capacity double")
    got = {r._domain: r.budget for r in mixing.shared_out(nodes.withColumn("total", F.lit(100.0)), []).collect()}
    assert got == pytest.approx({"a": 0, "b": 10, "c": 90})
    # Nothing below "web" can be used, so the other domain gets all, up to what it holds.
    leaves = spark.createDataFrame([("web", "en", "a", 500), ("curated", "en", "b", 50), ("curated", "de", "b", 500)],
                                   "_domain string, _lang string, _source string, tokens long")
    weights = {"web/en": 0.0, "curated/en": 3.0}
    got = {(r._domain, r._lang): r.budget for r in mixing.leaf_budgets(leaves, F.lit(400.0), weights, 1).collect()}
    assert got == pytest.approx({("web", "en"): 0, ("curated", "en"): 50, ("curated", "de"): 350})


def test_budgets_fill_siblings_first(spark):
    leaves = spark.createDataFrame([("web", "en", "a", 100), ("web", "de", "a", 1000), ("curated", "en", "b", 1000)],
                                   "_domain string, _lang string, _source string, tokens long")
    got = {(r._domain, r._lang): r.budget for r in mixing.leaf_budgets(leaves, F.lit(1000.0), {}, 1).collect()}
    assert got == pytest.approx({("web", "en"): 100, ("web", "de"): 400, ("curated", "en"): 500})


def test_mixture(spark, docs):
    size = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    taken = mixing.mixed(docs, share=0.5, weights={}, max_epochs=1)
    assert taken.columns == [*docs.columns, "_domain", "_epoch"]
    total = sum(size[r.doc_id] for r in taken.collect())
    assert total == pytest.approx(sum(len((r.text or "").split()) for r in docs.collect()) / 2, rel=0.15)
    assert mixing.mixed(docs.limit(0)).count() == 0
    clashing = docs.withColumns({c: F.lit(7) for c in ("row", "_id", "_hash", "_lang", "epochs", "last", "_taken", "tokens")})
    again = mixing.mixed(clashing, share=0.5, weights={}, max_epochs=1)
    assert again.filter("row = 7 AND _lang = 7 AND last = 7").count() == taken.count()


def test_personal_data(spark):
    """All values are made up for the test."""
    text = "é Karoline a.b+c@mail.example.org, +49 (0)30 1234567; 10.0.0.255 256.1.1.1; 4539 1488 0343 6467; 1234567890123"
    docs = spark.createDataFrame([(i, text) for i in range(3)] + [(9, None), (10, "")] + [(20 + i, "plain words here") for i in range(20)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in personal_data.personal_spans(docs).collect()}
    found = [(s.kind, text[s.start:s.end]) for s in rows[0]]
    assert [f for f in found if f[0] != "term"] == [
        ("email", "a.b+c@mail.example.org"), ("phone", "+49 (0)30 1234567"), ("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467")]
    assert ("term", "Karoline") in found and rows[9] == [] and rows[10] == [] and rows[20] == []
    clean = docs.join(personal_data.personal_spans(docs), "doc_id").select(
        "doc_id", personal_data.sanitised(F.col("text"), F.col("spans")).alias("t"))
    clean = {r.doc_id: r.t for r in clean.collect()}
    assert "Karoline" not in clean[0] and "[EMAIL], [PHONE]; [IP] 256.1.1.1; [CARD]; 1234567890123" in clean[0]
    assert clean[20] == "plain words here"


def test_revealing_terms_far_from_the_value(spark):
    """The name and the number are made up for the test."""
    far = " plain words here" * 20
    text = f"Karoline{far} +49 30 1234567{far} Karoline, {far}"
    docs = spark.createDataFrame([(i, text) for i in range(3)] + [(20 + i, "plain words here") for i in range(20)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in personal_data.personal_spans(docs).collect()}
    assert [(s.kind, text[s.start:s.end]) for s in rows[0]] == [
        ("term", "Karoline"), ("phone", "+49 30 1234567"), ("term", "Karoline")]
    assert rows[20] == []


def arc(version, fields, extra, records):
    block = f"{version} 0 Test\n{fields}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(block), block)
    for url, body in records:
        out += f"{url} 1.2.3.4 20200102030405 text/html {extra}{len(body)}\n".encode() + body + b"\n"
    return out


def test_archives(spark, tmp_path):
    large, http = b"\xff\r\n\r\nWARC/1.0\r\n" * 100, b"HTTP/1.1 200 OK\r\n\r\n"
    one = arc(1, "URL IP-address Archive-date Content-type Archive-length", "", [("http://a/", http + large), ("http://b/ c", http + b"small")])
    two = arc(2, "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
              "200 - - 0 f ", [("http://c/", http + large), ("http://d/", http + large), ("http://e/", http + b"small"), ("http://f/", b"")])
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(one)
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(two))
    got = {r.url: r for r in warc.convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", F.col("url")).collect()}
    assert {u: r.record_type for u, r in got.items()} == {
        "http://a/": "revisit", "http://b/ c": "response", "http://c/": "revisit", "http://d/": "response", "http://e/": "response", "http://f/": "response"}
    assert got["http://a/"].refers_to == got["http://d/"].record_id
    assert got["http://a/"].digest == got["http://d/"].digest == hashlib.sha1(large).hexdigest()
    assert got["http://d/"].payload_bytes == len(large) and got["http://d/"].archived_at == "2020-01-02T03:04:05Z"
    shares = warc.convert_archives(spark, f"{tmp_path}/arc", f"{tmp_path}/shares", F.col("url"), revisits_at_once=1)
    assert Counter(shares.collect()) == Counter(got.values())
    named = {r.name: (r.payload_bytes, r.original) for r in warc.resolved(shares, F.col("url")).collect()}
    assert named["http://a/"] == (len(large), "http://d/") and named["http://f/"] == (0, None) and len(named) == 6
    (tmp_path / "none").mkdir()
    assert warc.convert_archives(spark, f"{tmp_path}/none", f"{tmp_path}/nothing").count() == 0
    with pytest.raises(ValueError, match="no ARC header"):
        list(warc.arc_records(io.BytesIO(one.replace(b"http://a/ 1.2.3.4", b"http://a/")), "bad"))
