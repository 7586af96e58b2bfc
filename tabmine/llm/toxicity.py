"""Toxic spans and document scores from a linear-chain conditional random field.

Labels name toxic documents, not words, so tokens are labelled from them: a word whose
spelling (the whole word or its first letters) is found in toxic training documents far
more often than in clean ones is a toxic token where the document is toxic. Each token
falls in a level of evidence, 0 for none; the field has one weight per level and one per
pair of neighbouring labels. Forward-backward gives each token's probability of being part
of a toxic span. The expected number of toxic tokens, alone and per word, goes through a
logistic curve to the document's score.

Tokens without evidence all share one transfer matrix, so a run of them is that matrix to
a power: a text costs one dictionary look-up per word plus two steps per word with
evidence, whatever its length.

The model is fitted on at most ``max_labelled`` labelled documents, picked by a hash of
their id; scoring covers every document. Null and empty texts get the score of a text
without evidence. A document with several labels is toxic if any of them says so; null
labels are ignored. Without both labels among the training rows nothing can be learned,
and every score is 0.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tabmine.llm.tables import stored, text_key
from tabmine.sources.tables import read_table

MAX_LABELLED = 20_000
#: Documents whose words fit the field's weights.
MAX_SEQUENCES = 2_000
REJECT_FROM = 0.7
WORD = re.compile(r"\w+")
#: Lower bounds of the log-odds that make evidence levels 1 to 3.
LEVELS = (2.5, 3.5, 4.5)
PREFIXES = (4, 5)
LEAST_DOCUMENTS = 5
WINDOW = 64
RESULT = StructType([StructField("score", DoubleType()), StructField("starts", ArrayType(LongType())),
                     StructField("ends", ArrayType(LongType()))])


def spellings(word: str) -> set[str]:
    """The keys under which a word's evidence is kept."""
    word = word.lower()
    return {word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)}


class Levels(dict):
    """Evidence level by word, worked out when a word is first seen."""

    def __init__(self, odds: dict[str, float]):
        super().__init__()
        self.odds = odds

    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        best = max((self.odds.get(s, 0.0) for s in spellings(word)), default=0.0)
        level = self[word] = bisect_right(LEVELS, best)
        return level


@dataclass
class ToxicityModel:
    odds: dict[str, float] = field(default_factory=dict)
    #: Weight of label 1 by evidence level.
    emit: np.ndarray = field(default_factory=lambda: np.full(len(LEVELS) + 1, -5.0))
    #: Weight of each (label before, label).
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    #: Intercept and weights of the document's two sums; None if nothing could be learned.
    curve: np.ndarray | None = None

    def marginals(self, at: np.ndarray, levels: np.ndarray, n: int) -> np.ndarray:
        """P(toxic) of the tokens at positions ``at`` of a text with ``n`` tokens."""
        step = np.exp(self.move)
        quiet = step * np.exp([0.0, self.emit[0]])
        values, right = np.linalg.eig(quiet)
        left = np.linalg.inv(right)
        top = values.max()

        def run(length: int) -> np.ndarray:
            return (right * (values / top) ** length) @ left

        gaps = np.diff(np.concatenate([[-1], at, [n]])) - 1
        ahead, state = [], np.array([1.0, 0.0])
        for gap, level in zip(gaps, levels):
            state = (state @ run(gap) @ step) * np.exp([0.0, self.emit[level]])
            state /= state.sum()
            ahead.append(state)
        behind, state = [], run(gaps[-1]) @ np.ones(2)
        for gap, level in zip(gaps[:0:-1], levels[::-1]):
            behind.append(state / state.sum())
            state = run(gaps[len(gaps) - 1 - len(behind)]) @ step @ (np.exp([0.0, self.emit[level]]) * state)
            state /= state.sum()
        both = np.array(ahead) * np.array(behind[::-1])
        return both[:, 1] / both.sum(axis=1)

    def sums(self, words: list[str], levels: Levels) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions with evidence, their marginals, and the two sums of the document."""
        hits = [(i, k) for i, w in enumerate(words) if (k := levels[w])]
        if not hits:
            return np.zeros(0, int), np.zeros(0), np.zeros(2)
        at, level = np.array(hits).T
        toxic = self.marginals(at, level, len(words))
        return at, toxic, np.array([np.log1p(toxic.sum()), np.sqrt(toxic.sum() / len(words))])

    def score(self, sums: np.ndarray) -> float:
        if self.curve is None:
            return 0.0
        return float(1 / (1 + np.exp(-(self.curve[0] + sums @ self.curve[1:]))))


def fit_field(levels: np.ndarray, labels: np.ndarray, times: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights of the field for windows (rows) of tokens that occur ``times`` times."""
    k, n, windows = len(LEVELS) + 1, levels.shape[1], times.sum()
    times = times[:, None].astype(float)
    seen = np.bincount(levels.ravel(), (labels * times).ravel(), minlength=k)
    pairs = np.bincount((labels[:, :-1] * 2 + labels[:, 1:]).ravel(), np.repeat(times, n - 1), minlength=4).reshape(2, 2)
    weights = np.concatenate([np.full(k, -2.0), np.zeros(4)])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        emit, move = weights[:k], np.exp(weights[k:].reshape(2, 2))
        shown = np.stack([np.ones(levels.shape), np.exp(emit)[levels]], axis=2)
        ahead, behind = np.empty_like(shown), np.empty_like(shown)
        ahead[:, 0], behind[:, -1] = shown[:, 0], 1
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for i in range(1, n):
            ahead[:, i] = (ahead[:, i - 1] @ move) * shown[:, i]
            ahead[:, i] /= ahead[:, i].sum(axis=1, keepdims=True)
            behind[:, -1 - i] = (behind[:, -i] * shown[:, -i]) @ move.T
            behind[:, -1 - i] /= behind[:, -1 - i].sum(axis=1, keepdims=True)
        single = ahead * behind
        toxic = single[..., 1] / single.sum(axis=2)
        double = ahead[:, :-1, :, None] * move * (shown * behind)[:, 1:, None, :]
        double /= double.sum(axis=(2, 3), keepdims=True)
        slope = np.concatenate([seen - np.bincount(levels.ravel(), (toxic * times).ravel(), minlength=k),
                                (pairs - np.tensordot(times[:, 0], double.sum(axis=1), 1)).ravel()]) / windows - 1e-3 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights += 0.2 * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-9)
    return weights[:k], weights[k:].reshape(2, 2)


def fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-6] + [0.05] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def _spelling_counts(batches):
    counts = {0: Counter(), 1: Counter()}
    for frame in batches:
        for text, toxic in zip(frame.text, frame.toxic):
            counts[toxic].update(set().union(*map(spellings, set(WORD.findall(text)))))
    keys = list(counts[0] | counts[1])  # other tasks may hold the toxic documents of a spelling
    if keys:
        yield pd.DataFrame({"spelling": keys, "toxic": [counts[1][k] for k in keys], "clean": [counts[0][k] for k in keys]})


def fit(docs: DataFrame, labels: DataFrame, trains: Column, max_labelled: int = MAX_LABELLED,
        max_sequences: int = MAX_SEQUENCES) -> ToxicityModel:
    """Learn from the labelled documents for which ``trains`` (over doc_id) holds.

    At most ``max_labelled`` of them count as evidence for spellings, and the field's weights are
    fitted on at most ``max_sequences`` of those; both samples are picked by a hash of the id.
    """
    spark = docs.sparkSession
    known = (labels.filter(trains & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # At most max_labelled ids and flags.
    rows = stored(docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(known), "doc_id"),
                  "labelled-documents")
    n = dict(rows.groupBy("toxic").count().collect())
    if not (n.get(0) and n.get(1)):
        return ToxicityModel()
    counts = rows.select("text", "toxic").repartition(spark.sparkContext.defaultParallelism).mapInPandas(
        _spelling_counts, "spelling string, toxic long, clean long")
    # A spelling needs several toxic documents of the sample, so the sample bounds their number.
    odds = F.log((F.sum("toxic") + 0.5) / (n[1] + 1)) - F.log((F.sum("clean") + 0.5) / (n[0] + 1))
    kept = counts.groupBy("spelling").agg(F.sum("toxic").alias("n"), odds.alias("odds")).filter(
        (F.col("n") >= LEAST_DOCUMENTS) & (F.col("odds") >= LEVELS[0]))
    model = ToxicityModel({r.spelling: r.odds for r in kept.select("spelling", "odds").collect()})

    def sequences(batches):
        levels = Levels(model.odds)
        for frame in batches:
            found = Counter()
            for text, toxic in zip(frame.text, frame.toxic):
                line = bytes(levels[w] for w in WORD.findall(text))
                # The last window is filled up with words without evidence.
                found.update((toxic, line[i:i + WINDOW].ljust(WINDOW, b"\0")) for i in range(0, len(line), WINDOW))
            yield pd.DataFrame([(*k, n) for k, n in found.items()], columns=["toxic", "levels", "times"])

    # Most windows hold no evidence and are equal: each distinct window counts with its number.
    windows = rows.orderBy(F.xxhash64("doc_id", F.lit(1))).limit(max_sequences).mapInPandas(
        sequences, "toxic int, levels binary, times long").groupBy("toxic", "levels").agg(
            F.sum("times").alias("times")).orderBy("toxic", "levels").toPandas()
    levels = np.frombuffer(b"".join(windows["levels"]), np.uint8).reshape(-1, WINDOW).astype(int)
    toxic = (levels >= 2) * windows.toxic.to_numpy()[:, None]
    if toxic.any():
        model.emit, model.move = fit_field(levels, toxic, windows.times.to_numpy())

    def document_sums(batches):
        levels = Levels(model.odds)
        for frame in batches:
            sums = np.array([model.sums(WORD.findall(t), levels)[2] for t in frame.text]).reshape(-1, 2)
            yield pd.DataFrame({"toxic": frame.toxic, "total": sums[:, 0], "share": sums[:, 1]})

    sums = rows.mapInPandas(document_sums, "toxic int, total double, share double").toPandas()
    model.curve = fit_curve(sums[["total", "share"]].to_numpy(), sums.toxic.to_numpy())
    return model


def _scores(spark: SparkSession, model: ToxicityModel, span_from: float = 0.5) -> Column:
    """Score and code-point offsets of toxic words of the column ``text``."""
    shared = spark.sparkContext.broadcast(model)  # bounded by the labelled sample

    @F.pandas_udf(RESULT)
    def score(batches: pd.Series) -> pd.DataFrame:
        model = shared.value
        levels = model.__dict__.setdefault("levels", Levels(model.odds))
        out = []
        for text in batches:
            at, toxic, sums = model.sums(WORD.findall(text or ""), levels)
            at = set(at[toxic >= span_from].tolist())
            spans = [m.span() for i, m in enumerate(WORD.finditer(text)) if i in at] if at else []
            out.append((model.score(sums), [s for s, _ in spans], [e for _, e in spans]))
        return pd.DataFrame(out, columns=["score", "starts", "ends"])

    return score("text")


def scored(docs: DataFrame, model: ToxicityModel, span_from: float = 0.5) -> DataFrame:
    """doc_id, text_hash, score and the code-point offsets of toxic words, for every row of ``docs``."""
    return docs.select("doc_id", text_key().alias("text_hash"), _scores(docs.sparkSession, model, span_from).alias("r")).select(
        "doc_id", "text_hash", "r.*")


def _part() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3


def without_toxic(docs: DataFrame, labels: DataFrame, reject_from: float = REJECT_FROM) -> DataFrame:
    """Every row that scores below ``reject_from``, repeated ones too, with all its columns."""
    model = fit(docs, labels, _part() != 1)
    return docs.filter(_scores(docs.sparkSession, model)["score"] < reject_from)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; documents in the third part of the ids are held out from training."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs, read_table(spark, folder, "labels"), _part() != 1)
    return scored(docs, model).select(
        "doc_id", (_part() == 1).alias("held_out"), "score",
        (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"), "starts", "ends")
