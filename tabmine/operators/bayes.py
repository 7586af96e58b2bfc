"""Naive Bayes as tables: counting is an aggregate, scoring is a projection.

Two flavours:

* Categorical records (weather observations): an unsmoothed probability
  table of class priors n(c)/N and conditionals n(a, v, c)/n(c), keyed by
  (attribute, value, label) so equal words in two attributes stay apart. A
  record's score for class c is prior(c) times the product of its values'
  conditionals; a value never seen with c makes the score 0.
* Count vectors: multinomial or Bernoulli models with additive smoothing,
  stored as one row per (label, feature) with log prior and log theta.
  Labels keep their own values.

The fitted models are small (classes x values, or classes x features), so
scoring ships them to the rows: the categorical table by a broadcast join,
the vector model as literal arrays inside one projection with no shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEATHER_ATTRIBUTES = ["outlook", "temperature", "humidity", "wind"]
# Model tables (classes, or attribute values x classes) up to this many rows
# are broadcast to the records; larger ones are joined with a shuffle.
MAX_BROADCAST_MODEL_ROWS = 2_000_000


def _sized_broadcast(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_MODEL_ROWS else df


# Categorical records -------------------------------------------------------

def _unpivot(records: DataFrame, id_col: str, attributes: list[str],
             extra: list[str]) -> DataFrame:
    long = records.unpivot([id_col] + extra, attributes, "attribute", "value")
    return long.filter(F.col("value").isNotNull())


def categorical_counts(train: DataFrame, id_col: str, label: str,
                       attributes: list[str]) -> DataFrame:
    """kind ('class' or 'value'), attribute, value, label, n."""
    classes = train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("class").alias("kind"), F.lit(None).cast("string").alias("attribute"),
        F.lit(None).cast("string").alias("value"), F.col(label).alias("label"), "n")
    values = (_unpivot(train, id_col, attributes, [label])
              .groupBy("attribute", "value", label).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("value").alias("kind"), "attribute", "value",
                      F.col(label).alias("label"), "n"))
    return classes.unionByName(values)


def probability_table(counts: DataFrame) -> DataFrame:
    """kind ('prior' or 'conditional'), attribute, value, label, probability.

    The class totals are one row per class and are broadcast to the value
    counts after their size is checked.
    """
    from pyspark.sql import Window
    classes = counts.filter(F.col("kind") == "class").select("label", F.col("n").alias("n_c"))
    priors = classes.select(
        F.lit("prior").alias("kind"), F.lit(None).cast("string").alias("attribute"),
        F.lit(None).cast("string").alias("value"), "label",
        (F.col("n_c") / F.sum("n_c").over(Window.partitionBy())).alias("probability"))
    conds = (counts.filter(F.col("kind") == "value").join(_sized_broadcast(classes), "label")
             .select(F.lit("conditional").alias("kind"), "attribute", "value", "label",
                     (F.col("n") / F.col("n_c")).alias("probability")))
    return priors.unionByName(conds)


def categorical_classify(records: DataFrame, table: DataFrame, id_col: str,
                         attributes: list[str]) -> DataFrame:
    """``id_col``, label, score: the class with the highest score.

    Ties, all-zero scores included, go to the smallest label. The class list
    and priors are model parameters (one row per class) and travel as
    literals; conditionals are joined on (attribute, value), so each record
    meets only the table rows of its own values. A class scores 0 when fewer
    of its conditionals matched than the record has non-null values.
    """
    priors = sorted((r["label"], r["probability"]) for r in
                    table.filter(F.col("kind") == "prior").select("label", "probability")
                    .collect())
    conds = table.filter(F.col("kind") == "conditional").select(
        "attribute", "value", "label", F.col("probability").alias("p"))
    present = F.size(F.filter(F.array(*[F.col(a) for a in attributes]),
                              lambda v: v.isNotNull()))
    recs = records.select(id_col, present.alias("n_values"))
    values = _unpivot(records.select(id_col, *attributes), id_col, attributes, [])
    matched = (values.join(_sized_broadcast(conds), ["attribute", "value"])
               .groupBy(id_col, "label")
               .agg(F.count(F.lit(1)).alias("k"), F.product("p").alias("prod"))
               .groupBy(id_col)
               .agg(F.map_from_entries(F.collect_list(F.struct(
                   "label", F.struct("k", "prod")))).alias("m")))
    joined = recs.join(matched, id_col, "left")
    scores = []
    for label, prior in priors:
        hit = F.element_at(F.col("m"), F.lit(label))
        full = F.coalesce(hit["k"], F.lit(0)) == F.col("n_values")
        score = F.when(F.col("n_values") == 0, F.lit(float(prior))).when(
            full, F.lit(float(prior)) * hit["prod"]).otherwise(F.lit(0.0))
        scores.append(F.struct((-score).alias("neg"), F.lit(label).alias("label"),
                               score.alias("score")))
    best = F.array_min(F.array(*scores))
    return joined.select(id_col, best["label"].alias("label"), best["score"].alias("score"))


# Count vectors -------------------------------------------------------------

def vector_problems(df: DataFrame, width: int, label: str = "label",
                    vec: str = "counts") -> Column:
    """The first failing check of a count vector, or NULL when it is valid."""
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    non_negative = F.forall(vec, lambda x: x >= 0)
    return (F.when(F.col(label).isNull(), "null_label")
            .when(F.size(vec) != width, "wrong_width")
            .when(~finite, "not_finite")
            .when(~non_negative, "negative"))


def valid_vectors(df: DataFrame, id_col: str, width: int, label: str = "label",
                  vec: str = "counts") -> DataFrame:
    return df.dropDuplicates([id_col]).filter(vector_problems(df, width, label, vec).isNull())


def class_feature_sums(vectors: DataFrame, width: int, label: str = "label",
                       vec: str = "counts") -> DataFrame:
    """label, feature_idx, n_rows, total.

    One aggregate with a sum per feature position (no explode), combined
    map-side, then unpivoted to rows.
    """
    sums = vectors.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(F.col(vec).getItem(j)).alias(f"s{j}") for j in range(width)])
    return sums.select(
        F.col(label).alias("label"), "n_rows",
        F.posexplode(F.array(*[F.col(f"s{j}") for j in range(width)])).alias("feature_idx",
                                                                              "total")
    ).select("label", F.col("feature_idx").cast("int").alias("feature_idx"),
             F.col("n_rows").cast("bigint").alias("n_rows"), "total")


def presence_bits(vectors: DataFrame, vec: str = "counts") -> DataFrame:
    return vectors.withColumn(vec, F.transform(vec, lambda x: F.when(x > 0, 1.0)
                                               .otherwise(0.0)))


def is_bit(x: Column) -> Column:
    """Whether an entry is 0 or 1; null and NaN are neither."""
    return F.coalesce((x == 0) | (x == 1), F.lit(False))


def refused_vectors(vectors: DataFrame, id_col: str, vec: str = "counts") -> DataFrame:
    """Vectors that a Bernoulli model refuses: how many entries are no bits, and the first one's place."""
    flags = F.transform(vec, lambda x: ~is_bit(x))
    return (vectors.dropDuplicates([id_col]).select(id_col, flags.alias("f"))
            .select(id_col, F.size(F.filter("f", lambda f: f)).cast("bigint").alias("n_refused"),
                    (F.array_position("f", True) - 1).cast("int").alias("first_idx"))
            .filter(F.col("n_refused") > 0))


def only_bits(vectors: DataFrame, vec: str = "counts") -> DataFrame:
    """``vectors`` as they are; a job that reads an entry other than 0 or 1 fails."""
    refuse = F.raise_error(F.lit("a Bernoulli model takes only 0 and 1")).cast("double")
    return vectors.withColumn(vec, F.transform(vec, lambda x: F.when(is_bit(x), x).otherwise(refuse)))


def fit_vector_model(sums: DataFrame, width: int, model_type: str = "multinomial",
                     smoothing: float = 1.0) -> DataFrame:
    """label, feature_idx, log_prior, log_theta from ``class_feature_sums``.

    multinomial: theta(c, j) = (S(c, j) + l) / (sum_j S(c, j) + d l)
    bernoulli:   theta(c, j) = (S(c, j) + l) / (n(c) + 2 l), S counting set bits
    prior(c) = (n(c) + l) / (N + K l), for both.
    """
    from pyspark.sql import Window
    lam = float(smoothing)
    per_label = Window.partitionBy("label")
    everything = Window.partitionBy()
    n_c = F.col("n_rows").cast("double")
    # The sums table has one row per (label, feature): small and bounded by
    # the model size, so global windows over it are cheap.
    n_all = F.sum(F.when(F.col("feature_idx") == 0, n_c)).over(everything)
    k = F.sum(F.when(F.col("feature_idx") == 0, F.lit(1.0))).over(everything)
    log_prior = F.log(n_c + lam) - F.log(n_all + k * lam)
    if model_type.lower() == "multinomial":
        denom = F.sum("total").over(per_label) + width * lam
    elif model_type.lower() == "bernoulli":
        denom = n_c + 2 * lam
    else:
        raise ValueError(f"unknown model type {model_type!r}")
    log_theta = F.log(F.col("total") + lam) - F.log(denom)
    return sums.select("label", "feature_idx", log_prior.alias("log_prior"),
                       log_theta.alias("log_theta"))


def model_arrays(model: DataFrame) -> list[tuple[int, float, list[float]]]:
    """Collect a (small) vector model as (label, log_prior, [log_theta ...])."""
    rows = (model.groupBy("label", "log_prior")
            .agg(F.sort_array(F.collect_list(F.struct("feature_idx", "log_theta"))).alias("t"))
            .collect())
    return sorted((r["label"], r["log_prior"], [e["log_theta"] for e in r["t"]]) for r in rows)


def vector_scores(vec: Column, model: list[tuple[int, float, list[float]]],
                  model_type: str = "multinomial") -> Column:
    """Array of struct(score, neg_label, label), one per class of ``model``."""
    out = []
    for label, log_prior, thetas in model:
        theta = F.array(*[F.lit(float(t)) for t in thetas])
        if model_type.lower() == "multinomial":
            terms = F.zip_with(vec, theta, lambda x, t: x * t)
        else:
            log_not = F.array(*[F.lit(math.log1p(-math.exp(t)) if t < 0 else float("-inf"))
                                for t in thetas])
            terms = F.zip_with(vec, F.arrays_zip(theta.alias("t"), log_not.alias("n")),
                               lambda b, tn: b * tn["t"] + (F.lit(1.0) - b) * tn["n"])
        score = F.lit(float(log_prior)) + F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
        out.append(F.struct(score.alias("score"), F.lit(-int(label)).alias("neg_label"),
                            F.lit(int(label)).alias("label")))
    return F.array(*out)


def vector_predict(df: DataFrame, model: list[tuple[int, float, list[float]]],
                   vec: str = "counts", model_type: str = "multinomial") -> DataFrame:
    """Adds prediction (best label, ties to the smallest) and score."""
    best = F.array_max(vector_scores(F.col(vec), model, model_type))
    return df.withColumn("_best", best).withColumn(
        "prediction", F.col("_best.label")).withColumn("score", F.col("_best.score")).drop("_best")
