"""Naive Bayes jobs: categorical weather records and count vectors."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.columns import unit_hash
from tabmine.operators import bayes, sparse_bayes
from tabmine.operators.metrics import classification_summary, prediction_preview
from tabmine.session import run_dir
from tabmine.sources import tables
from tabmine.sources.lines import categorical_lines


ATTRS = bayes.WEATHER_ATTRIBUTES
WIDTH = 24  # word counts per vector


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    # Rows repeated under one obs_id are identical copies.
    return tables.weather_obs(spark, folder).dropDuplicates(["obs_id"])


def _training(spark: SparkSession, folder: str) -> DataFrame:
    return _weather(spark, folder).filter(F.col("play").isNotNull())


def weather_bayes_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training records per class and per (attribute, value, class)."""
    return bayes.categorical_counts(_training(spark, folder), "obs_id", "play", ATTRS)


def weather_bayes_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: count, build the probability table, store it, reload it."""
    out = run_dir(spark, "weather_bayes_build")
    counts = bayes.categorical_counts(_training(spark, folder), "obs_id", "play", ATTRS)
    bayes.probability_table(counts).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def weather_bayes_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: store the table, reload it, classify unlabelled records, write them."""
    out = run_dir(spark, "weather_bayes_classify")
    counts = bayes.categorical_counts(_training(spark, folder), "obs_id", "play", ATTRS)
    bayes.probability_table(counts).write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    todo = _weather(spark, folder).filter(F.col("play").isNull())
    bayes.categorical_classify(todo, table, "obs_id", ATTRS).write.parquet(f"{out}/classified")
    return spark.read.parquet(f"{out}/classified")


def read_categorical_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed weather records from comma-separated lines, class last; the rest is quarantined."""
    out = run_dir(spark, "read_categorical_lines")
    parsed = categorical_lines(tables.raw_lines(spark, folder, "landing/weather/")).persist()
    parsed.filter(~F.col("valid")).select("path", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    parsed.filter("valid").drop("valid", "line").write.parquet(f"{out}/records")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/records")


def count_vector_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count vectors a Bayes model must refuse, with the first failing check."""
    v = tables.count_vectors(spark, folder).dropDuplicates(["vec_id"])
    return (v.select("vec_id", bayes.vector_problems(v, WIDTH).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return bayes.valid_vectors(tables.count_vectors(spark, folder), "vec_id", WIDTH)


def class_feature_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and per-feature count sums for each class of valid count vectors."""
    return bayes.class_feature_sums(_valid(spark, folder), WIDTH)


def nb_multinomial_model(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial naive Bayes model (smoothing 1) as one row per (label, feature)."""
    return bayes.fit_vector_model(bayes.class_feature_sums(_valid(spark, folder), WIDTH),
                                  WIDTH, "multinomial")


def bernoulli_input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The stored count vectors that a Bernoulli model refuses because an entry is neither 0 nor 1.

    Only input without such vectors is fitted, and the model stored.
    """
    vectors = tables.count_vectors(spark, folder)
    refused = tables.stored(bayes.refused_vectors(vectors, "vec_id"), "bernoulli_input_validation")
    if refused.isEmpty():
        tables.stored(bernoulli_model(bayes.valid_vectors(vectors, "vec_id", WIDTH)), "bernoulli_model")
    return refused


def bernoulli_model(vectors: DataFrame) -> DataFrame:
    """Bernoulli naive Bayes model (smoothing 1) of vectors of bits; any other entry fails the job."""
    return bayes.fit_vector_model(bayes.class_feature_sums(bayes.only_bits(vectors), WIDTH), WIDTH, "bernoulli")


def nb_bernoulli_model(spark: SparkSession, folder: str) -> DataFrame:
    """Bernoulli naive Bayes model (smoothing 1) on presence bits, one row per (label, feature)."""
    return bernoulli_model(bayes.presence_bits(_valid(spark, folder)))


def nb_vector_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid count vector classified by the multinomial model fitted on all of them."""
    valid = _valid(spark, folder).persist()
    model = bayes.model_arrays(
        bayes.fit_vector_model(bayes.class_feature_sums(valid, WIDTH), WIDTH, "multinomial"))
    return bayes.vector_predict(valid, model).select("vec_id", "label", "prediction", "score")


def _train_evaluate(spark: SparkSession, folder: str, model_type: str) -> DataFrame:
    out = run_dir(spark, f"{model_type}_bayes_train_evaluate")
    valid = _valid(spark, folder)
    if model_type == "bernoulli":
        valid = bayes.only_bits(bayes.presence_bits(valid))
    valid = valid.withColumn("train", unit_hash("vec_id", 11) < 0.6).persist()
    train, test = valid.filter("train"), valid.filter(~F.col("train"))
    fitted = bayes.fit_vector_model(bayes.class_feature_sums(train, WIDTH), WIDTH, model_type)
    fitted.write.parquet(f"{out}/model")
    model = bayes.model_arrays(spark.read.parquet(f"{out}/model"))
    scored = bayes.vector_predict(test, model, model_type=model_type).persist()
    prediction_preview(scored.select("vec_id", "label", "prediction"), ["vec_id"]).coalesce(1).write.json(f"{out}/preview")
    summary = classification_summary(scored, "prediction", "label")
    n_train = train.count()
    result = summary.select(F.lit(n_train).cast("bigint").alias("n_train"),
                            F.col("n").alias("n_test"), "n_correct", "accuracy")
    valid.unpersist()
    return result


def customer_segment_bayes(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: tell customers' market segments from the parts they bought.

    A multinomial model as wide as the catalogue is fitted on 60% of the customers, stored and reloaded,
    and classifies all others, those without a segment included.
    """
    out = run_dir(spark, "customer_segment_bayes")
    orders = tables.read_table(spark, folder, "orders").select("o_orderkey", F.col("o_custkey").alias("id"))
    items = tables.read_table(spark, folder, "lineitem").select("l_orderkey", F.col("l_partkey").alias("feature"))
    bought = tables.stored(items.join(orders, items["l_orderkey"] == orders["o_orderkey"]).filter(
        "id IS NOT NULL AND feature IS NOT NULL").groupBy("id", "feature").agg(F.count("*").alias("x")), "customer_parts")
    customers = tables.read_table(spark, folder, "customer").select(F.col("c_custkey").alias("id"), F.col("c_mktsegment").alias("label"))
    train = F.col("label").isNotNull() & (unit_hash("id", 11) < 0.6)
    sparse_bayes.fit(customers.filter(train), bought).write.parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    return sparse_bayes.classify(customers.filter(~train), bought, model).select(
        F.col("id").alias("c_custkey"), F.col("label").alias("segment"), "prediction")


def count_bayes_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: 60/40 split, multinomial model stored and reloaded, held-out accuracy."""
    return _train_evaluate(spark, folder, "multinomial")


def bernoulli_bayes_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: 60/40 split, Bernoulli model on presence bits, held-out accuracy."""
    return _train_evaluate(spark, folder, "bernoulli")


# Plain-SQL statements of the same results, over tables named as the inputs.

_TRAIN_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather_obs),
t AS (SELECT * FROM w WHERE play IS NOT NULL),
v AS (SELECT obs_id, play, 'outlook' AS attribute, outlook AS value FROM t
      UNION ALL SELECT obs_id, play, 'temperature', temperature FROM t
      UNION ALL SELECT obs_id, play, 'humidity', humidity FROM t
      UNION ALL SELECT obs_id, play, 'wind', wind FROM t),
cls AS (SELECT play AS label, count(*) AS n FROM t GROUP BY 1),
vals AS (SELECT attribute, value, play AS label, count(*) AS n FROM v
         WHERE value IS NOT NULL GROUP BY 1, 2, 3)
"""

WEATHER_BAYES_COUNTS_SQL = _TRAIN_SQL + """
SELECT 'class' AS kind, NULL::VARCHAR AS attribute, NULL::VARCHAR AS value, label, n FROM cls
UNION ALL SELECT 'value', attribute, value, label, n FROM vals
"""

_TABLE_SQL = _TRAIN_SQL + """,
tab AS (SELECT 'prior' AS kind, NULL::VARCHAR AS attribute, NULL::VARCHAR AS value, label,
          n / (SELECT sum(n) FROM cls) AS probability FROM cls
        UNION ALL SELECT 'conditional', v.attribute, v.value, v.label, v.n / c.n
          FROM vals v JOIN cls c ON v.label = c.label)
"""

WEATHER_BAYES_BUILD_SQL = _TABLE_SQL + "SELECT * FROM tab"

WEATHER_BAYES_CLASSIFY_SQL = _TABLE_SQL + """,
q AS (SELECT * FROM w WHERE play IS NULL),
qv AS (SELECT obs_id, 'outlook' AS attribute, outlook AS value FROM q
       UNION ALL SELECT obs_id, 'temperature', temperature FROM q
       UNION ALL SELECT obs_id, 'humidity', humidity FROM q
       UNION ALL SELECT obs_id, 'wind', wind FROM q),
pri AS (SELECT label, probability AS prior FROM tab WHERE kind = 'prior'),
terms AS (SELECT qv.obs_id, pri.label, c.probability AS p FROM qv CROSS JOIN pri
          LEFT JOIN tab c ON c.kind = 'conditional' AND c.attribute = qv.attribute
          AND c.value = qv.value AND c.label = pri.label WHERE qv.value IS NOT NULL),
agg AS (SELECT obs_id, label, max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS missing,
          product(coalesce(p, 1.0)) AS prod FROM terms GROUP BY 1, 2),
sc AS (SELECT q.obs_id, pri.label, CASE WHEN coalesce(a.missing, 0) = 1 THEN 0.0
          ELSE pri.prior * coalesce(a.prod, 1.0) END AS score
       FROM q CROSS JOIN pri LEFT JOIN agg a ON a.obs_id = q.obs_id AND a.label = pri.label)
SELECT obs_id, label, score FROM (SELECT *, row_number() OVER (PARTITION BY obs_id
  ORDER BY score DESC, label) AS r FROM sc) WHERE r = 1
"""

BERNOULLI_INPUT_VALIDATION_SQL = """
SELECT vec_id, len(list_filter(f, lambda x: x)) AS n_refused, CAST(list_position(f, true) - 1 AS INTEGER) AS first_idx
FROM (SELECT DISTINCT ON (vec_id) vec_id, list_transform(counts, lambda x: coalesce(x NOT IN (0, 1), true)) AS f
      FROM count_vectors) WHERE list_contains(f, true)
"""

_VALID_SQL = """
WITH d AS (SELECT DISTINCT ON (vec_id) * FROM count_vectors),
chk AS (SELECT vec_id, label, counts,
  CASE WHEN label IS NULL THEN 'null_label'
       WHEN len(counts) <> 24 THEN 'wrong_width'
       WHEN NOT list_bool_and(list_transform(counts, lambda x: x IS NOT NULL AND isfinite(x)))
         THEN 'not_finite'
       WHEN NOT list_bool_and(list_transform(counts, lambda x: x >= 0))
         THEN 'negative' END AS reason
  FROM d),
valid AS (SELECT vec_id, label, counts FROM chk WHERE reason IS NULL)
"""

COUNT_VECTOR_VALIDATION_SQL = _VALID_SQL + \
    "SELECT vec_id, reason FROM chk WHERE reason IS NOT NULL"

_SUMS_SQL = _VALID_SQL + """,
sums AS (SELECT label, CAST(j - 1 AS INTEGER) AS feature_idx, count(*) AS n_rows,
  sum(counts[j]) AS total FROM valid, range(1, 25) AS r(j) GROUP BY label, j)
"""

CLASS_FEATURE_SUMS_SQL = _SUMS_SQL + "SELECT * FROM sums"

NB_MULTINOMIAL_MODEL_SQL = _SUMS_SQL + """
SELECT label, feature_idx,
  ln(n_rows + 1) - ln((SELECT count(*) FROM valid) + (SELECT count(DISTINCT label) FROM valid))
    AS log_prior,
  ln(total + 1) - ln(sum(total) OVER (PARTITION BY label) + 24) AS log_theta
FROM sums
"""

NB_BERNOULLI_MODEL_SQL = _VALID_SQL.replace(
    "valid AS (SELECT vec_id, label, counts FROM chk WHERE reason IS NULL)",
    "valid AS (SELECT vec_id, label, list_transform(counts, lambda x: CASE WHEN x > 0 THEN 1.0 "
    "ELSE 0.0 END) AS counts FROM chk WHERE reason IS NULL)") + """,
sums AS (SELECT label, CAST(j - 1 AS INTEGER) AS feature_idx, count(*) AS n_rows,
  sum(counts[j]) AS total FROM valid, range(1, 25) AS r(j) GROUP BY label, j)
SELECT label, feature_idx,
  ln(n_rows + 1) - ln((SELECT count(*) FROM valid) + (SELECT count(DISTINCT label) FROM valid))
    AS log_prior,
  ln(total + 1) - ln(n_rows + 2) AS log_theta
FROM sums
"""

NB_VECTOR_CLASSIFY_SQL = _SUMS_SQL + """,
model AS (SELECT label, feature_idx,
  ln(n_rows + 1) - ln((SELECT count(*) FROM valid) + (SELECT count(DISTINCT label) FROM valid))
    AS log_prior,
  ln(total + 1) - ln(sum(total) OVER (PARTITION BY label) + 24) AS log_theta FROM sums),
sc AS (SELECT v.vec_id, v.label AS true_label, m.label, min(m.log_prior)
  + sum(v.counts[m.feature_idx + 1] * m.log_theta) AS score
  FROM valid v CROSS JOIN model m GROUP BY 1, 2, 3)
SELECT vec_id, true_label AS label, label AS prediction, score FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, label) AS r FROM sc)
WHERE r = 1
"""

CUSTOMER_SEGMENT_BAYES_SQL = """
WITH x AS (SELECT o_custkey AS c, l_partkey AS p, count(*) AS x FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY ALL),
split AS (SELECT c_custkey AS c, c_mktsegment AS label, c_mktsegment IS NOT NULL AND
  ('0x' || substr(md5('11:' || c_custkey), 1, 8))::BIGINT / 4294967296 < 0.6 AS train FROM customer),
classes AS (SELECT label, count(*) AS n FROM split WHERE train GROUP BY label),
sums AS (SELECT label, p, sum(x) AS s FROM x JOIN split USING (c) WHERE train GROUP BY label, p),
parts AS (SELECT DISTINCT p FROM sums),
model AS (SELECT label, p, ln(coalesce(s, 0) + 1)
    - ln(sum(coalesce(s, 0)) OVER (PARTITION BY label) + (SELECT count(*) FROM parts)) AS theta
  FROM classes CROSS JOIN parts LEFT JOIN sums USING (label, p)),
terms AS (SELECT c, model.label, sum(x * theta) AS s FROM x JOIN split USING (c) JOIN model USING (p) WHERE NOT train GROUP BY ALL),
scores AS (SELECT split.c, split.label AS segment, classes.label, round(ln(classes.n + 1)
    - ln((SELECT sum(n) + count(*) FROM classes)) + coalesce(s, 0), 9) AS score
  FROM split CROSS JOIN classes LEFT JOIN terms ON terms.c = split.c AND terms.label = classes.label WHERE NOT train)
SELECT c AS c_custkey, split.label AS segment, prediction FROM split LEFT JOIN (SELECT c, label AS prediction FROM scores
  QUALIFY row_number() OVER (PARTITION BY c ORDER BY score DESC, label) = 1) USING (c) WHERE NOT train
"""
