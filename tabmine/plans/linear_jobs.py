"""Linear-model jobs: car prices, generic labelled vectors and the binary SVM,
plus the preparation steps they share (encoding, parsing, splits, samples)."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.functions.columns import unit_hash
from tabmine.operators import features as fx
from tabmine.operators import linear
from tabmine.operators.metrics import (classification_summary, prediction_preview,
                                      regression_error)
from tabmine.session import run_dir
from tabmine.sources import tables
from tabmine.sources.lines import car_lines, labeled_vector_lines, libsvm_lines


CAR_STEP, CAR_ITERATIONS = 9e-10, 40
VEC_STEP, VEC_ITERATIONS, VEC_WIDTH = 1.0, 100, 6
SVM_FEATURES = 200


# Car prices ----------------------------------------------------------------

def car_fuel_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Adverts with known fuel types as two indicators; the rest quarantined."""
    out = run_dir(spark, "car_fuel_encode")
    enc = fx.encode_fuel(tables.car_listings(spark, folder)).persist()
    enc.filter(~F.col("known_fuel")).select("listing_id", "fuel_type") \
        .write.parquet(f"{out}/quarantine")
    enc.filter("known_fuel").drop("fuel_type", "known_fuel").write.parquet(f"{out}/encoded")
    enc.unpersist()
    return spark.read.parquet(f"{out}/encoded")


def _fit_car_model(spark: SparkSession, folder: str, out: str) -> str:
    cars = tables.car_listings(spark, folder)
    fx.encode_fuel(cars).filter(~F.col("known_fuel")).select("listing_id", "fuel_type") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    train = fx.clean_cars(cars, need_price=True)
    w, _ = linear.least_squares_gd(train, "features", "price", len(fx.CAR_FEATURES),
                                   CAR_ITERATIONS, CAR_STEP)
    linear.weights_table(spark, w, fx.CAR_FEATURES).write.mode("overwrite") \
        .parquet(f"{out}/model")
    return f"{out}/model"


def car_price_model_build(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: encode, fit the no-intercept price model by gradient descent, save it."""
    model_path = _fit_car_model(spark, folder, run_dir(spark, "car_price_model"))
    return spark.read.parquet(model_path)


def car_price_score(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: load the saved model and price the adverts without a price."""
    out = run_dir(spark, "car_price_score")
    w = linear.read_weights(spark.read.parquet(_fit_car_model(spark, folder, out)))
    todo = fx.clean_cars(tables.car_listings(spark, folder)).filter(F.col("price").isNull())
    todo.select("listing_id", linear.dense_margin(F.col("features"), w).alias("prediction")) \
        .write.parquet(f"{out}/priced")
    return spark.read.parquet(f"{out}/priced")


def car_price_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: error of the saved model on its own training adverts."""
    out = run_dir(spark, "car_price_evaluate")
    w = linear.read_weights(spark.read.parquet(_fit_car_model(spark, folder, out)))
    train = fx.clean_cars(tables.car_listings(spark, folder), need_price=True)
    scored = train.select("listing_id", "price",
                          linear.dense_margin(F.col("features"), w).alias("prediction"))
    prediction_preview(scored, ["listing_id"]).coalesce(1).write.json(f"{out}/preview")
    return regression_error(scored, "prediction", "price")


def car_price_minibatch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: a linear price model on scaled features and a constant, trained with mini-batches on 70% of the adverts
    with a price, saved and reloaded; every other clean advert gets its price.

    Features are scaled by their mean and deviation in training, which are stored with the weights, so the
    unit of a feature does not matter.
    """
    out = run_dir(spark, "car_price_minibatch_score")
    cars = tables.stored(fx.clean_cars(tables.car_listings(spark, folder)).select(
        "listing_id", "price", "features", (F.col("price").isNotNull() & (unit_hash("listing_id", 11) < 0.7)).alias("train")), "scaled_cars")
    train = cars.filter("train")
    x = [F.col("features")[i] for i in range(len(fx.CAR_FEATURES))]
    facts = train.agg(*[F.avg(c) for c in x], *[F.stddev_pop(c) for c in x], *[F.min(c) == F.max(c) for c in x]).first()
    n = len(x)
    scales = [(float(facts[i] or 0.0), 0.0 if facts[2 * n + i] in (True, None) else float(facts[n + i])) for i in range(n)]

    def scaled(scales: list[tuple[float, float]]) -> Column:
        return F.array(*[(c - mean) / deviation if deviation else F.lit(0.0) for c, (mean, deviation) in zip(x, scales)], F.lit(1.0))

    w, _ = linear.least_squares_gd(train.withColumn("z", scaled(scales)), "z", "price", n + 1, 100, 1.0, fraction=0.1, key="listing_id")
    rows = [(i, name, float(v), *scale) for i, (name, v, scale) in enumerate(zip([*fx.CAR_FEATURES, "constant"], w, [*scales, (0.0, 1.0)]))]
    spark.createDataFrame(rows, "feature_idx int, feature string, weight double, mean double, deviation double").write.parquet(f"{out}/model")
    model = sorted(spark.read.parquet(f"{out}/model").collect())
    margin = linear.dense_margin(scaled([(r["mean"], r["deviation"]) for r in model[:n]]), [r["weight"] for r in model])
    cars.filter("NOT train").select("listing_id", "price", margin.alias("prediction")).write.parquet(f"{out}/priced")
    return spark.read.parquet(f"{out}/priced")


def read_car_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed car adverts from CSV lines (headers skipped, fuel as two indicators); the rest is
    quarantined."""
    out = run_dir(spark, "read_car_lines")
    parsed = car_lines(tables.raw_lines(spark, folder, "landing/cars/")).persist()
    parsed.filter(~F.col("valid")).select("path", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    parsed.filter("valid").drop("valid", "line").write.parquet(f"{out}/cars")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/cars")


# Labelled vectors ----------------------------------------------------------

def _vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    return labeled_vector_lines(tables.raw_lines(spark, folder, "landing/vectors/"))


def read_labeled_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ``label,f1 f2 ...`` lines with their width; the rest is quarantined."""
    out = run_dir(spark, "read_labeled_vector_lines")
    parsed = _vector_lines(spark, folder).persist()
    parsed.filter(~F.col("valid")).select("path", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    parsed.filter("valid").drop("valid", "line").write.parquet(f"{out}/vectors")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/vectors")


def _vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _vector_lines(spark, folder).filter(F.col("valid") & (F.col("width") == VEC_WIDTH))


def _fit_vectors(spark: SparkSession, folder: str):
    return linear.least_squares_gd(_vector_rows(spark, folder), "features", "label",
                                   VEC_WIDTH, VEC_ITERATIONS, VEC_STEP)


def linreg_gd_weights(spark: SparkSession, folder: str) -> DataFrame:
    """No-intercept least-squares weights by full-batch gradient descent, with the number of
    updates made."""
    w, made = _fit_vectors(spark, folder)
    return linear.weights_table(spark, w).withColumn("iterations", F.lit(made).cast("int"))


def linreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled vector with its fitted linear prediction."""
    w, _ = _fit_vectors(spark, folder)
    return _vector_rows(spark, folder).select(
        "path", "line_no", "label", linear.dense_margin(F.col("features"), w).alias("prediction"))


def vector_linreg_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: fit, save, report the training error."""
    out = run_dir(spark, "vector_linreg_train_evaluate")
    w, _ = _fit_vectors(spark, folder)
    linear.weights_table(spark, w).write.parquet(f"{out}/model")
    w = linear.read_weights(spark.read.parquet(f"{out}/model"))
    scored = _vector_rows(spark, folder).select(
        "path", "line_no", "label", linear.dense_margin(F.col("features"), w).alias("prediction"))
    prediction_preview(scored, ["path", "line_no"]).coalesce(1).write.json(f"{out}/preview")
    return regression_error(scored, "prediction", "label")


# Binary SVM ----------------------------------------------------------------

def _binary_points(spark: SparkSession, folder: str) -> DataFrame:
    pts = tables.sparse_points(spark, folder)
    return fx.zero_based(pts.filter(fx.sparse_valid("binary", SVM_FEATURES, [0.0, 1.0])))


def svm_gd_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVM weights from hinge-loss gradient descent on all valid binary points."""
    w, _ = linear.svm_gd(_binary_points(spark, folder), SVM_FEATURES)
    return linear.weights_table(spark, w)


def _svm_split_weights(spark: SparkSession, folder: str):
    pts = _binary_points(spark, folder)
    return linear.svm_gd(pts.filter(unit_hash("point_id", 11) < 0.6), SVM_FEATURES)[0]


def svm_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Margin and 0/1 prediction of every valid binary point from the SVM fitted on the 60%
    part."""
    w = _svm_split_weights(spark, folder)
    margin = linear.sparse_margin(F.col("indices"), F.col("vals"), w)
    return _binary_points(spark, folder).select(
        "point_id", "label", margin.alias("margin"),
        linear.svm_predict(margin).alias("prediction"))


def svm_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: split, train, save, reload, score the test part with the reloaded copy."""
    out = run_dir(spark, "svm_train_evaluate")
    pts = _binary_points(spark, folder).withColumn(
        "train", unit_hash("point_id", 11) < 0.6).persist()
    train, test = pts.filter("train"), pts.filter(~F.col("train"))
    w, _ = linear.svm_gd(train, SVM_FEATURES)
    linear.weights_table(spark, w).write.parquet(f"{out}/model")
    w = linear.read_weights(spark.read.parquet(f"{out}/model"))
    scored = test.select("point_id", "label", linear.svm_predict(
        linear.sparse_margin(F.col("indices"), F.col("vals"), w)).alias("prediction"))
    prediction_preview(scored, ["point_id"]).coalesce(1).write.json(f"{out}/preview")
    summary = classification_summary(scored)
    n_train = train.count()
    result = summary.select(F.lit(n_train).cast("bigint").alias("n_train"),
                            F.col("n").alias("n_test"), "n_correct", "accuracy")
    return result


def svm_minibatch_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: train on half of the training part and save; go on from the saved weights with
    mini-batches of all of it; accuracy of both models on the test part."""
    out = run_dir(spark, "svm_minibatch_retrain")
    pts = _binary_points(spark, folder).withColumn("u", unit_hash("point_id", 11)).persist()
    train, test = pts.filter("u < 0.6"), pts.filter("u >= 0.6")

    def saved(weights, name: str):
        linear.weights_table(spark, weights).write.parquet(f"{out}/{name}")
        return linear.read_weights(spark.read.parquet(f"{out}/{name}"))

    initial = saved(linear.svm_gd(train.filter("u < 0.3"), SVM_FEATURES)[0], "initial")
    final = saved(linear.svm_gd(train, SVM_FEATURES, initial=initial, fraction=0.1,
                                key="point_id")[0], "retrained")

    def correct(weights) -> Column:
        margin = linear.sparse_margin(F.col("indices"), F.col("vals"), weights)
        return F.count_if(linear.svm_predict(margin) == F.col("label"))

    n_train = train.count()
    result = test.agg(F.count(F.lit(1)).alias("n_test"), correct(initial).alias("n_correct_initial"),
                      correct(final).alias("n_correct"))
    return result.select(F.lit(n_train).cast("bigint").alias("n_train"), "*",
                         F.try_divide(F.col("n_correct").cast("double"), F.col("n_test"))
                         .alias("accuracy"))


def svm_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the SVM margins on the held-out 40%.

    Accuracy depends on the threshold; the area under the ROC curve measures
    how well the margins rank positives above negatives at every threshold.
    Spark ML's evaluator computes it distributed, from every distinct margin.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    pts = _binary_points(spark, folder).withColumn(
        "train", unit_hash("point_id", 11) < 0.6).persist()
    w, _ = linear.svm_gd(pts.filter("train"), SVM_FEATURES)
    test = pts.filter(~F.col("train")).select(
        "label", linear.sparse_margin(F.col("indices"), F.col("vals"), w).alias("margin"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="margin", labelCol="label",
                                        metricName="areaUnderROC", numBins=0).evaluate(test)
    counts = test.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                      F.count_if(F.col("label") == 1.0).cast("bigint").alias("n_positive"))
    return counts.select("n_test", "n_positive", F.lit(float(auc)).alias("auc"))


def binary_label_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Binary points whose label is not 0 or 1, which SVM training must refuse."""
    pts = tables.sparse_points(spark, folder).filter(F.col("task") == "binary")
    bad = F.col("label").isNull() | ~F.col("label").isin(0.0, 1.0)
    return pts.filter(bad).select("point_id", "label")


def read_libsvm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sparse points from ``label index:value`` lines, indices made zero-based; the rest
    is quarantined."""
    out = run_dir(spark, "read_libsvm_lines")
    parsed = libsvm_lines(tables.raw_lines(spark, folder, "landing/libsvm/")).persist()
    parsed.filter(~F.col("valid")).select("path", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    parsed.filter("valid").drop("valid", "line").write.parquet(f"{out}/points")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/points")


# Splits and samples --------------------------------------------------------

def hash_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every point assigned to train (60%) or test by a hash of its id, independent of
    partitioning."""
    pts = tables.sparse_points(spark, folder)
    return pts.select("point_id", F.when(unit_hash("point_id", 11) < 0.6, "train")
                      .otherwise("test").alias("part"))


def bounded_row_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Points kept at fraction min(1, 10000 / n) by a hash of their id, as tree binning samples."""
    pts = tables.sparse_points(spark, folder).select("point_id", "task")
    return fx.bounded_sample(pts, "point_id", 7)


# Plain-SQL statements of the same results, over tables named as the inputs.

UNIT_HASH_SQL = ("(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::UBIGINT"
                 " / 4294967296.0)")

HASH_TRAIN_TEST_SPLIT_SQL = f"""
SELECT point_id, CASE WHEN {UNIT_HASH_SQL.format(seed=11, key='point_id')} < 0.6
  THEN 'train' ELSE 'test' END AS part FROM sparse_points
"""

BOUNDED_ROW_SAMPLE_SQL = f"""
SELECT point_id, task FROM sparse_points
WHERE {UNIT_HASH_SQL.format(seed=7, key='point_id')}
  < least(1.0, 10000.0 / (SELECT count(*) FROM sparse_points))
"""

BINARY_LABEL_VALIDATION_SQL = """
SELECT point_id, label FROM sparse_points
WHERE task = 'binary' AND (label IS NULL OR label NOT IN (0, 1))
"""

CAR_FUEL_ENCODE_SQL = """
SELECT listing_id, price, age, km,
  CAST(CASE fuel_type WHEN 'CNG' THEN 1 ELSE 0 END AS INTEGER) AS fuel_cng,
  CAST(CASE fuel_type WHEN 'Diesel' THEN 1 ELSE 0 END AS INTEGER) AS fuel_diesel,
  hp, met_color, automatic, cc, doors, weight
FROM (SELECT DISTINCT * FROM car_listings) WHERE fuel_type IN ('CNG', 'Diesel', 'Petrol')
"""
