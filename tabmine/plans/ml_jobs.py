"""Jobs built on Spark's own learners: ALS factorisation, multinomial logistic
regression, decision trees and random forests; plus the quantile bin
thresholds that tree training starts from.

Models are saved with their ML writers and every scoring step uses the
reloaded copy, so what is evaluated is what was stored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel,
                                       DecisionTreeClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.functions.columns import unit_hash
from tabmine.operators import als
from tabmine.operators import features as fx
from tabmine.operators import linear
from tabmine.operators.metrics import classification_summary, prediction_preview, regression_error
from tabmine.operators.ratings import clean_ratings, latest_held_out
from tabmine.operators.trees import ruled, tree_rules
from tabmine.session import run_dir
from tabmine.sources import tables


ALS_PARAMS = dict(rank=10, iterations=20, reg=0.01, seed=1)
DIGIT_FEATURES, BINARY_FEATURES = 100, 200
TREE_PARAMS = dict(maxDepth=5, maxBins=32)
FOREST_TREES = 20


# ALS -----------------------------------------------------------------------

def _als_fit(spark: SparkSession, folder: str, out: str):
    """Clean ratings with dense ids, and the reloaded fitted model."""
    clean = clean_ratings(tables.ratings(spark, folder)).select("user_id", "item_id", "rating")
    clean.write.parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    return als.fit_als(spark, clean, out, **ALS_PARAMS)


def _als_predictions(spark: SparkSession, folder: str, out: str) -> DataFrame:
    indexed, model, _, _ = _als_fit(spark, folder, out)
    return als.predict_pairs(model, indexed)


def als_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: dictionary, fit, save, reload, training error."""
    out = run_dir(spark, "als_train_evaluate")
    scored = _als_predictions(spark, folder, out)
    err = regression_error(scored, "prediction", "rating")
    return err.select(F.col("n_rows").alias("n_ratings"), "mse", "rmse")


def als_predict_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean (user, item) pair with its rating and the factor model's prediction."""
    return _als_predictions(spark, folder, run_dir(spark, "als_predict_pairs"))


REGULARISATIONS = (0.01, 0.1, 1.0)


def als_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: choose the factor model's regularisation by its error on held-out ratings, then fit the chosen one
    on all ratings and save it with its id dictionaries.

    Held-out pairs count if training knows both the user and the item. The baseline is each item's mean training rating.
    """
    out = run_dir(spark, "als_model_selection")
    pair = F.concat_ws(":", F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    clean = tables.stored(clean_ratings(tables.ratings(spark, folder)).select(
        "user_id", "item_id", "rating", (unit_hash(pair, 11) < 0.6).alias("train")), "als_model_selection")
    train, held = clean.filter("train").drop("train"), clean.filter("NOT train").drop("train")
    n_train = train.count()
    means = train.groupBy("item_id").agg(F.avg("rating").alias("mean"))
    error = F.col("prediction") - F.col("rating")
    base = F.col("mean") - F.col("rating")
    rows = [] if n_train else [(reg, 0, 0, None, None) for reg in REGULARISATIONS]
    if n_train:
        # Ids and means are looked up once for all settings.
        indexed, users, items = als.indexed_ratings(spark, train, f"{out}/train")
        known = tables.stored(held.join(users.withColumnRenamed("idx", "u"), "user_id").join(
            items.withColumnRenamed("idx", "i").join(means, "item_id"), "item_id"), "als_model_selection")
        for reg in REGULARISATIONS:
            model = als.fit_als(spark, train, f"{out}/reg-{reg}", **(ALS_PARAMS | {"reg": reg}), known=(indexed, users, items))[1]
            scored = als.predict_pairs(model, known, "mean")
            rows.append((reg, n_train, *scored.agg(F.count("*"), F.sqrt(F.avg(error * error)), F.sqrt(F.avg(base * base))).first()))
        indexed.unpersist()
    chosen = min(rows, key=lambda r: (r[3] or 0.0, r[0]))[0]  # without a scored pair, no row has an error
    if not clean.isEmpty():
        als.fit_als(spark, clean.drop("train"), f"{out}/chosen", **(ALS_PARAMS | {"reg": chosen}))[0].unpersist()
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows],
                                 "regularisation double, n_train bigint, n_scored bigint, rmse double, baseline_rmse double, chosen boolean")


def als_implicit_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: factors of ratings as implicit feedback, saved, and how high they rank each user's held-out latest item.

    The percentile is the share of the items new to a user that score above that item: 0.5 for a random order.
    Beside it stands the same measure for a list by number of raters.
    """
    out = run_dir(spark, "als_implicit_evaluate")
    held, train = (tables.stored(part, "als_implicit_evaluate") for part in latest_held_out(clean_ratings(tables.ratings(spark, folder))))
    if train.isEmpty():
        return spark.createDataFrame([(0, None, None)], "n_users bigint, mean_percentile double, popular_percentile double")
    indexed, model, users, items = als.fit_als(spark, train.select("user_id", "item_id", "rating"), out, implicit=True, alpha=1.0, **ALS_PARAMS)
    user_factors, item_factors = als.factor_tables(model, users, items)
    asked = tables.stored(train.groupBy("user_id").agg(F.collect_list("item_id").alias("rated")).join(
        held.select("user_id", F.col("item_id").alias("held")), "user_id"), "als_implicit_evaluate")
    by_model = als.held_out_percentiles(asked.join(user_factors.withColumnRenamed("uf", "vector"), "user_id"),
                                        item_factors.withColumnRenamed("vf", "vector"))
    raters = train.groupBy("item_id").agg(F.array(F.count("*").cast("double")).alias("vector"))
    by_raters = als.held_out_percentiles(asked.withColumn("vector", F.array(F.lit(1.0))), raters)
    indexed.unpersist()
    return by_model.select("user_id", "percentile").join(by_raters.select("user_id", F.col("percentile").alias("popular")), "user_id").agg(
        F.count("*").alias("n_users"), F.avg("percentile").alias("mean_percentile"), F.avg("popular").alias("popular_percentile"))


def als_fold_in_users(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: rate items for users who joined after the factor model was trained, without training it again.

    A fifth of the users, by a hash of their id, are new. Their factors come from all their ratings but the latest,
    are saved, and predict that latest one. New users without a known item, or whose latest item is unknown, have no row.
    """
    out = run_dir(spark, "als_fold_in_users")
    clean = tables.stored(clean_ratings(tables.ratings(spark, folder)).withColumn(
        "is_new", unit_hash("user_id", 11) >= 0.8), "als_fold_in_users")
    old, new = clean.filter("NOT is_new"), clean.filter("is_new")
    if old.isEmpty():
        return spark.createDataFrame([], "user_id bigint, item_id bigint, rating double, n_known bigint, prediction double")
    settings = ALS_PARAMS | {"reg": 0.1}
    indexed, model, users, items = als.fit_als(spark, old.select("user_id", "item_id", "rating"), out, **settings)
    indexed.unpersist()
    _, item_factors = als.factor_tables(model, users, items)
    held, known = latest_held_out(new)
    als.folded_in_users(known.select("user_id", "item_id", "rating"), item_factors, settings["rank"], settings["reg"]) \
        .write.parquet(f"{out}/new-users")
    return als.predict_with_factors(held.select("user_id", "item_id", "rating"), spark.read.parquet(f"{out}/new-users"),
                                    item_factors).select("user_id", "item_id", "rating", "n_known", "prediction")


def als_recommend_top_n(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """user_id, rank, item_id, prediction: each user's best unrated items; equal predictions go to the smaller item id.

    Rated items are left out while the scores are made, so a user's list is ``n`` long from the start,
    however many items they have rated.
    """
    indexed, model, users, items = _als_fit(spark, folder, run_dir(spark, "als_recommend_top_n"))
    user_factors, item_factors = als.factor_tables(model, users, items)
    rated = indexed.groupBy("user_id").agg(F.collect_list("item_id").alias("rated"))
    asked = tables.stored(rated.join(user_factors.withColumnRenamed("uf", "vector"), "user_id"), "als_recommend_top_n")
    indexed.unpersist()
    best = als.best_new_items(asked, item_factors.withColumnRenamed("vf", "vector"), n)
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), "item_id")
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "prediction")


# Dense vectors from sparse points -------------------------------------------

def _points(spark: SparkSession, folder: str, task: str, width: int,
            labels: list[float]) -> DataFrame:
    pts = fx.zero_based(tables.sparse_points(spark, folder).filter(
        fx.sparse_valid(task, width, labels)))
    return pts.select("point_id", "label", array_to_vector(
        fx.dense_features(F.col("indices"), F.col("vals"), width)).alias("features"))


def _digits(spark: SparkSession, folder: str) -> DataFrame:
    return _points(spark, folder, "digits", DIGIT_FEATURES, [float(x) for x in range(10)])


def _binary(spark: SparkSession, folder: str) -> DataFrame:
    return _points(spark, folder, "binary", BINARY_FEATURES, [0.0, 1.0])


def _split(df: DataFrame, key: str, seed, fraction: float,
           exact_share: bool = False) -> tuple[DataFrame, DataFrame]:
    """Hash split: u(key) < fraction, or with ``exact_share`` the cut at the
    fraction quantile of the hashes, so the training share is exact."""
    test = fx.quantile_split(df, key, seed, fraction) if exact_share \
        else unit_hash(key, seed) < fraction
    df = df.withColumn("_train", test).persist()
    return df.filter("_train").drop("_train"), df.filter(~F.col("_train")).drop("_train")


def _summary_row(n_train: int, summary: DataFrame, with_counts: bool = False) -> DataFrame:
    cols = [F.lit(n_train).cast("bigint").alias("n_train"), F.col("n").alias("n_test")]
    if with_counts:
        cols.append("n_correct")
    return summary.select(*cols, "accuracy")


# Logistic regression -------------------------------------------------------

def _logreg_model(spark: SparkSession, folder: str, out: str):
    train, test = _split(_digits(spark, folder), "point_id", 1, 0.6)
    lr = LogisticRegression(family="multinomial", fitIntercept=False, maxIter=100,
                            regParam=0.0, tol=1e-6)
    lr.fit(train).write().overwrite().save(f"{out}/model")
    return train, test, LogisticRegressionModel.load(f"{out}/model")


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """label, feature_idx, weight: the multinomial model as a table."""
    matrix = model.coefficientMatrix.toArray()
    rows = [(float(c), j, float(matrix[c][j])) for c in range(matrix.shape[0])
            for j in range(matrix.shape[1])]
    return spark.createDataFrame(rows, "label double, feature_idx int, weight double")


def predict_with_coefficients(points: DataFrame, table: DataFrame) -> DataFrame:
    """Adds ``prediction``: the label whose weights give the largest margin
    (ties to the smaller label). The table is model-sized (classes x features)
    and travels as literal arrays; scoring is one projection."""
    weights = {}
    for r in table.collect():
        weights.setdefault(r["label"], {})[r["feature_idx"]] = r["weight"]
    scores = []
    for label in sorted(weights):
        w = weights[label]
        arr = F.lit([float(w.get(j, 0.0)) for j in range(max(w) + 1)])
        margin = F.aggregate(F.zip_with("x", arr, lambda a, b: a * b), F.lit(0.0),
                             lambda acc, v: acc + v)
        scores.append(F.struct(margin.alias("m"), F.lit(-label).alias("neg"),
                               F.lit(label).alias("label")))
    return points.withColumn("prediction", F.array_max(F.array(*scores))["label"])


def logreg_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: split 60/40, fit, save, reload, held-out accuracy."""
    train, test, model = _logreg_model(spark, folder, run_dir(spark, "logreg_train_evaluate"))
    summary = classification_summary(model.transform(test))
    return _summary_row(train.count(), summary)


def logreg_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every valid ten-class point from the model fitted on the 60% part."""
    _, _, model = _logreg_model(spark, folder, run_dir(spark, "logreg_predict"))
    return model.transform(_digits(spark, folder)).select(
        "point_id", "label", "prediction")


# Trees and forests ---------------------------------------------------------

def _tree_model(spark: SparkSession, folder: str, out: str):
    train, test = _split(_binary(spark, folder), "point_id", "tree", 0.7, exact_share=True)
    tree = DecisionTreeClassifier(impurity="gini", seed=0, **TREE_PARAMS)
    tree.fit(train).write().overwrite().save(f"{out}/tree")
    return train, test, DecisionTreeClassificationModel.load(f"{out}/tree")


def tree_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: split 70/30, fit one gini tree, save, reload, test accuracy."""
    out = run_dir(spark, "tree_train_evaluate")
    train, test, model = _tree_model(spark, folder, out)
    scored = model.transform(test).select("point_id", "label", "prediction")
    prediction_preview(scored, ["point_id"]).coalesce(1).write.json(f"{out}/preview")
    return _summary_row(train.count(), classification_summary(scored))


def tree_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid binary point scored by the stored tree fitted on the 70% part."""
    _, _, model = _tree_model(spark, folder, run_dir(spark, "tree_predict"))
    return model.transform(_binary(spark, folder)).select("point_id", "label", "prediction")


def _votes_for(votes: Column, label: int) -> Column:
    return F.size(F.filter(votes, lambda x: x == float(label)))


def majority_vote(model: RandomForestClassificationModel, df: DataFrame,
                  n_classes: int) -> Column:
    """Per-row majority vote of the forest's trees; ties go to the smaller label."""
    votes = []
    for k, tree in enumerate(model.trees):
        tree.setPredictionCol(f"_p{k}").setRawPredictionCol(f"_r{k}") \
            .setProbabilityCol(f"_q{k}")
        df = tree.transform(df).drop(f"_r{k}", f"_q{k}")
        votes.append(f"_p{k}")
    arr = F.array(*[F.col(v) for v in votes])
    tally = F.array(*[F.struct(_votes_for(arr, c).alias("n"), F.lit(-c).alias("neg"),
                               F.lit(float(c)).alias("label"))
                      for c in range(n_classes)])
    return df.withColumn("prediction", F.array_max(tally)["label"]).drop(*votes)


def forest_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest on the ten-class points; majority vote; held-out accuracy."""
    out = run_dir(spark, "forest_train_evaluate")
    train, test = _split(_digits(spark, folder), "point_id", 11, 0.6)
    forest = RandomForestClassifier(numTrees=FOREST_TREES, impurity="gini",
                                    featureSubsetStrategy="sqrt", seed=1, **TREE_PARAMS)
    forest.fit(train).write().overwrite().save(f"{out}/forest")
    model = RandomForestClassificationModel.load(f"{out}/forest")
    scored = majority_vote(model, test, 10)
    return _summary_row(train.count(), classification_summary(scored))


def binary_classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: a linear SVM, a logistic regression, a tree and a forest learn from the same 60% of the binary points;
    their errors on the rest side by side. The most accurate one, the simplest of equals, is saved.

    Without training points nothing is saved and no model has predictions.
    """
    out = run_dir(spark, "binary_classifier_comparison")
    points = fx.zero_based(tables.sparse_points(spark, folder).filter(fx.sparse_valid("binary", BINARY_FEATURES, [0.0, 1.0])))
    points = tables.stored(points.select("point_id", "label", "indices", "vals", (unit_hash("point_id", 11) < 0.6).alias("train")),
                           "binary_classifier_comparison")
    points = points.withColumn("features", array_to_vector(fx.dense_features(F.col("indices"), F.col("vals"), BINARY_FEATURES)))
    train, test = points.filter("train").persist(), points.filter("NOT train")
    models, scored = {}, {}
    if not train.isEmpty():
        weights = linear.svm_gd(train, BINARY_FEATURES)[0]
        models = {
            "svm": linear.weights_table(spark, weights),
            "logistic": LogisticRegression(family="binomial").fit(train),
            "tree": DecisionTreeClassifier(impurity="gini", seed=0, **TREE_PARAMS).fit(train),
            "forest": RandomForestClassifier(numTrees=FOREST_TREES, impurity="gini", featureSubsetStrategy="sqrt", seed=1,
                                             **TREE_PARAMS).fit(train)}
        margin = linear.sparse_margin(F.col("indices"), F.col("vals"), weights)
        scored = {"svm": test.withColumn("prediction", linear.svm_predict(margin)),
                  "logistic": models["logistic"].transform(test), "tree": models["tree"].transform(test),
                  "forest": majority_vote(models["forest"], test, 2)}
    train.unpersist()
    says, is_one = F.col("prediction") == 1.0, F.col("label") == 1.0
    rows = []
    for name in ("svm", "logistic", "tree", "forest"):
        counts = scored[name].agg(F.count_if(says & is_one), F.count_if(says & ~is_one), F.count_if(~says & ~is_one),
                                  F.count_if(~says & is_one)).first() if scored else (0, 0, 0, 0)
        rows.append((name, *counts, (counts[0] + counts[2]) / sum(counts) if sum(counts) else None))
    chosen = max(rows, key=lambda r: r[-1] or 0.0)[0]
    if models:
        (models[chosen].write.parquet if chosen == "svm" else models[chosen].save)(f"{out}/{chosen}")
    return spark.createDataFrame([(*r, r[0] == chosen) for r in rows], "model string, true_pos bigint, false_pos bigint, "
                                 "true_neg bigint, false_neg bigint, accuracy double, chosen boolean")


def _cars(spark: SparkSession, folder: str):
    cars = fx.clean_cars(tables.car_listings(spark, folder), need_price=True)
    cars = cars.select("listing_id", F.col("price").alias("label"),
                       array_to_vector("features").alias("features"))
    return _split(cars, "listing_id", 11, 0.7)


def _regressor_summary(train: DataFrame, scored: DataFrame) -> DataFrame:
    """n_train, n_test, rmse, and the rmse of always predicting the training mean."""
    mean_price = train.agg(F.avg("label")).first()[0]
    err = F.col("prediction") - F.col("label")
    base = F.lit(mean_price) - F.col("label")
    return scored.agg(F.count(F.lit(1)).cast("bigint").alias("n_test"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.sqrt(F.avg(base * base)).alias("baseline_rmse")).select(
        F.lit(train.count()).cast("bigint").alias("n_train"), "n_test", "rmse",
        "baseline_rmse")


def car_price_tree_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """One regression tree for car prices: held-out error beside the mean-price baseline."""
    train, test = _cars(spark, folder)
    model = DecisionTreeRegressor(impurity="variance", seed=0, **TREE_PARAMS).fit(train)
    return _regressor_summary(train, model.transform(test))


def car_price_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """A random forest of regression trees for car prices: held-out error beside the
    mean-price baseline."""
    train, test = _cars(spark, folder)
    model = RandomForestRegressor(numTrees=FOREST_TREES, impurity="variance",
                                  featureSubsetStrategy="onethird", seed=1,
                                  **TREE_PARAMS).fit(train)
    return _regressor_summary(train, model.transform(test))


def car_price_tree_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: the car price tree, saved, as a table of rules; the adverts without a price are priced from the
    table alone, and the saved tree has to give the same prices."""
    out = run_dir(spark, "car_price_tree_rules")
    cars = fx.clean_cars(tables.car_listings(spark, folder)).withColumn("vector", array_to_vector("features"))
    train = cars.filter("price IS NOT NULL").withColumnRenamed("price", "label")
    if train.isEmpty():
        raise ValueError("no advert with a price to learn from")
    learner = DecisionTreeRegressor(impurity="variance", featuresCol="vector", seed=0, **TREE_PARAMS)
    learner.fit(train).write().save(f"{out}/tree")
    tree_rules(spark, f"{out}/tree", fx.CAR_FEATURES).write.parquet(f"{out}/rules")
    rules = spark.read.parquet(f"{out}/rules")
    priced = cars.filter("price IS NULL").withColumn("ruled", ruled(rules))
    priced.select("listing_id", F.col("ruled").alias("price")).write.parquet(f"{out}/priced")
    different = DecisionTreeRegressionModel.load(f"{out}/tree").transform(priced).filter("abs(prediction - ruled) > 1e-6").count()
    if different:
        raise ValueError(f"rules and saved tree differ on {different} adverts")
    return rules


# Categorical features --------------------------------------------------------

WEATHER_ATTRIBUTES = ["outlook", "temperature", "humidity", "wind"]


def category(name: str) -> Column:
    """Column ``name`` as a category compared exactly; null is a category of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("null")).alias(name)


def fit_with_categories(train: DataFrame, learner, categories: list[str],
                        numbers: tuple[str, ...] = ()) -> PipelineModel:
    """Fit a tree or forest on number columns and unordered categories.

    The fitted pipeline holds the category codes. Categories that training
    never saw share one extra code, so rows that hold them are scored too. The
    learner gets as many bins as its largest attribute has categories, if that
    is more than it asks for.
    """
    codes = [f"{c}_code" for c in categories]
    indexer = StringIndexer(inputCols=categories, outputCols=codes, handleInvalid="keep").fit(train)
    bins = max(len(labels) for labels in indexer.labelsArray) + 1
    learner.setMaxBins(max(learner.getMaxBins(), bins))
    assembler = VectorAssembler(inputCols=[*numbers, *codes], outputCol="features")
    return Pipeline(stages=[indexer, assembler, learner]).fit(train)


def weather_tree_train_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: tree over the categorical weather attributes, saved, reloaded and scored on the
    held-out 30%, beside always predicting the most frequent training class."""
    out = run_dir(spark, "weather_tree_train_evaluate")
    records = tables.weather_obs(spark, folder).distinct().filter("play IS NOT NULL")
    train, test = _split(records.select("obs_id", "play", *map(category, WEATHER_ATTRIBUTES)),
                         "obs_id", 11, 0.7)
    classes = StringIndexer(inputCol="play", outputCol="label", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(train)
    tree = DecisionTreeClassifier(impurity="gini", seed=0, **TREE_PARAMS)
    fit_with_categories(classes.transform(train), tree, WEATHER_ATTRIBUTES).save(f"{out}/tree")
    scored = PipelineModel.load(f"{out}/tree").transform(classes.transform(test)).select(
        "obs_id", "play", "label", "prediction")
    prediction_preview(scored, ["obs_id"]).coalesce(1).write.json(f"{out}/preview")
    most_frequent = train.groupBy("play").count().orderBy(F.desc("count"), "play").first()["play"]
    n_train = train.count()
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg((F.col("play") == most_frequent).cast("double"))
                      .alias("baseline_accuracy")).select(
        F.lit(n_train).cast("bigint").alias("n_train"), "*")


def car_price_forest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: forest with fuel type as a category, saved, reloaded, and every advert outside
    training priced with the reloaded copy."""
    out = run_dir(spark, "car_price_forest_score")
    cars = fx.clean_cars(tables.car_listings(spark, folder)).select(
        "listing_id", F.col("price").cast("double").alias("price"), "fuel_type", *fx.CAR_NUMERIC)
    trains = F.col("price").isNotNull() & (unit_hash("listing_id", 11) < 0.7)
    forest = RandomForestRegressor(labelCol="price", numTrees=FOREST_TREES, impurity="variance",
                                   featureSubsetStrategy="onethird", seed=1, **TREE_PARAMS)
    fit_with_categories(cars.filter(trains), forest, ["fuel_type"], fx.CAR_NUMERIC) \
        .save(f"{out}/forest")
    PipelineModel.load(f"{out}/forest").transform(cars.filter(~trains)) \
        .select("listing_id", "price", "prediction").write.parquet(f"{out}/priced")
    return spark.read.parquet(f"{out}/priced")


# Bin thresholds ------------------------------------------------------------

def _car_values(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    cars = tables.car_listings(spark, folder).dropDuplicates(["listing_id"])
    return cars.unpivot("listing_id", names, "feature", "value")


def feature_bin_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quantile cut points (at most 31 per feature) for binning continuous car features."""
    return fx.bin_thresholds(_car_values(spark, folder, ["age", "km", "hp", "cc", "weight"]))


def approx_bin_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate k/32 quantiles of car features from one bounded-memory sketch pass."""
    return fx.approx_bin_thresholds(_car_values(spark, folder, ["km", "weight"]))


FEATURE_BIN_THRESHOLDS_SQL = """
WITH d AS (SELECT DISTINCT ON (listing_id) * FROM car_listings),
v AS (SELECT 'age' AS feature, age AS value FROM d UNION ALL SELECT 'km', km FROM d
      UNION ALL SELECT 'hp', hp FROM d UNION ALL SELECT 'cc', cc FROM d
      UNION ALL SELECT 'weight', weight FROM d),
c AS (SELECT feature, value, count(*) AS c FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT feature, value, sum(c) OVER w AS cum, sum(c) OVER w - c AS prev_cum,
        sum(c) OVER (PARTITION BY feature) AS n, lead(value) OVER w AS next_value
      FROM c WINDOW w AS (PARTITION BY feature ORDER BY value)),
k AS (SELECT range AS k FROM range(1, 32))
SELECT DISTINCT feature, (value + next_value) / 2 AS threshold FROM r, k
WHERE prev_cum * 32 < k * n AND k * n <= cum * 32 AND next_value IS NOT NULL
"""
