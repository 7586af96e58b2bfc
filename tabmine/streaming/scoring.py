"""Scoring a stream with the newest stored model.

Every micro-batch looks up the model versions afresh, so a stream takes over a new version
without a restart, and scores its rows with built-in expressions made from the model's table. Each
batch's scores are its slice of a log: a batch that is repeated after a failure replaces its own slice,
and a stopped job goes on from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators.features import CAR_FEATURES, clean_cars
from tabmine.operators.trees import ruled, tree_rules
from tabmine.session import run_dir
from tabmine.streaming import logs
from tabmine.streaming.jobs import file_stream, run_until_caught_up
from tabmine.streaming.versions import ModelVersions

CARS_SCHEMA = ("listing_id bigint, price double, age double, km double, fuel_type string, hp double, met_color double, "
               "automatic double, cc double, doors double, weight double, listed_at timestamp_ntz")
PRICED_SCHEMA = "listing_id bigint, version date, n_train bigint, price double, prediction double"


def score_stream(spark: SparkSession, source: str, schema: str, root: str, models: ModelVersions,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream ``source`` and add to each row the ``version`` and ``prediction`` of the newest tree at that time.

    ``models`` holds tables of tree rules over columns of ``source``. Rows that arrive before the first version
    get nulls.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = models.newest()
        name, prediction = (newest[0], ruled(newest[1])) if newest else (None, F.lit(None).cast("double"))
        logs.write_slice(batch.withColumns({"version": F.lit(name).cast("string"), "prediction": prediction}), f"{root}/scored", batch_id)

    run_until_caught_up(file_stream(spark, source, schema, files_per_batch), handle, f"{root}/checkpoint")
    return logs.read_log(spark, f"{root}/scored", f"{schema}, version string, prediction double").drop("batch")


def fit_price_tree(spark: SparkSession, cars: DataFrame) -> DataFrame | None:
    """The rules of a regression tree (variance, depth 5, 32 bins) on clean adverts with a price; none without any."""
    train = cars.filter("price IS NOT NULL").select(F.col("price").alias("label"), array_to_vector(
        F.array(*[F.col(c).cast("double") for c in CAR_FEATURES])).alias("features"))
    if train.isEmpty():
        return None
    path = run_dir(spark, "price-tree")
    DecisionTreeRegressor(impurity="variance", maxDepth=5, maxBins=32, seed=0).fit(train).write().save(path)
    return tree_rules(spark, path, CAR_FEATURES)


def price_adverts(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Price car adverts as they arrive, with a tree that is trained anew every calendar quarter.

    ``source`` delivers adverts in ``listed_at`` order. The first advert of a quarter calls for its model, which
    learns from all clean adverts with a price that were listed before the quarter. Its version is the quarter's first
    day. Adverts are priced with their own quarter's version, and left out where that has no training data.
    A repeated advert is priced once.
    """
    models = ModelVersions(spark, f"{root}/models")
    columns = ["listing_id", "price", "listed_at", *CAR_FEATURES]
    seen_schema = ", ".join(["listing_id bigint", "price double", "listed_at timestamp_ntz", *[f"{c} double" for c in CAR_FEATURES]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        cars = clean_cars(batch, more=("listed_at",)).select(*[F.col(c).cast("double") if c in CAR_FEATURES else F.col(c) for c in columns])
        logs.write_slice(cars, f"{root}/adverts", batch_id)
        seen = logs.read_log(spark, f"{root}/adverts", seen_schema).filter(F.col("batch") <= batch_id)
        quarter = F.trunc(F.col("listed_at").cast("date"), "quarter")
        cars = seen.filter(F.col("batch") == batch_id).drop("batch").withColumn("version", quarter)
        priced = []
        for row in cars.select("version").distinct().orderBy("version").collect():  # quarters, few in one batch
            name = row["version"].isoformat()
            if name not in models.names():
                rules = fit_price_tree(spark, seen.filter(quarter < F.lit(row["version"])))
                if rules is None:
                    continue
                models.publish(name, rules)
            rules = models.load(name)
            n_train = rules.filter("node_id = 1").first()["n_train"]
            priced.append(cars.filter(F.col("version") == F.lit(row["version"])).select(
                "listing_id", "version", F.lit(n_train).cast("bigint").alias("n_train"), "price", ruled(rules).alias("prediction")))
        nothing = spark.createDataFrame([], PRICED_SCHEMA)
        logs.write_slice(reduce(DataFrame.unionByName, priced, nothing), f"{root}/priced", batch_id)

    adverts = file_stream(spark, source, CARS_SCHEMA, files_per_batch).dropDuplicates(["listing_id"])
    run_until_caught_up(adverts, handle, f"{root}/checkpoint")
    return logs.read_log(spark, f"{root}/priced", PRICED_SCHEMA).drop("batch")
