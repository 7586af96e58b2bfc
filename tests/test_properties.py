"""Laws the results must obey, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabmine.operators import markov
from tabmine.plans import linear_jobs, rating_jobs


def test_similarities_symmetric_and_bounded(spark, sf001):
    for job, low, high in [(rating_jobs.item_cosine_similarity, 0.0, 1.0),
                           (rating_jobs.item_euclidean_similarity, 0.0, 1.0),
                           (rating_jobs.item_cooccurrence_similarity, 0.0, 1.0)]:
        sim = job(spark, sf001).persist()
        mirrored = sim.select(F.col("item_j").alias("item_i"), F.col("item_i").alias("item_j"),
                              "similarity")
        assert sim.exceptAll(mirrored).count() == 0
        out_of_range = sim.filter((F.col("similarity") <= low)
                                  | (F.col("similarity") > high + 1e-12)).count()
        assert out_of_range == 0


def test_cooccurrence_count_laws(spark, sf001):
    n = rating_jobs.item_cooccurrence_counts(spark, sf001).persist()
    diag = n.filter("item_i = item_j").select(F.col("item_i").alias("i"), F.col("n").alias("d"))
    joined = (n.join(diag.withColumnRenamed("i", "item_i").withColumnRenamed("d", "di"), "item_i")
              .join(diag.withColumnRenamed("i", "item_j").withColumnRenamed("d", "dj"), "item_j"))
    assert joined.filter(F.col("n") > F.least("di", "dj")).count() == 0


def test_split_parts_disjoint_and_complete(spark, sf001):
    parts = linear_jobs.hash_train_test_split(spark, sf001)
    total = spark.read.parquet(f"{sf001}/sparse_points.parquet").count()
    assert parts.count() == total == parts.select("point_id").distinct().count()


@pytest.mark.parametrize("parts", [1, 13])
def test_counts_do_not_depend_on_partitioning(spark, sf001, parts):
    log = spark.read.parquet(f"{sf001}/purchases.parquet")
    base = markov.transition_counts(markov.purchase_links(markov.current_purchases(log)))
    other = markov.transition_counts(markov.purchase_links(markov.current_purchases(
        log.repartition(parts).orderBy(F.rand(5)))))
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    total = base.agg(F.sum("n")).first()[0]
    per_customer = (markov.current_purchases(log)
                    .filter("customer_id IS NOT NULL AND txn_date IS NOT NULL "
                            "AND amount IS NOT NULL")
                    .groupBy("customer_id").count()
                    .agg(F.sum(F.greatest(F.col("count") - 2, F.lit(0)))).first()[0])
    assert total == per_customer
