"""Jobs over the ratings log: cleaning, item similarity and item-based
recommendation.

Every job starts from the clean rating matrix (one mean rating per user and
item). Jobs that use it more than once persist it; jobs that use the item
similarity table more than once persist that too, because its size decides
whether it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.operators import recommend, similarity
from tabmine.operators.lsh import minhash_jaccard_pairs
from tabmine.operators.ratings import clean_ratings, latest_held_out, rated_pairs
from tabmine.operators.setjoin import similar_sets
from tabmine.session import run_dir
from tabmine.sources import tables
from tabmine.sources.lines import rating_lines


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ratings(tables.ratings(spark, folder))


def _stored_clean(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The clean matrix written to the job's folder and read back: the pair
    statistics read it several times (hot-key counts, item totals, pairs),
    and a stored copy is computed once and survives lost executors."""
    out = run_dir(spark, job)
    _clean(spark, folder).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def _stats(spark: SparkSession, folder: str, job: str = "pair_stats") -> DataFrame:
    return similarity.corated_pair_stats(_stored_clean(spark, folder, job))


def rating_matrix_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: write the clean rating table and return it."""
    out = run_dir(spark, "rating_matrix_clean")
    _clean(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ratings from landing lines separated by commas, spaces or tabs; the rest is
    quarantined."""
    out = run_dir(spark, "read_rating_lines")
    parsed = rating_lines(tables.raw_lines(spark, folder, "landing/ratings/")).persist()
    parsed.filter(~F.col("valid")).select("path", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    parsed.filter("valid").drop("valid", "line").write.parquet(f"{out}/ratings")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/ratings")


def item_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean rating with the number of raters of its item.

    Raters are counted per item in an aggregate (combined map-side, so a very
    popular item costs no more than any other) and joined back; the count
    table has one row per item and is broadcast when its size allows.
    """
    clean = _stored_clean(spark, folder, "item_rater_counts")
    raters = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("raters"))
    raters = similarity.maybe_broadcast(raters, similarity.MAX_BROADCAST_ITEMS)
    return clean.join(raters, "item_id").select("user_id", "item_id", "rating", "raters")


def corated_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """For every co-rated item pair: common raters and the sums the pair measures need."""
    return _stats(spark, folder).select(
        "item_a", "item_b", "n", "sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy",
        "raters_a", "raters_b")


def _measure(spark: SparkSession, folder: str, fn, with_n: bool = True) -> DataFrame:
    s = _stats(spark, folder)
    cols = ["item_a", "item_b"] + (["n"] if with_n else [])
    return s.select(*cols, fn(s).alias("similarity"))


def item_pearson_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of two items' ratings over their common raters."""
    return _measure(spark, folder, similarity.pearson)


def item_cosine_corated(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of two items' rating vectors restricted to their common raters."""
    return _measure(spark, folder, similarity.cosine_corated)


def item_jaccard_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Overlap of two items' rater sets: common raters over raters of either."""
    return _measure(spark, folder, similarity.jaccard)


def _num_text(name: str):
    return F.coalesce(F.format_string("%.6f", F.col(name)), F.lit("null"))


def user_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users (with five rated items at least) who share a fifth or more of all that either rated."""
    pairs = similar_sets(rated_pairs(tables.ratings(spark, folder)), "user_id", "item_id", "0.2", least=5)
    return pairs.select(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b"), "n_common", "similarity")


def item_pair_similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: Pearson, co-rated cosine and Jaccard for every co-rated pair,
    written as text lines ``(a, b)<TAB>pearson<TAB>cosine<TAB>jaccard`` in gzip files."""
    out = run_dir(spark, "item_pair_similarity_report")
    s = _stats(spark, folder)
    report = s.select("item_a", "item_b", "n", similarity.pearson(s).alias("pearson"),
                      similarity.cosine_corated(s).alias("cosine"),
                      similarity.jaccard(s).alias("jaccard"))
    report.write.parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    table.select(F.format_string(
        "(%d, %d)\t%s\t%s\t%s", "item_a", "item_b", _num_text("pearson"),
        _num_text("cosine"), _num_text("jaccard"))).write.option("compression", "gzip").text(f"{out}/text")
    return table


def item_cooccurrence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who rated both items, for every ordered pair; the diagonal is each item's
    popularity."""
    rated = rated_pairs(tables.ratings(spark, folder)).persist()
    stats, raters = similarity.cooccurrence_pair_counts(rated)
    return similarity.cooccurrence_counts(stats, raters).select("item_i", "item_j", "n")


def item_cooccurrence_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence similarity n(i,j) / sqrt(n(i) n(j)) in both directions, rating values
    ignored."""
    return similarity.cooccurrence_similarity(rated_pairs(tables.ratings(spark, folder)))


def item_cosine_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine between full item rating vectors, in both directions."""
    return similarity.item_similarity(_stats(spark, folder), "cosine", keep_null=True)


def item_euclidean_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity 1 / (1 + Euclidean distance over common raters), in both directions."""
    return similarity.item_similarity(_stats(spark, folder), "euclidean")


def _similarity_table(clean: DataFrame, measure: str) -> DataFrame:
    if measure == "cooccurrence":
        return similarity.cooccurrence_similarity(clean)
    return similarity.item_similarity(similarity.corated_pair_stats(clean), measure)


def _clean_and_similarity(spark: SparkSession, folder: str, measure: str, out: str):
    """Clean ratings and one similarity table, both written to the job folder
    and read back: lineage is cut, and the similarity table's true size
    decides whether it is broadcast."""
    _clean(spark, folder).write.parquet(f"{out}/clean")
    clean = spark.read.parquet(f"{out}/clean")
    _similarity_table(clean, measure).write.parquet(f"{out}/similarity")
    return clean, spark.read.parquet(f"{out}/similarity")


def itemcf_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every unrated candidate item of every user, scored as the similarity-weighted sum of
    the user's ratings."""
    clean, sim = _clean_and_similarity(spark, folder, "cooccurrence",
                                       run_dir(spark, "itemcf_scores"))
    return recommend.itemcf_scores(clean, sim)


def _top30(spark: SparkSession, folder: str, measure: str) -> DataFrame:
    clean, sim = _clean_and_similarity(spark, folder, measure,
                                       run_dir(spark, f"itemcf_{measure}_top30"))
    return recommend.itemcf_top_n(clean, sim, 30)


def popular_ranks(train: DataFrame, held: DataFrame) -> DataFrame:
    """``held`` (user_id, item_id) with ``rank``: the item's place among the most rated ones new to the user.

    Items that can't come among a user's first 30 are left out: only as many of the most rated items
    are ordered as the longest history holds, and 30 more.
    """
    longest = train.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    raters = train.groupBy("item_id").agg(F.count("*").alias("raters"))
    top = raters.orderBy(F.desc("raters"), "item_id").limit(longest + 30)
    top = tables.stored(top.select("item_id", F.row_number().over(Window.orderBy(F.desc("raters"), "item_id")).alias("place")), "popular-items")
    places = held.select("user_id", "item_id").join(top, "item_id")
    rated = train.select("user_id", "item_id").join(top.withColumnRenamed("place", "rated_place"), "item_id").drop("item_id")
    better = places.join(rated, "user_id").filter("rated_place < place").groupBy("user_id").agg(F.count("*").alias("known"))
    return places.join(better, "user_id", "left").select(
        "user_id", "item_id", (F.col("place") - F.coalesce("known", F.lit(0))).alias("rank"))


def itemcf_holdout_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: how often item-based recommendation brings back each user's held-out latest item in its top 30,
    beside a list of the most rated items."""
    held, train = (tables.stored(part, "itemcf_holdout") for part in latest_held_out(_clean(spark, folder)))
    sim = tables.stored(similarity.cooccurrence_similarity(train), "itemcf_holdout")
    hits = recommend.itemcf_top_n(train, sim, 30).join(held.select("user_id", "item_id"), ["user_id", "item_id"])
    n_hits, reciprocal = hits.agg(F.count("*"), F.coalesce(F.sum(1 / F.col("rank")), F.lit(0.0))).first()
    popular = popular_ranks(train, held).filter("rank <= 30").count()
    users = F.nullif("n_users", F.lit(0))
    return held.agg(F.count("*").alias("n_users")).select(
        "n_users", F.lit(n_hits).cast("bigint").alias("n_hits"), (F.lit(n_hits) / users).alias("hit_rate"),
        (F.lit(reciprocal) / users).alias("mean_reciprocal_rank"), F.lit(popular).cast("bigint").alias("n_popular_hits"))


def itemcf_cosine_top30(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 30 best unrated items under full-vector cosine similarity."""
    return _top30(spark, folder, "cosine")


def itemcf_euclidean_top30(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 30 best unrated items under Euclidean-distance similarity."""
    return _top30(spark, folder, "euclidean")


def itemcf_cooccurrence_top30(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: similarity table and per-user top 30 written out.

    The similarity table is written first and read back, which both cuts the
    lineage and gives the planner its true size for the broadcast decision.
    Recommendations are also written as one text line per user,
    ``user<TAB>item:score,item:score,...`` in rank order.
    """
    out = run_dir(spark, "itemcf_cooccurrence_top30")
    clean, sim = _clean_and_similarity(spark, folder, "cooccurrence", out)
    recommend.itemcf_top_n(clean, sim, 30).write.parquet(f"{out}/top30")
    top = spark.read.parquet(f"{out}/top30")
    lines = (top.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "item_id", "score"))).alias("r"))
             .select(F.concat_ws("\t", F.col("user_id").cast("string"), F.array_join(
                 F.transform("r", lambda e: F.format_string("%d:%.6f", e["item_id"], e["score"])),
                 ",")).alias("value")))
    lines.write.text(f"{out}/text")
    return top


def item_neighbours_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Each item's ten most similar items by co-occurrence similarity.

    item_i, rank, item_j, similarity; equal similarities (to 9 decimals) go
    to the smaller item id. The per-item top 10 is a window limited per
    group before sorting, so serving tables stay small however popular an
    item is.
    """
    from pyspark.sql import Window
    sim = similarity.cooccurrence_similarity(rated_pairs(tables.ratings(spark, folder)))
    units = F.floor(F.col("similarity") * 1e9 + 0.5)
    w = Window.partitionBy("item_i").orderBy(units.desc(), F.col("item_j"))
    return (sim.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 10)
            .select("item_i", F.col("rank").cast("int").alias("rank"), "item_j", "similarity"))


def approx_item_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raters per item by HyperLogLog++ sketches (1% standard error).

    Sketches merge map-side, so the cost does not depend on how many times a
    user rated an item, and no (user, item) de-duplication shuffle is needed.
    """
    r = tables.ratings(spark, folder).filter(F.col("rating").isNotNull())
    return r.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd=0.01).cast("bigint").alias("raters"))


def item_jaccard_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Similar item pairs by rater-set Jaccard, estimated with MinHash and banding instead of
    the full pair join."""
    rated = rated_pairs(tables.ratings(spark, folder))
    return minhash_jaccard_pairs(rated, "item_id", "user_id")


# Plain-SQL statements of the same results, over tables named as the inputs.

CLEAN_RATINGS_SQL = """
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_ratings,
       max(rated_at) AS last_rated_at
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
      WHERE rating IS NOT NULL) GROUP BY user_id, item_id
"""

ITEM_RATER_COUNTS_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL})
SELECT user_id, item_id, rating, count(*) OVER (PARTITION BY item_id) AS raters FROM c
"""

_PAIR_STATS_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
r AS (SELECT item_id, count(*) AS raters, sum(rating * rating) AS norm2 FROM c GROUP BY 1),
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n,
        sum(a.rating) AS sum_x, sum(b.rating) AS sum_y, sum(a.rating * b.rating) AS sum_xy,
        sum(a.rating * a.rating) AS sum_xx, sum(b.rating * b.rating) AS sum_yy,
        sum((a.rating - b.rating) * (a.rating - b.rating)) AS sum_dd
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY 1, 2),
s AS (SELECT p.*, ra.raters AS raters_a, rb.raters AS raters_b, ra.norm2 AS norm2_a,
        rb.norm2 AS norm2_b
      FROM p JOIN r ra ON p.item_a = ra.item_id JOIN r rb ON p.item_b = rb.item_id)
"""

CORATED_PAIR_STATS_SQL = _PAIR_STATS_SQL + """
SELECT item_a, item_b, n, sum_x, sum_y, sum_xy, sum_xx, sum_yy, raters_a, raters_b FROM s
"""

_PEARSON = """CASE WHEN sqrt(greatest(n * sum_xx - sum_x * sum_x, 0))
  * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)) <> 0
  THEN (n * sum_xy - sum_x * sum_y) / (sqrt(greatest(n * sum_xx - sum_x * sum_x, 0))
  * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0))) END"""
_COSINE = "CASE WHEN sum_xx * sum_yy <> 0 THEN sum_xy / (sqrt(sum_xx) * sqrt(sum_yy)) END"
_JACCARD = "CAST(n AS DOUBLE) / (raters_a + raters_b - n)"
_COSINE_FULL = "CASE WHEN norm2_a * norm2_b <> 0 THEN sum_xy / (sqrt(norm2_a) * sqrt(norm2_b)) END"
_EUCLID = "1.0 / (1.0 + sqrt(greatest(sum_dd, 0)))"

ITEM_PEARSON_SQL = _PAIR_STATS_SQL + f"SELECT item_a, item_b, n, {_PEARSON} AS similarity FROM s"
ITEM_COSINE_CORATED_SQL = _PAIR_STATS_SQL + \
    f"SELECT item_a, item_b, n, {_COSINE} AS similarity FROM s"
ITEM_JACCARD_SQL = _PAIR_STATS_SQL + f"SELECT item_a, item_b, n, {_JACCARD} AS similarity FROM s"
ITEM_PAIR_REPORT_SQL = _PAIR_STATS_SQL + f"""
SELECT item_a, item_b, n, {_PEARSON} AS pearson, {_COSINE} AS cosine, {_JACCARD} AS jaccard FROM s
"""


def _both_ways(expr: str) -> str:
    return f"""SELECT item_a AS item_i, item_b AS item_j, {expr} AS similarity FROM s
      WHERE {expr} IS NOT NULL
    UNION ALL SELECT item_b, item_a, {expr} FROM s WHERE {expr} IS NOT NULL"""


ITEM_COSINE_SIMILARITY_SQL = _PAIR_STATS_SQL + _both_ways(_COSINE_FULL)
ITEM_EUCLIDEAN_SIMILARITY_SQL = _PAIR_STATS_SQL + _both_ways(_EUCLID)

_PRESENCE_SQL = """
WITH c AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IS NOT NULL),
r AS (SELECT item_id, count(*) AS raters FROM c GROUP BY 1),
p AS (SELECT a.item_id AS item_i, b.item_id AS item_j, count(*) AS n
      FROM c a JOIN c b ON a.user_id = b.user_id GROUP BY 1, 2)
"""

ITEM_COOCCURRENCE_COUNTS_SQL = _PRESENCE_SQL + "SELECT item_i, item_j, n FROM p"

ITEM_COOCCURRENCE_SIMILARITY_SQL = _PRESENCE_SQL + """
SELECT p.item_i, p.item_j, p.n / sqrt(CAST(ri.raters AS DOUBLE) * rj.raters) AS similarity
FROM p JOIN r ri ON p.item_i = ri.item_id JOIN r rj ON p.item_j = rj.item_id
WHERE p.item_i <> p.item_j
"""


def _scores_sql(sim_sql: str) -> str:
    return f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
sim AS ({sim_sql}),
contrib AS (SELECT c.user_id, sim.item_j AS item_id, sum(sim.similarity * c.rating) AS score
            FROM c JOIN sim ON c.item_id = sim.item_i GROUP BY 1, 2),
scores AS (SELECT * FROM contrib x WHERE NOT EXISTS
           (SELECT 1 FROM c WHERE c.user_id = x.user_id AND c.item_id = x.item_id))
"""


def _top30_sql(sim_sql: str) -> str:
    return _scores_sql(sim_sql) + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)
         AS rank FROM scores) WHERE rank <= 30
"""


ITEM_NEIGHBOURS_TOP10_SQL = f"""
SELECT item_i, CAST(rank AS INTEGER) AS rank, item_j, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_i ORDER BY round(similarity, 9) DESC, item_j)
         AS rank FROM ({ITEM_COOCCURRENCE_SIMILARITY_SQL})) WHERE rank <= 10
"""

ITEMCF_SCORES_SQL = _scores_sql(ITEM_COOCCURRENCE_SIMILARITY_SQL) + \
    "SELECT user_id, item_id, score FROM scores"
ITEMCF_COOCCURRENCE_TOP30_SQL = _top30_sql(ITEM_COOCCURRENCE_SIMILARITY_SQL)
ITEMCF_COSINE_TOP30_SQL = _top30_sql(ITEM_COSINE_SIMILARITY_SQL)
ITEMCF_EUCLIDEAN_TOP30_SQL = _top30_sql(ITEM_EUCLIDEAN_SIMILARITY_SQL)

USER_LOOKALIKES_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating IS NOT NULL),
n AS (SELECT user_id, count(*) AS n FROM r GROUP BY user_id HAVING count(*) >= 5),
pairs AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common
  FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT user_a, user_b, n_common, n_common / (x.n + y.n - n_common) AS similarity
FROM pairs JOIN n x ON x.user_id = user_a JOIN n y ON y.user_id = user_b
WHERE 6 * n_common >= x.n + y.n
"""

ITEMCF_HOLDOUT_SQL = """
WITH d AS (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings WHERE rating IS NOT NULL),
clean AS (SELECT user_id, item_id, avg(rating) AS rating, max(rated_at) AS t FROM d GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY t DESC, item_id DESC) = 1
  AND count(*) OVER (PARTITION BY user_id) > 1 AS held FROM clean),
held AS (SELECT user_id, item_id FROM o WHERE held), train AS (SELECT user_id, item_id, rating FROM o WHERE NOT held),
n AS (SELECT item_id, count(*) AS n FROM train GROUP BY item_id),
sim AS (SELECT a.item_id AS i, b.item_id AS j, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS s
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  JOIN n x ON x.item_id = a.item_id JOIN n y ON y.item_id = b.item_id GROUP BY ALL),
scores AS (SELECT user_id, j AS item_id, sum(s * rating) AS score FROM train JOIN sim ON i = item_id GROUP BY ALL),
listed AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS rank
  FROM scores ANTI JOIN train USING (user_id, item_id)),
hits AS (SELECT count(*) AS h, coalesce(sum(1 / rank), 0) AS r FROM listed JOIN held USING (user_id, item_id) WHERE rank <= 30),
popular AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) AS rank
  FROM (SELECT DISTINCT user_id FROM held) CROSS JOIN n ANTI JOIN train USING (user_id, item_id))
SELECT (SELECT count(*) FROM held) AS n_users, h AS n_hits, h / nullif((SELECT count(*) FROM held), 0) AS hit_rate,
  r / nullif((SELECT count(*) FROM held), 0) AS mean_reciprocal_rank,
  (SELECT count(*) FROM popular JOIN held USING (user_id, item_id) WHERE rank <= 30) AS n_popular_hits FROM hits
"""
