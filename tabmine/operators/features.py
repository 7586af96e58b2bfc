"""Feature preparation: indicator encoding, vector checks, dense vectors,
reproducible splits and samples, and quantile bin thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabmine.functions.columns import unit_hash
from tabmine.session import run_dir
from tabmine.sources.lines import fuel_indicators

CAR_NUMERIC = ["age", "km", "hp", "met_color", "automatic", "cc", "doors", "weight"]
# Price-model features in model order.
CAR_FEATURES = ["age", "km", "fuel_cng", "fuel_diesel", "hp", "met_color", "automatic",
                "cc", "doors", "weight"]


def dummy_encode(df: DataFrame, column: str, levels: list[str], baseline: str,
                 prefix: str | None = None, strict: bool = True) -> DataFrame:
    """Replace ``column`` by one 0/1 indicator per level other than ``baseline``.

    Levels compare exactly. An unknown value raises an error inside the job
    when ``strict``; otherwise its indicators are NULL.
    """
    prefix = prefix or column
    known = F.col(column).isin(levels + [baseline])
    out = df
    if strict:
        out = out.withColumn(column, F.when(known, F.col(column)).otherwise(
            F.raise_error(F.concat(F.lit(f"unknown {column}: "),
                                   F.coalesce(F.col(column), F.lit("NULL"))))))
    for level in levels:
        out = out.withColumn(f"{prefix}_{level.lower()}",
                             F.when(known, (F.col(column) == level).cast("int")))
    return out.drop(column)


def encode_fuel(cars: DataFrame, *more: str) -> DataFrame:
    """Adverts (one per listing_id) with fuel_cng/fuel_diesel instead of fuel_type,
    plus ``known_fuel``; unknown or null fuel types have known_fuel false.
    Columns named in ``more`` are kept too."""
    cng, diesel = fuel_indicators(F.col("fuel_type"))
    return cars.dropDuplicates(["listing_id"]).select(
        "listing_id", "price", "age", "km", cng.alias("fuel_cng"),
        diesel.alias("fuel_diesel"), "hp", "met_color", "automatic", "cc", "doors", "weight",
        "fuel_type", cng.isNotNull().alias("known_fuel"), *more)


def clean_cars(cars: DataFrame, need_price: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Encoded adverts with a known fuel type and all eight numeric fields."""
    ok = F.col("known_fuel")
    for c in CAR_NUMERIC + (["price"] if need_price else []):
        ok = ok & F.col(c).isNotNull()
    return encode_fuel(cars, *more).filter(ok).withColumn(
        "features", F.array(*[F.col(c).cast("double") for c in CAR_FEATURES]))


def sparse_valid(task: str, n_features: int, labels: list[float]) -> Column:
    """Points of ``task`` with a known label and indices 1..n strictly ascending."""
    idx = F.col("indices")
    in_range = F.forall(idx, lambda i: (i >= 1) & (i <= n_features))
    ascending = idx == F.array_sort(F.array_distinct(idx))
    return F.coalesce((F.col("task") == task) & F.col("label").isin(*labels) & in_range
                      & ascending & (F.size("vals") == F.size(idx)), F.lit(False))


def zero_based(points: DataFrame) -> DataFrame:
    return points.withColumn("indices", F.transform("indices", lambda i: i - 1))


def dense_features(indices: Column, vals: Column, width: int) -> Column:
    """Dense array of ``width`` from zero-based sparse (indices, vals)."""
    lookup = F.map_from_arrays(indices, vals)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda j: F.coalesce(F.element_at(lookup, j), F.lit(0.0)))


def quantile_split(df: DataFrame, key: str, seed: str | int, train_fraction: float,
                   accuracy: int = 1_000_000) -> Column:
    """True for the training part, holding ``train_fraction`` of the rows up to
    one row in ``accuracy``, whatever the number of rows.

    The cut is the ``train_fraction`` quantile of the key hashes, found in one
    aggregate with a bounded-memory quantile sketch; rows at or below it train.
    """
    u = unit_hash(key, seed)
    cut = df.select(u.alias("u")).agg(F.percentile_approx("u", train_fraction, accuracy)) \
        .first()[0]
    return u <= F.lit(cut if cut is not None else 1.0)


def bounded_sample(df: DataFrame, key: str, seed: str | int, max_bins: int = 32) -> DataFrame:
    """Rows kept at fraction min(1, max(maxBins^2, 10000) / n), by key hash."""
    n = df.count()
    fraction = min(1.0, max(max_bins * max_bins, 10000) / n) if n else 1.0
    return df.filter(unit_hash(key, seed) < fraction)


VALUES_PER_TASK = 1_000_000


def ordered_running_counts(counts: DataFrame, key: str, order: str, weight: str,
                           rows_per_task: int | None = None) -> DataFrame:
    """Adds ``cum`` (running total of ``weight`` up to and including the row,
    within ``key`` in ``order`` order), ``n`` (the key's total) and ``next``
    (the next larger ``order`` value within the key).

    No key is ordered in one task: rows are range-partitioned on
    (key, order), running totals and next values are computed inside each
    range, and a summary with one row per (range, key) supplies the offsets
    and the next value across range boundaries.
    """
    n_rows = counts.count()
    parts = max(1, -(-n_rows // (rows_per_task or VALUES_PER_TASK)))
    ranged = counts.repartitionByRange(parts, key, order).withColumn(
        "_pid", F.spark_partition_id())
    # Ranges come from a sample, so they are made once and stored: a second
    # evaluation could cut elsewhere.
    path = run_dir(counts.sparkSession, "value-ranges")
    ranged.write.parquet(path)
    ranged = counts.sparkSession.read.parquet(path)
    local_w = Window.partitionBy("_pid", key).orderBy(order)
    local = (ranged.withColumn("_local_cum", F.sum(weight).over(
        local_w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_local_next", F.lead(order).over(local_w)))
    summary = local.groupBy("_pid", key).agg(F.sum(weight).alias("_tot"),
                                             F.min(order).alias("_first"))
    # One row per (range, key): at most ranges x keys rows.
    over_ranges = Window.partitionBy(key).orderBy("_pid")
    summary = (summary
               .withColumn("_offset", F.coalesce(F.sum("_tot").over(
                   over_ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_next_first", F.lead("_first").over(over_ranges))
               .withColumn("n", F.sum("_tot").over(Window.partitionBy(key))))
    joined = local.join(summary, ["_pid", key])
    return joined.select(
        *[c for c in counts.columns],
        (F.col("_offset") + F.col("_local_cum")).alias("cum"), "n",
        F.coalesce(F.col("_local_next"), F.col("_next_first")).alias("next"))


def bin_thresholds(long: DataFrame, max_bins: int = 32,
                   values_per_task: int | None = None) -> DataFrame:
    """feature, threshold: exact quantile cut points per feature.

    ``long`` holds (feature, value) rows. For k = 1 .. maxBins-1 the cut value
    v is the smallest value whose cumulative count reaches k n / maxBins; the
    threshold is the midpoint of v and the next larger distinct value (none
    when v is the largest). Repeats of one threshold give one row.

    Values are first counted per (feature, distinct value), so the ordered
    pass runs over distinct values, not rows, and it is spread over value
    ranges rather than run per feature in one task.
    """
    counts = (long.filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c")))
    ranked = ordered_running_counts(counts, "feature", "value", "c", values_per_task)
    ks = F.sequence(F.lit(1), F.lit(max_bins - 1))
    prev_cum = F.col("cum") - F.col("c")
    # Value v is the cut for every k with prev_cum < k n / B <= cum.
    hit = ranked.select("feature", "value", F.col("next").alias("next_value"), F.filter(
        ks, lambda k: (prev_cum * max_bins < k * F.col("n"))
        & (k * F.col("n") <= F.col("cum") * max_bins)).alias("ks"))
    cuts = hit.filter((F.size("ks") > 0) & F.col("next_value").isNotNull())
    return cuts.select("feature", ((F.col("value") + F.col("next_value")) / 2).alias("threshold")
                       ).distinct()


def approx_bin_thresholds(long: DataFrame, max_bins: int = 32,
                          accuracy: int = 10000) -> DataFrame:
    """feature, k, threshold from one bounded-memory pass (quantile sketches).

    ``percentile_approx`` keeps a Greenwald-Khanna sketch per feature whose
    rank error is at most 1/accuracy of the rows, merged map-side.
    """
    probs = [k / max_bins for k in range(1, max_bins)]
    q = (long.filter(F.col("value").isNotNull()).groupBy("feature")
         .agg(F.percentile_approx("value", probs, accuracy).alias("q")))
    return q.select("feature", F.posexplode("q").alias("pos", "threshold")).select(
        "feature", (F.col("pos") + 1).cast("int").alias("k"), "threshold")
