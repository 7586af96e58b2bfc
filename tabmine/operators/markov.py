"""Purchase-behaviour Markov chain.

Each customer's purchases, ordered by day and then purchase id, form a chain.
Every consecutive pair of purchases is labelled with one of nine states: the
first letter says how long the customer waited (S under 30 days, M under 60,
L otherwise), the second how the spend moved, from the ratio of the earlier
amount to the later one (L under 0.9, E under 1.1, G otherwise; L therefore
means spending went up). Consecutive states give transitions, whose counts
become a row-normalised 9x9 probability matrix.

Scale notes. A single account can hold a large share of all purchases (a
reseller), so no step puts one customer's whole history into one task: the
next and previous purchase of every row are found inside (customer, day)
groups, and only a per-day summary (at most one row per calendar day per
customer) is ordered over the whole customer. Transition counting is a
partial-then-final aggregate over at most 81 keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.functions.columns import sig4

# Matrix order of the nine states: gap letter S/M/L, then spend letter L/E/G.
STATES = ["SL", "SE", "SG", "ML", "ME", "MG", "LL", "LE", "LG"]


def current_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the latest delivery wins.

    The winner has the greatest ``loaded_at``; ties go to the greatest
    ``amount``, then ``customer_id``, then ``txn_date``, with nulls lowest.
    A struct ``max`` is an ordinary aggregate, so re-deliveries of one
    ``txn_id`` are combined map-side before the shuffle, however many copies
    a single id has.
    """
    latest = F.max(F.struct("loaded_at", "amount", "customer_id", "txn_date"))
    return (purchases.groupBy("txn_id").agg(latest.alias("v"))
            .select("txn_id", F.col("v.customer_id").alias("customer_id"),
                    F.col("v.txn_date").alias("txn_date"),
                    F.col("v.amount").alias("amount"),
                    F.col("v.loaded_at").alias("loaded_at")))


def state_of(gap_days: Column, earlier: Column, later: Column) -> Column:
    """The two-letter state of one consecutive purchase pair."""
    gap_letter = (F.when(gap_days < 30, "S").when(gap_days < 60, "M")
                  .otherwise("L"))
    ratio = earlier / F.when(later != 0, later)
    spend_letter = (F.when(later == 0, F.when(earlier >= 0, "G").otherwise("L"))
                    .when(ratio < 0.9, "L").when(ratio < 1.1, "E")
                    .otherwise("G"))
    return F.concat(gap_letter, spend_letter)


def purchase_links(current: DataFrame) -> DataFrame:
    """Every usable purchase with its neighbours in the customer's chain.

    Output: customer_id, txn_id, txn_date, amount, step (1-based position in
    the chain), n_purchases, and prev_/next_ txn, date and amount (null at
    the ends of the chain). Rows with a null customer, date or amount are
    not part of any chain.
    """
    p = (current.select("customer_id", "txn_id", "txn_date", "amount")
         .filter(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull()
                 & F.col("amount").isNotNull()))
    in_day = Window.partitionBy("customer_id", "txn_date").orderBy("txn_id")
    p = (p.withColumn("pos", F.row_number().over(in_day))
         .withColumn("next_txn_d", F.lead("txn_id").over(in_day))
         .withColumn("next_amount_d", F.lead("amount").over(in_day))
         .withColumn("prev_txn_d", F.lag("txn_id").over(in_day))
         .withColumn("prev_amount_d", F.lag("amount").over(in_day)))

    day = F.struct("txn_id", "amount")
    days = (p.groupBy("customer_id", "txn_date")
            .agg(F.count(F.lit(1)).alias("n_day"),
                 F.min_by(day, F.col("txn_id")).alias("first"),
                 F.max_by(day, F.col("txn_id")).alias("last")))
    by_day = Window.partitionBy("customer_id").orderBy("txn_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("customer_id")
    days = (days
            .withColumn("offset", F.coalesce(F.sum("n_day").over(before), F.lit(0)))
            .withColumn("n_purchases", F.sum("n_day").over(whole))
            .withColumn("next_first", F.lead("first").over(by_day))
            .withColumn("next_date", F.lead("txn_date").over(by_day))
            .withColumn("prev_last", F.lag("last").over(by_day))
            .withColumn("prev_date", F.lag("txn_date").over(by_day))
            .select("customer_id", "txn_date", "n_day", "offset", "n_purchases",
                    "next_first", "next_date", "prev_last", "prev_date"))

    j = p.join(days, ["customer_id", "txn_date"])
    last_in_day = F.col("pos") == F.col("n_day")
    first_in_day = F.col("pos") == 1
    return j.select(
        "customer_id", "txn_id", "txn_date", "amount",
        (F.col("offset") + F.col("pos")).cast("int").alias("step"),
        F.col("n_purchases").cast("bigint").alias("n_purchases"),
        F.when(last_in_day, F.col("next_first.txn_id"))
        .otherwise(F.col("next_txn_d")).alias("next_txn"),
        F.when(last_in_day, F.col("next_date"))
        .otherwise(F.col("txn_date")).alias("next_date"),
        F.when(last_in_day, F.col("next_first.amount"))
        .otherwise(F.col("next_amount_d")).alias("next_amount"),
        F.when(first_in_day, F.col("prev_last.txn_id"))
        .otherwise(F.col("prev_txn_d")).alias("prev_txn"),
        F.when(first_in_day, F.col("prev_date"))
        .otherwise(F.col("txn_date")).alias("prev_date"),
        F.when(first_in_day, F.col("prev_last.amount"))
        .otherwise(F.col("prev_amount_d")).alias("prev_amount"),
    )


def state_sequences(links: DataFrame) -> DataFrame:
    """One row per consecutive purchase pair: its step, gap and state."""
    pairs = links.filter(F.col("next_txn").isNotNull())
    gap = F.datediff("next_date", "txn_date")
    return pairs.select(
        "customer_id", "step", F.col("txn_id").alias("from_txn"),
        F.col("next_txn").alias("to_txn"), gap.cast("int").alias("gap_days"),
        state_of(gap, F.col("amount"), F.col("next_amount")).alias("state"))


def transitions(links: DataFrame) -> DataFrame:
    """One row per transition: the state into a purchase and the state out of it, and the
    day of the last of its three purchases."""
    inner = links.filter(F.col("prev_txn").isNotNull() & F.col("next_txn").isNotNull())
    return inner.select(
        "customer_id", "step", F.col("next_date").alias("last_date"),
        state_of(F.datediff("txn_date", "prev_date"), F.col("prev_amount"),
                 F.col("amount")).alias("from_state"),
        state_of(F.datediff("next_date", "txn_date"), F.col("amount"),
                 F.col("next_amount")).alias("to_state"))


def transition_counts(links: DataFrame) -> DataFrame:
    """Count each (from_state, to_state) that occurs."""
    return (transitions(links).groupBy("from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("n")))


def state_grid(spark: SparkSession) -> DataFrame:
    """The 81 (from_state, to_state) cells with their matrix positions."""
    cells = [(i + 1, a, j + 1, b) for i, a in enumerate(STATES)
             for j, b in enumerate(STATES)]
    return spark.createDataFrame(
        cells, "from_no int, from_state string, to_no int, to_state string")


def transition_matrix(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """Smoothed, row-normalised 9x9 matrix as 81 rows.

    A row that has any zero cell gets 1 added to all nine cells; a row with no
    counts at all therefore becomes 1/9 everywhere. ``counts`` has at most 81
    rows (one per cell), so the grid join is broadcast.
    """
    summed = counts.groupBy("from_state", "to_state").agg(F.sum("n").alias("n"))
    grid = state_grid(spark).join(F.broadcast(summed), ["from_state", "to_state"], "left")
    row = Window.partitionBy("from_state")
    cell = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    smoothed = F.when(F.min(cell).over(row) == 0, cell + 1).otherwise(cell)
    return (grid.withColumn("c", smoothed)
            .select("from_no", "to_no", "from_state", "to_state",
                    (F.col("c") / F.sum("c").over(row)).alias("probability")))


def monthly_matrices(links: DataFrame) -> DataFrame:
    """One smoothed matrix per month in which a transition ended: 81 rows with count and probability.

    Counts are combined before the shuffle, at most 81 rows per month; the cells that a month
    lacks are filled in from its own row, so months are never joined with a grid.
    """
    month = F.trunc("last_date", "month").alias("month")
    counts = transitions(links).groupBy(month, "from_state", "to_state").agg(F.count("*").alias("n"))
    per_month = counts.groupBy("month").agg(F.map_from_entries(F.collect_list(
        F.struct(F.concat("from_state", "to_state"), "n"))).alias("found"))
    cells = F.array(*[F.struct(F.lit(a).alias("from_state"), F.lit(b).alias("to_state")) for a in STATES for b in STATES])
    grid = per_month.select("month", "found", F.explode(cells).alias("c")).select(
        "month", "c.from_state", "c.to_state",
        F.coalesce(F.try_element_at("found", F.concat("c.from_state", "c.to_state")), F.lit(0)).alias("n"))
    row = Window.partitionBy("month", "from_state")
    smoothed = F.col("n") + F.when(F.min("n").over(row) == 0, 1.0).otherwise(0.0)
    return grid.withColumn("c", smoothed).select(
        "month", "from_state", "to_state", "n", (F.col("c") / F.sum("c").over(row)).alias("probability"))


def backtest(spark: SparkSession, past: DataFrame, later: DataFrame) -> DataFrame:
    """How well the matrix of ``past`` counts forecasts ``later`` ones (from_state, to_state, n): nine rows.

    All tables here have at most 81 rows. Ties go to the earlier state in matrix order.
    """
    matrix = transition_matrix(spark, past).join(later.select("from_state", "to_state", "n"), ["from_state", "to_state"], "left")
    place = F.create_map(*[F.lit(x) for i, state in enumerate(STATES) for x in (state, i)])
    frequent = past.groupBy("to_state").agg(F.sum("n").alias("n")).agg(
        F.max(F.struct("n", -place[F.col("to_state")], "to_state"))["to_state"]).first()[0] or STATES[0]
    n = F.coalesce("n", F.lit(0))
    row = Window.partitionBy("from_state")
    best = F.max(F.struct("probability", -F.col("to_no"), "to_state")).over(row)["to_state"]
    return (matrix.withColumn("forecast", best).groupBy("from_no", "from_state", "forecast").agg(
        F.sum(n).alias("n_test"), F.sum(F.when(F.col("to_state") == F.col("forecast"), n).otherwise(0)).alias("n_correct"),
        F.sum(F.when(F.col("to_state") == frequent, n).otherwise(0)).alias("n_baseline"),
        F.sum(-F.log("probability") * n).alias("loss")).orderBy("from_no").select(
            "from_state", "forecast", "n_test", "n_correct", "n_baseline",
            (F.col("loss") / F.nullif("n_test", F.lit(0))).alias("log_loss")))


def matrix_wide(matrix: DataFrame) -> DataFrame:
    """Nine printable rows, probabilities to four significant digits."""
    wide = (matrix.groupBy("from_no", "from_state").pivot("to_state", STATES)
            .agg(F.first(sig4(F.col("probability")))))
    return wide.select(F.col("from_no").alias("row_no"), "from_state", *STATES)


def next_state_forecast(links: DataFrame, matrix: DataFrame) -> DataFrame:
    """Each customer's latest state and the most probable state after it.

    Ties between next states go to the earlier state in matrix order. The best
    next state per source state is a 9-row table, broadcast to the customers.
    """
    last_pair = links.filter(F.col("step") == F.col("n_purchases") - 1)
    last = last_pair.select(
        "customer_id",
        state_of(F.datediff("next_date", "txn_date"), F.col("amount"),
                 F.col("next_amount")).alias("last_state"))
    best = (matrix.groupBy("from_state")
            .agg(F.max_by(F.struct("to_state", "probability"),
                          F.struct(F.col("probability"), -F.col("to_no"))).alias("b"))
            .select(F.col("from_state").alias("last_state"),
                    F.col("b.to_state").alias("next_state"),
                    F.col("b.probability").alias("probability")))
    return last.join(F.broadcast(best), "last_state").select(
        "customer_id", "last_state", "next_state", "probability")


def counts_as_lines(counts: DataFrame) -> DataFrame:
    """Text form of the counts: ``from,to<TAB>count``."""
    return counts.select(F.format_string("%s,%s\t%d", "from_state", "to_state", "n")
                         .alias("value"))


def _spelled_state(text: Column) -> Column:
    return F.concat(F.substring(text, 1, 1),
                    F.regexp_replace(F.substring(text, 2, 1), "M", "E"))


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Counts from ``from,to<TAB>count`` lines; malformed lines are skipped.

    A line counts when it splits on TAB into exactly two fields, the first two
    valid states joined by a comma and the second a non-negative integer. A
    spend letter ``M`` (an older spelling of "about equal") is read as ``E``.
    Repeated pairs add up.
    """
    fields = F.split(F.col("line"), "\t", -1)
    pair = F.get(fields, F.lit(0))
    number = F.get(fields, F.lit(1))
    state_re = "[SML][LEGM]"
    ok = ((F.size(fields) == 2) & pair.rlike(f"^{state_re},{state_re}\\z")
          & number.rlike("^[0-9]+\\z") & number.try_cast("bigint").isNotNull())
    parsed = lines.filter(F.coalesce(ok, F.lit(False))).select(
        _spelled_state(F.substring(pair, 1, 2)).alias("from_state"),
        _spelled_state(F.substring(pair, 4, 2)).alias("to_state"),
        number.try_cast("bigint").alias("n"))
    return parsed.groupBy("from_state", "to_state").agg(F.sum("n").alias("n"))
