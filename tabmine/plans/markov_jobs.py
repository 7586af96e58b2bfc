"""Jobs of the purchase Markov chain, from the purchase log to the matrix.

Each job takes a session and the folder holding the input tables, runs one
lazy plan, writes what the job is meant to leave behind below the shared
folder (``spark.checkpoint.dir``), and returns its result as a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the input
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.operators import markov
from tabmine.session import run_dir
from tabmine.sources import tables
from tabmine.sources.lines import transaction_lines

log = logging.getLogger(__name__)


def _links(spark: SparkSession, folder: str) -> DataFrame:
    current = markov.current_purchases(tables.purchases(spark, folder))
    return markov.purchase_links(current)


def purchases_current(spark: SparkSession, folder: str,
                      existing: str | None = None) -> DataFrame:
    """Merge the purchase log into the current table, one row per txn_id.

    When ``existing`` names a current table written earlier, the log is
    merged into it; the merge rule is a maximum, so merging the same log
    again leaves the table unchanged.
    """
    log = tables.purchases(spark, folder)
    if existing is not None:
        log = log.unionByName(spark.read.parquet(existing))
    out = run_dir(spark, "purchases_current")
    markov.current_purchases(log).write.parquet(out)
    return spark.read.parquet(out)


def purchase_state_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per consecutive purchase pair of each customer: step, both purchase ids,
    whole-day gap and the two-letter state."""
    return markov.state_sequences(_links(spark, folder))


def markov_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each state follows another within one customer's chain."""
    return markov.transition_counts(_links(spark, folder))


def markov_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 81-cell matrix straight from the purchase log (no files written)."""
    counts = markov.transition_counts(_links(spark, folder))
    return markov.transition_matrix(spark, counts).select(
        "from_state", "to_state", "probability")


def purchase_markov_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: log, counts written as text part files, read back, matrix."""
    out = run_dir(spark, "purchase_markov_matrix")
    counts = markov.transition_counts(_links(spark, folder))
    markov.counts_as_lines(counts).coalesce(1).write.text(f"{out}/counts")
    lines = (spark.read.option("pathGlobFilter", "part*").text(f"{out}/counts")
             .withColumnRenamed("value", "line"))
    matrix = markov.transition_matrix(spark, markov.parse_count_lines(lines))
    matrix.write.parquet(f"{out}/matrix")
    return spark.read.parquet(f"{out}/matrix").select(
        "from_state", "to_state", "probability")


def markov_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The smoothed matrix as nine printable rows, probabilities to four significant digits."""
    counts = markov.transition_counts(_links(spark, folder))
    return markov.matrix_wide(markov.transition_matrix(spark, counts))


def customer_next_state_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest state and the most probable next state with its probability."""
    links = _links(spark, folder).persist()
    matrix = markov.transition_matrix(spark, markov.transition_counts(links))
    return markov.next_state_forecast(links, matrix)


def customer_state_sequences_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The transition matrix of every month, to see whether buying behaviour drifts over time."""
    return markov.monthly_matrices(_links(spark, folder))


FORECAST_FROM = "2024-01-01"


def markov_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: the matrix of the transitions before 2024 forecasts the later ones.

    For each state: the forecast next state, how many later transitions left it and how many went where forecast,
    beside always naming the most frequent state, and the mean negative log probability of what happened.
    """
    dated = markov.transitions(_links(spark, folder)).withColumn("later", F.col("last_date") >= F.lit(FORECAST_FROM).cast("date"))
    counts = tables.stored(dated.groupBy("later", "from_state", "to_state").agg(F.count("*").alias("n")), "markov_backtest")
    return markov.backtest(spark, counts.filter("NOT later"), counts.filter("later"))


def _count_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.raw_lines(spark, folder, "markov/counts/")
    last_segment = F.element_at(F.split("path", "/"), -1)
    return lines.filter(last_segment.startswith("part"))


def read_transition_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Counts reloaded from ``from,to<TAB>count`` part files; other files and malformed lines
    are skipped."""
    return markov.parse_count_lines(_count_file_lines(spark, folder))


def count_files_to_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: counts left by an earlier run to the smoothed matrix.

    The nine printable rows are written beside the 81-row matrix.
    """
    out = run_dir(spark, "count_files_to_matrix")
    counts = markov.parse_count_lines(_count_file_lines(spark, folder))
    matrix = markov.transition_matrix(spark, counts).persist()
    matrix.select("from_state", "to_state", "probability").write.parquet(f"{out}/matrix")
    markov.matrix_wide(matrix).orderBy("row_no").write.parquet(f"{out}/printed")
    printed = spark.read.parquet(f"{out}/printed").orderBy("row_no").collect()
    log.info("transition matrix:\n%s", "\n".join(
        " ".join([r["from_state"]] + [r[s] for s in markov.STATES]) for r in printed))
    matrix.unpersist()
    return spark.read.parquet(f"{out}/matrix")


def read_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases from landing CSV lines; the rest is quarantined."""
    out = run_dir(spark, "read_transaction_lines")
    parsed = transaction_lines(tables.raw_lines(spark, folder, "landing/txn/")).persist()
    parsed.filter(~F.col("valid")).select("path", "line_no", "line") \
        .write.parquet(f"{out}/quarantine")
    parsed.filter("valid").drop("valid", "line").write.parquet(f"{out}/purchases")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/purchases")


# Plain-SQL statements of the same results, over tables named as the inputs.

CURRENT_PURCHASES_SQL = """
SELECT txn_id, customer_id, txn_date, amount, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC NULLS LAST,
         amount DESC NULLS LAST, customer_id DESC NULLS LAST, txn_date DESC NULLS LAST) AS rn
  FROM purchases) WHERE rn = 1
"""

_CHAIN_SQL = f"""
WITH cur AS ({CURRENT_PURCHASES_SQL}),
p AS (SELECT * FROM cur WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
      AND amount IS NOT NULL),
s AS (SELECT customer_id, txn_id, txn_date, amount,
        row_number() OVER w AS step, count(*) OVER (PARTITION BY customer_id) AS n_purchases,
        lead(txn_id) OVER w AS next_txn, lead(txn_date) OVER w AS next_date,
        lead(amount) OVER w AS next_amount
      FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date, txn_id)),
pairs AS (SELECT customer_id, step, n_purchases, txn_id AS from_txn, next_txn AS to_txn,
        CAST(next_date - txn_date AS INTEGER) AS gap_days,
        (CASE WHEN next_date - txn_date < 30 THEN 'S' WHEN next_date - txn_date < 60 THEN 'M'
              ELSE 'L' END) ||
        (CASE WHEN next_amount = 0 THEN (CASE WHEN amount >= 0 THEN 'G' ELSE 'L' END)
              WHEN amount / next_amount < 0.9 THEN 'L'
              WHEN amount / next_amount < 1.1 THEN 'E' ELSE 'G' END) AS state
      FROM s WHERE next_txn IS NOT NULL),
trans AS (SELECT a.state AS from_state, b.state AS to_state
      FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND b.step = a.step + 1),
counts AS (SELECT from_state, to_state, count(*) AS n FROM trans GROUP BY 1, 2)
"""

PURCHASE_STATE_SEQUENCES_SQL = _CHAIN_SQL + """
SELECT customer_id, CAST(step AS INTEGER) AS step, from_txn, to_txn, gap_days, state FROM pairs
"""

TRANSITION_COUNTS_SQL = _CHAIN_SQL + "SELECT from_state, to_state, n FROM counts"

_STATES_SQL = """
states AS (SELECT * FROM (VALUES (1,'SL'),(2,'SE'),(3,'SG'),(4,'ML'),(5,'ME'),(6,'MG'),
  (7,'LL'),(8,'LE'),(9,'LG')) AS t(no, state)),
grid AS (SELECT a.no AS from_no, a.state AS from_state, b.no AS to_no, b.state AS to_state
  FROM states a, states b),
cells AS (SELECT g.*, CAST(coalesce(c.n, 0) AS DOUBLE) AS n FROM grid g
  LEFT JOIN counts c ON g.from_state = c.from_state AND g.to_state = c.to_state),
smooth AS (SELECT *, CASE WHEN min(n) OVER (PARTITION BY from_state) = 0 THEN n + 1
  ELSE n END AS c FROM cells),
matrix AS (SELECT from_no, to_no, from_state, to_state,
  c / sum(c) OVER (PARTITION BY from_state) AS probability FROM smooth)
"""

PURCHASE_MARKOV_MATRIX_SQL = _CHAIN_SQL + "," + _STATES_SQL + \
    "SELECT from_state, to_state, probability FROM matrix"

CUSTOMER_NEXT_STATE_SQL = _CHAIN_SQL + "," + _STATES_SQL + """,
best AS (SELECT from_state, to_state, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY from_state ORDER BY probability DESC, to_no) AS r
  FROM matrix) WHERE r = 1)
SELECT p.customer_id, p.state AS last_state, b.to_state AS next_state, b.probability
FROM pairs p JOIN best b ON p.state = b.from_state WHERE p.step = p.n_purchases - 1
"""

MONTHLY_MATRICES_SQL = _CHAIN_SQL + "," + _STATES_SQL + """,
ends AS (SELECT CAST(date_trunc('month', l.txn_date) AS DATE) AS month, a.state AS from_state, b.state AS to_state
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND b.step = a.step + 1
  JOIN cur l ON l.txn_id = b.to_txn),
monthly AS (SELECT month, from_state, to_state, count(*) AS n FROM ends GROUP BY ALL),
filled AS (SELECT m.month, g.from_state, g.to_state, coalesce(c.n, 0) AS n
  FROM (SELECT DISTINCT month FROM ends) m CROSS JOIN grid g
  LEFT JOIN monthly c ON c.month = m.month AND c.from_state = g.from_state AND c.to_state = g.to_state),
raised AS (SELECT *, n + CASE WHEN min(n) OVER (PARTITION BY month, from_state) = 0 THEN 1 ELSE 0 END AS c FROM filled)
SELECT month, from_state, to_state, n, c / sum(c) OVER (PARTITION BY month, from_state) AS probability FROM raised
"""

_COUNT_FILES_SQL = """
WITH l AS (SELECT line, string_split(line, chr(9)) AS f FROM raw_lines
  WHERE starts_with(path, 'markov/counts/')
    AND starts_with(string_split(path, '/')[-1], 'part')),
ok AS (SELECT f[1] AS pair, CAST(f[2] AS BIGINT) AS n FROM l
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[SML][LEGM],[SML][LEGM]')
    AND regexp_full_match(f[2], '[0-9]+')),
counts AS (SELECT substr(pair, 1, 1) || replace(substr(pair, 2, 1), 'M', 'E') AS from_state,
  substr(pair, 4, 1) || replace(substr(pair, 5, 1), 'M', 'E') AS to_state, sum(n) AS n
  FROM ok GROUP BY 1, 2)
"""

READ_TRANSITION_COUNT_FILES_SQL = _COUNT_FILES_SQL + "SELECT * FROM counts"

COUNT_FILES_TO_MATRIX_SQL = _COUNT_FILES_SQL + "," + _STATES_SQL + \
    "SELECT from_state, to_state, probability FROM matrix"

MARKOV_FORECAST_BACKTEST_SQL = _CHAIN_SQL + """,
dated AS (SELECT a.state AS from_state, b.state AS to_state, l.txn_date >= DATE '2024-01-01' AS later
  FROM pairs a JOIN pairs b ON a.customer_id = b.customer_id AND b.step = a.step + 1 JOIN cur l ON l.txn_id = b.to_txn),
past AS (SELECT from_state, to_state, count(*) AS n FROM dated WHERE NOT later GROUP BY ALL),
""" + _STATES_SQL.replace("counts c", "past c") + """,
best AS (SELECT from_state, to_state AS forecast FROM matrix
  QUALIFY row_number() OVER (PARTITION BY from_state ORDER BY probability DESC, to_no) = 1),
frequent AS (SELECT to_state FROM matrix m LEFT JOIN past USING (from_state, to_state)
  GROUP BY to_state, to_no ORDER BY sum(coalesce(n, 0)) DESC, to_no LIMIT 1)
SELECT b.from_state, forecast, count(d.to_state) AS n_test, count(CASE WHEN d.to_state = forecast THEN 1 END) AS n_correct,
  count(CASE WHEN d.to_state = (SELECT to_state FROM frequent) THEN 1 END) AS n_baseline, avg(-ln(m.probability)) AS log_loss
FROM best b LEFT JOIN dated d ON d.from_state = b.from_state AND d.later
LEFT JOIN matrix m ON m.from_state = d.from_state AND m.to_state = d.to_state GROUP BY b.from_state, forecast
"""
