"""Parsers for text lines dropped in landing folders.

Every parser takes a DataFrame of ``path, line_no, line`` (one row per line
of a landing file) and returns the same rows with typed fields and a boolean
``valid``. Jobs write the valid rows to a typed table and the rest, with
path, line number and the raw text, to a quarantine, so no line is lost.

Parsing is a row-local projection of built-in string functions: it runs in
the scan's stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabmine.functions.columns import (
    INTEGER_RE, is_decimal, parse_double, parse_long, strip_line, trim_space)

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Fuel types the price models know, with the two indicator columns each gets.
FUEL_CODES = {"CNG": (1, 0), "Diesel": (0, 1), "Petrol": (0, 0)}


def _all(arr: Column, test) -> Column:
    return F.coalesce(F.forall(arr, test), F.lit(False))


def transaction_lines(lines: DataFrame) -> DataFrame:
    """``customer,txn,yyyy-MM-dd,amount`` lines to typed purchases."""
    f = F.split(strip_line("line"), ",", -1)
    cust, txn, day, amount = (F.trim(F.get(f, F.lit(i))) for i in range(4))
    date = F.when(day.rlike(DATE_RE), F.try_to_date(day, "yyyy-MM-dd"))
    amount_ok = amount.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z")
    valid = ((F.size(f) == 4) & (cust != "") & (txn != "") & date.isNotNull()
             & F.coalesce(amount_ok, F.lit(False)))
    valid = F.coalesce(valid, F.lit(False))
    return lines.select(
        "path", "line_no", "line", valid.alias("valid"),
        F.when(valid, cust).alias("customer_id"), F.when(valid, txn).alias("txn_id"),
        F.when(valid, date).alias("txn_date"),
        F.when(valid, amount.try_cast("double")).alias("amount"))


def _tokens(pattern: str) -> Column:
    return F.split(trim_space(strip_line("line")), pattern, -1)


def rating_lines(lines: DataFrame) -> DataFrame:
    """``user item rating`` lines, separated by commas, spaces or tabs."""
    f = _tokens("[, \\t]+")
    user, item = parse_long(F.get(f, F.lit(0))), parse_long(F.get(f, F.lit(1)))
    rating = parse_double(F.get(f, F.lit(2)))
    valid = F.coalesce((F.size(f) == 3) & user.isNotNull() & item.isNotNull()
                       & rating.isNotNull(), F.lit(False))
    return lines.select(
        "path", "line_no", "line", valid.alias("valid"),
        F.when(valid, user).alias("user_id"), F.when(valid, item).alias("item_id"),
        F.when(valid, rating).alias("rating"))


def adjacency_lines(lines: DataFrame) -> DataFrame:
    """Friend lists written ``p,f1 f2`` or ``p f1,f2``: one person, then friends."""
    f = _tokens("[, \\t]+")
    ids = F.transform(f, lambda t: F.when(t.rlike(INTEGER_RE), t.try_cast("bigint")))
    valid = _all(ids, lambda x: x.isNotNull()) & (F.size(f) >= 1)
    return lines.select(
        "path", "line_no", "line", valid.alias("valid"),
        F.when(valid, F.get(ids, F.lit(0))).alias("person"),
        F.when(valid, F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0))))
        .alias("friends"))


def libsvm_lines(lines: DataFrame) -> DataFrame:
    """``label index:value ...`` lines; indices become zero-based."""
    f = _tokens(" +")
    label = parse_double(F.get(f, F.lit(0)))
    pairs = F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))
    pair_re = (r"^[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    shaped = _all(pairs, lambda t: t.rlike(pair_re))
    idx = F.transform(pairs, lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    vals = F.transform(pairs, lambda t: F.substring_index(t, ":", -1).try_cast("double"))
    ascending = idx == F.array_sort(F.array_distinct(idx))
    positive = _all(idx, lambda i: i.isNotNull() & (i > 0))
    valid = F.coalesce(label.isNotNull() & shaped & positive & ascending
                       & _all(vals, lambda v: v.isNotNull()), F.lit(False))
    return lines.select(
        "path", "line_no", "line", valid.alias("valid"),
        F.when(valid, label).alias("label"),
        F.when(valid, F.transform(idx, lambda i: i - 1)).alias("indices"),
        F.when(valid, vals).alias("vals"))


def labeled_vector_lines(lines: DataFrame) -> DataFrame:
    """``label,f1 f2 ...`` lines to a label and a dense feature array."""
    text = trim_space(strip_line("line"))
    has_comma = F.instr(text, ",") > 0
    label_text = F.substring_index(text, ",", 1)
    rest = F.substring(text, F.instr(text, ",") + 1, 1 << 30)
    parts = F.split(rest, " +", -1)
    feats = F.transform(parts, lambda t: parse_double(t))
    valid = F.coalesce(has_comma & is_decimal(label_text)
                       & _all(parts, lambda t: is_decimal(t)), F.lit(False))
    return lines.select(
        "path", "line_no", "line", valid.alias("valid"),
        F.when(valid, label_text.try_cast("double")).alias("label"),
        F.when(valid, feats).alias("features"),
        F.when(valid, F.size(feats)).cast("int").alias("width"))


WEATHER_FIELDS = ["outlook", "temperature", "humidity", "wind", "play"]


def categorical_lines(lines: DataFrame) -> DataFrame:
    """Comma-separated weather categories, class last, kept exactly as written."""
    f = F.split(strip_line("line"), ",", -1)
    valid = F.coalesce((F.size(f) == 5) & _all(f, lambda t: t != ""), F.lit(False))
    return lines.select(
        "path", "line_no", "line", valid.alias("valid"),
        *[F.when(valid, F.get(f, F.lit(i))).alias(name) for i, name in enumerate(WEATHER_FIELDS)])


CAR_NUMERIC = ["price", "age", "km", "hp", "met_color", "automatic", "cc", "doors", "weight"]


def fuel_indicators(fuel: Column) -> tuple[Column, Column]:
    """(fuel_cng, fuel_diesel) for a known fuel type, NULLs for any other."""
    cng = F.when(fuel == "CNG", 1).when(fuel == "Diesel", 0).when(fuel == "Petrol", 0)
    diesel = F.when(fuel == "CNG", 0).when(fuel == "Diesel", 1).when(fuel == "Petrol", 0)
    return cng, diesel


def car_lines(lines: DataFrame) -> DataFrame:
    """Car CSV lines (header lines are dropped) with fuel as two indicators."""
    f = F.split(strip_line("line"), ",", -1)
    header = F.coalesce(F.get(f, F.lit(3)) == "FuelType", F.lit(False))
    pos = {"price": 0, "age": 1, "km": 2, "hp": 4, "met_color": 5, "automatic": 6,
           "cc": 7, "doors": 8, "weight": 9}
    nums = {k: parse_double(F.get(f, F.lit(i))) for k, i in pos.items()}
    cng, diesel = fuel_indicators(F.get(f, F.lit(3)))
    valid = (F.size(f) == 10) & cng.isNotNull()
    for c in nums.values():
        valid = valid & c.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    out = lines.filter(~header).select(
        "path", "line_no", "line", valid.alias("valid"),
        *[F.when(valid, nums[k]).alias(k) for k in ("price", "age", "km")],
        F.when(valid, cng).cast("double").alias("fuel_cng"),
        F.when(valid, diesel).cast("double").alias("fuel_diesel"),
        *[F.when(valid, nums[k]).alias(k)
          for k in ("hp", "met_color", "automatic", "cc", "doors", "weight")])
    return out
