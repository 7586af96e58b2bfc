"""Column expressions shared by the jobs.

All of these are built from ``pyspark.sql.functions`` so that they stay
inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with an optional exponent, as in 1.5e-05.
DECIMAL_EXP_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A base-10 integer with an optional sign.
INTEGER_RE = r"^[+-]?[0-9]+\z"


def unit_hash(key: Column | str, seed: str | int) -> Column:
    """A reproducible uniform number in [0, 1) for a row key.

    The first eight hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    32-bit integer and divided by 2^32. It depends only on the key, never on
    partitioning or row order, so train/test splits and samples are stable
    across reruns and engines.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    prefix = F.substring(F.md5(text), 1, 8)
    return F.conv(prefix, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def strip_line(line: Column | str) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(line, "^\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")


def trim_space(text: Column) -> Column:
    """Trim white space (spaces, tabs and other blanks) at both ends."""
    return F.regexp_replace(text, "^\\s+|\\s+\\z", "")


def is_decimal(text: Column, exponent: bool = False) -> Column:
    pattern = DECIMAL_EXP_RE if exponent else DECIMAL_RE
    return F.coalesce(text.rlike(pattern), F.lit(False))


def parse_long(text: Column) -> Column:
    """A base-10 64-bit integer, or NULL for anything else (overflow included)."""
    return F.when(F.coalesce(text.rlike(INTEGER_RE), F.lit(False)),
                  text.try_cast("bigint"))


def parse_double(text: Column, exponent: bool = False) -> Column:
    """A decimal number as double, or NULL when the text is not one."""
    return F.when(is_decimal(text, exponent), text.try_cast("double"))


def weights_literal(weights: list[float]) -> Column:
    """A constant array<double> of model weights.

    It travels as one JSON string that the optimizer folds into an array
    literal, which keeps building a plan with thousands of weights cheap (the
    gradient-descent loops build one plan per step).
    """
    return F.from_json(F.lit(json.dumps([float(x) for x in weights])), "array<double>")


def dot_sparse(indices: Column, values: Column, weights: list[float]) -> Column:
    """Dot product of a sparse vector (zero-based indices) with fixed weights."""
    w = weights_literal(weights)
    return F.aggregate(
        F.arrays_zip(indices.alias("i"), values.alias("v")), F.lit(0.0),
        lambda acc, e: acc + e["v"] * F.element_at(w, e["i"] + 1))


def dot_dense(values: Column, weights: list[float]) -> Column:
    """Dot product of a dense array with fixed weights."""
    terms = [F.element_at(values, i + 1) * F.lit(float(x))
             for i, x in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def sig4(value: Column) -> Column:
    """Four significant digits, trailing zeros kept (0.2000, 1.234e-05).

    Java's ``%.4g`` rounds half-up on the decimal value and switches to
    scientific notation below 1e-4, which is the printed matrix format.
    """
    return F.format_string("%.4g", value)
