"""Finds personal data and the words in the same documents that give its owner away.

Four kinds of value are found by pattern and checked: e-mail addresses, IPv4 addresses,
payment cards (Luhn) and international phone numbers. These are the protected entities.

A name in the text of a phone number identifies its owner as well as the number does. How much a
term reveals is estimated from the whole corpus: with document frequencies n, the pointwise
mutual information log(N n(term, entity) / (n(term) n(entity))) is the part of the entity's
information content log(N / n(entity)) that the term discloses. Terms that share at least two
documents with an entity and disclose ``GENERALISE_FROM`` of it are replaced by a general label,
from ``REMOVE_FROM`` on they are removed, wherever they stand in a document with that entity.

Built from DataFrame and SQL functions only. Offsets are code points, ends exclusive. Null
and empty texts hold nothing. Repeated rows each get their own result. Columns other than
``doc_id`` and ``text`` are never read. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmine.llm.tables import stored
from tabmine.sources.tables import read_table

# A run of letters or digits is tried from its first character only (or where the last match
# ended), and never given back, so long runs cost one pass.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
#: A word of letters, with the punctuation that may follow it.
TERM = r"\p{L}{3,}(?=[.,;:!?)]*"
LEAST_DOCUMENTS = 2
GENERALISE_FROM = 0.6
REMOVE_FROM = 0.8
SPACES = r"[\x20\x09-\x0D]"


def holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is a value of that kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # At most three digits after leading zeros, so the parts fit an integer.
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        each = F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), lambda d, i: F.when(
            i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)))
        luhn = F.aggregate(each, F.lit(0), lambda a, d: a + d) % 10 == 0
        return F.when(F.length(digits) <= 19, luhn).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def base_matches(docs: DataFrame) -> DataFrame:
    """row, doc_id, the text if anything matches and, per kind, an array of every pattern match."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {kind: F.when(F.col("text").contains({"email": "@", "phone": "+", "ip": "."}.get(kind, "")),
                      F.regexp_extract_all("text", F.lit(pattern), F.lit(0))) for kind, pattern in PATTERNS.items()})
    rows = rows.withColumns({f"{kind}_parts": F.when(F.size(kind) > 0, F.split("text", pattern, -1))
                             for kind, pattern in PATTERNS.items()})

    def around(kind: str) -> Column:
        parts = F.col(f"{kind}_parts")
        return F.transform(F.when(F.size(kind) > 0, F.col(kind)), lambda value, i: F.struct(
            value.alias("value"), F.length(F.get(parts, i)).alias("gap"), holds(kind, value).alias("holds")))

    text = F.when(F.greatest(*[F.coalesce(F.size(k), F.lit(0)) for k in PATTERNS]) > 0, F.col("text")).alias("text")
    return rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", text, *[around(k).alias(k) for k in PATTERNS])


def located(matches: DataFrame) -> DataFrame:
    """One row per value found: row, kind, value, start, end."""
    found = None
    for kind in PATTERNS:
        one = matches.filter(F.size(kind) > 0).select("row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("at", "m"))
        found = one if found is None else found.unionByName(one)
    upto = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("m.gap") + F.length("m.value")).over(upto)
    return found.withColumn("end", end).filter("m.holds").select(
        "row", "kind", "m.value", (F.col("end") - F.length("m.value")).alias("start"), "end")


def _terms(text: Column) -> Column:
    """The distinct terms of a text."""
    found = F.regexp_extract_all(text, F.lit(f"(?<![^\\x20\\x09-\\x0D]){TERM}(?:{SPACES}|$))"), F.lit(0))
    return F.array_distinct(F.transform(found, F.lower))


def revealing_terms(docs: DataFrame, matches: DataFrame, values: DataFrame) -> DataFrame:
    """Occurrences of terms that disclose an entity of their document: row, kind, start, end, disclosed."""
    # A value in fewer documents shares too few with any term.
    entities = values.groupBy("kind", "value").agg(F.countDistinct("row").alias("n_value")).filter(
        F.col("n_value") >= LEAST_DOCUMENTS)
    held = values.select("row", "kind", "value").distinct().join(entities, ["kind", "value"]).groupBy("row").agg(
        F.collect_list(F.struct("kind", "value")).alias("held"))
    texts = stored(matches.select("row", "text").join(held, "row"), "texts-with-entities")
    pairs = texts.select("row", "held", F.explode(_terms(F.col("text"))).alias("term")).select(
        "row", "term", F.explode("held").alias("e")).select("row", "term", "e.*")
    together = pairs.groupBy("kind", "value", "term").agg(F.count("*").alias("n_both")).filter(
        F.col("n_both") >= LEAST_DOCUMENTS)
    frequency = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.count()
    disclosed = (F.log(total * F.col("n_both") / (F.col("n_term") * F.col("n_value"))) /
                 F.nullif(F.log(total / F.col("n_value")), F.lit(0.0)))
    telling = stored(together.join(entities, ["kind", "value"]).join(frequency, "term").select(
        "kind", "value", "term", disclosed.alias("disclosed")).filter(F.col("disclosed") >= GENERALISE_FROM), "telling-terms")
    marked = stored(pairs.join(telling, ["kind", "value", "term"]).groupBy("row", "term").agg(
        F.max("disclosed").alias("disclosed")), "marked-terms")
    words = texts.join(marked.select("row").distinct(), "row", "left_semi").select(
        "row", F.posexplode(F.split("text", SPACES)).alias("at", "word"))
    upto = Window.partitionBy("row").orderBy("at")
    start = F.sum(F.length("word") + 1).over(upto) - F.length("word") - 1
    found = words.withColumn("start", start).withColumn("found", F.regexp_extract("word", f"^{TERM}$)", 0)).filter("found != ''")
    return found.withColumn("term", F.lower("found")).join(marked, ["row", "term"]).select(
        "row", F.lit("term").alias("kind"), "start", (F.col("start") + F.length("found")).alias("end"), "disclosed")


def personal_spans(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id and ``spans``, an array of (start, order, kind, end, disclosed)."""
    matches = stored(base_matches(docs), "pattern-matches")
    values = stored(located(matches), "personal-values")
    spans = values.select("row", "kind", "start", "end", F.lit(None).cast("double").alias("disclosed")).unionByName(
        revealing_terms(docs, matches, values))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.col("start").cast("long").alias("start"), order.alias("order"), "kind", F.col("end").cast("long").alias("end"),
        "disclosed"))).alias("spans"))
    return matches.select("row", "doc_id").join(spans, "row", "left").select("doc_id", F.coalesce(
        "spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with every value and generalised term replaced by its kind, and removed terms gone."""
    kept = F.filter(spans, lambda s, i: (i == 0) | (s["start"] >= F.array_max(F.transform(
        F.slice(spans, 1, F.greatest(i, F.lit(1))), lambda p: p["end"]))))

    def piece(s: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get(kept, i - 1)["end"]).otherwise(0)
        label = F.when(s["disclosed"] >= REMOVE_FROM, "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.concat(F.substring(text, begin + 1, s["start"] - begin), label)
    last = F.coalesce(F.try_element_at(kept, F.lit(-1))["end"], F.lit(0))
    return F.concat(F.array_join(F.transform(kept, piece), ""), F.substring(text, last + 1, F.length(text)))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_spans(read_table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in KINDS if kind != "term"],
                        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), count("term"))
