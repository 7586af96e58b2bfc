"""Conversion of legacy ARC web archives to WARC, and a reader for the result.

An ARC file opens with a version block whose second line names the fields of every record
header after it: five in version 1, ten in version 2. A record is such a header line and
as many bytes as it declares. The converter reads headers by those names, follows the
declared lengths, and writes WARC 1.0 records with the identifiers, dates, types and
digests that ARC lacks.

Of records whose payloads are equal and at least ``least_bytes`` long, one is written as a
``response``; the others become ``revisit`` records that name it and hold no payload. Shorter
payloads are always responses. Which record is the response is up to ``prefer``, a column
over url, archived_at, http_head and record_id; the largest value wins.

Archives are read twice: first to decide on revisits, from sizes and digests alone, then to write each
file's records with these decisions. So payloads never leave the task that reads them. Payloads
count as equal by SHA-256; the SHA-1 digest, for which different files with one value are known,
is only written into the header.

Archives may be plain or gzip-compressed. One file is read by one task, record by record,
so executors need memory for a (compressed) file, not for what it expands to. A record cut
short by the end of its file keeps the bytes there are and is marked as truncated. A header
line that does not fit the version ends the file with an error that names the place. Empty
files and folders give no records. Payload bytes are never decoded, so any encoding passes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabmine.llm.tables import stored

LEAST_REVISIT_BYTES = 1000
#: Revisits that are sent to every task at once, about 150 bytes each.
REVISITS_AT_ONCE = 500_000
BATCH_BYTES = 8 << 20
RECORD = ("record_id string, url string, ip string, archived_at string, mime string, truncated boolean, "
          "http_head binary, payload binary, payload_bytes long, digest string, payload_sha256 string")
ENTRY = ("record_id string, record_type string, refers_to string, url string, archived_at string, "
         "http_head string, payload_bytes long, digest string")


def opened(content: bytes) -> io.BufferedIOBase:
    """A stream over the bytes of a plain or gzip-compressed file."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_records(stream: io.BufferedIOBase, name: str) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """(header fields by lower-case name, place in the file, content) of every captured record."""
    fields, at = None, 0
    while line := stream.readline():
        place, at = at, at + len(line)
        line = line.strip(b"\r\n").decode("utf-8", "replace")
        if not line:
            continue
        version = line.startswith("filedesc://")
        names = ["url", "ip-address", "archive-date", "content-type", "archive-length"] if version else fields
        # The URL comes first and may hold spaces; a version block may use either layout.
        values = line.rsplit(" ", len(names or [0]) - 1)
        if not names or len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"{name}: no ARC header at byte {place}: {line[:80]!r}")
        content = stream.read(int(values[-1]))
        at += len(content)
        if version:
            fields = content.decode("utf-8", "replace").splitlines()[1].lower().split()
        else:
            yield dict(zip(names, values)), place, content


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP status line and headers with their blank line, and the payload."""
    if content.startswith(b"HTTP/") and (end := content.find(b"\r\n\r\n")) >= 0:
        return content[:end + 4], content[end + 4:]
    return b"", content


def _parsed_arcs(batches):
    for frame in batches:
        for path, content in zip(frame.path, frame.content):
            name, rows, size = path.rsplit("/", 1)[-1], [], 0
            for head, place, block in arc_records(opened(content), name):
                http, payload = _split_http(block)
                ident = uuid.uuid5(uuid.NAMESPACE_URL, f"{name}#{place}")
                rows.append((f"urn:uuid:{ident}", head["url"], head.get("ip-address"), head.get("archive-date"),
                             head.get("content-type"), len(block) < int(head["archive-length"]), http, payload,
                             len(payload), hashlib.sha1(payload).hexdigest(), hashlib.sha256(payload).hexdigest()))
                size += len(block)
                if size > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])


def read_arc(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The captured records of all ARC files below ``path``, or of the files it lists."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_parsed_arcs, RECORD)


def revisits(records: DataFrame, prefer: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """(record_id, refers_to) of the ``records`` that repeat another one's payload."""
    facts = stored(records.filter(F.col("payload_bytes") >= least_bytes).select(
        "record_id", "payload_sha256", prefer.alias("prefer")), "archive-payloads")
    repeated = facts.groupBy("payload_sha256").agg(
        F.count("*").alias("n"), F.max(F.struct("prefer", "record_id"))["record_id"].alias("refers_to")).filter("n > 1")
    return facts.join(repeated, "payload_sha256").filter("refers_to <> record_id").select("record_id", "refers_to")


def write_warc(records: DataFrame, path: str) -> None:
    """Add ``records``, with the column ``refers_to`` (null for responses), to ``path`` as compressed WARC files."""
    revisit, http = F.col("refers_to").isNotNull(), F.length("http_head") > 0
    block = F.when(revisit, F.col("http_head")).otherwise(F.concat("http_head", "payload"))
    date = F.date_format(F.try_to_timestamp(F.rpad("archived_at", 14, "0"), F.lit("yyyyMMddHHmmss")),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    head = F.concat(
        F.lit("WARC/1.0\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.coalesce(date, F.lit("1970-01-01T00:00:00Z"))),
        line("WARC-Target-URI", F.col("url")),
        F.coalesce(line("WARC-IP-Address", F.col("ip")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))))).otherwise(""),
        F.when(F.col("truncated"), "WARC-Truncated: unspecified\r\n").otherwise(""),
        line("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.coalesce("mime", F.lit("application/octet-stream")))),
        line("Content-Length", F.coalesce(F.length(block), F.lit(0)).cast("string")), F.lit("\r\n"))
    # A cast from binary keeps every byte, and records end with two line breaks.
    (records.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").mode("append").text(path))


def warc_records(stream: io.BufferedIOBase, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of every record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: no WARC record where one should start: {line[:80]!r}")
        head = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip().lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))


def _parsed_warcs(batches):
    for frame in batches:
        for path, content in zip(frame.path, frame.content):
            rows = []
            for head, block in warc_records(opened(content), path):
                http, payload = _split_http(block)
                revisit = head["warc-type"] == "revisit"
                rows.append((head["warc-record-id"].strip("<>"), head["warc-type"],
                             head.get("warc-refers-to", "").strip("<>") or None, head.get("warc-target-uri"),
                             head.get("warc-date"), http.decode("latin-1"), None if revisit else len(payload),
                             head.get("warc-payload-digest", ":").split(":")[1] if revisit
                             else hashlib.sha1(payload).hexdigest()))
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in ENTRY.split(", ")])
            yield frame.astype({"payload_bytes": "Int64"})


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files below ``path``; payloads are measured, not returned."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(_parsed_warcs, ENTRY)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, prefer: Column | None = None,
                     revisits_at_once: int = REVISITS_AT_ONCE) -> DataFrame:
    """Convert all ARC files below ``arc_path`` and return the written records as read back."""
    records = read_arc(spark, arc_path)
    found = stored(revisits(records, F.col("archived_at") if prefer is None else prefer), "archive-revisits")
    shares = -(-found.count() // revisits_at_once)
    if shares <= 1:
        write_warc(records.join(F.broadcast(found), "record_id", "left"), warc_path)
        return read_warc(spark, warc_path)
    # Too many revisits for every task to hold: one share of the files after the other, with its own revisits.
    share = F.pmod(F.xxhash64("path"), F.lit(shares))
    files = spark.read.format("binaryFile").load(arc_path).select("path")
    for k in range(shares):
        names = [row["path"] for row in files.filter(share == k).collect()]
        if names:
            records = read_arc(spark, names)
            own = stored(found.join(records.select("record_id"), "record_id"), "archive-revisits")
            write_warc(records.join(F.broadcast(own), "record_id", "left"), warc_path)
    return read_warc(spark, warc_path)


def resolved(entries: DataFrame, name: Column) -> DataFrame:
    """``entries`` (as from ``read_warc``) with ``name``, and for revisits what their response tells.

    That is ``payload_bytes``, and ``original``, the response's name (null for responses).
    """
    entries = stored(entries.withColumn("name", name), "warc-entries")
    responses = entries.filter("record_type = 'response'")
    whole = responses.select(F.col("record_id").alias("refers_to"), F.col("name").alias("original"), "payload_bytes")
    repeats = entries.filter("record_type = 'revisit'").drop("payload_bytes").join(whole, "refers_to")
    return responses.withColumn("original", F.lit(None).cast(entries.schema["name"].dataType)).unionByName(repeats)
