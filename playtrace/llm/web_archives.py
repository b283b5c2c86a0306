"""Writing web pages to WARC files and reading them back.

Files are split at the line that starts every record.  Payloads may have that line too, so each piece is only a candidate.
Tasks give the offset of every candidate and of the record after it, by its length.  Following these from the start of a
file reaches the true records and none inside a payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playtrace.llm.tables import new_folder, stored

START = "WARC/1.0\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Most records in one file, whose places are gone through by one task.
RECORDS_PER_FILE = 50_000
PIECES = "path string, block long, at long, size long, next long, whole boolean, head string, payload_bytes long, payload_digest string"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32: each 10 hexadecimal digits are 8 digits of 5 bits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record per page to WARC files in a new folder.

    Takes page_id, url and html, ignoring other columns; a NULL page has an empty payload, and a NULL url no target.  Of
    equal payloads, those with the smallest page_id are responses and the others revisits, which refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), sha1_base32(html.cast("binary")).alias("digest"))
    copied = stored(rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "copied")
    again = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))

    def uri(page_id: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    # Headers have no line breaks of their own and never the line that starts a record.
    target = F.replace(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.lit("WARC/"), F.lit("WARC%2F"))
    record = F.concat(
        F.lit(START), field("WARC-Type", F.when(again, "revisit").otherwise("response")), field("WARC-Record-ID", uri("page_id")),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", target), field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        field("WARC-Profile", F.when(again, REVISIT)), field("WARC-Refers-To", F.when(again, uri("first"))),
        field("Content-Type", F.lit("application/http; msgtype=response")), field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)
    (rows.join(copied, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}


def _payload(body: bytes) -> tuple[int, str]:
    """Length and digest of what follows the HTTP header."""
    payload = body.partition(b"\r\n\r\n")[2]
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece with its place in its block and, if it begins like a record, how far the next record is."""
    names = [c.split()[0] for c in PIECES.split(", ")]
    here, at = None, 0
    for batch in batches:
        rows = []
        for path, block, piece in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "value"))):
            if (path, block) != here:
                here, at = (path, block), 0
            size = len(piece) + len(START)
            head, found, rest = piece.partition(b"\r\n\r\n")
            length = re.search(rb"(?im)^content-length: *(\d+)\r?$", head) if found else None
            if length:
                length = int(length[1])
                whole = len(rest) >= length
                rows.append((path, block, at, size, len(START) + len(head) + 8 + length, whole, head.decode("utf-8", "replace"),
                             *(_payload(rest[:length]) if whole else (None, None))))
            else:
                rows.append((path, block, at, size, None, False, None, None, None))
            at += size
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
            [(n, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}[c.split()[1]]) for n, c in zip(names, PIECES.split(", "))]))


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The true records among rows in order of file and start: the first of each file, and whatever a true one ends before."""
    path, due = None, 0
    for batch in batches:
        true = []
        for i, (file, start, after) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "start", "next")))):
            if file != path:
                path, due = file, 0
            if start == due:
                true.append(i)
                due = after
        yield batch.select(["path", "start"]).take(pa.array(true, pa.int64()))


def reachable(records: DataFrame) -> DataFrame:
    """The records (path, start, next) that a chain of `next` from offset 0 of their file reaches, as path and start.

    A task goes through a file's records once, in order, and remembers no more than where the next one is due.
    """
    return records.select("path", "start", "next").repartition("path").sortWithinPartitions("path", "start").mapInArrow(
        _follow, "path string, start long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder, uncompressed.

    Returns a row per record: head (its header), payload_bytes and payload_digest of the payload as stored, which is empty
    for revisits.
    """
    pieces = spark.read.option("lineSep", START).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("value"))
    found = stored(pieces.mapInArrow(_candidates, PIECES), "pieces")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # What stands before the first start line of a file is a piece too; so a record starts where the piece before it ends.
    blocks = found.groupBy("path", "block").agg(F.sum("size").alias("n")).select(
        "path", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - len(START)).alias("base"))
    placed = stored(found.join(blocks, ["path", "block"]).withColumn("start", F.col("base") + F.col("at"))
                    .withColumn("next", F.col("start") + F.col("next")).drop("base"), "placed")
    reached = reachable(placed.filter("next IS NOT NULL")).withColumn("reached", F.lit(True))
    owner = F.last(F.when(F.col("reached"), F.struct("start", "whole", "head")), True).over(Window.partitionBy("path").orderBy("start"))
    owned = stored(placed.join(reached, ["path", "start"], "left").withColumn("owner", owner), "owned")
    whole = owned.filter("reached AND whole").select("head", "payload_bytes", "payload_digest")
    # Payloads with a start line inside are in several pieces, which are read again and put together.
    # They are few, so their places are a table of their own, which Spark broadcasts instead of shuffling every payload.
    parts = stored(owned.filter("NOT owner.whole").select("path", "block", "at", "owner"), "parts")
    again = pieces.mapInArrow(_numbered, "path string, block long, at long, value binary").join(parts, ["path", "block", "at"])
    joined = again.groupBy("path", F.col("owner.start"), F.col("owner.head").alias("head")).agg(
        F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    return whole.union(joined.select("head", F.transform("parts", lambda p: p["value"]).alias("parts")).mapInArrow(
        _joined, "head string, payload_bytes long, payload_digest string"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each piece with its place in its block."""
    here, at = None, 0
    for batch in batches:
        places = []
        for path, block, value in zip(*(batch.column(c) for c in ("path", "block", "value"))):
            if (path, block) != here:
                here, at = (path, block), 0
            places.append(at)
            at += len(value.as_buffer()) + len(START)
        yield batch.select(["path", "block"]).append_column("at", pa.array(places, pa.int64())).append_column("value", batch.column("value"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for head, parts in zip(batch.column("head").to_pylist(), batch.column("parts").to_pylist()):
            body = START.encode().join(parts).partition(b"\r\n\r\n")[2]
            rows.append((head, *_payload(body[:int(_fields(head.encode())["content-length"])])))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string()))],
                                         ["head", "payload_bytes", "payload_digest"])


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, and tell what the archives say of each.

    Returns a row per page: page_id, payload_bytes, payload_digest, record_type and refers_to.  What a revisit leaves out is
    taken from its response.
    """
    path = new_folder(pages, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType.simpleString()

    def field(name: str) -> Column:
        return F.regexp_extract("head", rf"(?im)^{name}: *(?:<urn:page:)?([^\r\n>]*)", 1)

    records = stored(read_archives(pages.sparkSession, path).select(
        F.nullif(field("WARC-Record-ID"), F.lit("")).cast(kind).alias("page_id"), "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"),
        F.nullif(field("WARC-Refers-To"), F.lit("")).cast(kind).alias("refers_to")), "records")
    responses = records.filter("record_type = 'response'")
    payloads = responses.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("n"), F.col("payload_digest").alias("d")).distinct()
    revisits = records.filter("record_type = 'revisit'").join(payloads, "refers_to", "left").select(
        "page_id", F.col("n").alias("payload_bytes"), F.col("d").alias("payload_digest"), "record_type", "refers_to")
    return responses.unionByName(revisits)


def archives_of_folder(spark, folder: str) -> DataFrame:
    """Round trip of the `pages` table of a folder."""
    return archive_round_trip(spark.read.parquet(f"{folder}/pages.parquet"))
