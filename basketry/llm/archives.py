"""Legacy web archives: ARC files converted to equivalent WARC records, and WARC files read.

An ARC file is a run of records, each a header line that ends in the length of what follows.
Version 1 lines have five fields, version 2 lines ten; the file's first record names the
version.  A WARC record needs more: an identifier, a timestamp, a type and digests, which
are derived here from the ARC record alone, so that converting twice gives the same.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.spark_tools import join_checked, saved

#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Records in one written archive, which a task later reads as a whole.
RECORDS_PER_ARCHIVE = 5_000

_FIELDS = {1: 5, 2: 10}
# An address, later a date, and a length at the end of the line.
_ARC_HEADER = re.compile(rb"^[a-z]+:[^\n]* \d{8,14} [^\n]* \d+\r?$", re.MULTILINE)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _unpacked(data: bytes) -> bytes:
    return gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data


def parse_arc(data: bytes) -> Iterator[tuple[int, list[str] | None, bytes]]:
    """(offset, fields, block) of an archive's records, the version record left out.

    The fields are url, ip, date and content type in either version.  Without a version
    record, the number of fields in a line tells the version.  After a damaged header line
    the next line that looks like a header is taken; what lies between has no fields.
    """
    data, at, version = _unpacked(data), 0, None
    while at < len(data):
        end = data.find(b"\n", at)
        if end == at:  # the line break after a record
            at += 1
            continue
        end = end if end > 0 else len(data)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        fields = _FIELDS.get(version) or (10 if line.count(" ") >= 9 else 5)
        if line.startswith("filedesc://"):
            fields = 2
        url, *rest = line.rsplit(" ", fields - 1)  # an address may hold spaces
        if len(rest) < fields - 1 or not rest[-1].isdecimal():
            following = _ARC_HEADER.search(data, end)
            until = following.start() if following else len(data)
            yield at, None, data[at:until]
            at = until
            continue
        until = end + 1 + int(rest[-1])
        block = data[end + 1 : until]
        if line.startswith("filedesc://"):
            version = int(block[:1]) if block[:1].isdigit() else None
        else:
            yield at, [url, *rest[:3]], block
        at = until


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """Response head (with its empty line) and payload; no head if this is no response."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def read_arc(spark, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: archive, offset, url, ip, date, content_type, head, size, digest, payload.

    ``payloads=False`` leaves the payload column out.  Archives may be compressed.  Parts that
    cannot be read are rows without url, ip, date and content_type.
    """

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, data in zip(frame["path"], frame["content"]):
                rows = []
                for offset, fields, block in parse_arc(data):
                    head, payload = _split_http(block) if fields else (b"", block)
                    row = (archive, offset, *(fields or [None] * 4), head, len(payload), hashlib.sha256(payload).hexdigest())
                    rows.append((*row, payload) if payloads else row)
                yield pd.DataFrame(rows, columns=columns)

    schema = "archive string, offset bigint, url string, ip string, date string, content_type string, head binary, size bigint, digest string"
    schema += ", payload binary" if payloads else ""
    columns = [c.split()[0] for c in schema.split(", ")]
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, schema)


def convert_arc(spark, path: str, target: str, order: Column | None = None) -> DataFrame:
    """Write the records of the ARC files in ``path`` as compressed WARC files in ``target``.

    Returns the parts that could not be read: archive, offset and size.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES``, the first by ``order``
    (a column of ``read_arc``'s rows; by default the date) becomes a response, and the others
    refer to it as revisits without a payload.
    """
    order = F.col("date") if order is None else order
    key = F.struct(order.alias("order"), "archive", "offset", "url", "date")
    everything = read_arc(spark, path, payloads=False)
    light = everything.where((F.col("size") >= MIN_REVISIT_BYTES) & F.col("url").isNotNull())
    first = saved(light.groupBy("digest").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    records = join_checked(read_arc(spark, path).where("url is not null"), first, "digest", "left").withColumn("key", key)
    revisit = F.coalesce((F.col("size") >= MIN_REVISIT_BYTES) & (F.col("key") != F.col("first")), F.lit(False))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    response = F.length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").when(response | F.col("url").startswith("dns:"), "response").otherwise("resource")),
        line("WARC-Record-ID", _record_id(F.col("key"))),
        line("WARC-Date", _iso(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.when(
            revisit,
            F.concat(
                line("WARC-Profile", F.lit(_REVISIT_PROFILE)),
                line("WARC-Refers-To", _record_id(F.col("first"))),
                line("WARC-Refers-To-Target-URI", F.col("first.url")),
                line("WARC-Refers-To-Date", _iso(F.col("first.date"))),
            ),
        ).otherwise(""),
        line("Content-Type", F.when(response, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer puts out a string's bytes as they are, and ends each with the separator.
    rows = records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(target)
    return everything.where("url is null").select("archive", "offset", "size")


def _record_id(key: Column) -> Column:
    """A URN made of a digest of where the record stood."""
    name = F.md5(F.concat_ws("\n", key["archive"], key["offset"].cast("string"), key["url"], key["date"]).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _iso(date: Column) -> Column:
    """``yyyyMMddHHmmss``, or the day alone as oldest archives have it, as an ISO time."""
    return F.regexp_replace(F.rpad(date, 14, "0"), r"^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")


def parse_warc(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(lower-cased header fields, block) of an archive's records, by declared lengths.

    A record without a length ends where the next one seems to begin, and has no fields.
    """
    data, at = _unpacked(data), 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.find(b"\r\n\r\n", at) + 4
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:-2]
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        if end > 3 and fields.get("content-length", "").isdecimal():
            at = end + int(fields["content-length"])
            yield fields, data[end:at]
        else:
            until = data.find(b"\r\n\r\nWARC/", at)
            until = until + 4 if until > 0 else len(data)
            yield {}, data[at:until]
            at = until


def read_warc(spark, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: record_id, type, url, date, refers_to, head, size, digest, payload.

    ``digest`` is the SHA-256 of the full payload, in a revisit as it declares it.  A stored
    payload that differs from its declared SHA-256 fails the read.  A revisit's size is null.  A part that
    cannot be read has the type ``unreadable``, and its bytes as payload.
    """
    schema = "record_id string, type string, url string, date string, refers_to string, head binary, size bigint, digest string"
    schema += ", payload binary" if payloads else ""
    columns = [c.split()[0] for c in schema.split(", ")]

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for archive, data in zip(frame["path"], frame["content"]):
                rows = []
                for fields, block in parse_warc(data):
                    head, payload = _split_http(block)
                    stored, declared = fields.get("warc-type") != "revisit", fields.get("warc-payload-digest", "")
                    digest = hashlib.sha256(payload).hexdigest() if stored else declared.rpartition(":")[2]
                    if stored and declared.startswith("sha256:") and declared != f"sha256:{digest}":
                        raise ValueError(f"{archive}: the payload of {fields.get('warc-record-id')} does not match its digest")
                    fields = fields or {"warc-type": "unreadable"}
                    names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-date", "warc-refers-to")
                    row = (*map(fields.get, names), head, len(payload) if stored else None, digest)
                    rows.append((*row, payload if stored else None) if payloads else row)
                yield pd.DataFrame(rows, columns=columns).astype({"size": "Int64"})

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(records, schema)
