"""Web pages in WARC archives: written with equal payloads stored once, and read back from files
that may be damaged."""

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.session import Scratch

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_START = re.compile(rb"WARC/\d+\.\d+\r?\n|\x1f\x8b\x08")
_BLANK = re.compile(rb"\r?\n\r?\n")
_DIGEST = re.compile(r"sha256:([0-9a-f]{64})", re.I)


class Record(NamedTuple):
    """A record, or bytes that belong to none: then ``problem`` says why, and only the place is set."""

    offset: int
    length: int
    problem: str | None = None
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


SCHEMA = ("archive string, offset long, length long, problem string, record_type string, record_id string, refers_to string, "
          "target_uri string, payload_bytes long, payload_digest string, payload binary")


def write_archives(pages: DataFrame, path: str, page_id: str, uri: str, payload: str, least: int = 100, archive_bytes: int = 32 << 20) -> None:
    """Write a record for each page into archives of about ``archive_bytes`` in the new folder ``path``.

    A payload of ``least`` or more bytes is stored with the page of the smallest id that has it; the
    other pages revisit that record. Null payloads are empty. A page without an id gets a record id
    without a number, and never holds a payload for others that have one.
    """
    page = pages.select(F.col(page_id).cast("long").alias("id"), F.col(uri).cast("string").alias("uri"), F.coalesce(payload, F.lit("")).alias("payload"))
    page = page.withColumns({"digest": F.sha2(F.col("payload").cast("binary"), 256), "n": F.octet_length("payload")})
    scratch = Scratch(pages.sparkSession, "payloads")
    digests = scratch.write(page.select("id", "digest", "n"), "digests")
    # only payloads that several pages have are written here, so that the pages need no shuffle for a few of them
    first = scratch.write(digests.where(F.col("n") >= least).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("pages"))
                          .where("pages > 1 and first is not null").select("digest", "first"), "shared")
    size = digests.agg(F.avg("n")).first()[0] or 0
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("n").cast("string"), F.lit("\r\n\r\n"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    lines: list[Column] = [
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", name(F.col("id"))),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(header("WARC-Target-URI", F.regexp_replace("uri", r"[\x00-\x20]", "%20")), F.lit("")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Profile", F.lit(_REVISIT)), header("WARC-Refers-To", name(F.col("first"))))).otherwise(F.lit("")),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("n"))).cast("string")),
        F.lit("\r\n"), http, F.when(revisit, F.lit("")).otherwise(F.col("payload")), F.lit("\r\n\r"),  # the writer ends each record with \n
    ]
    (page.join(first, "digest", "left").select(F.concat(*lines).alias("value"))
     .write.option("maxRecordsPerFile", max(1, int(archive_bytes // (size + 600)))).option("lineSep", "\n").text(path))


def _parse(data: bytes, at: int) -> Record | str:
    """The record at ``at``, or what is wrong with it."""
    version = _VERSION.match(data, at)
    if not version:
        return "no version line"
    end = _BLANK.search(data, version.end())
    if not end:
        return "header without end"
    fields = {}
    # other line breaks of Unicode may be part of a value
    for line in filter(None, re.split(r"\r?\n", data[version.end():end.start()].decode("utf-8", "replace"))):
        key, colon, value = line.partition(":")
        if not colon:
            return "malformed header"
        fields[key.strip(" \t").lower()] = value.strip(" \t")
    if not fields.get("content-length", "").isdecimal() or "warc-type" not in fields:
        return "header without type or length"
    stop = end.end() + int(fields["content-length"])
    if stop > len(data):
        return "cut off"
    if not data.startswith((b"\r\n\r\n", b"\n\n"), stop):
        return "no record end where the length puts it"
    close = stop + (4 if data[stop] == 13 else 2)
    block, size = data[end.end():stop], None
    if fields.get("content-type", "").startswith("application/http"):
        split = _BLANK.search(block)
        if not split:
            return "HTTP header without end"
        told = re.search(rb"(?im)^content-length:\s*(\d+)", block[:split.start()])
        size, block = int(told[1]) if told else None, block[split.end():]
    told = _DIGEST.fullmatch(fields.get("warc-payload-digest", ""))
    digest = told[1].lower() if told else None
    if fields["warc-type"] != "revisit":
        size, real = len(block), hashlib.sha256(block).hexdigest()
        if digest and digest != real:
            return "payload differs from its digest"
        digest = real
    return Record(at, close - at, None, fields["warc-type"], fields.get("warc-record-id"), fields.get("warc-refers-to"), fields.get("warc-target-uri"), size, digest, block)


def _unpack(data: bytes, start: int, step: int = 1 << 16) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``start``, where it ends, and what is wrong with it. Of a damaged
    one, the content is what comes before the damage."""
    packed, parts, at = zlib.decompressobj(31), [], start
    while not packed.eof:
        if at >= len(data):
            return b"".join(parts), at, "cut off"
        try:
            parts.append(packed.decompress(data[at:at + step]))
        except zlib.error as error:
            # an error takes the output of its whole step along, so this step is done again byte by byte
            packed = zlib.decompressobj(31)
            parts = [packed.decompress(data[start:at])]
            try:
                for at in range(at, min(at + step, len(data))):
                    parts.append(packed.decompress(data[at:at + 1]))
            except zlib.error:
                pass
            return b"".join(parts), at, str(error)
        at = min(at + step, len(data))
    return b"".join(parts), at - len(packed.unused_data), ""


def _search(text: bytes) -> Iterator[Record]:
    """The valid records of a member's content, and the gaps between them."""
    at, gap, problem = 0, 0, ""
    while at < len(text):
        one = _parse(text, at)
        if isinstance(one, str):
            problem = problem or one
            after = _VERSION.search(text, at + 1)
            at = after.start() if after else len(text)
            continue
        if gap < at:
            yield Record(gap, at - gap, problem)
        yield one
        at = gap = at + one.length
        problem = ""
    if gap < at:
        yield Record(gap, at - gap, problem)


def _member(data: bytes, at: int) -> tuple[list[Record], int, str]:
    """Records and gaps in the gzip member at ``at`` if any record is valid, where to read on, and what is wrong."""
    text, end, wrong = _unpack(data, at)
    found = list(_search(text))
    if all(r.problem for r in found):
        return [], at + 1 if wrong else end, wrong or (found[0].problem if found else "")
    if wrong:
        if found[-1].problem:
            found.pop()  # part of the gap that follows
        # the next member may start anywhere after the bytes that hold the last valid record
        packed = zlib.decompressobj(31)
        packed.decompress(data[at:end], found[-1].offset + found[-1].length)
        end -= len(packed.unconsumed_tail)
    return [r._replace(offset=at, length=end - at) for r in found], end, wrong


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, plain or with gzip members, and the gaps between them.

    Where a check fails, reading goes on at the next version line or gzip member that holds a valid
    record; the bytes passed over are one gap with the first problem met. The content of a gzip member
    is searched in the same way, up to where it is damaged; its records and gaps have the member's place.
    """
    at, gap, problem = 0, 0, ""
    while at < len(data):
        if data.startswith(b"\x1f\x8b\x08", at):
            found, end, wrong = _member(data, at)
        else:
            one = _parse(data, at)
            found, end, wrong = ([], at + 1, one) if isinstance(one, str) else ([one], at + one.length, "")
        if found or not wrong:
            if gap < at:
                yield Record(gap, at - gap, problem)
            yield from found
            gap, problem = end, ""
        problem = problem or wrong
        after = _START.search(data, end) if wrong else None
        at = after.start() if after else len(data) if wrong else end
    if gap < at:
        yield Record(gap, at - gap, problem)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives under ``path``, and the gaps of damaged ones (see ``SCHEMA``).

    A gap has a problem and no record type. A revisit has the size and digest of the payload that
    it refers to, and no payload. ``payloads=False`` leaves payloads out after checking them.
    """

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["archive", *Record._fields]
        kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def parse(batches):
        for files in batches:
            for name, content in zip(files.column(0), files.column(1), strict=True):
                rows, held = [], 0
                for r in salvage(content.as_py()):
                    rows.append((name.as_py(), *(r if payloads and r.record_type != "revisit" else r._replace(payload=None))))
                    held += len(rows[-1][-1] or b"")
                    if len(rows) >= 5000 or held > 8 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, SCHEMA)
