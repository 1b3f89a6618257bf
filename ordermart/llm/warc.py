"""WARC archives as a Spark data source, and deduplicated archives of web pages.

Files hold one gzip member per record, or plain records.  The reader parses each
record's headers first.  Record-type and header predicates are pushed down to it,
and it skips the payload of records that don't match without inflating it where
the member tells its length (gzip extra field ``sl``).
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import datasource as ds

SCHEMA = ("warc_type string, record_id string, target_uri string, warc_date string, refers_to string, "
          "payload_digest string, payload_length long, payload binary")
HEADERS = {"warc_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "warc_date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
FIELDS = [*HEADERS, "payload_length", "payload"]
ARROW = pa.schema([(c, pa.string()) for c in HEADERS] + [("payload_length", pa.int64()), ("payload", pa.binary())])
TASK_BYTES = 32 << 20
BATCH_BYTES = 8 << 20
FILE_BYTES = 1 << 30
READ_BYTES = 1 << 16
GZIP_START = struct.Struct("<4sIBB H 2sH II")  # magic and flags, time, extra flags, system, extra length, sl field
HEADER_END = b"\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


# Reading -----------------------------------------------------------------------

def holds(condition: ds.Filter, record: dict) -> bool:
    """Whether a record's headers meet a pushed-down predicate; comparisons with null fail."""
    value = record[condition.attribute[0]]
    if isinstance(condition, ds.IsNotNull):
        return value is not None
    if value is None:
        return False
    tests = {ds.EqualTo: lambda v: value == v, ds.In: lambda v: value in v,
             ds.StringStartsWith: lambda v: value.startswith(v), ds.StringContains: lambda v: v in value,
             ds.GreaterThanOrEqual: lambda v: value >= v, ds.LessThan: lambda v: value < v}
    return tests[type(condition)](condition.value)


PUSHED = (ds.IsNotNull, ds.EqualTo, ds.In, ds.StringStartsWith, ds.StringContains, ds.GreaterThanOrEqual, ds.LessThan)


class Inflated:
    """The content of one gzip member, inflated only as far as it is read."""

    def __init__(self, file: io.BufferedReader, start: int):
        self.file, self.start, self.at, self.data = file, start, start, b""
        self.zip = zlib.decompressobj(31)

    def fill(self, enough) -> bytes:
        while not enough(self.data) and not self.zip.eof:
            more = self.file.read(READ_BYTES)
            if not more:
                raise EOFError("a gzip member is cut off")
            self.at += len(more)
            self.data += self.zip.decompress(more)
        return self.data

    def end(self) -> int:
        """Offset of the next member; content not read yet is inflated in parts and dropped."""
        while not self.zip.eof:
            self.data = b""
            self.fill(bool)
        return self.at - len(self.zip.unused_data)


def parse_headers(head: bytes) -> dict[str, str]:
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}


def read_records(file: io.BufferedReader, size: int, conditions: list[ds.Filter], payloads: bool) -> Iterator[dict]:
    """The records of one archive that meet all conditions, with their payload if it is asked for."""
    at = 0
    while at < size:
        file.seek(at)
        start = file.read(GZIP_START.size)
        zipped = start[:2] == b"\x1f\x8b"
        known = len(start) == GZIP_START.size and zipped and start[3] & 4 and start[12:16] == b"sl\x08\x00"
        file.seek(at)
        if zipped:
            member = Inflated(file, at)
            data = member.fill(lambda d: HEADER_END in d)
        else:
            data = b""
            while HEADER_END not in data and (more := file.read(READ_BYTES)):
                data += more
            data = data.lstrip(b"\r\n")
            at = file.tell() - len(data)
            if not data:
                return
        head, found, _ = data.partition(HEADER_END)
        if not found or not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = parse_headers(head)
        length = int(headers["content-length"])
        whole = len(head) + len(HEADER_END) + length
        record = {c: headers.get(name.lower()) for c, name in HEADERS.items()}
        if all(holds(c, record) for c in conditions):
            if zipped:
                data = member.fill(lambda d: len(d) >= whole)
            elif len(data) < whole:
                data += file.read(whole - len(data))
            yield record | content(headers, data[len(head) + len(HEADER_END):whole], payloads)
        if known:
            at += GZIP_START.unpack(start)[7]
        else:
            at = member.end() if zipped else at + whole


def content(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    """Payload and full payload length; HTTP headers in front of a payload are taken off."""
    length = None
    if headers.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(HEADER_END)
        length = parse_headers(http).get("content-length")
    if headers.get("warc-type") == "revisit":
        return {"payload_length": int(length) if length else None, "payload": None}
    if payloads and (digest := headers.get("warc-payload-digest", "")).startswith("sha1:") and digest != payload_digest(block):
        raise ValueError(f"the payload of {headers.get('warc-record-id')} does not match its digest")
    return {"payload_length": len(block), "payload": block if payloads else None}


@dataclass
class Archives(ds.InputPartition):
    """Whole files that one task reads."""

    files: list[tuple[str, int]]


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.conditions: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for one in filters:
            if isinstance(one, PUSHED) and one.attribute[0] in HEADERS:
                self.conditions.append(one)
            else:
                yield one

    def partitions(self) -> list[Archives]:
        system, path = fs.FileSystem.from_uri(self.path)
        tasks, filled = [], TASK_BYTES
        for x in system.get_file_info(fs.FileSelector(path)):
            if x.is_file and re.search(r"\.warc(\.gz)?$", x.path):
                if filled + x.size > TASK_BYTES:
                    tasks.append(Archives([]))
                    filled = 0
                tasks[-1].files.append((x.path, x.size))
                filled += x.size
        return tasks or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for path, size in partition.files:
            with io.BufferedReader(system.open_input_file(path), 1 << 20) as file:
                for record in read_records(file, size, self.conditions, self.payloads):
                    rows.append(record)
                    held += 500 + len(record["payload"] or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, ARROW)


# Writing -----------------------------------------------------------------------

def gzip_member(data: bytes) -> bytes:
    """One gzip member that starts with its own length, so that readers can skip it."""
    squeeze = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = squeeze.compress(data) + squeeze.flush()
    length = GZIP_START.size + len(body) + 8
    end = struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    if length >> 32:  # too long for the field
        return b"\x1f\x8b\x08\0\0\0\0\0\0\xff" + body + end
    return GZIP_START.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, length, len(data) & 0xFFFFFFFF) + body + end


def format_record(row) -> bytes:
    """A response or revisit record with HTTP headers; a revisit has no payload.

    ``payload_digest`` comes as hexadecimal SHA-1 and is written in base32, as is usual.
    """
    row = row.asDict()
    if row["payload_digest"] is not None:
        row["payload_digest"] = "sha1:" + base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    clean = {c: re.sub(r"[\r\n]+", " ", row[c]) for c in HEADERS if row[c] is not None}
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_length']}\r\n\r\n").encode()
    block = http + (row["payload"] or b"")
    lines = ["WARC/1.1", *(f"{HEADERS[c]}: {v}" for c, v in clean.items()),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if row["warc_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + HEADER_END + block + HEADER_END


@dataclass
class Written(ds.WriterCommitMessage):
    files: list[str]


class WarcWriter(ds.DataSourceWriter):
    """Each task writes files of its own; they appear in the target folder when all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.unfinished = f"_unfinished-{uuid.uuid4().hex}"

    def write(self, iterator) -> Written:
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(f"{path}/{self.unfinished}")
        files, file = [], None
        for row in iterator:
            if file is None or file.tell() > FILE_BYTES:
                if file:
                    file.close()
                files.append(f"{uuid.uuid4().hex}.warc.gz")
                file = system.open_output_stream(f"{path}/{self.unfinished}/{files[-1]}", compression=None)
            file.write(gzip_member(format_record(row)))
        if file:
            file.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, path = fs.FileSystem.from_uri(self.path)
        for name in (name for m in messages if m for name in m.files):
            system.move(f"{path}/{self.unfinished}/{name}", f"{path}/{name}")
        self.abort(messages)

    def abort(self, messages: list[Written | None]) -> None:
        """Remove what this run's tasks left unfinished."""
        system, path = fs.FileSystem.from_uri(self.path)
        if system.get_file_info(f"{path}/{self.unfinished}").type == fs.FileType.Directory:
            system.delete_dir(f"{path}/{self.unfinished}")


class WarcSource(ds.DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payloads`` = false leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Make the format known to the session and let Spark push predicates down to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# Pages -------------------------------------------------------------------------

PAGE_URN = "urn:x-page:"


def archive_pages(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    largest ``page_id`` is a response and the others are revisits that refer to it.
    Null html is an empty payload.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_length": F.length("payload").cast("long")})
    groups = (rows.where(F.col("payload_length") >= min_bytes).groupBy("sha1", "payload_length")
              .agg(F.max("page_id").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(groups, ["sha1", "payload_length"], "left")
    again = F.col("keeper").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("keeper"))

    def urn(column: str):
        return F.concat(F.lit(f"<{PAGE_URN}"), F.col(column).cast("string"), F.lit(">"))

    rows.select(
        F.when(again, "revisit").otherwise("response").alias("warc_type"), urn("page_id").alias("record_id"),
        F.col("url").alias("target_uri"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("warc_date"),
        F.when(again, urn("keeper")).alias("refers_to"), F.col("sha1").alias("payload_digest"), "payload_length",
        F.when(~again, F.col("payload")).alias("payload")).write.format("warc").mode("append").save(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The archived pages: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload`` and its length and digest."""
    register_warc(spark)

    def page(column: str):
        return F.regexp_extract(column, rf"{PAGE_URN}(-?\d+)", 1).try_cast("long")

    records = spark.read.format("warc").load(path).where(F.col("warc_type").isin("response", "revisit"))
    return records.select(page("record_id").alias("page_id"), F.col("target_uri").alias("url"), "payload",
                          F.col("payload_length").alias("payload_bytes"),
                          F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
                          F.col("warc_type").alias("record_type"), page("refers_to").alias("refers_to"))
